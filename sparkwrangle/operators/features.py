"""Derived columns: calendar year, tenure in years, and 0..1 rescaling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def start_year(df: DataFrame, date_column: str = "start_date", target: str = "start_year") -> DataFrame:
    """Calendar year of a date column, as INT."""
    return df.withColumn(target, F.year(date_column).cast("int"))


def years_of_service(df: DataFrame, as_of: dt.date | None = None, date_column: str = "start_date",
                     target: str = "years_of_service") -> DataFrame:
    """Whole days from the date to ``as_of`` (default: today), / 365.25, to 2 places.

    Negative for dates after ``as_of``. The divisor is a DOUBLE literal; a tie
    in rounding would need 800 * days = 1461 * odd, which cannot happen.
    """
    ref = F.lit(as_of) if as_of is not None else F.current_date()
    days = F.datediff(ref, F.col(date_column)).cast("double")
    return df.withColumn(target, F.round(days / F.lit(365.25), 2))


def fit_min_max(df: DataFrame, column: str) -> Column:
    """Smallest and largest value of a column, as one scalar struct (min, max)."""
    return df.select(F.struct(F.min(column).alias("min"), F.max(column).alias("max"))).scalar()


def apply_min_max(value: Column, fitted: Column) -> Column:
    """(value - min) / (max - min) on doubles; 0 when max equals min; NULL stays NULL.

    Values outside the fitted range are kept outside 0..1, not clipped.
    """
    lo = fitted["min"].cast("double")
    hi = fitted["max"].cast("double")
    span = F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)
    return (value.cast("double") - lo) / span


def min_max_scale(df: DataFrame, column: str = "salary", target: str | None = None) -> DataFrame:
    """Rescale a column to 0..1 with the min and max of the same frame."""
    fitted = fit_min_max(df, column)
    return df.withColumn(target or f"{column}_scaled", apply_min_max(F.col(column), fitted))
