"""Cleaning with audit flags: missing values, ranges, imputation and text.

The order of the steps matters:

1. Missing flags are taken from the input, before any parsing, so a value
   that fails to parse is imputed without a missing flag.
2. Range flags are inclusive and never NULL: a missing value is not invalid.
3. The median and mode are global and use only values inside the range.
4. No row is dropped.

All statistics come from one aggregate that Spark runs once as a scalar
subquery; the rest is a single projection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwrangle.functions.parse import clamp, is_number_text, parse_date_text
from sparkwrangle.functions.text import strip_whitespace, title_case_letter_runs

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)
_FLOATING = (T.FloatType, T.DoubleType)


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


# --- single steps -----------------------------------------------------------

def normalize_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN in floating columns into NULL, so NULL is the only missing marker."""
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, _FLOATING)]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in names
                           if isinstance(_dtype(df, c), _FLOATING)})


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL (or NaN for floating columns); empty text is not missing."""
    c = F.col(name)
    if isinstance(_dtype(df, name), _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def coerce_numeric(df: DataFrame, name: str) -> Column:
    """The column as DOUBLE; text that is not a number, and NaN, become NULL."""
    dtype = _dtype(df, name)
    if isinstance(dtype, T.StringType):
        return F.when(is_number_text(name), strip_whitespace(name).try_cast("double"))
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def coerce_date(df: DataFrame, name: str) -> Column:
    """The column as DATE; unparseable text becomes NULL."""
    dtype = _dtype(df, name)
    if isinstance(dtype, T.DateType):
        return F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(name)
    return parse_date_text(F.col(name).cast("string"))


def flag_missing(df: DataFrame, columns: Sequence[str], prefix: str = "issue_missing_") -> DataFrame:
    """Add ``<prefix><col>`` = value is missing, for each column."""
    return df.withColumns({f"{prefix}{c}": is_missing(df, c) for c in columns})


def fill_constant(df: DataFrame, columns: Sequence[str], value: str = "Unknown") -> DataFrame:
    """Cast to text and fill missing values with a constant."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(value)) for c in columns})


def out_of_range(value: Column, lo, hi) -> Column:
    """Inclusive range check that is never NULL: a missing value is in range."""
    return F.coalesce(~value.between(F.lit(lo), F.lit(hi)), F.lit(False))


def clamp_range(df: DataFrame, columns: Sequence[str], lo, hi) -> DataFrame:
    """Saturate values to [lo, hi] in place, NULL kept."""
    return df.withColumns({c: clamp(c, lo, hi).cast(_dtype(df, c)) for c in columns})


def normalize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip white space and title-case every run of letters."""
    return df.withColumns({c: title_case_letter_runs(c) for c in columns})


def flag_any_issue(df: DataFrame, prefix: str = "issue_", target: str = "has_any_issue") -> DataFrame:
    """OR of every column whose name starts with ``prefix``, NULL counted as false."""
    flags = [F.coalesce(F.col(c).cast("boolean"), F.lit(False))
             for c in df.columns if c.startswith(prefix)]
    any_flag = F.lit(False)
    for flag in flags:
        any_flag = any_flag | flag
    return df.withColumn(target, any_flag)


def filter_out_of_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows whose numeric value lies outside [lo, hi]; missing values are left out."""
    value = coerce_numeric(df, column)
    return df.where((value < F.lit(lo)) | (value > F.lit(hi)))


def flag_numeric_range(df: DataFrame, column: str, lo, hi, flag: str | None = None) -> DataFrame:
    """Flag values outside [lo, hi] (never NULL) and blank them; NULL stays NULL, unflagged."""
    flag = flag or f"issue_invalid_{column}"
    value = coerce_numeric(df, column)
    bad = out_of_range(value, lo, hi)
    return df.withColumns({flag: bad, column: F.when(~bad, value)})


def flag_date_range(df: DataFrame, column: str, lo: dt.date, hi: dt.date,
                    flag: str | None = None) -> DataFrame:
    """Flag dates outside [lo, hi] (never NULL) and blank them."""
    flag = flag or f"issue_invalid_{column}"
    day = coerce_date(df, column)
    bad = out_of_range(day, lo, hi)
    return df.withColumns({flag: bad, column: F.when(~bad, day)})


def impute_median(df: DataFrame, column: str, as_type: str = "int",
                  fallback: float | None = None) -> DataFrame:
    """Fill NULLs with the exact median of the column, then truncate the column to ``as_type``.

    An even count takes the mean of the middle pair. Fails at run time when
    there is nothing to take a median of, unless ``fallback`` is given.
    """
    value = coerce_numeric(df, column)
    median = df.select(F.median(value)).scalar()
    if fallback is not None:
        median = F.coalesce(median, F.lit(float(fallback)))
    median = F.coalesce(median, F.raise_error(F.lit(f"no value to take the median of in {column}"))
                        .cast("double"))
    return df.withColumn(column, F.coalesce(value, median).cast(as_type))


def impute_mode(df: DataFrame, column: str, fallback=None) -> DataFrame:
    """Fill NULLs with the commonest value (ties to the smallest), else ``fallback``."""
    mode = df.select(F.mode(F.col(column), True)).scalar()
    return df.withColumn(column, F.coalesce(F.col(column), mode, F.lit(fallback)))


# --- the whole cleaning sequence --------------------------------------------

@dataclass(frozen=True)
class CleaningRules:
    """What to flag, fill, bound, impute and normalise. The defaults are the HR rules."""

    missing_columns: tuple[str, ...] = ("name", "position", "start_date", "salary")
    text_columns: tuple[str, ...] = ("name", "position")
    text_fill: str = "Unknown"
    numeric_column: str = "salary"
    numeric_range: tuple[float, float] = (60000, 200000)
    numeric_type: str = "int"
    date_column: str = "start_date"
    date_range: tuple[dt.date, dt.date] = (dt.date(2015, 1, 1), dt.date(2024, 12, 31))
    date_fallback: dt.date = dt.date(2019, 1, 1)
    title_case_columns: tuple[str, ...] = ("position",)
    issue_prefix: str = "issue_"
    any_issue_column: str = "has_any_issue"
    numeric_fallback: float | None = None

    @property
    def invalid_numeric_flag(self) -> str:
        return f"{self.issue_prefix}invalid_{self.numeric_column}"

    @property
    def invalid_date_flag(self) -> str:
        return f"{self.issue_prefix}invalid_{self.date_column}"


HR_RULES = CleaningRules()


def cleaning_statistics(df: DataFrame, rules: CleaningRules = HR_RULES) -> Column:
    """One scalar struct with the exact median of in-range numbers and the
    commonest in-range date (ties to the earliest).

    Both aggregates keep one entry per distinct value, so their state is
    bounded by the range (at most 140,001 whole salaries and 3,653 dates for
    the HR rules), however many rows there are. Spark evaluates the struct
    once, as a scalar subquery.
    """
    lo, hi = rules.numeric_range
    dlo, dhi = rules.date_range
    number = coerce_numeric(df, rules.numeric_column)
    day = coerce_date(df, rules.date_column)
    valid_number = F.when(number.between(F.lit(lo), F.lit(hi)), number)
    valid_day = F.when(day.between(F.lit(dlo), F.lit(dhi)), day)
    stats = df.select(F.struct(
        F.median(valid_number).alias("median"),
        F.mode(valid_day, True).alias("mode"),
    ).alias("stats"))
    return stats.scalar()


def clean_records(df: DataFrame, rules: CleaningRules = HR_RULES) -> DataFrame:
    """Flag, fill, bound, impute and normalise; keep every row and input column.

    Adds ``issue_missing_<c>`` for each missing column, ``issue_invalid_<num>``,
    ``issue_invalid_<date>`` and the OR of every ``issue_*`` column. Raises at
    run time if a numeric value must be imputed and no value is in range, unless
    ``rules.numeric_fallback`` is set.
    """
    lo, hi = rules.numeric_range
    dlo, dhi = rules.date_range
    stats = cleaning_statistics(df, rules)

    out = flag_missing(df, rules.missing_columns, prefix=f"{rules.issue_prefix}missing_")
    out = fill_constant(out, rules.text_columns, rules.text_fill)

    number = coerce_numeric(out, rules.numeric_column)
    day = coerce_date(out, rules.date_column)
    bad_number = out_of_range(number, lo, hi)
    bad_day = out_of_range(day, dlo, dhi)
    median = stats["median"]
    if rules.numeric_fallback is not None:
        median = F.coalesce(median, F.lit(float(rules.numeric_fallback)))
    median = F.coalesce(median, F.raise_error(F.lit(
        f"cannot impute {rules.numeric_column}: no value lies in {lo}..{hi}")).cast("double"))
    filled_number = F.when(number.isNotNull() & ~bad_number, number).otherwise(median)
    filled_day = F.coalesce(F.when(~bad_day, day), stats["mode"], F.lit(rules.date_fallback))

    out = out.withColumns({
        rules.invalid_numeric_flag: bad_number,
        rules.invalid_date_flag: bad_day,
    }).withColumns({
        rules.numeric_column: filled_number.cast(rules.numeric_type),
        rules.date_column: filled_day,
    })
    out = normalize_text(out, rules.title_case_columns)
    return flag_any_issue(out, rules.issue_prefix, rules.any_issue_column)
