"""Constraint checks the storage layer does not enforce: not-null, unique, foreign key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(constraint_type, column_name, violations) with NULL counts, from one aggregate."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit("not_null").alias("constraint_type"), F.lit(c).alias("column_name"),
                 F.col(c).alias("violations")) for c in columns])))


def unique_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(constraint_type, column_name, violations): rows with a value minus distinct values."""
    wide = df.agg(*[(F.count(c) - F.count_distinct(c)).alias(c) for c in columns])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit("unique").alias("constraint_type"), F.lit(c).alias("column_name"),
                 F.col(c).alias("violations")) for c in columns])))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values held by more than one row, with their row count."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent; a NULL reference passes."""
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias(child_key)).distinct()
    return child.where(F.col(child_key).isNotNull()).join(keys, child_key, "left_anti")
