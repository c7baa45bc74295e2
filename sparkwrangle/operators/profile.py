"""Column profiles and grouped summaries, each as one pass where possible.

Per-column results come out in long form, one row per column, by computing a
single wide aggregate and unpivoting it; no column is scanned twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, target: str = "rows") -> DataFrame:
    """One row with the row count."""
    return df.agg(F.count(F.lit(1)).alias(target))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(ordinal, column_name, null_count) for each column, from one aggregate."""
    names = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(names)])
    pairs = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"),
                               F.col(f"n{i}").alias("null_count")) for i, c in enumerate(names)])
    return wide.select(F.inline(pairs))


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(rows, duplicate_rows): rows minus distinct keys, a NULL key counting as one value."""
    key = F.struct(*[F.col(k) for k in keys])
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  (F.count(F.lit(1)) - F.count_distinct(key)).alias("duplicate_rows"))


def column_info(df: DataFrame) -> DataFrame:
    """(ordinal, column_name, data_type, non_null, rows) for every column."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(fields)])
    pairs = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(f.name).alias("column_name"),
                               F.lit(f.dataType.simpleString()).alias("data_type"),
                               F.col(f"n{i}").alias("non_null")) for i, f in enumerate(fields)])
    return wide.select(F.inline(pairs), "rows")


def group_stats(df: DataFrame, key: str | Sequence[str], value: str,
                count_name: str = "employees", prefix: str = "") -> DataFrame:
    """Count, mean, min and max of ``value`` per key (partial aggregation, one shuffle)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg(value).alias(f"mean_{prefix or value}"),
        F.min(value).alias(f"min_{prefix or value}"),
        F.max(value).alias(f"max_{prefix or value}"),
    )


def issue_counts(df: DataFrame, prefix: str = "issue_") -> DataFrame:
    """(rank, flag, flagged): rows per ``prefix*`` flag, largest first, ties by name."""
    flags = [c for c in df.columns if c.startswith(prefix)]
    wide = df.agg(*[F.count_if(F.col(c)).alias(c) for c in flags])
    pairs = F.array(*[F.struct(F.lit(c).alias("flag"), F.col(c).alias("flagged")) for c in flags])
    long = wide.select(F.inline(pairs))
    # One row per flag column: the window sees a handful of rows.
    rank = F.row_number().over(Window.orderBy(F.desc("flagged"), F.asc("flag")))
    return long.select(rank.cast("int").alias("rank"), "flag", "flagged")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Spark plans the sort-and-limit as a per-partition top-k; only k rows per
    task reach the final merge, and the rank is taken over those k rows.
    """
    limited = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return limited.select(rank.cast("int").alias(rank_name), *df.columns)


def most_common(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: distinct non-NULL values, the commonest (ties to the smallest) and its count.

    ``group`` must have few values (the per-group maxima are broadcast). Two
    aggregates instead of a window, so a group with many distinct values
    is still combined map-side rather than sorted in one task.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(group).agg(F.max("_n").alias("_max"), F.count(F.lit(1)).alias("unique"))
    # One row per group; callers group by something small (such as column names).
    top = (counts.join(F.broadcast(best), group).where(F.col("_n") == F.col("_max"))
           .groupBy(group).agg(F.min(value).alias("top"), F.first("_max").alias("freq"),
                               F.first("unique").alias("unique")))
    return top
