"""Grouped means in long form, report axes and complete matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwrangle.operators.keyed import number_rows
from sparkwrangle.session import materialize


def group_mean(df: DataFrame, keys: Sequence[str], value: str, target: str = "mean",
               count_name: str | None = None) -> DataFrame:
    """Mean of ``value`` per key combination, NULL keys dropped, in long form."""
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    aggs = [F.avg(value).alias(target)]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    return kept.groupBy(*keys).agg(*aggs)


def distinct_axis(df: DataFrame, label: Column, order: Column | None = None,
                  null_label: str | None = None) -> DataFrame:
    """Sorted distinct labels with their 1-based ordinal.

    NULL is relabelled ``null_label`` when given, else dropped. ``order`` is
    the sort key (default: the label itself, binary text order). The
    ordinal is computed with the distributed numbering, not a global window.
    """
    value = F.coalesce(label, F.lit(null_label)) if null_label is not None else label
    sort_key = order if order is not None else value
    axis = (df.select(value.alias("label"), sort_key.alias("_key"))
            .where(F.col("label").isNotNull()).distinct())
    return number_rows(axis, "_key", target="ordinal").select(
        F.col("ordinal").cast("int").alias("ordinal"), "label")


def mean_matrix(df: DataFrame, row: Column, column: Column, value: Column, names: Sequence[str]) -> DataFrame:
    """Mean of ``value`` for every pair of a row label and a column label, 0 without values.

    ``names`` are those of the row label, the column label and the mean. NULL labels are
    left out; a label whose values are all NULL stays, with zeros. The rows are grouped once,
    and both axes come from that written result, whose labels are compared exactly.
    """
    row_name, column_name, mean = names
    means = df.select(row.alias(row_name), column.alias(column_name), value.alias(mean)) \
        .where(F.col(row_name).isNotNull() & F.col(column_name).isNotNull()) \
        .groupBy(row_name, column_name).agg(F.avg(mean).alias(mean))
    return complete_matrix(means, names)


def complete_matrix(means: DataFrame, names: Sequence[str]) -> DataFrame:
    """Every pair of a row label and a column label of ``means``, 0 where it has no value for them.

    ``means`` has one row per pair at most; it is written once, and both axes come from it."""
    row_name, column_name, mean = names
    means = materialize(means, "matrix")
    cells = means.select(row_name).distinct().crossJoin(means.select(column_name).distinct())
    return cells.join(means, [row_name, column_name], "left").select(
        row_name, column_name, F.coalesce(mean, F.lit(0.0)).alias(mean))
