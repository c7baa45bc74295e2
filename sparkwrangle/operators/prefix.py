"""Running values over a whole table in order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwrangle.session import materialize


def with_previous(df: DataFrame, order: str, value: str) -> DataFrame:
    """Add previous (the value of the row before) and highest (the largest value of all rows before).

    Both are NULL for the first row; NULL values count as rows but never as the highest. ``order``
    must be unique. The rows are sorted into ranges and written; each range is scanned by itself and
    continued from the ranges before it, of which only one row each is needed.
    """
    ranges = materialize(df.repartitionByRange(order).sortWithinPartitions(order)
                         .withColumn("_range", F.spark_partition_id()), "ranges")
    ends = ranges.groupBy("_range").agg(F.max_by(F.struct(value), order).alias("_end"), F.max(value).alias("_top"))
    ahead = Window.orderBy("_range")
    carried = ends.select("_range", F.lag("_end").over(ahead)[value].alias("_end"),
                          F.max("_top").over(ahead.rowsBetween(Window.unboundedPreceding, -1)).alias("_top"))
    inside = Window.partitionBy("_range").orderBy(order)
    scanned = ranges.select("*", F.row_number().over(inside).alias("_place"), F.lag(value).over(inside).alias("_before"),
                            F.max(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)).alias("_high"))
    # One row for each range: bounded by the number of tasks.
    return scanned.join(F.broadcast(carried), "_range").select(
        *df.columns, F.when(F.col("_place") == 1, F.col("_end")).otherwise(F.col("_before")).alias("previous"),
        F.greatest("_high", "_top").alias("highest"))
