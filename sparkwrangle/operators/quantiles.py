"""Exact quantiles by linear interpolation, for columns of any size.

``percentile`` keeps every distinct value of a group in one buffer, which is
fine for a bounded domain (whole salaries in a range) but not for ids. This
operator instead finds the values at the needed ranks from a distributed sort:

1. count each distinct (group, value);
2. range-partition and sort those counts, and checkpoint them so the layout
   is fixed;
3. per partition and group, total the counts; a running total over those
   per-partition totals (one row per partition and group) gives each
   partition's starting rank;
4. a running sum inside each partition gives every value's rank interval;
5. the values whose interval holds the target ranks are interpolated.

No task holds more than one range partition of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwrangle.session import checkpoint_root, materialize


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """One row per group: the interpolated quantile for each probability.

    A quantile at ``p`` sits at 0-based rank ``(n - 1) * p``; between two
    ranks it interpolates linearly (1, 2, 3, 4 give 1.75, 2.5, 3.25).
    NULL values are ignored; a group with no values gets no row.
    """
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    checkpoint_root(df.sparkSession)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("_cnt")))
    tagged = (counts.repartitionByRange(group, value).sortWithinPartitions(group, value)
              .withColumn("_part", F.spark_partition_id()))
    tagged = materialize(tagged, "ranked")
    part_totals = tagged.groupBy("_part", group).agg(F.sum("_cnt").alias("_tot"))
    offsets = part_totals.select(
        "_part", group,
        F.coalesce(F.sum("_tot").over(Window.partitionBy(group).orderBy("_part")
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    sizes = part_totals.groupBy(group).agg(F.sum("_tot").alias("_n"))
    running = F.sum("_cnt").over(Window.partitionBy("_part", group).orderBy(value)
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (tagged.withColumn("_run", running).join(offsets, ["_part", group])
              .select(group, F.col(value).cast("double").alias("_v"),
                      (F.col("_offset") + F.col("_run") - F.col("_cnt")).alias("_start"),
                      (F.col("_offset") + F.col("_run")).alias("_end")))
    targets = sizes.select(group, F.inline(F.array(*[
        F.struct(F.lit(i).alias("_i"),
                 ((F.col("_n") - 1) * F.lit(p)).alias("_pos"))
        for i, p in enumerate(probs)])))
    targets = targets.select(group, "_i", "_pos", F.floor("_pos").alias("_lo"), F.ceil("_pos").alias("_hi"))
    lo = ranked.alias("r").join(targets.alias("t"), group).where(
        (F.col("t._lo") >= F.col("r._start")) & (F.col("t._lo") < F.col("r._end")))
    lo = lo.select(group, "_i", "_pos", "_lo", "_hi", F.col("_v").alias("_vlo"))
    hi = ranked.alias("r").join(targets.alias("t"), group).where(
        (F.col("t._hi") >= F.col("r._start")) & (F.col("t._hi") < F.col("r._end")))
    hi = hi.select(group, "_i", F.col("_v").alias("_vhi"))
    both = lo.join(hi, [group, "_i"])
    q = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_pos") - F.col("_lo"))
    per = both.groupBy(group).agg(*[F.max(F.when(F.col("_i") == i, q)).alias(n)
                                    for i, n in enumerate(names)])
    return per
