"""Keyed operators: first/last row per key, insert-ignore, upsert, dense numbering.

Spark has no row order, so every order-dependent choice takes an explicit
ordering column (an arrival sequence). "First per key" is a ``min_by``
aggregate, which Spark combines map-side: a key holding a third of all rows
still sends only one partial row per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwrangle.session import checkpoint_root, materialize


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _pick_per_key(df: DataFrame, keys, order, pick) -> DataFrame:
    keys = _names(keys)
    order = _names(order)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    rank = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(pick(row, rank).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """The row with the smallest ``order`` for each key (first arrival wins)."""
    return _pick_per_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys, order) -> DataFrame:
    """The row with the largest ``order`` for each key (last arrival wins)."""
    return _pick_per_key(df, keys, order, F.max_by)


def number_rows(df: DataFrame, order: str | Sequence[str], target: str = "row_number",
                start: int | Column = 1) -> DataFrame:
    """Dense 1-based (or ``start``-based) numbers in ``order``, computed in parallel.

    The rows are range-partitioned and sorted, tagged with their position in
    their partition and checkpointed, so the partition layout is fixed before
    the per-partition counts are taken. Each row's number is then
    ``start + rows in earlier partitions + its position``. Only one row per
    partition reaches the offset table; no task ever sees all rows, unlike a
    window without PARTITION BY. ``order`` should be unique for the numbers
    to be reproducible.
    """
    order = _names(order)
    checkpoint_root(df.sparkSession)
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = materialize(tagged, "numbered")
    tagged = tagged.withColumns({
        "_part": F.shiftright("_mid", 33),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_part.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    begin = start if isinstance(start, Column) else F.lit(start)
    # One row per partition: bounded by the partition count, safe to broadcast.
    out = tagged.join(F.broadcast(offsets), "_part")
    number = begin + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")
    return out.withColumn(target, number).drop("_mid", "_part", "_pos", "_offset")


def insert_ignore(target: DataFrame, batch: DataFrame, keys, order) -> DataFrame:
    """Add batch rows whose key the target lacks; the first batch row per key wins.

    ``batch`` must have the target's columns plus ``order``. Existing rows are
    never changed.
    """
    keys = _names(keys)
    first = first_per_key(batch, keys, order)
    new = first.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert(target: DataFrame, batch: DataFrame, key: str, id_column: str, order: str,
           id_floor: Column | None = None, taken: DataFrame | None = None) -> DataFrame:
    """Insert new keys and overwrite existing ones; the last batch row per key wins.

    The winning row replaces every non-id column, NULLs included (no merge
    with the old values). An existing key keeps its id; new keys get dense
    ids after the current maximum (or after ``id_floor`` when it is larger,
    for a target that is only part of a table), in order of their winning
    arrival. Ids in ``taken`` (one column) are passed over, so that rows of
    other tables that refer to them don't join a new key by accident.
    """
    value_cols = [c for c in target.columns if c not in (key, id_column)]
    last = last_per_key(batch.select(key, order, *value_cols), key, order)
    merged = target.alias("t").join(last.alias("b"), key, "full_outer")
    in_batch = F.col(f"b.{order}").isNotNull()
    kept = merged.select(
        F.col(f"t.{id_column}").alias(id_column), F.col(key),
        *[F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in value_cols],
        F.col(f"b.{order}").alias("_order"))
    existing = kept.where(F.col(id_column).isNotNull()).drop("_order")
    fresh = kept.where(F.col(id_column).isNull()).drop(id_column)
    id_type = target.schema[id_column].dataType
    base = target.select(F.coalesce(F.max(id_column), F.lit(0)).cast("long")).scalar()
    if id_floor is not None:
        base = F.greatest(base, F.coalesce(id_floor.cast("long"), F.lit(0)))
    if taken is None:
        numbered = number_rows(fresh, "_order", target="_id", start=base + F.lit(1))
    else:
        numbered = number_rows(fresh, "_order", target="_place")
        numbered = numbered.join(free_ids(target.sparkSession, base, numbered.count(), taken), "_place").drop("_place")
    numbered = numbered.withColumn(id_column, F.col("_id").cast(id_type)).drop("_id", "_order")
    return existing.unionByName(numbered.select(*existing.columns)).select(*target.columns)


def free_ids(spark: SparkSession, base: Column, count: int, taken: DataFrame) -> DataFrame:
    """The first ``count`` ids above ``base`` that are not in ``taken``, as (_place from 1, _id)."""
    ids = taken.select(F.col(taken.columns[0]).cast("long").alias("_id")).where(F.col("_id") > base).distinct()
    used, floor = ids.agg(F.count("*"), F.max(base)).first()
    floor = floor if floor is not None else spark.range(1).select(base).first()[0]
    # Among so many ids in a row, at least ``count`` are free.
    ahead = spark.range(floor + 1, floor + 1 + count + used).withColumnRenamed("id", "_id")
    return number_rows(ahead.join(ids, "_id", "left_anti"), "_id", target="_place").where(F.col("_place") <= count)


def add_column_default(df: DataFrame, name: str, default, data_type: str) -> DataFrame:
    """Add a column with a default if it is absent; an existing column is left alone.

    Old rows take the default, as a column added with a DEFAULT does.
    """
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(default).cast(data_type))


def keys_present(table: DataFrame, probe: DataFrame, keys) -> DataFrame:
    """The distinct ``keys`` of ``table`` that also occur in ``probe``.

    A semi join on the probe's distinct keys: when the probe (one micro-batch,
    one feed) is small next to the table, adaptive execution broadcasts the
    probe's keys and the table is scanned once instead of shuffled.
    """
    keys = _names(keys)
    wanted = probe.select(*keys).distinct()
    return table.select(*keys).join(wanted, keys, "left_semi").distinct()
