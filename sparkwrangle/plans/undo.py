"""Take back employee batches that should never have been loaded."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.plans import hr, loads
from sparkwrangle.plans.employee_load import EMPLOYEE_COLUMNS, resolve_employee_batches
from sparkwrangle.session import materialize, new_work_dir

VALUES = [c for c in EMPLOYEE_COLUMNS if c != "employee_id"]


@dataclass
class Undo:
    """Written results of taking a batch back."""
    employees: DataFrame  # the corrected table
    changes: DataFrame    # employees that vanish or get other values
    rejected: DataFrame   # batch_id of later batches that are no longer accepted


def loaded_rows(staged: DataFrame, stored: DataFrame, departments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that the load adds, with their batch_id; accepted batches), both written."""
    result = resolve_employee_batches(staged, stored, departments, written=True)
    rows = materialize(result.placed.drop("seq"), "loaded-rows")
    accepted = materialize(result.batches.where("accepted").select("batch_id"), "accepted-batches")
    result.release()
    return rows, accepted


def undo_batch(staged: DataFrame, stored: DataFrame, departments: DataFrame, batch_id: int | None = None,
               undone: Collection[int] = (), path: str | None = None) -> Undo:
    """Load ``staged`` again without one batch and compare the result with the load as it was.

    ``batch_id`` defaults to the first accepted batch; if there is none, nothing changes. ``undone``
    names batches taken back before, so taking one back twice changes nothing. The corrected table,
    the changes and the batches now rejected are written to folders under ``path``.
    """
    spark = staged.sparkSession
    path = path or new_work_dir(spark, "undo")
    staged = materialize(staged, "staged-employees").where(~F.col("batch_id").isin(list(undone)))
    before, accepted = loaded_rows(staged, stored, departments)
    if batch_id is None:
        batch_id = accepted.agg(F.min("batch_id")).first()[0]
    if batch_id is None or batch_id in undone:
        after, still = before, accepted
    else:
        after, still = loaded_rows(staged.where(F.col("batch_id") != batch_id), stored, departments)
    new = after.select("employee_id", F.struct(F.col("batch_id").alias("source_batch"), *VALUES).alias("new"))
    same = F.struct(*VALUES).eqNullSafe(F.struct(*[F.col(f"new.{c}") for c in VALUES]))
    gone = F.col("new").isNull()
    changes = before.join(new, "employee_id", "left").where(gone | ~same).select(
        "employee_id", F.when(gone, "removed").otherwise("replaced").alias("change"), "new.*")
    rejected = accepted.where(F.col("batch_id") != F.lit(batch_id)).join(still, "batch_id", "left_anti")
    written = {"employees": stored.select(*EMPLOYEE_COLUMNS).unionByName(after.select(*EMPLOYEE_COLUMNS)),
               "changes": changes, "rejected": rejected}
    for name, rows in written.items():
        rows.write.parquet(f"{path}/{name}")
    return Undo(**{name: spark.read.parquet(f"{path}/{name}") for name in written})


def undo_employee_batch(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Employees that vanish or get other values when a loaded batch (by default the first) is taken back."""
    return undo_batch(loads.staged_employee_feed(spark, tables_dir), hr.employees(spark, tables_dir),
                      hr.departments(spark, tables_dir), batch_id).changes
