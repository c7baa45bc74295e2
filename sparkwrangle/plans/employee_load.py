"""Batch-ordered insert-only load of raw employee batches.

Rules, applied to batches in ascending batch_id:

* a row is skipped when its employee_id is already stored, or was inserted
  by an earlier accepted batch, or sits on a lower-seq row of its own batch;
* a batch is rejected whole when any row has a NULL employee_id or any kept
  row has a department_id that no department has.

Applying batches one by one would be a loop of thousands of Spark jobs.
Instead the load is resolved set-based. Only one kind of row makes a batch
depend on its predecessors: a kept-looking row with an unknown department,
whose id also appears in an earlier batch (it is skipped if, and only if,
one of those earlier batches was accepted). Every other batch is decided at
once. The dependent ones are settled by a fixpoint over a table that holds
only those rows: each round decides at least the earliest undecided batch,
and in practice one or two rounds settle all of them. Per id only the
earliest accepted and earliest undecided batch are kept, so an id sent in
many batches never produces pairs of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.operators.keyed import first_per_key, keys_present
from sparkwrangle.session import checkpoint_root, materialize, remove_made

EMPLOYEE_COLUMNS = ["employee_id", "name", "position", "start_date", "salary",
                    "department_id", "is_dirty"]

ACCEPTED, REJECTED, UNDECIDED = "accepted", "rejected", "undecided"


@dataclass
class EmployeeLoadResult:
    batches: DataFrame   # batch_id, accepted
    inserted: DataFrame  # the seven employee columns, one row per new id
    bad_rows: DataFrame  # batch_id, seq, reason (distinct bad rows)
    rounds: int
    cached: DataFrame | None = None
    made: list | None = None
    report: DataFrame | None = None  # per batch: what happened to its rows
    placed: DataFrame | None = None  # the inserted rows with the batch_id and seq they came with

    def release(self) -> None:
        """Drop the cached intermediate and delete the folders the resolution wrote.

        Call it only after the results have been written: they read from both.
        """
        if self.cached is None:
            return
        spark = self.cached.sparkSession
        self.cached.unpersist()
        if self.made:
            remove_made(spark, self.made)


def resolve_employee_batches(staged: DataFrame, existing_ids: DataFrame,
                             department_ids: DataFrame, written: bool = False, made: list | None = None) -> EmployeeLoadResult:
    """Decide every batch of ``staged`` and the rows the accepted ones insert.

    ``staged`` is the typed feed (seq, batch_id and the employee columns);
    ``existing_ids`` holds the ids already in the table; ``department_ids`` the
    valid department ids. ``written`` says ``staged`` is already a written
    table (see :func:`~sparkwrangle.session.materialize`); folders written here
    are added to ``made``.
    """
    spark = staged.sparkSession
    checkpoint_root(spark)
    made = [] if made is None else made
    # Batches are decided on keys alone; names and other values are fetched for inserted rows only.
    rows = staged
    staged = rows.select("batch_id", "seq", "employee_id", "department_id")
    if not written:
        # Typed once: every branch below reads the written keys instead of re-parsing text.
        staged = materialize(staged, "staged-employees", made)
    ids = existing_ids.select("employee_id")
    depts = department_ids.select("department_id")

    batches = staged.groupBy("batch_id").agg(
        F.bool_or(F.col("employee_id").isNull()).alias("null_key"))

    # The first row of each id in each batch: the only row of that id the batch can keep.
    keyed = staged.where(F.col("employee_id").isNotNull())
    candidates = first_per_key(keyed, ["batch_id", "employee_id"], "seq")
    # Only stored ids that this feed sends matter: reduce the stored side with a semi
    # join on the feed's ids first, so a small batch against a large table is a probe
    # of the table (the feed's id set can be broadcast) rather than a shuffle of it.
    known = keys_present(ids, keyed, "employee_id")
    # Reused by three branches below; kept (memory, then disk) until the caller releases it.
    new_rows = candidates.join(known, "employee_id", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)

    orphans = (new_rows.where(F.col("department_id").isNotNull())
               .join(depts, "department_id", "left_anti")
               .select("batch_id", "employee_id", "seq"))
    orphans = materialize(orphans, "orphans", made)
    decided_now = orphans.isEmpty()

    def settle(df: DataFrame) -> DataFrame:
        return df if decided_now else materialize(df, "load-state", made)

    orphan_ids = orphans.select("employee_id").distinct()
    appearances = settle(new_rows.join(orphan_ids, "employee_id", "left_semi")
                         .select("employee_id", "batch_id")
                         .join(batches, "batch_id"))

    dependent = settle(orphans.select("batch_id").distinct().join(batches, "batch_id")
                       .select("batch_id", F.when(F.col("null_key"), F.lit(REJECTED))
                               .otherwise(F.lit(UNDECIDED)).alias("status")))

    def evaluate(status: DataFrame) -> DataFrame:
        seen = (appearances.join(status, "batch_id", "left")
                .withColumn("status", F.coalesce(
                    F.col("status"),
                    F.when(F.col("null_key"), F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)))))
        per_id = seen.groupBy("employee_id").agg(
            F.min(F.when(F.col("status") == ACCEPTED, F.col("batch_id"))).alias("first_accepted"),
            F.min(F.when(F.col("status") == UNDECIDED, F.col("batch_id"))).alias("first_undecided"))
        rows = orphans.join(per_id, "employee_id", "left")
        skipped = F.coalesce(F.col("first_accepted") < F.col("batch_id"), F.lit(False))
        maybe = F.coalesce(F.col("first_undecided") < F.col("batch_id"), F.lit(False))
        return rows.select("batch_id", "employee_id", "seq",
                           skipped.alias("skipped"), (~skipped & ~maybe).alias("bad"))

    # The earliest undecided batch has no undecided one before it, so each round settles one at least.
    rounds = 0
    status = dependent
    while not decided_now:
        undecided = status.where(F.col("status") == UNDECIDED).count()
        if undecided == 0:
            break
        rounds += 1
        verdict = evaluate(status).groupBy("batch_id").agg(
            F.bool_or("bad").alias("any_bad"), F.bool_and("skipped").alias("all_skipped"))
        status = (status.join(verdict, "batch_id", "left").select(
            "batch_id",
            F.when(F.col("status") != UNDECIDED, F.col("status"))
            .when(F.col("any_bad"), F.lit(REJECTED))
            .when(F.col("all_skipped"), F.lit(ACCEPTED))
            .otherwise(F.lit(UNDECIDED)).alias("status")))
        status = materialize(status, "load-status", made)

    decided = (batches.join(status, "batch_id", "left").select(
        "batch_id",
        F.coalesce(F.col("status") == ACCEPTED, ~F.col("null_key")).alias("accepted")))

    accepted_rows = new_rows.join(decided.where("accepted").select("batch_id"), "batch_id", "left_semi")
    inserted_from = first_per_key(accepted_rows.select("batch_id", "seq", "employee_id"), "employee_id", "batch_id")
    # A row sent twice has one seq; the join's partitioning serves the removal of its copies.
    place = ["seq", "batch_id", "employee_id"]
    placed = (rows.join(inserted_from.select(*place), place, "left_semi")
              .dropDuplicates(place).select("batch_id", "seq", *EMPLOYEE_COLUMNS))

    null_rows = (staged.where(F.col("employee_id").isNull()).select("batch_id", "seq")
                 .dropDuplicates(["seq"]).withColumn("reason", F.lit("null_key")))
    orphan_bad = (evaluate(status).where("bad").select("batch_id", "seq")
                  .withColumn("reason", F.lit("unknown_department")))
    bad_rows = null_rows.unionByName(orphan_bad)
    report = _load_report(staged, candidates, new_rows, decided, inserted_from)
    return EmployeeLoadResult(decided, placed.select(*EMPLOYEE_COLUMNS), bad_rows, rounds, new_rows, made, report, placed)


def _load_report(staged: DataFrame, candidates: DataFrame, new_rows: DataFrame, decided: DataFrame,
                 inserted_from: DataFrame) -> DataFrame:
    """Per batch: distinct rows, NULL keys, repeated ids, stored ids, inserted and skipped rows."""
    rows = staged.dropDuplicates(["seq"]).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("employee_id").isNull()).alias("null_keys"))
    firsts = candidates.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_ids"))
    fresh = new_rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_new"))
    added = inserted_from.groupBy("batch_id").agg(F.count(F.lit(1)).alias("inserted"))
    out = (rows.join(decided, "batch_id").join(firsts, "batch_id", "left")
           .join(fresh, "batch_id", "left").join(added, "batch_id", "left").na.fill(0))
    return out.select(
        "batch_id", "distinct_rows", "null_keys",
        (F.col("distinct_rows") - F.col("null_keys") - F.col("_ids")).alias("repeated_ids"),
        (F.col("_ids") - F.col("_new")).alias("stored_ids"),
        F.col("inserted").cast("long").alias("inserted"),
        F.when(F.col("accepted"), F.col("_new") - F.col("inserted")).otherwise(F.lit(0)).cast("long")
        .alias("inserted_earlier"),
        "accepted")


def summarize_bad_rows(bad_rows: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per batch with a bad row: count, first bad seq, its index and reason.

    The index is the first bad row's zero-based place among its batch's
    distinct rows in seq order.
    """
    summary = bad_rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("bad_rows"),
        F.min("seq").alias("first_bad_seq"),
        F.min_by("reason", "seq").alias("reason"))
    seqs = staged.select("batch_id", "seq").distinct()
    before = (seqs.join(summary.select("batch_id", "first_bad_seq"), "batch_id")
              .where(F.col("seq") < F.col("first_bad_seq"))
              .groupBy("batch_id").agg(F.count(F.lit(1)).alias("first_bad_index")))
    return summary.join(before, "batch_id", "left").select(
        "batch_id", "bad_rows", "first_bad_seq",
        F.coalesce("first_bad_index", F.lit(0)).cast("long").alias("first_bad_index"), "reason")
