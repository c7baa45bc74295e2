"""Keyed loads of the raw feeds into the stored tables, and their audit reports.

* employees: insert-only by id, batches in order, broken batches rejected whole;
* projects: upsert by exact name, last arrival wins, broken batches rejected whole;
* departments: upsert of one seed batch by exact name;
* employee-project bridge: first arrival per pair, unknown ids quarantined.

Loads write to a fresh folder under the session's checkpoint directory and
return the written table. The employee load keeps a commit log beside its
table, so a stopped load resumes at the first uncommitted batch and a rerun
of a finished load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.operators.keyed import first_per_key, keys_present, last_per_key, upsert
from sparkwrangle.plans import hr
from sparkwrangle.plans.employee_load import (EMPLOYEE_COLUMNS, resolve_employee_batches,
                                              summarize_bad_rows)
from sparkwrangle.plans.staging import (ASSIGNMENT_FEED_REQUIRED, conform_schema, employee_text_defects, project_text_defects, stage_employee_rows,
                                        stage_project_rows)
from sparkwrangle.session import materialize, new_work_dir, remove_made
from sparkwrangle.sources.tables import read_table
from sparkwrangle.sources.versioned import VersionedTable


# --- employees ----------------------------------------------------------------

class EmployeeLoader:
    """Applies typed employee batches to a versioned employees table.

    ``base`` is the stored table the load starts from; every call to
    :meth:`apply` commits the batches it is given that are newer than the last
    committed batch, as one version (rows added, rejected batches, counts).
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame, departments: DataFrame):
        self.table = VersionedTable(spark, root, base.select(*EMPLOYEE_COLUMNS))
        self.departments = departments

    def last_batch(self):
        last = self.table.last_commit()
        return None if last is None else last.get("last_batch")

    def pending(self, staged: DataFrame, through_batch=None) -> DataFrame:
        done = self.last_batch()
        pending_rows = staged if done is None else staged.where(F.col("batch_id") > F.lit(done))
        if through_batch is not None:
            pending_rows = pending_rows.where(F.col("batch_id") <= F.lit(through_batch))
        return pending_rows

    def apply(self, staged: DataFrame, through_batch=None) -> dict | None:
        """Commit every pending batch of ``staged`` (up to ``through_batch``)."""
        made: list = []
        pending_rows = materialize(self.pending(staged, through_batch)
                                   .select("batch_id", "seq", *EMPLOYEE_COLUMNS), "pending-employees", made)
        last = pending_rows.agg(F.max("batch_id")).first()[0]
        if last is None:
            remove_made(self.table.spark, made)
            return None
        current = self.table.read()
        prior = self.table.last_commit()
        rows_before = prior["rows_after"] if prior and "rows_after" in prior else current.count()
        result = resolve_employee_batches(pending_rows, current.select("employee_id"),
                                          self.departments.select("department_id"),
                                          written=True, made=made)
        rejected = summarize_bad_rows(result.bad_rows, pending_rows)
        version = self.table.next_version()
        self.table.write_side("batches", result.batches, version)
        self.table.write_side("rejected", rejected, version)
        record = self.table.commit(result.inserted, {
            "last_batch": int(last), "rows_before": rows_before, "rounds": result.rounds})
        result.release()
        return record

    def read(self) -> DataFrame:
        return self.table.read()

    def added(self) -> DataFrame:
        """The rows that all commits have added to the stored table."""
        return self.table.read_deltas(self.table.base)

    def preview(self, staged: DataFrame) -> DataFrame:
        """The rows that the pending batches would add, without committing them."""
        result = resolve_employee_batches(self.pending(staged), self.table.read().select("employee_id"),
                                          self.departments.select("department_id"))
        rows = materialize(result.inserted, "held-employees")
        result.release()
        return rows

    def batch_status(self) -> DataFrame:
        like = self.departments.sparkSession.createDataFrame([], "batch_id bigint, accepted boolean")
        return self.table.committed("batches", like)

    def rejected(self) -> DataFrame:
        like = self.departments.sparkSession.createDataFrame(
            [], "batch_id bigint, bad_rows bigint, first_bad_seq bigint, first_bad_index bigint, "
                "reason string")
        return self.table.committed("rejected", like)


def employee_loader(spark: SparkSession, tables_dir: str, root: str | None = None) -> EmployeeLoader:
    return EmployeeLoader(spark, root or new_work_dir(spark, "employees"),
                          hr.employees(spark, tables_dir), hr.departments(spark, tables_dir))


def upgrade_employee_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the employees with their current columns to a new location, whatever version wrote their files."""
    path = path or new_work_dir(spark, "upgraded-employees")
    hr.employees(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def staged_employee_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_employee_rows(read_table(spark, tables_dir, "employee_feed"))


def load_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the employee feed to the stored employees; return the written table."""
    loader = employee_loader(spark, tables_dir)
    loader.apply(staged_employee_feed(spark, tables_dir))
    return loader.read()


def find_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rejected employee batch: bad rows, the first one's seq and index, and why."""
    staged = staged_employee_feed(spark, tables_dir)
    emp = hr.employees(spark, tables_dir)
    result = resolve_employee_batches(staged, emp, hr.departments(spark, tables_dir))
    summary = materialize(summarize_bad_rows(result.bad_rows, staged), "bad-rows")
    result.release()
    return summary


def employee_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the employee load does with each feed batch.

    Per batch: distinct rows, rows with a NULL id, rows repeating an id sent
    earlier in the same batch, ids already stored, rows inserted, ids skipped
    because an earlier accepted batch inserted them, and whether the batch was
    accepted. A rejected batch inserts nothing.
    """
    staged = staged_employee_feed(spark, tables_dir)
    result = resolve_employee_batches(staged, hr.employees(spark, tables_dir), hr.departments(spark, tables_dir))
    report = materialize(result.report, "load-report")
    result.release()
    return report


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees before and after the employee load."""
    loader = employee_loader(spark, tables_dir)
    before = loader.read().count()
    loader.apply(staged_employee_feed(spark, tables_dir))
    after = loader.read().count()
    return spark.createDataFrame([(before, after)], "rows_before bigint, rows_after bigint")


def batch_quality(feed: DataFrame, staged: DataFrame, department_ids: DataFrame,
                  status: DataFrame) -> DataFrame:
    """Per batch: rows, distinct rows, unparseable texts, NULL keys, unknown departments, accepted.

    ``feed`` is the raw feed, ``staged`` its typed form and ``status`` the
    load's (batch_id, accepted). Unparseable texts are counted over all rows,
    NULL keys and unknown departments over distinct rows.
    """
    defects = employee_text_defects(feed).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("bad_salary_text").alias("bad_salary_text"),
        F.count_if("bad_date_text").alias("bad_date_text"))
    known = department_ids.select("department_id", F.lit(True).alias("_known"))
    distinct = (staged.dropDuplicates(["seq"])
                .join(known, "department_id", "left")
                .groupBy("batch_id").agg(
                    F.count(F.lit(1)).alias("distinct_rows"),
                    F.count_if(F.col("employee_id").isNull()).alias("null_keys"),
                    F.count_if(F.col("department_id").isNotNull() & F.col("_known").isNull())
                    .alias("unknown_departments")))
    return (defects.join(distinct, "batch_id").join(status, "batch_id", "left")
            .select("batch_id", "rows", "distinct_rows", "bad_salary_text", "bad_date_text",
                    "null_keys", "unknown_departments",
                    F.coalesce("accepted", F.lit(False)).alias("accepted")))


def batch_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts per employee feed batch and whether the load accepted it."""
    feed = read_table(spark, tables_dir, "employee_feed")
    staged = stage_employee_rows(feed)
    dept = hr.departments(spark, tables_dir)
    result = resolve_employee_batches(staged, hr.employees(spark, tables_dir), dept)
    quality = materialize(batch_quality(feed, staged, dept, result.batches), "batch-quality")
    result.release()
    return quality


def late_employee_rows(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 24 * 3600) -> DataFrame:
    """Per employee feed batch: distinct rows, rows received later than ``max_lag`` after
    extraction, and the largest lag in whole seconds."""
    feed = read_table(spark, tables_dir, "employee_feed",
                      ["seq", "batch_id", "received_at", "extracted_at"]).dropDuplicates(["seq"])
    lag_us = F.unix_micros("received_at") - F.unix_micros("extracted_at")
    lag_s = F.when(lag_us >= 0, F.floor(lag_us / 1_000_000)).otherwise(F.ceil(lag_us / 1_000_000))
    return feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag_us > F.lit(max_lag_seconds * 1_000_000)).alias("late_rows"),
        F.max(lag_s).cast("long").alias("max_lag_seconds"))


def ignored_feed_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows naming an already-stored id, with how many of their values differ."""
    staged = staged_employee_feed(spark, tables_dir).dropDuplicates(["seq"])
    stored = hr.employees(spark, tables_dir)
    compared = ["name", "position", "start_date", "salary", "department_id", "is_dirty"]
    s = staged.alias("f").join(stored.alias("s"), "employee_id")
    changed = sum((F.when(~F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}")), 1).otherwise(0)
                   for c in compared), F.lit(0))
    return s.select(F.col("f.seq").alias("seq"), "employee_id", changed.cast("int").alias("changed"))


def feed_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids sent on two or more distinct rows, with their distinct versions."""
    feed = read_table(spark, tables_dir, "employee_feed").where(F.col("employee_id").isNotNull())
    version = F.struct("name", "position", "start_date", "salary", "department_id", "is_dirty")
    per_id = feed.groupBy("employee_id").agg(
        F.count_distinct("seq").alias("sends"),
        F.min("seq").alias("first_seq"))
    # Distinct versions, counted exactly: NULL fields compare equal inside a struct.
    versions = (feed.select("employee_id", version.alias("v")).distinct()
                .groupBy("employee_id").agg(F.count(F.lit(1)).alias("versions")))
    stored = hr.employees(spark, tables_dir).select("employee_id", F.lit(True).alias("_stored"))
    return (per_id.where(F.col("sends") >= 2).join(versions, "employee_id")
            .join(stored, "employee_id", "left")
            .select("employee_id", "sends", "versions", "first_seq",
                    F.coalesce("_stored", F.lit(False)).alias("in_stored")))


# --- projects -------------------------------------------------------------------

PROJECT_REQUIRED = ["project_name", "project_type", "start_date", "budget"]


def project_bad_rows(staged: DataFrame) -> DataFrame:
    """Distinct staged rows with a NULL required value, with the first such column."""
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in PROJECT_REQUIRED])
    return (staged.dropDuplicates(["seq"]).withColumn("reason", reason)
            .where(F.col("reason").isNotNull()).select("batch_id", "seq", "reason"))


def project_bad_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rejected project batch: distinct bad rows, the first bad seq and why."""
    return rejected_project_batches(stage_project_rows(read_table(spark, tables_dir, "project_feed")))


def rejected_project_batches(staged: DataFrame) -> DataFrame:
    """Typed project rows to one row per batch that has a bad one."""
    return project_bad_rows(staged).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("bad_rows"), F.min("seq").alias("first_bad_seq"),
        F.min_by("reason", "seq").alias("reason"))


def project_winners(staged: DataFrame) -> DataFrame:
    """Last accepted arrival per project name (batch order, then seq)."""
    rejected = project_bad_rows(staged).select("batch_id").distinct()
    accepted = staged.join(rejected, "batch_id", "left_anti")
    return last_per_key(accepted, "project_name", ["batch_id", "seq"])


def upsert_projects(target: DataFrame, staged: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Merge typed project batches into ``target`` by exact name; no new project gets an id in ``taken``."""
    winners = project_winners(staged).select("project_name", "seq", "project_type", "start_date",
                                             "end_date", "budget")
    return upsert(target.select(*hr.PROJECT_COLUMNS), winners, "project_name", "project_id", "seq", taken=taken)


def load_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the project feed into projects; write the table to a new location."""
    staged = stage_project_rows(read_table(spark, tables_dir, "project_feed"))
    merged = upsert_projects(hr.projects(spark, tables_dir), staged)
    path = new_work_dir(spark, "projects")
    merged.write.parquet(path)
    return spark.read.parquet(path)


# --- departments ------------------------------------------------------------

def seed_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the department seed batch by exact name; write the merged table anew."""
    path = new_work_dir(spark, "departments")
    merge_departments(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def merge_departments(spark: SparkSession, tables_dir: str, taken: DataFrame | None = None) -> DataFrame:
    """The stored departments with the seed batch applied; no new department gets an id in ``taken``.

    The whole batch is rejected (the table is unchanged) when any row lacks a
    name, location or budget.
    """
    target = hr.departments(spark, tables_dir)
    feed = read_table(spark, tables_dir, "department_feed",
                      ["seq", "department_name", "location", "budget"])
    broken = feed.where(F.col("department_name").isNull() | F.col("location").isNull()
                        | F.col("budget").isNull()).limit(1).count() > 0
    return target if broken else upsert(target, feed, "department_name", "department_id", "seq", taken=taken)


# --- assignments ------------------------------------------------------------

def classify_assignments(feed: DataFrame, employee_ids: DataFrame, project_ids: DataFrame) -> DataFrame:
    """Distinct feed rows with missing_employee / missing_project flags.

    Repeated pairs are reduced first, so the joins see each distinct row
    once; both joins are on single keys, and the skewed project key is split
    by adaptive execution when one project holds a large share of the rows.
    """
    rows = feed.dropDuplicates(["seq"])
    emp = keys_present(employee_ids, rows, "employee_id").withColumn("_emp", F.lit(True))
    proj = keys_present(project_ids, rows, "project_id").withColumn("_proj", F.lit(True))
    flagged = rows.join(emp, "employee_id", "left").join(proj, "project_id", "left")
    return flagged.select(
        "seq", "employee_id", "project_id", "role_on_project", "assigned_at",
        F.col("_emp").isNull().alias("missing_employee"),
        F.col("_proj").isNull().alias("missing_project"))


def employee_pairs(feed: DataFrame, employee_ids: DataFrame) -> DataFrame:
    """(employee, project) pairs of known employees with the role of their lowest-seq row.

    The pairs are formed before any join, so that a project with a large share of the rows
    is spread over its employees and never gathered in one task.
    """
    first = first_per_key(feed.select("seq", "employee_id", "project_id", "role_on_project"),
                          ["employee_id", "project_id"], "seq")
    return first.join(employee_ids.select("employee_id"), "employee_id", "left_semi").select(
        "employee_id", "project_id", "role_on_project")


def loaded_assignments(feed: DataFrame, employee_ids: DataFrame, project_ids: DataFrame) -> DataFrame:
    """Known (employee, project) pairs with the role of their lowest-seq row."""
    return employee_pairs(feed, employee_ids).join(project_ids.select("project_id"), "project_id", "left_semi") \
        .select("employee_id", "project_id", "role_on_project")


def assignment_inputs(spark: SparkSession, tables_dir: str):
    feed = conform_schema(read_table(spark, tables_dir, "assignment_feed"), ASSIGNMENT_FEED_REQUIRED)
    return feed, hr.employees(spark, tables_dir), hr.projects(spark, tables_dir)


def load_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the assignment feed into the bridge table, quarantining unknown ids.

    Writes the bridge and the quarantined rows (with their reasons) under a
    new folder and returns the bridge as written.
    """
    return write_assignments(*assignment_inputs(spark, tables_dir), new_work_dir(spark, "employee_projects"))


def write_assignments(feed: DataFrame, emp: DataFrame, proj: DataFrame, path: str) -> DataFrame:
    """Write the bridge and the quarantined rows of a typed feed under ``path``; return the bridge."""
    loaded_assignments(feed, emp, proj).write.parquet(f"{path}/bridge")
    quarantine = classify_assignments(feed, emp, proj).where("missing_employee OR missing_project")
    quarantine.write.parquet(f"{path}/quarantine")
    return feed.sparkSession.read.parquet(f"{path}/bridge")


def check_foreign_keys_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct assignment rows whose employee or project is NULL or unknown."""
    feed, emp, proj = assignment_inputs(spark, tables_dir)
    return (classify_assignments(feed, emp, proj).where("missing_employee OR missing_project")
            .select("seq", "employee_id", "project_id", "missing_employee", "missing_project"))


def project_batch_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project feed batch: rows, distinct rows, unparseable texts, missing required values,
    names already stored, and whether the upsert accepts the batch.

    Unparseable texts are counted over all rows (non-NULL text that gives
    NULL, an out-of-range budget included); the rest over distinct rows.
    """
    feed = read_table(spark, tables_dir, "project_feed")
    staged = stage_project_rows(feed)
    text = project_text_defects(feed).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("bad_budget_text").alias("bad_budget_text"),
        F.count_if("bad_date_text").alias("bad_date_text"))
    stored = hr.projects(spark, tables_dir).select("project_name", F.lit(True).alias("_stored"))
    distinct = staged.dropDuplicates(["seq"]).join(stored, "project_name", "left")
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(True)) for c in PROJECT_REQUIRED], F.lit(False))
    per = distinct.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(missing).alias("missing_required"),
        F.count_if(F.col("_stored").isNotNull()).alias("stored_names"))
    return text.join(per, "batch_id").select(
        "batch_id", "rows", "distinct_rows", "bad_budget_text", "bad_date_text", "missing_required",
        "stored_names", (F.col("missing_required") == 0).alias("accepted"))


def project_feed_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project feed batch: distinct rows, those that name a stored project, and how many of
    these differ from it in budget or dates (a missing value differs from any other).

    Every batch is compared with the stored projects, so an upsert can be judged before it runs.
    """
    compared = ["budget", "start_date", "end_date"]
    stored = first_per_key(hr.projects(spark, tables_dir).select("project_name", "project_id", *compared),
                           "project_name", "project_id")
    old = stored.select("project_name", F.struct(*compared).alias("old"))
    rows = stage_project_rows(read_table(spark, tables_dir, "project_feed")).dropDuplicates(["seq"]) \
        .select("batch_id", "project_name", *compared).join(old, "project_name", "left")
    update = F.col("old").isNotNull()
    changed = {c: update & ~F.col(c).eqNullSafe(F.col("old")[c]) for c in compared}
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(update).alias("updates"),
        *[F.count_if(changed[c]).alias(f"changed_{c}") for c in compared],
        F.count_if(changed["budget"] | changed["start_date"] | changed["end_date"]).alias("changed_rows"))
