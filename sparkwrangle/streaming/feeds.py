"""Streaming loads and running feed reports built on ``foreachBatch``.

Each micro-batch is handed to the same set-based code as the batch jobs and
written to a folder of its own, or committed with a record of the last batch
applied. Spark's checkpoint records which input files were consumed; a
micro-batch replayed after a failure overwrites its folder or is recognised by
the record, so a restarted query neither loses nor repeats a batch. What
earlier triggers have seen is known to Spark's state store, which is part of
the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.operators.keyed import first_per_key, last_per_key, upsert
from sparkwrangle.plans.hr import PROJECT_COLUMNS
from sparkwrangle.plans.loads import EmployeeLoader, classify_assignments, project_winners
from sparkwrangle.plans.staging import employee_text_defects, stage_employee_rows, stage_project_rows
from sparkwrangle.session import materialize
from sparkwrangle.sources.versioned import VersionedTable


def read_feed_stream(spark: SparkSession, tables_dir: str, name: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Stream feed ``name``: ``<name>.parquet`` under tables_dir, a file or a folder of files.

    The path is a pattern that only this name matches, because a stream's source may be a
    pattern or a folder but not a single file.
    """
    path = tables_dir.rstrip("/")
    schema = spark.read.parquet(f"{path}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{path}/{name}.parque[t]")


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler(df, epoch_id)`` and stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- whole batches from any cut of the stream -------------------------------

class WholeBatches:
    """Hands only complete feed batches to ``apply``, however triggers cut the feed.

    Batches arrive in ascending batch_id, so once a row of a later batch has
    arrived every earlier batch is complete. Each trigger applies the batches
    below the newest batch seen and holds back the newest one (written as a
    snapshot, with the trigger's epoch) until a later trigger. It stays held when a
    run ends, as more of it may come; readers of the table add it with :meth:`held_rows`.
    ``apply`` must skip batches it already committed,
    which makes a replayed trigger harmless.
    """

    def __init__(self, spark: SparkSession, root: str, apply, like: DataFrame):
        self.spark = spark
        self.held = VersionedTable(spark, root)
        self.apply = apply
        self.like = like

    def held_rows(self) -> DataFrame:
        last = self.held.last_commit()
        if last is None or last.get("rows", 0) == 0:
            return self.like.limit(0)
        return self.spark.read.parquet(f"{self.held.root}/data/v={last['version']}")

    def handle(self, batch: DataFrame, epoch_id: int) -> None:
        if (self.held.last_commit() or {"epoch": -1})["epoch"] >= epoch_id:
            return  # a replay
        rows = self.held_rows().unionByName(batch.select(*self.like.columns))
        newest = rows.agg(F.max("batch_id")).first()[0]
        if newest is None:
            return
        self.apply(rows.where(F.col("batch_id") < F.lit(newest)))
        self.held.commit(rows.where(F.col("batch_id") == F.lit(newest)), {"epoch": epoch_id})


# --- employees --------------------------------------------------------------

def stream_employees(spark: SparkSession, stream: DataFrame, loader: EmployeeLoader,
                     checkpoint: str) -> DataFrame:
    """Run the employee stream to the end of its input; return the loaded table."""
    return loader.table.base.unionByName(stream_new_employees(spark, stream, loader, checkpoint))


def stream_new_employees(spark: SparkSession, stream: DataFrame, loader: EmployeeLoader,
                         checkpoint: str) -> DataFrame:
    """Run the employee stream to the end of its input; return the rows it has added.

    The newest batch is not committed, since more of it may come in a later run, but its
    rows are part of the result as they would be loaded now.
    """
    like = spark.createDataFrame([], stream.schema)
    batches = WholeBatches(spark, f"{checkpoint}-held", lambda rows: loader.apply(stage_employee_rows(rows)),
                           like)
    run_to_end(stream, batches.handle, checkpoint)
    return loader.added().unionByName(loader.preview(stage_employee_rows(batches.held_rows())))


# --- projects ---------------------------------------------------------------

class ProjectSnapshots:
    """The projects table as the stored table plus committed change sets.

    Each trigger writes only the projects it changed or added, tagged with its
    version, and the table is read as the latest version of each name; a
    trigger costs the size of its changes, not of the table. Existing ids never
    change and new names get ids after the largest id so far.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame):
        self.spark = spark
        self.table = VersionedTable(spark, root)
        self.base = base.select(*PROJECT_COLUMNS)
        self.like = self.base.limit(0).withColumn("_v", F.lit(0).cast("long"))

    def current(self) -> DataFrame:
        rows = self.base.withColumn("_v", F.lit(0).cast("long"))
        rows = rows.unionByName(self.table.read_deltas(self.like))
        return last_per_key(rows, "project_name", "_v").drop("_v")

    def last_batch(self):
        last = self.table.last_commit()
        return None if last is None else last.get("last_batch")

    def pending(self, staged: DataFrame) -> DataFrame:
        done = self.last_batch()
        return staged if done is None else staged.where(F.col("batch_id") > F.lit(done))

    def changes(self, pending_rows: DataFrame) -> DataFrame:
        """The projects that the pending batches change or add."""
        winners = project_winners(pending_rows).select(
            "project_name", "seq", "project_type", "start_date", "end_date", "budget")
        current = self.current()
        touched = current.join(winners.select("project_name"), "project_name", "left_semi")
        floor = current.select(F.max("project_id")).scalar()
        return upsert(touched, winners, "project_name", "project_id", "seq", id_floor=floor)

    def preview(self, staged: DataFrame) -> DataFrame:
        """The table as it would be with the pending batches, which are not committed."""
        changed = materialize(self.changes(self.pending(staged)), "held-projects")
        return self.current().join(changed.select("project_name"), "project_name", "left_anti") \
            .unionByName(changed)

    def apply(self, staged: DataFrame) -> None:
        pending_rows = self.pending(staged)
        last = pending_rows.agg(F.max("batch_id")).first()[0]
        if last is None:
            return
        changed = self.changes(pending_rows)
        self.table.commit(changed.withColumn("_v", F.lit(self.table.next_version()).cast("long")), {"last_batch": int(last)})


def stream_projects(spark: SparkSession, stream: DataFrame, store: ProjectSnapshots,
                    checkpoint: str) -> DataFrame:
    """Run the project stream to the end of its input; return the projects table.

    The newest batch is part of the result, but stays uncommitted until a later one comes.
    """
    like = spark.createDataFrame([], stream.schema)
    batches = WholeBatches(spark, f"{checkpoint}-held", lambda rows: store.apply(stage_project_rows(rows)),
                           like)
    run_to_end(stream, batches.handle, checkpoint)
    return store.preview(stage_project_rows(batches.held_rows()))


# --- assignments ------------------------------------------------------------

def stream_assignments(stream: DataFrame, root: str, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Run the assignment stream to the end of its input; return the bridge.

    Rows of known employees and projects are written under ``root`` as known, the others as
    quarantine. The bridge takes the lowest-seq row per pair over all triggers, so the result does
    not depend on arrival order.
    """
    def sort_out(batch: DataFrame) -> dict[str, DataFrame]:
        rows = classify_assignments(batch, employees, projects)
        held = F.col("missing_employee") | F.col("missing_project")
        return {"known": rows.where(~held).select("seq", "employee_id", "project_id", "role_on_project"),
                "quarantine": rows.where(held)}

    known = written_by_epoch(stream, root, sort_out)["known"]
    return first_per_key(known, ["employee_id", "project_id"], "seq").select("employee_id", "project_id", "role_on_project")


# --- running reports --------------------------------------------------------

def written_by_epoch(stream: DataFrame, root: str, outputs) -> dict[str, DataFrame]:
    """Run a stream to the end of its input and write what ``outputs`` makes of each trigger's rows.

    ``outputs`` returns DataFrames by name. Each trigger has a folder of its own for each of them,
    which a replay overwrites, so nothing is lost or repeated. Returns all that was written, by name.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, epoch_id: int) -> None:
        for name, rows in outputs(batch).items():
            rows.write.mode("overwrite").parquet(f"{root}/{name}/epoch={epoch_id}")

    nothing = spark.createDataFrame([], stream.schema)
    handle(nothing, -1)  # gives every output its columns, also without input
    run_to_end(stream, handle, f"{root}/checkpoint")
    return {name: spark.read.parquet(f"{root}/{name}").drop("epoch") for name in outputs(nothing)}


def quality_counts(stream: DataFrame, root: str, departments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quality counts per batch of the employee feed, and the distinct rows' keys, while the feed streams in.

    All rows count for texts that don't parse. The other counts take each seq once: Spark's state
    store knows the ones that earlier triggers have seen, so no trigger reads old rows again.
    """
    known = departments.select("department_id", F.lit(True).alias("_known"))

    def texts(batch: DataFrame) -> dict[str, DataFrame]:
        return {"texts": employee_text_defects(batch).groupBy("batch_id").agg(
            F.count("*").alias("rows"), F.count_if("bad_salary_text").alias("bad_salary_text"),
            F.count_if("bad_date_text").alias("bad_date_text"))}

    def keys(batch: DataFrame) -> dict[str, DataFrame]:
        return {"keys": stage_employee_rows(batch)}

    texts_seen = written_by_epoch(stream, f"{root}/all-rows", texts)["texts"]
    distinct = written_by_epoch(stream.dropDuplicates(["seq"]), f"{root}/distinct-rows", keys)["keys"]
    unknown = F.col("department_id").isNotNull() & F.col("_known").isNull()
    per_batch = distinct.join(known, "department_id", "left").groupBy("batch_id").agg(
        F.count("*").alias("distinct_rows"), F.count_if(F.col("employee_id").isNull()).alias("null_keys"),
        F.count_if(unknown).alias("unknown_departments"))
    counts = texts_seen.groupBy("batch_id").agg(*[F.sum(c).alias(c) for c in ("rows", "bad_salary_text", "bad_date_text")])
    return counts.join(per_batch, "batch_id"), distinct


def utc_day(column: str):
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / F.lit(86_400_000_000)).cast("int"))


def daily_assignments(stream: DataFrame, root: str) -> DataFrame:
    """Distinct rows, distinct employees and rows of project 1 per UTC day, while the assignment feed streams in.

    Each row is looked up twice in Spark's state store, by its seq and by its day and employee, and
    counts where it is the first. A trigger writes its counts only, and these add up.
    """
    day = utc_day("assigned_at")
    none = F.lit(None).cast("date")
    marks = F.array(F.struct(F.lit("row").alias("kind"), none.alias("on"), F.col("seq").alias("id")),
                    F.struct(F.lit("person").alias("kind"), day.alias("on"), F.col("employee_id").alias("id")))
    firsts = stream.select(day.alias("day"), (F.col("project_id") == 1).alias("hot"), F.inline(marks)) \
        .where("id is not null").dropDuplicates(["kind", "on", "id"])

    def count(batch: DataFrame) -> dict[str, DataFrame]:
        return {"counts": batch.groupBy("day").agg(
            F.count_if(F.col("kind") == "row").alias("assignments"), F.count_if(F.col("kind") == "person").alias("employees"),
            F.count_if(F.col("hot") & (F.col("kind") == "row")).alias("hot_project_rows"))}

    counts = written_by_epoch(firsts, root, count)["counts"]
    return counts.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("assignments", "employees", "hot_project_rows")])
