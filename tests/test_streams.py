"""Streams cut into many triggers, and restarted, end where the batch jobs end."""

import os
import tempfile

from pyspark.sql import functions as F

from sparkwrangle.plans import assignments, hr, loads
from sparkwrangle.plans.loads import EmployeeLoader, batch_quality_report
from sparkwrangle.streaming.feeds import (ProjectSnapshots, daily_assignments, quality_counts, stream_assignments,
                                          stream_employees, stream_projects)
from sparkwrangle.plans.staging import stage_employee_rows
from sparkwrangle.sources.tables import read_table
from tests.helpers import canon


def split_feed(spark, tables, name, parts_col, out_dir, shuffle=False):
    """Write a feed as one Parquet file per group under ``out_dir/<name>.parquet/``."""
    df = read_table(spark, tables, name)
    keys = sorted(r[0] for r in df.select(parts_col).distinct().collect())
    target = os.path.join(out_dir, f"{name}.parquet")
    for i, k in enumerate(keys):
        part = df.where(F.col(parts_col) == F.lit(k))
        part.coalesce(1).write.mode("append").parquet(target)
    return out_dir


def stream_dir(spark, tables, name, parts_col):
    """A folder shaped like the tables folder whose feed arrives as many files."""
    out = tempfile.mkdtemp(prefix="feed-")
    split_feed(spark, tables, name, parts_col, out)
    return out


def test_employee_stream_many_triggers_with_restart(spark, sf01):
    feed_dir = stream_dir(spark, sf01, "employee_feed", "batch_id")
    root = tempfile.mkdtemp(prefix="emp-stream-")
    base, depts = hr.employees(spark, sf01), hr.departments(spark, sf01)
    schema = spark.read.parquet(f"{sf01}/employee_feed.parquet").schema
    path = os.path.join(feed_dir, "employee_feed.parquet")

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)

    # First run: stop after two triggers.
    loader = EmployeeLoader(spark, f"{root}/table", base, depts)
    query = (stream().writeStream.foreachBatch(lambda df, e: loader.apply(stage_employee_rows(df)))
        .option("checkpointLocation", f"{root}/ckpt").trigger(processingTime="0 seconds").start())
    while (loader.table.last_commit() or {"version": 0})["version"] < 2:
        query.awaitTermination(1)
    query.stop()
    # Restart on the same checkpoint and table: must neither lose nor repeat a batch.
    loader = EmployeeLoader(spark, f"{root}/table", base, depts)
    final = stream_employees(spark, stream(), loader, f"{root}/ckpt")
    want = canon(loads.load_employees(spark, sf01).collect())
    assert canon(final.collect()) == want
    batches = [r.batch_id for r in loader.batch_status().collect()]
    assert len(set(batches)) == len(batches) and max(batches) == loader.last_batch()


def test_project_stream_equals_batch_load(spark, sf01):
    feed_dir = stream_dir(spark, sf01, "project_feed", "batch_id")
    root = tempfile.mkdtemp(prefix="proj-stream-")
    store = ProjectSnapshots(spark, f"{root}/table", hr.projects(spark, sf01))
    schema = spark.read.parquet(f"{sf01}/project_feed.parquet").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(feed_dir, "project_feed.parquet"))
    got = stream_projects(spark, stream, store, f"{root}/ckpt")
    want = loads.load_projects(spark, sf01)
    cols = ["project_name", "project_type", "start_date", "end_date", "budget"]
    assert canon(got.select(cols).collect()) == canon(want.select(cols).collect())
    stored = {r.project_name: r.project_id for r in hr.projects(spark, sf01).collect()}
    ids = {r.project_name: r.project_id for r in got.collect()}
    assert all(ids[n] == i for n, i in stored.items())
    assert len(set(ids.values())) == len(ids)


def test_assignment_stream_any_order(spark, sf01):
    # Triggers carry rows grouped by role text, so late and early seqs of a pair
    # arrive in different triggers.
    feed_dir = tempfile.mkdtemp(prefix="assign-feed-")
    df = read_table(spark, sf01, "assignment_feed").withColumn("_g", F.pmod(F.hash("role_on_project"), F.lit(5)))
    target = os.path.join(feed_dir, "assignment_feed.parquet")
    for g in (4, 3, 2, 1, 0):
        df.where(F.col("_g") == g).drop("_g").coalesce(1).write.mode("append").parquet(target)
    root = tempfile.mkdtemp(prefix="assign-stream-")
    stream = spark.readStream.schema(df.drop("_g").schema).option("maxFilesPerTrigger", 1).parquet(target)
    bridge = stream_assignments(stream, root, hr.employees(spark, sf01), hr.projects(spark, sf01))
    assert canon(bridge.collect()) == canon(assignments.bridge(spark, sf01).collect())


def feed_in_parts(spark, feed, parts):
    """A stream that takes one part of a feed per trigger, and the folder it reads."""
    target = os.path.join(tempfile.mkdtemp(prefix="parts-"), "feed")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(target)
    return spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(target), target


def test_running_reports_count_copies_once(spark, sf01):
    feed = read_table(spark, sf01, "employee_feed")
    # The rows of one batch come twice, in two triggers: distinct counts must not change.
    stream, _ = feed_in_parts(spark, feed, [feed, feed.where("batch_id = 0")])
    counts, distinct = quality_counts(stream, tempfile.mkdtemp(prefix="quality-"), hr.departments(spark, sf01))
    got = {r.batch_id: r for r in counts.collect()}
    want = {r.batch_id: r for r in batch_quality_report(spark, sf01).collect()}
    assert got.keys() == want.keys() and distinct.count() == sum(r.distinct_rows for r in want.values())
    for b, r in want.items():
        assert (got[b].distinct_rows, got[b].null_keys, got[b].unknown_departments) == (r.distinct_rows, r.null_keys, r.unknown_departments)
        assert (got[b].rows, got[b].bad_date_text) == (r.rows * (1 + (b == 0)), r.bad_date_text * (1 + (b == 0)))


def test_daily_counts_across_triggers_and_restarts(spark, sf01):
    root = tempfile.mkdtemp(prefix="daily-")
    feed = read_table(spark, sf01, "assignment_feed")
    halves = feed.randomSplit([0.5, 0.5], seed=3)
    stream, target = feed_in_parts(spark, feed, [halves[0], halves[1]])
    first = canon(daily_assignments(stream, root).collect())
    d = feed.dropDuplicates(["seq"]).withColumn("day", F.to_date("assigned_at"))
    want = canon(d.groupBy("day").agg(F.count(F.lit(1)), F.count_distinct("employee_id"),
                                      F.count_if(F.col("project_id") == 1)).collect())
    assert first == want
    feed.coalesce(1).write.mode("append").parquet(target)  # everything again, after a restart: adds nothing
    assert canon(daily_assignments(stream, root).collect()) == want
    # The last trigger has read only its own rows, and has written none of the old ones again.
    assert spark.read.parquet(f"{root}/counts").where("epoch = 2").count() == 0


def test_uncommitted_rows_do_not_count(spark, tmp_path):
    from sparkwrangle.sources.versioned import VersionedTable
    root, like = str(tmp_path / "t"), spark.createDataFrame([], "k int")
    table = VersionedTable(spark, root)
    assert table.last_commit() is None and table.read_deltas(like).count() == 0
    for k in range(11):
        table.commit(spark.createDataFrame([(k,)], "k int"), {"last_batch": k})
    spark.range(5).selectExpr("cast(id as int) k").write.parquet(f"{root}/data/v=12")  # left by a run that failed
    again = VersionedTable(spark, root)
    assert again.last_commit() == {"last_batch": 10, "version": 11, "rows": 1}
    assert sorted(r.k for r in again.read_deltas(like).collect()) == list(range(11))


def test_employee_stream_cut_through_batches(spark, sf01):
    # Files cut by seq ranges, so triggers end in the middle of feed batches.
    feed = read_table(spark, sf01, "employee_feed")
    seqs = sorted(r.seq for r in feed.select("seq").distinct().collect())
    cuts = [seqs[len(seqs) * i // 7] for i in range(1, 7)]
    target = os.path.join(tempfile.mkdtemp(prefix="cut-feed-"), "employee_feed.parquet")
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = feed
        if lo is not None:
            part = part.where(F.col("seq") >= lo)
        if hi is not None:
            part = part.where(F.col("seq") < hi)
        part.coalesce(1).write.mode("append").parquet(target)
    root = tempfile.mkdtemp(prefix="cut-stream-")
    loader = EmployeeLoader(spark, f"{root}/table", hr.employees(spark, sf01), hr.departments(spark, sf01))
    stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(target)
    final = stream_employees(spark, stream, loader, f"{root}/ckpt")
    assert canon(final.collect()) == canon(loads.load_employees(spark, sf01).collect())


def test_run_that_ends_within_a_batch_loses_nothing(spark, sf01):
    feed = read_table(spark, sf01, "employee_feed")
    bounds = feed.groupBy("batch_id").agg(F.min("seq").alias("a"), F.max("seq").alias("b")).orderBy("batch_id").collect()
    cut = (bounds[len(bounds) // 2].a + bounds[len(bounds) // 2].b) // 2
    target = os.path.join(tempfile.mkdtemp(prefix="half-feed-"), "employee_feed.parquet")
    root = tempfile.mkdtemp(prefix="half-stream-")
    for part in (feed.where(F.col("seq") <= cut), feed.where(F.col("seq") > cut)):
        part.coalesce(1).write.mode("append").parquet(target)
        loader = EmployeeLoader(spark, f"{root}/table", hr.employees(spark, sf01), hr.departments(spark, sf01))
        final = stream_employees(spark, spark.readStream.schema(feed.schema).parquet(target), loader, f"{root}/ckpt")
    assert canon(final.collect()) == canon(loads.load_employees(spark, sf01).collect())


def test_registered_stream_reads_a_folder_of_files(spark, sf001, tmp_path):
    from sparkwrangle.plans.streams import stream_assignments_per_day
    read_table(spark, sf001, "assignment_feed").repartition(3).write.parquet(str(tmp_path / "assignment_feed.parquet"))
    want = canon(stream_assignments_per_day(spark, sf001).collect())
    assert want and canon(stream_assignments_per_day(spark, str(tmp_path)).collect()) == want
