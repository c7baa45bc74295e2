"""Streaming jobs over the raw feeds, each run until the available input is consumed.

Every job streams a feed table with Structured Streaming, applies each
micro-batch with ``foreachBatch`` and returns the final table or report.
Checkpoints and written tables go to a fresh folder under the session's
checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.plans import hr
from sparkwrangle.plans.loads import EmployeeLoader
from sparkwrangle.plans.employee_load import resolve_employee_batches
from sparkwrangle.session import materialize, new_work_dir
from sparkwrangle.streaming.feeds import (ProjectSnapshots, daily_assignments, quality_counts, read_feed_stream,
                                          stream_assignments, stream_new_employees, stream_projects)


def employee_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Run the employee feed stream into a versioned employees table; return the added rows."""
    root = root or new_work_dir(spark, "employee_stream")
    loader = EmployeeLoader(spark, f"{root}/table", hr.employees(spark, tables_dir),
                            hr.departments(spark, tables_dir))
    stream = read_feed_stream(spark, tables_dir, "employee_feed", files_per_trigger)
    return stream_new_employees(spark, stream, loader, f"{root}/checkpoint")


def stream_employee_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employees table after streaming the employee feed through the load."""
    return hr.employees(spark, tables_dir).unionByName(employee_stream(spark, tables_dir))


def stream_department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees the streamed load added, per department id (NULL as its own row)."""
    return employee_stream(spark, tables_dir).groupBy("department_id").agg(F.count(F.lit(1)).alias("added"))


def stream_project_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The projects table after streaming the project feed through the upsert."""
    root = new_work_dir(spark, "project_stream")
    store = ProjectSnapshots(spark, f"{root}/table", hr.projects(spark, tables_dir))
    stream = read_feed_stream(spark, tables_dir, "project_feed")
    return stream_projects(spark, stream, store, f"{root}/checkpoint")


def stream_assignment_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bridge after streaming the assignment feed: lowest seq per known pair."""
    return stream_assignments(read_feed_stream(spark, tables_dir, "assignment_feed"), new_work_dir(spark, "assignment_stream"),
                              hr.employees(spark, tables_dir), hr.projects(spark, tables_dir))


def stream_batch_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts per employee feed batch, accumulated while the feed streams in.

    accepted comes from resolving the load over the distinct rows received.
    """
    dept = hr.departments(spark, tables_dir)
    counts, received = quality_counts(read_feed_stream(spark, tables_dir, "employee_feed"),
                                      new_work_dir(spark, "quality_stream"), dept)
    result = resolve_employee_batches(received, hr.employees(spark, tables_dir), dept)
    status = materialize(result.batches, "batch-status")
    result.release()
    return counts.join(status, "batch_id", "left").select(
        "batch_id", "rows", "distinct_rows", "bad_salary_text", "bad_date_text", "null_keys",
        "unknown_departments", F.coalesce("accepted", F.lit(False)).alias("accepted"))


def stream_assignments_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct assignment rows, distinct employees and hot-project rows, by event day."""
    return daily_assignments(read_feed_stream(spark, tables_dir, "assignment_feed"), new_work_dir(spark, "daily_stream"))
