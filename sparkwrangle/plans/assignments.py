"""Reports over the loaded employee-project bridge and the raw assignment feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwrangle.functions.text import strip_whitespace, title_case_letter_runs
from sparkwrangle.operators.dependencies import discover_dependencies
from sparkwrangle.operators.prefix import with_previous
from sparkwrangle.plans import hr
from sparkwrangle.plans.hr import UNKNOWN, department_label
from sparkwrangle.plans.loads import assignment_inputs, employee_pairs, loaded_assignments
from sparkwrangle.sources.tables import read_table


def bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded (employee_id, project_id, role_on_project) pairs."""
    return loaded_assignments(*assignment_inputs(spark, tables_dir))


def assignments_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per loaded assignment with employee details, department and project."""
    return join_assignments(bridge(spark, tables_dir), hr.employees(spark, tables_dir),
                            hr.departments(spark, tables_dir), hr.projects(spark, tables_dir))


def join_assignments(pairs: DataFrame, emp: DataFrame, dept: DataFrame, proj: DataFrame) -> DataFrame:
    """Loaded pairs with the values of their employee, the employee's department and the project."""
    proj = proj.select("project_id", "project_name", "project_type", F.col("budget").alias("project_budget"))
    people = emp.join(dept.select("department_id", "department_name"), "department_id", "left")
    return (pairs.join(people, "employee_id").join(proj, "project_id")
            .select("employee_id", "name", "position", "start_date", "salary", "is_dirty",
                    "department_name", "project_name", "project_type", "project_budget",
                    "role_on_project"))


def discover_keys_and_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimal keys and dependencies of the joined assignments, which show how the flat table splits into clean ones."""
    return discover_dependencies(assignments_joined(spark, tables_dir))


def normalized_role(column: str = "role_on_project") -> F.Column:
    """Trimmed, title-cased role; NULL becomes 'Unknown'."""
    return F.coalesce(title_case_letter_runs(F.col(column)), F.lit(UNKNOWN))


def role_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded assignments per normalised role, with distinct employees and projects."""
    pairs = bridge(spark, tables_dir)
    return pairs.groupBy(normalized_role().alias("role")).agg(
        F.count(F.lit(1)).alias("assignments"),
        F.count_distinct("employee_id").alias("employees"),
        F.count_distinct("project_id").alias("projects"))


def assignment_role_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs sent with two or more different roles: sends, roles, kept and last role."""
    feed = spark.read.parquet(f"{tables_dir.rstrip('/')}/assignment_feed.parquet").select(
        "seq", "employee_id", "project_id", "role_on_project")
    rows = feed.where(F.col("employee_id").isNotNull() & F.col("project_id").isNotNull())
    # A role per row, with NULL as a value of its own for the distinct count.
    role_key = F.struct(F.col("role_on_project"))
    # Most pairs have one role. They are told apart by numbers alone, so that only the others' rows, with their text, are gathered.
    role_hash = F.xxhash64(role_key)
    several = rows.groupBy("employee_id", "project_id").agg(F.min(role_hash).alias("low"), F.max(role_hash).alias("high")) \
        .where("low != high").select("employee_id", "project_id")
    rows = rows.join(several, ["employee_id", "project_id"], "left_semi")
    per_pair = rows.groupBy("employee_id", "project_id").agg(
        F.count_distinct("seq").alias("sends"),
        F.count_distinct(role_key).alias("roles"),
        F.min_by("role_on_project", "seq").alias("kept_role"),
        F.max_by("role_on_project", "seq").alias("last_role"))
    return per_pair.where(F.col("roles") >= 2)


def project_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded assignees and role counts per project, projects without staff included."""
    # Counted before the join to projects, which would gather a project's pairs in one task.
    feed, emp, _ = assignment_inputs(spark, tables_dir)
    pairs = employee_pairs(feed, emp)
    role = F.lower(strip_whitespace("role_on_project"))
    counts = pairs.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("assignees"),
        F.count_if(role == "lead").alias("leads"),
        F.count_if(role == "contributor").alias("contributors"),
        F.count_if(role == "reviewer").alias("reviewers"))
    proj = hr.projects(spark, tables_dir).select("project_id", "project_name")
    out = proj.join(counts, "project_id", "left")
    return out.select("project_id", "project_name",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("assignees", "leads", "contributors", "reviewers")])


def employee_project_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored employees have each number of loaded projects (0 included)."""
    pairs = bridge(spark, tables_dir)
    per_emp = pairs.groupBy("employee_id").agg(F.count(F.lit(1)).alias("projects"))
    emp = hr.employees(spark, tables_dir).select("employee_id")
    counted = emp.join(per_emp, "employee_id", "left").select(
        F.coalesce("projects", F.lit(0)).cast("long").alias("projects"))
    return counted.groupBy("projects").agg(F.count(F.lit(1)).alias("employees"))


def assignment_late_events(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 24 * 3600) -> DataFrame:
    """Per UTC day of assigned_at: distinct rows, those more than ``max_lag_seconds`` older than the row sent
    before them, and the watermark delay in seconds that would lose no row of the day."""
    feed = read_table(spark, tables_dir, "assignment_feed", ["seq", "assigned_at"]).dropDuplicates(["seq"])
    events = with_previous(feed.select("seq", F.unix_micros("assigned_at").alias("at")), "seq", "at")
    behind = F.greatest(F.col("highest") - F.col("at"), F.lit(0))
    return events.groupBy(F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(F.col("at") / 86_400_000_000).cast("int")).alias("day")).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("previous") - F.col("at") > max_lag_seconds * 1_000_000).alias("late_events"),
        F.ceil(F.coalesce(F.max(behind), F.lit(0)) / 1_000_000).cast("long").alias("watermark_seconds"))


def peak_concurrent_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most projects each employee is on in one day, and the first day with so many.

    Projects add one on their first day and take it away after their last, so the count is a
    running sum over an employee's days of change.
    """
    dates = hr.projects(spark, tables_dir).select("project_id", "start_date", "end_date") \
        .where("start_date is not null and (end_date is null or end_date >= start_date)")
    changes = bridge(spark, tables_dir).select("employee_id", "project_id").join(dates, "project_id").select(
        "employee_id", F.inline(F.array(
            F.struct(F.col("start_date").alias("day"), F.lit(1).alias("change")),
            F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("change"))))).where("day is not null")
    # In order of days, the sum takes in all changes of its day, so these need not be grouped first.
    so_far = Window.partitionBy("employee_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    daily = changes.withColumn("projects", F.sum("change").over(so_far))
    return daily.groupBy("employee_id").agg(
        F.max("projects").alias("peak_projects"),
        F.min_by("day", F.struct(-F.col("projects"), F.col("day"))).alias("peak_from"))


def split_days(periods: DataFrame) -> DataFrame:
    """Days of each person on each project, where a day on several projects is split evenly.

    ``periods`` has person, project, begin and finish (the day after the last). Returns one row per
    change, (person, project, days), whose sums are the shares. A person's running total of 1/n per
    day is kept over their days of change, so a period's share is the difference between its ends
    and no days or pairs of projects are written out.
    """
    changes = periods.where("begin < finish").select("person", "project", F.inline(F.array(
        F.struct(F.col("begin").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("finish").alias("day"), F.lit(-1).alias("change")))))
    order = Window.partitionBy("person").orderBy("day", "project", "change")
    before = F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, -1))
    passed = F.datediff("day", F.lag("day").over(order))
    step = F.when((passed > 0) & (before > 0), passed / before).otherwise(0.0)
    return changes.withColumn("step", step).withColumn("total", F.sum("step").over(order)) \
        .select("person", "project", (-F.col("change") * F.col("total")).alias("days"))


def project_labour_cost(spark: SparkSession, tables_dir: str, as_of: dt.date = hr.REPORT_AS_OF) -> DataFrame:
    """What each project has cost in salaries before ``as_of``, against its budget.

    A person's daily pay (cleaned salary / 365.25) is split evenly among the projects they are on
    that day, from their cleaned start date on.
    """
    proj = hr.projects(spark, tables_dir)
    dates = proj.select("project_id", F.col("start_date").alias("opened"), F.date_add("end_date", 1).alias("closed")) \
        .where("opened is not null and (closed is null or closed > opened)")
    people = hr.cleaned_employees(spark, tables_dir).select("employee_id", "salary", F.col("start_date").alias("hired"))
    periods = bridge(spark, tables_dir).select("employee_id", "project_id").join(dates, "project_id") \
        .join(people.select("employee_id", "hired"), "employee_id").select(
            F.col("employee_id").alias("person"), F.col("project_id").alias("project"),
            F.greatest("opened", "hired").alias("begin"), F.least("closed", F.lit(as_of)).alias("finish"))
    shares = split_days(periods).join(people, F.col("person") == F.col("employee_id"))
    costs = shares.groupBy(F.col("project").alias("project_id")).agg(
        F.sum("days").alias("person_days"), F.sum(F.col("days") * F.col("salary") / 365.25).alias("labour_cost"))
    cost = F.coalesce("labour_cost", F.lit(0.0))
    return proj.join(costs, "project_id", "left").select(
        "project_id", "project_name", F.coalesce("person_days", F.lit(0.0)).alias("person_days"),
        cost.alias("labour_cost"), "budget", F.when(F.col("budget") != 0, cost / F.col("budget")).alias("cost_to_budget"))


def project_staffing_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignments, distinct employees and distinct projects' budget per department and type."""
    joined = assignments_joined(spark, tables_dir).withColumn(
        "department_name", department_label())
    keys = ["department_name", "project_type"]
    main = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("assignments"),
        F.count_distinct("employee_id").alias("employees"))
    budgets = (joined.select(*keys, "project_name", "project_budget").distinct()
               .groupBy(*keys).agg(F.sum(F.col("project_budget").cast("long")).alias("project_budget_total")))
    return main.join(budgets, keys).select(*keys, "assignments", "employees", "project_budget_total")
