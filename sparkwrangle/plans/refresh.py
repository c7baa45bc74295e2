"""Whole flows in one run: load every feed in order of dependency, then report on the loaded tables.

Each flow writes its tables and reports under one folder and reads its result from them, so all
outputs of a run come from the same loaded state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.operators import profile
from sparkwrangle.operators.clean import HR_RULES, clean_records
from sparkwrangle.plans import hr, loads, reports
from sparkwrangle.plans.assignments import join_assignments
from sparkwrangle.plans.staging import ASSIGNMENT_FEED_REQUIRED, conform_schema, stage_project_rows
from sparkwrangle.session import new_work_dir
from sparkwrangle.sources.tables import read_table, write_table


def _written(df: DataFrame, root: str, name: str) -> DataFrame:
    write_table(df, f"{root}/{name}")
    return df.sparkSession.read.parquet(f"{root}/{name}")


def load_people(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Seed the departments, then load the employee feed against them.

    Writes departments, employees, rejected_employee_batches and employee_counts (rows before and
    after) under ``root`` and returns the first two. New departments get ids that no employee,
    stored or sent, refers to.
    """
    stored = hr.employees(spark, tables_dir)
    staged = loads.staged_employee_feed(spark, tables_dir)
    referred = stored.select("department_id").union(staged.select("department_id"))
    departments = _written(loads.merge_departments(spark, tables_dir, referred), root, "departments")
    loader = loads.EmployeeLoader(spark, f"{root}/employee_load", stored, departments)
    loader.apply(staged)
    employees = _written(loader.read(), root, "employees")
    _written(loader.rejected(), root, "rejected_employee_batches")
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(when).alias("stage"), "rows")
              for when, df in (("before", stored), ("after", employees))]
    _written(counts[0].union(counts[1]), root, "employee_counts")
    return departments, employees


def refresh_employee_analysis(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Seed departments, load employees, clean them and derive features; one row per employee.

    Besides the tables of :func:`load_people`, writes under ``root`` (default: a new folder)
    employee_features, null_counts (per column, before and after cleaning),
    salary_by_position_and_year and salary_by_department_and_position.
    """
    root = root or new_work_dir(spark, "employee-analysis")
    departments, employees = load_people(spark, tables_dir, root)
    joined = hr.join_departments(employees, departments)
    features = _written(hr.add_features(clean_records(joined, HR_RULES)), root, "employee_features")
    missing = [profile.null_counts(df).select(F.lit(stage).alias("stage"), "column_name", "null_count")
               for stage, df in (("raw", joined), ("clean", features.drop("start_year", "years_of_service", "salary_scaled")))]
    _written(missing[0].unionByName(missing[1]), root, "null_counts")
    _written(reports.year_matrix(features), root, "salary_by_position_and_year")
    _written(reports.department_matrix(features), root, "salary_by_department_and_position")
    return features


def refresh_project_staffing(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the department, employee, project and assignment loads; one row per loaded assignment.

    Assignments are judged by the newly loaded tables, so people and projects that came with the
    same feeds count. Besides the tables of :func:`load_people`, writes under ``root`` (default: a
    new folder) projects, rejected_project_batches, and assignments/bridge and
    assignments/quarantine. New projects get ids that no assignment refers to.
    """
    root = root or new_work_dir(spark, "project-staffing")
    departments, employees = load_people(spark, tables_dir, root)
    feed = conform_schema(read_table(spark, tables_dir, "assignment_feed"), ASSIGNMENT_FEED_REQUIRED)
    staged = stage_project_rows(read_table(spark, tables_dir, "project_feed"))
    projects = _written(loads.upsert_projects(hr.projects(spark, tables_dir), staged, feed.select("project_id")), root, "projects")
    _written(loads.rejected_project_batches(staged), root, "rejected_project_batches")
    pairs = loads.write_assignments(feed, employees, projects, f"{root}/assignments")
    return join_assignments(pairs, employees, departments, projects)
