"""The HR preset: stored tables, their joins, and the standard cleaning chain.

Stored tables are ``departments``, ``employees``, ``projects``; the raw feeds
are ``department_feed``, ``employee_feed``, ``project_feed`` and
``assignment_feed``. All live as Parquet under one folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.operators.clean import HR_RULES, clean_records
from sparkwrangle.operators.features import min_max_scale, start_year, years_of_service
from sparkwrangle.sources.tables import read_evolved_table, read_table

EMPLOYEE_COLUMNS = ["employee_id", "name", "position", "start_date", "salary",
                    "department_id", "is_dirty"]
EMPLOYEE_SCHEMA = ("employee_id bigint, name string, position string, start_date date, salary int, "
                   "department_id int, is_dirty boolean")
DEPARTMENT_COLUMNS = ["department_id", "department_name", "location", "budget"]
PROJECT_COLUMNS = ["project_id", "project_name", "project_type", "start_date", "end_date", "budget"]
JOINED_COLUMNS = ["employee_id", "name", "position", "start_date", "salary", "is_dirty",
                  "department_name", "location", "budget"]
UNKNOWN = "Unknown"

# The as-of date for tenure in the published reports.
REPORT_AS_OF = dt.date(2026, 1, 1)


def employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored employees; rows written before is_dirty existed get false for it."""
    return read_evolved_table(spark, tables_dir, "employees", EMPLOYEE_SCHEMA, {"is_dirty": "false"})


def departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "departments", DEPARTMENT_COLUMNS)


def projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "projects", PROJECT_COLUMNS)


def join_departments(emp: DataFrame, dept: DataFrame, keep_id: bool = False) -> DataFrame:
    """Every employee with its department's name, location and budget (NULL if none).

    A left join on department_id; the dimension is small, so Spark's size
    check normally turns it into a broadcast hash join and the employee side
    is never shuffled.
    """
    d = dept.select("department_id", "department_name", "location", "budget")
    extra = ["department_id"] if keep_id else []
    return emp.join(d, "department_id", "left").select(*JOINED_COLUMNS, *extra)


def joined_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered employees ⋈ departments (the input of cleaning and profiling)."""
    return join_departments(employees(spark, tables_dir), departments(spark, tables_dir))


def cleaned_employees(spark: SparkSession, tables_dir: str, keep_department_id: bool = False) -> DataFrame:
    """Cleaned joined employees; ``keep_department_id`` also carries the raw department id."""
    joined = join_departments(employees(spark, tables_dir), departments(spark, tables_dir),
                              keep_id=keep_department_id)
    return clean_records(joined, HR_RULES)


def featured_employees(spark: SparkSession, tables_dir: str,
                       as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Cleaned employees plus start_year, years_of_service and salary_scaled."""
    return add_features(cleaned_employees(spark, tables_dir), as_of)


def add_features(cleaned: DataFrame, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Start year, years of service and scaled salary of cleaned employees."""
    return min_max_scale(years_of_service(start_year(cleaned), as_of), "salary", "salary_scaled")


def department_label(column: str = "department_name") -> Column:
    """The department name with NULL relabelled 'Unknown'."""
    return F.coalesce(F.col(column), F.lit(UNKNOWN))


# Job titles of the stored employees table: the twelve valid titles and the
# wrong (non-IT) titles its damaged rows carry.
VALID_TITLES = [
    "BI Developer", "Data Steward", "ETL Developer", "Help Desk Technician",
    "IT Project Coordinator", "Mobile Developer", "Platform Engineer", "Security Analyst",
    "Site Reliability Engineer", "Solutions Architect", "Storage Administrator",
    "Test Automation Engineer",
]
WRONG_TITLES = ["Baker", "Beekeeper", "Bus Driver", "Florist", "Lifeguard", "Tailor"]
