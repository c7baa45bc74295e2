"""Reports over the stored HR tables: joins, cleaning, profiles, summaries, matrices.

Each job takes (spark, tables_dir) and returns a lazy DataFrame. Cleaning
statistics (median salary, commonest start date) and the scaling range are
scalar subqueries: Spark computes each once and folds it into the projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.functions.text import title_case_letter_runs
from sparkwrangle.operators import profile, reshape
from sparkwrangle.operators.clean import filter_out_of_range
from sparkwrangle.operators.features import start_year
from sparkwrangle.plans import hr
from sparkwrangle.plans.hr import UNKNOWN, department_label
from sparkwrangle.sources.tables import scan_ordered


# --- joins and cleaning -----------------------------------------------------

def employees_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored employee with department name, location and budget, by employee id."""
    return hr.joined_employees(spark, tables_dir).orderBy("employee_id")


def clean_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined employees after the standard cleaning, with the seven audit flags."""
    return hr.cleaned_employees(spark, tables_dir)


def employee_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned employees plus start_year, years_of_service (as of 2026-01-01), salary_scaled."""
    return hr.featured_employees(spark, tables_dir)


# --- grouped summaries ------------------------------------------------------

def mean_salary_department_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cleaned salary per (department, position) that has employees; no NULL department."""
    df = hr.cleaned_employees(spark, tables_dir)
    return reshape.group_mean(df, ["department_name", "position"], "salary",
                              target="mean_salary", count_name="employees")


def position_salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, min and max cleaned salary per cleaned position."""
    df = hr.cleaned_employees(spark, tables_dir)
    return profile.group_stats(df, "position", "salary", prefix="salary")


def top_positions_by_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve positions with the highest mean cleaned salary, ties by name."""
    stats = position_salary_stats(spark, tables_dir)
    return profile.top_k(stats, [F.desc("mean_salary"), F.asc("position")], 12)


def issue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per audit flag of the cleaned employees, largest first."""
    return profile.issue_counts(hr.cleaned_employees(spark, tables_dir), "issue_")


def department_salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, payroll and salary statistics per department ('Unknown' for none)."""
    df = hr.cleaned_employees(spark, tables_dir)
    return df.groupBy(department_label().alias("department_name")).agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum(F.col("salary").cast("long")).alias("payroll"),
        F.avg("salary").alias("mean_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.count_if("is_dirty").alias("dirty_rows"),
        F.count_if("has_any_issue").alias("issue_rows"),
    )


def department_payroll_vs_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every department's cleaned payroll against its budget, departments without staff included.

    Salaries are summed per department_id first (one partial aggregate over
    the cleaned rows, which keep the raw department id), and only then joined
    to the department table.
    """
    dept = hr.departments(spark, tables_dir)
    cleaned = hr.cleaned_employees(spark, tables_dir, keep_department_id=True)
    payroll = cleaned.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employees"), F.sum(F.col("salary").cast("long")).alias("payroll"))
    out = dept.join(payroll, "department_id", "left")
    return out.select(
        "department_id", "department_name", "budget",
        F.coalesce("employees", F.lit(0)).cast("long").alias("employees"),
        F.coalesce("payroll", F.lit(0)).cast("long").alias("payroll"),
        F.when(F.col("budget") != 0, F.coalesce("payroll", F.lit(0)).cast("double") / F.col("budget"))
        .alias("payroll_to_budget"))


def tenure_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and range of years of service per department ('Unknown' for none)."""
    df = hr.featured_employees(spark, tables_dir)
    # Tenure has two decimals, so the mean is exact as whole hundredths over the count
    # (one division), whatever order the partial sums are combined in.
    hundredths = F.round(F.col("years_of_service") * 100).cast("long")
    return df.groupBy(department_label().alias("department_name")).agg(
        F.count(F.lit(1)).alias("employees"),
        (F.sum(hundredths) / (F.count("years_of_service") * F.lit(100.0))).alias("mean_years"),
        F.min("years_of_service").alias("min_years"),
        F.max("years_of_service").alias("max_years"),
    )


def hires_by_year_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned employees and mean salary per start year and department."""
    df = hr.featured_employees(spark, tables_dir)
    return df.groupBy("start_year", department_label().alias("department_name")).agg(
        F.count(F.lit(1)).alias("employees"), F.avg("salary").alias("mean_salary"))


def dirty_flag_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-count of the injected-damage label against the cleaner's any-issue flag."""
    df = hr.cleaned_employees(spark, tables_dir)
    return df.groupBy("is_dirty", "has_any_issue").agg(F.count(F.lit(1)).alias("employees"))


def position_normalization_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw position text, the title cleaning gives it, and how many employees carry it.

    Counted on the raw text first, so the title-casing runs once per distinct
    text rather than once per employee.
    """
    emp = hr.employees(spark, tables_dir)
    counts = emp.groupBy(F.col("position").alias("raw_position")).agg(
        F.count(F.lit(1)).alias("employees"))
    clean = F.coalesce(title_case_letter_runs(F.col("raw_position")), F.lit(UNKNOWN))
    return counts.select("raw_position", clean.alias("clean_position"), "employees")


def out_of_range_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined employees whose raw salary is outside 60000..200000 (NULL excluded)."""
    df = hr.joined_employees(spark, tables_dir)
    return filter_out_of_range(df, "salary", 60000, 200000).select("employee_id", "salary")


def preview_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five joined employees with the smallest ids, ranked 1 to 5."""
    df = hr.joined_employees(spark, tables_dir).select(
        "employee_id", "name", "position", "start_date", "salary")
    return profile.top_k(df, [F.asc("employee_id")], 5)


# --- profiles ---------------------------------------------------------------

def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per column of the joined employees ('raw') and after cleaning ('clean')."""
    raw = profile.null_counts(hr.joined_employees(spark, tables_dir)).select(
        F.lit("raw").alias("stage"), "column_name", "null_count")
    clean = profile.null_counts(hr.cleaned_employees(spark, tables_dir)).select(
        F.lit("clean").alias("stage"), "column_name", "null_count")
    return raw.unionByName(clean)


def column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, Spark SQL type, non-NULL count and row count of each joined column."""
    info = profile.column_info(hr.joined_employees(spark, tables_dir))
    return info.select(F.col("ordinal").cast("int"), "column_name", "data_type", "non_null", "rows")


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeating an earlier employee id, in the stored table and in the feed."""
    parts = []
    for name in ("employees", "employee_feed"):
        df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select("employee_id")
        parts.append(profile.duplicate_count(df, ["employee_id"])
                     .select(F.lit(name).alias("table_name"), "rows", "duplicate_rows"))
    return parts[0].unionByName(parts[1])


# --- matrices and axes ------------------------------------------------------

def salary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department-by-position matrix of mean cleaned salary in long form.

    Cells without employees are 0. Employees without a department give the
    'Unknown' row, which is all zeros because NULL departments are not grouped.
    """
    return department_matrix(hr.cleaned_employees(spark, tables_dir))


def department_matrix(df: DataFrame) -> DataFrame:
    """Mean salary of cleaned employees by department and position."""
    salary = F.when(F.col("department_name").isNotNull(), F.col("salary").cast("double"))
    return reshape.mean_matrix(df, department_label(), F.col("position"), salary,
                               ["department_name", "position", "mean_salary"])


def position_year_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position-by-start-year matrix of mean cleaned salary in long form, 0 where empty."""
    return year_matrix(start_year(hr.cleaned_employees(spark, tables_dir)))


def year_matrix(df: DataFrame) -> DataFrame:
    """Mean salary of cleaned employees by position and start year."""
    return reshape.mean_matrix(df, F.col("position"), F.col("start_year"), F.col("salary").cast("double"),
                               ["position", "start_year", "mean_salary"])


def distinct_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted labels of the three report axes: department, position, start_year.

    All three axes are numbered in one distributed pass, ordered by (axis,
    year, label); each label's ordinal is its number minus the axis's first
    number, plus one.
    """
    df = hr.featured_employees(spark, tables_dir)
    labels = df.select(F.inline(F.array(
        F.struct(F.lit("department").alias("axis"), F.lit(None).cast("int").alias("year"),
                 department_label().alias("label")),
        F.struct(F.lit("position").alias("axis"), F.lit(None).cast("int").alias("year"),
                 F.col("position").alias("label")),
        F.struct(F.lit("start_year").alias("axis"), F.col("start_year").alias("year"),
                 F.col("start_year").cast("string").alias("label")),
    ))).where(F.col("label").isNotNull()).distinct()
    numbered = reshape.number_rows(labels, ["axis", "year", "label"], target="_n")
    first = numbered.groupBy("axis").agg(F.min("_n").alias("_first"))
    # One row per axis: three rows.
    return numbered.join(F.broadcast(first), "axis").select(
        "axis", (F.col("_n") - F.col("_first") + 1).cast("int").alias("ordinal"), "label")


# --- stored dimensions ------------------------------------------------------

def scan_departments_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The departments table in department id order."""
    return scan_ordered(hr.departments(spark, tables_dir), hr.DEPARTMENT_COLUMNS, "department_id")


def scan_projects_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The projects table in project id order."""
    return scan_ordered(hr.projects(spark, tables_dir), hr.PROJECT_COLUMNS, "project_id")


def project_date_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored projects whose end date is before their start date, with the gap in days."""
    p = hr.projects(spark, tables_dir)
    return p.where(F.col("end_date") < F.col("start_date")).select(
        "project_id", "project_name", "start_date", "end_date",
        F.datediff("start_date", "end_date").cast("int").alias("days_short"))
