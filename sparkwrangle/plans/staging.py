"""Typing of the raw feeds: required columns, number and date parsing, clamping.

Every row is kept, repeats included; values that do not parse become NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwrangle.functions.parse import (INT32_MAX, INT32_MIN, clamp_to_int32, parse_date_text,
                                          parse_number_text, strip_columns)
from sparkwrangle.sources.tables import read_table

EMPLOYEE_FEED_REQUIRED = ["employee_id", "name", "position", "start_date", "salary",
                          "department_id", "is_dirty"]
ASSIGNMENT_FEED_REQUIRED = ["seq", "employee_id", "project_id", "role_on_project", "assigned_at"]
PROJECT_FEED_REQUIRED = ["project_name", "project_type", "start_date", "end_date", "budget"]


def conform_schema(df: DataFrame, required: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Fail naming every missing required column; drop extras except ``keep``."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    kept = [c for c in keep if c in df.columns]
    return df.select(*kept, *required)


def _as_text(df: DataFrame, name: str) -> Column:
    return F.col(name) if isinstance(df.schema[name].dataType, T.StringType) else F.col(name).cast("string")


TEXT = "__text"


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def _with_stripped(df: DataFrame, names) -> DataFrame:
    return strip_columns(df, [n for n in names if _is_text(df, n)], TEXT)


def _number(df: DataFrame, name: str) -> Column:
    """A numeric column as a rounded DOUBLE: text is parsed, numbers are rounded."""
    if _is_text(df, name):
        if f"{name}{TEXT}" in df.columns:
            return parse_number_text(f"{name}{TEXT}", stripped=True)
        return parse_number_text(name)
    value = F.col(name).cast("double")
    return F.round(F.when(~F.isnan(value), value), 0)


def _date(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(name)
    if f"{name}{TEXT}" in df.columns:
        return parse_date_text(f"{name}{TEXT}", stripped=True)
    return parse_date_text(_as_text(df, name))


def stage_employee_rows(feed: DataFrame, keep: Sequence[str] = ("seq", "batch_id")) -> DataFrame:
    """The columns ``keep`` as sent and the seven employee columns, typed and clamped.

    salary: number text rounded half away from zero. employee_id, salary and
    department_id saturate to the 32-bit range (employee_id stays BIGINT).
    start_date: 'yyyy-MM-dd' or 'yyyy/MM/dd' text, optionally with a time.
    A NULL is_dirty becomes false. name and position are kept as sent.
    """
    df = _with_stripped(conform_schema(feed, EMPLOYEE_FEED_REQUIRED, keep=keep),
                        ["salary", "start_date", "department_id"])
    return df.select(
        *[c for c in keep if c in df.columns],
        clamp_to_int32(F.col("employee_id"), "bigint").alias("employee_id"),
        F.col("name").cast("string").alias("name"),
        F.col("position").cast("string").alias("position"),
        _date(df, "start_date").alias("start_date"),
        clamp_to_int32(_number(df, "salary"), "int").alias("salary"),
        clamp_to_int32(_number(df, "department_id"), "int").alias("department_id"),
        F.coalesce(F.col("is_dirty").cast("boolean"), F.lit(False)).alias("is_dirty"),
    )


def employee_text_defects(feed: DataFrame) -> DataFrame:
    """Per raw row: whether its salary or start_date text is present but does not parse."""
    df = _with_stripped(feed, ["salary", "start_date"])
    return df.select(
        "seq", "batch_id",
        (F.col("salary").isNotNull() & _number(df, "salary").isNull()).alias("bad_salary_text"),
        (F.col("start_date").isNotNull() & _date(df, "start_date").isNull()).alias("bad_date_text"),
    )


def project_text_defects(feed: DataFrame) -> DataFrame:
    """Per raw row: whether its budget or a date text is present but gives NULL."""
    df = _with_stripped(feed, ["start_date", "end_date", "budget"])
    budget = _number(df, "budget")
    bad_budget = F.col("budget").isNotNull() & ~F.coalesce(budget.between(INT32_MIN, INT32_MAX), F.lit(False))
    bad_date = ((F.col("start_date").isNotNull() & _date(df, "start_date").isNull())
                | (F.col("end_date").isNotNull() & _date(df, "end_date").isNull()))
    return df.select("seq", "batch_id", bad_budget.alias("bad_budget_text"), bad_date.alias("bad_date_text"))


def stage_project_rows(feed: DataFrame) -> DataFrame:
    """seq, batch_id and the project columns, typed; a budget outside 32 bits is NULL."""
    df = _with_stripped(conform_schema(feed, PROJECT_FEED_REQUIRED, keep=["seq", "batch_id"]),
                        ["start_date", "end_date", "budget"])
    budget = _number(df, "budget")
    return df.select(
        *[c for c in ("seq", "batch_id") if c in df.columns],
        F.col("project_name").cast("string").alias("project_name"),
        F.col("project_type").cast("string").alias("project_type"),
        _date(df, "start_date").alias("start_date"),
        _date(df, "end_date").alias("end_date"),
        F.when(budget.between(INT32_MIN, INT32_MAX), budget).cast("int").alias("budget"),
    )


def stage_assignment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw assignment feed with its ids as numbers, one row per input row.

    Ids sent as text are parsed as salaries are; what does not parse is NULL.
    """
    feed = conform_schema(read_table(spark, tables_dir, "assignment_feed"),
                          ["employee_id", "project_id", "role_on_project"], keep=["seq", "assigned_at"])
    ids = {name: (_number(feed, name) if _is_text(feed, name) else F.col(name)).try_cast("bigint")
           for name in ("employee_id", "project_id")}
    order = ["seq", "employee_id", "project_id", "role_on_project", "assigned_at"]
    return feed.withColumns(ids).select(*[c for c in order if c in feed.columns])


def stage_employee_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw employee feed, typed and clamped, one row per input row."""
    return stage_employee_rows(read_table(spark, tables_dir, "employee_feed"))


def stage_project_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw project feed, typed, one row per input row."""
    return stage_project_rows(read_table(spark, tables_dir, "project_feed"))
