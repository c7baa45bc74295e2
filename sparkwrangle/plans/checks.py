"""Constraint reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.operators import constraints
from sparkwrangle.plans import hr


def check_constraints_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null and unique violations of employee_id, and unknown department ids.

    first_key is the smallest offending employee_id (NULL for not-null).
    """
    emp = hr.employees(spark, tables_dir)
    dept = hr.departments(spark, tables_dir)
    not_null = emp.agg(F.count_if(F.col("employee_id").isNull()).alias("violations")).select(
        F.lit("not_null").alias("constraint_type"), F.lit("employee_id").alias("column_name"),
        "violations", F.lit(None).cast("bigint").alias("first_key"))
    dups = constraints.duplicate_keys(emp, "employee_id")
    unique = dups.agg(F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("long").alias("violations"),
                      F.min("employee_id").alias("first_key")).select(
        F.lit("unique").alias("constraint_type"), F.lit("employee_id").alias("column_name"),
        "violations", "first_key")
    orph = constraints.orphans(emp, dept, "department_id")
    fk = orph.agg(F.count(F.lit(1)).alias("violations"), F.min("employee_id").alias("first_key")).select(
        F.lit("foreign_key").alias("constraint_type"), F.lit("department_id").alias("column_name"),
        "violations", "first_key")
    return not_null.unionByName(unique).unionByName(fk)


def check_constraints_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null counts of the required project columns and uniqueness of id and name."""
    p = hr.projects(spark, tables_dir)
    nn = constraints.not_null_violations(
        p, ["project_id", "project_name", "project_type", "start_date", "budget"])
    uq = constraints.unique_violations(p, ["project_id", "project_name"])
    return nn.unionByName(uq)


def check_foreign_keys_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored employees whose non-NULL department id names no department."""
    emp = hr.employees(spark, tables_dir)
    return constraints.orphans(emp, hr.departments(spark, tables_dir), "department_id").select(
        "employee_id", "department_id")
