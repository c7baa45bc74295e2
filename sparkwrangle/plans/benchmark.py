"""Benchmark pay: what an employee's position, department and years of service suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkwrangle.operators.effects import fit_effects
from sparkwrangle.plans import hr


def salary_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected salary of every employee whose record needed no repair, learned from all of them.

    Within each position and each department, expected and actual salaries have the same total."""
    sound = hr.featured_employees(spark, tables_dir).where("not has_any_issue").select(
        "employee_id", "position", "department_name", "years_of_service", "salary")
    return fit_effects(sound, "position", "department_name", "years_of_service", "salary", "expected_salary")
