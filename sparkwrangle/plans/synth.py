"""Generation jobs over the stored employees and departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkwrangle.operators import synth
from sparkwrangle.plans import hr

SEED = 42
DIRTY_FRACTION = 0.20
RECORDS = 1_000_000
ID_RANGE = (100000, 2**31 - 1)


def generate_employee_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A million seeded employee rows in the stored departments, 20% of them damaged."""
    return synth.generate_records(spark, RECORDS, hr.VALID_TITLES, hr.WRONG_TITLES,
                                  hr.departments(spark, tables_dir), DIRTY_FRACTION, SEED, ID_RANGE)


def select_dirty_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark exactly 20% (half to even) of the stored employees, by seed and id."""
    return synth.select_dirty_rows(hr.employees(spark, tables_dir), "employee_id", DIRTY_FRACTION, SEED)


def inject_defects_into_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damage the marked stored employees with one of the five defect kinds."""
    emp = hr.employees(spark, tables_dir)
    marks = select_dirty_employees(spark, tables_dir)
    joined = emp.join(marks, "employee_id")
    return synth.inject_defects(joined, joined["marked"], SEED, "employee_id", hr.WRONG_TITLES)
