"""Both salary matrices kept up to date from totals, so that a load doesn't clean all employees again.

Cleaning fills gaps with the median salary and the commonest start date of all employees, and both
move with every load. So the totals leave gaps open: they count known salaries and start dates, and
how many employees of each cell lack them. Totals of disjoint sets of employees add up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.operators import clean, reshape
from sparkwrangle.operators.clean import HR_RULES
from sparkwrangle.plans import hr, loads
from sparkwrangle.session import new_work_dir
from sparkwrangle.sources.tables import write_table

CELL = ["department_name", "position", "start_year"]
TABLES = {"cells": (CELL, ["paid", "pay", "unpaid"]), "salaries": (["salary"], ["employees"]), "start_dates": (["start_date"], ["employees"])}


@dataclass
class SalaryTotals:
    """What both matrices need to know of a set of employees."""

    cells: DataFrame        # per department, position and start year (NULL: to be filled): paid, pay, unpaid
    salaries: DataFrame     # employees per valid salary
    start_dates: DataFrame  # employees per valid start date

    @classmethod
    def of(cls, joined: DataFrame) -> SalaryTotals:
        """Totals of joined employees, after the cleaning steps that look at one row only."""
        rows = clean.fill_constant(joined, ["position"], HR_RULES.text_fill)
        rows = clean.flag_numeric_range(rows, "salary", *HR_RULES.numeric_range)
        rows = clean.normalize_text(clean.flag_date_range(rows, "start_date", *HR_RULES.date_range), ["position"])
        rows = rows.select("department_name", "position", "start_date", "salary", F.year("start_date").alias("start_year"))
        return cls(rows.groupBy(*CELL).agg(F.count("salary").alias("paid"), F.coalesce(F.sum("salary"), F.lit(0.0)).alias("pay"),
                                           F.count_if(F.col("salary").isNull()).alias("unpaid")),
                   *[rows.where(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("employees")) for c in ("salary", "start_date")])

    def plus(self, other: SalaryTotals) -> SalaryTotals:
        """Totals of two sets of employees together."""
        return SalaryTotals(*[getattr(self, name).unionByName(getattr(other, name)).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
                              for name, (keys, sums) in TABLES.items()])

    def written(self, path: str) -> SalaryTotals:
        for name in TABLES:
            write_table(getattr(self, name), f"{path}/{name}")
        return self.read(self.cells.sparkSession, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> SalaryTotals:
        return cls(*[spark.read.parquet(f"{path}/{name}") for name in TABLES])

    def matrices(self) -> DataFrame:
        """Every cell of both matrices: (matrix, row_label, column_label, mean_salary), 0 without employees."""
        median = self.salaries.select(F.percentile("salary", F.lit(0.5), F.col("employees"))).scalar()
        median = F.floor(F.coalesce(median, F.raise_error(F.lit("no valid salary to take the median of")).cast("double")))
        # The commonest date, the earliest of equally common ones.
        common = self.start_dates.select(F.min_by("start_date", F.struct(-F.col("employees"), "start_date"))).scalar()
        cells = self.cells.select(
            hr.department_label().alias("department"), "position", F.col("department_name").isNotNull().alias("grouped"),
            F.coalesce("start_year", F.year(F.coalesce(common, F.lit(HR_RULES.date_fallback)))).cast("string").alias("year"),
            (F.col("paid") + F.col("unpaid")).alias("people"),
            (F.col("pay") + F.when(F.col("unpaid") > 0, F.col("unpaid") * median).otherwise(0)).alias("total"))

        def matrix(name: str, row: str, column: str, counted) -> DataFrame:
            mean = F.sum(F.when(counted, F.col("total"))) / F.sum(F.when(counted, F.col("people")))
            means = cells.where(F.col(row).isNotNull() & F.col(column).isNotNull()).groupBy(
                F.col(row).alias("row_label"), F.col(column).alias("column_label")).agg(mean.alias("mean_salary"))
            return reshape.complete_matrix(means, ["row_label", "column_label", "mean_salary"]).select(F.lit(name).alias("matrix"), "*")

        return matrix("department_position", "department", "position", F.col("grouped")).unionByName(
            matrix("position_year", "position", "year", F.lit(True)))


def update_salary_matrices(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the employee feed and bring both salary matrices up to date from what it added.

    Writes the totals of the stored employees and the updated ones under ``root`` (default: a new
    folder), as ``stored`` and ``updated``; :meth:`SalaryTotals.read` takes either up for the next load."""
    root = root or new_work_dir(spark, "salary-matrices")
    departments = hr.departments(spark, tables_dir)
    stored = SalaryTotals.of(hr.joined_employees(spark, tables_dir)).written(f"{root}/stored")
    loader = loads.employee_loader(spark, tables_dir, f"{root}/employee_load")
    loader.apply(loads.staged_employee_feed(spark, tables_dir))
    added = SalaryTotals.of(hr.join_departments(loader.added(), departments))
    return stored.plus(added).written(f"{root}/updated").matrices()
