"""Names that loads by exact key keep apart although people would call them the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.functions.text import strip_whitespace
from sparkwrangle.plans import hr, loads


def canonical_name(name: str | Column) -> Column:
    """Lower case, without white space around it and with one space for each inner run of it."""
    return F.lower(F.regexp_replace(strip_whitespace(name), r"(?U)[\s\x1c-\x1f]+", " "))


def alike_names(table: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """Rows of ``table`` whose name differs from another one only in case or white space.

    keep_name is the smallest of the names that ``stored`` has too, else the smallest of all.
    Groups are counted before the join, so a large group costs no more than its rows.
    """
    known = stored.select(name, F.lit(True).alias("_known")).distinct()
    rows = table.where(F.col(name).isNotNull()).join(known, name, "left").withColumn("_canonical", canonical_name(name))
    groups = rows.groupBy("_canonical").agg(
        F.min(name).alias("_first"), F.max(name).alias("_last"), F.min(F.when(F.col("_known"), F.col(name))).alias("_kept")) \
        .where("_first != _last").select("_canonical", F.coalesce("_kept", "_first").alias("keep_name"))
    return rows.join(groups, "_canonical").drop("_canonical", "_known")


def duplicate_names_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments and projects that the loads keep as separate rows of one name, with the name to keep."""
    found = [alike_names(load(spark, tables_dir), stored(spark, tables_dir), name).select(
        F.lit(table).alias("table_name"), F.col(name).alias("name"), "keep_name", "budget")
        for table, name, load, stored in (("departments", "department_name", loads.seed_departments, hr.departments),
                                          ("projects", "project_name", loads.load_projects, hr.projects))]
    return found[0].unionByName(found[1])
