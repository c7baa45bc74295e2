"""Whole-table profiles and sketch-based summaries of the HR tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwrangle.operators.features import apply_min_max, fit_min_max
from sparkwrangle.operators.profile import most_common
from sparkwrangle.operators.quantiles import exact_quantiles
from sparkwrangle.plans import hr
from sparkwrangle.plans.hr import department_label
from sparkwrangle.plans.staging import stage_employee_rows
from sparkwrangle.session import materialize
from sparkwrangle.sources.tables import read_table

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
_TEXTLIKE = (T.StringType, T.BooleanType)

DESCRIBE_COLUMNS = ["column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max",
                    "unique", "top", "freq", "min_date", "max_date"]


def describe(df: DataFrame) -> DataFrame:
    """Summary statistics for every column, one row per column.

    Numbers: count, mean, sample std, min, interpolated quartiles, max.
    Text and flags: count, distinct values, the commonest value (ties to the
    smallest text) and its count. Dates: count, earliest and latest.
    Moments come from one wide aggregate; quartiles from the distributed
    exact-quantile operator; top values from two aggregates.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, _NUMERIC)]
    textlike = [f.name for f in fields if isinstance(f.dataType, _TEXTLIKE)]
    dates = [f.name for f in fields if isinstance(f.dataType, T.DateType)]

    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"count{i}"))
        if f.name in numeric:
            aggs += [F.avg(c).alias(f"mean{i}"), F.stddev_samp(c.cast("double")).alias(f"std{i}"),
                     F.min(c).cast("double").alias(f"min{i}"), F.max(c).cast("double").alias(f"max{i}")]
        if f.name in dates:
            aggs += [F.min(c).alias(f"mind{i}"), F.max(c).alias(f"maxd{i}")]
    wide = df.agg(*aggs)

    def pick(prefix: str, i: int, kind: str):
        return F.col(f"{prefix}{i}") if kind else F.lit(None)

    rows = []
    for i, f in enumerate(fields):
        is_num, is_date = f.name in numeric, f.name in dates
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"count{i}").alias("count"),
            (F.col(f"mean{i}") if is_num else F.lit(None).cast("double")).alias("mean"),
            (F.col(f"std{i}") if is_num else F.lit(None).cast("double")).alias("std"),
            (F.col(f"min{i}") if is_num else F.lit(None).cast("double")).alias("min"),
            (F.col(f"max{i}") if is_num else F.lit(None).cast("double")).alias("max"),
            (F.col(f"mind{i}") if is_date else F.lit(None).cast("date")).alias("min_date"),
            (F.col(f"maxd{i}") if is_date else F.lit(None).cast("date")).alias("max_date")))
    moments = wide.select(F.inline(F.array(*rows)))

    def long_of(names, cast):
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("column_name"), F.col(n).cast(cast).alias("value"))
            for n in names])))

    empty_q = df.sparkSession.createDataFrame(
        [], "column_name string, q25 double, q50 double, q75 double")
    quartiles = (exact_quantiles(long_of(numeric, "double"), "column_name", "value",
                                 [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
                 if numeric else empty_q)
    empty_t = df.sparkSession.createDataFrame(
        [], "column_name string, top string, freq bigint, unique bigint")
    tops = (most_common(long_of(textlike, "string"), "column_name", "value")
            .select("column_name", "top", "freq", "unique") if textlike else empty_t)

    out = moments.join(quartiles, "column_name", "left").join(tops, "column_name", "left")
    text_unique = F.when(F.col("column_name").isin(textlike) & F.col("unique").isNull(), F.lit(0)) \
        .otherwise(F.col("unique"))
    return out.select(
        "column_name", F.col("count").cast("long").alias("count"), "mean", "std", "min",
        "q25", "q50", "q75", "max", text_unique.cast("long").alias("unique"),
        "top", F.col("freq").cast("long").alias("freq"), "min_date", "max_date")


def describe_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics for every column of the featured employees.

    The featured rows are written once first: describe reads them in three
    passes, and each pass would otherwise redo the join, the cleaning
    statistics and the scaling range.
    """
    return describe(materialize(hr.featured_employees(spark, tables_dir), "featured-employees"))


def salary_quartiles_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated quartiles of cleaned salary per cleaned position.

    ``percentile`` keeps one entry per distinct salary, and cleaned salaries
    are whole numbers in 60000..200000, so each group's state is bounded.
    """
    df = hr.cleaned_employees(spark, tables_dir)
    q = F.percentile(F.col("salary"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return df.groupBy("position").agg(F.count(F.lit(1)).alias("employees"), q.alias("_q")).select(
        "position", "employees", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


# Rank accuracy of percentile_approx: 1 / 10000 of the group, well inside 1%.
QUANTILE_ACCURACY = 10000


def approx_median_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median cleaned salary per department ('Unknown' for none)."""
    df = hr.cleaned_employees(spark, tables_dir)
    return df.groupBy(department_label().alias("department_name")).agg(
        F.count(F.lit(1)).alias("employees"),
        F.percentile_approx("salary", 0.5, QUANTILE_ACCURACY).cast("double").alias("approx_median"))


def approx_salary_quartiles_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of cleaned salary per cleaned position."""
    df = hr.cleaned_employees(spark, tables_dir)
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return df.groupBy("position").agg(F.count(F.lit(1)).alias("employees"), q.alias("_q")).select(
        "position", "employees", *[F.col("_q")[i].cast("double").alias(n)
                                   for i, n in enumerate(["q25", "q50", "q75"])])


def approx_distinct_assignees_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and sketched number of distinct employees per project in the assignment feed.

    The theta sketch keeps 2^12 hashes (about 1.6% standard error), so it counts
    exactly up to that many employees. It merges map-side, so the hot project
    costs no more than any other.
    """
    feed = read_table(spark, tables_dir, "assignment_feed", ["project_id", "employee_id"])
    return feed.where(F.col("project_id").isNotNull()).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("employee_id", 12)).cast("double").alias("approx_employees"))


def approx_distinct_feed_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and HLL estimate (2^16 registers, ~0.4% error) of distinct ids per feed."""
    parts = []
    for name in ("employee_feed", "assignment_feed"):
        df = read_table(spark, tables_dir, name, ["employee_id"])
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", 16)).cast("double").alias("approx_ids"))
            .select(F.lit(name).alias("table_name"), "rows", "approx_ids"))
    return parts[0].unionByName(parts[1])


def approx_project_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.02) -> DataFrame:
    """Projects holding at least ``share`` of assignment rows, with their row counts.

    The per-project counts are combined map-side, so only one partial count
    per project and task is shuffled; the threshold is a scalar subquery.
    """
    feed = read_table(spark, tables_dir, "assignment_feed", ["project_id"])
    total = feed.select(F.count(F.lit(1))).scalar()
    counts = feed.groupBy("project_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("project_id").isNotNull() & (F.col("_n") >= total * F.lit(share))).select(
        "project_id", F.col("_n").cast("double").alias("approx_rows"))


def fit_apply_salary_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit 0..1 scaling on cleaned stored salaries; apply it to staged feed salaries."""
    fitted = fit_min_max(hr.cleaned_employees(spark, tables_dir), "salary")
    staged = stage_employee_rows(read_table(spark, tables_dir, "employee_feed")).dropDuplicates(["seq"])
    return staged.select(
        "seq", "salary", apply_min_max(F.col("salary"), fitted).alias("salary_scaled"),
        fitted["min"].cast("int").alias("fit_min"), fitted["max"].cast("int").alias("fit_max"))
