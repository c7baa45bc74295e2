"""Employees as they were at any time: every version sent, and assignments joined as of their moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwrangle.plans import hr
from sparkwrangle.plans.staging import stage_employee_rows
from sparkwrangle.sources.tables import read_table

VALUES = [c for c in hr.EMPLOYEE_COLUMNS if c != "employee_id"]


def employee_versions(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Versions of each employee with the period (valid_from, valid_to) in which they held.

    ``stored`` rows come first, with no valid_from; ``staged`` rows (with seq and
    extracted_at) follow in order of extraction, the highest seq of an instant only. Rows that
    change nothing start no version. All windows share one partitioning and one order.
    """
    rows = stored.select("employee_id", *VALUES).withColumns({
        "seq": F.lit(None).cast("bigint"), "valid_from": F.lit(None).cast("timestamp")}) \
        .unionByName(staged.where("employee_id is not null")
                     .select("employee_id", *VALUES, "seq", F.col("extracted_at").alias("valid_from")))
    order = Window.partitionBy("employee_id").orderBy(F.asc_nulls_first("valid_from"), "seq", *VALUES)
    values = F.struct(*VALUES)
    following = F.lead(F.struct("valid_from")).over(order)
    return rows.withColumn("next", following) \
        .where(F.col("next").isNull() | ~F.col("next.valid_from").eqNullSafe(F.col("valid_from"))) \
        .withColumn("before", F.lag(values).over(order)).where(~values.eqNullSafe(F.col("before"))) \
        .withColumn("valid_to", F.lead("valid_from").over(order)) \
        .select("employee_id", "valid_from", "valid_to", *VALUES)


def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each employee, stored or sent, with the period in which it held."""
    staged = stage_employee_rows(read_table(spark, tables_dir, "employee_feed"), keep=["seq", "extracted_at"])
    return employee_versions(hr.employees(spark, tables_dir), staged)


def assignments_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct assignment row with the employee's position, salary and department at that time.

    Versions and assignments are put in one order per employee, and each assignment takes the last
    version before it, so an employee's rows are never paired with each other.
    """
    versions = employee_history(spark, tables_dir).select(
        "employee_id", F.col("valid_from").alias("at"), F.struct("position", "salary", "department_id").alias("version"))
    sent = read_table(spark, tables_dir, "assignment_feed", ["seq", "employee_id", "project_id", "assigned_at"]) \
        .dropDuplicates(["seq"]).withColumn("at", F.col("assigned_at"))
    # Rows without an employee have no version; parted by seq, they don't gather in one task.
    apart = F.when(F.col("employee_id").isNull(), F.col("seq"))
    order = Window.partitionBy("employee_id", apart).orderBy(F.asc_nulls_first("at"), F.asc_nulls_first("seq"))
    return sent.unionByName(versions, allowMissingColumns=True) \
        .withColumn("held", F.last("version", ignorenulls=True).over(order)).where("seq is not null") \
        .select("seq", "employee_id", "project_id", "assigned_at", F.col("held").isNotNull().alias("known"),
                "held.position", "held.salary", "held.department_id")


def month_number(moment: str, up: bool = False) -> F.Column:
    """Number of a timestamp's UTC month; with ``up``, of the first month that begins at or after it."""
    micros = F.unix_micros(moment)
    day = F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int"))
    begins = (F.dayofmonth(day) == 1) & (F.pmod(micros, F.lit(86_400_000_000)) == 0)
    return F.year(day) * 12 + F.month(day) - 1 + (F.when(begins, 0).otherwise(1) if up else 0)


def department_movements(versions: DataFrame) -> DataFrame:
    """People per month and department: opening, joined, moved_in, moved_out and closing.

    ``versions`` are those of :func:`employee_versions`. Only versions that hold when a month begins
    count, so what someone was in between leaves no trace. Each employee is reduced to the months in
    which they join or change department; stocks are running sums of these few numbers.
    """
    first, last = versions.agg(F.min(month_number("valid_from")), F.max(month_number("valid_from"))).first()
    if first is None:
        first, last = 0, -1  # nothing has a time, so there are no months
    held = versions.select("employee_id", "department_id", F.coalesce(month_number("valid_from", up=True), F.lit(first)).alias("begin"),
                           month_number("valid_to", up=True).alias("end")).where("end is null or begin < end")
    steps = held.withColumn("before", F.lag(F.struct("department_id")).over(Window.partitionBy("employee_id").orderBy("begin")))
    new, stays = F.col("before").isNull(), F.col("before.department_id").eqNullSafe(F.col("department_id"))
    # Who is there when the first month begins belongs to its opening stock, kept under the month before.
    month = F.col("begin") - 1
    changes = steps.where(new | ~stays).select(F.inline(F.array(
        F.struct(month.alias("number"), "department_id", F.when(new, 1).otherwise(0).alias("joined"),
                 F.when(new, 0).otherwise(1).alias("moved_in"), F.lit(0).alias("moved_out")),
        F.struct(month.alias("number"), F.col("before.department_id").alias("department_id"), F.lit(0).alias("joined"),
                 F.lit(0).alias("moved_in"), F.when(new, 0).otherwise(1).alias("moved_out"))))) \
        .where("joined + moved_in + moved_out > 0").groupBy("number", "department_id").agg(
            *[F.sum(c).alias(c) for c in ("joined", "moved_in", "moved_out")])
    zero = F.lit(0).cast("bigint")
    months = changes.select("department_id").distinct().select(
        F.explode(F.sequence(F.lit(first - 1), F.lit(last))).alias("number"), "department_id",
        *[zero.alias(c) for c in ("joined", "moved_in", "moved_out")])
    net = F.col("joined") + F.col("moved_in") - F.col("moved_out")
    stock = F.sum(net).over(Window.partitionBy("department_id").orderBy("number"))
    return changes.unionByName(months).groupBy("number", "department_id").agg(
        *[F.sum(c).alias(c) for c in ("joined", "moved_in", "moved_out")]).withColumn("closing", stock) \
        .withColumn("opening", F.col("closing") - net).where((F.col("number") >= first) & ((F.col("opening") > 0) | (F.col("closing") > 0))) \
        .select(F.make_date(F.floor(F.col("number") / 12).cast("int"), (F.col("number") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
                "department_id", "opening", "joined", "moved_in", "moved_out", "closing")


def workforce_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how many people each department had, gained, lost and exchanged with others."""
    return department_movements(employee_history(spark, tables_dir))
