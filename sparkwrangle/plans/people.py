"""People who are stored under several employee ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwrangle.operators.clean import HR_RULES
from sparkwrangle.operators.links import smallest_linked
from sparkwrangle.plans.names import canonical_name
from sparkwrangle.session import materialize


def sharing_half(names: DataFrame, group: list[str]) -> DataFrame:
    """The rows of ``names`` (group, plain, first) that may be one typed character apart from another in their group.

    Such names are the same before or after the middle of the shorter one, so each name is looked up by
    its halves: cut as the shorter name, and as one that has a character more.
    """
    halves = []
    for more in (0, 1):
        size = F.length("plain") - more
        before = F.floor(size / 2).cast("int")
        halves += [F.xxhash64(*group, size, F.lit("begin"), F.substring("plain", F.lit(1), before)),
                   F.xxhash64(*group, size, F.lit("end"), F.substring("plain", before + more + 1, size - before))]
    same = Window.partitionBy("half")
    return names.select("*", F.explode(F.array(*halves)).alias("half")) \
        .select("*", F.min("first").over(same).alias("low"), F.max("first").over(same).alias("high")) \
        .where("low < high").select(*names.columns).distinct()


def same_people(employees: DataFrame) -> DataFrame:
    """Records of people who have several: (employee_id, person_id: their smallest employee_id, name).

    Records match if department and start date are the same and the names, without regard to case and
    white space, are at most one typed character apart (one too many, one missing or a wrong one).
    Chains of matches are one person. Records without a department, a valid start date or a name match
    nothing.

    Every name that shares a half with another one is looked up by what is left when one character is
    taken out. Names that are the same without their k-th character differ there only, so all of them
    match; and a name matches another one that it becomes by losing a character. So each group is linked
    to its smallest record, and no pairs are compared.
    """
    group = ["department_id", "start_date"]
    records = employees.where(F.col("department_id").isNotNull() & F.col("start_date").between(*map(F.lit, HR_RULES.date_range))) \
        .select(*group, "employee_id", "name", canonical_name("name").alias("plain")).where("plain != ''")
    records = materialize(records, "records")
    # Equal names stand behind the first record that has them.
    names = materialize(records.groupBy(*group, "plain").agg(F.min("employee_id").alias("first")), "names")
    without = F.transform(F.sequence(F.lit(1), F.length("plain")), lambda k: F.xxhash64(F.concat(
        F.substring("plain", F.lit(1), k - 1), F.substring("plain", k + 1, F.length("plain")))))
    close = materialize(sharing_half(names, group), "close-names")
    shorter = close.select(*group, "first", F.posexplode(without).alias("place", "rest"))
    alike = shorter.groupBy(*group, "place", "rest").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
    wrong = shorter.join(alike, [*group, "place", "rest"]).select("first", "low")
    missing = shorter.join(close.select(*group, F.xxhash64("plain").alias("rest"), F.col("first").alias("low")), [*group, "rest"]) \
        .select("first", "low")
    repeated = records.join(names, [*group, "plain"]).where("employee_id != first").select("employee_id", "first")
    people = smallest_linked(wrong.union(missing).union(repeated).where("first != low"))
    return records.join(people.select(F.col("id").alias("employee_id"), F.col("smallest").alias("person_id")), "employee_id") \
        .select("employee_id", "person_id", "name")
