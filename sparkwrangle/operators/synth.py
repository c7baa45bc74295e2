"""Seeded generation of employee-shaped rows with known defects.

Every random draw is a hash of (seed, field, row id), so a row's values do
not depend on how the rows are partitioned or on the order tasks run in.
Distinct ids and the exact set of dirty rows come from affine permutations
``lo + (a * k + b) mod m`` with ``gcd(a, m) = 1``, which need no shuffle.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.operators.keyed import number_rows

# Defect values of the damage kinds.
BAD_SALARIES = [-5000, 0, 45000, 350000, 2000000]
BAD_DATES = [dt.date(2010, 5, 1), dt.date(2025, 12, 31), dt.date(2030, 1, 1)]
DEFECT_KINDS = ["missing", "salary", "date", "title", "mixed"]
MISSING_CHANCE = 0.6

VALID_START = dt.date(2015, 1, 1)
VALID_END = dt.date(2024, 12, 31)
SALARY_RANGE = (60000, 200000)

# Name parts for generated names (a rule-built space of 24 x 24 names).
GIVEN_NAMES = ["Ada", "Bram", "Cleo", "Dara", "Eli", "Fen", "Gus", "Hana", "Ivo", "Jun", "Kai", "Lina",
               "Milo", "Nia", "Oren", "Pia", "Quin", "Rhea", "Sol", "Tova", "Uma", "Vik", "Wren", "Zoe"]
FAMILY_NAMES = ["Abbot", "Birch", "Crane", "Dale", "Ember", "Frost", "Grove", "Hale", "Irons", "Jory",
                "Kestrel", "Lark", "Moss", "North", "Oakes", "Pike", "Quarry", "Reed", "Stone", "Thorn",
                "Underhill", "Vale", "Wilde", "Yates"]


def dirty_count(n: int, fraction: float) -> int:
    """round(n * fraction), half to even, computed exactly in decimal."""
    return int((Decimal(n) * Decimal(str(fraction))).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def coprime_multiplier(m: int, seed: int) -> int:
    """A multiplier coprime with ``m`` that spreads consecutive keys across the range."""
    a = int(m * 0.6180339887) | 1
    a = (a + 2 * (seed % 997)) % max(m, 2) or 1
    while math.gcd(a, m) != 1:
        a += 1
    return a


def permute(k: Column, m: int, seed: int) -> Column:
    """A bijection of 0..m-1 onto itself, chosen by ``seed``."""
    a = coprime_multiplier(m, seed)
    b = (seed * 7919) % m if m else 0
    # Decimal numbers, as the product passes 64 bits for ranges of a few billion.
    product = k.cast("decimal(19,0)") * F.lit(a).cast("decimal(18,0)") + F.lit(b)
    return F.pmod(product, F.lit(m).cast("decimal(19,0)")).cast("long")


def uniform(seed: int, field: str, key: Column) -> Column:
    """A uniform draw in [0, 1) from a hash of (seed, field, key)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def pick(values: Sequence, u: Column) -> Column:
    """The element of ``values`` at index floor(u * len)."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def select_dirty_rows(df: DataFrame, key: str, fraction: float, seed: int,
                      target: str = "marked") -> DataFrame:
    """Mark exactly round-half-even(n * fraction) rows, chosen by a hash of seed and key.

    Rows are ranked by (hash, key) with the distributed numbering; the lowest
    ranks are marked. The choice depends only on the seed and the keys.
    """
    n = df.count()
    k = dirty_count(n, fraction)
    ranked = number_rows(df.select(key, F.xxhash64(F.lit(seed), F.lit("dirty"), F.col(key)).alias("_h")),
                         ["_h", key], target="_rank")
    return ranked.select(key, (F.col("_rank") <= F.lit(k)).alias(target))


def inject_defects(df: DataFrame, marked: Column, seed: int, key: str, wrong_titles: Sequence[str]) -> DataFrame:
    """Damage marked rows with one of five equally likely defect kinds.

    'missing' blanks each of name, position, start_date and salary with
    chance 0.6, so about one such row in forty stays intact; 'salary', 'date' and 'title' set a bad value; 'mixed' does all of it, so only the
    name can stay NULL. Unmarked rows keep their values, with is_dirty false
    and kind NULL. The key and department_id never change.
    """
    k = F.col(key)
    kind = F.when(marked, pick(DEFECT_KINDS, uniform(seed, "kind", k)))
    blanks = {c: uniform(seed, f"blank_{c}", k) < F.lit(MISSING_CHANCE)
              for c in ("name", "position", "start_date", "salary")}
    missing = kind.isin("missing", "mixed")

    def damaged(col: str, bad_value: Column | None, kinds: tuple[str, ...]) -> Column:
        value = F.when(missing & blanks[col], F.lit(None)).otherwise(F.col(col)) if col in blanks else F.col(col)
        if bad_value is not None:
            value = F.when(kind.isin(*kinds), bad_value).otherwise(value)
        return F.when(marked, value).otherwise(F.col(col))

    return df.select(
        k.alias(key),
        damaged("name", None, ()).alias("name"),
        damaged("position", pick(list(wrong_titles), uniform(seed, "title", k)), ("title", "mixed"))
        .alias("position"),
        damaged("start_date", pick(BAD_DATES, uniform(seed, "date", k)), ("date", "mixed")).alias("start_date"),
        damaged("salary", pick(BAD_SALARIES, uniform(seed, "salary", k)).cast("int"), ("salary", "mixed"))
        .alias("salary"),
        F.col("department_id"),
        F.coalesce(marked, F.lit(False)).alias("is_dirty"),
        kind.alias("kind"),
    )


def generate_records(spark: SparkSession, n: int, valid_titles: Sequence[str],
                     wrong_titles: Sequence[str], department_ids: DataFrame | None = None,
                     dirty_fraction: float = 0.20, seed: int = 42,
                     id_range: tuple[int, int] = (100000, 999999)) -> DataFrame:
    """``n`` seeded employee rows; exactly round-half-even(n * dirty_fraction) are damaged.

    Clean rows have a name, a valid title, a start date in 2015..2024 and a
    salary in 60000..200000. department_id is drawn from ``department_ids``
    (one column ``department_id``), or NULL when none are given; the ids are
    numbered in parallel and joined by index, so the id list is never collected.
    """
    lo, hi = id_range
    m = hi - lo + 1
    if n > m:
        raise ValueError(f"cannot draw {n} distinct ids from {lo}..{hi}")
    dirty_n = dirty_count(n, dirty_fraction)
    k = F.col("id")
    rows = spark.range(n).select(
        k.alias("_k"),
        (F.lit(lo) + permute(k, m, seed)).alias("employee_id"),
        F.concat_ws(" ", pick(GIVEN_NAMES, uniform(seed, "given", k)),
                    pick(FAMILY_NAMES, uniform(seed, "family", k))).alias("name"),
        pick(list(valid_titles), uniform(seed, "position", k)).alias("position"),
        F.date_add(F.lit(VALID_START),
                   F.floor(uniform(seed, "start", k) * ((VALID_END - VALID_START).days + 1)).cast("int"))
        .alias("start_date"),
        (F.lit(SALARY_RANGE[0]) + F.floor(uniform(seed, "salary", k) *
                                           (SALARY_RANGE[1] - SALARY_RANGE[0] + 1))).cast("int").alias("salary"),
        (permute(k, n, seed + 1) < F.lit(dirty_n)).alias("_marked"),
        F.floor(uniform(seed, "department", k) * F.lit(1 << 30)).alias("_draw"),
    )
    if department_ids is None:
        rows = rows.withColumn("department_id", F.lit(None).cast("int"))
    else:
        ids = number_rows(department_ids.select("department_id").distinct(), "department_id",
                          target="_idx", start=0)
        count = ids.select(F.count(F.lit(1))).scalar()
        rows = rows.withColumn("_idx", F.pmod(F.col("_draw"), count))
        rows = rows.join(ids, "_idx", "left").drop("_idx")
    out = inject_defects(rows, F.col("_marked"), seed, "employee_id", wrong_titles)
    return out.select("employee_id", "name", "position", "start_date", "salary",
                      F.col("department_id").cast("int"), "is_dirty")
