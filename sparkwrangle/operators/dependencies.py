"""Minimal keys and functional dependencies of a table.

Which columns a pair of rows agrees on rules out keys and dependencies. The search keeps such
agreements, works out the smallest column sets they leave possible, and looks for pairs of rows that
refute these. Refuting pairs add agreements; when there are none, what is left holds. A table of c
columns has at most 2^c agreements, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.session import brief_shuffles, materialize

KEY = "*"
#: So many groups of rows that refute a set are looked at for what else they refute; a set that none refutes was tested on all rows.
EXAMPLES = 1000
Finding = tuple[frozenset[str], str]


def possible_findings(columns: list[str], agreements: Iterable[frozenset[str]]) -> list[Finding]:
    """Minimal (column set, determined column or '*' for a key) that no agreement refutes.

    An agreement refutes a set that it contains, unless it also contains the determined column."""
    agreements, found = list(agreements), []
    for target in [*columns, KEY]:
        against = [a for a in agreements if target not in a]
        against = [a for a in against if not any(a < b for b in against)]
        minimal: list[frozenset[str]] = []
        for size in range(len(columns) + 1):
            for chosen in map(frozenset, combinations([c for c in columns if c != target], size)):
                if not any(m <= chosen for m in minimal) and not any(chosen <= a for a in against):
                    minimal.append(chosen)
        found += [(m, target) for m in minimal]
    return found


def agreements_nearby(rows: DataFrame) -> DataFrame:
    """What rows agree on with rows near them in their file, as sums of 2^k over the columns k: (agreed).

    Each batch is sorted by every column in turn, so that rows with equal values stand side by side.
    Nothing is shuffled but the distinct results."""
    def compare(batches):
        for batch in batches:
            codes = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            found = [np.empty(0, np.int64)]
            for k in range(codes.shape[1]):
                beside = codes[np.argsort(codes[:, k], kind="stable")]
                found.append(np.unique((beside[1:] == beside[:-1]) @ (1 << np.arange(codes.shape[1], dtype=np.int64))))
            yield pa.RecordBatch.from_pydict({"agreed": np.unique(np.concatenate(found))})

    return rows.mapInArrow(compare, "agreed long").distinct()


def discover_dependencies(df: DataFrame) -> DataFrame:
    """Every minimal key and dependency of the distinct rows of ``df``: (column_set, determines).

    column_set joins the sorted names by commas, and determines is a column or '*' for a key. NULL
    equals NULL. Values are compared by 64-bit hashes. Meant for tables of up to about 16 columns, as
    the sets to consider double with each.

    Each column set is tested on all rows by an aggregate of its own, whose shuffle holds two hashes
    a row and is deleted before the next one, so the disk in use does not grow with the number of sets.
    """
    with brief_shuffles(df.sparkSession):
        findings = _search(df)
    return df.sparkSession.createDataFrame([(",".join(sorted(chosen)), target) for chosen, target in findings],
                                           "column_set string, determines string")


def _search(df: DataFrame) -> list[Finding]:
    columns = sorted(df.columns)
    # A hash per value, so that rows are small; NULL has one of its own.
    rows = materialize(df.select(*[F.xxhash64(F.lit(k), F.col(c)).alias(f"c{k}") for k, c in enumerate(columns)]), "coded-rows")
    code = {c: F.col(f"c{k}") for k, c in enumerate(columns)} | {KEY: F.xxhash64(*rows.columns)}
    codes = F.array(*rows.columns)

    def named(sums: DataFrame) -> set[frozenset[str]]:
        # Rows that agree on everything are one row and refute nothing.
        return {frozenset(c for k, c in enumerate(columns) if row[0] >> k & 1) for row in sums.collect()} - {frozenset(columns)}

    agreements = named(agreements_nearby(rows))
    settled: set[Finding] = set()
    while True:
        findings = possible_findings(columns, agreements)
        open_ones = [f for f in findings if f not in settled]
        if not open_ones:
            return findings
        # One set at a time, as what refutes it often refutes others too.
        chosen = min((c for c, _ in open_ones), key=lambda c: (len(c), sorted(c)))
        targets = [t for c, t in open_ones if c == chosen]
        key = F.xxhash64(F.lit(0), *[code[c] for c in sorted(chosen)])
        value = code[targets[0]] if len(targets) == 1 else F.xxhash64(*[code[t] for t in targets])
        # Rows that are equal on the set differ in a determined column if the least and the greatest hash of these do.
        differing = [r[0] for r in rows.groupBy(key.alias("key")).agg(F.min(value).alias("low"), F.max(value).alias("high"))
                     .where("low != high").select("key").limit(EXAMPLES).collect()]
        before = len(agreements)
        if differing:
            ends = rows.where(key.isin(differing)).groupBy(*[code[c] for c in sorted(chosen)]).agg(
                *[f(F.struct(code[t], codes.alias("codes"))).codes.alias(f"{name}{k}")
                  for k, t in enumerate(targets) for name, f in (("low", F.min), ("high", F.max))])
            pairs = ends.select(F.inline(F.array(*[F.struct(F.col(f"low{k}").alias("one"), F.col(f"high{k}").alias("other"))
                                                   for k in range(len(targets))])))
            same = [F.when(F.col("one")[k] == F.col("other")[k], F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k in range(len(columns))]
            agreements |= named(pairs.select(reduce(add, same).alias("agreed")).distinct())
        if len(agreements) == before:
            settled |= {(chosen, t) for t in targets}
