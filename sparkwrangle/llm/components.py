"""Connected components of a large graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.session import materialize, remove_made


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: bigint) with the smallest node it can reach.

    Returns (node, component). Alternates two steps that hang each node's neighbours
    on the smallest one (larger neighbours first, then the smaller ones), until every
    edge points at its component's smallest node. The number of steps grows with the
    logarithm of the component size. Each step's edges are written to the shared
    folder, so a lost executor costs one step at most. Edges with a null end are
    ignored; an empty table gives an empty result.
    """
    made: list = []
    spark = edges.sparkSession
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = materialize(edges.distinct(), "components", made)
    state = _fingerprint(current)
    while True:
        both = current.union(current.select(F.col("b"), F.col("a")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .union(lowest.select("a", "low")).where("a != b").distinct()
        following: list = []
        current = materialize(small, "components", following)
        remove_made(spark, made)
        made = following
        before, state = state, _fingerprint(current)
        if before == state:
            break
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and hash sums of an edge table, equal when no edge has changed."""
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(h.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(h, 32))).first())
