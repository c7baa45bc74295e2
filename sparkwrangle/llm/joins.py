"""Joins of many rows with one row per key, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def join_counted(rows: DataFrame, keyed: DataFrame, key: list[str], copies: str = "copies") -> DataFrame:
    """Inner join on ``key`` that no common key can pile up in one task.

    ``keyed`` has one row per key; its column ``copies`` tells how many of ``rows`` carry
    it. Keys with more than a thousandth of all rows are fewer than a thousand, so they
    are broadcast, and their rows stay where they are. The others are shuffled. Both inputs
    are read several times, so pass written tables. Null keys match nothing.
    """
    total = keyed.agg(F.coalesce(F.sum(copies), F.lit(0))).first()[0]
    common = keyed.where(F.col(copies) * SHARE > total)
    rare = keyed.where(F.col(copies) * SHARE <= total)
    rest = rows.join(F.broadcast(common.select(*key)), key, "left_anti")
    return rows.join(F.broadcast(common), key).unionByName(rest.join(rare, key))
