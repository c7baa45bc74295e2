"""A table that grows by commits: one folder of rows for each, and a record of what was applied.

A commit writes its rows to ``<root>/data/v=<n>`` and then its record to ``<root>/log/<n>``. Rows
count once their record is there, so what a failed run left is ignored and written again by the next.
Writers are assumed to be one at a time.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """The rows of ``base``, if any, and those of every commit under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self._last: dict | None = None

    def last_commit(self) -> dict | None:
        """The newest record; only this one reaches the driver."""
        if self._last is None:
            number = F.get_json_object("value", "$.version").cast("int")
            try:
                found = self.spark.read.text(f"{self.root}/log/*").agg(F.max_by("value", number)).first()[0]
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":  # nothing is committed yet
                    raise
                found = None
            self._last = json.loads(found) if found else None
        return self._last

    def committed(self, name: str, like: DataFrame) -> DataFrame:
        """The rows that all commits wrote under ``name``, in one scan; ``like`` gives their columns."""
        last = self.last_commit()
        if last is None:
            return like.limit(0)
        return self.spark.read.parquet(f"{self.root}/{name}").where(F.col("v") <= last["version"]).select(*like.columns)

    def read_deltas(self, like: DataFrame) -> DataFrame:
        """Only the rows that were committed, without the base."""
        return self.committed("data", like)

    def read(self) -> DataFrame:
        return self.base.unionByName(self.read_deltas(self.base))

    def next_version(self) -> int:
        return (self.last_commit() or {"version": 0})["version"] + 1

    def commit(self, rows: DataFrame, record: dict) -> dict:
        """Write ``rows`` as the next version, then its record with their number. Returns the record."""
        version = self.next_version()
        rows.write.mode("overwrite").parquet(f"{self.root}/data/v={version}")
        record = dict(record, version=version, rows=self.spark.read.parquet(f"{self.root}/data/v={version}").count())
        if "rows_before" in record:
            record["rows_after"] = record["rows_before"] + record["rows"]
        self.spark.createDataFrame([(json.dumps(record, default=str),)], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{self.root}/log/{version:09d}")
        self._last = record
        return record

    def write_side(self, name: str, df: DataFrame, version: int) -> None:
        """Write a side output (such as a rejection report) for the version about to be committed."""
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/v={version}")
