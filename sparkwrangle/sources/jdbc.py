"""JDBC read in parallel id slices, and keyed append of new rows only.

Neither is run by the registered jobs, since they need a live database.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def jdbc_read(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
              properties: dict | None = None, lower: int | None = None, upper: int | None = None) -> DataFrame:
    """Read ``table`` as ``num_partitions`` parallel range scans on the numeric ``key``.

    Spark's slices cover every value once: the first is open below, the last
    open above, and NULL keys go to the first slice. When no bounds are given
    they are read from the table with one ``min``/``max`` query.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                                 properties=props).first()
        lower, upper = bounds["lo"], bounds["hi"]
    if lower is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lower), upperBound=int(upper) + 1,
                           numPartitions=num_partitions, properties=props)


def jdbc_append_new(df: DataFrame, url: str, table: str, keys: Sequence[str],
                    properties: dict | None = None) -> int:
    """Append rows whose key the database table lacks; returns how many were sent.

    The existing keys are read back and removed with an anti join first, so a
    rerun appends nothing. The append itself is one Spark write; with one
    writer at a time no key is appended twice.
    """
    props = dict(properties or {})
    existing = df.sparkSession.read.jdbc(url, table, properties=props).select(*keys)
    new = df.join(existing, list(keys), "left_anti")
    count = new.count()
    if count:
        new.write.jdbc(url, table, mode="append", properties=props)
    return count
