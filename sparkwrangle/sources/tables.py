"""Parquet tables addressed by a folder and a table name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet table; selecting ``columns`` lets the scan prune the rest."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_evolved_table(spark: SparkSession, base_dir: str, name: str, schema: str,
                       defaults: dict[str, str]) -> DataFrame:
    """Read a table whose older files may lack some columns.

    ``schema`` is the current one, whichever file is read first. Rows from files without a
    column take its value in ``defaults`` (SQL text), or NULL; rows from files with it keep
    their value, NULL included. This is how Spark reads a column added with a DEFAULT, so
    the scan still prunes columns and pushes filters down.
    """
    fields = T.StructType.fromDDL(schema).fields
    declared = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": defaults[f.name]} if f.name in defaults
                                           else None) for f in fields])
    return spark.read.schema(declared).parquet(table_path(base_dir, name)).select(*declared.names)


def scan_ordered(df: DataFrame, columns: Sequence[str], key: str | Sequence[str]) -> DataFrame:
    """Named columns of a table in ascending key order (a distributed range sort)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.select(*columns).orderBy(*keys)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as Parquet. New locations only by default, so a table is
    never overwritten while a plan may still be reading it."""
    df.write.mode(mode).parquet(path)
