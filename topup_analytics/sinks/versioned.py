"""Append-only tables whose readers see the latest write.

Job outputs that a rerun or a replayed micro-batch must *replace* are never
deleted and rewritten. Each write puts its rows into a new ``write_version``
folder and then adds one commit row with its scope (the whole table, or one
``batch_id``), version and column types. Readers take the newest committed
version of each scope. A write without any rows therefore replaces earlier rows
too, an interrupted one is never seen, and only the folders that count are read.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_COL = "write_version"


def next_version() -> int:
    """A version number larger than any taken earlier on this clock (nanoseconds since the epoch)."""
    return time.time_ns()


def append_version(
    df: DataFrame, path: str, version: int | None = None, partition_by: Sequence[str] = (), scope: str = ""
) -> int:
    """Write ``df`` to the Parquet table at ``path`` as the new version of ``scope``; returns the version."""
    version = next_version() if version is None else version
    rows = df.withColumn(VERSION_COL, F.lit(version).cast("long"))
    rows.write.mode("append").partitionBy(VERSION_COL, *partition_by).parquet(path)
    commit = df.sparkSession.range(1).select(
        F.lit(scope).alias("scope"), F.lit(version).cast("long").alias("version"), F.lit(rows.schema.json()).alias("columns")
    )
    commit.coalesce(1).write.mode("append").parquet(_commits(path))
    return version


def _commits(path: str) -> str:
    return f"{path}/_commits"


def _read(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, int]:
    """All rows with their version, the commits, and the newest version."""
    commits = spark.read.schema("scope string, version long, columns string").parquet(_commits(path))
    newest = commits.orderBy(F.desc("version")).first()
    return spark.read.schema(T.StructType.fromJson(json.loads(newest.columns))).parquet(path), commits, newest.version


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every row ever written to the table at ``path``, with its ``write_version``."""
    return _read(spark, path)[0]


def latest_rows(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``table`` carrying the largest version of their ``keys``."""
    latest = table.groupBy(*keys).agg(F.max(VERSION_COL).alias("_latest"))
    return table.join(latest, on=list(keys)).where(F.col(VERSION_COL) == F.col("_latest")).drop("_latest", VERSION_COL)


def read_latest(spark: SparkSession, path: str, scope_col: str | None = None) -> DataFrame:
    """The newest version of the table at ``path``, or of each value of ``scope_col`` in it."""
    rows, commits, newest = _read(spark, path)
    if scope_col is None:
        return rows.where(F.col(VERSION_COL) == newest).drop(VERSION_COL)
    latest = commits.groupBy("scope").agg(F.max("version").alias("version"))
    same = (F.col(VERSION_COL) == F.col("version")) & (F.col(scope_col).cast("string") == F.col("scope"))
    return rows.join(latest, same, "left_semi").drop(VERSION_COL)
