"""Per-batch report tables that a replayed batch rewrites instead of duplicating.

Two backends share one interface, ``replace_batch(df, batch_id)`` and ``read()``:

* :class:`JdbcBatchTable` writes to a relational database. Tasks fill a staging table
  through Spark's JDBC writer; one transaction then deletes the batch's old rows and
  takes over the new ones. Readers see either, and a failure at any point leaves the old.
* :class:`ParquetBatchTable` keeps the table as Parquet on shared storage,
  a folder per write; a rewrite appends a newer version of its batch that readers
  prefer (see :mod:`topup_analytics.sinks.versioned`).

Table names follow the report consumers: ``protime`` (hourly failures by
province), ``provinceTopN`` (province ranking), ``RealTime`` (hourly money and
paid orders) and ``failTopN`` (daily failure ranking).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.sinks.versioned import append_version, next_version, read_latest

# Destination table of each per-batch report.
FAILURES_TABLE = "protime"
RANKING_TABLE = "provinceTopN"
HOURLY_TABLE = "RealTime"
FAILURE_RANKING_TABLE = "failTopN"


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.select(F.lit(batch_id).cast("long").alias("batch_id"), *df.columns)


class BatchTable(Protocol):
    """A table in which a batch that is written again replaces its rows."""

    def replace_batch(self, df: DataFrame, batch_id: int) -> None: ...

    def read(self) -> DataFrame: ...


class ParquetBatchTable:
    """A per-batch table stored as Parquet under ``root/name``.

    ``empty`` is a frame with the report's columns; a table that has stored no
    batch yet reads back as it, with ``batch_id`` first.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, empty: DataFrame | None = None):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.name = name
        self.empty = empty

    def replace_batch(self, df: DataFrame, batch_id: int) -> None:
        append_version(with_batch_id(df, batch_id), self.path, scope=str(batch_id))

    def read(self) -> DataFrame:
        try:
            rows = read_latest(self.spark, self.path, "batch_id")
        except AnalysisException:
            if self.empty is None:
                raise
            return with_batch_id(self.empty, -1).limit(0)
        return rows.select(F.col("batch_id").cast("long").alias("batch_id"),
                           *[c for c in rows.columns if c != "batch_id"])


class ParquetTableSet:
    """Tables under ``root`` that are only ever replaced together: readers see the last complete set."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def replace(self, tables: dict[str, DataFrame]) -> None:
        folder = f"{self.root}/{next_version()}"
        for name, rows in tables.items():
            rows.write.parquet(f"{folder}/{name}")
        # The new set counts from here on.
        append_version(self.spark.range(1).select(F.lit(folder).alias("folder"), F.lit(",".join(tables)).alias("names")), f"{self.root}/_sets")

    def read(self) -> dict[str, DataFrame]:
        newest = read_latest(self.spark, f"{self.root}/_sets").first()
        return {name: self.spark.read.parquet(f"{newest.folder}/{name}") for name in newest.names.split(",")}


class JdbcBatchTable:
    """A per-batch table in a relational database reached through JDBC.

    ``empty`` has the report's columns; the table is made from it if it is missing.
    ``string_types`` sets the column types for that
    (for example ``"hour_key VARCHAR(10), province VARCHAR(64)"``).
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        empty: DataFrame,
        properties: dict[str, str] | None = None,
        string_types: str | None = None,
        batch_size: int = 1000,
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.staging = f"{name}_staging"
        self.empty = empty
        self.properties = dict(properties or {})
        self.string_types = string_types
        self.batch_size = batch_size

    def connect(self):
        """A JDBC connection of the driver."""
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def _write(self, df: DataFrame, name: str, mode: str) -> None:
        # A staging table is emptied rather than made anew, so that it keeps its column types.
        writer = df.write.mode(mode).option("batchsize", self.batch_size).option("truncate", "true")
        if self.string_types:
            writer = writer.option("createTableColumnTypes", self.string_types)
        writer.jdbc(self.url, name, properties=self.properties)

    def stage(self, df: DataFrame, batch_id: int) -> None:
        """Fill the staging table; the table itself does not change, but exists afterwards."""
        self._write(with_batch_id(self.empty, batch_id).limit(0), self.name, "append")
        self._write(with_batch_id(df, batch_id), self.staging, "overwrite")

    def replace_batch(self, df: DataFrame, batch_id: int) -> None:
        self.stage(df, batch_id)
        publish_staged([self], batch_id)

    def read(self) -> DataFrame:
        self._write(with_batch_id(self.empty, -1).limit(0), self.name, "append")
        return self.spark.read.jdbc(self.url, self.name, properties=self.properties)


def publish_staged(tables: Sequence[JdbcBatchTable], batch_id: int | None = None) -> None:
    """Replace a batch's rows, or all rows, in all ``tables`` of one database by the staged ones, in one transaction."""
    connection = tables[0].connect()
    try:
        connection.setAutoCommit(False)
        try:
            quote = connection.getMetaData().getIdentifierQuoteString().strip()
            for table in tables:
                where = "" if batch_id is None else f" WHERE {quote}batch_id{quote} = {int(batch_id)}"
                columns = ", ".join(f"{quote}{c}{quote}" for c in ["batch_id", *table.empty.columns])
                for statement in (
                    f"DELETE FROM {table.name}{where}",
                    f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {table.staging}",
                ):
                    prepared = connection.prepareStatement(statement)
                    prepared.executeUpdate()
                    prepared.close()
            connection.commit()
        except Exception:
            connection.rollback()
            raise
    finally:
        connection.close()
