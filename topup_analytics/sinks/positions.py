"""A consumer position store kept as a table: the stored rows plus appended updates.

The store starts from a snapshot of ``group_id, field, next_offset`` rows (for
example an export of the hashes a consumer group kept). Updates are appended to
a table on shared storage with a larger version; reading the store returns, per
group and field, the newest value. Writing the same positions twice leaves the
store as it was, and an interrupted update never loses the previous positions.

An update may carry the number of the batch that read up to it. The newest such
number says which batches of a group are complete (see :mod:`topup_analytics.plans.live`).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.sinks.versioned import VERSION_COL, append_version, latest_rows

_UPDATES_DDL = f"group_id string, field string, next_offset string, batch bigint, {VERSION_COL} bigint"


class TablePositionStore:
    """Positions of consumer groups: a read-only snapshot plus appended updates under ``updates_path``."""

    def __init__(self, spark: SparkSession, snapshot: DataFrame, updates_path: str):
        self.spark = spark
        self.snapshot = snapshot.select("group_id", "field", "next_offset")
        self.updates_path = updates_path

    def write(self, rows: DataFrame, batch: int | None = None) -> None:
        """Store ``group_id, field, next_offset`` rows, replacing the same group and field."""
        rows = rows.select("group_id", "field", "next_offset", F.lit(batch).cast("long").alias("batch"))
        append_version(rows, self.updates_path)

    def finish_batch(self, group: str, batch: int, rows: DataFrame | None = None) -> None:
        """Store the group's positions after ``batch``, and that it is complete even if it moved none."""
        done = self.spark.range(1).select(F.lit(group).alias("group_id"), F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("next_offset"))
        self.write((rows.unionByName(done) if rows is not None else done).coalesce(1), batch)

    def last_batch(self, group: str) -> int | None:
        """The number of the last complete batch of ``group``; None if it never stored one."""
        updates = self._updates()
        return updates and updates.where(F.col("group_id") == F.lit(group)).agg(F.max("batch")).first()[0]

    def _updates(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_UPDATES_DDL).parquet(self.updates_path)
        except AnalysisException:
            return None

    def read(self) -> DataFrame:
        """The current store: the newest value of every group and field."""
        base = self.snapshot.withColumn(VERSION_COL, F.lit(0).cast("long"))
        updates = self._updates()
        if updates is not None:
            base = base.unionByName(updates.where("field is not null").drop("batch"))
        return latest_rows(base, ["group_id", "field"]).dropDuplicates(["group_id", "field"])
