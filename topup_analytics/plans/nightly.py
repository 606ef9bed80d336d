"""Nightly processing: only what arrived on a day is read, and the totals it changes are published anew.

Each night lands its facts (partitioned by request day) and rejects, then
publishes the new totals of every request day it touched. The totals of earlier
nights come from the published history, one row per night and request day, so a
night never rereads older log records. Running a night again replaces its
outputs; when its input changed, run the later nights again too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.operators import reports
from topup_analytics.plans.batch import dimension_from
from topup_analytics.plans.landing import landing_rows
from topup_analytics.runtime import new_run_dir
from topup_analytics.schemas import RECORD_KEY
from topup_analytics.sinks.relational import ParquetBatchTable
from topup_analytics.sinks.versioned import append_version, read_versions
from topup_analytics.sources import tables
from topup_analytics.sources.dictionary import ProvinceDimension

_MEASURES = {"orders": "bigint", "money": "double", "successes": "bigint", "total_latency_ms": "bigint"}
_HISTORY = "day_key string, " + ", ".join(
    f"{prefix}{name} {kind}" for prefix in ("added_", "") for name, kind in _MEASURES.items()
)


class NightlyTotals:
    """The nightly job's outputs under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.landing = f"{out_dir.rstrip('/')}/landing"
        self.history = ParquetBatchTable(spark, out_dir, "totals", spark.createDataFrame([], _HISTORY))

    def run(self, records: DataFrame, dimension: ProvinceDimension, run_day: str) -> None:
        """Process the records that arrived on ``run_day`` (yyyyMMdd)."""
        rows = landing_rows(records, dimension, RECORD_KEY, "value").withColumn("run_day", F.lit(run_day))
        version = append_version(rows.hint("rebalance", "kind", "day_key"), self.landing,
                                 partition_by=["kind", "day_key"], scope=run_day)
        facts = read_versions(records.sparkSession, self.landing).where(
            (F.col("write_version") == version) & (F.col("kind") == "fact")
        )
        added = reports.daily_kpis(facts).withColumnsRenamed({name: f"added_{name}" for name in _MEASURES})
        earlier = self.history.read().where(F.col("batch_id") < int(run_day)).groupBy("day_key").agg(
            *[F.sum(f"added_{name}").alias(f"_{name}") for name in _MEASURES]
        )
        totals = added.join(earlier, "day_key", "left").withColumns(
            {name: F.col(f"added_{name}") + F.coalesce(f"_{name}", F.lit(0)) for name in _MEASURES}
        )
        self.history.replace_batch(totals.drop(*[f"_{name}" for name in _MEASURES]).coalesce(1), int(run_day))

    def published(self) -> DataFrame:
        """Every total ever published: one row per night and request day it touched."""
        return self.history.read().select(F.col("batch_id").cast("string").alias("run_day"), "day_key",
                                          "added_orders", *_MEASURES)


def by_arrival_date(log: DataFrame, path: str) -> DataFrame:
    """Store ``log`` at ``path`` in one folder per UTC arrival date, read back with ``night``, the days since 1970."""
    day = F.floor(F.unix_micros("arrival_ts") / F.lit(86_400_000_000))
    dated = log.where(F.col("arrival_ts").isNotNull()).withColumn("night", day)
    dated.hint("rebalance", "night").write.partitionBy("night").parquet(path)
    return log.sparkSession.read.schema(dated.schema).parquet(path)


def topup_nightly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every night of the log in order of arrival date (UTC).

    The log is first stored by arrival date, so each night reads its own records only.
    """
    dimension = dimension_from(spark, data_dir, snapshot=True)
    nightly = NightlyTotals(spark, new_run_dir(spark, "nightly"))
    arrivals = by_arrival_date(tables.topic_records(spark, data_dir), new_run_dir(spark, "arrivals"))
    # One row per calendar day.
    for night in sorted(row.night for row in arrivals.select("night").distinct().collect()):
        start = dt.datetime.fromtimestamp(night * 86_400, dt.timezone.utc)
        nightly.run(arrivals.where(F.col("night") == night).drop("night"), dimension, f"{start:%Y%m%d}")
    return nightly.published()
