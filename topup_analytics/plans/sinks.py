"""Batch runs of the sinks: key-value daily totals, the per-batch relational tables, the topic.

A batch run over the whole log is batch 0. Each job writes through the sink and
returns what the sink stores, read back. By default the relational tables are
Parquet tables under the session's checkpoint folder; pass ``jdbc_url`` (and
``jdbc_properties``) to write to a database through Spark's JDBC writer instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topup_analytics.operators import reports
from topup_analytics.plans.batch import DEFAULT_RANKING_DAY, daily_kpis_job, log_facts
from topup_analytics.runtime import new_run_dir
from topup_analytics.sinks import relational
from topup_analytics.sinks.keyvalue import TableHashStore, publish_daily_totals
from topup_analytics.sinks.topic import land_lines
from topup_analytics.sources import tables

# The topic archived lines are published to when none is given.
DEFAULT_TOPIC = "topup-log"

# Column types a database gets for the text columns of each table.
JDBC_TEXT_TYPES = {
    relational.FAILURES_TABLE: "hour_key VARCHAR(10), province VARCHAR(128)",
    relational.RANKING_TABLE: "province VARCHAR(128)",
    relational.HOURLY_TABLE: "hour_key VARCHAR(10)",
    relational.FAILURE_RANKING_TABLE: "day_key VARCHAR(8), province VARCHAR(128)",
}


def batch_table(name: str, empty: DataFrame, folder: str, jdbc_url: str | None = None, jdbc_properties=None) -> relational.BatchTable:
    """The report table ``name`` with the columns of ``empty``: in the database, or in ``folder`` without one."""
    if jdbc_url:
        return relational.JdbcBatchTable(empty.sparkSession, jdbc_url, name, empty, jdbc_properties, JDBC_TEXT_TYPES.get(name))
    return relational.ParquetBatchTable(empty.sparkSession, folder, name, empty)


def _write_and_read(
    spark: SparkSession,
    data_dir: str,
    name: str,
    report: Callable[[DataFrame], DataFrame],
    batch_id: int,
    jdbc_url: str | None,
    jdbc_properties,
) -> DataFrame:
    rows = report(log_facts(spark, data_dir))
    table = batch_table(name, spark.createDataFrame([], rows.schema), new_run_dir(spark, "tables"), jdbc_url, jdbc_properties)
    table.replace_batch(rows, batch_id)
    return table.read()


def sink_daily_kv_job(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Publish the daily totals of the whole log as hashes and read the store back."""
    store = store or TableHashStore(spark, new_run_dir(spark, "daily_kv"))
    publish_daily_totals(daily_kpis_job(spark, data_dir), store)
    return store.read()


def sink_failures_job(spark: SparkSession, data_dir: str, batch_id: int = 0, jdbc_url=None, jdbc_properties=None):
    return _write_and_read(spark, data_dir, relational.FAILURES_TABLE, reports.hourly_province_failures,
                           batch_id, jdbc_url, jdbc_properties)


def sink_success_rate_job(spark: SparkSession, data_dir: str, batch_id: int = 0, jdbc_url=None, jdbc_properties=None):
    return _write_and_read(spark, data_dir, relational.RANKING_TABLE, reports.province_ranking,
                           batch_id, jdbc_url, jdbc_properties)


def sink_hourly_job(spark: SparkSession, data_dir: str, batch_id: int = 0, jdbc_url=None, jdbc_properties=None):
    return _write_and_read(spark, data_dir, relational.HOURLY_TABLE, reports.hourly_volume,
                           batch_id, jdbc_url, jdbc_properties)


def sink_failure_ranking_job(
    spark: SparkSession,
    data_dir: str,
    day_key: str = DEFAULT_RANKING_DAY,
    batch_id: int = 0,
    jdbc_url=None,
    jdbc_properties=None,
):
    return _write_and_read(spark, data_dir, relational.FAILURE_RANKING_TABLE,
                           lambda facts: reports.failure_ranking(facts, day_key), batch_id, jdbc_url, jdbc_properties)


def publish_lines_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Publish every archived line to a landed topic and return the records this run added."""
    return land_lines(tables.archived_lines(spark, data_dir), new_run_dir(spark, "topic"), topic).select("topic", "value")
