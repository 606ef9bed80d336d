"""Batch jobs over a folder of input tables, one function per report.

Each function takes a session and the folder holding the input tables and
returns the report as a lazy DataFrame. The log is parsed once per job; the
dictionary is counted and joined by that checked size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topup_analytics.operators import facts as fact_ops
from topup_analytics.operators import parse as parse_ops
from topup_analytics.operators import reports
from topup_analytics.operators.classify import classify_records, kept_records
from topup_analytics.plans.landing import LandedLog, land_log
from topup_analytics.runtime import new_run_dir
from topup_analytics.schemas import RECORD_KEY
from topup_analytics.sources import tables
from topup_analytics.sources.dictionary import ProvinceDimension, load_dimension, province_dictionary

# The day a single-day failure ranking reports when none is given.
DEFAULT_RANKING_DAY = "20260312"
# Rows kept by the top-n province ranking when no n is given.
DEFAULT_TOP_N = 10


def dimension_from(spark: SparkSession, data_dir: str, snapshot: bool = False) -> ProvinceDimension:
    """The province dictionary of ``data_dir``; ``snapshot`` freezes it for a long-running stream."""
    return load_dimension(spark, tables.province_lines(spark, data_dir), snapshot)


def log_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of the log topic: record key plus every fact column."""
    return fact_ops.order_facts(tables.topic_records(spark, data_dir), dimension_from(spark, data_dir))


def _kept_with(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept records with their fact columns, before the province join (for reports without provinces)."""
    kept = kept_records(classify_records(tables.topic_records(spark, data_dir)))
    kept = fact_ops.with_time_keys(fact_ops.with_latency(fact_ops.with_outcomes(kept)))
    return kept.select(*RECORD_KEY, "request_id", "day_key", "hour_key", "minute_key", "province_code",
                       "is_success", "fee", "is_paid", "latency_ms")


def parse_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ops.parse_log(tables.topic_records(spark, data_dir))


def filter_notifications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ops.filter_notifications(tables.topic_records(spark, data_dir))


def filter_interface_ok_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ops.filter_interface_ok(tables.topic_records(spark, data_dir))


def land_topic_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> LandedLog:
    """Land the log's facts (partitioned by day) and its quarantine in one pass."""
    return land_log(spark, tables.topic_records(spark, data_dir), dimension_from(spark, data_dir),
                    out_dir or new_run_dir(spark, "log-landing"), RECORD_KEY, "value")


def log_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the log's bad records with their first failing reason; read the quarantine back."""
    return land_topic_log(spark, data_dir).rejects()


def order_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept_with(spark, data_dir).select(*RECORD_KEY, "is_success", "fee", "is_paid")


def order_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept_with(spark, data_dir).select(*RECORD_KEY, "latency_ms")


def order_time_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept_with(spark, data_dir).select(*RECORD_KEY, "day_key", "hour_key", "minute_key")


def order_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table (partitioned by day) and the quarantine; read the facts back."""
    return land_topic_log(spark, data_dir).facts()


def province_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return province_dictionary(tables.province_lines(spark, data_dir))


def province_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _kept_with(spark, data_dir)
    return fact_ops.attach_province(kept, dimension_from(spark, data_dir)).select(
        *RECORD_KEY, "province_code", "province"
    )


def daily_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals over the log. Needs no province, so it skips the dictionary join."""
    return reports.daily_kpis(_kept_with(spark, data_dir))


def hourly_province_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_province_failures(log_facts(spark, data_dir))


def province_success_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.province_success_rate(log_facts(spark, data_dir))


def minute_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.minute_volume(_kept_with(spark, data_dir))


def hourly_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_volume(_kept_with(spark, data_dir))


def day_hour_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_hour_totals(_kept_with(spark, data_dir))


def province_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.province_ranking(log_facts(spark, data_dir))


def province_ranking_top_n_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    return reports.province_ranking_top_n(log_facts(spark, data_dir), n)


def failure_ranking_job(spark: SparkSession, data_dir: str, day_key: str = DEFAULT_RANKING_DAY) -> DataFrame:
    return reports.failure_ranking(log_facts(spark, data_dir), day_key)


def failure_ranking_all_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failure_ranking_all_days(log_facts(spark, data_dir))


def daily_province_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_province_kpis(log_facts(spark, data_dir))


def province_success_rate_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.province_success_rate_daily(log_facts(spark, data_dir))
