"""Batch jobs for the data-quality diagnostics and the consumer positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topup_analytics.operators import facts as fact_ops
from topup_analytics.operators import incidents, positions, quality
from topup_analytics.operators.classify import classify_records, kept_records
from topup_analytics.plans.batch import log_facts
from topup_analytics.runtime import new_run_dir
from topup_analytics.sinks.positions import TablePositionStore
from topup_analytics.sources import tables
from topup_analytics.sources.dictionary import dictionary_conflicts, province_dictionary


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = kept_records(classify_records(tables.topic_records(spark, data_dir)))
    return fact_ops.with_time_keys(fact_ops.with_latency(fact_ops.with_outcomes(kept)))


def log_outcome_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per outcome over the whole log: kept, filtered or each reject reason."""
    return quality.log_outcome_counts(classify_records(tables.topic_records(spark, data_dir)))


def unknown_province_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province codes of kept orders without a dictionary entry, with order counts."""
    dictionary = province_dictionary(tables.province_lines(spark, data_dir))
    return quality.unknown_province_codes(_kept(spark, data_dir), dictionary)


def unused_province_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary entries no kept order carries."""
    dictionary = province_dictionary(tables.province_lines(spark, data_dir))
    return quality.unused_province_codes(_kept(spark, data_dir), dictionary)


def duplicate_request_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids on two or more kept orders, with copies and distinct raw values."""
    return quality.duplicate_request_ids(_kept(spark, data_dir))


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request day: orders, those that arrived on a later day, and the last arrival."""
    return quality.late_arrivals(_kept(spark, data_dir))


def approx_distinct_requests_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: exact orders and an estimate of distinct request ids."""
    return quality.approx_distinct_requests_daily(_kept(spark, data_dir))


def latency_quantiles_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: successes and approximate latency percentiles."""
    return quality.latency_quantiles_daily(_kept(spark, data_dir))


def arrival_delay_quantiles_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request day: how long after their request minute orders arrived."""
    return quality.arrival_delay_quantiles_daily(_kept(spark, data_dir))


def reject_reasons_by_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects per topic partition and reason, with the offsets they span."""
    return quality.reject_reasons_by_partition(classify_records(tables.topic_records(spark, data_dir)))


def reject_reasons_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects per arrival day and reason."""
    return quality.reject_reasons_daily(classify_records(tables.topic_records(spark, data_dir)))


def province_dictionary_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary codes defined on more than one usable line, and the winner."""
    return dictionary_conflicts(tables.province_lines(spark, data_dir))


def stored_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored consumer positions as topic, partition and next offset."""
    return positions.stored_positions(tables.offset_store(spark, data_dir))


def resume_start_positions_job(
    spark: SparkSession, data_dir: str, group: str = positions.DEFAULT_GROUP, topic: str = positions.DEFAULT_TOPIC
) -> DataFrame:
    """Where a restarted group starts in each partition of the topic."""
    return positions.resume_start_positions(
        tables.offset_store(spark, data_dir), tables.topic_records(spark, data_dir), group, topic
    )


def consumer_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stored position trails the end of its partition."""
    return positions.consumer_lag(tables.offset_store(spark, data_dir), tables.topic_records(spark, data_dir))


def offset_store_upsert_job(
    spark: SparkSession, data_dir: str, group: str = positions.DEFAULT_GROUP, store_dir: str | None = None
) -> DataFrame:
    """Record that ``group`` has read the whole log, then return the whole store read back."""
    store = TablePositionStore(
        spark, tables.offset_store(spark, data_dir), store_dir or new_run_dir(spark, "positions")
    )
    store.write(positions.positions_after_reading(tables.topic_records(spark, data_dir), group))
    return store.read()



def failure_causes_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request day: failures by stage and result code, and the fees of the failed records."""
    return quality.failure_causes_daily(classify_records(tables.topic_records(spark, data_dir)))


def province_outages_job(spark: SparkSession, data_dir: str, min_failures: int = 5) -> DataFrame:
    """Stretches in which a province had orders but no success."""
    return incidents.province_outages(log_facts(spark, data_dir), min_failures)


def peak_open_orders_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the most orders that waited for their notification at one instant."""
    return incidents.peak_open_orders_hourly(_kept(spark, data_dir))
