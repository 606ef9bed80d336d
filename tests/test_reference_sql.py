"""Each batch job against its DuckDB statement in ``batch_sql``, on a scale of the tables and the odd copy."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb
import pytest

from topup_analytics.plans import backfill, batch, batch_sql, diagnostics, nightly, restatement, resume, settlement, sinks

CASES = {
    "parse_log": (batch.parse_log_job, batch_sql.PARSE_LOG_SQL),
    "filter_notifications": (batch.filter_notifications_job, batch_sql.FILTER_NOTIFICATIONS_SQL),
    "filter_interface_ok": (batch.filter_interface_ok_job, batch_sql.FILTER_INTERFACE_OK_SQL),
    "log_rejects": (batch.log_rejects_job, batch_sql.LOG_REJECTS_SQL),
    "order_outcomes": (batch.order_outcomes_job, batch_sql.ORDER_OUTCOMES_SQL),
    "order_latency": (batch.order_latency_job, batch_sql.ORDER_LATENCY_SQL),
    "order_time_keys": (batch.order_time_keys_job, batch_sql.ORDER_TIME_KEYS_SQL),
    "order_facts": (batch.order_facts_job, batch_sql.ORDER_FACTS_SQL),
    "province_dictionary": (batch.province_dictionary_job, batch_sql.PROVINCE_DICTIONARY_SQL),
    "province_lookup": (batch.province_lookup_job, batch_sql.PROVINCE_LOOKUP_SQL),
    "daily_kpis": (batch.daily_kpis_job, batch_sql.DAILY_KPIS_SQL),
    "hourly_province_failures": (batch.hourly_province_failures_job, batch_sql.HOURLY_PROVINCE_FAILURES_SQL),
    "province_success_rate": (batch.province_success_rate_job, batch_sql.PROVINCE_SUCCESS_RATE_SQL),
    "minute_volume": (batch.minute_volume_job, batch_sql.MINUTE_VOLUME_SQL),
    "hourly_volume": (batch.hourly_volume_job, batch_sql.HOURLY_VOLUME_SQL),
    "day_hour_totals": (batch.day_hour_totals_job, batch_sql.DAY_HOUR_TOTALS_SQL),
    "province_ranking": (batch.province_ranking_job, batch_sql.PROVINCE_RANKING_SQL),
    "province_ranking_top_n": (batch.province_ranking_top_n_job, batch_sql.PROVINCE_RANKING_TOP_10_SQL),
    "failure_ranking": (batch.failure_ranking_job, batch_sql.FAILURE_RANKING_20260312_SQL),
    "failure_ranking_all_days": (batch.failure_ranking_all_days_job, batch_sql.FAILURE_RANKING_ALL_DAYS_SQL),
    "daily_province_kpis": (batch.daily_province_kpis_job, batch_sql.DAILY_PROVINCE_KPIS_SQL),
    "province_success_rate_daily": (batch.province_success_rate_daily_job, batch_sql.PROVINCE_SUCCESS_RATE_DAILY_SQL),
    "log_outcome_counts": (diagnostics.log_outcome_counts_job, batch_sql.LOG_OUTCOME_COUNTS_SQL),
    "unknown_province_codes": (diagnostics.unknown_province_codes_job, batch_sql.UNKNOWN_PROVINCE_CODES_SQL),
    "unused_province_codes": (diagnostics.unused_province_codes_job, batch_sql.UNUSED_PROVINCE_CODES_SQL),
    "duplicate_request_ids": (diagnostics.duplicate_request_ids_job, batch_sql.DUPLICATE_REQUEST_IDS_SQL),
    "late_arrivals": (diagnostics.late_arrivals_job, batch_sql.LATE_ARRIVALS_SQL),
    "province_dictionary_conflicts": (diagnostics.province_dictionary_conflicts_job,
                                      batch_sql.PROVINCE_DICTIONARY_CONFLICTS_SQL),
    "stored_positions": (diagnostics.stored_positions_job, batch_sql.STORED_POSITIONS_SQL),
    "resume_start_positions": (diagnostics.resume_start_positions_job, batch_sql.RESUME_START_POSITIONS_SQL),
    "consumer_lag": (diagnostics.consumer_lag_job, batch_sql.CONSUMER_LAG_SQL),
    "offset_store_upsert": (diagnostics.offset_store_upsert_job, batch_sql.OFFSET_STORE_UPSERT_SQL),
    "backfill_daily_kpis": (backfill.backfill_daily_kpis_job, batch_sql.BACKFILL_DAILY_KPIS_SQL),
    "topup_backfill_job": (backfill.topup_backfill_job, batch_sql.BACKFILL_DAILY_KPIS_SQL),
    "file_rejects": (backfill.file_rejects_job, batch_sql.FILE_REJECTS_SQL),
    "combined_daily_kpis": (backfill.combined_daily_kpis_job, batch_sql.COMBINED_DAILY_KPIS_SQL),
    "sink_daily_kv": (sinks.sink_daily_kv_job, batch_sql.DAILY_KV_SQL),
    "sink_failures_jdbc": (sinks.sink_failures_job, batch_sql.SINK_FAILURES_SQL),
    "sink_success_rate_jdbc": (sinks.sink_success_rate_job, batch_sql.SINK_SUCCESS_RATE_SQL),
    "sink_hourly_jdbc": (sinks.sink_hourly_job, batch_sql.SINK_HOURLY_SQL),
    "sink_failure_ranking_jdbc": (sinks.sink_failure_ranking_job, batch_sql.SINK_FAILURE_RANKING_SQL),
    "topup_resume_stored_offsets": (resume.topup_resume_stored_offsets_job, batch_sql.RESUMED_DAILY_KPIS_SQL),
    "publish_log": (sinks.publish_lines_job, batch_sql.PUBLISH_LOG_SQL),
    "reject_reasons_by_partition": (diagnostics.reject_reasons_by_partition_job,
                                    batch_sql.REJECT_REASONS_BY_PARTITION_SQL),
    "failure_causes_daily": (diagnostics.failure_causes_daily_job, batch_sql.FAILURE_CAUSES_DAILY_SQL),
    "topup_settlement_job": (settlement.topup_settlement_job, batch_sql.TOPUP_SETTLEMENT_SQL),
    "topup_nightly_job": (nightly.topup_nightly_job, batch_sql.TOPUP_NIGHTLY_SQL),
    "province_outages": (diagnostics.province_outages_job, batch_sql.PROVINCE_OUTAGES_SQL),
    "peak_open_orders_hourly": (diagnostics.peak_open_orders_hourly_job, batch_sql.PEAK_OPEN_ORDERS_HOURLY_SQL),
    "topup_restatement_job": (restatement.topup_restatement_job, batch_sql.TOPUP_RESTATEMENT_SQL),
    "topup_gap_repair_job": (restatement.topup_gap_repair_job, batch_sql.GAP_REPAIR_SQL),
    "reject_reasons_daily": (diagnostics.reject_reasons_daily_job, batch_sql.REJECT_REASONS_DAILY_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in ("topup_log", "topup_files", "province_lines", "offset_store"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name):
    job, sql = CASES[name]
    df = job(spark, data_dir)
    columns, want = duck_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    got = collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = collections.Counter(tuple(_norm(v) for v in r) for r in want)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
