"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os

from topup_analytics.operators import facts as fact_ops
from topup_analytics.operators import reports
from topup_analytics.operators.classify import classify_records, kept_records
from topup_analytics.plans import backfill, batch, diagnostics
from topup_analytics.sources import tables
from topup_analytics.sources.dictionary import load_dimension


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_one_json_parse_and_pruned_scan(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    records = tables.topic_records(spark, data_dir)
    for df in (batch.daily_kpis_job(spark, data_dir), batch.log_facts(spark, data_dir),
               fact_ops.log_rejects(records), diagnostics.log_outcome_counts_job(spark, data_dir)):
        plan = _optimized(df)
        assert plan.count("from_json(") == 1, plan
        physical = _plan(df)
        assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
    daily = _plan(batch.daily_kpis_job(spark, data_dir))
    assert "ReadSchema: struct<value:string>" in daily or "struct<value:string>" in daily


def test_each_time_of_a_record_is_checked_once(spark, data_root):
    records = tables.topic_records(spark, os.path.join(data_root, "sf0.001"))
    kept = fact_ops.with_latency(fact_ops.with_outcomes(kept_records(classify_records(records))))
    # The request's milliseconds and minute, and the notification's milliseconds.
    assert _optimized(kept).count("gettimestamp(") == 3


def test_dictionary_join_is_broadcast_and_aggregation_partial(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(batch.hourly_province_failures_job(spark, data_dir))
    assert "BroadcastHashJoin" in plan
    assert plan.count("HashAggregate(keys=[hour_key") == 2
    assert plan.count("Exchange hashpartitioning(hour_key") == 1


def test_positions_read_key_columns_only(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(diagnostics.consumer_lag_job(spark, data_dir))
    assert "struct<topic:string,partition:int,offset:bigint>" in plan
    assert "value:string" not in plan


def test_landed_facts_prune_by_day(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    dimension = load_dimension(spark, tables.province_lines(spark, data_dir))
    outputs = backfill.run_backfill(spark, tables.archived_lines(spark, data_dir), dimension, str(tmp_path))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(reports.failure_ranking(outputs.facts(), "20260312"))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:]]
    assert scans and all("write_version" in scan and "day_key" in scan and "20260312" in scan for scan in scans)


def test_large_dictionary_joins_salted(spark, data_root):
    from topup_analytics.operators import facts as ops

    data_dir = os.path.join(data_root, "sf0.001")
    kept = kept_records(classify_records(tables.topic_records(spark, data_dir)))
    lines = tables.province_lines(spark, data_dir)
    small = load_dimension(spark, lines)
    large = load_dimension(spark, lines, broadcast_limit=0)
    broadcast = ops.attach_province(kept, small).select("topic", "partition", "offset", "province")
    want = sorted(broadcast.collect())
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = ops.attach_province(kept, large).select("topic", "partition", "offset", "province")
        plan = _plan(salted)
        assert "SortMergeJoin" in plan and "_salt" in plan
        assert sorted(salted.collect()) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
