"""Outputs that a later write replaces, also when it has fewer rows or none. All log lines are made up."""

from __future__ import annotations

import json

from topup_analytics.operators.reports import failure_ranking_all_days
from topup_analytics.plans import backfill
from topup_analytics.plans.batch import dimension_from
from topup_analytics.sinks.keyvalue import TableHashStore, publish_daily_totals
from topup_analytics.sinks.relational import ParquetBatchTable

LINE = json.dumps({
    "serviceName": "reChargeNotifyReq", "interFacRst": "0000", "bussinessRst": "0000", "chargefee": "5",
    "requestId": "20260301101010123000000001", "receiveNotifyTime": "20260301101011123", "provinceCode": "228",
})


def test_rewriting_a_batch_without_rows_removes_its_rows(spark, tmp_path):
    table = ParquetBatchTable(spark, str(tmp_path), "report")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "province string, orders long")
    table.replace_batch(rows, 0)
    table.replace_batch(rows, 1)
    table.replace_batch(rows.limit(0), 0)
    assert {r.batch_id for r in table.read().collect()} == {1}


def test_a_table_whose_only_batch_is_empty_keeps_its_columns(spark, tmp_path):
    table = ParquetBatchTable(spark, str(tmp_path), "report")
    table.replace_batch(spark.createDataFrame([], "province string, orders long"), 0)
    assert table.read().columns == ["batch_id", "province", "orders"] and table.read().count() == 0


def test_backfill_of_corrected_lines_has_no_rejects(spark, data_root, tmp_path):
    dimension = dimension_from(spark, f"{data_root}/sf0.001")
    for lines, kept, rejected in (([LINE, "{bad"], 1, 1), ([LINE, LINE], 2, 0), (["{bad"], 0, 1)):
        archive = spark.createDataFrame([("f", line) for line in lines], "file_name string, line string")
        outputs = backfill.run_backfill(spark, archive, dimension, str(tmp_path))
        assert (outputs.facts().count(), outputs.rejects().count()) == (kept, rejected)


def test_reading_one_day_scans_only_its_newest_folder(spark, data_root, tmp_path):
    archive = spark.createDataFrame([("f", LINE)], "file_name string, line string")
    outputs = backfill.run_backfill(spark, archive, dimension_from(spark, f"{data_root}/sf0.001"), str(tmp_path))
    plan = outputs.facts().where("day_key = '20260301'")._jdf.queryExecution().executedPlan().toString()
    filters = [part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:]]
    assert len(filters) == 1 and all(name in filters[0] for name in ("write_version", "kind", "day_key"))


def test_the_newest_totals_win_whoever_publishes_them(spark, tmp_path):
    store = TableHashStore(spark, str(tmp_path / "kv"))
    for orders in (5, 9, 7):
        daily = spark.createDataFrame([("20260301", orders, 1.0, 1, 1)], "day_key string, orders long, money double, successes long, total_latency_ms long")
        publish_daily_totals(daily, store)
        assert {r.value for r in store.read().where("field = 'total'").collect()} == {float(orders)}


def test_failure_rate_takes_the_ratio_first(spark):
    facts = spark.range(160).selectExpr("'20260301' AS day_key", "'A' AS province", "IF(id < 23, 0, 1) AS is_success")
    assert failure_ranking_all_days(facts).first().failure_rate == 14.37
