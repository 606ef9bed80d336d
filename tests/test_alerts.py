"""Hours whose failures stand out, worked out by hand. All orders are made up for the tests."""

from __future__ import annotations

import json

import pytest

from topup_analytics.operators.reports import failure_alerts, task_hour_counts
from topup_analytics.plans import streams
from topup_analytics.sources.dictionary import load_dimension
from topup_analytics.streaming.source import LogSource

# Orders and failures of province North by hour.
NORTH = {"2026022823": (20, 2), "2026030100": (10, 2), "2026030123": (30, 6), "2026030200": (10, 9), "2026030300": (5, 5)}
# The 24 hours before each: across midnight and the end of a month, the same hour of the day before included.
EXPECTED = {
    "2026022823": (20, 2, 0, 0, False),  # nothing to compare with
    "2026030100": (10, 2, 20, 2, False),  # twice the usual rate, but only two failures
    "2026030123": (30, 6, 30, 4, False),  # 20% against 13.3%
    "2026030200": (10, 9, 40, 8, True),  # 90% against 20%
    "2026030300": (5, 5, 10, 9, False),  # 100% against 90%; hour 23 of the 1st is 25 hours back
}


def _facts() -> list[tuple]:
    rows = [(hour, "North", int(i >= failures)) for hour, (orders, failures) in NORTH.items() for i in range(orders)]
    return [*rows, *[("2026030200", "South", 0)] * 6]


def _rows(found) -> dict:
    return {(r.hour_key, r.province): (r.orders, r.failures, r.base_orders, r.base_failures, r.alert) for r in found.collect()}


WANTED = {**{(hour, "North"): row for hour, row in EXPECTED.items()}, ("2026030200", "South"): (6, 6, 0, 0, False)}


def test_flags(spark):
    facts = spark.createDataFrame(_facts(), "hour_key string, province string, is_success int")
    assert _rows(failure_alerts(facts)) == WANTED
    # 90% is exactly 4.5 times 20%.
    assert _rows(failure_alerts(facts, factor=4.5))[("2026030200", "North")][-1]
    assert not _rows(failure_alerts(facts, factor=4.51))[("2026030200", "North")][-1]
    assert not _rows(failure_alerts(facts, min_failures=10))[("2026030200", "North")][-1]
    assert failure_alerts(facts.limit(0)).count() == 0


def test_orders_are_counted_before_they_are_spread(spark):
    facts = spark.range(0, 50_000, 1, 2).selectExpr("'2026030100' AS hour_key", "'North' AS province", "CAST(id % 2 AS int) AS is_success")
    assert [tuple(r) for r in task_hour_counts(facts).collect()] == [("2026030100", "North", 25_000, 12_500)] * 2
    assert _rows(failure_alerts(facts)) == {("2026030100", "North"): (50_000, 25_000, 0, 0, False)}


@pytest.mark.parametrize("late_first", [False, True])
def test_late_orders_correct_the_hours_after_them(spark, tmp_path, late_first):
    def line(hour: str, province: str, success: int) -> str:
        order = {"serviceName": "reChargeNotifyReq", "interFacRst": "0000", "bussinessRst": "0000" if success else "1", "requestId": f"{hour}3000000" + "0" * 9}
        return json.dumps({**order, "chargefee": "1", "receiveNotifyTime": f"{hour}3000000", "provinceCode": province[0]})

    late = [r for r in _facts() if r[0] == "2026030123"]
    parts = [late, [r for r in _facts() if r not in late]]
    dimension = load_dimension(spark, spark.createDataFrame([(1, "N North"), (2, "S South")], "line_no long, line string"), snapshot=True)
    source = LogSource(landed_path=str(tmp_path / "topic"))
    for number, part in enumerate(parts if late_first else reversed(parts)):
        rows = [("log", number, i, None, line(*r)) for i, r in enumerate(part)]
        spark.createDataFrame(rows, "topic string, partition int, offset long, arrival_ts timestamp, value string").write.mode("append").parquet(str(tmp_path / "topic"))
        found = streams.running_report(spark, source, "failure_alerts", str(tmp_path / "out"), dimension)
    assert _rows(found) == WANTED
