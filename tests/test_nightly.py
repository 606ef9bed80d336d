from __future__ import annotations

import datetime as dt

from topup_analytics.plans.nightly import by_arrival_date


def test_a_night_reads_only_its_own_records(spark, tmp_path):
    noon = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = [("topup-log", 0, i, noon + dt.timedelta(hours=6 * i), f"line {i}") for i in range(9)] + [("topup-log", 0, 9, None, "undated")]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, arrival_ts timestamp, value string")
    arrivals = by_arrival_date(log, f"{tmp_path}/arrivals")
    first = (noon.date() - dt.date(1970, 1, 1)).days
    nights = {n: {r.offset for r in arrivals.where(f"night = {n}").collect()} for n in range(first, first + 3)}
    assert nights == {first: {0, 1}, first + 1: {2, 3, 4, 5}, first + 2: {6, 7, 8}}
    assert arrivals.count() == 9
    plan = arrivals.where(f"night = {first}")._jdf.queryExecution().executedPlan().toString()
    assert "(night#" in plan.split("PartitionFilters: [")[1].split("]")[0]
