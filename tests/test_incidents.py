"""Outages, open orders, order status and repaired gaps on rows worked out by hand; all rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from topup_analytics.operators import incidents
from topup_analytics.plans.restatement import missing_lines
from topup_analytics.sinks.relational import ParquetTableSet
from topup_analytics.sinks.topic import land_lines


def test_outages_cross_quiet_minutes_and_days(spark):
    minutes = {"202603012358": (1, 0), "202603012359": (0, 2), "202603020004": (0, 3), "202603020005": (1, 4), "202603020006": (0, 4), "202603020007": (1, 0), "202603020009": (0, 9)}
    rows = [("A", m, success) for m, counts in minutes.items() for success, n in zip((1, 0), counts) for _ in range(n)]
    rows += [("B", "202603020001", 0)] * 5
    found = incidents.province_outages(spark.createDataFrame(rows, "province string, minute_key string, is_success int"))
    assert sorted(tuple(r) for r in found.select("province", "first_minute", "last_minute", "failures", "recovered_minute").collect()) == [
        ("A", "202603012359", "202603020004", 5, "202603020005"),
        ("A", "202603020009", "202603020009", 9, None),
        ("B", "202603020001", "202603020001", 5, None),
    ]


def test_open_orders_are_carried_over_hours(spark):
    hour = 3_600_000
    orders = [  # value, request and notification in milliseconds from 1970, latency
        ("a", 10, 2 * hour + 5, 2 * hour - 5), ("a", 10, 2 * hour + 5, 2 * hour - 5), ("b", 20, 30, 10), ("c", 30, 40, 10),
        ("d", hour + 7, None, 0), ("e", 2 * hour + 5, 2 * hour + 6, 1), ("f", 5 * hour, None, 0),
    ]
    rows = [(v, f"19700101{a // hour:02}", a, b, latency) for v, a, b, latency in orders]
    frame = spark.createDataFrame(rows, "value string, hour_key string, request_ms long, notify_ms long, latency_ms long")
    found = {r.hour_key: (r.peak_open, r.peak_at) for r in incidents.peak_open_orders_hourly(frame).collect()}
    assert found == {
        "1970010100": (2, "19700101000000020"),
        "1970010101": (1, "19700101010000000"),  # nothing begins in this hour, but one order is still open
        "1970010102": (1, "19700101020000000"),
        "1970010105": (0, None),
    }


def test_the_newest_record_of_an_order_wins_however_the_log_is_cut(spark):
    schema = "request_id string, arrival_ts int, topic string, partition int, offset long, day_key string, province string, is_success int, fee double, latency_ms long"
    rows = [("r", at, "t", p, o, "20260301", f"{at}-{p}-{o}", 1, 1.0, 1) for at, p, o in [(5, 0, 9), (5, 1, 2), (5, 1, 3), (4, 2, 99)]]
    frame = spark.createDataFrame(rows, schema)
    for cut in range(5):
        parts = [incidents.newest_orders(frame.where(F.col("offset") % 5 <= cut)), incidents.newest_orders(frame.where(F.col("offset") % 5 > cut))]
        row = incidents.merge_newest_orders(parts[0].unionByName(parts[1])).collect()
        assert [(r.province, r.notifications, r.last_arrival) for r in row] == [("5-1-3", 4, 5)]


def test_a_gap_is_repaired_once(spark, tmp_path):
    lines = spark.createDataFrame([("a",), ("\ufeffb",), ("b",), ("",), ("\ufeff\ufeffc",), ("C",), ("a ",)], "line string")
    topic = str(tmp_path)
    land_lines(spark.createDataFrame([("\ufeffa",), ("c",), (None,)], "line string"), topic, "t")
    assert sorted(r.value for r in land_lines(missing_lines(lines, spark.read.parquet(topic)), topic, "t").collect()) == ["", "C", "a ", "b"]
    assert missing_lines(lines, spark.read.parquet(topic)).count() == 0


def test_tables_of_a_set_change_together(spark, tmp_path):
    tables, rows = ParquetTableSet(spark, str(tmp_path)), spark.range(3)
    tables.replace({"one": rows, "two": rows})

    class Broken:
        @property
        def write(self):
            raise OSError("made up: disk full")

    try:
        tables.replace({"one": rows.limit(1), "two": Broken()})
    except OSError:
        pass
    assert {name: table.count() for name, table in tables.read().items()} == {"one": 3, "two": 3}
