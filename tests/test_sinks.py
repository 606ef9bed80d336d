"""Sinks: rewrites replace, positions upsert, published lines read back unchanged."""

from __future__ import annotations

import os

import pytest

from topup_analytics.operators import positions
from topup_analytics.plans import backfill
from topup_analytics.sinks.keyvalue import TableHashStore, daily_hash_entries
from topup_analytics.sinks.positions import TablePositionStore
from topup_analytics.sinks.relational import JdbcBatchTable, ParquetBatchTable, publish_staged
from topup_analytics.sinks.topic import land_lines
from topup_analytics.sources import tables
from topup_analytics.sources.dictionary import load_dimension
from topup_analytics.streaming.source import LogSource


def test_batch_table_rewrite_replaces(spark, tmp_path):
    table = ParquetBatchTable(spark, str(tmp_path), "protime")
    a = spark.createDataFrame([("2026030101", "X", 1), ("2026030101", "Y", 0)], "hour_key string, province string, failures long")
    b = spark.createDataFrame([("2026030102", "X", 3)], "hour_key string, province string, failures long")
    table.replace_batch(a, 0)
    table.replace_batch(b, 1)
    table.replace_batch(a, 0)
    rows = sorted(tuple(r) for r in table.read().collect())
    assert rows == [(0, "2026030101", "X", 1), (0, "2026030101", "Y", 0), (1, "2026030102", "X", 3)]


def test_hash_store_is_absolute(spark, tmp_path):
    daily = spark.createDataFrame([("20260301", 5, 6000.0, 4, 5685)],
                                  "day_key string, orders long, money double, successes long, total_latency_ms long")
    store = TableHashStore(spark, str(tmp_path / "kv"))
    store.put(daily_hash_entries(daily))
    store.put(daily_hash_entries(daily))
    got = {(r.key, r.field): r.value for r in store.read().collect()}
    assert got == {("20260301", "total"): 5.0, ("20260301", "money"): 6000.0, ("20260301", "success"): 4.0,
                   ("20260301", "time"): 5685.0}


def test_position_store_upsert(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    snapshot = tables.offset_store(spark, data_dir)
    records = tables.topic_records(spark, data_dir)
    store = TablePositionStore(spark, snapshot, str(tmp_path / "updates"))
    update = positions.positions_after_reading(records, "topup-stats")
    store.write(update)
    once = sorted(tuple(r) for r in store.read().collect())
    store.write(update)
    twice = sorted(tuple(r) for r in store.read().collect())
    assert once == twice
    new = {(r.group_id, r.field): r.next_offset for r in update.collect()}
    old = {(r.group_id, r.field): r.next_offset for r in snapshot.collect()}
    assert dict(((g, f), v) for g, f, v in once) == {**old, **new}
    reopened = TablePositionStore(spark, snapshot, str(tmp_path / "updates"))
    assert sorted(tuple(r) for r in reopened.read().collect()) == once
    merged = positions.upsert_positions(snapshot, update)
    assert sorted(tuple(r) for r in merged.collect()) == once


def test_kafka_start_from_store(spark, data_root, tmp_path):
    import json

    from topup_analytics.plans.resume import kafka_source_from_store

    store = TablePositionStore(spark, tables.offset_store(spark, os.path.join(data_root, "sf0.001")),
                               str(tmp_path / "updates"))
    source = kafka_source_from_store(spark, {"kafka.bootstrap.servers": "broker:9092"}, store, list(range(10)))
    starts = json.loads(source.starting_offsets)
    stored = {r.partition: r.next_offset for r in positions.stored_positions(store.read()).collect()
              if r.group_id == "topup-stats" and r.topic == "topup-log"}
    assert starts == {"topup-log": {str(p): stored.get(p, -2) for p in range(10)}}
    assert source.kafka_options["subscribe"] == "topup-log"


def test_stored_positions_split_at_last_hyphen(spark):
    # Invented store rows: hyphenated topics, a retired topic and malformed entries.
    store = spark.createDataFrame(
        [("g", "topup-log-12", "40"), ("g", "topup-log-v1-0", "7"), ("g", "nohyphen", "1"), ("g", "t-x", "2"),
         ("g", "t-3", "abc"), ("g", "t-4\n", "1"), ("g", "two\nlines-5", "6")],
        "group_id string, field string, next_offset string",
    )
    got = sorted(tuple(r) for r in positions.stored_positions(store).collect())
    assert got == [("g", "topup-log", 12, 40), ("g", "topup-log-v1", 0, 7), ("g", "two\nlines", 5, 6)]


def test_published_lines_read_back_and_later_runs_continue(spark, data_root, tmp_path):
    lines = tables.archived_lines(spark, os.path.join(data_root, "sf0.001")).repartition(3)
    folder = str(tmp_path / "topic")
    first = land_lines(lines, folder, "topup-log")
    second = land_lines(lines.limit(5), folder, "topup-log")
    assert first.select("value").exceptAll(lines.select("line")).count() == 0
    assert (first.count(), second.count()) == (lines.count(), 5)
    landed = spark.read.parquet(folder)
    assert landed.select("topic", "partition", "offset").distinct().count() == landed.count()
    assert landed.select("partition").distinct().count() == 3
    assert LogSource(landed_path=folder).read(spark).isStreaming


class _Connection:
    """Stands in for a database connection and notes what is asked of it; made up for the tests."""

    def __init__(self, fail_at: str | None = None):
        self.log, self._fail_at = [], fail_at

    def getIdentifierQuoteString(self):
        return "`"

    def getMetaData(self):
        return self

    def prepareStatement(self, statement):
        self.log.append(statement)
        if self._fail_at and self._fail_at in statement:
            raise OSError("made up: connection lost")
        return self

    def executeUpdate(self):
        return 1

    def __getattr__(self, name):
        return lambda *args: name == "close" or self.log.append(name)


def test_staged_rows_replace_a_batch_in_one_transaction(spark):
    empty = spark.createDataFrame([], "rank int, province string")
    first, second = (JdbcBatchTable(spark, "jdbc:none", name, empty) for name in ("provinceTopN", "protime"))
    first.connect = lambda: connection
    connection = _Connection()
    publish_staged([first, second], 7)
    moved = [s for s in connection.log if " " in s]
    assert connection.log == ["setAutoCommit", *moved, "commit"]
    assert moved[:2] == [
        "DELETE FROM provinceTopN WHERE `batch_id` = 7",
        "INSERT INTO provinceTopN (`batch_id`, `rank`, `province`) SELECT `batch_id`, `rank`, `province` FROM provinceTopN_staging",
    ]
    connection = _Connection(fail_at="INSERT INTO protime")
    with pytest.raises(OSError):
        publish_staged([first, second], 7)
    assert connection.log[-1] == "rollback" and "commit" not in connection.log


def test_backfill_rerun_replaces_outputs(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    dimension = load_dimension(spark, tables.province_lines(spark, data_dir))
    lines = tables.archived_lines(spark, data_dir)
    out = str(tmp_path / "backfill")
    first = backfill.run_backfill(spark, lines, dimension, out)
    n_facts, n_rejects = first.facts().count(), first.rejects().count()
    daily = sorted(tuple(r) for r in first.report("daily_kpis").collect())
    second = backfill.run_backfill(spark, lines, dimension, out)
    assert second.facts().count() == n_facts and second.rejects().count() == n_rejects
    assert sorted(tuple(r) for r in second.report("daily_kpis").collect()) == daily
    assert daily == sorted(tuple(r) for r in backfill.backfill_daily_kpis(lines).collect())
    classified = lines.count()
    filtered = classified - n_facts - n_rejects
    assert filtered >= 0
    day_provinces = second.facts().select("day_key", "province").distinct().count()
    assert second.report("failure_ranking_all_days").count() == day_provinces
