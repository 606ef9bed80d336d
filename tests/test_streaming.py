"""Streams equal batch: over many micro-batches, across restarts and after a replayed batch."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from topup_analytics.operators import facts as fact_ops
from topup_analytics.operators import positions, reports
from topup_analytics.operators.classify import classify_records, kept_records
from topup_analytics.plans import backfill, streams
from topup_analytics.sources import tables
from topup_analytics.sources.dictionary import load_dimension
from topup_analytics.streaming.per_batch import BatchReportHandler
from topup_analytics.streaming.source import LogSource

# Invented extra records: a null value, a broken line, a re-sent order and a late order.
EXTRA = [
    ("topup-log", 9, 5, None),
    ("topup-log", 9, 6, "{broken"),
    ("topup-log", 9, 7, '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0000",'
                        '"chargefee":"700","requestId":"20260305101010101000000001",'
                        '"receiveNotifyTime":"20260305101011000","provinceCode":"228"}'),
    ("topup-log", 9, 9, '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0000",'
                        '"chargefee":"700","requestId":"20260305101010101000000001",'
                        '"receiveNotifyTime":"20260305101011000","provinceCode":"228"}'),
]


@pytest.fixture(scope="module")
def log(spark, data_root):
    base = tables.topic_records(spark, os.path.join(data_root, "sf0.001"))
    extra = spark.createDataFrame(
        [(t, p, o, None, v) for t, p, o, v in EXTRA],
        "topic string, partition int, offset long, arrival_ts timestamp, value string",
    ).withColumn("arrival_ts", F.current_timestamp())
    return base.unionByName(extra).cache()


@pytest.fixture(scope="module")
def dimension(spark, data_root):
    return load_dimension(spark, tables.province_lines(spark, os.path.join(data_root, "sf0.001")), snapshot=True)


def land(records, folder, chunks=4, part=0):
    """Write each partition's records in ``chunks`` offset-ordered files, oldest chunk first."""
    ranked = records.withColumn(
        "_chunk", F.ntile(chunks).over(Window.partitionBy("partition").orderBy("offset")) - 1
    )
    for chunk in range(chunks):
        (ranked.where(F.col("_chunk") == chunk).drop("_chunk")
         .repartition(2, "partition").write.mode("append").parquet(folder))
    return folder


def _batch_kept(records):
    kept = kept_records(classify_records(records))
    return fact_ops.with_time_keys(fact_ops.with_latency(fact_ops.with_outcomes(kept)))


def _rows(df, n_keys):
    return {tuple(r)[:n_keys]: tuple(round(x, 6) if isinstance(x, float) else x for x in tuple(r)[n_keys:])
            for r in df.collect()}


def test_running_daily_totals_equal_batch(spark, log, tmp_path):
    folder = land(log, str(tmp_path / "topic"))
    source = LogSource(landed_path=folder, max_files_per_trigger=2)
    got = streams.running_report(spark, source, "daily_totals", str(tmp_path / "out"))
    assert _rows(got, 1) == _rows(reports.daily_kpis(_batch_kept(log)), 1)
    batches = spark.read.parquet(str(tmp_path / "out" / "daily_totals")).select("batch_id").distinct().count()
    assert batches > 1


def test_running_province_totals_recompute_rates(spark, log, dimension, tmp_path):
    folder = land(log, str(tmp_path / "topic"))
    source = LogSource(landed_path=folder, max_files_per_trigger=3)
    got = streams.running_report(spark, source, "province_totals", str(tmp_path / "out"), dimension)
    want = reports.province_success_rate(fact_ops.attach_province(_batch_kept(log), dimension))
    assert _rows(got, 1) == _rows(want, 1)


def test_restart_and_replay_count_each_record_once(spark, log, tmp_path):
    folder, out = str(tmp_path / "topic"), str(tmp_path / "out")
    first = log.where((F.col("partition") != 9) & (F.col("offset") % 2 == 0))
    rest = log.subtract(first)
    source = LogSource(landed_path=folder, max_files_per_trigger=2)
    land(first, folder)
    streams.running_report(spark, source, "daily_totals", out)
    land(rest, folder)
    streams.running_report(spark, source, "daily_totals", out)
    # Force the last batch to run again: move its commit marker out of the checkpoint made above.
    commits = sorted(glob.glob(os.path.join(out, "_checkpoints", "daily_totals", "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    crc = os.path.join(os.path.dirname(last), "." + os.path.basename(last) + ".crc")
    os.replace(last, str(tmp_path / "moved-commit"))
    if os.path.exists(crc):
        os.replace(crc, str(tmp_path / "moved-commit.crc"))
    streams.running_report(spark, source, "daily_totals", out)
    final = streams.running_report(spark, source, "daily_totals", out)
    assert _rows(final, 1) == _rows(reports.daily_kpis(_batch_kept(log)), 1)


def test_per_batch_reports_sum_to_whole_log(spark, log, dimension, tmp_path):
    folder = land(log, str(tmp_path / "topic"))
    source = LogSource(landed_path=folder, max_files_per_trigger=2)
    names = ["hourly_failures", "hourly_volume", "province_ranking", "failure_ranking", "minute_volume",
             "day_hour_totals", "day_updates"]
    out = streams.per_batch_reports(spark, source, names, str(tmp_path / "out"), dimension)
    facts = fact_ops.attach_province(_batch_kept(log), dimension)
    summed = out["hourly_failures"].groupBy("hour_key", "province").agg(F.sum("failures"))
    assert _rows(summed, 2) == _rows(reports.hourly_province_failures(facts), 2)
    summed = out["hourly_volume"].groupBy("hour_key").agg(F.sum("paid_orders"), F.sum("money"))
    assert _rows(summed, 1) == _rows(reports.hourly_volume(facts), 1)
    summed = out["province_ranking"].groupBy("province").agg(F.sum("orders"), F.sum("successes"))
    whole = reports.province_success_rate(facts).select("province", "orders", "successes")
    assert _rows(summed, 1) == _rows(whole, 1)
    per_batch = out["failure_ranking"]
    assert per_batch.groupBy("batch_id", "day_key", "province").count().where("count > 1").count() == 0
    ranks = per_batch.groupBy("batch_id", "day_key").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert ranks.where("m != n").count() == 0
    assert out["minute_volume"].select("batch_id").distinct().count() > 1
    updates = out["day_updates"]
    summed = updates.groupBy("day_key").agg(F.sum("orders"))
    assert _rows(summed, 1) == _rows(facts.groupBy("day_key").count(), 1)
    assert updates.where("days_behind < 0").count() == 0
    newest = updates.groupBy("batch_id").agg(F.min("days_behind").alias("m"))
    assert newest.where("m != 0").count() == 0


def test_facts_and_rejects_land_exactly_once(spark, log, dimension, tmp_path):
    folder = land(log, str(tmp_path / "topic"))
    source = LogSource(landed_path=folder, max_files_per_trigger=2)
    out = str(tmp_path / "out")
    facts = streams.land_facts(spark, source, out, dimension)
    again = streams.land_facts(spark, source, out, dimension)
    want = fact_ops.order_facts(log, dimension)
    assert facts.count() == again.count() == want.count()
    assert again.exceptAll(want.select(*again.columns)).count() == 0
    rejects = streams.land_rejects(spark, source, out)
    assert rejects.count() == fact_ops.log_rejects(log).count()


def test_progress_and_throttle(spark, log, tmp_path):
    folder = land(log, str(tmp_path / "topic"), chunks=6)
    progress = streams.ingest_progress(spark, LogSource(landed_path=folder, max_files_per_trigger=3),
                                       str(tmp_path / "p"))
    want = positions.partition_bounds(log).select("topic", "partition", "log_end_offset")
    assert _rows(progress, 2) == _rows(want, 2)
    intake = streams.throttled_intake(spark, LogSource(landed_path=folder, max_files_per_trigger=4),
                                      str(tmp_path / "t"), trigger_interval=None)
    per_batch = intake.groupBy("batch_id").agg(F.sum("records").alias("n"))
    sizes = sorted(spark.read.parquet(p).count() for p in glob.glob(os.path.join(folder, "*.parquet")))
    assert per_batch.count() > 1
    assert per_batch.agg(F.max("n")).first()[0] <= sum(sizes[-4:])
    totals = intake.groupBy("topic", "partition").agg(F.sum("records"))
    assert _rows(totals, 2) == _rows(log.groupBy("topic", "partition").count(), 2)


def test_stream_job_publishes_daily_totals(spark, log, dimension, tmp_path):
    folder = land(log, str(tmp_path / "topic"))
    source = LogSource(landed_path=folder, max_files_per_trigger=2)
    outputs = streams.topup_stream_job(spark, source, dimension, str(tmp_path / "out"))
    want = _rows(reports.daily_kpis(_batch_kept(log)), 1)
    assert _rows(outputs.final_daily_totals(), 1) == want
    kv = {(r.key, r.field): r.value for r in outputs.kv.read().collect()}
    for day, (orders, money, successes, latency) in want.items():
        assert kv[(day[0], "total")] == orders and kv[(day[0], "success")] == successes
        assert kv[(day[0], "time")] == latency and abs(kv[(day[0], "money")] - money) < 1e-6
    ends = outputs.progress.read().groupBy("topic", "partition").agg(F.max("next_offset"))
    assert _rows(ends, 2) == _rows(positions.partition_bounds(log).select("topic", "partition", "log_end_offset"), 2)


def test_file_stream_equals_backfill(spark, tmp_path):
    # Invented log lines spread over three files; one file starts with a byte-order mark.
    line = ('{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0000","chargefee":"%d",'
            '"requestId":"2026030%d101010101000000001","receiveNotifyTime":"2026030%d101011000","provinceCode":"228"}')
    root = tmp_path / "archive"
    for i in range(3):
        day = root / f"2026030{i + 1}"
        day.mkdir(parents=True)
        body = "\n".join(line % (100 * (i + 1), i + 1, i + 1) for _ in range(i + 2)) + "\n\n{bad\n"
        (day / f"topup-{i}.log").write_text(("\ufeff" if i == 0 else "") + body, encoding="utf-8")
    got = streams.file_daily_totals(spark, str(root), str(tmp_path / "out"), max_files_per_trigger=1)
    from topup_analytics.sources.files import scan_log_files

    lines = scan_log_files(spark, str(root))
    assert lines.count() == 2 + 3 + 4 + 3 * 2
    assert lines.where(F.col("line").startswith("\ufeff")).count() == 1
    assert _rows(got, 1) == _rows(backfill.backfill_daily_kpis(lines), 1)


def test_batch_with_one_output_is_not_cached(spark, data_root):
    class Table:
        def replace_batch(self, rows, batch_id):
            self.plan, self.rows = rows._jdf.queryExecution().optimizedPlan().toString(), rows.count()

    dimension = load_dimension(spark, tables.province_lines(spark, os.path.join(data_root, "sf0.001")))
    records = tables.topic_records(spark, os.path.join(data_root, "sf0.001"))
    one, two = Table(), Table()
    BatchReportHandler(dimension, {"minute_volume": one})(records, 0)
    BatchReportHandler(dimension, {"minute_volume": two, "hourly_volume": Table()})(records, 0)
    assert "InMemoryRelation" not in one.plan and "InMemoryRelation" in two.plan
    assert one.rows == two.rows > 0
