"""Command line: run a report, the archive backfill, a streaming job or a replay of archived files.

    python -m topup_analytics report daily_kpis --data /data/topup --out /reports/daily
    python -m topup_analytics backfill --data /data/topup --out /shared/backfill
    python -m topup_analytics stream --bootstrap broker:9092 --topic topup-log \\
        --data /data/topup --out /shared/jobs/topup --interval "3 seconds" --max-records 2400
    python -m topup_analytics live --bootstrap broker:9092 --partitions 8 --group topup-stats \\
        --data /data/topup --out /shared/jobs/live --jdbc-url jdbc:mysql://db/reports
    python -m topup_analytics replay --files /data/archive --bootstrap broker:9092 --topic topup-log

``--data`` is a folder of Parquet tables (``topup_log``, ``topup_files``,
``province_lines``, ``offset_store``). A report is written as Parquet to a new
folder; the command refuses to write over an existing one.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from topup_analytics.operators import positions
from topup_analytics.plans import backfill, batch, diagnostics, resume, streams
from topup_analytics.plans.live import DEFAULT_TRIGGER_INTERVAL, start_live_job
from topup_analytics.plans.sinks import batch_table
from topup_analytics.runtime import build_session
from topup_analytics.sinks.positions import TablePositionStore
from topup_analytics.sinks.topic import land_lines, publish_to_kafka
from topup_analytics.sources import tables
from topup_analytics.sources.files import scan_log_files
from topup_analytics.streaming.source import LogSource

# Reports the command line can run, by name.
REPORTS = {
    "parse_log": batch.parse_log_job,
    "log_rejects": batch.log_rejects_job,
    "order_facts": batch.order_facts_job,
    "province_dictionary": batch.province_dictionary_job,
    "daily_kpis": batch.daily_kpis_job,
    "hourly_province_failures": batch.hourly_province_failures_job,
    "province_success_rate": batch.province_success_rate_job,
    "minute_volume": batch.minute_volume_job,
    "hourly_volume": batch.hourly_volume_job,
    "day_hour_totals": batch.day_hour_totals_job,
    "province_ranking": batch.province_ranking_job,
    "province_ranking_top_n": batch.province_ranking_top_n_job,
    "failure_ranking": batch.failure_ranking_job,
    "failure_ranking_all_days": batch.failure_ranking_all_days_job,
    "daily_province_kpis": batch.daily_province_kpis_job,
    "province_success_rate_daily": batch.province_success_rate_daily_job,
    "log_outcome_counts": diagnostics.log_outcome_counts_job,
    "unknown_province_codes": diagnostics.unknown_province_codes_job,
    "unused_province_codes": diagnostics.unused_province_codes_job,
    "duplicate_request_ids": diagnostics.duplicate_request_ids_job,
    "late_arrivals": diagnostics.late_arrivals_job,
    "approx_distinct_requests_daily": diagnostics.approx_distinct_requests_daily_job,
    "latency_quantiles_daily": diagnostics.latency_quantiles_daily_job,
    "arrival_delay_quantiles_daily": diagnostics.arrival_delay_quantiles_daily_job,
    "reject_reasons_by_partition": diagnostics.reject_reasons_by_partition_job,
    "reject_reasons_daily": diagnostics.reject_reasons_daily_job,
    "province_dictionary_conflicts": diagnostics.province_dictionary_conflicts_job,
    "stored_positions": diagnostics.stored_positions_job,
    "resume_start_positions": diagnostics.resume_start_positions_job,
    "consumer_lag": diagnostics.consumer_lag_job,
    "province_outages": diagnostics.province_outages_job,
    "peak_open_orders_hourly": diagnostics.peak_open_orders_hourly_job,
    "backfill_daily_kpis": backfill.backfill_daily_kpis_job,
    "combined_daily_kpis": backfill.combined_daily_kpis_job,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="topup_analytics", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="run one batch report and write it as Parquet")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--data", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--day", help="day (yyyyMMdd) for failure_ranking")

    fill = sub.add_parser("backfill", help="land facts and rejects of the archive and write every report")
    fill.add_argument("--data", required=True)
    fill.add_argument("--out", required=True)

    stream = sub.add_parser("stream", help="run the streaming job")
    stream.add_argument("--data", required=True, help="folder holding province_lines")
    stream.add_argument("--out", required=True, help="job folder: tables and checkpoints")
    stream.add_argument("--bootstrap", help="Kafka bootstrap servers")
    stream.add_argument("--topic", default="topup-log")
    stream.add_argument("--landed", help="folder of landed topic files, instead of Kafka")
    stream.add_argument("--interval", help="trigger interval; without it, run until caught up")
    stream.add_argument("--max-records", type=int, help="most records per micro-batch (Kafka)")
    stream.add_argument("--max-files", type=int, help="most files per micro-batch (landed folder)")

    live = sub.add_parser("live", help="keep the report tables of a consumer group until stopped")
    live.add_argument("--data", required=True, help="folder holding province_lines and offset_store")
    live.add_argument("--out", required=True, help="job folder: checkpoints, positions and, without a database, tables")
    live.add_argument("--group", default=positions.DEFAULT_GROUP)
    live.add_argument("--topic", default=positions.DEFAULT_TOPIC)
    live.add_argument("--interval", default=DEFAULT_TRIGGER_INTERVAL)
    live.add_argument("--bootstrap", help="Kafka bootstrap servers")
    live.add_argument("--partitions", type=int, help="partitions of the topic (Kafka)")
    live.add_argument("--landed", help="folder of landed topic files, instead of Kafka")
    live.add_argument("--jdbc-url", help="database of the report tables")
    live.add_argument("--jdbc-property", action="append", default=[], metavar="NAME=VALUE", help="for example user=reports")

    replay = sub.add_parser("replay", help="publish every line of archived log files to a topic")
    replay.add_argument("--files", required=True, help="folder of log files")
    replay.add_argument("--topic", default=positions.DEFAULT_TOPIC)
    replay.add_argument("--bootstrap", help="Kafka bootstrap servers")
    replay.add_argument("--landed", help="folder of landed topic files, instead of Kafka")
    return parser


def _run_live(spark: SparkSession, args: argparse.Namespace) -> None:
    store = TablePositionStore(spark, tables.offset_store(spark, args.data), f"{args.out}/positions")
    if args.bootstrap:
        options = {"kafka.bootstrap.servers": args.bootstrap}
        source = resume.kafka_source_from_store(spark, options, store, list(range(args.partitions)), args.group, args.topic)
    else:
        source = LogSource(landed_path=args.landed)
    properties = dict(p.split("=", 1) for p in args.jdbc_property)

    def table(name: str, empty: DataFrame):
        return batch_table(name, empty, f"{args.out}/tables", args.jdbc_url, properties)

    dimension = batch.dimension_from(spark, args.data, snapshot=True)
    start_live_job(spark, source, store, table, dimension, args.out, args.group, args.topic, args.interval).awaitTermination()


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command in ("live", "replay") and not (args.bootstrap or args.landed):
        print("give --bootstrap or --landed", file=sys.stderr)
        return 2
    if args.command == "live" and args.bootstrap and not args.partitions:
        print("--bootstrap needs --partitions", file=sys.stderr)
        return 2
    spark = build_session()
    if args.command == "report":
        if args.day and args.name != "failure_ranking":
            print("--day applies to failure_ranking only", file=sys.stderr)
            return 2
        if args.day:
            df = batch.failure_ranking_job(spark, args.data, args.day)
        else:
            df = REPORTS[args.name](spark, args.data)
        df.write.mode("errorifexists").parquet(args.out)
    elif args.command == "backfill":
        backfill.topup_backfill_job(spark, args.data, args.out)
    elif args.command == "live":
        _run_live(spark, args)
    elif args.command == "replay":
        lines = scan_log_files(spark, args.files)
        if args.bootstrap:
            publish_to_kafka(lines, args.topic, {"kafka.bootstrap.servers": args.bootstrap})
        else:
            land_lines(lines, args.landed, args.topic)
    else:
        if args.bootstrap:
            source = LogSource(
                kafka_options={"kafka.bootstrap.servers": args.bootstrap, "subscribe": args.topic},
                max_records_per_trigger=args.max_records,
            )
        elif args.landed:
            source = LogSource(landed_path=args.landed, max_files_per_trigger=args.max_files)
        else:
            print("give --bootstrap or --landed", file=sys.stderr)
            return 2
        dimension = batch.dimension_from(spark, args.data, snapshot=True)
        streams.topup_stream_job(spark, source, dimension, args.out, trigger_interval=args.interval, keep_running=True)
    return 0


if __name__ == "__main__":
    sys.exit(main())
