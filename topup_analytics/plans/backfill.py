"""The whole job in batch over archived log files, and the reports that read those files.

The archive is parsed once. Facts and rejects leave that one pass together, as
one landing write partitioned by kind (and by ``day_key`` for facts); every
report then reads the landed, columnar fact table instead of parsing JSON again.
A rerun appends a new version of each output, which readers prefer, so a rerun
replaces the previous outputs without deleting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.operators import facts as fact_ops
from topup_analytics.operators import reports
from topup_analytics.operators.classify import classify_records, kept_records, rejected_records
from topup_analytics.plans.landing import LandedLog, land_log
from topup_analytics.runtime import new_run_dir
from topup_analytics.sinks.versioned import append_version, next_version, read_latest
from topup_analytics.sources import tables
from topup_analytics.sources.dictionary import ProvinceDimension, load_dimension

# The column that identifies an archived line's source.
FILE_KEY = ["file_name"]


def _kept_file_facts(lines: DataFrame) -> DataFrame:
    """Kept archived lines with fact columns, before the province join."""
    kept = kept_records(classify_records(lines, value_col="line"))
    return fact_ops.with_time_keys(fact_ops.with_latency(fact_ops.with_outcomes(kept)))


def backfill_daily_kpis(lines: DataFrame) -> DataFrame:
    """Daily totals over archived lines; a leading byte-order mark of a line is ignored."""
    return reports.daily_kpis(_kept_file_facts(lines))


def file_rejects(lines: DataFrame) -> DataFrame:
    """Archived lines that cannot become facts: ``file_name, line, reason``."""
    return rejected_records(classify_records(lines, value_col="line")).select("file_name", "line", "reason")


def combined_daily_kpis(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Daily totals over the topic and the archive together, nothing de-duplicated.

    The kept rows of both sources are unioned before one aggregation, so the
    two sources share a single shuffle of partial sums.
    """
    log_kept = fact_ops.with_time_keys(fact_ops.with_latency(fact_ops.with_outcomes(
        kept_records(classify_records(records)))))
    cols = ["day_key", "is_success", "fee", "latency_ms"]
    both = log_kept.select(*cols).unionByName(_kept_file_facts(lines).select(*cols))
    return reports.daily_kpis(both)


class BackfillOutputs:
    """Where a backfill writes, and how to read each output back."""

    REPORTS = ("hourly_province_failures", "province_ranking", "hourly_volume", "day_hour_totals",
               "failure_ranking_all_days", "daily_kpis")

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")

    @property
    def landing(self) -> str:
        return f"{self.out_dir}/landing"

    @property
    def landed(self) -> LandedLog:
        return LandedLog(self.spark, self.landing, FILE_KEY, "line")

    def report_path(self, name: str) -> str:
        return f"{self.out_dir}/reports/{name}"

    def facts(self) -> DataFrame:
        return self.landed.facts()

    def rejects(self) -> DataFrame:
        return self.landed.rejects()

    def report(self, name: str) -> DataFrame:
        return read_latest(self.spark, self.report_path(name))


def run_backfill(spark: SparkSession, lines: DataFrame, dimension: ProvinceDimension, out_dir: str) -> BackfillOutputs:
    """Land facts and rejects of ``lines`` and write every batch report under ``out_dir``."""
    outputs = BackfillOutputs(spark, out_dir)
    version = next_version()
    facts = land_log(spark, lines, dimension, outputs.landing, FILE_KEY, "line", version).facts()
    built = {
        "hourly_province_failures": reports.hourly_province_failures(facts),
        "province_ranking": reports.province_ranking(facts),
        "hourly_volume": reports.hourly_volume(facts),
        "day_hour_totals": reports.day_hour_totals(facts),
        "failure_ranking_all_days": reports.failure_ranking_all_days(facts),
        "daily_kpis": reports.daily_kpis(facts),
    }
    for name, df in built.items():
        append_version(df, outputs.report_path(name), version)
    return outputs


def backfill_daily_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_daily_kpis(tables.archived_lines(spark, data_dir))


def file_rejects_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine the archive's bad lines (with the facts beside them) and read the quarantine back."""
    dimension = load_dimension(spark, tables.province_lines(spark, data_dir))
    landed = land_log(spark, tables.archived_lines(spark, data_dir), dimension,
                      out_dir or new_run_dir(spark, "archive-landing"), FILE_KEY, "line")
    return landed.rejects()


def combined_daily_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined_daily_kpis(tables.topic_records(spark, data_dir), tables.archived_lines(spark, data_dir))


def topup_backfill_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the backfill over the archive of ``data_dir``; returns the daily totals it wrote."""
    out_dir = out_dir or new_run_dir(spark, "backfill")
    dimension = load_dimension(spark, tables.province_lines(spark, data_dir))
    outputs = run_backfill(spark, tables.archived_lines(spark, data_dir), dimension, out_dir)
    return outputs.report("daily_kpis")
