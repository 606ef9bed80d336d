"""The database's report tables restated over topic and archive, and lines of the archive that the topic lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.operators import reports
from topup_analytics.plans.batch import dimension_from
from topup_analytics.plans.settlement import all_texts, distinct_orders
from topup_analytics.plans.sinks import JDBC_TEXT_TYPES
from topup_analytics.runtime import new_run_dir
from topup_analytics.sinks import relational
from topup_analytics.sinks.topic import land_lines
from topup_analytics.sources import tables

RESTATED = {
    relational.FAILURES_TABLE: reports.hourly_province_failures,
    relational.RANKING_TABLE: reports.province_ranking,
    relational.HOURLY_TABLE: reports.hourly_volume,
    relational.FAILURE_RANKING_TABLE: reports.failure_ranking_all_days,
}


def report_measures(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per stored measure: ``report, period, province, measure, value``."""
    found = None
    for name, table in stored.items():
        period = next((c for c in ("hour_key", "day_key") if c in table.columns), None)
        measures = [c for c in table.columns if c not in ("batch_id", "province", period)]
        pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
        rows = table.select(
            F.lit(name).alias("report"),
            (F.col(period) if period else F.lit("")).alias("period"),
            (F.col("province") if "province" in table.columns else F.lit("")).alias("province"),
            F.inline(pairs),
        )
        found = rows if found is None else found.unionByName(rows)
    return found


def topup_restatement_job(spark: SparkSession, data_dir: str, jdbc_url: str | None = None, jdbc_properties=None) -> DataFrame:
    """Replace all report tables together by reports that count every order once; returns their measures."""
    orders = distinct_orders(all_texts(spark, data_dir), dimension_from(spark, data_dir))
    stored = new_run_dir(spark, "orders")
    orders.write.parquet(stored)
    orders = spark.read.schema(orders.schema).parquet(stored)
    restated = {name: report(orders) for name, report in RESTATED.items()}
    if jdbc_url:
        made = {
            name: relational.JdbcBatchTable(spark, jdbc_url, name, rows.limit(0), jdbc_properties, JDBC_TEXT_TYPES.get(name))
            for name, rows in restated.items()
        }
        for name, table in made.items():
            table.stage(restated[name], 0)
        relational.publish_staged(list(made.values()))
        return report_measures({name: table.read() for name, table in made.items()})
    together = relational.ParquetTableSet(spark, new_run_dir(spark, "tables"))
    together.replace(restated)
    return report_measures(together.read())


def missing_lines(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Every different text of ``lines(line)`` that no record of ``records(value)`` has, once, as ``line``.

    Byte-order marks at the start are ignored and left out; null values hold no text.
    """
    def texts(rows: DataFrame, column: str) -> DataFrame:
        return rows.select(F.regexp_replace(column, "^\ufeff+", "").alias("line")).where("line is not null")

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("key", F.unhex(F.sha2("line", 256)))

    known = keyed(texts(records, "value")).select("key").distinct()
    archived = keyed(texts(lines, "line")).groupBy("key").agg(F.first("line").alias("line"))
    return archived.join(known, "key", "left_anti").select("line")


def topup_gap_repair_job(spark: SparkSession, data_dir: str, topic: str = "topup-log") -> DataFrame:
    """Publish the archived lines that never reached the topic; returns the records added."""
    records = tables.topic_records(spark, data_dir).where(F.col("topic") == F.lit(topic))
    missing = missing_lines(tables.archived_lines(spark, data_dir), records)
    return land_lines(missing, new_run_dir(spark, "topic"), topic).select("topic", "value")
