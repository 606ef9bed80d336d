"""Money per day and province with every order counted once, over the topic and the archive together.

The same log line can reach the topic several times and lie in several archived
files. Copies are recognised by their exact text (one leading byte-order mark
aside), through its SHA-256 digest, so the shuffle carries a fixed few bytes per
record. Copies are counted inside each task first: a line repeated a million
times reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.operators import facts as fact_ops
from topup_analytics.operators.classify import classify_records, kept_records
from topup_analytics.plans.batch import dimension_from
from topup_analytics.sources import tables
from topup_analytics.sources.dictionary import ProvinceDimension


def settle_orders(texts: DataFrame, dimension: ProvinceDimension) -> DataFrame:
    """Orders and money per day and province from the log lines in ``text``, and what repeats would have added."""
    facts = fact_ops.enrich_kept(kept_records(classify_records(texts, "text")), dimension)
    digest = F.unhex(F.sha2(F.regexp_replace("text", "^\ufeff", ""), 256))
    per_order = (
        facts.select(digest.alias("order"), "day_key", "province", "is_success", "fee")
        .groupBy("order", "day_key", "province", "is_success", "fee")
        .agg((F.count(F.lit(1)) - 1).alias("repeats"))
    )
    return per_order.groupBy("day_key", "province").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_success").cast("long").alias("successes"),
        F.sum("fee").alias("money"),
        F.sum("repeats").alias("repeats"),
        F.sum(F.col("fee") * F.col("repeats")).alias("repeated_money"),
    )


def distinct_orders(texts: DataFrame, dimension: ProvinceDimension) -> DataFrame:
    """The facts of every order once, from the log lines in ``text``."""
    facts = fact_ops.enrich_kept(kept_records(classify_records(texts, "text")), dimension)
    columns = ["day_key", "hour_key", "province", "is_success", "fee", "is_paid", "latency_ms"]
    digest = F.unhex(F.sha2(F.regexp_replace("text", "^\ufeff", ""), 256))
    return facts.select(digest.alias("order"), *columns).distinct().select(*columns)


def all_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log lines of topic and archive as ``text``."""
    return tables.topic_records(spark, data_dir).select(F.col("value").alias("text")).unionByName(
        tables.archived_lines(spark, data_dir).select(F.col("line").alias("text"))
    )


def topup_settlement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return settle_orders(all_texts(spark, data_dir), dimension_from(spark, data_dir))
