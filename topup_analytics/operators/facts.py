"""The order fact table every report reads, and its building blocks.

One fact row per kept record: a recharge notification whose interface call
succeeded and which passes every check. Repeated records are not removed; a
re-sent order counts each time it appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_analytics.operators.classify import classify_records, kept_records, rejected_records
from topup_analytics.operators.joins import join_checked
from topup_analytics.schemas import FACT_COLUMNS, RECORD_KEY
from topup_analytics.sources.dictionary import ProvinceDimension

UNKNOWN_PROVINCE = "UNKNOWN"


def with_outcomes(kept: DataFrame) -> DataFrame:
    """``fee`` (the fee on success, 0 on failure) and ``is_paid`` (1 when the fee is non-zero).

    Negative fees count as paid; ``-0`` does not. A zero-fee success is a success
    that is not paid.
    """
    fee = F.when(F.col("is_success") == 1, F.col("fee_value")).otherwise(F.lit(0.0))
    return kept.withColumn("fee", fee).withColumn("is_paid", (F.col("fee") != 0.0).cast("int"))


def with_latency(kept: DataFrame) -> DataFrame:
    """``latency_ms``: notification minus request time on success, 0 on failure."""
    latency = F.when(F.col("is_success") == 1, F.col("notify_ms") - F.col("request_ms")).otherwise(F.lit(0))
    return kept.withColumn("latency_ms", latency.cast("long"))


def with_time_keys(kept: DataFrame) -> DataFrame:
    """Day, hour and minute keys: the first 8, 10 and 12 characters of the request id."""
    return kept.withColumns(
        {
            "day_key": F.substring("request_id", 1, 8),
            "hour_key": F.substring("request_id", 1, 10),
            "minute_key": F.substring("request_id", 1, 12),
        }
    )


def attach_province(orders: DataFrame, dimension: ProvinceDimension) -> DataFrame:
    """Add ``province``: the dictionary name of the exact ``province_code`` text, else UNKNOWN.

    A left join keeps every order, so the row count is unchanged; unknown and
    missing codes share the one group UNKNOWN. The dictionary is broadcast only
    when its checked row count is within the limit; a larger one is joined with a
    salted shuffle (:func:`~topup_analytics.operators.joins.join_checked`), so a
    code carried by a third of all orders still spreads over many tasks.
    """
    table = dimension.table.select("province_code", F.col("province").alias("_province_name"))
    joined = join_checked(orders, table, ["province_code"], "left", dimension.rows, dimension.broadcast_limit)
    return joined.withColumn("province", F.coalesce(F.col("_province_name"), F.lit(UNKNOWN_PROVINCE))).drop(
        "_province_name"
    )


def enrich_kept(kept: DataFrame, dimension: ProvinceDimension) -> DataFrame:
    """Kept records with every fact column added (and their source columns still present)."""
    return attach_province(with_time_keys(with_latency(with_outcomes(kept))), dimension)


def split_log(records: DataFrame, dimension: ProvinceDimension, value_col: str = "value"):
    """Classify records once and return ``(classified, facts_source, rejects_source)``.

    ``facts_source`` is the kept records with all fact columns, ``rejects_source``
    the rejected records with their ``reason``; both keep the input's columns so
    callers choose the key columns (record key or file name).
    """
    classified = classify_records(records, value_col)
    return classified, enrich_kept(kept_records(classified), dimension), rejected_records(classified)


def order_facts(records: DataFrame, dimension: ProvinceDimension) -> DataFrame:
    """The fact table of topic records: record key plus :data:`FACT_COLUMNS`."""
    _, facts, _ = split_log(records, dimension)
    return facts.select(*RECORD_KEY, *FACT_COLUMNS)


def log_rejects(records: DataFrame) -> DataFrame:
    """Topic records that cannot become facts, with the raw value and the first failing reason."""
    return rejected_records(classify_records(records)).select(*RECORD_KEY, "value", "reason")
