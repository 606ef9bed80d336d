"""Diagnostics that explain the reports: where records went, and what in the data is odd."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_analytics.functions.times import day_key_number, epoch_millis, minute_is_valid, utc_day_number
from topup_analytics.operators.classify import FILTERED_INTERFACE, KEPT, REJECT_REASONS

# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the latency quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def log_outcome_counts(classified: DataFrame) -> DataFrame:
    """Records per outcome: kept, filtered_service, filtered_interface or a reject reason."""
    return classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("records"))


def unknown_province_codes(kept: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Province codes of kept orders without a dictionary entry, with their order counts.

    The orders are first reduced to one row per code (a partial aggregation), so
    the anti-join only sees as many rows as there are distinct codes.
    """
    per_code = kept.groupBy("province_code").agg(F.count(F.lit(1)).alias("orders"))
    return per_code.join(dictionary.select("province_code"), on="province_code", how="left_anti")


def unused_province_codes(kept: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Dictionary entries whose code no kept order carries, compared exactly."""
    used = kept.where(F.col("province_code").isNotNull()).select("province_code").distinct()
    return dictionary.join(used, on="province_code", how="left_anti").select("province_code", "province")


def duplicate_request_ids(kept: DataFrame) -> DataFrame:
    """Request ids on two or more kept records, with copies and distinct raw values.

    Values are compared through their SHA-256 digests, so the shuffle carries a
    fixed 64 characters per record instead of lines that can be kilobytes long.
    """
    return (
        kept.select("request_id", F.sha2(F.col("value"), 256).alias("_digest"))
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("_digest").alias("distinct_values"))
        .where(F.col("copies") >= 2)
    )


def late_arrivals(kept: DataFrame) -> DataFrame:
    """Per request day: orders, those that arrived on a later UTC date, and the last arrival."""
    late = (utc_day_number(F.col("arrival_ts")) > day_key_number(F.col("day_key"))).cast("long")
    return kept.groupBy("day_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(late).cast("long").alias("late_orders"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def approx_distinct_requests_daily(kept: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day: exact order count and a HyperLogLog++ estimate of distinct request ids."""
    return kept.groupBy("day_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("request_id", rsd).alias("distinct_requests"),
    )


def latency_quantiles_daily(kept: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day: successes and the approximate 50th, 90th and 99th latency percentiles of successes."""
    successes = kept.where(F.col("is_success") == 1)
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        successes.groupBy("day_key")
        .agg(F.count(F.lit(1)).alias("successes"), q.alias("_q"))
        .select(
            "day_key",
            "successes",
            F.col("_q")[0].cast("long").alias("p50_ms"),
            F.col("_q")[1].cast("long").alias("p90_ms"),
            F.col("_q")[2].cast("long").alias("p99_ms"),
        )
    )


def arrival_delay_quantiles_daily(kept: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per request day: how long after their request minute kept orders arrived, in seconds.

    Approximate 50th, 90th and 99th percentiles and the exact largest delay; a long
    tail means the day's running totals keep changing for that long.
    """
    minute_ms = epoch_millis(F.concat(F.col("minute_key"), F.lit("00000")))
    delay = ((F.unix_millis(F.col("arrival_ts")) - minute_ms) / F.lit(1000)).cast("long")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (
        kept.groupBy("day_key")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"), F.max(delay).alias("max_delay_s"))
        .select(
            "day_key",
            "orders",
            F.col("_q")[0].alias("p50_delay_s"),
            F.col("_q")[1].alias("p90_delay_s"),
            F.col("_q")[2].alias("p99_delay_s"),
            "max_delay_s",
        )
    )


def reject_reasons_by_partition(classified: DataFrame) -> DataFrame:
    """Rejected records per topic partition and reason, with the offsets they span."""
    return (
        classified.where(F.col("outcome").isin(*REJECT_REASONS))
        .groupBy("topic", "partition", F.col("outcome").alias("reason"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )


def reject_reasons_daily(classified: DataFrame) -> DataFrame:
    """Rejected records per arrival day (UTC, yyyyMMdd) and reason.

    Bad records have no trustworthy request time, so they are counted by when
    they arrived; a reason that jumps on one day points at a producer change.
    """
    arrival_day = F.date_format(F.date_from_unix_date(utc_day_number(F.col("arrival_ts")).cast("int")), "yyyyMMdd")
    return (
        classified.where(F.col("outcome").isin(*REJECT_REASONS))
        .groupBy(arrival_day.alias("arrival_day"), F.col("outcome").alias("reason"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def failure_causes_daily(classified: DataFrame) -> DataFrame:
    """Why orders failed, per request day: result codes of the interface and of the business step.

    Interface errors never become facts, so this is the only report that shows
    them. ``lost_money`` adds up the fees the failed records carry; a record
    without a valid fee adds nothing.
    """
    interface = (F.col("outcome") == FILTERED_INTERFACE) & minute_is_valid(F.col("request_id"))
    business = (F.col("outcome") == KEPT) & (F.col("is_success") == 0)
    stage = F.when(interface, F.lit("interface")).when(business, F.lit("business"))
    code = F.when(interface, F.col("interface_result")).otherwise(F.col("business_result"))
    return (
        classified.select(F.substring("request_id", 1, 8).alias("day_key"), stage.alias("stage"), code.alias("code"),
                          F.coalesce("fee_value", F.lit(0.0)).alias("fee"))
        .where(F.col("stage").isNotNull())
        .groupBy("day_key", "stage", "code")
        .agg(F.count(F.lit(1)).alias("failures"), F.sum("fee").alias("lost_money"))
    )
