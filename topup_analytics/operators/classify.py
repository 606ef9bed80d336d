"""Parse each log line once and give every record exactly one outcome.

A record is *kept* (it becomes an order fact), *filtered* (another service, or a
failed interface call) or *rejected* with the first reason it fails. The checks
run in a fixed order and stop at the first that applies:

1. the line is a JSON object, else ``malformed_json``;
2. ``serviceName`` is present, else ``missing_service``;
3. ``serviceName`` is ``reChargeNotifyReq`` ignoring ASCII case, else filtered;
4. ``interFacRst`` is present, else ``missing_interface_result``;
5. ``interFacRst`` is exactly ``0000``, else filtered;
6. ``bussinessRst`` is present, else ``missing_business_result``;
7. ``requestId`` starts with a valid yyyyMMddHHmm, and on success with a valid
   yyyyMMddHHmmssSSS, else ``bad_request_id``;
8. on success only: ``chargefee`` is a finite decimal number, else ``bad_fee``;
9. on success only: ``receiveNotifyTime`` is a valid 17-digit time, else ``bad_notify_time``.

Everything is one projection of built-in expressions, so it stays inside
whole-stage code generation and works on batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup_analytics.functions.json_fields import with_log_fields
from topup_analytics.functions.numbers import finite_decimal
from topup_analytics.functions.text import ascii_lower
from topup_analytics.functions.times import epoch_millis, minute_is_valid

# The message kind of a recharge notification, compared ignoring ASCII case.
RECHARGE_SERVICE = "rechargenotifyreq"
# The result code of a successful interface call and of a successful order.
OK_CODE = "0000"

KEPT = "kept"
FILTERED_SERVICE = "filtered_service"
FILTERED_INTERFACE = "filtered_interface"

# Reject reasons, in the order the checks run.
REJECT_REASONS = (
    "malformed_json",
    "missing_service",
    "missing_interface_result",
    "missing_business_result",
    "bad_request_id",
    "bad_fee",
    "bad_notify_time",
)


def is_recharge_notification(service_name: Column) -> Column:
    return ascii_lower(service_name) == F.lit(RECHARGE_SERVICE)


def classify_records(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed fields, derived values and ``outcome`` to every record.

    Added columns: ``parsed``, the seven log fields, ``is_success`` (int),
    ``request_ms``, ``notify_ms`` (epoch milliseconds or null), ``fee_value``
    (double or null) and ``outcome``. No row is dropped.
    """
    success = F.col("business_result") == F.lit(OK_CODE)
    derived = F.struct(
        F.coalesce(success, F.lit(False)).cast("int").alias("is_success"),
        epoch_millis(F.substring("request_id", 1, 17)).alias("request_ms"),
        epoch_millis(F.col("notify_time")).alias("notify_ms"),
        finite_decimal(F.col("charge_fee")).alias("fee_value"),
        minute_is_valid(F.col("request_id")).alias("_minute_ok"),
    )
    # As with the parsed fields, filters on the outcome never copy what comes out of a generator. Each time and fee
    # is checked once, and the compiled code stays small enough for the JVM to optimise it.
    df = with_log_fields(records, value_col).select("*", F.inline(F.array(derived)))
    request_ok = F.when(success, F.col("request_ms").isNotNull()).otherwise(F.col("_minute_ok"))
    outcome = (
        F.when(~F.col("parsed"), F.lit("malformed_json"))
        .when(F.col("service_name").isNull(), F.lit("missing_service"))
        .when(~is_recharge_notification(F.col("service_name")), F.lit(FILTERED_SERVICE))
        .when(F.col("interface_result").isNull(), F.lit("missing_interface_result"))
        .when(F.col("interface_result") != F.lit(OK_CODE), F.lit(FILTERED_INTERFACE))
        .when(F.col("business_result").isNull(), F.lit("missing_business_result"))
        .when(~F.coalesce(request_ok, F.lit(False)), F.lit("bad_request_id"))
        .when(success & F.col("fee_value").isNull(), F.lit("bad_fee"))
        .when(success & F.col("notify_ms").isNull(), F.lit("bad_notify_time"))
        .otherwise(F.lit(KEPT))
    )
    return df.withColumn("outcome", outcome).drop("_minute_ok")


def kept_records(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == F.lit(KEPT))


def rejected_records(classified: DataFrame) -> DataFrame:
    """Records that fail a check, with ``reason``; filtered records are not rejects."""
    return classified.where(F.col("outcome").isin(*REJECT_REASONS)).withColumnRenamed("outcome", "reason")
