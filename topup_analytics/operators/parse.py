"""Parsing and the two filters that select recharge notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_analytics.functions.json_fields import LOG_FIELDS, with_log_fields
from topup_analytics.operators.classify import OK_CODE, is_recharge_notification
from topup_analytics.schemas import RECORD_KEY

FIELD_NAMES = [name for name, _ in LOG_FIELDS]


def parse_log(records: DataFrame) -> DataFrame:
    """Every record with ``parsed`` and the seven log fields; nothing is dropped."""
    return with_log_fields(records).select(*RECORD_KEY, "parsed", *FIELD_NAMES)


def filter_notifications(records: DataFrame) -> DataFrame:
    """Records whose ``serviceName`` is ``reChargeNotifyReq`` ignoring ASCII case, untrimmed."""
    parsed = with_log_fields(records)
    return parsed.where(is_recharge_notification(F.col("service_name"))).select(*RECORD_KEY, "service_name")


def filter_interface_ok(records: DataFrame) -> DataFrame:
    """Recharge notifications whose ``interFacRst`` is exactly the text ``0000``.

    Other notifications are dropped here; they are neither failures nor rejects.
    """
    parsed = with_log_fields(records)
    return parsed.where(
        is_recharge_notification(F.col("service_name")) & (F.col("interface_result") == F.lit(OK_CODE))
    ).select(*RECORD_KEY)
