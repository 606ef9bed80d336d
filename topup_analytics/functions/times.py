"""Time stamps of the form yyyyMMddHHmmssSSS, read in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark cannot parse the 17 digits with one adjacent-value pattern, so a dot is
# put before the milliseconds and a 'Z' after them: the text then parses as an
# instant in UTC, whatever the session time zone.
_PATTERN = "yyyyMMddHHmmss.SSSX"


def epoch_millis(stamp: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC of a yyyyMMddHHmmssSSS text.

    Null unless the text is exactly 17 digits forming a valid calendar time
    (month 01-12, a day that exists in that month, hour 00-23, minute and
    second 00-59). No time-zone or daylight-saving shift applies.
    """
    shaped = F.concat(F.substring(stamp, 1, 14), F.lit("."), F.substring(stamp, 15, 3), F.lit("Z"))
    return F.when(stamp.rlike("^[0-9]{17}\\z"), F.unix_millis(F.try_to_timestamp(shaped, F.lit(_PATTERN))))


def minute_is_valid(text: Column) -> Column:
    """True when the first 12 characters are digits forming a valid yyyyMMddHHmm."""
    return epoch_millis(F.concat(F.substring(text, 1, 12), F.lit("00000"))).isNotNull()


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp, taken in UTC."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("long")


def day_key_number(day_key: Column) -> Column:
    """Days since 1970-01-01 of a yyyyMMdd text."""
    return F.floor(epoch_millis(F.concat(day_key, F.lit("000000000"))) / F.lit(86_400_000)).cast("long")


def hour_key_number(hour_key: Column) -> Column:
    """Hours since 1970-01-01 UTC of a yyyyMMddHH text."""
    return F.floor(epoch_millis(F.concat(hour_key, F.lit("0000000"))) / F.lit(3_600_000)).cast("long")


def hour_key_of(hour_number: Column) -> Column:
    """The yyyyMMddHH text of a number of hours since 1970-01-01 UTC."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hour_number / F.lit(24)).cast("int"))
    return F.concat(F.date_format(day, "yyyyMMdd"), F.lpad(F.pmod(hour_number, F.lit(24)).cast("string"), 2, "0"))
