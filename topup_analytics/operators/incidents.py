"""What an operations team looks up after trouble: outages by province and orders left open.

Both first reduce the log to rows of minutes or of milliseconds with partial sums, and
only then put those in order, so a busy province or hour costs no more than its calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topup_analytics.functions.times import hour_key_number, hour_key_of

HOUR_MS = 3_600_000


def province_outages(facts: DataFrame, min_failures: int = 5) -> DataFrame:
    """The longest runs of a province's active minutes without a success that hold ``min_failures`` records.

    ``recovered_minute`` is the next active minute; it has a success. It is null while
    the outage lasts. Minutes without records don't interrupt a run.
    """
    minutes = facts.groupBy("province", "minute_key").agg(
        F.count(F.lit(1)).alias("records"), (F.max("is_success") == 1).alias("up")
    )
    # Each run is numbered by the minutes with a success before it, and ends with the next of them.
    before = Window.partitionBy("province").orderBy("minute_key").rowsBetween(Window.unboundedPreceding, -1)
    runs = minutes.withColumn("run", F.coalesce(F.count_if("up").over(before), F.lit(0)))
    down = F.when(~F.col("up"), F.col("minute_key"))
    return (
        runs.groupBy("province", "run")
        .agg(
            F.min(down).alias("first_minute"),
            F.max(down).alias("last_minute"),
            F.sum(F.when(~F.col("up"), F.col("records"))).alias("failures"),
            F.max(F.when(F.col("up"), F.col("minute_key"))).alias("recovered_minute"),
        )
        .where(F.col("failures") >= min_failures)
        .drop("run")
    )


def peak_open_orders_hourly(orders: DataFrame) -> DataFrame:
    """The most orders that waited for their notification at one instant of each hour, and the first such instant.

    ``orders`` are kept records with ``value``, ``hour_key``, ``request_ms``, ``notify_ms`` and
    ``latency_ms``. An order is open from its request up to, but not including, its
    notification; only those with a positive latency ever are. Equal values count once.
    """
    hours = orders.groupBy(hour_key_number(F.col("hour_key")).alias("hour")).agg(F.lit(True).alias("active"))
    opened = orders.where("latency_ms > 0").select(F.unhex(F.sha2("value", 256)).alias("order"), "request_ms", "notify_ms").distinct()
    steps = F.array(F.struct(F.col("request_ms").alias("ms"), F.lit(1).alias("step")), F.struct(F.col("notify_ms").alias("ms"), F.lit(-1).alias("step")))
    steps = opened.select(F.inline(steps))
    # A step of zero lets every hour begin with the orders that were open before it.
    begins = hours.select((F.col("hour") * HOUR_MS).alias("ms"), F.lit(0).alias("step"))
    net = steps.unionByName(begins).groupBy("ms").agg(F.sum("step").alias("step")).withColumn("hour", F.floor(F.col("ms") / HOUR_MS))
    # One row per hour of the calendar goes through this window.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = net.groupBy("hour").agg(F.sum("step").alias("change")).select("hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("hour").orderBy("ms")
    open_now = net.join(carried, "hour").withColumn("open", F.col("carried") + F.sum("step").over(so_far))
    peaks = open_now.groupBy("hour").agg(F.max(F.struct("open", (-F.col("ms")).alias("negated"))).alias("peak"))
    within = -F.col("peak.negated") - F.col("hour") * HOUR_MS
    minute, second, milli = (F.floor(within / 60_000), F.floor(within / 1000) % 60, within % 1000)
    clock = F.concat(*[F.lpad(part.cast("string"), width, "0") for part, width in ((minute, 2), (second, 2), (milli, 3))])
    found = hours.join(peaks, "hour")
    return found.select(
        hour_key_of(F.col("hour")).alias("hour_key"),
        F.col("peak.open").alias("peak_open"),
        F.when(F.col("peak.open") > 0, F.concat(hour_key_of(F.col("hour")), clock)).alias("peak_at"),
    )


def newest_orders(facts: DataFrame) -> DataFrame:
    """One row per request id: the newest record's facts, and how many notifications there were.

    The newest record has the largest ``arrival_ts``, then topic, partition and offset.
    Results of parts of a log can be merged by :func:`merge_newest_orders`.
    """
    newest = F.max(F.struct("arrival_ts", "topic", "partition", "offset", "day_key", "province", "is_success", "fee", "latency_ms"))
    return facts.groupBy("request_id").agg(newest.alias("newest"), F.count(F.lit(1)).alias("notifications"))


def merge_newest_orders(parts: DataFrame) -> DataFrame:
    merged = parts.groupBy("request_id").agg(F.max("newest").alias("newest"), F.sum("notifications").alias("notifications"))
    columns = [F.col(f"newest.{c}") for c in ("day_key", "province", "is_success", "fee", "latency_ms")]
    return merged.select("request_id", *columns, "notifications", F.col("newest.arrival_ts").alias("last_arrival"))
