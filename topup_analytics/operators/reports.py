"""Reports over the order fact table.

Every report is a keyed sum: Spark aggregates partially inside each task and
finishes after one shuffle on the report key, so a hot key (one province with a
tenth of all orders) reaches the shuffle as one partial row per task. Rates are
computed from the summed counts, never averaged.

Rankings sort an already aggregated result whose size is bounded by the number
of provinces (per day for the daily rankings), never the facts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topup_analytics.functions.times import day_key_number, hour_key_number, hour_key_of


def _orders() -> Column:
    return F.count(F.lit(1)).alias("orders")


def _money() -> Column:
    return F.sum("fee").alias("money")


def _successes() -> Column:
    return F.sum("is_success").cast("long").alias("successes")


def _total_latency() -> Column:
    return F.sum("latency_ms").cast("long").alias("total_latency_ms")


def _paid_orders() -> Column:
    return F.sum("is_paid").cast("long").alias("paid_orders")


def _five_measures() -> list[Column]:
    return [_orders(), _money(), _successes(), _total_latency(), _paid_orders()]


def percent(part: Column, whole: Column, decimals: int) -> Column:
    """``part / whole * 100`` in double precision, rounded half away from zero.

    The ratio is taken before scaling, so 23 of 80 gives 28.7 at one decimal.
    """
    return F.round(part / whole * F.lit(100), decimals)


def daily_kpis(facts: DataFrame) -> DataFrame:
    """Orders, money, successes and total (not mean) latency per day."""
    return facts.groupBy("day_key").agg(_orders(), _money(), _successes(), _total_latency())


def hourly_province_failures(facts: DataFrame) -> DataFrame:
    """Failed orders per hour and province; a group without failures shows 0."""
    return facts.groupBy("hour_key", "province").agg(
        (F.count(F.lit(1)) - F.sum("is_success")).cast("long").alias("failures")
    )


def province_success_rate(facts: DataFrame) -> DataFrame:
    """Orders, successes and success rate in percent (one decimal) per province."""
    return (
        facts.groupBy("province")
        .agg(_orders(), _successes())
        .withColumn("success_rate", percent(F.col("successes"), F.col("orders"), 1))
    )


def minute_volume(facts: DataFrame) -> DataFrame:
    """The five measures per minute of request time."""
    return facts.groupBy("minute_key").agg(*_five_measures())


def hourly_volume(facts: DataFrame) -> DataFrame:
    """Paid orders and money per hour of request time, each hour keeping its own date."""
    return facts.groupBy("hour_key").agg(_paid_orders(), _money())


def hourly_volume_from_minutes(minutes: DataFrame) -> DataFrame:
    """Roll minute rows (:func:`minute_volume`) up to hours; equals :func:`hourly_volume`."""
    return minutes.groupBy(F.substring("minute_key", 1, 10).alias("hour_key")).agg(
        F.sum("paid_orders").cast("long").alias("paid_orders"), F.sum("money").alias("money")
    )


def day_hour_totals(facts: DataFrame) -> DataFrame:
    """The five measures per day and hour."""
    return facts.groupBy("day_key", "hour_key").agg(*_five_measures())


def daily_province_kpis(facts: DataFrame) -> DataFrame:
    """The five measures per day and province."""
    return facts.groupBy("day_key", "province").agg(*_five_measures())


def province_success_rate_daily(facts: DataFrame) -> DataFrame:
    """Orders, successes and success rate per day and province."""
    return (
        facts.groupBy("day_key", "province")
        .agg(_orders(), _successes())
        .withColumn("success_rate", percent(F.col("successes"), F.col("orders"), 1))
    )


def rank_provinces(rates: DataFrame) -> DataFrame:
    """Rank rows of :func:`province_success_rate` by orders, ties to the smaller province name.

    The input has one row per province, so the single ordered window sorts a
    result bounded by the dictionary size, not by the log.
    """
    order = Window.orderBy(F.desc("orders"), F.asc("province"))
    return rates.select(
        F.row_number().over(order).alias("rank"), "province", "orders", "successes", "success_rate"
    )


def province_ranking(facts: DataFrame) -> DataFrame:
    """Provinces ranked 1, 2, ... by order volume, with their success rates; no limit."""
    return rank_provinces(province_success_rate(facts))


def province_ranking_top_n(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` provinces with the most orders."""
    if n < 1:
        raise ValueError("n must be a positive integer")
    return province_ranking(facts).where(F.col("rank") <= n)


def failure_ranking_all_days(facts: DataFrame) -> DataFrame:
    """Per day, provinces ranked by failed orders, with failure rate in percent (two decimals)."""
    per_day = (
        facts.groupBy("day_key", "province")
        .agg(_orders(), (F.count(F.lit(1)) - F.sum("is_success")).cast("long").alias("failures"))
        .withColumn("failure_rate", percent(F.col("failures"), F.col("orders"), 2))
    )
    order = Window.partitionBy("day_key").orderBy(F.desc("failures"), F.asc("province"))
    return per_day.select(
        "day_key", F.row_number().over(order).alias("rank"), "province", "orders", "failures", "failure_rate"
    )


def failure_ranking(facts: DataFrame, day_key: str) -> DataFrame:
    """The failure ranking of one day; no rows when that day has no orders.

    The day filter runs before the aggregation, so a fact table partitioned by
    ``day_key`` is read for that one day only.
    """
    return failure_ranking_all_days(facts.where(F.col("day_key") == F.lit(day_key)))


def day_updates(facts: DataFrame) -> DataFrame:
    """Orders that a set of facts adds to each day, and how many days each lies behind the newest.

    Run per micro-batch, it shows which days' running totals the batch changed
    and how old they were. The newest day comes from one window over the
    per-day rows, whose number is bounded by the days the facts span.
    """
    day_number = day_key_number(F.col("day_key"))
    per_day = facts.groupBy("day_key").agg(_orders())
    return per_day.select(
        "day_key", "orders", (F.max(day_number).over(Window.partitionBy()) - day_number).alias("days_behind")
    )


# Clock hours before an hour that its failures are compared with.
ALERT_BASE_HOURS = 24


def task_hour_counts(facts: DataFrame) -> DataFrame:
    """Orders and successes per hour and province within each task; a key comes once from every task that has it.

    Unlike a grouping, this needs no shuffle and may come before the one aggregation of a stream.
    A task holds one row per key, which the calendar and the province list bound.
    """

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, total = ["hour_key", "province"], None
        for part in parts:
            if len(part):
                counts = part.groupby(keys, dropna=False, as_index=False).agg(orders=("is_success", "size"), successes=("is_success", "sum"))
                total = counts if total is None else pd.concat([total, counts]).groupby(keys, dropna=False, as_index=False).sum()
        if total is not None:
            yield total

    columns = "hour_key string, province string, orders long, successes long"
    return facts.select("hour_key", "province", "is_success").mapInPandas(count, columns)


def failure_alerts(facts: DataFrame, min_failures: int = 5, factor: float = 2) -> DataFrame:
    """Per hour and province, orders and failures beside those of the 24 hours before, and whether they are alarming.

    ``alert`` is true for at least ``min_failures`` failures at a rate of at least
    ``factor`` times that of the 24 hours before, which must have orders. Every order
    counts in its own hour and in the base of the 24 hours after it, so one sum per key
    holds everything. As a stream, a late order therefore corrects all hours it touches,
    whatever came before. Rates are compared as products of whole numbers. Orders are
    counted within each task first, so counts are spread over the hours and not every order.
    """
    hour, failed = hour_key_number(F.col("hour_key")), F.col("orders") - F.col("successes")
    after = F.explode(F.sequence(F.lit(0), F.lit(ALERT_BASE_HOURS))).alias("after")
    spread = task_hour_counts(facts).select("province", hour.alias("hour"), "orders", failed.alias("failed"), after)
    own = F.col("after") == 0

    def total(value: Column, where: Column, name: str) -> Column:
        return F.sum(F.when(where, value).otherwise(0)).cast("long").alias(name)

    sums = spread.groupBy((F.col("hour") + F.col("after")).alias("hour"), "province").agg(
        total(F.col("orders"), own, "orders"),
        total(F.col("failed"), own, "failures"),
        total(F.col("orders"), ~own, "base_orders"),
        total(F.col("failed"), ~own, "base_failures"),
    )
    times = Fraction(str(factor))

    def product(*values: Column) -> Column:
        result = F.lit(1).cast("decimal(38,0)")
        for value in values:
            result = (result * value.cast("decimal(38,0)")).cast("decimal(38,0)")
        return result

    rate = product(F.col("failures"), F.col("base_orders"), F.lit(times.denominator))
    usual = product(F.col("base_failures"), F.col("orders"), F.lit(times.numerator))
    alert = (F.col("failures") >= min_failures) & (F.col("base_orders") > 0) & (rate >= usual)
    return sums.where("orders > 0").select(
        hour_key_of(F.col("hour")).alias("hour_key"), "province", "orders", "failures", "base_orders", "base_failures", alert.alias("alert")
    )
