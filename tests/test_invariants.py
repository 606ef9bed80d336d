"""Laws that hold between the reports, on a scale of the tables and on the odd copy."""

from __future__ import annotations

from pyspark.sql import functions as F

from topup_analytics.operators import reports
from topup_analytics.plans import batch, diagnostics
from topup_analytics.sources import tables


def _rows(df, n_keys):
    return {tuple(r)[:n_keys]: tuple(round(x, 6) if isinstance(x, float) else x for x in tuple(r)[n_keys:])
            for r in df.collect()}


def test_counts_are_ordered(spark, data_dir):
    minutes = batch.minute_volume_job(spark, data_dir)
    bad = minutes.where((F.col("paid_orders") > F.col("successes")) | (F.col("successes") > F.col("orders")))
    assert bad.count() == 0


def test_every_record_has_one_outcome(spark, data_dir):
    counts = {r.outcome: r.records for r in diagnostics.log_outcome_counts_job(spark, data_dir).collect()}
    assert sum(counts.values()) == tables.topic_records(spark, data_dir).count()
    facts = batch.log_facts(spark, data_dir)
    assert counts["kept"] == facts.count() == batch.province_lookup_job(spark, data_dir).count()


def test_reports_roll_up(spark, data_dir):
    facts = batch.log_facts(spark, data_dir).cache()
    hourly = reports.hourly_volume(facts)
    assert _rows(reports.hourly_volume_from_minutes(reports.minute_volume(facts)), 1) == _rows(hourly, 1)
    by_province = reports.daily_province_kpis(facts).groupBy("day_key").agg(
        F.sum("orders"), F.sum("money"), F.sum("successes"), F.sum("total_latency_ms")
    )
    assert _rows(by_province, 1) == _rows(reports.daily_kpis(facts), 1)
    day_hours = reports.day_hour_totals(facts)
    assert day_hours.where(~F.col("hour_key").startswith(F.col("day_key"))).count() == 0
    totals = facts.agg(F.count(F.lit(1)), F.sum("fee"), F.sum("is_success"), F.sum("latency_ms")).first()
    daily = reports.daily_kpis(facts).agg(F.sum("orders"), F.sum("money"), F.sum("successes"),
                                          F.sum("total_latency_ms")).first()
    assert totals[0] == daily[0] and totals[2] == daily[2] and totals[3] == daily[3]
    assert abs(totals[1] - daily[1]) < 1e-6 * max(1.0, abs(totals[1]))
    facts.unpersist()
