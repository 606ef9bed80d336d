"""Restarting from positions kept in an external position store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.operators import facts as fact_ops
from topup_analytics.operators import positions, reports
from topup_analytics.operators.classify import classify_records, kept_records
from topup_analytics.operators.joins import join_checked
from topup_analytics.runtime import new_run_dir
from topup_analytics.sinks.positions import TablePositionStore
from topup_analytics.sinks.versioned import append_version, read_latest
from topup_analytics.sources import tables
from topup_analytics.sources.dictionary import BROADCAST_ROW_LIMIT
from topup_analytics.streaming.source import LogSource, starting_offsets_json


def records_from_positions(records: DataFrame, starts: DataFrame, others: bool = False) -> DataFrame:
    """Records at or after their partition's start offset; with ``others``, also all of partitions without one.

    The start positions are one row per topic partition; they are broadcast when
    their checked count is within the limit and joined with a salted shuffle
    otherwise, so one busy partition does not become one task.
    """
    starts = starts.select("topic", "partition", "start_offset")
    joined = join_checked(records, starts, ["topic", "partition"], "left" if others else "inner", starts.count(), BROADCAST_ROW_LIMIT)
    return joined.where(F.coalesce(F.col("offset") >= F.col("start_offset"), F.lit(others))).drop("start_offset")


def resume_from_store(
    spark: SparkSession,
    records: DataFrame,
    store: TablePositionStore,
    out_dir: str,
    group: str = positions.DEFAULT_GROUP,
    topic: str = positions.DEFAULT_TOPIC,
) -> DataFrame:
    """Daily totals over the records from the group's stored positions on; then store the new positions.

    The totals are written before the store changes, so the result does not
    depend on the positions it has just advanced.
    """
    starts = positions.resume_start_positions(store.read(), records, group, topic)
    processed = records_from_positions(records.where(F.col("topic") == F.lit(topic)), starts)
    kept = fact_ops.with_time_keys(fact_ops.with_latency(fact_ops.with_outcomes(
        kept_records(classify_records(processed)))))
    result_path = f"{out_dir.rstrip('/')}/daily_kpis"
    append_version(reports.daily_kpis(kept), result_path)
    store.write(positions.positions_after_reading(records, group))
    return read_latest(spark, result_path)


def kafka_source_from_store(
    spark: SparkSession,
    kafka_options: dict[str, str],
    store: TablePositionStore,
    partitions: list[int],
    group: str = positions.DEFAULT_GROUP,
    topic: str = positions.DEFAULT_TOPIC,
) -> LogSource:
    """A Kafka source that starts a new query at the group's stored positions.

    ``partitions`` are the topic's partitions now. A partition with a stored
    position starts there; one without (for example a partition added since the
    last run) starts at its earliest offset, which Kafka's offset JSON writes
    as ``-2``. Every partition is listed, as the Kafka source requires.
    """
    stored = positions.stored_positions(store.read()).where(
        (F.col("group_id") == F.lit(group)) & (F.col("topic") == F.lit(topic))
    ).groupBy("partition").agg(F.max("next_offset").alias("stored_offset"))
    wanted = spark.createDataFrame([(p,) for p in partitions], "partition int")
    starts = wanted.join(stored, on="partition", how="left").select(
        F.lit(topic).alias("topic"), "partition", F.coalesce("stored_offset", F.lit(-2)).alias("start_offset")
    )
    options = {**kafka_options, "subscribe": topic}
    return LogSource(kafka_options=options, starting_offsets=starting_offsets_json(starts))


def topup_resume_stored_offsets_job(
    spark: SparkSession, data_dir: str, group: str = positions.DEFAULT_GROUP, topic: str = positions.DEFAULT_TOPIC
) -> DataFrame:
    out_dir = new_run_dir(spark, "resume")
    store = TablePositionStore(spark, tables.offset_store(spark, data_dir), f"{out_dir}/positions")
    return resume_from_store(spark, tables.topic_records(spark, data_dir), store, out_dir, group, topic)
