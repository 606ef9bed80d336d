"""Consumer read positions: the stored store, where a restart begins, lag and the update.

The store holds one row per consumer group and ``topic-partition`` field, the
next offset to read as decimal text. Topic names may contain hyphens, so the
partition is the run of digits after the *last* hyphen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_GROUP = "topup-stats"
DEFAULT_TOPIC = "topup-log"

_FIELD = "(?s)^(.*)-([0-9]+)\\z"


def stored_positions(store: DataFrame) -> DataFrame:
    """``group_id, topic, partition, next_offset`` of every well-formed stored row.

    Rows whose field does not end in a hyphen and digits, or whose value is not
    a decimal integer, are dropped.
    """
    topic = F.regexp_extract("field", _FIELD, 1)
    partition = F.regexp_extract("field", _FIELD, 2).try_cast("int")
    next_offset = F.when(F.col("next_offset").rlike("^[+-]?[0-9]+\\z"), F.col("next_offset").try_cast("long"))
    return (
        store.where(F.col("field").rlike(_FIELD))
        .select("group_id", topic.alias("topic"), partition.alias("partition"), next_offset.alias("next_offset"))
        .where(F.col("partition").isNotNull() & F.col("next_offset").isNotNull())
    )


def partition_bounds(records: DataFrame) -> DataFrame:
    """Per topic partition: the earliest offset and the end offset (one past the largest).

    Reads three narrow columns and aggregates partially per task, so the work
    is a scan of the key columns plus one tiny shuffle.
    """
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"), (F.max("offset") + 1).alias("log_end_offset")
    )


def resume_start_positions(
    store: DataFrame, records: DataFrame, group: str = DEFAULT_GROUP, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Where ``group`` starts in each partition of ``topic``: its stored position, else the earliest offset."""
    bounds = partition_bounds(records.where(F.col("topic") == F.lit(topic)))
    stored = (
        stored_positions(store)
        .where((F.col("group_id") == F.lit(group)) & (F.col("topic") == F.lit(topic)))
        .groupBy("topic", "partition")
        .agg(F.max("next_offset").alias("stored_offset"))
    )
    return bounds.join(stored, on=["topic", "partition"], how="left").select(
        "topic",
        "partition",
        F.coalesce("stored_offset", "earliest_offset").alias("start_offset"),
        F.when(F.col("stored_offset").isNotNull(), F.lit("stored")).otherwise(F.lit("earliest")).alias("source"),
    )


def consumer_lag(store: DataFrame, records: DataFrame) -> DataFrame:
    """Per stored position of every group: the log end offset and how far the position trails it."""
    ends = partition_bounds(records).select("topic", "partition", "log_end_offset")
    return (
        stored_positions(store)
        .join(ends, on=["topic", "partition"], how="left")
        .select(
            "group_id",
            "topic",
            "partition",
            "next_offset",
            "log_end_offset",
            (F.col("log_end_offset") - F.col("next_offset")).alias("lag"),
        )
    )


def positions_after_reading(records: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Store rows ``group_id, field, next_offset`` for a group that has read every record."""
    return partition_bounds(records).select(
        F.lit(group).alias("group_id"),
        F.concat_ws("-", "topic", F.col("partition").cast("string")).alias("field"),
        F.col("log_end_offset").cast("string").alias("next_offset"),
    )


def upsert_positions(store: DataFrame, updates: DataFrame) -> DataFrame:
    """The store with ``updates`` applied: an update replaces the row of the same group and field.

    Every other row is kept as it is. Applying the same updates twice gives the
    same store.
    """
    untouched = store.join(updates.select("group_id", "field"), on=["group_id", "field"], how="left_anti")
    return untouched.select("group_id", "field", "next_offset").unionByName(
        updates.select("group_id", "field", "next_offset")
    )
