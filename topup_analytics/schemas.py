"""Schemas and column lists shared by sources, operators and sinks."""

from __future__ import annotations

from pyspark.sql import types as T

# One record of the log topic, as a Kafka source or a landed copy of the topic delivers it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Columns that identify a topic record.
RECORD_KEY = ["topic", "partition", "offset"]

# Columns of the order fact table, after the record key (or the file name for archived lines).
FACT_COLUMNS = [
    "request_id",
    "day_key",
    "hour_key",
    "minute_key",
    "province",
    "is_success",
    "fee",
    "is_paid",
    "latency_ms",
]

# The fact table of topic records as stored, partitioned by day_key (read back with these types).
FACT_TABLE_DDL = (
    "topic string, partition int, offset bigint, request_id string, hour_key string, minute_key string, "
    "province string, is_success int, fee double, is_paid int, latency_ms bigint, day_key string"
)

# The quarantine table of topic records as stored (read back with these types, also when empty).
REJECT_TABLE_DDL = "topic string, partition int, offset bigint, value string, reason string"
