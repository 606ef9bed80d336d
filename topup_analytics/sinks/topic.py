"""Publishing log lines, unchanged and without a key, as records of a topic.

:func:`publish_to_kafka` writes through Spark's Kafka sink (at-least-once: a
retried task may repeat records). :func:`land_lines` appends the records to a
folder of Parquet files with the topic record columns, for archives and for
streams read with :class:`~topup_analytics.streaming.source.LogSource`.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_analytics.schemas import TOPIC_RECORD

RUN_COL = "publish_run"


def publish_to_kafka(lines: DataFrame, topic: str, kafka_options: dict[str, str], line_col: str = "line") -> None:
    """Send each line as one record with a null key; ``kafka_options`` name the brokers."""
    (
        lines.select(F.lit(None).cast("binary").alias("key"), F.col(line_col).alias("value"))
        .write.format("kafka")
        .options(**kafka_options)
        .option("topic", topic)
        .save()
    )


def land_lines(lines: DataFrame, path: str, topic: str, line_col: str = "line") -> DataFrame:
    """Append every line as one record of ``topic`` to the folder ``path``; returns the records added, read back.

    Tasks keep the lines they have. A record's partition is its task and its offset the
    row number there, counted on from the largest offset landed so far. One run writes to a
    folder at a time.
    """
    spark, run = lines.sparkSession, uuid.uuid4().hex
    try:
        last = spark.read.schema(TOPIC_RECORD).parquet(path).agg(F.max("offset")).first()[0]
    except AnalysisException:
        last = None
    task = F.spark_partition_id()
    row_number = F.monotonically_increasing_id() - F.shiftleft(task.cast("long"), 33)
    records = lines.select(
        F.lit(topic).alias("topic"),
        task.alias("partition"),
        (row_number + (0 if last is None else last + 1)).alias("offset"),
        F.current_timestamp().alias("arrival_ts"),
        F.col(line_col).alias("value"),
        F.lit(run).alias(RUN_COL),
    )
    records.write.mode("append").parquet(path)
    return spark.read.schema(records.schema).parquet(path).where(F.col(RUN_COL) == F.lit(run))
