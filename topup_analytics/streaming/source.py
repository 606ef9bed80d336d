"""The log topic as a stream of ``value, topic, partition, offset, arrival_ts`` records.

In production the records come from Kafka: the topic is subscribed by name, so
partitions added later are read too, from the earliest offset of each
partition. Where the topic is archived as Parquet files of the same columns
(one file per delivered chunk), the same stream is read from that folder; new
files are picked up as they land, oldest first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.schemas import TOPIC_RECORD

STREAM_COLUMNS = ["value", "topic", "partition", "offset", "arrival_ts"]


@dataclass(frozen=True)
class LogSource:
    """Where and how fast the log topic is read.

    ``kafka_options`` are passed to the Kafka source as they are and must name
    the brokers and the topic (``kafka.bootstrap.servers``, ``subscribe``).
    ``landed_path`` is a folder of Parquet files with the topic record columns, at any depth.
    ``max_records_per_trigger`` caps the records of one micro-batch on Kafka;
    ``max_files_per_trigger`` caps the files of one micro-batch on a folder.
    ``starting_offsets`` is where a new Kafka query begins: ``earliest`` or a
    JSON of offsets per topic partition (see :func:`starting_offsets_json`); a
    query restarted on its checkpoint always continues from the checkpoint.
    """

    kafka_options: dict[str, str] = field(default_factory=dict)
    starting_offsets: str = "earliest"
    landed_path: str | None = None
    max_records_per_trigger: int | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if self.kafka_options:
            reader = spark.readStream.format("kafka").option("startingOffsets", self.starting_offsets)
            # Fail rather than skip records the brokers deleted before they were read.
            reader = reader.option("failOnDataLoss", "true").options(**self.kafka_options)
            if self.max_records_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(self.max_records_per_trigger))
            raw = reader.load()
            return raw.select(
                F.col("value").cast("string").alias("value"),
                "topic",
                "partition",
                "offset",
                F.col("timestamp").alias("arrival_ts"),
            )
        if not self.landed_path:
            raise ValueError("give kafka_options or landed_path")
        # The columns are all inside the files; folder names carry none.
        reader = spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.landed_path).select(*STREAM_COLUMNS)


def starting_offsets_json(positions: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON from ``topic, partition, start_offset`` rows.

    The rows are one per topic partition, a number fixed by the topic layout,
    so they are small enough to gather on the driver.
    """
    import json

    spec: dict[str, dict[str, int]] = {}
    for row in positions.select("topic", "partition", "start_offset").toLocalIterator():
        spec.setdefault(row["topic"], {})[str(row["partition"])] = int(row["start_offset"])
    return json.dumps(spec)
