"""The per-batch reports as a consumer group keeps them: from its stored positions on, until stopped.

Each batch writes its report tables first and the group's new positions last, with the
number of the batch. The positions therefore say which batches are complete, and whatever
happens, a batch is either complete or read again under the same number, which replaces its rows:

* Stopped or crashed, then started on the same job folder: the stream's checkpoint repeats
  the unfinished batch with exactly its records.
* Started on a new job folder (the old one is lost, or the group moved): reading begins at the
  stored positions, and the first batch takes the number after the last complete one. Reports
  of a batch whose positions were never stored are replaced by it.

One job runs for a group at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topup_analytics.operators import positions
from topup_analytics.operators.classify import classify_records, kept_records
from topup_analytics.operators.facts import enrich_kept
from topup_analytics.plans.resume import records_from_positions
from topup_analytics.sinks.positions import TablePositionStore
from topup_analytics.sinks.relational import FAILURES_TABLE, HOURLY_TABLE, RANKING_TABLE, BatchTable
from topup_analytics.sinks.versioned import append_version, read_latest
from topup_analytics.sources.dictionary import ProvinceDimension
from topup_analytics.streaming import runner
from topup_analytics.streaming.per_batch import BATCH_REPORT_PARTITIONS, BATCH_REPORTS, BatchReportHandler, batch_progress
from topup_analytics.streaming.source import LogSource

# Relational table of each report.
LIVE_TABLES = {"hourly_failures": FAILURES_TABLE, "province_ranking": RANKING_TABLE, "hourly_volume": HOURLY_TABLE}

DEFAULT_TRIGGER_INTERVAL = "3 seconds"


class _Start:
    """Where a job folder's reading begins and the number of its first batch, fixed when it is first started."""

    def __init__(self, spark: SparkSession, path: str, store: TablePositionStore, tables: dict[str, BatchTable], group: str, topic: str):
        try:
            row = read_latest(spark, path).first()
        except AnalysisException:
            last = store.last_batch(group)
            if last is None:
                # The tables may hold batches from before this store counted them.
                stored = [table.read().agg(F.max("batch_id")).first()[0] for table in tables.values()]
                last = max([b for b in stored if b is not None], default=-1)
                store.finish_batch(group, last)
            own = positions.stored_positions(store.read()).where((F.col("group_id") == F.lit(group)) & (F.col("topic") == F.lit(topic)))
            starts = own.groupBy("topic", "partition").agg(F.max("next_offset").alias("start_offset"))
            fixed = starts.agg(F.lit(last + 1).cast("long").alias("first_batch"), F.collect_list(F.struct("*")).alias("starts"))
            append_version(fixed, path)
            row = read_latest(spark, path).first()
        self.first_batch = row.first_batch
        # One row per topic partition with a stored position.
        self.offsets = spark.createDataFrame([tuple(s) for s in row.starts], "topic string, partition int, start_offset long")


def start_live_job(
    spark: SparkSession,
    source: LogSource,
    store: TablePositionStore,
    table: Callable[[str, DataFrame], BatchTable],
    dimension: ProvinceDimension,
    job_dir: str,
    group: str = positions.DEFAULT_GROUP,
    topic: str = positions.DEFAULT_TOPIC,
    trigger_interval: str = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start reading ``topic`` for ``group``; the query runs until it is stopped or fails.

    ``table`` makes the report table of a name, given a frame with its columns. Partitions
    without a stored position are read from their earliest record, others from that position.
    """
    records = source.read(spark)
    nothing = enrich_kept(kept_records(classify_records(spark.createDataFrame([], records.schema))), dimension)
    tables = {report: table(name, BATCH_REPORTS[report](nothing)) for report, name in LIVE_TABLES.items()}
    start = _Start(spark, f"{job_dir.rstrip('/')}/start", store, tables, group, topic)

    class Handler(BatchReportHandler):
        def write(self, needed: DataFrame, batch_id: int) -> None:
            super().write(needed, batch_id)
            after = batch_progress(needed)
            field = F.concat_ws("-", "topic", F.col("partition").cast("string"))
            store.finish_batch(group, batch_id, after.select(F.lit(group).alias("group_id"), field.alias("field"), F.col("next_offset").cast("string")))

    handler = Handler(dimension, tables)

    def write_batch(batch: DataFrame, number: int) -> None:
        own = records_from_positions(batch.where(F.col("topic") == F.lit(topic)), start.offsets, others=True)
        handler(own, start.first_batch + number)

    writer = records.writeStream.foreachBatch(write_batch)
    return runner.start(writer, f"{job_dir.rstrip('/')}/_checkpoints/live", trigger_interval, spark, BATCH_REPORT_PARTITIONS)
