"""Starting streaming queries and running them until they have caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None = None,
    spark: SparkSession | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``writer`` with its checkpoint.

    Without an interval the query reads everything available now (in as many
    micro-batches as the source's rate limits allow) and then stops; with an
    interval it fires a micro-batch every interval until stopped.

    ``state_partitions`` sets how many partitions a new query's state is kept
    in. A query copies the session's settings when it starts and records the
    count in its checkpoint, so the session is changed only for the start call
    and a restarted query keeps the count it began with.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    else:
        writer = writer.trigger(availableNow=True)
    if spark is None or not state_partitions:
        return writer.start()
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)


def finish(query: StreamingQuery, trigger_interval: str | None = None) -> None:
    """Wait until ``query`` has processed everything available, then stop it."""
    if trigger_interval:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None = None,
    spark: SparkSession | None = None,
    state_partitions: int | None = None,
) -> None:
    finish(start(writer, checkpoint, trigger_interval, spark, state_partitions), trigger_interval)


def latest_per_key(emitted: DataFrame, keys: list[str], order_col: str = "batch_id") -> DataFrame:
    """The last emitted row of each key: the final state of a running report."""
    others = [c for c in emitted.columns if c not in keys and c != order_col]
    last = F.max_by(F.struct(*others), F.col(order_col)).alias("_last")
    return emitted.groupBy(*keys).agg(last).select(*keys, *[F.col("_last")[c].alias(c) for c in others])
