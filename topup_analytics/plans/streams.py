"""Streaming jobs over the log topic (or a folder of archived log files).

Each job owns an output folder: its tables and the checkpoints of its queries
live there, so running the job again on the same folder resumes where the last
run stopped, counting every record once. Jobs run until the source has caught
up (``trigger_interval=None``) or fire every interval until caught up, and
return their final result read back from the tables they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topup_analytics.operators import facts as fact_ops
from topup_analytics.operators import incidents, reports
from topup_analytics.operators.classify import classify_records, kept_records, rejected_records
from topup_analytics.schemas import FACT_COLUMNS, FACT_TABLE_DDL, RECORD_KEY, REJECT_TABLE_DDL, TOPIC_RECORD
from topup_analytics.sinks.keyvalue import TableHashStore, publish_daily_totals
from topup_analytics.sinks.relational import ParquetBatchTable
from topup_analytics.sources.dictionary import ProvinceDimension
from topup_analytics.sources.files import stream_log_files
from topup_analytics.streaming import runner
from topup_analytics.streaming.per_batch import BATCH_REPORT_PARTITIONS, BATCH_REPORTS, BatchReportHandler, batch_intake, batch_progress
from topup_analytics.streaming.running import RUNNING_REPORTS, STATE_PARTITIONS, running_writer
from topup_analytics.streaming.source import STREAM_COLUMNS, LogSource

# Records per micro-batch of the throttled intake: 100 records a second per partition over 3 seconds.
RECORDS_PER_PARTITION_PER_TRIGGER = 300
DEFAULT_TRIGGER_INTERVAL = "3 seconds"


def _checkpoint(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/_checkpoints/{name}"


def _empty_like(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """A batch frame with the columns of ``stream`` and no rows."""
    return spark.createDataFrame([], stream.schema)


def _kept_facts(records: DataFrame, dimension: ProvinceDimension | None) -> DataFrame:
    kept = fact_ops.with_time_keys(fact_ops.with_latency(fact_ops.with_outcomes(
        kept_records(classify_records(records)))))
    return fact_ops.attach_province(kept, dimension) if dimension is not None else kept


def running_report(
    spark: SparkSession,
    source: LogSource,
    name: str,
    out_dir: str,
    dimension: ProvinceDimension | None = None,
    trigger_interval: str | None = None,
    kv_store=None,
) -> DataFrame:
    """Keep one report of :data:`RUNNING_REPORTS` running; return its final rows.

    ``kv_store`` (daily totals only) receives each batch's updated days as
    absolute hash values.
    """
    report, keys = RUNNING_REPORTS[name]
    records = source.read(spark)
    facts = _kept_facts(records, dimension)
    empty = report(_kept_facts(_empty_like(spark, records), dimension))
    table = ParquetBatchTable(spark, out_dir, name, empty)
    on_batch = None
    if kv_store is not None:
        def on_batch(emitted: DataFrame, batch_id: int) -> None:
            publish_daily_totals(emitted, kv_store)
    runner.run(running_writer(facts, report, table, on_batch), _checkpoint(out_dir, name), trigger_interval,
               spark, STATE_PARTITIONS[name])
    return runner.latest_per_key(table.read(), keys)


def per_batch_reports(
    spark: SparkSession,
    source: LogSource,
    names: list[str],
    out_dir: str,
    dimension: ProvinceDimension,
    trigger_interval: str | None = None,
) -> dict[str, DataFrame]:
    """Compute the named per-batch reports from one shared set of batch facts.

    Returns each report's stored rows, ``batch_id`` first.
    """
    records = source.read(spark)
    empty_facts = fact_ops.enrich_kept(kept_records(classify_records(_empty_like(spark, records))), dimension)
    tables = {n: ParquetBatchTable(spark, out_dir, n, BATCH_REPORTS[n](empty_facts)) for n in names}
    handler = BatchReportHandler(dimension, tables)
    writer = records.writeStream.foreachBatch(handler)
    runner.run(writer, _checkpoint(out_dir, "batch_reports"), trigger_interval, spark, BATCH_REPORT_PARTITIONS)
    return {n: t.read() for n, t in tables.items()}


def batch_report_summary(reports_by_name: dict[str, DataFrame]) -> DataFrame:
    """One row per batch and report with the number of rows it stored."""
    parts = [
        df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).select(
            "batch_id", F.lit(name).alias("report"), "rows"
        )
        for name, df in reports_by_name.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingest_progress(spark: SparkSession, source: LogSource, out_dir: str, trigger_interval: str | None = None):
    """Run the stream recording each batch's next offsets; returns the current positions."""
    progress = ParquetBatchTable(spark, out_dir, "progress", batch_progress(_empty_like(spark, source.read(spark))))
    writer = source.read(spark).writeStream.foreachBatch(BatchReportHandler(None, {}, progress=progress))
    runner.run(writer, _checkpoint(out_dir, "progress"), trigger_interval, spark, BATCH_REPORT_PARTITIONS)
    return current_positions(progress.read())


def current_positions(progress: DataFrame) -> DataFrame:
    """The next offset of every topic partition over all recorded batches."""
    return progress.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def throttled_intake(
    spark: SparkSession, source: LogSource, out_dir: str, trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL
) -> DataFrame:
    """Run the capped stream, recording the records each batch took per topic partition."""
    intake = ParquetBatchTable(spark, out_dir, "intake", batch_intake(_empty_like(spark, source.read(spark))))
    writer = source.read(spark).writeStream.foreachBatch(BatchReportHandler(None, {}, intake=intake))
    runner.run(writer, _checkpoint(out_dir, "intake"), trigger_interval, spark, BATCH_REPORT_PARTITIONS)
    return intake.read().select("batch_id", "topic", "partition", "records")


def backlog_by_batch(
    spark: SparkSession,
    source: LogSource,
    log: DataFrame,
    out_dir: str,
    trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> DataFrame:
    """How many offsets of every partition were still unread after each batch of the capped stream.

    ``log`` is the whole log as a table, complete before the first batch. A
    partition from which a batch read nothing keeps its position. The result has
    one row per batch and partition, built from one row per partition and the
    stored positions; the log itself is read once for its offset range.
    """
    progress = ParquetBatchTable(spark, out_dir, "progress", batch_progress(_empty_like(spark, source.read(spark))))
    writer = source.read(spark).writeStream.foreachBatch(BatchReportHandler(None, {}, progress=progress))
    runner.run(writer, _checkpoint(out_dir, "progress"), trigger_interval, spark, BATCH_REPORT_PARTITIONS)
    read = progress.read()
    ends = log.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("log_end_offset")
    )
    last = read.agg(F.max("batch_id")).first()[0]
    batches = F.array().cast("array<bigint>") if last is None else F.expr(f"sequence(0L, {last}L)")
    grid = ends.withColumn("batch_id", F.explode(batches))
    so_far = Window.partitionBy("topic", "partition").orderBy("batch_id")
    position = F.coalesce(F.max("next_offset").over(so_far), F.col("first_offset"))
    return (
        grid.join(read, ["batch_id", "topic", "partition"], "left")
        .withColumn("next_offset", position)
        .select("batch_id", "topic", "partition", "next_offset", "log_end_offset",
                (F.col("log_end_offset") - F.col("next_offset")).alias("backlog"))
    )


def raw_records(spark: SparkSession, source: LogSource, out_dir: str, trigger_interval: str | None = None):
    """Land the raw stream exactly once in a Parquet folder and read it back."""
    path = f"{out_dir.rstrip('/')}/records"
    writer = source.read(spark).writeStream.format("parquet").option("path", path)
    runner.run(writer, _checkpoint(out_dir, "records"), trigger_interval)
    return spark.read.schema(TOPIC_RECORD).parquet(path).select(*STREAM_COLUMNS)


def land_facts(
    spark: SparkSession,
    source: LogSource,
    out_dir: str,
    dimension: ProvinceDimension,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append order facts to a table partitioned by ``day_key``, exactly once; read it back.

    The file sink records each batch's files in its own log, so a batch replayed
    after a restart does not add its facts twice.
    """
    path = f"{out_dir.rstrip('/')}/facts"
    facts = _kept_facts(source.read(spark), dimension).select(*RECORD_KEY, *FACT_COLUMNS)
    writer = facts.writeStream.format("parquet").option("path", path).partitionBy("day_key")
    runner.run(writer, _checkpoint(out_dir, "facts"), trigger_interval)
    return spark.read.schema(FACT_TABLE_DDL).parquet(path).select(*RECORD_KEY, *FACT_COLUMNS)


def land_rejects(spark: SparkSession, source: LogSource, out_dir: str, trigger_interval: str | None = None):
    """Append rejected records with their reason to a quarantine table, exactly once; read it back."""
    path = f"{out_dir.rstrip('/')}/rejects"
    rejects = rejected_records(classify_records(source.read(spark))).select(*RECORD_KEY, "value", "reason")
    writer = rejects.writeStream.format("parquet").option("path", path)
    runner.run(writer, _checkpoint(out_dir, "rejects"), trigger_interval)
    return spark.read.schema(REJECT_TABLE_DDL).parquet(path)


def file_daily_totals(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Stream log files as they land in ``folder`` and keep daily totals running over their lines."""
    lines = stream_log_files(spark, folder, max_files_per_trigger=max_files_per_trigger)
    kept = fact_ops.with_time_keys(fact_ops.with_latency(fact_ops.with_outcomes(
        kept_records(classify_records(lines, value_col="line")))))
    nothing = kept.sparkSession.createDataFrame([], kept.schema)
    table = ParquetBatchTable(spark, out_dir, "file_daily_totals", reports.daily_kpis(nothing))
    runner.run(running_writer(kept, reports.daily_kpis, table), _checkpoint(out_dir, "file_daily_totals"),
               trigger_interval, spark, STATE_PARTITIONS["daily_totals"])
    return runner.latest_per_key(table.read(), ["day_key"])


def order_status(
    spark: SparkSession, source: LogSource, out_dir: str, dimension: ProvinceDimension, trigger_interval: str | None = None
) -> DataFrame:
    """Keep one current row per order, the newest notification winning.

    Each batch stores the newest record of its own orders; readers merge them, so
    no state grows with the orders and batches may come in any order.
    """
    facts = _kept_facts(source.read(spark), dimension).select(*RECORD_KEY, "arrival_ts", *FACT_COLUMNS)
    table = ParquetBatchTable(spark, out_dir, "orders", incidents.newest_orders(_empty_like(spark, facts)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.replace_batch(incidents.newest_orders(batch), batch_id)

    runner.run(facts.writeStream.foreachBatch(write_batch), _checkpoint(out_dir, "orders"), trigger_interval, spark, BATCH_REPORT_PARTITIONS)
    return incidents.merge_newest_orders(table.read())


class StreamJobOutputs:
    """Tables written by :func:`topup_stream_job`."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.daily_totals = ParquetBatchTable(spark, out_dir, "daily_totals")
        self.failures = ParquetBatchTable(spark, out_dir, "hourly_failures")
        self.ranking = ParquetBatchTable(spark, out_dir, "province_ranking")
        self.hourly = ParquetBatchTable(spark, out_dir, "hourly_volume")
        self.rejects = ParquetBatchTable(spark, out_dir, "rejects")
        self.progress = ParquetBatchTable(spark, out_dir, "progress")
        self.kv = TableHashStore(spark, f"{out_dir.rstrip('/')}/daily_kv")

    def final_daily_totals(self) -> DataFrame:
        return runner.latest_per_key(self.daily_totals.read(), ["day_key"])


def topup_stream_job(
    spark: SparkSession,
    source: LogSource,
    dimension: ProvinceDimension,
    out_dir: str,
    trigger_interval: str | None = None,
    kv_store=None,
    keep_running: bool = False,
) -> StreamJobOutputs:
    """The whole streaming job, as two checkpointed queries over the same topic.

    It returns once everything available is processed, or with ``keep_running``
    and a ``trigger_interval`` only when one of the queries is stopped or fails.

    1. Running daily totals in streaming state, stored per batch and published
       to the key-value store as absolute values.
    2. Per micro-batch, from one shared set of batch facts: hourly failures by
       province, the province ranking, hourly volume, rejects, and the next
       offset of every partition read.

    The dictionary is loaded once, before the queries start.
    """
    outputs = StreamJobOutputs(spark, out_dir)
    kv = kv_store if kv_store is not None else outputs.kv
    records = source.read(spark)
    nothing = classify_records(_empty_like(spark, records))
    empty_facts = fact_ops.enrich_kept(kept_records(nothing), dimension)
    outputs.daily_totals.empty = reports.daily_kpis(empty_facts)
    outputs.failures.empty = BATCH_REPORTS["hourly_failures"](empty_facts)
    outputs.ranking.empty = BATCH_REPORTS["province_ranking"](empty_facts)
    outputs.hourly.empty = BATCH_REPORTS["hourly_volume"](empty_facts)
    outputs.rejects.empty = rejected_records(nothing).select(*RECORD_KEY, "value", "reason")
    outputs.progress.empty = batch_progress(nothing)

    def publish(emitted: DataFrame, batch_id: int) -> None:
        publish_daily_totals(emitted, kv)

    daily = runner.start(
        running_writer(_kept_facts(records, None), reports.daily_kpis, outputs.daily_totals, publish),
        _checkpoint(out_dir, "daily_totals"),
        trigger_interval,
        spark,
        STATE_PARTITIONS["daily_totals"],
    )
    handler = BatchReportHandler(
        dimension,
        {"hourly_failures": outputs.failures, "province_ranking": outputs.ranking, "hourly_volume": outputs.hourly},
        rejects=outputs.rejects,
        progress=outputs.progress,
    )
    per_batch = runner.start(
        source.read(spark).writeStream.foreachBatch(handler),
        _checkpoint(out_dir, "batch_reports"),
        trigger_interval,
        spark,
        BATCH_REPORT_PARTITIONS,
    )
    try:
        if keep_running and trigger_interval:
            while daily.isActive and per_batch.isActive:
                daily.awaitTermination(1)
        runner.finish(daily, trigger_interval)
        runner.finish(per_batch, trigger_interval)
    finally:
        # When one query fails or is stopped, the other must not go on alone.
        daily.stop()
        per_batch.stop()
    return outputs
