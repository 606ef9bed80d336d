"""Reports computed per micro-batch from one shared set of batch facts.

A ``foreachBatch`` handler classifies the batch's records once, caches the few
columns that its outputs need, and writes every requested report tagged with
``batch_id`` to a table where a replayed batch replaces its own rows. Reports cover that batch
only, so a key recurs across batches; the additive measures of one key summed
over batches equal the report over the whole log. Rankings and rates come from
each batch's own counts.

The same handler records ingest progress (the next unread offset of each topic
partition, every record counted, bad ones included), the records each batch took
per partition, and the batch's rejects.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_analytics.operators import facts as fact_ops
from topup_analytics.operators import reports
from topup_analytics.operators.classify import REJECT_REASONS, classify_records, kept_records, rejected_records
from topup_analytics.schemas import FACT_COLUMNS, RECORD_KEY
from topup_analytics.sinks.relational import ParquetBatchTable
from topup_analytics.sources.dictionary import ProvinceDimension

# Per-batch reports over a batch's facts.
BATCH_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "hourly_failures": reports.hourly_province_failures,
    "province_ranking": reports.province_ranking,
    "hourly_volume": reports.hourly_volume,
    "failure_ranking": reports.failure_ranking_all_days,
    "day_hour_totals": reports.day_hour_totals,
    "minute_volume": reports.minute_volume,
    "day_updates": reports.day_updates,
}


# Shuffle partitions of the per-batch report queries. Adaptive execution is off
# inside a stream, and each report shuffles partial sums (one row per report key
# and task), so a small fixed count serves micro-batches of any size.
BATCH_REPORT_PARTITIONS = 16


def batch_progress(records: DataFrame) -> DataFrame:
    """Next unread offset of every topic partition in ``records``: one past the largest offset."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def batch_intake(records: DataFrame) -> DataFrame:
    """Records taken per topic partition."""
    return records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"))


class BatchReportHandler:
    """``foreachBatch`` handler writing per-batch reports, rejects, progress and intake.

    ``report_tables`` maps a name of :data:`BATCH_REPORTS` to its table. Any of
    ``rejects``, ``progress`` and ``intake`` may be omitted.
    """

    def __init__(
        self,
        dimension: ProvinceDimension | None,
        report_tables: Mapping[str, ParquetBatchTable],
        rejects: ParquetBatchTable | None = None,
        progress: ParquetBatchTable | None = None,
        intake: ParquetBatchTable | None = None,
    ):
        unknown = set(report_tables) - set(BATCH_REPORTS)
        if unknown:
            raise ValueError(f"unknown per-batch reports: {sorted(unknown)}")
        if report_tables and dimension is None:
            raise ValueError("per-batch reports need the province dictionary")
        self.dimension = dimension
        self.report_tables = dict(report_tables)
        self.rejects = rejects
        self.progress = progress
        self.intake = intake

    def _outputs(self) -> int:
        """How many tables a batch is written to, each in one pass over the batch."""
        return len(self.report_tables) + sum(table is not None for table in (self.rejects, self.progress, self.intake))

    def _needed(self, records: DataFrame) -> DataFrame:
        """The record keys and what the reports need; the raw text of rejected records only."""
        if not self.report_tables and self.rejects is None:
            return records.select(*RECORD_KEY)
        classified, columns = classify_records(records), [*RECORD_KEY, "outcome"]
        if self.report_tables:
            classified = fact_ops.enrich_kept(classified, self.dimension)
            columns += [c for c in FACT_COLUMNS if c != "request_id"]
        if self.rejects is not None:
            columns.append(F.when(F.col("outcome").isin(*REJECT_REASONS), F.col("value")).alias("value"))
        return classified.select(*columns)

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        needed = self._needed(records)
        if self._outputs() == 1:
            self.write(needed, batch_id)
            return
        # The batch is read from the source once; every output below reuses it.
        needed.persist()
        try:
            self.write(needed, batch_id)
        finally:
            needed.unpersist()

    def write(self, needed: DataFrame, batch_id: int) -> None:
        """Write every output of one batch; reports have few rows, so each becomes one file."""
        for name, table in self.report_tables.items():
            table.replace_batch(BATCH_REPORTS[name](kept_records(needed)).coalesce(1), batch_id)
        if self.rejects is not None:
            self.rejects.replace_batch(rejected_records(needed).select(*RECORD_KEY, "value", "reason"), batch_id)
        if self.intake is not None:
            self.intake.replace_batch(batch_intake(needed).coalesce(1), batch_id)
        if self.progress is not None:
            self.progress.replace_batch(batch_progress(needed).coalesce(1), batch_id)
