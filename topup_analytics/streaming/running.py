"""Reports kept running across micro-batches in checkpointed streaming state.

Each report is the batch report's aggregation applied to the stream of facts,
written in *update* mode: after every micro-batch, only the keys that batch
touched are emitted, each with its totals over everything seen so far. No key
is ever closed (there is no watermark), so a record that arrives days late still
updates its own day; the state is one row per key of the report, which grows
with the calendar and the province list, not with the log.

The emitted rows go to a per-batch table (a replayed batch rewrites its rows),
and :func:`~topup_analytics.streaming.runner.latest_per_key` reads the final
running totals back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from topup_analytics.operators import reports
from topup_analytics.sinks.relational import ParquetBatchTable

# Running report: aggregation over facts and the report's key columns.
RUNNING_REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "daily_totals": (reports.daily_kpis, ["day_key"]),
    "province_totals": (reports.province_success_rate, ["province"]),
    "hourly_failures": (reports.hourly_province_failures, ["hour_key", "province"]),
    "hourly_volume": (reports.hourly_volume, ["hour_key"]),
    "failure_alerts": (reports.failure_alerts, ["hour_key", "province"]),
}

# State partitions of each running report. State holds one row per report key, a
# number set by the calendar and the province list rather than by the log's
# volume (a day of hours by province is about 700 keys), so small fixed counts
# serve any input size; each micro-batch is aggregated per task before it
# reaches the state.
STATE_PARTITIONS = {"daily_totals": 4, "province_totals": 4, "hourly_failures": 16, "hourly_volume": 8, "failure_alerts": 16}


def running_writer(
    facts: DataFrame,
    report: Callable[[DataFrame], DataFrame],
    table: ParquetBatchTable,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> DataStreamWriter:
    """A writer that keeps ``report(facts)`` running and stores each batch's emitted rows.

    ``on_batch`` receives the same emitted rows, for example to publish them to
    a key-value store. The rows are cached for the two writes so the state is
    read once per batch.
    """

    def write_batch(emitted: DataFrame, batch_id: int) -> None:
        emitted.persist()
        try:
            table.replace_batch(emitted, batch_id)
            if on_batch is not None:
                on_batch(emitted, batch_id)
        finally:
            emitted.unpersist()

    return report(facts).writeStream.outputMode("update").foreachBatch(write_batch)
