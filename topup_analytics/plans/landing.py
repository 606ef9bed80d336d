"""Landing a log: one pass that writes the fact table and the quarantine table together.

The log is parsed and classified once; kept and rejected records leave that
pass as one write, partitioned by kind (``fact`` or ``reject``) and, for facts,
by ``day_key``. The fact table can then be read for one day without touching
the others, and reports read narrow, columnar facts instead of parsing JSON
again. Each landing appends a new version that readers prefer, so landing the
same input again replaces the previous result without deleting it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.operators import facts as fact_ops
from topup_analytics.operators.classify import KEPT, REJECT_REASONS, classify_records
from topup_analytics.schemas import FACT_COLUMNS
from topup_analytics.sinks.versioned import append_version, next_version, read_latest
from topup_analytics.sources.dictionary import ProvinceDimension

def landing_rows(
    records: DataFrame, dimension: ProvinceDimension, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """One row per kept or rejected record, tagged with ``kind``; filtered records are left out."""
    classified = classify_records(records, value_col=value_col)
    enriched = fact_ops.attach_province(
        fact_ops.with_time_keys(fact_ops.with_latency(fact_ops.with_outcomes(classified))), dimension
    )
    kind = F.when(F.col("outcome") == F.lit(KEPT), F.lit("fact")).when(
        F.col("outcome").isin(*REJECT_REASONS), F.lit("reject")
    )
    is_fact = kind == F.lit("fact")
    cols = [F.col(c) for c in key_cols]
    cols += [F.when(is_fact, F.col(c)).alias(c) for c in FACT_COLUMNS]
    cols += [
        F.when(~is_fact, F.col(value_col)).alias(value_col),
        F.when(~is_fact, F.col("outcome")).alias("reason"),
        kind.alias("kind"),
    ]
    return enriched.select(*cols).where(kind.isNotNull())


class LandedLog:
    """The fact and quarantine tables of one landing folder."""

    def __init__(self, spark: SparkSession, path: str, key_cols: Sequence[str], value_col: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key_cols = list(key_cols)
        self.value_col = value_col

    def facts(self) -> DataFrame:
        df = read_latest(self.spark, self.path).where(F.col("kind") == F.lit("fact"))
        return df.select(*self.key_cols, *FACT_COLUMNS)

    def rejects(self) -> DataFrame:
        df = read_latest(self.spark, self.path).where(F.col("kind") == F.lit("reject"))
        return df.select(*self.key_cols, self.value_col, "reason")


def land_log(
    spark: SparkSession,
    records: DataFrame,
    dimension: ProvinceDimension,
    path: str,
    key_cols: Sequence[str],
    value_col: str,
    version: int | None = None,
    rebalance: bool = True,
) -> LandedLog:
    """Write the facts (partitioned by ``day_key``) and rejects of ``records`` under ``path``.

    With ``rebalance`` (the default) the narrow landing rows are shuffled once on
    the folder keys and adaptive execution cuts each day into pieces of the
    advisory partition size: every day gets a few large files, whatever order
    the input came in, and a busy day is split over many tasks. Without it each
    task writes its own split with no shuffle; that suits input in strict time
    order, but every late record then opens a small file in another day's
    folder, and a 100 TB log read in a million splits would leave millions of
    them.
    """
    rows = landing_rows(records, dimension, key_cols, value_col)
    if rebalance:
        rows = rows.hint("rebalance", "kind", "day_key")
    append_version(rows, path, next_version() if version is None else version, partition_by=["kind", "day_key"])
    return LandedLog(spark, path, key_cols, value_col)
