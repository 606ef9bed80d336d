"""The province dictionary: raw ``code name`` lines turned into one row per code."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Above this many codes the dictionary is joined with a shuffle instead of a broadcast.
BROADCAST_ROW_LIMIT = 200_000


def dictionary_entries(lines: DataFrame) -> DataFrame:
    """Usable dictionary lines as ``(line_no, province_code, province)``.

    A line is split at every single space; empty pieces between adjacent spaces
    are kept and empty pieces at the end are dropped. Lines left with fewer than
    two pieces (blank lines, a lone code, a tab-joined pair) are skipped. The first
    piece is the code, the second the name, later pieces are ignored. Nothing is
    trimmed.
    """
    pieces = F.split(F.col("line"), " ", -1)
    usable = F.exists(F.slice(pieces, 2, F.size(pieces)), lambda p: p != F.lit(""))
    return (
        lines.select("line_no", pieces.alias("pieces"))
        .where(usable)
        .select(
            "line_no",
            F.get(F.col("pieces"), 0).alias("province_code"),
            F.get(F.col("pieces"), 1).alias("province"),
        )
    )


def province_dictionary(lines: DataFrame) -> DataFrame:
    """One ``(province_code, province)`` row per code; the line with the highest ``line_no`` wins."""
    return (
        dictionary_entries(lines)
        .groupBy("province_code")
        .agg(F.max_by("province", "line_no").alias("province"))
    )


def dictionary_conflicts(lines: DataFrame) -> DataFrame:
    """Codes defined on two or more usable lines, with the number of lines, of names and the winner."""
    return (
        dictionary_entries(lines)
        .groupBy("province_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("province").alias("distinct_names"),
            F.max_by("province", "line_no").alias("winner"),
        )
        .where(F.col("lines") >= 2)
    )


@dataclass(frozen=True)
class ProvinceDimension:
    """A loaded dictionary and its row count, which decides the join strategy."""

    table: DataFrame
    rows: int
    broadcast_limit: int = BROADCAST_ROW_LIMIT

    @property
    def broadcastable(self) -> bool:
        return self.rows <= self.broadcast_limit


def load_dimension(
    spark: SparkSession, lines: DataFrame, snapshot: bool = False, broadcast_limit: int = BROADCAST_ROW_LIMIT
) -> ProvinceDimension:
    """Build the dictionary and count it; the count decides the join strategy.

    With ``snapshot`` the dictionary is first written to the session's
    checkpoint folder, so every later join (every micro-batch of a stream) reads
    the same snapshot even when executors are lost or the source file changes.
    A batch job reads the dictionary once anyway and needs no snapshot.
    """
    table = province_dictionary(lines)
    if snapshot:
        from topup_analytics.runtime import ensure_checkpoint_dir

        ensure_checkpoint_dir(spark)
        table = table.checkpoint(eager=True)
    return ProvinceDimension(table=table, rows=table.count(), broadcast_limit=broadcast_limit)
