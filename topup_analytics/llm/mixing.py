"""Mixing sources to target weights: how often each document enters a training mix.

Every source gets a target number of words from its weight. The target divided
by the source's words is its repetition rate; each document is taken
``floor(rate)`` times, plus once more when a hash of the document falls below
the rate's fraction. The draw depends on the document and the seed only, so
reruns and retried tasks agree.

Null texts count as empty, null sources form a source of their own (ordered
last), and a source without any words gets target 0 and no copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topup_analytics.llm.storage import read_table, written
from topup_analytics.operators.joins import join_checked

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sources up to this many are broadcast to the documents; more are joined by a salted shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, max_repeats: float) -> DataFrame:
    """One row per ``source`` of ``sizes(source, source_size)`` with its ``target``.

    Targets are ``min(max_repeats * source_size, weight * level)`` for the one
    level at which they add up to ``share`` of all words. For sources ordered by
    the level at which they reach their limit, take the first k as limited and
    solve for the level: the largest of these solutions is the true one.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limited = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * max_repeats).alias("limit"),
    )
    everything = Window.partitionBy(F.lit(0))
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left_words = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = limited.withColumn("level", left_words / left_weight)
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """``docs`` as a struct column ``doc``, with ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` go to the sources in code-point order, repeating; all targets
    together are ``share`` of all words, and no source is repeated more than
    ``max_repeats`` times. Only ``doc_id``, ``text`` and ``source`` are read;
    other columns ride along in ``doc`` whatever their names.
    """
    sized = docs.select(F.struct("*").alias("doc"), F.col("source").alias("source"), word_count(F.col("text")).alias("size"))
    sizes = written(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = source_targets(sizes, weights, share, max_repeats).withColumn("known", F.coalesce("source", F.lit("")))
    targets = written(targets.select("known", F.col("source").isNull().alias("unnamed"), "source_size", "target"), "source-targets")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), F.lit(1 << 52)) / float(1 << 52)
    keyed = sized.select(
        "doc", "size", draw.alias("draw"), F.coalesce("source", F.lit("")).alias("known"), F.col("source").isNull().alias("unnamed")
    )
    mixed = join_checked(keyed, targets, ["known", "unnamed"], "inner", targets.count(), BROADCAST_SOURCES)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    return mixed.select("doc", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with the columns of ``docs``."""
    taken = mix_sources(docs, **options).filter("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken)
