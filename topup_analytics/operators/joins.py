"""Joining a large frame with a small keyed table whose size has been checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Buckets a small side is copied into when it is too large to broadcast, so that
# one hot key of the large side is spread over this many join tasks.
SALT_BUCKETS = 32


def join_checked(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str,
    small_rows: int,
    broadcast_limit: int,
) -> DataFrame:
    """Join ``large`` with ``small`` on ``keys``; ``small_rows`` is the counted size of ``small``.

    Within ``broadcast_limit`` rows the small side is broadcast and the large
    side never moves. Beyond it both sides shuffle on the keys plus a salt: each
    large row takes a salt from a hash of its own columns (the same on a retried
    task) and the small side is copied once per salt, so a key held by a third
    of all rows still spreads over :data:`SALT_BUCKETS` tasks.
    """
    keys = list(keys)
    if small_rows <= broadcast_limit:
        return large.join(F.broadcast(small), on=keys, how=how)
    salted = large.withColumn("_salt", F.pmod(F.xxhash64(*large.columns), F.lit(SALT_BUCKETS)))
    buckets = F.sequence(F.lit(0).cast("long"), F.lit(SALT_BUCKETS - 1).cast("long"))
    copies = small.withColumn("_salt", F.explode(buckets))
    return salted.join(copies, on=keys + ["_salt"], how=how).drop("_salt")
