"""Daily totals published as key-value hashes: one hash per day, four fields.

Values are absolute totals, not increments, so writing the same totals again, or
replaying a micro-batch, leaves the store as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topup_analytics.sinks.versioned import append_version, latest_rows, read_versions

# Hash field of each daily measure, in the order consumers read them.
DAILY_FIELDS = (
    ("total", "orders"),
    ("money", "money"),
    ("success", "successes"),
    ("time", "total_latency_ms"),
)


def daily_hash_entries(daily: DataFrame) -> DataFrame:
    """``key, field, value`` rows of daily totals: key is the day, one row per field."""
    stack = ", ".join(f"'{field}', CAST({column} AS DOUBLE)" for field, column in DAILY_FIELDS)
    return daily.selectExpr(
        "day_key AS key", f"stack({len(DAILY_FIELDS)}, {stack}) AS (field, value)"
    )


class TableHashStore:
    """Hashes kept as an append-only Parquet table ``key, field, value`` on shared storage.

    ``put`` appends the entries as one version; ``read`` returns the latest value
    of every ``(key, field)``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def put(self, entries: DataFrame) -> None:
        append_version(entries.select("key", "field", "value"), self.path)

    def read(self) -> DataFrame:
        return latest_rows(read_versions(self.spark, self.path), ["key", "field"]).dropDuplicates(["key", "field"])


class RedisHashStore:
    """Hashes in Redis, written with ``HSET`` from every task (absolute values).

    Requires the ``redis`` client package on the executors.
    """

    def __init__(self, host: str, port: int = 6379, db: int = 0, password: str | None = None):
        self.settings = {"host": host, "port": port, "db": db, "password": password}

    def put(self, entries: DataFrame) -> None:
        settings = dict(self.settings)

        def write_partition(rows):
            import redis

            client = redis.Redis(**settings)
            pipe = client.pipeline(transaction=False)
            for row in rows:
                pipe.hset(row["key"], row["field"], repr(float(row["value"])))
            pipe.execute()
            client.close()

        entries.select("key", "field", "value").foreachPartition(write_partition)


def publish_daily_totals(daily: DataFrame, store) -> None:
    store.put(daily_hash_entries(daily))

