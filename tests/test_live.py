"""The live job of a consumer group: stops, crashes between two writes and lost job folders change no count.

All log lines are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from topup_analytics.plans.live import start_live_job
from topup_analytics.sinks.positions import TablePositionStore
from topup_analytics.sinks.relational import FAILURES_TABLE, ParquetBatchTable
from topup_analytics.sources.dictionary import load_dimension
from topup_analytics.streaming.source import LogSource

RECORD = "topic string, partition int, offset long, arrival_ts timestamp, value string"


def _failure(minute: int) -> str:
    return json.dumps({"serviceName": "reChargeNotifyReq", "interFacRst": "0000", "bussinessRst": "9", "requestId": f"2026030110{minute:02}", "provinceCode": "1"})


class FailingStore(TablePositionStore):
    """Fails after the reports of a batch are written and before its positions are."""

    fail = False

    def finish_batch(self, group, batch, rows=None):
        if self.fail and rows is not None:
            raise OSError("made up: the position store is away")
        super().finish_batch(group, batch, rows)


@pytest.fixture
def job(spark, tmp_path):
    """Land records of a partition, run the job until it has read them, and count the failures in its table."""
    dimension = load_dimension(spark, spark.createDataFrame([(1, "1 North")], "line_no long, line string"))
    stored = spark.createDataFrame([("g", "log-0", "2"), ("other", "log-1", "9"), ("g", "log-old-1", "9")], "group_id string, field string, next_offset string")
    folder = str(tmp_path / "topic")

    class Job:
        store = FailingStore(spark, stored, str(tmp_path / "positions"))

        def land(self, partition: int, *offsets: int, topic: str = "log") -> None:
            rows = [(topic, partition, o, None, _failure(o) if o % 5 else "{bad") for o in offsets]
            spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(folder)

        def start(self, name: str = "job"):
            source = LogSource(landed_path=folder, max_files_per_trigger=1)
            return start_live_job(spark, source, self.store, self.table, dimension, str(tmp_path / name), "g", "log", "100 milliseconds")

        def table(self, name, empty):
            return ParquetBatchTable(spark, str(tmp_path / "tables"), name, empty)

        def run(self, name: str = "job") -> None:
            query = self.start(name)
            try:
                query.processAllAvailable()
            finally:
                query.stop()

        def failures(self) -> int:
            empty = spark.createDataFrame([], "hour_key string, province string, failures long")
            return self.table(FAILURES_TABLE, empty).read().agg(F.sum("failures")).first()[0] or 0

        def positions(self) -> dict[str, str]:
            return {r.field: r.next_offset for r in self.store.read().where("group_id = 'g'").collect()}

    return Job()


def test_reading_starts_at_stored_positions_and_goes_on_until_stopped(job):
    job.land(0, 0, 1, 2, 3)
    job.land(1, 6, 7, 10)
    job.land(1, 8, topic="log-old")
    query = job.start()
    query.processAllAvailable()
    assert job.failures() == 2 + 2  # offsets 0 and 1 were read before; 10 is a broken line
    assert job.positions() == {"log-0": "4", "log-1": "11", "log-old-1": "9"}
    job.land(0, 4)
    query.processAllAvailable()
    assert query.isActive and job.failures() == 5
    query.stop()
    job.land(2, 1)
    job.run()
    job.run()
    assert job.failures() == 6 and job.positions()["log-2"] == "2"


@pytest.mark.parametrize("restarted_on", ["job", "another job"])
def test_a_crash_between_reports_and_positions_counts_nothing_twice(job, restarted_on):
    job.land(0, 2, 3)
    job.run()
    job.land(0, 4, 6)
    job.store.fail = True
    with pytest.raises(Exception, match="made up"):
        job.run()
    assert job.positions()["log-0"] == "4"
    job.store.fail = False
    job.land(0, 7)
    job.run(restarted_on)
    assert job.failures() == 5 and job.positions()["log-0"] == "8"


def test_a_crash_in_the_very_first_batch_counts_nothing_twice(job):
    job.land(0, 2, 3)
    job.store.fail = True
    with pytest.raises(Exception, match="made up"):
        job.run()
    job.store.fail = False
    job.run("another job")
    assert job.failures() == 2
