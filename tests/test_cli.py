"""The command line writes a report and refuses to write over an existing one."""

from __future__ import annotations

import os

import pytest

from topup_analytics.__main__ import main


def test_report_written_once(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "daily")
    assert main(["report", "daily_kpis", "--data", data_dir, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["day_key", "orders", "money", "successes", "total_latency_ms"]
    assert written.count() > 0
    with pytest.raises(Exception):
        main(["report", "daily_kpis", "--data", data_dir, "--out", out])


def test_day_only_for_failure_ranking(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    assert main(["report", "daily_kpis", "--data", data_dir, "--out", str(tmp_path / "x"), "--day", "20260312"]) == 2
    out = str(tmp_path / "ranking")
    assert main(["report", "failure_ranking", "--data", data_dir, "--out", out, "--day", "20260312"]) == 0
    assert {r.day_key for r in spark.read.parquet(out).collect()} <= {"20260312"}


def test_replay_publishes_every_line_of_the_files(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.log").write_text("one\n\ntwo\n")  # made-up lines
    assert main(["replay", "--files", str(tmp_path / "files"), "--landed", str(tmp_path / "topic"), "--topic", "t"]) == 0
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "topic")).collect()) == ["", "one", "two"]


def test_a_live_job_needs_a_source():
    assert main(["live", "--data", "x", "--out", "y"]) == 2
    assert main(["live", "--data", "x", "--out", "y", "--bootstrap", "b:1"]) == 2
