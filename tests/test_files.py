"""File names relative to the scanned root, for local paths and storage URIs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topup_analytics.sources.files import _relative_name

CASES = [
    ("file:/tmp/x/archive/a.log", "/tmp/x", "archive/a.log"),
    ("s3a://bucket/archive/2026/x.log", "s3a://bucket/archive", "2026/x.log"),
    ("s3a://bucket/x/y.log", "s3a://bucket", "x/y.log"),
    ("hdfs://nn:8020/data/a/b.log", "hdfs://nn:8020/data/", "a/b.log"),
    ("file:/tmp/x/a.log", "file:///tmp/x", "a.log"),
]


@pytest.mark.parametrize("path,root,want", CASES)
def test_relative_name(spark, path, root, want):
    df = spark.createDataFrame([(path,)], "p string")
    assert df.select(_relative_name(F.col("p"), root)).first()[0] == want
