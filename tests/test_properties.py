"""Generated texts: the time and fee checks agree with the plain-Python rules."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import bruteforce as bf
from topup_analytics.functions.numbers import finite_decimal
from topup_analytics.functions.times import epoch_millis, minute_is_valid

DIGITS = st.text(alphabet=string.digits, min_size=15, max_size=18)
STAMPS = st.one_of(
    DIGITS,
    st.builds(lambda y, mo, d, h, mi, s, ms: f"{y:04d}{mo:02d}{d:02d}{h:02d}{mi:02d}{s:02d}{ms:03d}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61), st.integers(0, 999)),
    st.text(alphabet=string.digits + "x -", min_size=0, max_size=20),
)
FEES = st.one_of(
    st.from_regex(r"[+-]?([0-9]{0,4}(\.[0-9]{0,3})?)([eE][+-]?[0-9]{1,4})?", fullmatch=True),
    st.sampled_from(["NaN", "Infinity", "-Infinity", "1e999", " 5", "5 ", "0x10", "", ".", "1.", ".5", "+5",
                     "1,000", "٣"]),
    st.text(alphabet="0123456789.eE+- ", max_size=8),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(STAMPS, min_size=1, max_size=80))
def test_time_checks_match(spark, stamps):
    df = spark.createDataFrame([(s,) for s in stamps], "s string")
    got = df.select("s", epoch_millis(F.col("s")).alias("ms"), minute_is_valid(F.col("s")).alias("minute")).collect()
    for row in got:
        assert row.ms == bf.millis(row.s), row.s
        assert row.minute == (bf.millis(row.s[:12] + "00000") is not None), row.s


@settings(max_examples=15, deadline=None)
@given(st.lists(FEES, min_size=1, max_size=80))
def test_fee_check_matches(spark, fees):
    df = spark.createDataFrame([(f,) for f in fees], "f string")
    for row in df.select("f", finite_decimal(F.col("f")).alias("v")).collect():
        want = bf.fee_value(row.f)
        assert (row.v is None) == (want is None), row.f
        if want is not None:
            assert row.v == want, row.f
