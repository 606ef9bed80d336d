"""Hand-computed results on a small invented log (all values are made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topup_analytics.operators import facts as fact_ops
from topup_analytics.operators import reports
from topup_analytics.operators.classify import classify_records
from topup_analytics.operators.parse import parse_log
from topup_analytics.sources.dictionary import dictionary_conflicts, load_dimension, province_dictionary

DICTIONARY = ["100 Alpha", "200 OldBeta", "200 Beta", "300 Gamma extra"]

LOG = [
    '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0000","chargefee":"1000","requestId":"20170412030013393001","receiveNotifyTime":"20170412030017876","provinceCode":"100"}',
    '{"serviceName":"RECHARGENOTIFYREQ","interFacRst":"0000","bussinessRst":"0000","chargefee":2000,"requestId":"20170412035959900002","receiveNotifyTime":"20170412040000100","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"1001","chargefee":"5000","requestId":"20170412030030000003","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0000","chargefee":"0","requestId":"20170412100000000004","receiveNotifyTime":"20170412100001000","provinceCode":"200"}',
    '{"serviceName":"otherReq","interFacRst":"0000","bussinessRst":"0000","chargefee":"700","requestId":"20170412100100000005","receiveNotifyTime":"20170412100101000","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","interFacRst":"9999","bussinessRst":"0000","chargefee":"800","requestId":"20170412100200000006","receiveNotifyTime":"20170412100201000","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0000","chargefee":"3000","requestId":"20170412235959999007","receiveNotifyTime":"20170413000000001","provinceCode":"999"}',
    '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0000","chargefee":"500","requestId":"20170413030000500008","receiveNotifyTime":"20170413030000000","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"1001","chargefee":"100","requestId":"20170413030100000009","receiveNotifyTime":"20170413030101000","provinceCode":"300"}',
]

GOOD = LOG[0]


def _records(spark, values):
    rows = [("t-1", 0, i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, arrival_ts timestamp, value string")


@pytest.fixture(scope="module")
def golden(spark):
    lines = spark.createDataFrame(list(enumerate(DICTIONARY, 1)), "line_no long, line string")
    dimension = load_dimension(spark, lines)
    facts = fact_ops.order_facts(_records(spark, LOG), dimension).cache()
    return facts


def test_facts(golden):
    got = {r.offset: (r.province, r.is_success, r.fee, r.is_paid, r.latency_ms) for r in golden.collect()}
    assert got == {
        0: ("Alpha", 1, 1000.0, 1, 4483),
        1: ("Alpha", 1, 2000.0, 1, 200),
        2: ("Alpha", 0, 0.0, 0, 0),
        3: ("Beta", 1, 0.0, 0, 1000),
        6: ("UNKNOWN", 1, 3000.0, 1, 2),
        7: ("Beta", 1, 500.0, 1, -500),
        8: ("Gamma", 0, 0.0, 0, 0),
    }


def test_daily_kpis(golden):
    got = sorted(tuple(r) for r in reports.daily_kpis(golden).collect())
    assert got == [("20170412", 5, 6000.0, 4, 5685), ("20170413", 2, 500.0, 1, -500)]


def test_hourly_failures(golden):
    got = sorted(tuple(r) for r in reports.hourly_province_failures(golden).collect())
    assert got == [
        ("2017041203", "Alpha", 1),
        ("2017041210", "Beta", 0),
        ("2017041223", "UNKNOWN", 0),
        ("2017041303", "Beta", 0),
        ("2017041303", "Gamma", 1),
    ]


def test_province_ranking(golden):
    got = [tuple(r) for r in reports.province_ranking(golden).orderBy("rank").collect()]
    assert got == [
        (1, "Alpha", 3, 2, 66.7),
        (2, "Beta", 2, 2, 100.0),
        (3, "Gamma", 1, 0, 0.0),
        (4, "UNKNOWN", 1, 1, 100.0),
    ]


def test_minute_and_hourly_volume(golden):
    minutes = sorted(tuple(r) for r in reports.minute_volume(golden).collect())
    assert minutes == [
        ("201704120300", 2, 1000.0, 1, 4483, 1),
        ("201704120359", 1, 2000.0, 1, 200, 1),
        ("201704121000", 1, 0.0, 1, 1000, 0),
        ("201704122359", 1, 3000.0, 1, 2, 1),
        ("201704130300", 1, 500.0, 1, -500, 1),
        ("201704130301", 1, 0.0, 0, 0, 0),
    ]
    hours = sorted(tuple(r) for r in reports.hourly_volume(golden).collect())
    assert hours == [("2017041203", 2, 3000.0), ("2017041210", 0, 0.0), ("2017041223", 1, 3000.0),
                     ("2017041303", 1, 500.0)]
    rolled = sorted(tuple(r) for r in reports.hourly_volume_from_minutes(reports.minute_volume(golden)).collect())
    assert rolled == hours


def test_day_hour_totals(golden):
    got = sorted(tuple(r) for r in reports.day_hour_totals(golden).collect())
    assert got == [
        ("20170412", "2017041203", 3, 3000.0, 2, 4683, 2),
        ("20170412", "2017041210", 1, 0.0, 1, 1000, 0),
        ("20170412", "2017041223", 1, 3000.0, 1, 2, 1),
        ("20170413", "2017041303", 2, 500.0, 1, -500, 1),
    ]


def test_failure_ranking(golden):
    got = [tuple(r) for r in reports.failure_ranking(golden, "20170412").orderBy("rank").collect()]
    assert got == [
        ("20170412", 1, "Alpha", 3, 1, 33.33),
        ("20170412", 2, "Beta", 1, 0, 0.0),
        ("20170412", 3, "UNKNOWN", 1, 0, 0.0),
    ]
    assert reports.failure_ranking(golden, "20991231").count() == 0


def test_rate_rounding(spark):
    df = spark.createDataFrame([(23, 80), (1, 3), (2, 3)], "s long, o long")
    got = [r[0] for r in df.select(reports.percent(F.col("s"), F.col("o"), 1)).collect()]
    assert got == [28.7, 33.3, 66.7]


BAD_CASES = [
    ("{bad", "malformed_json"),
    ("null", "malformed_json"),
    ('[{"serviceName":"reChargeNotifyReq"}]', "malformed_json"),
    ("", "malformed_json"),
    ("   ", "malformed_json"),
    (None, "malformed_json"),
    ('{"serviceName":"reChargeNotifyReq"} trailing', "malformed_json"),
    (GOOD + GOOD, "malformed_json"),
    (GOOD + "," + GOOD, "malformed_json"),
    (GOOD + ',"x":{"b":1}', "malformed_json"),
    (GOOD + ',"line":{"b":1}', "malformed_json"),
    (GOOD + "],[{}", "malformed_json"),
    (GOOD + " junk }", "malformed_json"),
    (GOOD + "] }", "malformed_json"),
    ('{"serviceName":"reChargeNotifyReq","chargefee":NaN}', "malformed_json"),
    (GOOD.replace('"serviceName":"reChargeNotifyReq",', ""), "missing_service"),
    (GOOD.replace('"serviceName":"reChargeNotifyReq"', '"serviceName":null'), "missing_service"),
    (GOOD.replace('"interFacRst":"0000",', ""), "missing_interface_result"),
    (GOOD.replace('"bussinessRst":"0000",', ""), "missing_business_result"),
    (GOOD.replace('"requestId":"20170412030013393001",', ""), "bad_request_id"),
    (GOOD.replace("20170412030013393001", "2017"), "bad_request_id"),
    (GOOD.replace("20170412030013393001", "20170412250013393001"), "bad_request_id"),
    (GOOD.replace("20170412030013393001", "20170230030013393001"), "bad_request_id"),
    (GOOD.replace('"chargefee":"1000",', ""), "bad_fee"),
    (GOOD.replace('"chargefee":"1000"', '"chargefee":"abc"'), "bad_fee"),
    (GOOD.replace('"chargefee":"1000"', '"chargefee":"NaN"'), "bad_fee"),
    (GOOD.replace('"chargefee":"1000"', '"chargefee":""'), "bad_fee"),
    (GOOD.replace('"chargefee":"1000"', '"chargefee":" 5"'), "bad_fee"),
    (GOOD.replace('"chargefee":"1000"', '"chargefee":"5\\n"'), "bad_fee"),
    (GOOD.replace('"receiveNotifyTime":"20170412030017876",', ""), "bad_notify_time"),
    (GOOD.replace("20170412030017876", "2017041203001787"), "bad_notify_time"),
    (GOOD.replace('"serviceName":"reChargeNotifyReq"', '"serviceName":" reChargeNotifyReq"'), "filtered_service"),
    (GOOD.replace('"interFacRst":"0000"', '"interFacRst":0'), "filtered_interface"),
    (GOOD.replace('"interFacRst":"0000"', '"interFacRst":"0000 "'), "filtered_interface"),
    (GOOD.replace('"provinceCode":"100",', ""), "kept"),
    (GOOD.replace('"chargefee":"1000"', '"chargefee":"-5"'), "kept"),
    (GOOD.replace('"chargefee":"1000"', '"chargefee":"1.0E3"'), "kept"),
    (GOOD.replace('"chargefee":"1000"', '"chargefee":20.00'), "kept"),
    ("\ufeff" + GOOD, "kept"),
    (" " + GOOD + "\t", "kept"),
    (GOOD.replace('"bussinessRst":"0000"', '"bussinessRst":"1001"').replace("20170412030013393001", "201704120300"),
     "kept"),
    (GOOD.replace('"bussinessRst":"0000"', '"bussinessRst":"0000 "').replace('"chargefee":"1000"', '"chargefee":"x"'),
     "kept"),
    ("{}", "missing_service"),
]


def test_bad_records(spark):
    values = [v for v, _ in BAD_CASES]
    got = {r.offset: r.outcome for r in classify_records(_records(spark, values)).collect()}
    assert [got[i] for i in range(len(values))] == [o for _, o in BAD_CASES]


def test_parse_log_fields(spark):
    values = [LOG[1], "{}", "null", '{"provinceCode":228,"serviceName":"x"}']
    got = {r.offset: r for r in parse_log(_records(spark, values)).collect()}
    assert got[0].parsed and got[0].charge_fee == "2000" and got[0].service_name == "RECHARGENOTIFYREQ"
    assert got[1].parsed and got[1].service_name is None
    assert not got[2].parsed
    assert got[3].province_code == "228"


def test_dictionary_rules(spark):
    # Invented dictionary lines covering every splitting rule.
    lines = ["# export", "104 Avendra", "126 Calmere", "126 Calmere-Old", "262", "", "316  Valdris",
             "338\tYarrowby", " 342 Zelmont", "379 Brivzeme ", "392 Nanling", "392 Nanling"]
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")
    got = {r.province_code: r.province for r in province_dictionary(df).collect()}
    assert got == {"#": "export", "104": "Avendra", "126": "Calmere-Old", "316": "", "": "342",
                   "379": "Brivzeme", "392": "Nanling"}
    conflicts = {r.province_code: tuple(r)[1:] for r in dictionary_conflicts(df).collect()}
    assert conflicts == {"126": (2, 2, "Calmere-Old"), "392": (2, 1, "Nanling")}
