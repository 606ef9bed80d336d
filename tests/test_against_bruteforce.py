"""Every batch job against the plain-Python oracle, on a scale of the tables and on the odd copy."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from conftest import read_rows

import bruteforce as bf
from topup_analytics.plans import backfill, batch, diagnostics


@pytest.fixture(scope="module")
def oracle(data_dir):
    records = read_rows(data_dir, "topup_log", 'topic, partition, "offset", arrival_ts, value')
    dictionary = bf.dictionary(read_rows(data_dir, "province_lines", "line_no, line"))
    outcomes = {(t, p, o): bf.classify(v)[0] for t, p, o, _, v in records}
    facts = bf.facts((((t, p, o), v) for t, p, o, _, v in records), dictionary)
    arrival = {(t, p, o): a for t, p, o, a, _ in records}
    for f in facts:
        f["arrival_ts"] = arrival[f["key"]]
    lines = read_rows(data_dir, "topup_files", "file_name, line")
    file_facts = bf.facts(((name, line) for name, line in lines), dictionary)
    return {"records": records, "dictionary": dictionary, "outcomes": outcomes, "facts": facts,
            "lines": lines, "file_facts": file_facts}


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def _same(got: dict, want: dict):
    assert set(got) == set(want)
    for k in want:
        assert all(_close(x, y) for x, y in zip(got[k], want[k])), (k, got[k], want[k])


def _keyed(df, n_keys):
    return {tuple(r)[:n_keys]: tuple(r)[n_keys:] for r in df.collect()}


def test_outcomes_and_facts(spark, data_dir, oracle):
    got = _keyed(batch.order_facts_job(spark, data_dir), 3)
    want = {f["key"]: (f["request_id"], f["day_key"], f["hour_key"], f["minute_key"], f["province"],
                       f["is_success"], f["fee"], f["is_paid"], f["latency_ms"]) for f in oracle["facts"]}
    _same(got, want)
    counts = collections.Counter(oracle["outcomes"].values())
    got_counts = {r.outcome: r.records for r in diagnostics.log_outcome_counts_job(spark, data_dir).collect()}
    assert got_counts == dict(counts)
    assert sum(got_counts.values()) == len(oracle["records"])


def test_rejects(spark, data_dir, oracle):
    got = {(r.topic, r.partition, r.offset): r.reason for r in batch.log_rejects_job(spark, data_dir).collect()}
    reasons = {"malformed_json", "missing_service", "missing_interface_result", "missing_business_result",
               "bad_request_id", "bad_fee", "bad_notify_time"}
    want = {k: o for k, o in oracle["outcomes"].items() if o in reasons}
    assert got == want


def test_parse_and_filters(spark, data_dir, oracle):
    parsed = {(r.topic, r.partition, r.offset): r for r in batch.parse_log_job(spark, data_dir).collect()}
    assert len(parsed) == len(oracle["records"])
    for t, p, o, _, v in oracle["records"]:
        ok, fields = bf.parse(v)
        row = parsed[(t, p, o)]
        assert row.parsed == ok
        for name in ("service_name", "interface_result", "business_result", "request_id", "notify_time",
                     "province_code"):
            assert getattr(row, name) == fields[name], (name, v)
    notif = {(r.topic, r.partition, r.offset) for r in batch.filter_notifications_job(spark, data_dir).collect()}
    ok_if = {(r.topic, r.partition, r.offset) for r in batch.filter_interface_ok_job(spark, data_dir).collect()}
    want_notif, want_ok = set(), set()
    for t, p, o, _, v in oracle["records"]:
        ok, f = bf.parse(v)
        if ok and f["service_name"] is not None and bf.ascii_lower(f["service_name"]) == bf.RECHARGE:
            want_notif.add((t, p, o))
            if f["interface_result"] == "0000":
                want_ok.add((t, p, o))
    assert notif == want_notif and ok_if == want_ok


def test_time_keyed_reports(spark, data_dir, oracle):
    facts = oracle["facts"]
    daily = bf.group_sum(facts, ["day_key"], ("orders", "money", "successes", "total_latency_ms"))
    _same(_keyed(batch.daily_kpis_job(spark, data_dir), 1), {k: tuple(v.values()) for k, v in daily.items()})
    minutes = bf.group_sum(facts, ["minute_key"])
    _same(_keyed(batch.minute_volume_job(spark, data_dir), 1), {k: tuple(v.values()) for k, v in minutes.items()})
    hours = bf.group_sum(facts, ["hour_key"], ("paid_orders", "money"))
    _same(_keyed(batch.hourly_volume_job(spark, data_dir), 1), {k: tuple(v.values()) for k, v in hours.items()})
    dh = bf.group_sum(facts, ["day_key", "hour_key"])
    _same(_keyed(batch.day_hour_totals_job(spark, data_dir), 2), {k: tuple(v.values()) for k, v in dh.items()})
    dp = bf.group_sum(facts, ["day_key", "province"])
    _same(_keyed(batch.daily_province_kpis_job(spark, data_dir), 2), {k: tuple(v.values()) for k, v in dp.items()})


def test_province_reports(spark, data_dir, oracle):
    facts = oracle["facts"]
    per = bf.group_sum(facts, ["province"], ("orders", "successes"))
    want = {k: (v["orders"], v["successes"], bf.half_up(v["successes"] / v["orders"] * 100, 1)) for k, v in per.items()}
    _same(_keyed(batch.province_success_rate_job(spark, data_dir), 1), want)
    order = sorted(want, key=lambda k: (-want[k][0], k[0].encode("utf-8")))
    ranked = {k: (i + 1,) + want[k] for i, k in enumerate(order)}
    got = {(r.province,): (r.rank, r.orders, r.successes, r.success_rate)
           for r in batch.province_ranking_job(spark, data_dir).collect()}
    _same(got, ranked)
    top = {r.province for r in batch.province_ranking_top_n_job(spark, data_dir).collect()}
    assert top == {k[0] for k in order[:10]}
    hp = bf.group_sum(facts, ["hour_key", "province"], ("orders", "successes"))
    _same(_keyed(batch.hourly_province_failures_job(spark, data_dir), 2),
          {k: (v["orders"] - v["successes"],) for k, v in hp.items()})
    dp = bf.group_sum(facts, ["day_key", "province"], ("orders", "successes"))
    _same(_keyed(batch.province_success_rate_daily_job(spark, data_dir), 2),
          {k: (v["orders"], v["successes"], bf.half_up(v["successes"] / v["orders"] * 100, 1)) for k, v in dp.items()})


def test_failure_rankings(spark, data_dir, oracle):
    dp = bf.group_sum(oracle["facts"], ["day_key", "province"], ("orders", "successes"))
    by_day = collections.defaultdict(list)
    for (day, prov), v in dp.items():
        fails = v["orders"] - v["successes"]
        by_day[day].append((prov, v["orders"], fails, bf.half_up(fails * 100 / v["orders"], 2)))
    want = {}
    for day, rows in by_day.items():
        rows.sort(key=lambda r: (-r[2], r[0].encode("utf-8")))
        for i, (prov, orders, fails, rate) in enumerate(rows):
            want[(day, prov)] = (i + 1, orders, fails, rate)
    got = {(r.day_key, r.province): (r.rank, r.orders, r.failures, r.failure_rate)
           for r in batch.failure_ranking_all_days_job(spark, data_dir).collect()}
    _same(got, want)
    one = {(r.day_key, r.province) for r in batch.failure_ranking_job(spark, data_dir, "20260312").collect()}
    assert one == {k for k in want if k[0] == "20260312"}


def test_dictionary_and_lookup(spark, data_dir, oracle):
    got = {r.province_code: r.province for r in batch.province_dictionary_job(spark, data_dir).collect()}
    assert got == oracle["dictionary"]
    look = {(r.topic, r.partition, r.offset): (r.province_code, r.province)
            for r in batch.province_lookup_job(spark, data_dir).collect()}
    assert look == {f["key"]: (f["province_code"], f["province"]) for f in oracle["facts"]}


def test_quality(spark, data_dir, oracle):
    facts, dictionary = oracle["facts"], oracle["dictionary"]
    unknown = collections.Counter(f["province_code"] for f in facts
                                  if f["province_code"] is None or f["province_code"] not in dictionary)
    got = {r.province_code: r.orders for r in diagnostics.unknown_province_codes_job(spark, data_dir).collect()}
    assert got == dict(unknown)
    used = {f["province_code"] for f in facts}
    got = {r.province_code: r.province for r in diagnostics.unused_province_codes_job(spark, data_dir).collect()}
    assert got == {c: n for c, n in dictionary.items() if c not in used}
    copies = collections.defaultdict(list)
    for f in facts:
        copies[f["request_id"]].append(f["value"])
    want = {k: (len(v), len(set(v))) for k, v in copies.items() if len(v) >= 2}
    got = {r.request_id: (r.copies, r.distinct_values) for r in diagnostics.duplicate_request_ids_job(spark, data_dir).collect()}
    assert got == want
    late = collections.defaultdict(lambda: [0, 0, None])
    for f in facts:
        a = late[f["day_key"]]
        a[0] += 1
        arrived = f["arrival_ts"].astimezone(dt.timezone.utc).strftime("%Y%m%d")
        a[1] += int(arrived > f["day_key"])
        a[2] = f["arrival_ts"] if a[2] is None or f["arrival_ts"] > a[2] else a[2]
    got = {r.day_key: (r.orders, r.late_orders, r.last_arrival) for r in diagnostics.late_arrivals_job(spark, data_dir).collect()}
    assert {k: v[:2] for k, v in got.items()} == {k: tuple(v[:2]) for k, v in late.items()}
    assert all(got[k][2].replace(tzinfo=None) == late[k][2].astimezone(dt.timezone.utc).replace(tzinfo=None)
               for k in late)


def test_sketches_within_bounds(spark, data_dir, oracle):
    per_day = collections.defaultdict(list)
    for f in oracle["facts"]:
        per_day[f["day_key"]].append(f["request_id"])
    got = {r.day_key: (r.orders, r.distinct_requests)
           for r in diagnostics.approx_distinct_requests_daily_job(spark, data_dir).collect()}
    assert set(got) == set(per_day)
    for day, ids in per_day.items():
        assert got[day][0] == len(ids)
        exact = len(set(ids))
        assert abs(got[day][1] - exact) <= 0.05 * exact
    lat = collections.defaultdict(list)
    for f in oracle["facts"]:
        if f["is_success"]:
            lat[f["day_key"]].append(f["latency_ms"])
    got = {r.day_key: r for r in diagnostics.latency_quantiles_daily_job(spark, data_dir).collect()}
    assert set(got) == set(lat)
    for day, values in lat.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row.successes == n
        for q, v in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_archive_reports(spark, data_dir, oracle):
    daily = bf.group_sum(oracle["file_facts"], ["day_key"], ("orders", "money", "successes", "total_latency_ms"))
    want = {k: tuple(v.values()) for k, v in daily.items()}
    _same(_keyed(backfill.backfill_daily_kpis_job(spark, data_dir), 1), want)
    rejects = collections.Counter()
    for name, line in oracle["lines"]:
        outcome = bf.classify(line)[0]
        if outcome not in ("kept", "filtered_service", "filtered_interface"):
            rejects[(name, line, outcome)] += 1
    got = collections.Counter(tuple(r) for r in backfill.file_rejects_job(spark, data_dir).collect())
    assert got == rejects
    both = bf.group_sum(oracle["facts"] + oracle["file_facts"], ["day_key"],
                        ("orders", "money", "successes", "total_latency_ms"))
    _same(_keyed(backfill.combined_daily_kpis_job(spark, data_dir), 1), {k: tuple(v.values()) for k, v in both.items()})


def test_arrival_delays_within_bounds(spark, data_dir, oracle):
    delays = collections.defaultdict(list)
    for f in oracle["facts"]:
        minute = dt.datetime.strptime(f["minute_key"], "%Y%m%d%H%M").replace(tzinfo=dt.timezone.utc)
        delays[f["day_key"]].append(int((f["arrival_ts"] - minute).total_seconds()))
    got = {r.day_key: r for r in diagnostics.arrival_delay_quantiles_daily_job(spark, data_dir).collect()}
    assert set(got) == set(delays)
    for day, values in delays.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row.orders == n and row.max_delay_s == values[-1]
        for q, v in ((0.5, row.p50_delay_s), (0.9, row.p90_delay_s), (0.99, row.p99_delay_s)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_reject_reasons_daily(spark, data_dir, oracle):
    want = collections.Counter()
    for t, p, o, arrival, v in oracle["records"]:
        outcome = oracle["outcomes"][(t, p, o)]
        if outcome.startswith(("malformed", "missing", "bad")):
            want[(arrival.astimezone(dt.timezone.utc).strftime("%Y%m%d"), outcome)] += 1
    got = {(r.arrival_day, r.reason): r.records for r in diagnostics.reject_reasons_daily_job(spark, data_dir).collect()}
    assert got == dict(want)
