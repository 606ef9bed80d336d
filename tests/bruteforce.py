"""A plain-Python restatement of the log rules, used as an independent oracle in tests.

It reads rows one by one with the standard ``json`` module and ``datetime``, so it
shares no code with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

RECHARGE = "rechargenotifyreq"
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
FIELDS = {
    "service_name": "serviceName",
    "interface_result": "interFacRst",
    "business_result": "bussinessRst",
    "charge_fee": "chargefee",
    "request_id": "requestId",
    "notify_time": "receiveNotifyTime",
    "province_code": "provinceCode",
}


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, str)):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v)


def parse(value):
    """(parsed, fields) of one log value."""
    if value is None:
        return False, {k: None for k in FIELDS}
    text = value[1:] if value.startswith("\ufeff") else value
    try:
        doc = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return False, {k: None for k in FIELDS}
    if not isinstance(doc, dict):
        return False, {k: None for k in FIELDS}
    return True, {k: _text(doc.get(m)) for k, m in FIELDS.items()}


def millis(stamp):
    if stamp is None or not re.fullmatch(r"[0-9]{17}", stamp):
        return None
    try:
        t = dt.datetime.strptime(stamp[:14], "%Y%m%d%H%M%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int(t.timestamp()) * 1000 + int(stamp[14:17])


def ascii_lower(s):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


def fee_value(text):
    if text is None or not DECIMAL.fullmatch(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def classify(value):
    """(outcome, fields, derived) of one log value."""
    ok, f = parse(value)
    if not ok:
        return "malformed_json", f, None
    if f["service_name"] is None:
        return "missing_service", f, None
    if ascii_lower(f["service_name"]) != RECHARGE:
        return "filtered_service", f, None
    if f["interface_result"] is None:
        return "missing_interface_result", f, None
    if f["interface_result"] != "0000":
        return "filtered_interface", f, None
    if f["business_result"] is None:
        return "missing_business_result", f, None
    success = f["business_result"] == "0000"
    rid = f["request_id"]
    if rid is None:
        return "bad_request_id", f, None
    if success:
        req = millis(rid[:17])
        if req is None:
            return "bad_request_id", f, None
    else:
        if millis(rid[:12] + "00000") is None:
            return "bad_request_id", f, None
        req = None
    if success:
        fee = fee_value(f["charge_fee"])
        if fee is None:
            return "bad_fee", f, None
        note = millis(f["notify_time"])
        if note is None:
            return "bad_notify_time", f, None
        derived = {"is_success": 1, "fee": fee, "is_paid": int(fee != 0), "latency_ms": note - req}
    else:
        derived = {"is_success": 0, "fee": 0.0, "is_paid": 0, "latency_ms": 0}
    derived.update(day_key=rid[:8], hour_key=rid[:10], minute_key=rid[:12])
    return "kept", f, derived


def dictionary(lines):
    """{code: name} from (line_no, line) pairs, the highest line_no winning."""
    best = {}
    for line_no, line in lines:
        pieces = line.split(" ")
        while pieces and pieces[-1] == "":
            pieces.pop()
        if len(pieces) < 2:
            continue
        code, name = pieces[0], pieces[1]
        if code not in best or best[code][0] < line_no:
            best[code] = (line_no, name)
    return {c: n for c, (_, n) in best.items()}


def facts(values, dict_map):
    """Fact dicts for an iterable of (key, value)."""
    out = []
    for key, value in values:
        outcome, f, d = classify(value)
        if outcome != "kept":
            continue
        row = dict(d)
        row["key"] = key
        row["request_id"] = f["request_id"]
        row["province_code"] = f["province_code"]
        row["province"] = dict_map.get(f["province_code"], "UNKNOWN") if f["province_code"] is not None else "UNKNOWN"
        row["value"] = value
        out.append(row)
    return out


def group_sum(rows, keys, measures=("orders", "money", "successes", "total_latency_ms", "paid_orders")):
    acc = defaultdict(lambda: {"orders": 0, "money": 0.0, "successes": 0, "total_latency_ms": 0, "paid_orders": 0})
    for r in rows:
        a = acc[tuple(r[k] for k in keys)]
        a["orders"] += 1
        a["money"] += r["fee"]
        a["successes"] += r["is_success"]
        a["total_latency_ms"] += r["latency_ms"]
        a["paid_orders"] += r["is_paid"]
    return {k: {m: v[m] for m in measures} for k, v in acc.items()}


def half_up(x, decimals):
    """Round half away from zero the way Java's BigDecimal of a double's shortest text does."""
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-decimals), rounding=ROUND_HALF_UP))
