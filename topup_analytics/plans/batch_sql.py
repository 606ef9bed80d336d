"""The batch reports restated in DuckDB SQL, as an independent statement of what each job returns.

Each constant is one query over views named after the input tables
(``topup_log``, ``topup_files``, ``province_lines``, ``offset_store``). They
share the fact and reject rules through the common table expressions below and
use DuckDB's own JSON parser, so a disagreement with the Spark jobs points at a
rule, not at shared code.
"""

from __future__ import annotations

import string

_UPPER, _LOWER = string.ascii_uppercase, string.ascii_lowercase

# Fields of one log text, classified: source is a view with a column named `text`.
_CLASSIFY = f"""
  stripped AS (
    SELECT *, CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS doc_text FROM source
  ),
  parsed AS (
    SELECT *, coalesce(CASE WHEN json_valid(doc_text) THEN json_type(doc_text::JSON) = 'OBJECT' END, false) AS parsed
    FROM stripped
  ),
  fielded AS (
    SELECT *,
      CASE WHEN parsed THEN json_extract_string(doc_text, '$.serviceName') END AS service_name,
      CASE WHEN parsed THEN json_extract_string(doc_text, '$.interFacRst') END AS interface_result,
      CASE WHEN parsed THEN json_extract_string(doc_text, '$.bussinessRst') END AS business_result,
      CASE WHEN parsed THEN json_extract_string(doc_text, '$.chargefee') END AS charge_fee,
      CASE WHEN parsed THEN json_extract_string(doc_text, '$.requestId') END AS request_id,
      CASE WHEN parsed THEN json_extract_string(doc_text, '$.receiveNotifyTime') END AS notify_time,
      CASE WHEN parsed THEN json_extract_string(doc_text, '$.provinceCode') END AS province_code
    FROM parsed
  ),
  derived AS (
    SELECT *,
      coalesce(business_result = '0000', false) AS success,
      CASE WHEN regexp_full_match(substr(request_id, 1, 17), '[0-9]{{17}}')
           THEN epoch_ms(try_strptime(substr(request_id, 1, 17), '%Y%m%d%H%M%S%g')) END AS request_ms,
      CASE WHEN regexp_full_match(substr(request_id, 1, 12), '[0-9]{{12}}')
           THEN try_strptime(substr(request_id, 1, 12), '%Y%m%d%H%M') IS NOT NULL ELSE false END AS minute_ok,
      CASE WHEN regexp_full_match(notify_time, '[0-9]{{17}}')
           THEN epoch_ms(try_strptime(notify_time, '%Y%m%d%H%M%S%g')) END AS notify_ms,
      CASE WHEN regexp_full_match(charge_fee, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(charge_fee AS DOUBLE))
           THEN TRY_CAST(charge_fee AS DOUBLE) END AS fee_value
    FROM fielded
  ),
  classified AS (
    SELECT *,
      CASE
        WHEN NOT parsed THEN 'malformed_json'
        WHEN service_name IS NULL THEN 'missing_service'
        WHEN translate(service_name, '{_UPPER}', '{_LOWER}') <> 'rechargenotifyreq' THEN 'filtered_service'
        WHEN interface_result IS NULL THEN 'missing_interface_result'
        WHEN interface_result <> '0000' THEN 'filtered_interface'
        WHEN business_result IS NULL THEN 'missing_business_result'
        WHEN (success AND request_ms IS NULL) OR (NOT success AND NOT minute_ok) THEN 'bad_request_id'
        WHEN success AND fee_value IS NULL THEN 'bad_fee'
        WHEN success AND notify_ms IS NULL THEN 'bad_notify_time'
        ELSE 'kept'
      END AS outcome
    FROM derived
  ),
  dictionary AS (
    SELECT pieces[1] AS province_code, arg_max(pieces[2], line_no) AS province
    FROM (SELECT line_no, string_split(line, ' ') AS pieces FROM province_lines)
    WHERE len(list_filter(pieces[2:], lambda x: x <> '')) > 0
    GROUP BY pieces[1]
  ),
  facts AS (
    SELECT c.*,
      substr(request_id, 1, 8) AS day_key,
      substr(request_id, 1, 10) AS hour_key,
      substr(request_id, 1, 12) AS minute_key,
      coalesce(d.province, 'UNKNOWN') AS province,
      CAST(success AS INTEGER) AS is_success,
      CASE WHEN success THEN fee_value ELSE 0.0 END AS fee,
      CAST(CASE WHEN success THEN fee_value ELSE 0.0 END <> 0 AS INTEGER) AS is_paid,
      CAST(CASE WHEN success THEN notify_ms - request_ms ELSE 0 END AS BIGINT) AS latency_ms
    FROM classified c LEFT JOIN dictionary d USING (province_code)
    WHERE outcome = 'kept'
  )"""

_LOG_SOURCE = 'WITH source AS (SELECT topic, "partition", "offset", arrival_ts, value, value AS text FROM topup_log),'
_FILE_SOURCE = "WITH source AS (SELECT file_name, line, line AS text FROM topup_files),"
_BOTH_SOURCE = (
    "WITH source AS (SELECT value AS text FROM topup_log UNION ALL SELECT line AS text FROM topup_files),"
)

_REJECT_REASONS = ("'malformed_json', 'missing_service', 'missing_interface_result', 'missing_business_result', "
                   "'bad_request_id', 'bad_fee', 'bad_notify_time'")

_DAILY = ("SELECT day_key, count(*) AS orders, sum(fee) AS money, CAST(sum(is_success) AS BIGINT) AS successes, "
          "CAST(sum(latency_ms) AS BIGINT) AS total_latency_ms FROM facts GROUP BY day_key")
_FIVE = ("count(*) AS orders, sum(fee) AS money, CAST(sum(is_success) AS BIGINT) AS successes, "
         "CAST(sum(latency_ms) AS BIGINT) AS total_latency_ms, CAST(sum(is_paid) AS BIGINT) AS paid_orders")
_RATES = ("SELECT province, count(*) AS orders, CAST(sum(is_success) AS BIGINT) AS successes, "
          "round(sum(is_success) / count(*) * 100, 1) AS success_rate FROM facts GROUP BY province")
_RANKING = (f"SELECT CAST(row_number() OVER (ORDER BY orders DESC, province) AS INTEGER) AS rank, province, "
            f"orders, successes, success_rate FROM ({_RATES})")
_FAILURES_BY_DAY = (
    "SELECT day_key, CAST(row_number() OVER (PARTITION BY day_key ORDER BY failures DESC, province) AS INTEGER) "
    "AS rank, province, orders, failures, round(failures / orders * 100, 2) AS failure_rate FROM ("
    "SELECT day_key, province, count(*) AS orders, CAST(count(*) - sum(is_success) AS BIGINT) AS failures "
    "FROM facts GROUP BY day_key, province)"
)


def _log(select: str) -> str:
    return f"{_LOG_SOURCE}{_CLASSIFY}\n{select}"


PARSE_LOG_SQL = _log(
    'SELECT topic, "partition", "offset", parsed, service_name, interface_result, business_result, charge_fee, '
    "request_id, notify_time, province_code FROM classified"
)
FILTER_NOTIFICATIONS_SQL = _log(
    'SELECT topic, "partition", "offset", service_name FROM classified '
    f"WHERE parsed AND translate(service_name, '{_UPPER}', '{_LOWER}') = 'rechargenotifyreq'"
)
FILTER_INTERFACE_OK_SQL = _log(
    'SELECT topic, "partition", "offset" FROM classified '
    f"WHERE parsed AND translate(service_name, '{_UPPER}', '{_LOWER}') = 'rechargenotifyreq' "
    "AND interface_result = '0000'"
)
LOG_REJECTS_SQL = _log(
    f'SELECT topic, "partition", "offset", value, outcome AS reason FROM classified WHERE outcome IN ({_REJECT_REASONS})'
)
ORDER_OUTCOMES_SQL = _log('SELECT topic, "partition", "offset", is_success, fee, is_paid FROM facts')
ORDER_LATENCY_SQL = _log('SELECT topic, "partition", "offset", latency_ms FROM facts')
ORDER_TIME_KEYS_SQL = _log('SELECT topic, "partition", "offset", day_key, hour_key, minute_key FROM facts')
ORDER_FACTS_SQL = _log(
    'SELECT topic, "partition", "offset", request_id, day_key, hour_key, minute_key, province, is_success, fee, '
    "is_paid, latency_ms FROM facts"
)
PROVINCE_LOOKUP_SQL = _log('SELECT topic, "partition", "offset", province_code, province FROM facts')
PROVINCE_DICTIONARY_SQL = _log("SELECT province_code, province FROM dictionary")
DAILY_KPIS_SQL = _log(_DAILY)
HOURLY_PROVINCE_FAILURES_SQL = _log(
    "SELECT hour_key, province, CAST(count(*) - sum(is_success) AS BIGINT) AS failures FROM facts "
    "GROUP BY hour_key, province"
)
PROVINCE_SUCCESS_RATE_SQL = _log(_RATES)
MINUTE_VOLUME_SQL = _log(f"SELECT minute_key, {_FIVE} FROM facts GROUP BY minute_key")
HOURLY_VOLUME_SQL = _log(
    "SELECT hour_key, CAST(sum(is_paid) AS BIGINT) AS paid_orders, sum(fee) AS money FROM facts GROUP BY hour_key"
)
DAY_HOUR_TOTALS_SQL = _log(f"SELECT day_key, hour_key, {_FIVE} FROM facts GROUP BY day_key, hour_key")
DAILY_PROVINCE_KPIS_SQL = _log(f"SELECT day_key, province, {_FIVE} FROM facts GROUP BY day_key, province")
PROVINCE_SUCCESS_RATE_DAILY_SQL = _log(
    "SELECT day_key, province, count(*) AS orders, CAST(sum(is_success) AS BIGINT) AS successes, "
    "round(sum(is_success) / count(*) * 100, 1) AS success_rate FROM facts GROUP BY day_key, province"
)
PROVINCE_RANKING_SQL = _log(_RANKING)
PROVINCE_RANKING_TOP_10_SQL = _log(f"SELECT * FROM ({_RANKING}) WHERE rank <= 10")
FAILURE_RANKING_ALL_DAYS_SQL = _log(_FAILURES_BY_DAY)
FAILURE_RANKING_20260312_SQL = _log(f"SELECT * FROM ({_FAILURES_BY_DAY}) WHERE day_key = '20260312'")
LOG_OUTCOME_COUNTS_SQL = _log("SELECT outcome, count(*) AS records FROM classified GROUP BY outcome")
UNKNOWN_PROVINCE_CODES_SQL = _log(
    "SELECT province_code, count(*) AS orders FROM facts f "
    "WHERE NOT EXISTS (SELECT 1 FROM dictionary d WHERE d.province_code = f.province_code) GROUP BY province_code"
)
UNUSED_PROVINCE_CODES_SQL = _log(
    "SELECT province_code, province FROM dictionary d "
    "WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.province_code = d.province_code)"
)
DUPLICATE_REQUEST_IDS_SQL = _log(
    "SELECT request_id, count(*) AS copies, count(DISTINCT value) AS distinct_values FROM facts "
    "GROUP BY request_id HAVING count(*) >= 2"
)
LATE_ARRIVALS_SQL = _log(
    "SELECT day_key, count(*) AS orders, "
    "CAST(sum(CASE WHEN CAST(timezone('UTC', arrival_ts) AS DATE) > strptime(day_key, '%Y%m%d')::DATE "
    "THEN 1 ELSE 0 END) AS BIGINT) AS late_orders, max(arrival_ts) AS last_arrival FROM facts GROUP BY day_key"
)
PROVINCE_DICTIONARY_CONFLICTS_SQL = (
    "SELECT pieces[1] AS province_code, count(*) AS lines, count(DISTINCT pieces[2]) AS distinct_names, "
    "arg_max(pieces[2], line_no) AS winner "
    "FROM (SELECT line_no, string_split(line, ' ') AS pieces FROM province_lines) "
    "WHERE len(list_filter(pieces[2:], lambda x: x <> '')) > 0 GROUP BY pieces[1] HAVING count(*) >= 2"
)
BACKFILL_DAILY_KPIS_SQL = f"{_FILE_SOURCE}{_CLASSIFY}\n{_DAILY}"
FILE_REJECTS_SQL = (
    f"{_FILE_SOURCE}{_CLASSIFY}\nSELECT file_name, line, outcome AS reason FROM classified "
    f"WHERE outcome IN ({_REJECT_REASONS})"
)
COMBINED_DAILY_KPIS_SQL = f"{_BOTH_SOURCE}{_CLASSIFY}\n{_DAILY}"

_STORED = (
    "SELECT group_id, regexp_extract(field, '^(.*)-([0-9]+)$', 1) AS topic, "
    "TRY_CAST(regexp_extract(field, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS \"partition\", "
    "TRY_CAST(next_offset AS BIGINT) AS next_offset FROM offset_store "
    "WHERE regexp_matches(field, '^(.*)-([0-9]+)$') AND regexp_full_match(next_offset, '[0-9]+')"
)
_BOUNDS = ('SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS log_end_offset '
           'FROM topup_log GROUP BY topic, "partition"')
STORED_POSITIONS_SQL = _STORED
CONSUMER_LAG_SQL = (
    f"SELECT s.group_id, s.topic, s.\"partition\", s.next_offset, b.log_end_offset, "
    f"b.log_end_offset - s.next_offset AS lag FROM ({_STORED}) s "
    f"LEFT JOIN ({_BOUNDS}) b ON s.topic = b.topic AND s.\"partition\" = b.\"partition\""
)
RESUME_START_POSITIONS_SQL = (
    f"SELECT b.topic, b.\"partition\", coalesce(s.next_offset, b.earliest_offset) AS start_offset, "
    f"CASE WHEN s.next_offset IS NULL THEN 'earliest' ELSE 'stored' END AS source FROM ({_BOUNDS}) b "
    f"LEFT JOIN (SELECT topic, \"partition\", max(next_offset) AS next_offset FROM ({_STORED}) "
    f"WHERE group_id = 'topup-stats' AND topic = 'topup-log' GROUP BY topic, \"partition\") s "
    f"ON b.topic = s.topic AND b.\"partition\" = s.\"partition\" WHERE b.topic = 'topup-log'"
)
OFFSET_STORE_UPSERT_SQL = (
    f"WITH updates AS (SELECT 'topup-stats' AS group_id, topic || '-' || CAST(\"partition\" AS VARCHAR) AS field, "
    f"CAST(log_end_offset AS VARCHAR) AS next_offset FROM ({_BOUNDS})) "
    "SELECT group_id, field, next_offset FROM offset_store o "
    "WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.group_id = o.group_id AND u.field = o.field) "
    "UNION ALL SELECT group_id, field, next_offset FROM updates"
)
STREAM_INGEST_PROGRESS_SQL = ('SELECT topic, "partition", max("offset") + 1 AS next_offset FROM topup_log '
                              'GROUP BY topic, "partition"')
LOG_STREAM_SCAN_SQL = 'SELECT value, topic, "partition", "offset", arrival_ts FROM topup_log'
PUBLISH_LOG_SQL = "SELECT 'topup-log' AS topic, line AS value FROM topup_files"
DAILY_KV_SQL = _log(
    f"SELECT day_key AS key, field, value FROM (SELECT day_key, CAST(orders AS DOUBLE) AS total, money, "
    f"CAST(successes AS DOUBLE) AS success, CAST(total_latency_ms AS DOUBLE) AS time FROM ({_DAILY})) "
    "UNPIVOT (value FOR field IN (total, money, success, time))"
)
LOG_FILE_SCAN_SQL = "SELECT file_name, line FROM topup_files"
SINK_FAILURES_SQL = f"SELECT CAST(0 AS BIGINT) AS batch_id, * FROM ({HOURLY_PROVINCE_FAILURES_SQL})"
SINK_SUCCESS_RATE_SQL = f"SELECT CAST(0 AS BIGINT) AS batch_id, * FROM ({PROVINCE_RANKING_SQL})"
SINK_HOURLY_SQL = f"SELECT CAST(0 AS BIGINT) AS batch_id, * FROM ({HOURLY_VOLUME_SQL})"
SINK_FAILURE_RANKING_SQL = f"SELECT CAST(0 AS BIGINT) AS batch_id, * FROM ({FAILURE_RANKING_20260312_SQL})"
_RESUMED_SOURCE = (
    "WITH source AS (SELECT l.topic, l.\"partition\", l.\"offset\", l.arrival_ts, l.value, l.value AS text "
    f"FROM topup_log l JOIN ({RESUME_START_POSITIONS_SQL}) s "
    "ON l.topic = s.topic AND l.\"partition\" = s.\"partition\" WHERE l.\"offset\" >= s.start_offset),"
)
RESUMED_DAILY_KPIS_SQL = f"{_RESUMED_SOURCE}{_CLASSIFY}\n{_DAILY}"
RESUMED_HOURLY_FAILURES_SQL = (
    f"{_RESUMED_SOURCE}{_CLASSIFY}\nSELECT hour_key, province, CAST(count(*) - sum(is_success) AS BIGINT) AS failures "
    "FROM facts GROUP BY hour_key, province"
)
FAILURE_ALERTS_SQL = _log(
    "SELECT hour_key, province, orders, failures, base_orders, base_failures, "
    "failures >= 5 AND base_orders > 0 AND failures * base_orders >= 2 * base_failures * orders AS alert FROM ("
    "SELECT hour_key, province, orders, failures, CAST(coalesce(sum(orders) OVER before, 0) AS BIGINT) AS base_orders, "
    "CAST(coalesce(sum(failures) OVER before, 0) AS BIGINT) AS base_failures FROM ("
    "SELECT hour_key, province, strptime(hour_key, '%Y%m%d%H') AS hour, count(*) AS orders, "
    "CAST(count(*) - sum(is_success) AS BIGINT) AS failures FROM facts GROUP BY hour_key, province) "
    "WINDOW before AS (PARTITION BY province ORDER BY hour RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING))"
)
REJECT_REASONS_BY_PARTITION_SQL = _log(
    'SELECT topic, "partition", outcome AS reason, count(*) AS records, min("offset") AS first_offset, '
    f'max("offset") AS last_offset FROM classified WHERE outcome IN ({_REJECT_REASONS}) '
    'GROUP BY topic, "partition", outcome'
)
REJECT_REASONS_DAILY_SQL = _log(
    "SELECT strftime(CAST(timezone('UTC', arrival_ts) AS DATE), '%Y%m%d') AS arrival_day, outcome AS reason, "
    f"count(*) AS records FROM classified WHERE outcome IN ({_REJECT_REASONS}) GROUP BY ALL"
)
FAILURE_CAUSES_DAILY_SQL = _log(
    "SELECT substr(request_id, 1, 8) AS day_key, stage, code, count(*) AS failures, "
    "sum(coalesce(fee_value, 0.0)) AS lost_money FROM ("
    "SELECT request_id, fee_value, 'interface' AS stage, interface_result AS code FROM classified "
    "WHERE outcome = 'filtered_interface' AND minute_ok UNION ALL "
    "SELECT request_id, fee_value, 'business', business_result FROM classified "
    "WHERE outcome = 'kept' AND NOT success) GROUP BY ALL"
)
TOPUP_SETTLEMENT_SQL = (
    f"{_BOTH_SOURCE}{_CLASSIFY}\nSELECT day_key, province, count(*) AS orders, "
    "CAST(sum(is_success) AS BIGINT) AS successes, sum(fee) AS money, CAST(sum(copies - 1) AS BIGINT) AS repeats, "
    "sum(fee * (copies - 1)) AS repeated_money FROM (SELECT doc_text, day_key, province, is_success, fee, "
    "count(*) AS copies FROM facts GROUP BY ALL) GROUP BY day_key, province"
)
TOPUP_NIGHTLY_SQL = _log(
    "SELECT run_day, day_key, added_orders, CAST(sum(added_orders) OVER so_far AS BIGINT) AS orders, "
    "sum(added_money) OVER so_far AS money, CAST(sum(added_successes) OVER so_far AS BIGINT) AS successes, "
    "CAST(sum(added_latency) OVER so_far AS BIGINT) AS total_latency_ms FROM ("
    "SELECT strftime(CAST(timezone('UTC', arrival_ts) AS DATE), '%Y%m%d') AS run_day, day_key, "
    "count(*) AS added_orders, sum(fee) AS added_money, sum(is_success) AS added_successes, "
    "sum(latency_ms) AS added_latency FROM facts GROUP BY ALL) "
    "WINDOW so_far AS (PARTITION BY day_key ORDER BY run_day)"
)
PROVINCE_OUTAGES_SQL = _log(
    "SELECT province, min(minute_key) FILTER (NOT up) AS first_minute, max(minute_key) FILTER (NOT up) AS last_minute, "
    "CAST(sum(records) FILTER (NOT up) AS BIGINT) AS failures, max(minute_key) FILTER (up) AS recovered_minute FROM ("
    "SELECT *, coalesce(sum(CAST(up AS INTEGER)) OVER (PARTITION BY province ORDER BY minute_key "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM ("
    "SELECT province, minute_key, count(*) AS records, max(is_success) = 1 AS up FROM facts GROUP BY province, minute_key)) "
    "GROUP BY province, run HAVING sum(records) FILTER (NOT up) >= 5"
)
# Every hour is compared with the instants at which an order that was open in it began, and with its own start.
PEAK_OPEN_ORDERS_HOURLY_SQL = _log(
    "SELECT hour_key, max(n) AS peak_open, CASE WHEN max(n) > 0 THEN strftime(make_timestamp(min(instant) FILTER (n = peak) * 1000), '%Y%m%d%H%M%S%g') END AS peak_at "
    "FROM (SELECT *, max(n) OVER (PARTITION BY hour_key) AS peak FROM ("
    "SELECT i.hour_key, i.instant, count(o.a) AS n FROM ("
    "SELECT DISTINCT hour_key, epoch_ms(strptime(hour_key, '%Y%m%d%H')) AS instant FROM facts UNION "
    "SELECT DISTINCT hour_key, request_ms FROM facts WHERE latency_ms > 0) i "
    "LEFT JOIN (SELECT DISTINCT value, request_ms AS a, notify_ms AS b FROM facts WHERE latency_ms > 0) o ON o.a <= i.instant AND i.instant < o.b "
    "GROUP BY ALL)) GROUP BY hour_key"
)
ORDER_STATUS_SQL = _log(
    "SELECT request_id, newest.day_key AS day_key, newest.province AS province, newest.is_success AS is_success, newest.fee AS fee, "
    "newest.latency_ms AS latency_ms, notifications, newest.arrival_ts AS last_arrival FROM ("
    'SELECT request_id, count(*) AS notifications, arg_max(f, (arrival_ts, topic, "partition", "offset")) AS newest FROM facts f GROUP BY request_id)'
)
_ONCE = "SELECT DISTINCT doc_text, day_key, hour_key, province, is_success, fee, is_paid, latency_ms FROM facts"


def _measures(report: str, period: str, province: str, columns: str, query: str) -> str:
    return (
        f"SELECT '{report}' AS report, {period} AS period, {province} AS province, measure, value FROM (SELECT * FROM (SELECT * REPLACE ("
        + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in columns.split(", "))
        + f") FROM ({query})) UNPIVOT (value FOR measure IN ({columns})))"
    )


TOPUP_RESTATEMENT_SQL = f"{_BOTH_SOURCE}{_CLASSIFY.replace('facts AS (', 'all_facts AS (')}, facts AS ({_ONCE.replace('FROM facts', 'FROM all_facts')})\n" + " UNION ALL ".join([
    _measures("protime", "hour_key", "province", "failures", "SELECT hour_key, province, count(*) - sum(is_success) AS failures FROM facts GROUP BY ALL"),
    _measures("provinceTopN", "''", "province", "rank, orders, successes, success_rate", _RANKING),
    _measures("RealTime", "hour_key", "''", "paid_orders, money", "SELECT hour_key, sum(is_paid) AS paid_orders, sum(fee) AS money FROM facts GROUP BY hour_key"),
    _measures("failTopN", "day_key", "province", "rank, orders, failures, failure_rate", _FAILURES_BY_DAY),
])
GAP_REPAIR_SQL = (
    "SELECT DISTINCT 'topup-log' AS topic, ltrim(line, chr(65279)) AS value FROM topup_files "
    "WHERE ltrim(line, chr(65279)) NOT IN (SELECT ltrim(value, chr(65279)) FROM topup_log WHERE value IS NOT NULL AND topic = 'topup-log')"
)
