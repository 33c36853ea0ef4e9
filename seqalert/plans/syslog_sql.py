"""Reference SQL (DuckDB dialect) stating what the syslog and log-file jobs return.

DuckDB cannot decode invalid UTF-8 with replacement characters directly, so
:data:`DECODED_TEXT` does it on the hex form of the bytes: it cuts the hex
string into well-formed UTF-8 sequences, maximal prefixes of a sequence, or
single bytes, and turns everything but a well-formed sequence into U+FFFD
(``EFBFBD``). That is the same replacement rule Spark's ``make_valid_utf8``
follows.
"""

from __future__ import annotations

_CONT = "[89AB][0-9A-F]"
_VALID_UTF8_HEX = "|".join([
    "[0-7][0-9A-F]",
    f"(?:C[2-9A-F]|D[0-9A-F]){_CONT}",
    f"E0[AB][0-9A-F]{_CONT}",
    f"E[1-9A-CEF]{_CONT}{_CONT}",
    f"ED[89][0-9A-F]{_CONT}",
    f"F0[9AB][0-9A-F]{_CONT}{_CONT}",
    f"F[1-3]{_CONT}{_CONT}{_CONT}",
    f"F48[0-9A-F]{_CONT}{_CONT}",
])
_PREFIX_UTF8_HEX = "|".join([
    "E0[AB][0-9A-F]", f"E[1-9A-CEF]{_CONT}", "ED[89][0-9A-F]",
    f"F0[9AB][0-9A-F]{_CONT}", f"F[1-3]{_CONT}{_CONT}", f"F48[0-9A-F]{_CONT}",
    "F0[9AB][0-9A-F]", f"F[1-3]{_CONT}", "F48[0-9A-F]",
])


def decoded(col: str) -> str:
    """DuckDB expression: blob ``col`` decoded as UTF-8, invalid bytes as U+FFFD."""
    pieces = f"regexp_extract_all(hex({col}), '(?:{_VALID_UTF8_HEX}|{_PREFIX_UTF8_HEX}|[0-9A-F]{{2}})')"
    fixed = (f"list_transform({pieces}, lambda t: CASE WHEN regexp_full_match(t, '(?:{_VALID_UTF8_HEX})') "
             f"THEN t ELSE 'EFBFBD' END)")
    return f"decode(unhex(array_to_string({fixed}, '')))"


DECODED_TEXT = decoded("value")

_SEVERITY = ("CASE WHEN substr(text, 1, 1) IN ('0','1','2','3','4','5','6','7') "
             "THEN CAST(substr(text, 1, 1) AS INTEGER) END")

_LABEL = ("list_extract(['emerg','alert','crit','err','warn','notice','info','debug'], severity + 1)")

_CODE_LABEL = ("list_extract(['emerg','alert','crit',' err','warn','notice','info','debug'], severity + 1)")

_FIELDS_RE = "(?s)^([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),(.*)$"


def _int_field(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


def _records(where: str = "regexp_full_match(topic, 'syslog\\..*', 'i')") -> str:
    """CTEs ``recs`` (one row per record key, with text and severity) and
    ``fielded`` (records with six fields)."""
    return f"""
raw AS (
  SELECT topic, "partition", "offset", "timestamp", value
  FROM syslog_records WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
texts AS (SELECT *, {DECODED_TEXT} AS text FROM raw),
recs AS (SELECT *, {_SEVERITY} AS severity FROM texts),
fielded AS (
  SELECT *,
         regexp_extract(text, '{_FIELDS_RE}', 1) AS f_severity,
         regexp_extract(text, '{_FIELDS_RE}', 2) AS f_facility,
         regexp_extract(text, '{_FIELDS_RE}', 3) AS f_ts_text,
         regexp_extract(text, '{_FIELDS_RE}', 4) AS f_host,
         regexp_extract(text, '{_FIELDS_RE}', 5) AS f_tag,
         regexp_extract(text, '{_FIELDS_RE}', 6) AS f_message
  FROM recs WHERE regexp_matches(text, '{_FIELDS_RE}')
)"""


EXTRACT_SEVERITY_SQL = f"""
WITH {_records('true')}
SELECT topic, "partition", "offset",
       CASE WHEN substr(text, 1, 1) IN ('0','1','2','3','4','5','6','7','8','9')
            THEN CAST(substr(text, 1, 1) AS INTEGER) END AS severity
FROM recs"""

FILTER_BY_SEVERITY_SQL = f"""
WITH {_records()}
SELECT topic, "partition", "offset", severity, text FROM recs WHERE severity <= 3"""

LABEL_SEVERITY_SQL = f"""
WITH {_records()}
SELECT topic, "partition", "offset", severity, {_LABEL} AS label FROM recs WHERE severity IS NOT NULL"""

PARSE_SYSLOG_FIELDS_SQL = f"""
WITH {_records()}
SELECT topic, "partition", "offset", {_int_field('f_severity')} AS severity,
       {_int_field('f_facility')} AS facility, f_ts_text AS ts_text, f_host AS host,
       f_tag AS tag, f_message AS message
FROM fielded"""

ALERT_COUNTS_BY_LABEL_SQL = f"""
WITH {_records()}
SELECT topic, {_LABEL} AS label, count(*) AS alerts FROM recs WHERE severity <= 3 GROUP BY ALL"""

ALERTS_PER_HOST_SQL = f"""
WITH {_records()}
SELECT f_host AS host, severity, count(*) AS alerts, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen
FROM fielded WHERE severity <= 3 GROUP BY f_host, severity"""

TOP_ALERT_HOSTS_SQL = f"""
WITH {_records()},
counts AS (SELECT f_host AS host, count(*) AS alerts FROM fielded WHERE severity <= 3 GROUP BY f_host)
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, host) AS INTEGER) AS rank, host, alerts
FROM counts ORDER BY alerts DESC, host LIMIT 10"""

FACILITY_SEVERITY_MATRIX_SQL = f"""
WITH {_records()},
typed AS (SELECT {_int_field('f_facility')} AS facility, {_int_field('f_severity')} AS severity FROM fielded)
SELECT facility, severity, count(*) AS n FROM typed
WHERE facility IS NOT NULL AND severity IS NOT NULL GROUP BY facility, severity"""

ALERT_MESSAGE_REPEATS_SQL = f"""
WITH {_records()}
SELECT f_host AS host, f_tag AS tag, f_message AS message, count(*) AS n,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM fielded WHERE severity <= 3 GROUP BY f_host, f_tag, f_message HAVING count(*) >= 2"""

SEVERITY_BY_DAY_SQL = f"""
WITH {_records()}
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, {_LABEL} AS label, count(*) AS n
FROM recs WHERE severity IS NOT NULL GROUP BY ALL"""

SYSLOG_HOST_ACTIVITY_SQL = f"""
WITH {_records()}
SELECT f_host AS host, count(*) AS records, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen, min(severity) AS worst_severity
FROM fielded GROUP BY f_host"""

SEVERITY_THRESHOLD_SWEEP_SQL = f"""
WITH {_records()}
SELECT CAST(t.threshold AS INTEGER) AS threshold,
       CAST(count(r.severity) AS BIGINT) AS alerts
FROM range(0, 8) t(threshold) LEFT JOIN recs r ON r.severity <= t.threshold
GROUP BY t.threshold"""

_EVENT_TIME = """
CASE WHEN regexp_full_match(f_ts_text,
       '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}| [0-9]) [0-9]{2}:[0-9]{2}:[0-9]{2}')
THEN (
  SELECT arg_min(c, abs(epoch_us(c) - epoch_us("timestamp")))
  FROM (SELECT TRY_CAST(TRY_STRPTIME(CAST(y AS VARCHAR) || ' ' || replace(f_ts_text, '  ', ' 0'),
                                     '%Y %b %d %H:%M:%S') AS TIMESTAMP) AS c
        FROM (SELECT unnest([year(timezone('UTC', "timestamp")) - 1,
                             year(timezone('UTC', "timestamp")),
                             year(timezone('UTC', "timestamp")) + 1]) AS y))
  WHERE c IS NOT NULL
) END"""

SYSLOG_EVENT_TIME_SQL = f"""
WITH {_records()}
SELECT topic, "partition", "offset", "timestamp",
       timezone('UTC', {_EVENT_TIME}) AS event_time
FROM fielded"""

LATE_SYSLOG_RECORDS_SQL = f"""
WITH {_records()},
timed AS (SELECT topic, "partition", "offset", f_host AS host, "timestamp",
                 timezone('UTC', {_EVENT_TIME}) AS event_time FROM fielded),
lagged AS (SELECT *, CAST(floor((epoch_us("timestamp") - epoch_us(event_time)) / 1000000) AS BIGINT)
                      AS lag_seconds FROM timed WHERE event_time IS NOT NULL)
SELECT topic, "partition", "offset", host, lag_seconds FROM lagged WHERE lag_seconds > 3600"""

REDELIVERED_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT ("timestamp", "timestampType", "key", value)) = 1 AS identical
FROM syslog_records GROUP BY topic, "partition", "offset" HAVING count(*) > 1"""

TOPIC_OFFSET_COVERAGE_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM syslog_records
GROUP BY topic, "partition"
"""

MALFORMED_SYSLOG_QUARANTINE_SQL = f"""
WITH raw AS (
  SELECT topic, "partition", "offset", value FROM syslog_records
  WHERE regexp_full_match(topic, 'syslog\\..*', 'i')
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
judged AS (
  SELECT topic, "partition", "offset",
    CASE WHEN value IS NULL THEN 'null'
         WHEN octet_length(value) = 0 THEN 'empty'
         WHEN TRY(decode(value)) IS NULL THEN 'not_utf8'
         WHEN substr(TRY(decode(value)), 1, 1) NOT IN ('0','1','2','3','4','5','6','7') THEN 'no_severity'
         WHEN NOT regexp_matches(TRY(decode(value)), '{_FIELDS_RE}') THEN 'short'
    END AS reason
  FROM raw
)
SELECT * FROM judged WHERE reason IS NOT NULL"""


def _alerts_sql(label: str, where: str = "severity <= 3") -> str:
    return f"""
WITH {_records()}
SELECT topic, "partition", "offset", CAST(json_object({label}, text) AS VARCHAR) AS value
FROM recs WHERE {where}"""


SYSLOG_ALERTS_SQL = _alerts_sql(_LABEL)
SYSLOG_ALERTS_CODE_LABELS_SQL = _alerts_sql(_CODE_LABEL)
SYSLOG_ALERTS_GUIDE_FORMAT_SQL = _alerts_sql("'alert:'")
ALERTS_BACKFILL_SQL = _alerts_sql(
    _LABEL, "severity <= 3 AND \"timestamp\" >= TIMESTAMPTZ '2026-01-01 00:00:00+00' "
            "AND \"timestamp\" < TIMESTAMPTZ '2026-01-08 00:00:00+00'")

ALERTS_PER_MINUTE_SQL = f"""
WITH {_records()}
SELECT topic, time_bucket(INTERVAL 1 minute, "timestamp") AS window_start, count(*) AS alerts
FROM recs WHERE severity <= 3 GROUP BY ALL"""

ALERTS_PER_HOST_STREAM_SQL = f"""
WITH {_records()},
hosted AS (SELECT *, CASE WHEN regexp_matches(text, '(?s)^([^,]*,){{4}}')
                          THEN regexp_extract(text, '(?s)^[^,]*,[^,]*,[^,]*,([^,]*),', 1) END AS host
           FROM recs WHERE severity <= 3)
SELECT host, {_LABEL} AS label, count(*) AS alerts FROM hosted WHERE host IS NOT NULL GROUP BY ALL"""

SYSLOG_RECORDS_INGEST_SQL = f"""
WITH {_records()}
SELECT topic, "partition", "offset", "timestamp", text FROM recs"""

ALERT_TOPIC_DECODE_SQL = """
WITH raw AS (
  SELECT "partition", "offset", value FROM syslog_records WHERE topic = 'alerts'
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
),
parsed AS (
  SELECT "partition", "offset", TRY_CAST(TRY(decode(value)) AS JSON) AS j FROM raw
)
SELECT "partition", "offset", json_keys(j)[1] AS label, j ->> json_keys(j)[1] AS line
FROM parsed
WHERE json_type(j) = 'OBJECT' AND len(json_keys(j)) = 1
  AND json_type(j -> json_keys(j)[1]) = 'VARCHAR'"""

LOST_ALERTS_SQL = f"""
WITH {_records()},
parsed AS (SELECT "timestamp" AS published_at, TRY_CAST(TRY(decode(value)) AS JSON) AS j FROM published_alerts),
published AS (
  SELECT published_at, j ->> json_keys(j)[1] AS line FROM parsed
  WHERE json_type(j) = 'OBJECT' AND len(json_keys(j)) = 1 AND json_type(j -> json_keys(j)[1]) = 'VARCHAR'
)
SELECT topic, "partition", "offset", "timestamp", text FROM recs
WHERE severity <= 3 AND NOT EXISTS (
  FROM published WHERE line = text AND published_at BETWEEN "timestamp" AND "timestamp" + INTERVAL 1 hour)"""

# --- rotated log files -------------------------------------------------------

_LOG_LINES = """
log_lines AS (
  SELECT file_name, line_no, any_value(value) AS value FROM log_file_lines GROUP BY file_name, line_no
),
log_rows AS (
  SELECT file_name, line_no, split_part(file_name, '/', 2) AS host,
         regexp_replace(value, '\\r$', '') AS line, value
  FROM log_lines
),
log_sev AS (
  SELECT *, CASE WHEN substr(line, 1, 1) IN ('0','1','2','3','4','5','6','7')
                 THEN CAST(substr(line, 1, 1) AS INTEGER) END AS severity
  FROM log_rows
)"""

LOG_FILE_ALERTS_PER_HOST_DAY_SQL = f"""
WITH {_LOG_LINES}
SELECT host, CAST(strptime(regexp_extract(file_name, 'messages-([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS day,
       severity, count(*) AS alerts
FROM log_sev WHERE severity <= 3 GROUP BY ALL"""

LOG_FILE_LINES_INGEST_SQL = f"""
WITH {_LOG_LINES}
SELECT file_name, line_no, host, line, severity FROM log_sev"""

LOG_FILE_QUALITY_SQL = f"""
WITH {_LOG_LINES}
SELECT a.file_name, count(*) AS lines,
       count(*) FILTER (WHERE ends_with(a.value, chr(13))) AS cr_lines,
       count(*) FILTER (WHERE a.line = '') AS blank_lines,
       count(*) FILTER (WHERE starts_with(a.line, '<')) AS pri_lines,
       count(*) FILTER (WHERE a.line = b.line) AS repeated_lines,
       count(*) FILTER (WHERE a.line <> '' AND a.severity IS NULL) AS no_severity_lines
FROM log_sev a LEFT JOIN log_sev b ON a.file_name = b.file_name AND b.line_no = a.line_no - 1
GROUP BY a.file_name"""

SYSLOG_ALERTS_FROM_LOG_FILES_SQL = f"""
WITH {_LOG_LINES}
SELECT file_name, line_no,
       CAST(json_object(list_extract(['emerg','alert','crit','err','warn','notice','info','debug'],
                                     severity + 1), line) AS VARCHAR) AS value
FROM log_sev WHERE severity <= 3"""
