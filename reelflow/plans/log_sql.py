"""Independent SQL (DuckDB dialect) for the activity-log parsers.

These common table expressions restate what the parsers compute, over the
raw ``movielog`` table, so that tests can compare the Spark jobs with an
independent engine. Later SQL builds on them.
"""

from reelflow.functions.text import WHITESPACE, WHITESPACE_CLASS

_WS = WHITESPACE
_WSC = WHITESPACE_CLASS

# Distinct records, stripped line, comma fields and typed time and user.
LOG_LINES_CTE = f"""
log_records AS (
  SELECT DISTINCT ON (kafka_partition, seq) kafka_partition, seq, broker_ts, value
  FROM movielog
),
log_lines AS (
  SELECT kafka_partition, seq, broker_ts, value, line, parts,
         parts[1] AS f1, parts[2] AS f2, parts[3] AS f3,
         CASE WHEN regexp_full_match(parts[1], '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN try_strptime(parts[1], '%Y-%m-%dT%H:%M:%S')
              WHEN regexp_full_match(parts[1], '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}')
                THEN try_strptime(parts[1], '%Y-%m-%dT%H:%M') END AS ts,
         CASE WHEN regexp_full_match(trim(parts[2], '{_WS}'), '-?\\d+')
              THEN try_cast(trim(parts[2], '{_WS}') AS BIGINT) END AS user_id
  FROM (SELECT *, string_split(line, ',') AS parts
        FROM (SELECT *, trim(coalesce(value, ''), '{_WS}') AS line FROM log_records))
)"""

VALIDATED_CTE = LOG_LINES_CTE + """,
validated AS (
  SELECT kafka_partition, seq,
         CASE WHEN line = '' THEN 'empty'
              WHEN len(parts) < 3 THEN 'missing_parts'
              WHEN NOT (regexp_matches(f3, 'GET /rate/(\\d+)=(\\d)')
                        OR regexp_matches(f3, 'GET /data/m/([^/]+)/(\\d+)\\.mpg'))
                THEN 'no_pattern' END AS reason
  FROM log_lines
)"""

WATCHES_CTE = LOG_LINES_CTE + """,
watches AS (
  SELECT kafka_partition, seq, ts, user_id,
         regexp_extract(f3, 'GET /data/m/([^/]+)/(\\d+).mpg', 1) AS movie_id,
         try_cast(regexp_extract(f3, 'GET /data/m/([^/]+)/(\\d+).mpg', 2) AS INTEGER) AS minute_watched
  FROM log_lines
  WHERE len(parts) >= 3 AND contains(f3, 'GET /data/m/')
    AND regexp_matches(f3, 'GET /data/m/([^/]+)/(\\d+).mpg')
)"""

RATINGS_CTE = """,
ratings AS (
  SELECT kafka_partition, seq, ts, user_id,
         regexp_extract(f3, 'GET /rate/([^=]+)=(\\d+)', 1) AS movie_id,
         try_cast(regexp_extract(f3, 'GET /rate/([^=]+)=(\\d+)', 2) AS INTEGER) AS rating
  FROM log_lines
  WHERE len(parts) >= 3 AND NOT contains(f3, 'GET /data/m/')
    AND contains(f3, 'GET /rate/') AND regexp_matches(f3, 'GET /rate/([^=]+)=(\\d+)')
)"""

REQUESTS_CTE = f""",
request_raw AS (
  SELECT kafka_partition, seq, broker_ts, ts, user_id, line,
         trim(substr(f3, instr(f3, 'recommendation request') + 22), '{_WS}') AS host,
         CASE WHEN regexp_full_match(w4[2], '[+-]?\\d+') THEN try_cast(w4[2] AS INTEGER) END AS status,
         coalesce(CASE WHEN regexp_full_match(wl[1], '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                       THEN try_cast(wl[1] AS DOUBLE) END, 0.0) AS latency_ms
  FROM (SELECT *,
               regexp_split_to_array(trim(parts[4], '{_WS}'), '{_WSC}+') AS w4,
               regexp_split_to_array(trim(parts[len(parts)], '{_WS}'), '{_WSC}+') AS wl
        FROM log_lines
        WHERE len(parts) >= 3 AND contains(f3, 'recommendation request'))
),
requests AS (
  SELECT kafka_partition, seq, broker_ts, ts, user_id, host, status, latency_ms,
         CASE WHEN status = 200 THEN
           list_filter(list_transform(string_split(coalesce(
             CASE WHEN instr(line, 'result:') > 0 THEN
               regexp_extract(substr(line, instr(line, 'result:') + 7), '(?s)^(.*),', 1) END, ''),
             ','), lambda x: trim(x, '{_WS}')), lambda x: x <> '') END AS items
  FROM request_raw
)"""

EVENTS_CTE = WATCHES_CTE + RATINGS_CTE + REQUESTS_CTE
