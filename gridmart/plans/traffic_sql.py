"""Reference SQL for the firewall counter jobs (DuckDB dialect, source tables
registered as views under their own names)."""

# Every line of every capture row, numbered from 0, with its trimmed fields.
_LINES = """
rows_ AS (SELECT row_number() OVER () AS rid, host, captured_at, capture FROM counter_captures),
lines AS (
  SELECT rid, host, captured_at, text, line_no,
         regexp_split_to_array(regexp_replace(text, '^\\s+|\\s+$', '', 'g'), '\\s+') AS fl
  FROM (SELECT rid, host, captured_at,
               unnest(string_split(capture, chr(10))) AS text,
               unnest(range(len(string_split(capture, chr(10))))) AS line_no
        FROM rows_)
),
rules AS (
  SELECT rid, host, captured_at, CAST(line_no AS INTEGER) AS line_no,
         TRY_CAST(fl[1] AS BIGINT) AS packets, TRY_CAST(fl[2] AS BIGINT) AS bytes,
         fl[8] AS source, fl[9] AS destination
  FROM lines WHERE NOT starts_with(text, 'Chain FORWARD') AND contains(text, 'ACCEPT')
),
headers AS (
  SELECT rid, arg_max(fl, line_no) AS fl FROM lines
  WHERE starts_with(text, 'Chain FORWARD') GROUP BY rid
),
totals AS (
  SELECT r.rid, r.host, r.captured_at,
         CASE WHEN h.rid IS NULL THEN 0 ELSE TRY_CAST(h.fl[5] AS BIGINT) END AS packets,
         CASE WHEN h.rid IS NULL THEN 0 ELSE TRY_CAST(h.fl[7] AS BIGINT) END AS bytes,
         h.rid IS NOT NULL AS has_header
  FROM rows_ r LEFT JOIN headers h ON h.rid = r.rid
),
pairs AS (
  SELECT rid, host, captured_at, source, destination,
         arg_max(packets, line_no) AS packets, arg_max(bytes, line_no) AS bytes,
         COALESCE(source, '') || ',' || COALESCE(destination, '') AS pair
  FROM rules GROUP BY rid, host, captured_at, source, destination
)"""

COUNTER_RULES_SQL = "WITH " + _LINES + """
SELECT host, captured_at, line_no, packets, bytes, source, destination FROM rules
"""

COUNTER_CHAIN_TOTALS_SQL = "WITH " + _LINES + """
SELECT host, captured_at, packets, bytes, has_header FROM totals
"""

TRAFFIC_COUNTER_LINES_SQL = "WITH " + _LINES + """,
joined AS (
  SELECT rid, string_agg(COALESCE(source, '') || ',' || COALESCE(destination, '') || ',' ||
                         COALESCE(CAST(packets AS VARCHAR), '') || ',' || COALESCE(CAST(bytes AS VARCHAR), ''),
                         ',' ORDER BY pair COLLATE "binary") AS body
  FROM pairs GROUP BY rid
)
SELECT t.host, t.captured_at,
       strftime(t.captured_at, '%Y/%m/%d ') || CAST(hour(t.captured_at) AS VARCHAR) || ':' ||
       CAST(minute(t.captured_at) AS VARCHAR) || ',' || COALESCE(CAST(t.packets AS VARCHAR), '') || ',' ||
       COALESCE(CAST(t.bytes AS VARCHAR), '') || COALESCE(',' || j.body, '') AS line
FROM totals t LEFT JOIN joined j ON j.rid = t.rid
"""

TRAFFIC_RATES_SQL = "WITH " + _LINES + """,
per_time AS (SELECT host, captured_at, MAX(packets) AS packets, MAX(bytes) AS bytes
             FROM totals WHERE has_header GROUP BY host, captured_at),
linked AS (SELECT *, lag(captured_at) OVER w AS from_at, lag(packets) OVER w AS p0, lag(bytes) OVER w AS b0
           FROM per_time WINDOW w AS (PARTITION BY host ORDER BY captured_at))
SELECT host, captured_at AS to_at, from_at, CAST(epoch(captured_at) - epoch(from_at) AS BIGINT) AS seconds,
       CASE WHEN packets < p0 THEN packets ELSE packets - p0 END AS packets,
       CASE WHEN bytes < b0 THEN bytes ELSE bytes - b0 END AS bytes,
       (CASE WHEN packets < p0 THEN packets ELSE packets - p0 END) / (epoch(captured_at) - epoch(from_at))
         AS packets_per_second,
       (CASE WHEN bytes < b0 THEN bytes ELSE bytes - b0 END) / (epoch(captured_at) - epoch(from_at))
         AS bytes_per_second
FROM linked WHERE from_at IS NOT NULL
"""

PAIR_TRAFFIC_RATES_SQL = "WITH " + _LINES + """,
per_time AS (SELECT host, source, destination, captured_at, MAX(packets) AS packets, MAX(bytes) AS bytes
             FROM pairs GROUP BY host, source, destination, captured_at),
linked AS (SELECT *, lag(captured_at) OVER w AS from_at, lag(packets) OVER w AS p0, lag(bytes) OVER w AS b0
           FROM per_time WINDOW w AS (PARTITION BY host, source, destination ORDER BY captured_at))
SELECT host, source, destination, captured_at AS to_at, from_at,
       CAST(epoch(captured_at) - epoch(from_at) AS BIGINT) AS seconds,
       CASE WHEN packets < p0 THEN packets ELSE packets - p0 END AS packets,
       CASE WHEN bytes < b0 THEN bytes ELSE bytes - b0 END AS bytes,
       (CASE WHEN packets < p0 THEN packets ELSE packets - p0 END) / (epoch(captured_at) - epoch(from_at))
         AS packets_per_second,
       (CASE WHEN bytes < b0 THEN bytes ELSE bytes - b0 END) / (epoch(captured_at) - epoch(from_at))
         AS bytes_per_second
FROM linked WHERE from_at IS NOT NULL
"""
