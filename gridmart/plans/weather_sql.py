"""Reference SQL for the weather jobs (DuckDB dialect, source tables registered
as views under their own names)."""

_LINES = r"""
raw AS (
  SELECT station, page_date, fetched_at,
         unnest(string_split(body, chr(10))) AS raw_line,
         unnest(range(len(string_split(body, chr(10))))) AS line_no
  FROM weather_pages
),
kept AS (
  SELECT station, page_date, fetched_at, CAST(line_no AS INTEGER) AS line_no, line,
         string_split(CASE WHEN length(line) > 6 THEN substr(line, 1, length(line) - 6) ELSE '' END, ',') AS f
  FROM (SELECT *, regexp_replace(raw_line, '^\s+|\s+$', '', 'g') AS line FROM raw)
  WHERE contains(line, ':') AND contains(line, ',')
),
checked AS (
  SELECT *,
    CASE WHEN len(f) <> 14 THEN 'field_count'
         WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?')
               AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?')
               AND regexp_full_match(CASE WHEN f[4] = 'N/A' THEN '0' ELSE f[4] END, '[+-]?[0-9]+(\.[0-9]+)?')
               AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?')
               AND regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]+)?')
               AND regexp_full_match(CASE WHEN f[8] = 'Calm' THEN '0' ELSE f[8] END, '[+-]?[0-9]+(\.[0-9]+)?')
               AND regexp_full_match(CASE WHEN f[9] = '-' THEN '0' ELSE f[9] END, '[+-]?[0-9]+(\.[0-9]+)?')
               AND regexp_full_match(CASE WHEN f[10] = 'N/A' THEN '0' ELSE f[10] END, '[+-]?[0-9]+(\.[0-9]+)?')
               AND regexp_full_match(f[13], '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'not_numeric'
         WHEN NOT (regexp_full_match(f[14], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               AND try_strptime(f[14], '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'bad_time'
    END AS reason
  FROM kept
),
good AS (
  SELECT station AS page_station, page_date, fetched_at, line_no, upper(station) AS station,
         CAST(timezone('UTC', strptime(f[14], '%Y-%m-%d %H:%M:%S')) AS TIMESTAMPTZ) AS measurement_time,
         CAST(f[2] AS DOUBLE) AS temperature, CAST(f[3] AS DOUBLE) AS dew_point,
         CASE WHEN f[4] = 'N/A' THEN 0 ELSE CAST(f[4] AS DOUBLE) END AS humidity,
         CAST(f[5] AS DOUBLE) AS sea_level_pressure, CAST(f[6] AS DOUBLE) AS visibility,
         CASE WHEN f[8] = 'Calm' THEN 0 ELSE CAST(f[8] AS DOUBLE) END AS wind_speed,
         CASE WHEN f[9] = '-' THEN 0 ELSE CAST(f[9] AS DOUBLE) END AS gust_speed,
         CASE WHEN f[10] = 'N/A' THEN 0 ELSE CAST(f[10] AS DOUBLE) END AS precipitation,
         CAST(f[13] AS DOUBLE) AS wind_direction,
         f[7] AS l_wind_direction, f[11] AS l_events, f[12] AS l_conditions,
         row_number() OVER (PARTITION BY upper(station), strptime(f[14], '%Y-%m-%d %H:%M:%S')
                            ORDER BY fetched_at, upper(station), page_date, line_no, station) AS rn
  FROM checked WHERE reason IS NULL
),
loaded AS (SELECT * FROM good WHERE rn = 1),
labels AS (
  SELECT dictionary, label, min((fetched_at, upper(page_station), page_date, line_no, page_station)) AS first
  FROM (SELECT 'wind_direction' AS dictionary, l_wind_direction AS label, * FROM loaded
        UNION ALL SELECT 'events', l_events, * FROM loaded
        UNION ALL SELECT 'conditions', l_conditions, * FROM loaded)
  GROUP BY dictionary, label
),
dims AS (
  SELECT dictionary, row_number() OVER (PARTITION BY dictionary ORDER BY first, label) AS id, label
  FROM labels
),
obs AS (
  SELECT l.station, l.measurement_time, l.temperature, l.dew_point, l.humidity, l.sea_level_pressure,
         l.visibility, l.wind_speed, l.gust_speed, l.precipitation, l.wind_direction,
         w.id AS id_wind_direction, e.id AS id_events, c.id AS id_conditions
  FROM loaded l
  JOIN dims w ON w.dictionary = 'wind_direction' AND w.label = l.l_wind_direction
  JOIN dims e ON e.dictionary = 'events' AND e.label = l.l_events
  JOIN dims c ON c.dictionary = 'conditions' AND c.label = l.l_conditions
)"""

WEATHER_LINE_PARSE_SQL = "WITH " + _LINES + """
SELECT station, page_date, fetched_at, line_no, f[1] AS time_local, f[2] AS temperature_f,
       f[3] AS dew_point_f, f[4] AS humidity, f[5] AS sea_level_pressure_in, f[6] AS visibility_mph,
       f[7] AS wind_direction, f[8] AS wind_speed_mph, f[9] AS gust_speed_mph, f[10] AS precipitation_in,
       f[11] AS events, f[12] AS conditions, f[13] AS wind_dir_degrees, f[14] AS date_utc
FROM kept WHERE len(f) = 14
"""

WEATHER_REJECTS_SQL = "WITH " + _LINES + """
SELECT station, page_date, fetched_at, line_no, reason, line FROM checked WHERE reason IS NOT NULL
"""

WEATHER_LOAD_SQL = "WITH " + _LINES + """
SELECT * FROM obs
"""

WEATHER_DIMENSIONS_SQL = "WITH " + _LINES + """
SELECT dictionary, CAST(id AS BIGINT) AS id, label FROM dims
"""

WEATHER_LOAD_AUDIT_SQL = "WITH " + _LINES + """,
acts AS (SELECT page_station AS station, page_date, fetched_at,
                sum(CASE WHEN rn = 1 THEN 1 ELSE 0 END) AS adding,
                sum(CASE WHEN rn > 1 THEN 1 ELSE 0 END) AS exists_
         FROM good GROUP BY 1, 2, 3),
rej AS (SELECT station, page_date, fetched_at, count(*) AS rejected FROM checked
        WHERE reason IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.station, p.page_date, p.fetched_at, CAST(COALESCE(a.adding, 0) AS BIGINT) AS adding,
       CAST(COALESCE(a.exists_, 0) AS BIGINT) AS "exists", CAST(COALESCE(r.rejected, 0) AS BIGINT) AS rejected
FROM weather_pages p
LEFT JOIN acts a ON a.station = p.station AND a.page_date = p.page_date AND a.fetched_at = p.fetched_at
LEFT JOIN rej r ON r.station = p.station AND r.page_date = p.page_date AND r.fetched_at = p.fetched_at
"""

WEATHER_PAGE_KEYS_SQL = """
SELECT upper(station) || '/' || year(page_date) || '/' || month(page_date) || '/' || day(page_date) AS feed_key,
       count(*) AS pages, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM weather_pages GROUP BY 1
"""

WEATHER_REFETCH_CONFLICTS_SQL = "WITH " + _LINES + """,
g AS (SELECT upper(station) AS st, page_date, count(*) AS fetches, count(DISTINCT body) AS bodies,
             min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
             arg_min(station, (fetched_at, body)) AS first_station,
             arg_min(fetched_at, (fetched_at, body)) AS first_at
      FROM weather_pages GROUP BY 1, 2 HAVING count(*) >= 2),
t AS (SELECT g.st, g.page_date, x.measurement_time,
             max(CASE WHEN x.page_station = g.first_station AND x.fetched_at = g.first_at THEN 1 ELSE 0 END) AS in_first,
             max(CASE WHEN x.page_station = g.first_station AND x.fetched_at = g.first_at THEN 0 ELSE 1 END) AS in_later
      FROM good x JOIN g ON g.st = x.station AND g.page_date = x.page_date
      GROUP BY 1, 2, 3),
lo AS (SELECT st, page_date, count(*) AS later_only FROM t WHERE in_later = 1 AND in_first = 0 GROUP BY 1, 2)
SELECT g.st AS station, g.page_date, g.fetches, g.bodies, CAST(COALESCE(lo.later_only, 0) AS BIGINT) AS later_only,
       g.first_fetched, g.last_fetched
FROM g LEFT JOIN lo ON lo.st = g.st AND lo.page_date = g.page_date
"""

WEATHER_DAILY_TEMPERATURE_SQL = "WITH " + _LINES + """
SELECT station, CAST(measurement_time AS DATE) AS obs_date,
       count(*) FILTER (WHERE temperature <> -9999) AS readings,
       count(*) FILTER (WHERE temperature = -9999) AS missing,
       min(temperature) FILTER (WHERE temperature <> -9999) AS t_min,
       max(temperature) FILTER (WHERE temperature <> -9999) AS t_max,
       avg(temperature) FILTER (WHERE temperature <> -9999) AS t_mean
FROM obs GROUP BY 1, 2
"""

# Replication of the first upper-cased station onto a target seeded with its
# rows before 2016-01-01: the whole target after the run.
TEMPERATURE_REPLICATE_SQL = "WITH " + _LINES + """,
s AS (SELECT min(upper(station)) AS st FROM weather_pages),
rows_ AS (SELECT measurement_time AS time, temperature AS temp_f FROM obs WHERE station = (SELECT st FROM s)),
seed AS (SELECT * FROM rows_ WHERE time < TIMESTAMPTZ '2016-01-01 00:00:00+00')
SELECT * FROM seed
UNION ALL
SELECT * FROM rows_ WHERE time > (SELECT max(time) FROM seed)
"""

WEATHER_STATION_COVERAGE_SQL = "WITH " + _LINES + """,
days AS (SELECT upper(station) AS station, date_trunc('month', page_date)::DATE AS month, page_date, count(*) AS n FROM weather_pages GROUP BY ALL),
bad AS (SELECT upper(station) AS station, date_trunc('month', page_date)::DATE AS month, count(*) AS n FROM checked WHERE reason IS NOT NULL GROUP BY ALL)
SELECT d.station, d.month, count(*) AS days_with_page, count(*) FILTER (WHERE d.n > 1) AS days_refetched, COALESCE(any_value(b.n), 0) AS lines_rejected
FROM days d LEFT JOIN bad b USING (station, month) GROUP BY 1, 2
"""
