"""Reference SQL for the outage jobs (DuckDB dialect, source tables registered
as views under their own names), with the four configured counties."""

_BASE = """
p AS (SELECT poll_id, polled_at, try(json(payload)) AS j FROM outage_polls),
v AS (
  SELECT poll_id, polled_at, j,
    CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
         WHEN json_type(j->'Areas') IS NULL OR json_type(j->'Areas') = 'NULL' THEN NULL
         WHEN json_type(j->'Areas') <> 'ARRAY' THEN 'bad_areas'
         WHEN NOT COALESCE(list_bool_and(list_transform(from_json(j->'Areas', '["JSON"]'),
                lambda e: COALESCE(json_type(e) = 'OBJECT' AND (
                      (json_type(e->'Count') IN ('BIGINT', 'UBIGINT')
                       AND TRY_CAST(e->>'Count' AS BIGINT) IS NOT NULL)
                   OR (json_type(e->'Count') = 'VARCHAR' AND regexp_full_match(e->>'Count', '[0-9]+')
                       AND TRY_CAST(e->>'Count' AS BIGINT) IS NOT NULL)), false))), true)
           THEN 'bad_areas'
    END AS reason
  FROM p
),
ok AS (SELECT poll_id, polled_at, j FROM v WHERE reason IS NULL),
arr AS (SELECT poll_id, polled_at, from_json(j->'Areas', '["JSON"]') AS a FROM ok
        WHERE json_type(j->'Areas') = 'ARRAY'),
areas AS (
  SELECT poll_id, polled_at, CAST(pos AS INTEGER) AS pos, e->>'County' AS county,
         CAST(e->>'Count' AS BIGINT) AS out
  FROM (SELECT poll_id, polled_at, unnest(range(len(a))) AS pos, unnest(a) AS e FROM arr)
),
cfg(position, region_id, name, served) AS (
  VALUES (1, 3101, 'Northwood', 3120), (2, 3117, 'Eastfield', 6045),
         (3, 3125, 'Southmarsh', 1987), (4, 3140, 'Westridge', 18402)
),
hits AS (SELECT a.poll_id, c.position, arg_max(a.out, a.pos) AS out
         FROM areas a JOIN cfg c ON a.county = c.name GROUP BY a.poll_id, c.position),
county_rows AS (
  SELECT o.poll_id, o.polled_at, CAST(c.position AS INTEGER) AS position,
         CAST(c.region_id AS INTEGER) AS region_id, c.name,
         CAST(COALESCE(h.out, 0) AS BIGINT) AS nbr_out, CAST(c.served AS BIGINT) AS nbr_served
  FROM ok o CROSS JOIN cfg c LEFT JOIN hits h ON h.poll_id = o.poll_id AND h.position = c.position
),
summary AS (
  SELECT * FROM county_rows
  UNION ALL
  SELECT poll_id, polled_at, 0, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR),
         CAST(SUM(nbr_out) AS BIGINT), CAST(SUM(nbr_served) AS BIGINT)
  FROM county_rows GROUP BY poll_id, polled_at
),
seq AS (SELECT poll_id, polled_at,
               lead(polled_at) OVER (ORDER BY polled_at, poll_id) AS next_at FROM ok)"""

OUTAGE_PAYLOAD_REJECTS_SQL = "WITH " + _BASE + """
SELECT poll_id, polled_at, reason FROM v WHERE reason IS NOT NULL
"""

OUTAGE_AREAS_SQL = "WITH " + _BASE + """
SELECT poll_id, polled_at, pos, county, out FROM areas
"""

OUTAGE_SUMMARY_SQL = "WITH " + _BASE + """
SELECT poll_id, polled_at, position, region_id, name, nbr_out, nbr_served FROM summary
"""

OUTAGE_SUMMARY_XML_SQL = "WITH " + _BASE + """
SELECT poll_id,
  '<?xml version=''1.0''?><outageSummary xmlns:xsi=''http://www.w3.org/2001/XMLSchema-instance'' '
  || 'xmlns:xsd=''http://www.w3.org/2001/XMLSchema'' coopID=''3''>'
  || '<totals><nbrOut>' || max(CASE WHEN position = 0 THEN nbr_out END) || '</nbrOut><nbrServed>'
  || max(CASE WHEN position = 0 THEN nbr_served END) || '</nbrServed></totals><regions type=''County''>'
  || string_agg(CASE WHEN position > 0 THEN '<region><id>' || region_id || '</id><name>' || name
       || '</name><nbrOut>' || nbr_out || '</nbrOut><nbrServed>' || nbr_served || '</nbrServed></region>' END,
       '' ORDER BY position)
  || '</regions></outageSummary>' AS xml
FROM summary GROUP BY poll_id
"""

OUTAGE_DAILY_PEAK_SQL = "WITH " + _BASE + """
SELECT CAST(polled_at AS DATE) AS day, position, max(region_id) AS region_id, max(name) AS name,
       max(nbr_out) AS peak_out, arg_min(polled_at, (-nbr_out, polled_at)) AS peak_at, count(*) AS polls
FROM summary GROUP BY 1, 2
"""

OUTAGE_CUSTOMER_MINUTES_SQL = "WITH " + _BASE + """
SELECT CAST(s.polled_at AS DATE) AS day, s.position,
       CAST(SUM(s.nbr_out * COALESCE((epoch_us(q.next_at) - epoch_us(q.polled_at)) / 60000000.0, 0))
            AS DOUBLE) AS meter_minutes
FROM summary s JOIN seq q ON q.poll_id = s.poll_id
GROUP BY 1, 2
"""

OUTAGE_UNKNOWN_COUNTIES_SQL = "WITH " + _BASE + """
SELECT county, count(*) AS entries, count(DISTINCT poll_id) AS polls, max(out) AS max_out,
       min(polled_at) AS first_at, max(polled_at) AS last_at
FROM areas
WHERE county IS NULL OR county NOT IN ('Northwood', 'Eastfield', 'Southmarsh', 'Westridge')
GROUP BY county
"""

OUTAGE_EPISODES_SQL = "WITH " + _BASE + """,
r AS (
  SELECT s.*, q.next_at,
         lag(s.nbr_out) OVER (PARTITION BY s.position ORDER BY s.polled_at, s.poll_id) AS prev_out
  FROM summary s JOIN seq q ON q.poll_id = s.poll_id WHERE s.position >= 1
),
g AS (
  SELECT *, SUM(CASE WHEN nbr_out > 0 AND (prev_out IS NULL OR prev_out <= 0) THEN 1 ELSE 0 END)
              OVER (PARTITION BY position ORDER BY polled_at, poll_id) AS run
  FROM r
)
SELECT position, min(polled_at) AS start_at, max(name) AS name,
       arg_max_null(next_at, (polled_at, poll_id)) AS end_at, count(*) AS polls, max(nbr_out) AS peak_out
FROM g WHERE nbr_out > 0 GROUP BY position, run
"""
