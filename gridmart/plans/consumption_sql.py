"""Reference SQL for the consumption and reliability jobs (DuckDB dialect, source
tables registered as views under their own names)."""

from gridmart.plans.outages_sql import _BASE as _POLLS
from gridmart.plans.weather_sql import _LINES

_USAGE = """
energy AS (
  SELECT d.reading_id, CAST(sum(u.usage) AS DECIMAL(28,4)) AS usage
  FROM meter_reading_detail d JOIN rate_item_types t ON t.rate_item_type_id = d.rate_item_type_id AND t.type IN ('E', 'P', 'O')
  JOIN meter_reading_usage u ON u.meter_reading_detail_id_to = d.meter_reading_detail_id
  GROUP BY d.reading_id
),
reads AS (
  SELECT m.*, c.reading_date AS closed_at, CAST(c.reading_date AS DATE) AS closed, CAST(o.reading_date AS DATE) AS opened,
         CAST(date_diff('day', CAST(o.reading_date AS DATE), CAST(c.reading_date AS DATE)) AS INTEGER) AS days
  FROM meters_to_bill m JOIN meter_reading c ON c.reading_id = m.tometerreadingid
  JOIN meter_reading o ON o.reading_id = m.frommeterreadingid
),
periods AS (
  SELECT r.*, e.usage, CAST(e.usage AS DOUBLE) / r.days AS daily
  FROM reads r JOIN energy e ON e.reading_id = r.tometerreadingid WHERE r.days > 0
)"""

USAGE_EXCEPTIONS_SQL = "WITH " + _USAGE + """,
past AS (
  SELECT *, median(daily) OVER w AS usual, count(*) OVER w AS n FROM periods
  WINDOW w AS (PARTITION BY accountno, meterno ORDER BY closed_at, tometerreadingid ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT tometerreadingid, accountno, meterno, closed AS reading_day, days, usage, daily, usual,
       CASE WHEN daily > 2 * usual THEN 'high' ELSE 'low' END AS kind
FROM past WHERE n >= 3 AND usual > 0 AND (daily > 2 * usual OR daily < usual / 2)
"""

# Each period joined with its weather days one by one.
METER_WEATHER_RESPONSE_SQL = "WITH " + _USAGE + "," + _LINES + """,
weather AS (
  SELECT CAST(measurement_time AS DATE) AS day, avg(temperature) AS t FROM obs
  WHERE station = 'QAAA' AND temperature <> -9999 GROUP BY 1
),
degrees AS (
  SELECT p.tometerreadingid, p.accountno, p.meterno, p.daily, avg(greatest(0, 65 - w.t)) AS h, avg(greatest(0, w.t - 65)) AS c
  FROM periods p JOIN weather w ON w.day >= p.opened AND w.day < p.closed GROUP BY ALL
),
m AS (
  SELECT accountno, meterno, count(*) AS periods, avg(h) AS mh, avg(c) AS mc, avg(daily) AS my, var_pop(h) AS hh, var_pop(c) AS cc,
         covar_pop(h, c) AS hc, covar_pop(h, daily) AS hy, covar_pop(c, daily) AS cy
  FROM degrees GROUP BY 1, 2
),
f AS (
  SELECT *, periods >= 12 AND hh > 1e-9 AND cc > 1e-9 AND hh * cc - hc * hc > 1e-9 * hh * cc AS ok,
         (hy * cc - cy * hc) / nullif(hh * cc - hc * hc, 0) AS bh, (cy * hh - hy * hc) / nullif(hh * cc - hc * hc, 0) AS bc FROM m
)
SELECT accountno, meterno, periods, CASE WHEN ok THEN my - bh * mh - bc * mc END AS base_use,
       CASE WHEN ok THEN bh END AS per_heating_degree, CASE WHEN ok THEN bc END AS per_cooling_degree
FROM f
"""

_BILLS = r"""
bills AS (
  SELECT file_id, name, modified_at, body, string_split(body, chr(10)) AS l FROM landing_files WHERE starts_with(name, 'DP-')
),
checked AS (
  SELECT *, try_strptime(regexp_extract(l[2], '^Period: ([0-9]{4}-[0-9]{2})$', 1) || '-01', '%Y-%m-%d')::DATE AS month,
         list_filter(l[4:], lambda x: x <> '') AS d FROM bills
),
readable AS (
  SELECT * FROM checked WHERE l[-1] = '' AND len(l) >= 4 AND month IS NOT NULL AND l[3] = 'Date,kWh,kW' AND regexp_full_match(l[1], 'Delivery Point: .+')
    AND len(d) = day(last_day(month)) AND len(d) = len(l) - 4
    AND list_bool_and(list_transform(d, lambda x: regexp_full_match(x, '[0-9-]{10},[+-]?[0-9]+(\.[0-9]+)?,[+-]?[0-9]+(\.[0-9]+)?')))
    AND list_sort(list_transform(d, lambda x: x[1:10])) = list_transform(range(len(d)), lambda i: strftime(month + CAST(i AS INTEGER), '%Y-%m-%d'))
)"""

# Each sold period is spread over its days one by one.
ENERGY_BALANCE_MONTHLY_SQL = "WITH " + _USAGE + "," + _BILLS + """,
latest AS (SELECT * FROM readable QUALIFY row_number() OVER (PARTITION BY name ORDER BY modified_at DESC, file_id DESC) = 1),
bought AS (
  SELECT date_trunc('month', CAST(x[1:10] AS DATE))::DATE AS month, sum(CAST(string_split(x, ',')[2] AS DOUBLE)) AS kwh
  FROM (SELECT unnest(d) AS x FROM latest) GROUP BY 1
),
billed AS (
  SELECT * FROM reads WHERE billed = 'Y'
  QUALIFY row_number() OVER (PARTITION BY frommeterreadingid ORDER BY closed_at DESC, tometerreadingid DESC) = 1
),
sold AS (
  SELECT date_trunc('month', day)::DATE AS month, sum(daily) AS kwh
  FROM (SELECT CAST(unnest(generate_series(b.opened, b.closed - 1, INTERVAL 1 DAY)) AS DATE) AS day, CAST(e.usage AS DOUBLE) / b.days AS daily
        FROM billed b JOIN energy e ON e.reading_id = b.tometerreadingid WHERE b.days > 0) GROUP BY 1
)
SELECT month, COALESCE(b.kwh, 0) AS purchased_kwh, COALESCE(s.kwh, 0) AS sold_kwh,
       100 * (COALESCE(b.kwh, 0) - COALESCE(s.kwh, 0)) / nullif(COALESCE(b.kwh, 0), 0) AS loss_pct
FROM bought b FULL JOIN sold s USING (month)
"""

_SAIDI = "WITH " + _POLLS + """,
docs AS (
  SELECT file_id, modified_at, from_json(j->'counties', '[{"id": "BIGINT", "name": "VARCHAR"}]') AS counties,
         from_json(j->'counts', '[{"name": "VARCHAR", "count": "BIGINT"}]') AS counts
  FROM (SELECT *, try(json(body)) AS j FROM landing_files WHERE starts_with(name, 'outage-settings')) WHERE j IS NOT NULL
),
timed AS (SELECT o.*, COALESCE((epoch_us(q.next_at) - epoch_us(q.polled_at)) / 60000000.0, 0) AS minutes FROM ok o JOIN seq q USING (poll_id)),
paired AS (
  SELECT t.poll_id, t.polled_at, t.minutes, arg_max(d.file_id, (d.modified_at, d.file_id)) AS file_id
  FROM timed t JOIN docs d ON d.modified_at <= t.polled_at GROUP BY ALL
),
served AS (
  SELECT DISTINCT file_id, c.name, n."count" AS served
  FROM (SELECT file_id, unnest(counties) AS c, counts FROM docs), (SELECT file_id AS f2, unnest(counts) AS n FROM docs) WHERE f2 = file_id AND n.name = c.name
),
last AS (SELECT poll_id, county AS name, arg_max(out, pos) AS out FROM areas GROUP BY ALL),
each AS (
  SELECT p.poll_id, p.polled_at, p.minutes, s.name, COALESCE(l.out, 0) AS out, s.served
  FROM paired p JOIN served s USING (file_id) LEFT JOIN last l ON l.poll_id = p.poll_id AND l.name = s.name
)"""

OUTAGE_SAIDI_MONTHLY_SQL = _SAIDI + """,
rows_all AS (
  SELECT polled_at, name, out, minutes, served FROM each
  UNION ALL SELECT polled_at, NULL, sum(out), any_value(minutes), sum(served) FROM each GROUP BY poll_id, polled_at
)
SELECT date_trunc('month', polled_at)::DATE AS month, name, CAST(sum(out * minutes) AS DOUBLE) AS meter_minutes, CAST(sum(out * minutes / served) AS DOUBLE) AS saidi_minutes
FROM rows_all GROUP BY 1, 2
"""

OUTAGE_MAJOR_EVENT_DAYS_SQL = _SAIDI + """,
total AS (SELECT polled_at, sum(out) AS out, any_value(minutes) AS minutes, sum(served) AS served FROM each GROUP BY poll_id, polled_at),
daily AS (SELECT CAST(polled_at AS DATE) AS day, CAST(sum(out * minutes / served) AS DOUBLE) AS saidi_minutes FROM total GROUP BY 1),
years AS (
  SELECT y.year, exp(avg(ln(d.saidi_minutes)) + 2.5 * stddev_samp(ln(d.saidi_minutes))) AS threshold
  FROM (SELECT DISTINCT year(day) AS year FROM daily) y JOIN daily d ON d.saidi_minutes > 0 AND year(d.day) BETWEEN y.year - 5 AND y.year - 1
  GROUP BY 1 HAVING count(*) > 1
)
SELECT day, saidi_minutes, threshold, saidi_minutes > threshold AS major_event FROM daily LEFT JOIN years ON year = year(day)
"""

POWER_BILL_CORRECTIONS_SQL = "WITH " + _BILLS.lstrip() + """,
numbered AS (SELECT file_id, name, dense_rank() OVER (PARTITION BY name ORDER BY modified_at, file_id) AS v, d FROM readable),
days AS (SELECT file_id, name, v, CAST(x[1:10] AS DATE) AS day, CAST(string_split(x, ',')[2] AS DOUBLE) AS kwh, CAST(string_split(x, ',')[3] AS DOUBLE) AS kw
         FROM (SELECT file_id, name, v, unnest(d) AS x FROM numbered)),
later AS (SELECT file_id, name, v FROM numbered WHERE v > 1)
SELECT l.file_id, k.day, l.name, b.kwh AS kwh_before, a.kwh AS kwh_after, b.kw AS kw_before, a.kw AS kw_after
FROM later l JOIN (SELECT DISTINCT name, v, day FROM days UNION SELECT name, v + 1, day FROM days) k ON k.name = l.name AND k.v = l.v
LEFT JOIN days b ON b.name = l.name AND b.v = l.v - 1 AND b.day = k.day
LEFT JOIN days a ON a.name = l.name AND a.v = l.v AND a.day = k.day
WHERE a.kwh IS DISTINCT FROM b.kwh OR a.kw IS DISTINCT FROM b.kw
"""

CLOSED_ACCOUNT_USAGE_SQL = "WITH " + _USAGE + """,
states AS (
  SELECT accountno, snapshot_date, arg_max_null(acct_status, row_seq) AS acct_status
  FROM (SELECT TRY_CAST(n AS BIGINT) AS accountno, n, snapshot_date, row_seq, acct_status
        FROM (SELECT *, regexp_replace(s.accountno, '^\\s+|\\s+$', '', 'g') AS n FROM service_rows s))
  WHERE CAST(accountno AS VARCHAR) = n GROUP BY 1, 2
),
found AS (
  SELECT p.tometerreadingid, p.accountno, p.meterno, p.opened, p.closed, p.usage, max(s.snapshot_date) AS snapshot_date
  FROM periods p JOIN states s ON s.accountno = p.accountno AND s.snapshot_date <= p.opened WHERE p.usage > 0 GROUP BY ALL
)
SELECT f.tometerreadingid, f.accountno, f.meterno, f.snapshot_date, s.acct_status, f.opened AS from_day, f.closed AS to_day, f.usage
FROM found f JOIN states s USING (accountno, snapshot_date) WHERE s.acct_status NOT IN ('', 'Active', 'Active Not Billed', 'Not Final')
"""

# Every period joined with all earlier ones of its meter.
MISSED_READ_ESTIMATES_SQL = "WITH " + _USAGE + """,
p AS (SELECT p.*, r.rate_code, date_trunc('month', p.closed)::DATE AS month FROM periods p JOIN meter_reading r ON r.reading_id = p.tometerreadingid),
s AS (SELECT rate_code, month, avg(daily) AS mean FROM p GROUP BY 1, 2),
h AS (
  SELECT t.tometerreadingid, h.daily * COALESCE(b.mean / nullif(a.mean, 0), 1) AS scaled
  FROM p t JOIN p h ON h.accountno = t.accountno AND h.meterno = t.meterno AND h.month < t.month
  LEFT JOIN s a ON a.rate_code = h.rate_code AND a.month = h.month
  LEFT JOIN s b ON b.rate_code = h.rate_code AND b.month = t.month - INTERVAL 12 MONTH
  WHERE t.closed >= DATE '2016-01-01'
  QUALIFY row_number() OVER (PARTITION BY t.tometerreadingid ORDER BY h.closed_at DESC, h.tometerreadingid DESC) <= 12
),
e AS (SELECT tometerreadingid, greatest(median(scaled), 0) AS daily FROM h GROUP BY 1)
SELECT p.tometerreadingid, p.accountno, p.meterno, p.days, p.usage, e.daily * p.days AS estimate FROM p JOIN e USING (tometerreadingid)
"""
