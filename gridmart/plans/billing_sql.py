"""Reference SQL for the billing jobs at their whole-history defaults.

Plain SQL over the source tables registered as views under their own names
(DuckDB dialect).  The tests run it beside the Spark job and compare rows.
"""

# Billing facts since the beginning of history: the nine-way join, grouped on
# the raw keys, summed over every combination.
BILLING_FACTS_SQL = """
WITH j AS (
  SELECT i.accountno, b.dts, r.reading_date AS read_at, u.usage,
         COALESCE(d.value, 0) AS reading, b.cycle,
         date_diff('day', CAST(a.reading_date AS DATE), CAST(r.reading_date AS DATE)) AS days,
         i.amount
  FROM billing_summary b
  JOIN invoice_master i ON i."key" = b.bill_id
  JOIN meter_reading r ON r.bill_id = i.invoiceno AND r.billed = 'Y'
  JOIN meters_to_bill t ON t.accountno = i.accountno AND t.meterno = r.meterno
       AND t.tometerreadingid = r.reading_id AND t.billed = 'Y'
  JOIN meter_reading_detail d ON d.reading_id = r.reading_id
  JOIN rate_item_types x ON x.rate_item_type_id = d.rate_item_type_id AND x.class_name <> 'KW'
  JOIN meter_reading_usage u ON u.meter_reading_detail_id_to = d.meter_reading_detail_id
  JOIN account_usage a ON a.reading_id = t.frommeterreadingid AND a.rate_code = r.rate_code
       AND a.type = x.type
  WHERE b.dts >= TIMESTAMP '1900-01-01 00:00:00'
)
SELECT accountno AS account_number, CAST(dts AS DATE) AS billing_date,
       CAST(read_at AS DATE) AS reading_date,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS billed_amount,
       CAST(FLOOR(usage) AS BIGINT) AS billed_usage,
       CAST(reading AS DECIMAL(18,4)) AS billed_reading,
       cycle AS billing_cycle, CAST(days AS INTEGER) AS billing_days
FROM j
GROUP BY accountno, dts, read_at, usage, reading, cycle, days
"""

# Bill candidates from a lower bound, with the raw times that order them.
_CANDIDATES = """
cand_{tag} AS (
  SELECT i.accountno AS account_number, CAST(b.dts AS DATE) AS billing_date,
         CAST(r.reading_date AS DATE) AS reading_date,
         CAST(SUM(i.amount) AS DECIMAL(18,2)) AS billed_amount,
         CAST(FLOOR(u.usage) AS BIGINT) AS billed_usage,
         CAST(COALESCE(d.value, 0) AS DECIMAL(18,4)) AS billed_reading,
         b.cycle AS billing_cycle,
         CAST(date_diff('day', CAST(a.reading_date AS DATE), CAST(r.reading_date AS DATE)) AS INTEGER)
           AS billing_days,
         b.dts, r.reading_date AS read_at
  FROM billing_summary b
  JOIN invoice_master i ON i."key" = b.bill_id
  JOIN meter_reading r ON r.bill_id = i.invoiceno AND r.billed = 'Y'
  JOIN meters_to_bill t ON t.accountno = i.accountno AND t.meterno = r.meterno
       AND t.tometerreadingid = r.reading_id AND t.billed = 'Y'
  JOIN meter_reading_detail d ON d.reading_id = r.reading_id
  JOIN rate_item_types x ON x.rate_item_type_id = d.rate_item_type_id AND x.class_name <> 'KW'
  JOIN meter_reading_usage u ON u.meter_reading_detail_id_to = d.meter_reading_detail_id
  JOIN account_usage a ON a.reading_id = t.frommeterreadingid AND a.rate_code = r.rate_code
       AND a.type = x.type
  WHERE b.dts >= TIMESTAMP '{since}'
  GROUP BY i.accountno, b.dts, r.reading_date, u.usage, COALESCE(d.value, 0), b.cycle,
           date_diff('day', CAST(a.reading_date AS DATE), CAST(r.reading_date AS DATE))
)"""

# The loaded rows from an empty usage table: first candidate per key.
_LOADED = """
loaded_{tag} AS (
  SELECT account_number, billing_date, reading_date, billed_amount, billed_usage, billed_reading,
         billing_cycle, billing_days, CAST(year(billing_date) AS INTEGER) AS billing_year,
         CAST(month(billing_date) AS INTEGER) AS billing_month
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY account_number, billing_date
          ORDER BY dts, read_at, billed_usage NULLS FIRST, billed_reading NULLS FIRST,
                   billing_cycle NULLS FIRST, billing_days NULLS FIRST, billed_amount NULLS FIRST) AS rn
        FROM cand_{tag}
        WHERE account_number IS NOT NULL AND billing_date IS NOT NULL AND reading_date IS NOT NULL)
  WHERE rn = 1
)"""

# Daily billed demand: the summed demand at each account-day's latest read.
_DAILY_DEMAND = """
per_time_{tag} AS (
  SELECT accountno, reading_date, SUM(usage) AS demand
  FROM account_usage
  WHERE billed = 'Y' AND type_name = 'kW - Demand' AND reading_date >= TIMESTAMP '{since}'
  GROUP BY accountno, reading_date
),
daily_{tag} AS (
  SELECT accountno, CAST(reading_date AS DATE) AS reading_day, MAX(reading_date) AS read_at,
         CAST(arg_max_null(demand, reading_date) AS DECIMAL(28,4)) AS demand, COUNT(*) AS reads
  FROM per_time_{tag}
  GROUP BY accountno, CAST(reading_date AS DATE)
)"""

_USAGE_COLUMNS = """account_number, billing_date, reading_date, billed_amount, billed_usage,
  billed_reading, billing_cycle, billing_days, billing_year, billing_month"""

HISTORY = "1900-01-01 00:00:00"


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


# A first load of the whole history with bills only.
BILLING_LOAD_BILLS_ONLY_SQL = _with(
    _CANDIDATES.format(tag="h", since=HISTORY), _LOADED.format(tag="h")) + f"""
SELECT {_USAGE_COLUMNS}, CAST(NULL AS DECIMAL(18,4)) AS billed_demand FROM loaded_h
"""

# A first load of the whole history with bills, then demand.
BILLING_LOAD_WITH_DEMAND_SQL = _with(
    _CANDIDATES.format(tag="h", since=HISTORY), _LOADED.format(tag="h"),
    _DAILY_DEMAND.format(tag="h", since=HISTORY)) + f"""
SELECT l.account_number, l.billing_date, l.reading_date, l.billed_amount, l.billed_usage,
       l.billed_reading, l.billing_cycle, l.billing_days, l.billing_year, l.billing_month,
       CAST(CASE WHEN d.accountno IS NOT NULL THEN d.demand END AS DECIMAL(18,4)) AS billed_demand
FROM loaded_h l LEFT JOIN daily_h d
  ON d.accountno = l.account_number AND d.reading_day = l.reading_date
"""

# Demand backfill from 2016-09-01 onto the bills loaded from 2016-08-01.
DEMAND_BACKFILL_SQL = _with(
    _CANDIDATES.format(tag="b", since="2016-08-01 00:00:00"), _LOADED.format(tag="b"),
    _DAILY_DEMAND.format(tag="b", since="2016-09-01 00:00:00")) + """
SELECT l.account_number, l.billing_date, l.reading_date, l.billed_amount, l.billed_usage,
       l.billed_reading, l.billing_cycle, l.billing_days, l.billing_year, l.billing_month,
       CAST(CASE WHEN d.accountno IS NOT NULL THEN d.demand END AS DECIMAL(18,4)) AS billed_demand
FROM loaded_b l LEFT JOIN daily_b d
  ON d.accountno = l.account_number AND d.reading_day = l.reading_date
"""

DAILY_BILLED_DEMAND_SQL = _with(_DAILY_DEMAND.format(tag="h", since=HISTORY)) + """
SELECT accountno, reading_day, read_at, demand, reads FROM daily_h
"""

DEMAND_SUMS_SQL = """
SELECT accountno, reading_date, type_name, CAST(reading_date AS DATE) AS reading_day,
       CAST(SUM(usage) AS DECIMAL(28,4)) AS demand,
       ROW_NUMBER() OVER (ORDER BY reading_date, accountno, type_name) AS rank
FROM account_usage
WHERE billed = 'Y' AND type_name = 'kW - Demand' AND reading_date >= TIMESTAMP '1900-01-01 00:00:00'
GROUP BY accountno, reading_date, type_name
"""

# Audit of a first whole-history load: one 'Adding' per key, the rest 'Exists'.
BILLING_LOAD_AUDIT_SQL = _with(_CANDIDATES.format(tag="h", since=HISTORY)) + """,
keys AS (SELECT billing_date, COUNT(DISTINCT account_number) AS adding, COUNT(*) AS total
         FROM cand_h GROUP BY billing_date)
SELECT billing_date, action, rows FROM (
  SELECT billing_date, 'Adding' AS action, adding AS rows FROM keys
  UNION ALL
  SELECT billing_date, 'Exists' AS action, total - adding AS rows FROM keys)
WHERE rows > 0
"""

READING_PERIOD_DAYS_SQL = """
SELECT t.accountno, t.meterno, t.tometerreadingid, t.billed,
       CAST(f.reading_date AS DATE) AS from_date, CAST(o.reading_date AS DATE) AS to_date,
       CAST(date_diff('day', CAST(f.reading_date AS DATE), CAST(o.reading_date AS DATE)) AS INTEGER) AS days
FROM meters_to_bill t
LEFT JOIN meter_reading f ON f.reading_id = t.frommeterreadingid
LEFT JOIN meter_reading o ON o.reading_id = t.tometerreadingid
"""

UNMATCHED_INVOICES_SQL = """
SELECT invoiceno, MIN(accountno) AS accountno, MIN("key") AS "key", COUNT(*) AS lines,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
FROM invoice_master
WHERE invoiceno NOT IN (SELECT bill_id FROM meter_reading WHERE bill_id IS NOT NULL)
GROUP BY invoiceno
"""

UNAPPLIED_DEMAND_SQL = _with(
    _CANDIDATES.format(tag="h", since=HISTORY), _LOADED.format(tag="h"),
    _DAILY_DEMAND.format(tag="h", since=HISTORY)) + """
SELECT d.accountno, d.reading_day, d.read_at, d.demand, d.reads
FROM daily_h d
WHERE NOT EXISTS (SELECT 1 FROM loaded_h l
                  WHERE l.account_number = d.accountno AND l.reading_date = d.reading_day)
"""

MONTHLY_BILLING_SUMMARY_SQL = _with(_CANDIDATES.format(tag="h", since=HISTORY)) + """
SELECT CAST(year(billing_date) AS INTEGER) AS billing_year, CAST(month(billing_date) AS INTEGER) AS billing_month,
       billing_cycle, COUNT(*) AS rows, COUNT(DISTINCT account_number) AS accounts,
       CAST(SUM(billed_amount) AS DECIMAL(28,2)) AS amount, CAST(SUM(billed_usage) AS BIGINT) AS usage,
       MAX(billing_days) AS max_days
FROM cand_h
GROUP BY 1, 2, 3
"""

SAME_DAY_REBILLS_SQL = """
WITH owner AS (SELECT "key" AS bill_id, MIN(accountno) AS accountno FROM invoice_master GROUP BY "key"),
bills AS (SELECT o.accountno, CAST(b.dts AS DATE) AS billing_date, b.bill_id, b.dts
          FROM billing_summary b JOIN owner o ON o.bill_id = b.bill_id),
counted AS (SELECT *, COUNT(*) OVER (PARTITION BY accountno, billing_date) AS bills,
                   CAST(ROW_NUMBER() OVER (PARTITION BY accountno, billing_date ORDER BY dts, bill_id) AS INTEGER)
                     AS position
            FROM bills)
SELECT accountno, billing_date, bill_id, dts, position, bills FROM counted WHERE bills >= 2
"""

USAGE_ROW_MULTIPLICITY_SQL = """
WITH per AS (SELECT meter_reading_detail_id_to AS id, COUNT(*) AS n, SUM(usage) AS total
             FROM meter_reading_usage GROUP BY 1)
SELECT d.meter_reading_detail_id, d.reading_id, d.rate_item_type_id,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS usage_rows, CAST(p.total AS DECIMAL(28,4)) AS usage_total
FROM meter_reading_detail d LEFT JOIN per p ON p.id = d.meter_reading_detail_id
WHERE COALESCE(p.n, 0) <> 1
"""

TOP_DEMAND_ACCOUNTS_SQL = _with(_DAILY_DEMAND.format(tag="h", since=HISTORY)) + """,
peaks AS (
  SELECT CAST(date_trunc('month', reading_day) AS DATE) AS month, accountno,
         MAX(demand) AS peak_demand,
         arg_min(reading_day, (-demand, reading_day)) AS peak_day
  FROM daily_h WHERE demand IS NOT NULL
  GROUP BY 1, 2),
ranked AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY peak_demand DESC, accountno)
                          AS INTEGER) AS rank FROM peaks)
SELECT month, rank, accountno, peak_demand, peak_day FROM ranked WHERE rank <= 10
"""

MONTHLY_ENERGY_BY_RATE_SQL = """
SELECT CAST(date_trunc('month', reading_date) AS DATE) AS month, rate_code, type,
       CAST(SUM(usage) AS DECIMAL(28,4)) AS usage, COUNT(*) AS reads, COUNT(DISTINCT accountno) AS accounts
FROM account_usage
WHERE billed = 'Y' AND type IN ('E', 'P', 'O')
GROUP BY 1, 2, 3
"""

USAGE_DUPLICATE_ROWS_SQL = """
SELECT accountno, reading_id, rate_code, type, type_name, reading_date, usage, billed, COUNT(*) AS copies
FROM account_usage
GROUP BY ALL
HAVING COUNT(*) >= 2
"""

RATE_CHANGE_DROPS_SQL = """
WITH opening AS (SELECT reading_id, list_sort(list(DISTINCT rate_code)) AS rates
                 FROM account_usage GROUP BY reading_id)
SELECT t.tometerreadingid, t.accountno, t.meterno, r.rate_code AS closing_rate, o.rates AS opening_rates
FROM meters_to_bill t
JOIN meter_reading r ON r.reading_id = t.tometerreadingid AND r.billed = 'Y'
JOIN opening o ON o.reading_id = t.frommeterreadingid
WHERE t.billed = 'Y' AND NOT list_contains(o.rates, r.rate_code)
"""

BILLING_CYCLE_LAG_SQL = """
WITH pairs AS (
  SELECT DISTINCT b.bill_id, b.cycle, b.dts, r.reading_id, r.reading_date
  FROM billing_summary b JOIN invoice_master i ON i.key = b.bill_id
  JOIN meter_reading r ON r.bill_id = i.invoiceno AND r.billed = 'Y'
  WHERE EXISTS (FROM meters_to_bill m WHERE m.billed = 'Y' AND m.tometerreadingid = r.reading_id AND m.meterno = r.meterno AND m.accountno = i.accountno)
)
SELECT cycle, date_trunc('month', dts)::DATE AS month, count(DISTINCT bill_id) AS bills, count(*) AS reads,
       CAST(min(date_diff('day', reading_date::DATE, dts::DATE)) AS INTEGER) AS min_days, avg(date_diff('day', reading_date::DATE, dts::DATE)) AS mean_days,
       CAST(max(date_diff('day', reading_date::DATE, dts::DATE)) AS INTEGER) AS max_days
FROM pairs GROUP BY 1, 2
"""

# Each match is tested for the whole day with the matches before it.
BILLING_RECONCILIATION_SQL = "WITH " + _CANDIDATES.format(tag="x", since="2015-01-01 00:00:00") + "," + _LOADED.format(tag="x") + """,
i AS (SELECT i.accountno, CAST(b.dts AS DATE) AS billing_date, i.invoiceno, i.amount
      FROM invoice_master i JOIN billing_summary b ON b.bill_id = i.key WHERE b.dts >= TIMESTAMP '2015-01-01'),
sums AS (SELECT accountno, billing_date, CAST(sum(amount) AS DECIMAL(28,2)) AS invoiced FROM i GROUP BY 1, 2),
r AS (SELECT i.accountno, i.billing_date, r.* FROM i JOIN meter_reading r ON r.bill_id = i.invoiceno AND r.billed = 'Y'),
t AS (SELECT r.*, t.frommeterreadingid FROM r JOIN meters_to_bill t ON t.accountno = r.accountno AND t.meterno = r.meterno
      AND t.tometerreadingid = r.reading_id AND t.billed = 'Y'),
d AS (SELECT t.*, d.meter_reading_detail_id, x.type FROM t JOIN meter_reading_detail d ON d.reading_id = t.reading_id
      JOIN rate_item_types x ON x.rate_item_type_id = d.rate_item_type_id AND x.class_name <> 'KW'),
u AS (SELECT d.* FROM d JOIN meter_reading_usage u ON u.meter_reading_detail_id_to = d.meter_reading_detail_id)
SELECT s.accountno, s.billing_date, s.invoiced, l.billed_amount AS loaded,
  CASE WHEN l.account_number IS NOT NULL THEN 'amount'
       WHEN NOT EXISTS (FROM r WHERE r.accountno = s.accountno AND r.billing_date = s.billing_date) THEN 'read'
       WHEN NOT EXISTS (FROM t WHERE t.accountno = s.accountno AND t.billing_date = s.billing_date) THEN 'link'
       WHEN NOT EXISTS (FROM d WHERE d.accountno = s.accountno AND d.billing_date = s.billing_date) THEN 'register'
       WHEN NOT EXISTS (FROM u WHERE u.accountno = s.accountno AND u.billing_date = s.billing_date) THEN 'usage'
       ELSE 'opening' END AS cause
FROM sums s LEFT JOIN loaded_x l ON l.account_number = s.accountno AND l.billing_date = s.billing_date
WHERE l.account_number IS NULL OR s.invoiced IS DISTINCT FROM l.billed_amount
"""
