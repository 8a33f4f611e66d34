"""Reference SQL for the service jobs (DuckDB dialect, source tables registered
as views under their own names)."""

_DIMS = """
lab AS (
  SELECT dictionary, label, min((snapshot_date, row_seq)) AS first FROM (
    SELECT 'city' AS dictionary, city AS label, snapshot_date, row_seq FROM service_rows
    UNION ALL SELECT 'state', state, snapshot_date, row_seq FROM service_rows
    UNION ALL SELECT 'status', acct_status, snapshot_date, row_seq FROM service_rows
    UNION ALL SELECT 'rate_code', rate_code, snapshot_date, row_seq FROM service_rows
    UNION ALL SELECT 'street_name', street_name, snapshot_date, row_seq FROM service_rows
    UNION ALL SELECT 'street_type', street_type, snapshot_date, row_seq FROM service_rows
    UNION ALL SELECT 'carrier_code', carrier_code, snapshot_date, row_seq FROM service_rows
    UNION ALL SELECT 'service_type', service_type, snapshot_date, row_seq FROM service_rows)
  WHERE label IS NOT NULL AND label <> ''
  GROUP BY dictionary, label
),
dims AS (
  SELECT dictionary, label,
         CAST(rn + CASE WHEN dictionary = 'status' AND rn >= 2 THEN 1 ELSE 0 END AS BIGINT) AS id
  FROM (SELECT *, row_number() OVER (PARTITION BY dictionary ORDER BY first, label) AS rn FROM lab)
),
latest AS (SELECT max(snapshot_date) AS d FROM service_rows)"""


def _code(dictionary: str, field: str, alias: str, src: str = "r") -> str:
    return (f"COALESCE((SELECT id FROM dims WHERE dictionary = '{dictionary}' AND label = {src}.{field}), 0)"
            f" AS {alias}")


_ACCOUNT_VALUES = """COALESCE(r.mapno, '') AS mapno, COALESCE(r.loctype_id, '') AS loctype_id,
       COALESCE(r.location_id, '') AS ats_id, COALESCE(r.line_and_pole, '') AS line_and_pole,
       COALESCE(r.meterno, '') AS meterno, COALESCE(r.phase, '') AS phase,
       COALESCE(r.disconnect_date, '') AS disconnect_date, COALESCE(r.reading_date, '') AS reading_date,
       COALESCE(r.customer_name, '') AS customer_name, COALESCE(r.phone, '') AS phone,
       COALESCE(r.phone_ext, '') AS phone_ext"""

SERVICE_DIMENSIONS_SYNC_SQL = "WITH " + _DIMS + """
SELECT dictionary, id, label FROM dims
"""

SERVICE_ACCOUNTS_SYNC_SQL = "WITH " + _DIMS + """,
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY accountno ORDER BY snapshot_date DESC,
                                                     row_seq DESC) AS rn FROM service_rows) WHERE rn = 1)
SELECT r.accountno, """ + _ACCOUNT_VALUES + """,
       CASE WHEN r.snapshot_date = (SELECT d FROM latest) THEN """ + _code("status", "acct_status", "x").replace(" AS x", "") + """
            ELSE 2 END AS status,
       """ + _code("carrier_code", "carrier_code", "carrier_code") + """,
       """ + _code("service_type", "service_type", "service_type") + """,
       """ + _code("rate_code", "rate_code", "rate_code") + """
FROM last r
"""

SERVICE_LOCATIONS_SYNC_SQL = "WITH " + _DIMS + """,
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY snapshot_date DESC,
                                                     row_seq DESC) AS rn FROM service_rows) WHERE rn = 1)
SELECT r.location_id AS id, COALESCE(r.street_no, '') AS number, COALESCE(r.unit, '') AS unit,
       CASE WHEN length(COALESCE(r.zip, '')) >= 9 THEN substr(r.zip, 1, 5) ELSE COALESCE(r.zip, '') END AS zip,
       CASE WHEN length(COALESCE(r.zip, '')) >= 9 THEN substr(r.zip, 6, 4) ELSE COALESCE(r.zip_4, '') END AS zip_4,
       """ + _code("street_name", "street_name", "name") + """,
       """ + _code("street_type", "street_type", "type") + """,
       """ + _code("city", "city", "city") + """,
       """ + _code("state", "state", "state") + """
FROM last r
"""

_PRESENCE = """
cal AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS snap_no
        FROM (SELECT DISTINCT snapshot_date FROM service_rows)),
pres AS (
  SELECT p.*, c.snap_no FROM (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY accountno, snapshot_date ORDER BY row_seq DESC) AS rn
                   FROM service_rows) WHERE rn = 1) p
  JOIN cal c USING (snapshot_date)
)"""

SERVICE_ABSENT_ACCOUNTS_SQL = "WITH " + _PRESENCE + """,
firsts AS (SELECT accountno, min(snap_no) AS first_no FROM pres GROUP BY accountno)
SELECT c.snapshot_date, f.accountno,
       (SELECT max(p.snapshot_date) FROM pres p WHERE p.accountno = f.accountno AND p.snap_no < c.snap_no) AS last_seen
FROM cal c JOIN firsts f ON c.snap_no > f.first_no
WHERE NOT EXISTS (SELECT 1 FROM pres p WHERE p.accountno = f.accountno AND p.snap_no = c.snap_no)
"""

SERVICE_RATE_HISTORY_SQL = "WITH " + _PRESENCE + """,
r AS (SELECT accountno, snapshot_date, snap_no, COALESCE(rate_code, '') AS rate,
             lag(snap_no) OVER (PARTITION BY accountno ORDER BY snap_no) AS prev_no,
             lag(COALESCE(rate_code, '')) OVER (PARTITION BY accountno ORDER BY snap_no) AS prev_rate
      FROM pres),
g AS (SELECT *, sum(CASE WHEN prev_no IS NULL OR prev_no <> snap_no - 1 OR prev_rate <> rate THEN 1 ELSE 0 END)
                  OVER (PARTITION BY accountno ORDER BY snap_no) AS run FROM r)
SELECT accountno, min(snapshot_date) AS first_snapshot, max(rate) AS rate_code, max(snapshot_date) AS last_snapshot,
       count(*) AS snapshots
FROM g GROUP BY accountno, run
"""

# The account list after every snapshot, built by brute force: each account
# and each snapshot from its first appearance on.
SERVICE_ACCOUNT_CHANGES_SQL = "WITH " + _DIMS + "," + _PRESENCE + """,
vals AS (
  SELECT r.accountno, r.snap_no, """ + _ACCOUNT_VALUES + """,
         """ + _code("status", "acct_status", "status") + """,
         """ + _code("carrier_code", "carrier_code", "carrier_code") + """,
         """ + _code("service_type", "service_type", "service_type") + """,
         """ + _code("rate_code", "rate_code", "rate_code") + """
  FROM pres r
),
firsts AS (SELECT accountno, min(snap_no) AS first_no FROM pres GROUP BY accountno),
st AS (
  SELECT c.snap_no, c.snapshot_date, f.accountno,
         (SELECT max(v.snap_no) FROM vals v WHERE v.accountno = f.accountno AND v.snap_no <= c.snap_no) AS src_no
  FROM cal c JOIN firsts f ON c.snap_no >= f.first_no
),
state AS (
  SELECT s.snap_no, s.snapshot_date, s.accountno, v.mapno, v.loctype_id, v.ats_id, v.line_and_pole, v.meterno,
         v.phase, v.disconnect_date, v.reading_date, v.customer_name, v.phone, v.phone_ext,
         CASE WHEN s.src_no = s.snap_no THEN v.status ELSE 2 END AS status,
         v.carrier_code, v.service_type, v.rate_code
  FROM st s JOIN vals v ON v.accountno = s.accountno AND v.snap_no = s.src_no
),
cmp AS (
  SELECT a.snapshot_date, a.accountno, b.accountno IS NULL AS is_new, a.snap_no,
         list_filter([
           CASE WHEN a.carrier_code IS DISTINCT FROM b.carrier_code THEN 'carrier_code' END,
           CASE WHEN a.customer_name IS DISTINCT FROM b.customer_name THEN 'customer_name' END,
           CASE WHEN a.disconnect_date IS DISTINCT FROM b.disconnect_date THEN 'disconnect_date' END,
           CASE WHEN a.ats_id IS DISTINCT FROM b.ats_id THEN 'ats_id' END,
           CASE WHEN a.line_and_pole IS DISTINCT FROM b.line_and_pole THEN 'line_and_pole' END,
           CASE WHEN a.loctype_id IS DISTINCT FROM b.loctype_id THEN 'loctype_id' END,
           CASE WHEN a.mapno IS DISTINCT FROM b.mapno THEN 'mapno' END,
           CASE WHEN a.meterno IS DISTINCT FROM b.meterno THEN 'meterno' END,
           CASE WHEN a.phase IS DISTINCT FROM b.phase THEN 'phase' END,
           CASE WHEN a.phone IS DISTINCT FROM b.phone THEN 'phone' END,
           CASE WHEN a.phone_ext IS DISTINCT FROM b.phone_ext THEN 'phone_ext' END,
           CASE WHEN a.rate_code IS DISTINCT FROM b.rate_code THEN 'rate_code' END,
           CASE WHEN a.reading_date IS DISTINCT FROM b.reading_date THEN 'reading_date' END,
           CASE WHEN a.service_type IS DISTINCT FROM b.service_type THEN 'service_type' END,
           CASE WHEN a.status IS DISTINCT FROM b.status THEN 'status' END], lambda x: x IS NOT NULL) AS cols,
         EXISTS (SELECT 1 FROM pres p WHERE p.accountno = a.accountno AND p.snap_no = a.snap_no) AS present
  FROM state a LEFT JOIN state b ON b.accountno = a.accountno AND b.snap_no = a.snap_no - 1
)
SELECT snapshot_date, accountno,
       CASE WHEN is_new THEN 'new' WHEN NOT present THEN 'absent' ELSE 'changed' END AS change,
       CASE WHEN is_new THEN ['ats_id', 'carrier_code', 'customer_name', 'disconnect_date', 'line_and_pole',
                              'loctype_id', 'mapno', 'meterno', 'phase', 'phone', 'phone_ext', 'rate_code',
                              'reading_date', 'service_type', 'status']
            ELSE list_sort(cols) END AS columns
FROM cmp WHERE is_new OR len(cols) > 0
"""

SERVICE_SNAPSHOT_EXPORT_SQL = """
SELECT row_seq, concat_ws(',', """ + ", ".join(
    f"CASE WHEN {f} IS NULL THEN '' ELSE '\"' || replace({f}, '\"', '\"\"') || '\"' END"
    for f in ("accountno", "mapno", "loctype_id", "location_id", "line_and_pole", "meterno", "phase",
              "disconnect_date", "reading_date", "customer_name", "phone", "phone_ext", "acct_status",
              "carrier_code", "service_type", "rate_code", "street_no", "unit", "street_name", "street_type",
              "city", "state", "zip", "zip_4")) + """) AS line
FROM service_rows WHERE snapshot_date = (SELECT max(snapshot_date) FROM service_rows)
"""
