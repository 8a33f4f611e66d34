"""Reference SQL for the member and route jobs (DuckDB dialect, source tables
registered as views under their own names)."""


def _plain(column: str) -> str:
    return rf"trim(regexp_replace(lower(COALESCE({column}, '')), '\s+', ' ', 'g'))"


# All pairs at one place are compared by edit distance.
DUPLICATE_CONTACTS_SQL = f"""
WITH RECURSIVE l AS (
  SELECT DISTINCT contact_id, {_plain('last_name')} AS last_name,
         ({', '.join(_plain(c) for c in ('first_name', 'street_no', 'street_name', 'street_type', 'unit', 'city', 'state', 'zip'))}) AS place
  FROM account_contacts WHERE contact_id IS NOT NULL AND {_plain('first_name')} <> '' AND {_plain('last_name')} <> '' AND {_plain('street_name')} <> ''
),
pairs AS (SELECT DISTINCT a.contact_id AS a, b.contact_id AS b FROM l a JOIN l b ON a.place = b.place AND levenshtein(a.last_name, b.last_name) <= 1),
reach AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON p.a = r.b),
groups AS (SELECT a AS contact_id, min(b) AS group_id, count(*) AS contacts FROM reach GROUP BY a HAVING count(*) > 1)
SELECT g.contact_id, g.group_id, g.contacts,
       (SELECT count(DISTINCT c.accountno) FROM groups h JOIN account_contacts c ON c.contact_id = h.contact_id WHERE h.group_id = g.group_id) AS accounts
FROM groups g
"""

MEETING_TURNOUT_SQL = """
SELECT meetingyear, count(*) AS registrations, count(DISTINCT memberno) AS members,
       count(DISTINCT memberno) FILTER (WHERE NOT EXISTS (FROM member_annual_meeting e WHERE e.memberno = m.memberno AND e.meetingyear < m.meetingyear)) AS first_time,
       count(DISTINCT memberno) FILTER (WHERE memberno IN (SELECT memberno FROM account_contacts WHERE memberno IS NOT NULL
         AND account_status IN ('Active', 'Active Not Billed', 'Not Final'))) AS active_members,
       min(dts) AS first_at, max(dts) AS last_at
FROM member_annual_meeting m GROUP BY meetingyear
"""

OVERDUE_METER_READS_SQL = """
WITH routes AS (
  SELECT * FROM meter_routes WHERE meterno IS NOT NULL AND meter_book IS NOT NULL AND book_sequence IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY meterno ORDER BY row_seq DESC) = 1
),
reads AS (SELECT meterno, max(CAST(reading_date AS DATE)) AS last_read FROM meter_reading WHERE reading_date < DATE '2016-12-20' GROUP BY 1)
SELECT r.meterno, r.meter_book, r.book_sequence, d.last_read, CAST(DATE '2016-12-20' - d.last_read AS INTEGER) AS days_unread,
       row_number() OVER (PARTITION BY r.meter_book ORDER BY r.book_sequence, r.meterno) AS stop
FROM routes r LEFT JOIN reads d USING (meterno)
WHERE d.last_read IS NULL OR DATE '2016-12-20' - d.last_read > 35
"""
