"""Service sync jobs against their reference SQL, meter groups and routes
against brute force, the CSV extract round trip, and the streaming sync
against the batch sync."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridmart.plans import services, services_sql
from gridmart.sources.tables import SCHEMAS, SERVICE_FIELDS, read_table
from gridmart.streaming import jobs as streams
from gridmart.streaming.runner import file_stream
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (services.service_dimensions_sync_job, services_sql.SERVICE_DIMENSIONS_SYNC_SQL),
    (services.service_accounts_sync_job, services_sql.SERVICE_ACCOUNTS_SYNC_SQL),
    (services.service_locations_sync_job, services_sql.SERVICE_LOCATIONS_SYNC_SQL),
    (services.service_absent_accounts_job, services_sql.SERVICE_ABSENT_ACCOUNTS_SQL),
    (services.service_rate_history_job, services_sql.SERVICE_RATE_HISTORY_SQL),
    (services.service_account_changes_job, services_sql.SERVICE_ACCOUNT_CHANGES_SQL),
    (services.service_snapshot_export_job, services_sql.SERVICE_SNAPSHOT_EXPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shared_meter_groups_brute_force(spark, scale):
    rows = read_table(spark, data_root(scale), "service_rows").select("accountno", "meterno").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_meter = defaultdict(list)
    for r in rows:
        find(r.accountno)
        if r.meterno:
            by_meter[r.meterno].append(r.accountno)
    for accts in by_meter.values():
        for a in accts[1:]:
            ra, rb = find(accts[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    want = {a: (min(m), len(m)) for m in members.values() if len(m) >= 2 for a in m}
    got = {r.accountno: (r.group_id, r.size) for r in services.shared_meter_groups_job(spark, data_root(scale)).collect()}
    assert got == want


def test_sync_rules(spark):
    # Made-up snapshot rows: a status label, a blank, a long ZIP and an
    # account that disappears.
    def row(day, seq, acct, loc, status, zip_, zip4, city):
        base = dict.fromkeys(SERVICE_FIELDS, None)
        base.update(accountno=acct, location_id=loc, acct_status=status, zip=zip_, zip_4=zip4, city=city)
        return (day, seq, *[base[f] for f in SERVICE_FIELDS])

    import datetime as dt
    d1, d2 = dt.date(2016, 1, 1), dt.date(2016, 2, 1)
    rows = spark.createDataFrame([
        row(d1, 1, "A", "L1", "Active", "29150-1234", "", "Oak"),
        row(d1, 2, "B", "L2", "Final", "29150", "7", ""),
        row(d1, 3, "C", "L3", "Inactive", None, None, None),
        row(d2, 4, "A", "L1", "Active", "291501234", "", "oak"),
    ], SCHEMAS["service_rows"])
    sync = services.sync_all(spark, rows)
    status = {r.label: r.id for r in sync.dictionaries.where("dictionary = 'status'").collect()}
    assert status == {"Active": 1, "Final": 3, "Inactive": 4}  # id 2 is never given
    acc = {r.accountno: r.status for r in sync.accounts.collect()}
    assert acc == {"A": 1, "B": 2, "C": 2}
    loc = {r.id: (r.zip, r.zip_4, r.city) for r in sync.locations.collect()}
    assert loc["L1"] == ("29150", "1234", 2) and loc["L2"] == ("29150", "7", 0) and loc["L3"] == ("", "", 0)
    # A rerun of the last snapshot changes nothing.
    again = services.service_sync(sync.accounts, sync.locations, sync.dictionaries,
                                  rows.where(F.col("snapshot_date") == d2))
    assert again.added_labels.isEmpty()
    assert sorted(again.accounts.collect()) == sorted(sync.accounts.collect())


def test_snapshot_csv_round_trip(spark, scratch):
    rows = read_table(spark, data_root("odd"), "service_rows")
    lines = services.snapshot_csv_lines(rows)
    path = os.path.join(scratch, "extract")
    services.write_snapshot_csv(lines, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), newline="") as fh:
        text = fh.read()
    assert not text.startswith(services.CSV_HEADER + "\r")
    assert text.split("\n")[0] == services.CSV_HEADER
    back = services.read_snapshot_csv(spark, path)
    latest = rows.agg(F.max("snapshot_date")).first()[0]
    want = rows.where(F.col("snapshot_date") == latest).select(*SERVICE_FIELDS)
    back = back.toDF(*SERVICE_FIELDS)
    assert back.exceptAll(want).isEmpty() and want.exceptAll(back).isEmpty()


def test_route_assign_brute_force(spark):
    root = data_root("sf0.001")
    rows = read_table(spark, root, "service_rows")
    got = {r.accountno: (r.route_book, r.route_seq) for r in services.route_assign_job(spark, root).collect()}
    routes = {}
    for r in sorted(read_table(spark, root, "meter_routes").collect(), key=lambda r: r.row_seq):
        if None not in (r.meterno, r.meter_book, r.book_sequence):
            routes[r.meterno] = (r.meter_book, r.book_sequence)
    for a in services.sync_all(spark, rows).accounts.collect():
        assert got[a.accountno] == routes.get(a.meterno, (None, None))


def test_stream_restart_matches_batch(spark, scratch):
    """Snapshots landing over two runs, one of them split across two files:
    the streamed tables equal the batch sync of all snapshots."""
    rows = read_table(spark, data_root("sf0.001"), "service_rows")
    days = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())
    landing = os.path.join(scratch, "landing")

    def land(name, part):
        part.coalesce(1).write.parquet(os.path.join(landing, name))

    mid = days[len(days) // 2]
    first = rows.where(F.col("snapshot_date") < mid)
    land("a", first.where(F.col("row_seq") % 2 == 0))
    land("b", first.where(F.col("row_seq") % 2 == 1))
    tables, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")

    def run():
        src = file_stream(spark, landing + "/*", SCHEMAS["service_rows"], "*.parquet", files_per_batch=1)
        streams.stream_service_sync(src, tables, ckpt)

    run()
    land("c", rows.where(F.col("snapshot_date") >= mid))
    run()
    accounts, locations, dims = streams.service_tables(spark, tables)
    want = services.sync_all(spark, rows)
    for got, exp in ((accounts, want.accounts), (locations, want.locations), (dims, want.dictionaries)):
        assert got.exceptAll(exp).isEmpty() and exp.exceptAll(got).isEmpty()


def test_snapshot_split_over_runs_loses_nothing(spark, scratch):
    """A snapshot lands in two parts, a run stops before its log, and a newer
    snapshot lands: the state is that of all rows at once."""
    import shutil

    rows = spark.read.schema(SCHEMAS["service_rows"]).parquet(os.path.join(data_root("sf0.001"), "service_rows.parquet"))
    days = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())[:3]
    rows = rows.where(F.col("snapshot_date").isin(days))
    late = (F.col("snapshot_date") == days[1]) & (F.col("row_seq") % 2 == 0)
    parts = [rows.where((F.col("snapshot_date") <= days[1]) & ~late), rows.where(late), rows.where(F.col("snapshot_date") == days[2])]
    tables = f"{scratch}/tables"
    for n, part in enumerate(parts):
        part.write.parquet(f"{tables}/staging/batch_id={n}")
        streams.apply_staged_snapshots(spark, tables)
        if n == 1:  # as if the run had stopped before its last write
            shutil.rmtree(f"{tables}/applied/batch_id=1")
    want = services.sync_all(spark, rows)
    for got, exp in zip(streams.service_tables(spark, tables), (want.accounts, want.locations, want.dictionaries)):
        assert got.exceptAll(exp).isEmpty() and exp.exceptAll(got).isEmpty()
