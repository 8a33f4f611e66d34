"""Stored tables that change together: the nightly run and the document table."""

import os

import pytest
from pyspark.sql import functions as F

from gridmart.plans import documents, nightly, services, weather
from gridmart.sources import warehouse
from gridmart.sources.tables import read_table
from tests.conftest import data_root

SCHEMAS = {"a": nightly.TEMPERATURE_SCHEMA, "b": nightly.TEMPERATURE_SCHEMA}


def test_writes_count_after_the_commit(spark, scratch):
    rows = spark.createDataFrame([(None, 1.0)], nightly.TEMPERATURE_SCHEMA)
    store = warehouse.Warehouse(spark, scratch, SCHEMAS)
    assert not store.commit()
    store.append("a", rows)
    store.replace("b", rows)
    for name in SCHEMAS:
        assert store.pending(name).count() == 1
        assert store.read(name).count() == warehouse.Warehouse(spark, scratch, SCHEMAS).read(name).count() == 0
    # That run stopped; the next one starts from what was committed.
    store = warehouse.Warehouse(spark, scratch, SCHEMAS)
    store.append("a", rows)
    assert store.commit()
    store.append("a", rows)
    store.append("a", rows.limit(0))
    store.replace("b", rows)
    assert store.commit() and not store.commit()
    again = warehouse.Warehouse(spark, scratch, SCHEMAS)
    assert (again.read("a").count(), again.read("b").count()) == (2, 1)


def same(a, b):
    return a.exceptAll(b.select(a.columns)).isEmpty() and b.select(a.columns).exceptAll(a).isEmpty()


def test_nightly_runs_equal_one_load(spark, scratch, monkeypatch):
    pages, rows = (read_table(spark, data_root("odd"), t) for t in ("weather_pages", "service_rows"))
    days = [r[0] for r in rows.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    station = weather.replication_station(pages)
    split = F.lit(days[2])
    store = nightly.open_warehouse(spark, scratch)
    first = nightly.nightly_run(store, pages.where(F.col("fetched_at") < split), rows.where(F.col("snapshot_date") < split), station)
    assert all(r.rows_before == r.rows_changed == 0 and r.rows_added == r.rows_after for r in first.collect())
    # A run that fails before its commit changes nothing that readers see.
    rest = pages.where(F.col("fetched_at") >= split), rows.where(F.col("snapshot_date") >= split)
    with monkeypatch.context() as m:
        m.setattr(nightly, "_sync_services", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.nightly_run(store, *rest, station)
    store = nightly.open_warehouse(spark, scratch)
    assert {r.table_name: r.rows_after for r in first.collect()} == {t: store.read(t).count() for t in nightly.TABLE_KEYS}
    nightly.nightly_run(store, *rest, station)

    load = weather.weather_load(weather.empty_observations(spark), weather.empty_dictionaries(spark), pages)
    sync = services.sync_all(spark, rows)
    for name, whole in (("observations", load.observations), ("weather_dimensions", load.dictionaries), ("accounts", sync.accounts),
                        ("locations", sync.locations), ("service_dimensions", sync.dictionaries)):
        assert same(whole, store.read(name)), name
    rejects = store.read("weather_rejects").count()
    assert rejects == load.rejects.dropDuplicates(["station", "page_date", "fetched_at", "line_no"]).count() > 0
    # All input again, then none: nothing changes.
    for again in ((pages, rows), (pages.limit(0), rows.limit(0))):
        for r in nightly.nightly_run(nightly.open_warehouse(spark, scratch), *again, station).collect():
            assert r.rows_added == r.rows_changed == 0 and r.rows_before == r.rows_after > 0
    assert nightly.open_warehouse(spark, scratch).read("weather_rejects").count() == rejects


def test_documents_of_a_folder(spark, tmp_path):
    landing = tmp_path / "landing"
    (landing / "2015").mkdir(parents=True)
    for name, text in (("2015/a.txt", "one"), ("b.txt", "two"), ("c.pdf", "no")):  # made-up bills
        (landing / name).write_text(text)
        os.utime(landing / name, (1_450_000_000, 1_450_000_000))

    def ingest():
        store = documents.document_store(spark, str(tmp_path / "store"))
        changes = documents.ingest_documents(store, documents.landing_folder(spark, str(landing), "*.txt"))
        stored = {(r.name, r.run): bytes(r.content).decode() for r in store.read("documents").collect()}
        return {r.name: r.change for r in changes.collect()}, stored

    assert ingest() == ({"2015/a.txt": "new", "b.txt": "new"}, {("2015/a.txt", 1): "one", ("b.txt", 1): "two"})
    written = sorted(os.listdir(tmp_path / "store" / "documents"))
    assert ingest()[0] == {"2015/a.txt": "unchanged", "b.txt": "unchanged"}
    assert sorted(os.listdir(tmp_path / "store" / "documents")) == written
    (landing / "2015/a.txt").write_text("one, corrected")
    os.remove(landing / "b.txt")
    assert ingest() == ({"2015/a.txt": "changed"}, {("2015/a.txt", 1): "one", ("b.txt", 1): "two", ("2015/a.txt", 2): "one, corrected"})


def test_documents_of_the_landing_table(spark, scratch):
    files = read_table(spark, data_root("odd"), "landing_files")
    latest = {}
    for r in sorted(files.where("name like 'DP-%'").collect(), key=lambda r: (r.pulled_at, r.file_id)):
        latest[r.name] = r.body
    store = documents.document_store(spark, scratch)
    early = files.where(F.col("pulled_at") < "2016-01-01")
    documents.ingest_documents(store, documents.landed_bills(early))
    documents.ingest_documents(store, documents.landed_bills(files))
    rows = store.read("documents").orderBy("run").collect()
    assert {r.name: bytes(r.content).decode() for r in rows} == latest and len(rows) >= len(latest)
    changes = documents.ingest_documents(store, documents.landed_bills(files))
    assert changes.where("change <> 'unchanged'").isEmpty() and store.read("documents").count() == len(rows)
