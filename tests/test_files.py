"""Landed page and capture files read back into table rows."""

import datetime as dt
import os

from gridmart.plans import traffic, weather
from gridmart.sources.files import landed_captures, landed_page_stream, landed_pages


def test_landed_pages_round_trip(spark, scratch):
    # Made-up page files for two station days, one fetched twice.
    pages = {
        ("QAAA", "2016-03-04", "a.html"): "\nTimeEDT,...<br />\n1:55 AM,36.1,26.2,74,29.86,10.0,Calm,Calm,-,N/A,,Fog,0,"
                                         "2016-03-04 05:55:00<br />\n",
        ("QAAA", "2016-03-04", "b.html"): "\n1:55 AM,36.1,26.2,74,29.86,10.0,Calm,Calm,-,N/A,,Fog,0,"
                                         "2016-03-04 05:55:00<br />\n",
        ("qaab", "2016-03-05", "a.html"): "",
    }
    for (station, day, name), body in pages.items():
        folder = os.path.join(scratch, f"station={station}", f"page_date={day}")
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write(body)
        os.utime(path, (1457100000, 1457100000 + len(body)))
    df = landed_pages(spark, scratch)
    got = {(r.station, r.page_date.isoformat(), r.body) for r in df.collect()}
    # The empty fetch has no row: file sources skip zero-length files.
    assert got == {(s, d, b) for (s, d, _), b in pages.items() if b}
    assert all(isinstance(r.fetched_at, dt.datetime) for r in df.collect())
    load = weather.weather_load(weather.empty_observations(spark), weather.empty_dictionaries(spark), df)
    assert load.observations.count() == 1


def test_landed_captures_round_trip(spark, scratch):
    # A made-up capture of a forwarding chain with one accepted rule.
    text = ("Chain FORWARD (policy ACCEPT 10 packets, 2000 bytes)\n"
            " pkts bytes target prot opt in out source destination\n"
            "    5   300 ACCEPT all -- * * 10.0.0.1 10.0.0.2\n")
    folder = os.path.join(scratch, "host=gw1")
    os.makedirs(folder)
    with open(os.path.join(folder, "201603040905.txt"), "w") as fh:
        fh.write(text)
    df = landed_captures(spark, scratch)
    row = df.first()
    assert (row.host, row.captured_at) == ("gw1", dt.datetime(2016, 3, 4, 9, 5))
    line = traffic.traffic_counter_lines(df).first().line
    assert line == "2016/03/04 9:5,10,2000,10.0.0.1,10.0.0.2,5,300"


def test_landed_page_stream_matches_batch(spark, scratch):
    """Page files of the smallest tables landed as text and streamed in two
    runs load what one batch load of the same files loads."""
    from pyspark.sql import functions as F

    from gridmart.sources.tables import read_table
    from gridmart.streaming import jobs as streams
    from gridmart.streaming.runner import read_sink
    from tests.conftest import data_root

    pages = read_table(spark, data_root("sf0.001"), "weather_pages").orderBy("fetched_at").collect()
    landing = os.path.join(scratch, "landing")

    def land(batch):
        for i, p in batch:
            folder = os.path.join(landing, f"station={p.station}", f"page_date={p.page_date.isoformat()}")
            os.makedirs(folder, exist_ok=True)
            path = os.path.join(folder, f"fetch{i:05d}.html")
            with open(path, "w") as fh:
                fh.write(p.body)
            stamp = p.fetched_at.timestamp()
            os.utime(path, (stamp, stamp))

    numbered = list(enumerate(pages))
    half = len(numbered) // 2
    tables, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")
    land(numbered[:half])
    streams.stream_weather_load(landed_page_stream(spark, landing, files_per_batch=50), tables, ckpt)
    land(numbered[half:])
    streams.stream_weather_load(landed_page_stream(spark, landing, files_per_batch=50), tables, ckpt)
    got = read_sink(spark, os.path.join(tables, "observations"), weather.OBSERVATION_SCHEMA)
    batch = landed_pages(spark, landing)
    want = weather.weather_load(weather.empty_observations(spark), weather.empty_dictionaries(spark), batch)
    assert got.count() == want.observations.count() > 0
    assert got.exceptAll(want.observations).isEmpty()
    assert got.where(F.col("station").isNull()).isEmpty()


def test_unsafe_document_names_are_refused(spark, scratch):
    import pytest

    from gridmart.sources.document_files import write_documents

    for name in ("../up.txt", "_SUCCESS", ""):
        with pytest.raises(Exception, match="not a file name"):
            write_documents(spark.createDataFrame([(name, "made-up text")], "name string, document string"), scratch)
