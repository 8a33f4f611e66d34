"""Weather jobs against their reference SQL, line rules on made-up lines, the
daily station run, and the streaming load against the batch load."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridmart.plans import weather, weather_sql
from gridmart.operators.dictionary import DICTIONARY_SCHEMA
from gridmart.sources.tables import SCHEMAS, read_table
from gridmart.streaming import jobs as streams
from gridmart.streaming.runner import file_stream, read_sink
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (weather.weather_line_parse_job, weather_sql.WEATHER_LINE_PARSE_SQL),
    (weather.weather_rejects_job, weather_sql.WEATHER_REJECTS_SQL),
    (weather.weather_load_job, weather_sql.WEATHER_LOAD_SQL),
    (weather.weather_dimensions_job, weather_sql.WEATHER_DIMENSIONS_SQL),
    (weather.weather_load_audit_job, weather_sql.WEATHER_LOAD_AUDIT_SQL),
    (weather.weather_page_keys_job, weather_sql.WEATHER_PAGE_KEYS_SQL),
    (weather.weather_refetch_conflicts_job, weather_sql.WEATHER_REFETCH_CONFLICTS_SQL),
    (weather.weather_daily_temperature_job, weather_sql.WEATHER_DAILY_TEMPERATURE_SQL),
    (weather.temperature_replicate_job, weather_sql.TEMPERATURE_REPLICATE_SQL),
]

HEADER = ("TimeEDT,TemperatureF,DewPointF,Humidity,SeaLevelPressureIn,VisibilityMPH,WindDirection,"
          "WindSpeedMPH,GustSpeedMPH,PrecipitationIn,Events,Conditions,WindDirDegrees,DateUTC<br />")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), sql, root)


def _pages(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["weather_pages"])


def test_line_rules(spark):
    # A made-up page: a good line, sentinels, a repeated time, a short line,
    # a non-number and a bad time.
    body = "\n".join([
        "", HEADER,
        "1:55 AM,36.1,26.2,74,29.86,10.0,Calm,Calm,-,N/A,,Fog,0,2015-01-01 05:55:00<br />",
        "2:55 AM,37.5,26.6,N/A,29.80,10.0,SE,4.0,12.5,0.02,Rain,Mist,140,2015-01-01 06:55:00<br />",
        "2:55 AM,99.0,26.6,70,29.80,10.0,SE,4.0,12.5,0.02,Rain,Mist,140,2015-01-01 06:55:00<br />",
        "3:55 AM,37.3,25.6,69,30.12,10.0,South,5.4,-,N/A,Fog,2015-01-01 07:55:00<br />",
        "4:55 AM,N/A,33.0,73,30.07,9.3,Calm,Calm,-,0.07,Rain,Clear,0,2015-01-01 08:55:00<br />",
        "5:55 AM,-9999,25.0,51,29.85,8.3,SW,7.2,-,N/A,Fog,Clear,229,2015-01-01 25:55:00<br />",
        "   ",
    ])
    t = dt.datetime(2015, 1, 2, 6, 0, tzinfo=dt.timezone.utc)
    pages = _pages(spark, [("qaaa", dt.date(2015, 1, 1), t, body)])
    reasons = {r.line_no: r.reason for r in weather.weather_rejects(pages).collect()}
    assert reasons == {5: "field_count", 6: "not_numeric", 7: "bad_time"}
    load = weather.weather_load(weather.empty_observations(spark), weather.empty_dictionaries(spark), pages)
    obs = {r.measurement_time.hour: r for r in load.observations.collect()}
    assert set(obs) == {5, 6} and obs[5].station == "QAAA"
    assert (obs[5].wind_speed, obs[5].gust_speed, obs[5].precipitation) == (0.0, 0.0, 0.0)
    assert obs[6].humidity == 0.0 and obs[6].temperature == 37.5  # the first line of a time wins
    events = {r.label: r.id for r in load.dictionaries.where("dictionary = 'events'").collect()}
    assert events == {"": 1, "Rain": 2}  # '' is a label, numbered in line order
    audit = weather.weather_load_audit(pages, load).first()
    assert (audit.adding, audit.exists, audit.rejected) == (2, 1, 3)


def test_rerun_changes_nothing(spark):
    pages = read_table(spark, data_root("sf0.001"), "weather_pages")
    first = weather.weather_load(weather.empty_observations(spark), weather.empty_dictionaries(spark), pages)
    obs, dims = first.observations.cache(), first.dictionaries.cache()
    again = weather.weather_load(obs, dims, pages)
    assert again.added.isEmpty() and again.added_labels.isEmpty()
    assert again.observations.exceptAll(obs).isEmpty() and obs.exceptAll(again.observations).isEmpty()


def test_station_day_run(spark):
    root = data_root("sf0.001")
    full = weather.weather_load_job(spark, root)
    got = weather.weather_load_station_day_job(spark, root)
    pages = read_table(spark, root, "weather_pages")
    station, day = weather.latest_station_day(pages)
    before = full.where(F.col("measurement_time") < F.lit(day).cast("timestamp"))
    # Prior rows stay; the run adds only rows of the chosen station.
    assert before.exceptAll(got).isEmpty()
    added = got.exceptAll(before)
    assert added.where(F.col("station") != station).isEmpty()
    assert added.count() > 0


def test_stream_restart_matches_batch(spark, scratch):
    """Pages landing in three files across two runs load exactly what one
    batch load of all pages loads, dictionaries included."""
    pages = read_table(spark, data_root("sf0.001"), "weather_pages")
    landing = os.path.join(scratch, "landing")
    q = pages.select(F.percentile_approx(F.unix_micros("fetched_at"), [0.3, 0.6]).alias("q")).first()["q"]
    parts = [pages.where(F.unix_micros("fetched_at") <= q[0]),
             pages.where((F.unix_micros("fetched_at") > q[0]) & (F.unix_micros("fetched_at") <= q[1])),
             pages.where(F.unix_micros("fetched_at") > q[1])]
    tables, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")

    def land(i):
        parts[i].coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))

    def run():
        src = file_stream(spark, landing + "/*", SCHEMAS["weather_pages"], "*.parquet", files_per_batch=1)
        streams.stream_weather_load(src, tables, ckpt)

    land(0)
    land(1)
    run()
    land(2)
    run()
    got = read_sink(spark, os.path.join(tables, "observations"), weather.OBSERVATION_SCHEMA)
    want = weather.full_load(spark, data_root("sf0.001"))[1]
    assert got.count() == want.observations.count()
    assert got.exceptAll(want.observations).isEmpty()
    dims = read_sink(spark, os.path.join(tables, "dictionaries"), DICTIONARY_SCHEMA)
    assert dims.exceptAll(want.dictionaries).isEmpty() and want.dictionaries.exceptAll(dims).isEmpty()


def test_station_day_reports_each_line(spark):
    root = data_root("sf0.001")
    pages = read_table(spark, root, "weather_pages")
    station, day = weather.latest_station_day(pages)
    full = weather.full_load(spark, root)[1]
    lines = []
    # Loading the day onto the full table: every line of it already exists.
    weather.weather_station_day(full.observations, full.dictionaries, pages, station.lower(), day, lines.append)
    assert lines and all(line.startswith("Exists ") for line in lines)
    prior = full.observations.where(F.col("measurement_time") < F.lit(day).cast("timestamp"))
    lines.clear()
    weather.weather_station_day(prior, full.dictionaries, pages, station, day, lines.append)
    assert any(line.startswith("Adding ") for line in lines)


def test_stream_temperature_copy_restart(spark, scratch):
    """Observation files landing over two runs: rows at or below the newest time
    copied before are dropped, others appear once."""
    def land(name, hours):
        rows = [("QAAA", dt.datetime(2016, 1, 1, h, tzinfo=dt.timezone.utc), float(h)) for h in hours]
        table = spark.createDataFrame(rows, "station string, measurement_time timestamp, temperature double")
        missing = [c for c in weather.OBSERVATION_SCHEMA if c.name not in table.columns]
        (table.withColumns({c.name: F.lit(None).cast(c.dataType) for c in missing}).select(*weather.OBSERVATION_COLUMNS)
         .coalesce(1).write.parquet(os.path.join(scratch, "landing", name)))

    def run():
        src = file_stream(spark, os.path.join(scratch, "landing", "*"), weather.OBSERVATION_SCHEMA, "*.parquet", files_per_batch=1)
        streams.stream_temperature_copy(src, "QAAA", os.path.join(scratch, "target"), os.path.join(scratch, "ckpt"))
        return sorted(r.temp_f for r in read_sink(spark, os.path.join(scratch, "target"), weather.TEMPERATURE_SCHEMA).collect())

    land("a", [3, 5, 5])
    assert run() == [3, 5]
    land("b", [4, 5, 7])
    assert run() == [3, 5, 7]
    assert run() == [3, 5, 7]


def test_each_line_is_split_once(spark):
    """Splitting again for every field read costs most of a load's time."""
    pages = read_table(spark, data_root("odd"), "weather_pages")
    for lines in (weather.good_lines(pages), weather.weather_rejects(pages)):
        plan = lines._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(") == 2  # a page into lines and a line into fields


def test_streams_read_a_table_stored_as_a_folder(spark, scratch):
    """Made-up pages in one file and in a folder of two files: the streamed load
    and copy see all of them."""
    line = "1:00 AM,{},50,80,30,10,North,5,-,N/A,,Clear,10,2015-01-0{} 06:00:00<br />"
    pages = _pages(spark, [("KAAA", dt.date(2015, 1, d), dt.datetime(2015, 1, d, 12), line.format(60 + d, d)) for d in (1, 2)])
    pages.repartitionByRange(2, "page_date").write.parquet(f"{scratch}/folder/weather_pages.parquet")
    os.makedirs(f"{scratch}/file")
    pages.toPandas().to_parquet(f"{scratch}/file/weather_pages.parquet", coerce_timestamps="us")
    for root in (f"{scratch}/file", f"{scratch}/folder"):
        assert streams.stream_weather_load_job(spark, root).count() == 2
        assert sorted(r.temp_f for r in streams.stream_temperature_copy_job(spark, root).collect()) == [61, 62]
