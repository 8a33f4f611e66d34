"""Weather: fetched history pages into the observation fact table.

A page holds one comma-separated observation per line, each ending in a
six-character ``<br />``.  Lines are cut and split as text, bad lines are
rejected with a reason (one bad line never stops a page), and each good
line's ``(station, measurement_time)`` loads once: the first line in
processing order (fetch time, upper-cased station, page day, line number)
wins and later ones are labelled ``Exists``.  Three text fields are encoded
through surrogate-key dictionaries whose ids never move.

Everything is a Spark plan over the pages: lines are exploded with their
numbers, first-wins is a keyed aggregate and dictionaries are numbered with a
distributed sequence.  A daily run loads one station-day onto the existing
tables; the streaming form loads each micro-batch of landed pages.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.functions.expressions import (
    DECIMAL_TEXT, feed_key, sentinel_to_double, strip_text)
from gridmart.operators.dictionary import (
    DICTIONARY_SCHEMA, encode, extend_dictionaries, labels_first_seen, sized_dictionaries)
from gridmart.operators.merge import high_water_append
from gridmart.operators.rows import keep_first
from gridmart.session import cut_lineage
from gridmart.sources.tables import read_table, spread

# The feed's fourteen fields in order, under our column names.
FEED_FIELDS = ["time_local", "temperature_f", "dew_point_f", "humidity", "sea_level_pressure_in",
               "visibility_mph", "wind_direction", "wind_speed_mph", "gust_speed_mph",
               "precipitation_in", "events", "conditions", "wind_dir_degrees", "date_utc"]
# Characters cut from the end of every observation line (the ``<br />``).
LINE_TAIL = 6
# Numeric fields as (feed field, fact column, sentinel text that means 0).
NUMERIC_FIELDS = [
    ("temperature_f", "temperature", None),
    ("dew_point_f", "dew_point", None),
    ("humidity", "humidity", "N/A"),
    ("sea_level_pressure_in", "sea_level_pressure", None),
    ("visibility_mph", "visibility", None),
    ("wind_speed_mph", "wind_speed", "Calm"),
    ("gust_speed_mph", "gust_speed", "-"),
    ("precipitation_in", "precipitation", "N/A"),
    ("wind_dir_degrees", "wind_direction", None),
]
# Dictionaries as (dictionary name, feed field, fact id column).
DICTIONARIES = [("wind_direction", "wind_direction", "id_wind_direction"),
                ("events", "events", "id_events"),
                ("conditions", "conditions", "id_conditions")]
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Temperature value meaning "no reading" in the feed.
MISSING_TEMPERATURE = -9999.0

OBSERVATION_SCHEMA = T.StructType(
    [T.StructField("station", T.StringType()), T.StructField("measurement_time", T.TimestampType())]
    + [T.StructField(col, T.DoubleType()) for _, col, _ in NUMERIC_FIELDS]
    + [T.StructField(idc, T.LongType()) for _, _, idc in DICTIONARIES])
OBSERVATION_COLUMNS = OBSERVATION_SCHEMA.fieldNames()
TEMPERATURE_SCHEMA = T.StructType([T.StructField("time", T.TimestampType()),
                                   T.StructField("temp_f", T.DoubleType())])
OBSERVATION_KEY = ["station", "measurement_time"]
PAGE_KEY = ["station", "page_date", "fetched_at"]
# Processing order of lines: fetch time, upper-cased station, page day, line
# number, then the station as given (stations differing in case only).
PROCESSING_ORDER = ["fetched_at", "_station", "page_date", "line_no", "page_station"]


# --------------------------------------------------------------------------
# Lines
# --------------------------------------------------------------------------

def page_lines(pages: DataFrame) -> DataFrame:
    """Every kept line of every page: stripped, holding both ':' and ','.

    Columns: the page key, ``line_no`` (from 0, blank lines counted) and
    ``line`` (the stripped text before the cut).
    """
    stripped = spread(pages).select(*PAGE_KEY, F.posexplode(F.transform(F.split("body", "\n"), strip_text)).alias("line_no", "line"))
    return stripped.where(F.col("line").contains(":") & F.col("line").contains(","))


def _split_fields(line: Column) -> Column:
    """The line without its last characters, split on every comma (empty
    fields kept, quotes not honoured)."""
    cut = F.substr(line, F.lit(1), F.length(line) - F.lit(LINE_TAIL))
    return F.split(cut, ",", -1)


def parsed_lines(pages: DataFrame) -> DataFrame:
    """Kept lines with their fields (``_f``, an array) and ``reason``: NULL
    for a good line, else ``field_count``, ``not_numeric`` or ``bad_time``."""
    # Exploding one array keeps the fields of a line, so that it isn't split
    # again for each field that is read.
    lines = page_lines(pages).select("*", F.explode(F.array(_split_fields(F.col("line")))).alias("_f"))
    n = F.size("_f")
    f = {name: F.get(F.col("_f"), i) for i, name in enumerate(FEED_FIELDS)}
    numeric_ok = None
    for field, _, sentinel in NUMERIC_FIELDS:
        text = f[field] if sentinel is None else F.when(f[field] == sentinel, F.lit("0")).otherwise(f[field])
        ok = F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
        numeric_ok = ok if numeric_ok is None else numeric_ok & ok
    time_ok = (F.coalesce(f["date_utc"].rlike(TIME_TEXT), F.lit(False))
               & F.try_to_timestamp(f["date_utc"], F.lit(TIME_FORMAT)).isNotNull())
    reason = (F.when(n != len(FEED_FIELDS), F.lit("field_count"))
              .when(~numeric_ok, F.lit("not_numeric"))
              .when(~time_ok, F.lit("bad_time")))
    return lines.withColumn("reason", reason)


def weather_line_parse(pages: DataFrame) -> DataFrame:
    """Kept lines that split into exactly fourteen fields, as text."""
    p = parsed_lines(pages).where(F.size("_f") == len(FEED_FIELDS))
    return p.select(*PAGE_KEY, "line_no",
                    *[F.get(F.col("_f"), i).alias(name) for i, name in enumerate(FEED_FIELDS)])


def weather_rejects(pages: DataFrame) -> DataFrame:
    """Kept lines that cannot load, with the reason and the stripped line."""
    return (parsed_lines(pages).where(F.col("reason").isNotNull())
            .select(*PAGE_KEY, "line_no", "reason", "line"))


def good_lines(pages: DataFrame) -> DataFrame:
    """Lines that load: fact columns, dictionary labels and processing order.

    ``station`` is the upper-cased page station; ``page_station`` keeps it
    as given for the page key.
    """
    p = parsed_lines(pages).where(F.col("reason").isNull())
    f = {name: F.get(F.col("_f"), i) for i, name in enumerate(FEED_FIELDS)}
    return p.select(
        F.col("station").alias("page_station"), "page_date", "fetched_at", "line_no",
        F.upper("station").alias("_station"),
        F.upper("station").alias("station"),
        F.try_to_timestamp(f["date_utc"], F.lit(TIME_FORMAT)).alias("measurement_time"),
        *[sentinel_to_double(f[field], sentinel).alias(col) for field, col, sentinel in NUMERIC_FIELDS],
        *[f[field].alias(f"_l_{name}") for name, field, _ in DICTIONARIES])


# --------------------------------------------------------------------------
# Load
# --------------------------------------------------------------------------

@dataclass
class WeatherLoad:
    """One load: next observations and dictionaries, the rows and labels it
    added, rejected lines and each good line's action (Adding or Exists)."""
    observations: DataFrame
    dictionaries: DataFrame
    added: DataFrame
    added_labels: DataFrame
    rejects: DataFrame
    line_actions: DataFrame
    loaded_lines: DataFrame


def loaded_temperatures(pages: DataFrame, station: str | None = None) -> DataFrame:
    """``station``, ``measurement_time`` and ``temperature`` as a load of ``pages``
    into empty tables leaves them, without its dictionaries; of one upper-cased
    ``station`` only, if given, whose pages alone are then parsed."""
    if station is not None:
        pages = pages.where(F.upper("station") == station)
    lines = good_lines(pages).select(*OBSERVATION_KEY, "temperature", *[c for c in PROCESSING_ORDER if c not in OBSERVATION_KEY])
    return keep_first(lines, OBSERVATION_KEY, PROCESSING_ORDER).select(*OBSERVATION_KEY, "temperature")


def empty_observations(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], OBSERVATION_SCHEMA)


def empty_dictionaries(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DICTIONARY_SCHEMA)


def weather_load(prior: DataFrame, dictionaries: DataFrame, pages: DataFrame) -> WeatherLoad:
    """Load ``pages`` onto ``prior`` observations and ``dictionaries``.

    The first good line of each new ``(station, measurement_time)`` in
    processing order is added; a time already in ``prior`` or loaded by an
    earlier line changes nothing.  Only added lines create labels, numbered
    after each dictionary's largest id in the order of their first line.
    """
    good = good_lines(pages)
    first = keep_first(good, OBSERVATION_KEY, PROCESSING_ORDER)
    # The lines that load are materialised once (a reliable checkpoint): the
    # dictionaries, the facts and the audit all read them, and the pages are
    # not parsed again for each.
    fresh = cut_lineage(first.join(prior.select(*OBSERVATION_KEY), OBSERVATION_KEY, "left_anti"))
    labels = labels_first_seen(fresh, {name: f"_l_{name}" for name, _, _ in DICTIONARIES},
                               PROCESSING_ORDER, skip_empty=False)
    new_dims, added_labels = extend_dictionaries(dictionaries, labels)
    new_dims = sized_dictionaries(new_dims)
    coded = fresh
    for name, _, idc in DICTIONARIES:
        coded = encode(coded, new_dims, name, f"_l_{name}", idc, empty_is_zero=False)
    added = coded.select(*OBSERVATION_COLUMNS)
    observations = prior.select(*OBSERVATION_COLUMNS).unionByName(added)
    loaded = fresh.select("page_station", "page_date", "fetched_at", "line_no", F.lit(True).alias("_add"))
    actions = (good.join(loaded, ["page_station", "page_date", "fetched_at", "line_no"], "left")
               .select(F.col("page_station").alias("station"), "page_date", "fetched_at", "line_no",
                       F.col("station").alias("obs_station"), "measurement_time",
                       F.when(F.col("_add"), F.lit("Adding")).otherwise(F.lit("Exists")).alias("action")))
    return WeatherLoad(observations=observations, dictionaries=new_dims, added=added,
                       added_labels=added_labels, rejects=weather_rejects(pages), line_actions=actions,
                       loaded_lines=loaded.drop("_add").withColumnRenamed("page_station", "station"))


def weather_load_audit(pages: DataFrame, load: WeatherLoad) -> DataFrame:
    """Per page row: lines added, lines whose time already existed, lines rejected.

    Good and rejected lines are counted per page in one pass over the parsed
    lines; added lines per page come from the load's materialised lines, so
    no line-level join is needed ("exists" is good minus added).
    """
    counts = (parsed_lines(pages).groupBy(*PAGE_KEY)
              .agg(F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).alias("_good"),
                   F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).alias("rejected")))
    adding = load.loaded_lines.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("adding"))
    zero = F.lit(0).cast("long")
    return (pages.select(*PAGE_KEY).join(counts, PAGE_KEY, "left").join(adding, PAGE_KEY, "left")
            .select(*PAGE_KEY, F.coalesce("adding", zero).cast("long").alias("adding"),
                    (F.coalesce("_good", zero) - F.coalesce("adding", zero)).cast("long").alias("exists"),
                    F.coalesce("rejected", zero).cast("long").alias("rejected")))


def station_day_pages(pages: DataFrame, station: str, day: dt.date | None = None) -> DataFrame:
    """The pages of one station (case-insensitive, not trimmed) and page day
    (default yesterday in the session zone)."""
    day_col = F.date_sub(F.current_date(), 1) if day is None else F.lit(day)
    return pages.where((F.upper("station") == F.upper(F.lit(station))) & (F.col("page_date") == day_col))


def weather_station_day(prior: DataFrame, dictionaries: DataFrame, pages: DataFrame, station: str,
                        day: dt.date | None = None, report=print) -> WeatherLoad:
    """The daily job: load one station's pages of one day (default
    yesterday) onto the existing observations and dictionaries, and report
    each good line as ``Adding`` or ``Exists`` through ``report``.

    A station day holds one or a few pages of hourly lines, so the report
    brings only those lines to the Spark driver.  ``report=None`` skips it.
    """
    load = weather_load(prior, dictionaries, station_day_pages(pages, station, day))
    if report is not None:
        for r in load.line_actions.orderBy("fetched_at", "line_no").collect():
            report(f"{r.action} {r.obs_station} {r.measurement_time.isoformat()}")
    return load


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------

def weather_page_keys(pages: DataFrame) -> DataFrame:
    """Per feed key: pages fetched and first and last fetch times."""
    return (pages.groupBy(feed_key(F.col("station"), F.col("page_date")).alias("feed_key"))
            .agg(F.count(F.lit(1)).alias("pages"), F.min("fetched_at").alias("first_fetched"),
                 F.max("fetched_at").alias("last_fetched")))


def weather_refetch_conflicts(pages: DataFrame) -> DataFrame:
    """Station days fetched twice or more: fetches, distinct bodies, and the
    observation times found only in later fetches.

    A station day holds a handful of fetches, so the window that finds the
    earliest fetch sorts only those few rows.
    """
    day = Window.partitionBy(F.upper("station"), "page_date")
    ranked = (pages.withColumn("fetches", F.count(F.lit(1)).over(day))
              .where(F.col("fetches") >= 2)
              .withColumn("_first", F.row_number().over(day.orderBy("fetched_at", "body")) == 1))
    groups = (ranked.groupBy(F.upper("station").alias("station"), "page_date")
              .agg(F.count(F.lit(1)).alias("fetches"), F.countDistinct("body").alias("bodies"),
                   F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched")))
    first_pages = ranked.select(*PAGE_KEY, "_first")
    times = (good_lines(ranked.drop("fetches", "_first"))
             .join(first_pages.withColumnRenamed("station", "page_station"),
                   ["page_station", "page_date", "fetched_at"])
             .groupBy("station", "page_date", F.date_format("measurement_time", TIME_FORMAT).alias("_t"))
             .agg(F.max(F.col("_first").cast("int")).alias("_in_first"),
                  F.max((~F.col("_first")).cast("int")).alias("_in_later")))
    later = (times.where((F.col("_in_later") == 1) & (F.col("_in_first") == 0))
             .groupBy("station", "page_date").agg(F.count(F.lit(1)).alias("later_only")))
    return (groups.join(later, ["station", "page_date"], "left")
            .select("station", "page_date", "fetches", "bodies",
                    F.coalesce("later_only", F.lit(0)).cast("long").alias("later_only"),
                    "first_fetched", "last_fetched"))


def weather_station_coverage(pages: DataFrame) -> DataFrame:
    """Per upper-cased station and month: days with a page, days fetched more than
    once, and lines rejected over all fetches."""
    key = [F.upper("station").alias("station"), F.trunc("page_date", "month").alias("month")]
    days = pages.groupBy(*key, "page_date").agg(F.count("*").alias("_n"))
    covered = days.groupBy("station", "month").agg(F.count("*").alias("days_with_page"), F.count(F.when(F.col("_n") > 1, 1)).alias("days_refetched"))
    rejected = weather_rejects(pages).groupBy(*key).agg(F.count("*").alias("lines_rejected"))
    return (covered.join(rejected, ["station", "month"], "left")
            .select("station", "month", "days_with_page", "days_refetched", F.coalesce("lines_rejected", F.lit(0)).alias("lines_rejected")))


def weather_daily_temperature(observations: DataFrame) -> DataFrame:
    """Per station and UTC day: readings, missing readings (-9999) and the
    minimum, maximum and mean of the others."""
    valid = F.col("temperature") != F.lit(MISSING_TEMPERATURE)
    t = F.when(valid, F.col("temperature"))
    return (observations.groupBy("station", F.to_date("measurement_time").alias("obs_date"))
            .agg(F.count(t).alias("readings"),
                 F.sum(F.when(~valid, 1).otherwise(0)).cast("long").alias("missing"),
                 F.min(t).alias("t_min"), F.max(t).alias("t_max"), F.avg(t).alias("t_mean")))


def temperature_rows(observations: DataFrame, station: str) -> DataFrame:
    """One station's observations as ``(time, temp_f)``."""
    return observations.where(F.col("station") == station).select(
        F.col("measurement_time").alias("time"), F.col("temperature").alias("temp_f"))


def temperature_replicate(target: DataFrame, observations: DataFrame, station: str) -> tuple[DataFrame, DataFrame]:
    """Append the station's temperatures strictly newer than the target's
    newest time; returns ``(new_target, added)``."""
    return high_water_append(target.select("time", "temp_f"), temperature_rows(observations, station), "time")


# --------------------------------------------------------------------------
# Jobs over the pages under ``root``
# --------------------------------------------------------------------------

# Observations before this instant seed the replication target in the
# replication job; the rest is what a run copies.
REPLICATION_SEED_BEFORE = dt.datetime(2016, 1, 1)


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_pages")


def full_load(spark: SparkSession, root: str) -> tuple[DataFrame, WeatherLoad]:
    pages = _pages(spark, root)
    return pages, weather_load(empty_observations(spark), empty_dictionaries(spark), pages)


def weather_line_parse_job(spark: SparkSession, root: str) -> DataFrame:
    return weather_line_parse(_pages(spark, root))


def weather_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return weather_rejects(_pages(spark, root))


def weather_load_job(spark: SparkSession, root: str) -> DataFrame:
    return full_load(spark, root)[1].observations


def weather_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    return full_load(spark, root)[1].dictionaries


def weather_load_audit_job(spark: SparkSession, root: str) -> DataFrame:
    pages, load = full_load(spark, root)
    return weather_load_audit(pages, load)


def weather_page_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return weather_page_keys(_pages(spark, root))


def weather_refetch_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return weather_refetch_conflicts(_pages(spark, root))


def weather_station_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return weather_station_coverage(_pages(spark, root))


def weather_daily_temperature_job(spark: SparkSession, root: str) -> DataFrame:
    return weather_daily_temperature(loaded_temperatures(_pages(spark, root)))


def replication_station(pages: DataFrame) -> str:
    """The station a replication job copies: the first upper-cased station."""
    return pages.agg(F.min(F.upper("station")).alias("s")).first()["s"]


def temperature_replicate_job(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    station = replication_station(pages)
    observations = cut_lineage(loaded_temperatures(pages, station))
    seed = temperature_rows(observations, station).where(
        F.col("time") < F.lit(REPLICATION_SEED_BEFORE).cast("timestamp"))
    return temperature_replicate(seed, observations, station)[0]


def latest_station_day(pages: DataFrame) -> tuple[str, dt.date]:
    """Upper-cased station and page day of the most recently fetched page."""
    row = pages.agg(F.max_by(F.struct(F.upper("station").alias("s"), F.col("page_date").alias("d")),
                             F.struct("fetched_at", F.upper("station"), "page_date")).alias("p")).first()["p"]
    return row["s"], row["d"]


def weather_load_station_day_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily run for the most recently fetched station day, onto the
    observations before that day and the dictionaries of a full load."""
    pages, load = full_load(spark, root)
    station, day = latest_station_day(pages)
    prior = load.observations.where(F.col("measurement_time") < F.lit(day).cast("timestamp"))
    return weather_station_day(prior, load.dictionaries, pages, station, day, report=None).observations
