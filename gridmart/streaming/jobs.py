"""Streaming forms of the incremental loads.

The outage summary and the counter lines work on each landed row on its own
(a poll, a capture), so a micro-batch needs no state from earlier batches:
the output over all batches equals the batch job over everything received,
whatever the boundaries, and late rows are processed like any other.

The weather load and the temperature copy keep their state in the tables
they grow.  Each batch appends its rows to its own ``batch_id=N`` folder and
reads the folders before it as the prior state, so a replayed batch rebuilds
the same folder, and no batch ever rewrites the whole table.  Dictionaries
are written before the facts that point at them.  There is no watermark: a
late or backfilled page loads its new times like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from gridmart.plans import outages, services, traffic, weather
from gridmart.operators.dictionary import DICTIONARY_SCHEMA
from gridmart.session import scratch_path
from gridmart.sources.tables import SCHEMAS, read_table
from gridmart.streaming.runner import (
    batch_folder, file_stream, read_batches_before, read_sink, run_available, run_batches,
    table_stream)

OUTAGE_SUMMARY_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()), T.StructField("polled_at", T.TimestampType()),
    T.StructField("position", T.IntegerType()), T.StructField("region_id", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("nbr_out", T.LongType()),
    T.StructField("nbr_served", T.LongType()),
])
OUTAGE_REJECT_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()), T.StructField("polled_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])
COUNTER_LINE_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("captured_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def stream_outage_summary(source: DataFrame, sink: str, quarantine: str, checkpoint: str,
                          counties=outages.COUNTIES) -> None:
    """Summarise every poll of ``source`` as it arrives; rejected polls go to
    ``quarantine`` with their reason and never produce summary rows."""
    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = outages.parse_polls(df).persist()
        try:
            (parsed.where(F.col("reason").isNotNull()).select("poll_id", "polled_at", "reason")
             .write.mode("overwrite").parquet(batch_folder(quarantine, batch_id)))
            (parsed.where(F.col("reason").isNull())
             .select("poll_id", "polled_at", F.inline(outages.summary_rows(counties)))
             .select(*outages.SUMMARY_COLUMNS)
             .write.mode("overwrite").parquet(batch_folder(sink, batch_id)))
        finally:
            parsed.unpersist()

    run_batches(source, batch, checkpoint, "stream_outage_summary")


def stream_counter_lines(source: DataFrame, sink: str, checkpoint: str) -> None:
    """Write one counter line per capture of ``source`` as it arrives."""
    run_available(source, lambda df, _: traffic.traffic_counter_lines(df), sink, checkpoint,
                  "stream_counter_lines")


def stream_weather_load(source: DataFrame, tables: str, checkpoint: str) -> None:
    """Load each micro-batch of landed pages onto the observation table and
    dictionaries under ``tables`` (``observations/`` and ``dictionaries/``)."""
    obs_root, dims_root = f"{tables.rstrip('/')}/observations", f"{tables.rstrip('/')}/dictionaries"
    rejects_root = f"{tables.rstrip('/')}/rejects"

    def each(pages: DataFrame, batch_id: int) -> None:
        spark = pages.sparkSession
        pages = pages.persist()
        try:
            prior = read_batches_before(spark, obs_root, weather.OBSERVATION_SCHEMA, batch_id)
            bounds = weather.good_lines(pages).agg(F.min("measurement_time").alias("lo"),
                                                   F.max("measurement_time").alias("hi")).first()
            if bounds["lo"] is not None:
                # Only prior rows inside the batch's time range can collide;
                # the range filter reaches the Parquet scan.
                prior = prior.where(F.col("measurement_time").between(bounds["lo"], bounds["hi"]))
            dims = read_batches_before(spark, dims_root, DICTIONARY_SCHEMA, batch_id)
            load = weather.weather_load(prior, dims, pages)
            # New labels are numbered once (a reliable checkpoint), so the
            # ids written here are the ids the facts below point at.
            load.added_labels.write.mode("overwrite").parquet(batch_folder(dims_root, batch_id))
            load.added.write.mode("overwrite").parquet(batch_folder(obs_root, batch_id))
            load.rejects.write.mode("overwrite").parquet(batch_folder(rejects_root, batch_id))
        finally:
            pages.unpersist()

    run_batches(source, each, checkpoint, "stream_weather_load")


# --------------------------------------------------------------------------
# Jobs: stream the table under ``root`` into fresh folders and read them back
# --------------------------------------------------------------------------

def stream_temperature_copy(source: DataFrame, station: str, target: str, checkpoint: str) -> None:
    """Copy one station's temperatures from landed observation files into
    ``target`` as ``(time, temp_f)``, dropping rows at or below the newest
    time already copied (a strict high-water mark)."""
    schema = weather.TEMPERATURE_SCHEMA

    def each(obs: DataFrame, batch_id: int) -> None:
        spark = obs.sparkSession
        prior = read_batches_before(spark, target, schema, batch_id)
        mark = prior.agg(F.max("time").alias("m")).first()["m"]
        rows = weather.temperature_rows(obs, station)
        fresh = rows if mark is None else rows.where(F.col("time") > F.lit(mark))
        # Within one batch a time lands once; the mark keeps later batches
        # from copying it again.
        fresh.groupBy("time").agg(F.min("temp_f").alias("temp_f")).write.mode("overwrite").parquet(
            batch_folder(target, batch_id))

    run_batches(source, each, checkpoint, "stream_temperature_copy")


_APPLIED = T.StructType([T.StructField("run", T.LongType()), T.StructField("first_date", T.DateType()),
                         T.StructField("last_date", T.DateType()), T.StructField("last_batch", T.LongType())])


def _applied_runs(spark: SparkSession, tables: str) -> list:
    """One row per run that was completed, oldest first."""
    return sorted(read_sink(spark, f"{tables}/applied", _APPLIED).collect(), key=lambda r: r["run"])


def _state(spark: SparkSession, tables: str, run: int | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accounts, locations and dictionaries as ``run`` left them."""
    if run is None:
        return services.empty_state(spark)
    return tuple(spark.read.schema(schema).parquet(f"{tables}/{name}/run={run}") for name, schema in (
        ("accounts", services.ACCOUNT_SCHEMA), ("locations", services.LOCATION_SCHEMA),
        ("dictionaries", DICTIONARY_SCHEMA)))


def apply_staged_snapshots(spark: SparkSession, tables: str) -> list:
    """Apply the snapshot rows staged since the last run, so that the state is
    the one that applying all snapshots in date order leaves; returns the days
    applied.

    Rows may belong to a day that is already applied, if its files landed over
    several runs.  The run then starts from the newest state that holds neither
    that day nor a later one, and applies every day since again.

    A run writes its whole state to folders of its own and then its line in the
    ``applied`` log.  Only runs in the log are read, so one that stopped before
    leaves nothing behind that counts.
    """
    staged_schema = T.StructType(SCHEMAS["service_rows"].fields + [T.StructField("batch_id", T.LongType())])
    try:
        staged = spark.read.schema(staged_schema).parquet(f"{tables}/staging")
    except AnalysisException:
        return []
    runs = _applied_runs(spark, tables)
    seen = runs[-1]["last_batch"] if runs else -1
    new = staged.where(F.col("batch_id") > seen).agg(F.min("snapshot_date").alias("first"),
                                                    F.max("batch_id").alias("batch")).first()
    if new["first"] is None:
        return []
    # A state is outdated once a later run went back to one of its days.
    first, base = new["first"], None
    for r in reversed(runs):
        if r["last_date"] < first:
            base = r
            break
        first = min(first, r["first_date"])
    rows = staged.drop("batch_id")
    if base is not None:
        rows = rows.where(F.col("snapshot_date") > F.lit(base["last_date"]))
    # One value per snapshot day: bounded by the time span, not the rows.
    days = sorted(r["snapshot_date"] for r in rows.select("snapshot_date").distinct().collect())
    accounts, locations, dims = _state(spark, tables, base and base["run"])
    # Snapshots applied together in (snapshot_date, row_seq) order leave the
    # state that applying them one after another would leave: the last row
    # of each key wins and only the newest snapshot decides who is absent.
    sync = services.service_sync(accounts, locations, dims, rows, latest=days[-1])
    run = runs[-1]["run"] + 1 if runs else 0
    labels = dims.select("dictionary", "id", "label").unionByName(sync.added_labels.select("dictionary", "id", "label"))
    for name, table in (("dictionaries", labels), ("locations", sync.locations), ("accounts", sync.accounts)):
        table.write.mode("overwrite").parquet(f"{tables}/{name}/run={run}")
    spark.createDataFrame([(run, days[0], days[-1], new["batch"])], _APPLIED).coalesce(1).write.mode(
        "overwrite").parquet(f"{tables}/applied/batch_id={run}")
    return days


def stream_service_sync(source: DataFrame, tables: str, checkpoint: str) -> None:
    """Stage landed snapshot rows per micro-batch (a replayed batch rewrites
    its own staging folder), then, with the input drained, apply what is new."""
    def each(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(batch_folder(f"{tables}/staging", batch_id))

    run_batches(source, each, checkpoint, "stream_service_sync")
    apply_staged_snapshots(source.sparkSession, tables)


def service_tables(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The accounts, locations and dictionaries after the last applied snapshot."""
    runs = _applied_runs(spark, tables)
    return _state(spark, tables, runs[-1]["run"] if runs else None)


def stream_outage_summary_job(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-outage-summary")
    src = table_stream(spark, root, "outage_polls")
    stream_outage_summary(src, f"{base}/summary", f"{base}/quarantine", f"{base}/checkpoint")
    return read_sink(spark, f"{base}/summary", OUTAGE_SUMMARY_SCHEMA)


def stream_traffic_counters_job(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-traffic-counters")
    src = table_stream(spark, root, "counter_captures")
    stream_counter_lines(src, f"{base}/lines", f"{base}/checkpoint")
    return read_sink(spark, f"{base}/lines", COUNTER_LINE_SCHEMA)



def stream_weather_load_tables(spark: SparkSession, root: str, station: str | None = None) -> tuple[str, DataFrame, DataFrame]:
    """Stream the pages under ``root``, or those of one upper-cased ``station``,
    into fresh tables; returns the tables' folder, the observations and the
    dictionaries."""
    base = scratch_path(spark, "stream-weather-load")
    src = table_stream(spark, root, "weather_pages")
    if station is not None:
        src = src.where(F.upper("station") == station)
    stream_weather_load(src, f"{base}/tables", f"{base}/checkpoint")
    obs = read_sink(spark, f"{base}/tables/observations", weather.OBSERVATION_SCHEMA)
    dims = read_sink(spark, f"{base}/tables/dictionaries", DICTIONARY_SCHEMA)
    return base, obs, dims


def stream_weather_load_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_weather_load_tables(spark, root)[1]


def stream_temperature_copy_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream-load the weather pages, then copy the first station's
    temperatures continuously from the observation files the load wrote."""
    station = weather.replication_station(read_table(spark, root, "weather_pages"))
    base, _, _ = stream_weather_load_tables(spark, root, station)
    src = file_stream(spark, f"{base}/tables/observations", weather.OBSERVATION_SCHEMA, "*.parquet")
    stream_temperature_copy(src, station, f"{base}/temperatures", f"{base}/temperature-checkpoint")
    return read_sink(spark, f"{base}/temperatures", weather.TEMPERATURE_SCHEMA)


def stream_service_sync_job(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-service-sync")
    src = table_stream(spark, root, "service_rows")
    stream_service_sync(src, f"{base}/tables", f"{base}/checkpoint")
    return service_tables(spark, f"{base}/tables")[0]
