"""The nightly run: weather pages, service snapshots and one station's
temperatures into the stored tables, committed together.

Observations, dictionaries, temperatures and rejected lines only grow, so a run
writes what it adds.  Accounts and locations are lists of the current state and
are written anew.  Input that was loaded before changes nothing, so a run can be
repeated after any failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.operators.dictionary import DICTIONARY_SCHEMA
from gridmart.plans.services import ACCOUNT_SCHEMA, LOCATION_SCHEMA, service_sync
from gridmart.plans.weather import (
    OBSERVATION_KEY, OBSERVATION_SCHEMA, PAGE_KEY, TEMPERATURE_SCHEMA, temperature_replicate, weather_load)
from gridmart.sources.warehouse import Warehouse

REJECT_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()), T.StructField("page_date", T.DateType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("reason", T.StringType()), T.StructField("line", T.StringType())])
# The reported tables with their keys.
TABLE_KEYS = {
    "observations": OBSERVATION_KEY,
    "weather_dimensions": ["dictionary", "id"],
    "accounts": ["accountno"],
    "locations": ["id"],
    "service_dimensions": ["dictionary", "id"],
    "temperatures": ["time"],
}
SCHEMAS = {
    "observations": OBSERVATION_SCHEMA, "weather_dimensions": DICTIONARY_SCHEMA, "accounts": ACCOUNT_SCHEMA,
    "locations": LOCATION_SCHEMA, "service_dimensions": DICTIONARY_SCHEMA, "temperatures": TEMPERATURE_SCHEMA,
    "weather_rejects": REJECT_SCHEMA, "newest_snapshot": T.StructType([T.StructField("snapshot_date", T.DateType())]),
}


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, SCHEMAS)


def _load_weather(store: Warehouse, pages: DataFrame, station: str) -> None:
    load = weather_load(store.read("observations"), store.read("weather_dimensions"), pages)
    store.append("observations", load.added)
    store.append("weather_dimensions", load.added_labels)
    line = [*PAGE_KEY, "line_no"]
    store.append("weather_rejects", load.rejects.dropDuplicates(line).join(store.read("weather_rejects").select(*line), line, "left_anti"))
    store.append("temperatures", temperature_replicate(store.read("temperatures"), store.pending("observations"), station)[1])


def _sync_services(store: Warehouse, rows: DataFrame) -> None:
    """Apply the snapshots from the newest stored one on; older ones were
    overwritten by it and must not come back."""
    known = store.read("newest_snapshot").first()
    newest = known and known["snapshot_date"]
    if newest is not None:
        rows = rows.where(F.col("snapshot_date") >= F.lit(newest))
    latest = rows.agg(F.max("snapshot_date")).first()[0]
    if latest is None:
        return
    sync = service_sync(store.read("accounts"), store.read("locations"), store.read("service_dimensions"), rows, latest)
    store.append("service_dimensions", sync.added_labels)
    store.replace("accounts", sync.accounts)
    store.replace("locations", sync.locations)
    if latest != newest:
        store.replace("newest_snapshot", store.spark.createDataFrame([(latest,)], SCHEMAS["newest_snapshot"]))


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows before and after, keys added, and old keys of which any other
    column changed."""
    rest = [c for c in after.columns if c not in keys]
    state = lambda df, name: df.select(*keys, F.struct(*rest, F.lit(1).alias("_")).alias(name))
    both = state(before, "_old").join(state(after, "_new"), list(keys), "full")
    old, new = F.col("_old"), F.col("_new")
    count = lambda condition: F.count(F.when(condition, 1))
    return both.agg(count(old.isNotNull()).alias("rows_before"), count(old.isNull()).alias("rows_added"),
                    count(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("rows_changed"),
                    count(new.isNotNull()).alias("rows_after"))


def nightly_run(store: Warehouse, pages: DataFrame, snapshots: DataFrame, station: str) -> DataFrame:
    """Load ``pages`` and ``snapshots``, copy the temperatures of ``station`` and
    commit all of it; returns the changes of each table.

    Rejected observation lines are kept with their reason in ``weather_rejects``.
    """
    before = {name: store.read(name) for name in TABLE_KEYS}
    _load_weather(store, pages, station)
    _sync_services(store, snapshots)
    store.commit()
    report = None
    for name, keys in TABLE_KEYS.items():
        row = table_changes(before[name], store.read(name), keys).select(F.lit(name).alias("table_name"), "*")
        report = row if report is None else report.unionByName(row)
    return report
