"""Services: nightly service snapshots into the account and location lists.

A snapshot is the service view exported as text, one row per service
location.  A sync grows eight code dictionaries, upserts one row per account
and per location (the last row wins), and flags accounts the snapshot no
longer contains with status 2.  Dictionary ids follow the order in which
labels first appear and never move; '' and NULL encode as 0.

Applying several snapshots at once, in ``(snapshot_date, row_seq)`` order, is
one keyed pass: the last row of each key over all of them is the row the
sequential syncs would have left.  The per-snapshot reports (absences, change
log, rate history) work on one row per account and snapshot, so even an
account with thousands of locations is reduced before any window runs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.functions.expressions import csv_quote, zip_split
from gridmart.operators.dictionary import (
    DICTIONARY_SCHEMA, encode, extend_dictionaries, labels_first_seen, sized_dictionaries)
from gridmart.operators.graph import connected_groups
from gridmart.operators.merge import upsert, update_matched
from gridmart.operators.rows import bounded_broadcast, keep_last
from gridmart.plans.routes import current_routes
from gridmart.sources.tables import SERVICE_FIELDS, read_table

# Dictionaries and the snapshot field each grows from.
DICTIONARY_FIELDS = {"city": "city", "state": "state", "status": "acct_status", "rate_code": "rate_code",
                     "street_name": "street_name", "street_type": "street_type",
                     "carrier_code": "carrier_code", "service_type": "service_type"}
# Status of an account that the latest snapshot no longer contains.  The id
# is never given to a real status label.
ABSENT_STATUS = 2
RESERVED_IDS = {"status": [ABSENT_STATUS]}
# Account columns copied as text, as (account column, snapshot field).
ACCOUNT_TEXT = [("mapno", "mapno"), ("loctype_id", "loctype_id"), ("ats_id", "location_id"),
                ("line_and_pole", "line_and_pole"), ("meterno", "meterno"), ("phase", "phase"),
                ("disconnect_date", "disconnect_date"), ("reading_date", "reading_date"),
                ("customer_name", "customer_name"), ("phone", "phone"), ("phone_ext", "phone_ext")]
# Account columns holding dictionary ids, as (account column, dictionary).
ACCOUNT_CODES = [("status", "status"), ("carrier_code", "carrier_code"),
                 ("service_type", "service_type"), ("rate_code", "rate_code")]
# Location columns holding dictionary ids, as (location column, dictionary).
LOCATION_CODES = [("name", "street_name"), ("type", "street_type"), ("city", "city"), ("state", "state")]

ACCOUNT_SCHEMA = T.StructType(
    [T.StructField("accountno", T.StringType())]
    + [T.StructField(c, T.StringType()) for c, _ in ACCOUNT_TEXT]
    + [T.StructField(c, T.LongType()) for c, _ in ACCOUNT_CODES])
LOCATION_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("id", "number", "unit", "zip", "zip_4")]
    + [T.StructField(c, T.LongType()) for c, _ in LOCATION_CODES])
ACCOUNT_COLUMNS = ACCOUNT_SCHEMA.fieldNames()
ACCOUNT_VALUE_COLUMNS = ACCOUNT_COLUMNS[1:]
LOCATION_COLUMNS = LOCATION_SCHEMA.fieldNames()
ROW_ORDER = ["snapshot_date", "row_seq"]


@dataclass
class ServiceSync:
    """Next state of the three tables, and the labels this sync added."""
    accounts: DataFrame
    locations: DataFrame
    dictionaries: DataFrame
    added_labels: DataFrame


def empty_state(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (spark.createDataFrame([], ACCOUNT_SCHEMA), spark.createDataFrame([], LOCATION_SCHEMA),
            spark.createDataFrame([], DICTIONARY_SCHEMA))


def _blank(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def grow_dictionaries(dictionaries: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give every new non-empty label of the eight fields an id, in order of
    its first row; labels come from every row, even rows later overwritten."""
    labels = labels_first_seen(rows, DICTIONARY_FIELDS, ROW_ORDER, skip_empty=True)
    return extend_dictionaries(dictionaries, labels, RESERVED_IDS)


def _encode_all(df: DataFrame, dims: DataFrame, codes: list[tuple[str, str]], fields: dict[str, str]) -> DataFrame:
    for column, dictionary in codes:
        df = encode(df, dims, dictionary, fields[dictionary], column, empty_is_zero=True)
    return df


def account_rows(rows: DataFrame, dims: DataFrame) -> DataFrame:
    """Each account's last row over ``rows``, encoded, with ``_snap`` (its
    snapshot day)."""
    last = keep_last(rows, ["accountno"], ROW_ORDER)
    coded = _encode_all(last, dims, ACCOUNT_CODES, DICTIONARY_FIELDS)
    return coded.select("accountno", *[_blank(f).alias(c) for c, f in ACCOUNT_TEXT],
                        *[F.col(c) for c, _ in ACCOUNT_CODES], F.col("snapshot_date").alias("_snap"))


def location_rows(rows: DataFrame, dims: DataFrame) -> DataFrame:
    """Each location's last row over ``rows``: address parts, split ZIP, ids."""
    last = keep_last(rows, ["location_id"], ROW_ORDER)
    coded = _encode_all(last, dims, LOCATION_CODES, DICTIONARY_FIELDS)
    zip5, zip4 = zip_split(_blank("zip"), _blank("zip_4"))
    return coded.select(F.col("location_id").alias("id"), _blank("street_no").alias("number"),
                        _blank("unit").alias("unit"), zip5.alias("zip"), zip4.alias("zip_4"),
                        *[F.col(c) for c, _ in LOCATION_CODES])


def service_sync(accounts: DataFrame, locations: DataFrame, dictionaries: DataFrame, rows: DataFrame,
                 latest: dt.date | None = None) -> ServiceSync:
    """Apply the snapshot rows ``rows`` (one snapshot or several, in order).

    Dictionaries grow first; accounts and locations are upserted by key from
    their last row.  Accounts missing from the latest snapshot of ``rows``
    (``latest``, computed when not given) get status 2 and keep their other
    values; locations are never flagged.
    """
    if latest is None:
        latest = rows.agg(F.max("snapshot_date").alias("d")).first()["d"]
    dims, added = grow_dictionaries(dictionaries, rows)
    dims = sized_dictionaries(dims)
    acc = account_rows(rows, dims)
    acc = acc.withColumn("status", F.when(F.col("_snap") == F.lit(latest), F.col("status"))
                         .otherwise(F.lit(ABSENT_STATUS).cast("long"))).drop("_snap")
    new_accounts = upsert(accounts.select(*ACCOUNT_COLUMNS), acc, ["accountno"],
                          unmatched={"status": ABSENT_STATUS})
    new_locations = upsert(locations.select(*LOCATION_COLUMNS), location_rows(rows, dims), ["id"])
    return ServiceSync(accounts=new_accounts.select(*ACCOUNT_COLUMNS),
                       locations=new_locations.select(*LOCATION_COLUMNS),
                       dictionaries=dims, added_labels=added)


def sync_all(spark: SparkSession, rows: DataFrame) -> ServiceSync:
    """Every snapshot of ``rows`` synced in order into empty tables."""
    accounts, locations, dims = empty_state(spark)
    return service_sync(accounts, locations, dims, rows)


# --------------------------------------------------------------------------
# Per-snapshot reports
# --------------------------------------------------------------------------

def snapshot_calendar(rows: DataFrame) -> DataFrame:
    """``(snapshot_date, snap_no)``: the distinct snapshot days numbered from 1.

    One row per snapshot day, so the table is bounded by the time span (a
    nightly snapshot gives 365 rows a year) and is broadcast after a size
    check.
    """
    days = rows.select("snapshot_date").distinct()
    return days.withColumn("snap_no", F.row_number().over(Window.orderBy("snapshot_date")))


def _snapshot_count(rows: DataFrame) -> int:
    """Number of distinct snapshot days (one scalar)."""
    return rows.agg(F.countDistinct("snapshot_date").alias("n")).first()["n"]


# Largest snapshot calendar broadcast to the executors: a century of nightly
# snapshots.
CALENDAR_MAX_ROWS = 40_000


def account_presence(rows: DataFrame) -> DataFrame:
    """One row per account and snapshot containing it: the account's last
    row of that snapshot, with the snapshot's number and the numbers of the
    account's previous and next snapshots (NULL at either end)."""
    cal = bounded_broadcast(snapshot_calendar(rows), CALENDAR_MAX_ROWS)
    per = keep_last(rows, ["accountno", "snapshot_date"], ["row_seq"]).join(cal, "snapshot_date")
    # An account has at most one row per snapshot here, so this window holds
    # no more rows than there are snapshots.
    w = Window.partitionBy("accountno").orderBy("snap_no")
    return (per.withColumn("prev_no", F.lag("snap_no").over(w))
            .withColumn("prev_date", F.lag("snapshot_date").over(w))
            .withColumn("next_no", F.lead("snap_no").over(w)))


def service_absent_accounts(rows: DataFrame) -> DataFrame:
    """Per snapshot, accounts seen earlier but missing now, with their last
    snapshot.  Each gap between two appearances of an account expands to
    exactly the snapshots it misses, so no account-by-snapshot grid is built."""
    cal = bounded_broadcast(snapshot_calendar(rows), CALENDAR_MAX_ROWS)
    p = account_presence(rows)
    gap_end = F.coalesce(F.col("next_no") - 1, F.lit(_snapshot_count(rows)))
    missing = (p.where(gap_end > F.col("snap_no"))
               .select("accountno", F.col("snapshot_date").alias("last_seen"),
                       F.explode(F.sequence(F.col("snap_no") + 1, gap_end)).alias("snap_no")))
    return missing.join(cal, "snap_no").select("snapshot_date", "accountno", "last_seen")


def service_rate_history(rows: DataFrame) -> DataFrame:
    """Runs of consecutive snapshots in which an account held one rate label."""
    p = account_presence(rows).withColumn("rate", _blank("rate_code"))
    w = Window.partitionBy("accountno").orderBy("snap_no")
    prev_rate = F.lag("rate").over(w)
    start = (F.col("prev_no").isNull() | (F.col("prev_no") != F.col("snap_no") - 1)
             | (prev_rate != F.col("rate")))
    runs = (p.withColumn("_start", start.cast("int"))
            .withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy("accountno", "_run")
            .agg(F.min("snapshot_date").alias("first_snapshot"), F.first("rate").alias("rate_code"),
                 F.max("snapshot_date").alias("last_snapshot"), F.count(F.lit(1)).alias("snapshots"))
            .select("accountno", "first_snapshot", "rate_code", "last_snapshot", "snapshots"))


def service_account_changes(rows: DataFrame, dims: DataFrame) -> DataFrame:
    """Change log of the account list after each snapshot.

    An account present in a snapshot is compared with the state the previous
    snapshot left (its previous appearance, with status 2 if it was missing
    from that snapshot); an account missing from a snapshot right after an
    appearance changes its status to 2.  Dictionary ids are those of the
    final dictionaries, which equal the ids at every earlier state because
    ids never move.
    """
    cal = bounded_broadcast(snapshot_calendar(rows), CALENDAR_MAX_ROWS)
    p = account_presence(rows)
    coded = _encode_all(p, dims, ACCOUNT_CODES, DICTIONARY_FIELDS)
    values = [_blank(f).alias(c) for c, f in ACCOUNT_TEXT] + [F.col(c) for c, _ in ACCOUNT_CODES]
    state = coded.select("accountno", "snapshot_date", "snap_no", "prev_no", "next_no", *values)
    w = Window.partitionBy("accountno").orderBy("snap_no")
    prev = state
    for c in ACCOUNT_VALUE_COLUMNS:
        prev = prev.withColumn(f"_p_{c}", F.lag(c).over(w))
    was_absent = F.col("prev_no") < F.col("snap_no") - 1
    prev = prev.withColumn("_p_status", F.when(was_absent, F.lit(ABSENT_STATUS).cast("long"))
                           .otherwise(F.col("_p_status")))
    diff = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c))
                                     for c in sorted(ACCOUNT_VALUE_COLUMNS)]))
    present = (prev.select("snapshot_date", "accountno",
                           F.when(F.col("prev_no").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change"),
                           F.when(F.col("prev_no").isNull(), F.array(*[F.lit(c) for c in sorted(ACCOUNT_VALUE_COLUMNS)]))
                           .otherwise(diff).alias("columns"))
               .where(F.size("columns") > 0))
    gone = (state
            .where((F.col("snap_no") < F.lit(_snapshot_count(rows)))
                   & (F.col("next_no").isNull() | (F.col("next_no") > F.col("snap_no") + 1)))
            .select("accountno", (F.col("snap_no") + 1).alias("snap_no"))
            .join(cal, "snap_no")
            .select("snapshot_date", "accountno", F.lit("absent").alias("change"),
                    F.array(F.lit("status")).alias("columns")))
    return present.unionByName(gone)


def shared_meter_groups(rows: DataFrame) -> DataFrame:
    """Accounts linked through shared meter numbers, in groups of two or more."""
    pairs = (rows.where(F.col("meterno").isNotNull() & (F.col("meterno") != ""))
             .select(F.col("accountno").alias("item"), F.col("meterno").alias("link")))
    return (connected_groups(pairs).where(F.col("size") >= 2)
            .select(F.col("item").alias("accountno"), "group_id", "size"))


# --------------------------------------------------------------------------
# Extracts and route assignment
# --------------------------------------------------------------------------

def snapshot_csv_lines(rows: DataFrame, snapshot: dt.date | None = None) -> DataFrame:
    """``(row_seq, line)``: the CSV record of every row of one snapshot
    (default the latest), NULL empty and unquoted, other values quoted."""
    day = (F.lit(snapshot) if snapshot is not None
           else F.lit(rows.agg(F.max("snapshot_date").alias("d")).first()["d"]))
    one = rows.where(F.col("snapshot_date") == day)
    return one.select("row_seq", F.concat_ws(",", *[csv_quote(F.col(f)) for f in SERVICE_FIELDS]).alias("line"))


CSV_HEADER = ",".join(f.upper() for f in SERVICE_FIELDS)


def write_snapshot_csv(lines: DataFrame, path: str) -> None:
    """Write the header and the lines, in ``row_seq`` order, as one CSV file
    with LF line ends under the folder ``path``."""
    spark = lines.sparkSession
    header = spark.createDataFrame([(-1, CSV_HEADER)], "row_seq long, line string")
    (header.unionByName(lines.select("row_seq", "line"))
     .repartitionByRange(1, "row_seq").sortWithinPartitions("row_seq")
     .select("line").write.mode("errorifexists").option("lineSep", "\n").text(path))


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported snapshot back by header name, every value as text
    (an unquoted empty field is NULL, a quoted one is '')."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("nullValue", None).option("emptyValue", "").option("inferSchema", False)
            .csv(path))


def route_assign(accounts: DataFrame, routes: DataFrame) -> DataFrame:
    """Set ``route_book`` and ``route_seq`` on every account whose meter is
    in the route extract; its last complete row per meter wins, other accounts
    keep their routes (NULL when they never had one)."""
    target = accounts
    for c in ("route_book", "route_seq"):
        if c not in target.columns:
            target = target.withColumn(c, F.lit(None).cast("string"))
    return update_matched(target, current_routes(routes), on={"meterno": "meterno"},
                          columns={"route_book": "meter_book", "route_seq": "book_sequence"})


# --------------------------------------------------------------------------
# Jobs over the snapshots under ``root``
# --------------------------------------------------------------------------

def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "service_rows")


def service_accounts_sync_job(spark: SparkSession, root: str) -> DataFrame:
    return sync_all(spark, _rows(spark, root)).accounts


def service_locations_sync_job(spark: SparkSession, root: str) -> DataFrame:
    return sync_all(spark, _rows(spark, root)).locations


def service_dimensions_sync_job(spark: SparkSession, root: str) -> DataFrame:
    return sync_all(spark, _rows(spark, root)).dictionaries


def service_absent_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return service_absent_accounts(_rows(spark, root))


def service_account_changes_job(spark: SparkSession, root: str) -> DataFrame:
    rows = _rows(spark, root)
    return service_account_changes(rows, sync_all(spark, rows).dictionaries)


def service_rate_history_job(spark: SparkSession, root: str) -> DataFrame:
    return service_rate_history(_rows(spark, root))


def shared_meter_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return shared_meter_groups(_rows(spark, root))


def service_snapshot_export_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_csv_lines(_rows(spark, root))


def route_assign_job(spark: SparkSession, root: str) -> DataFrame:
    """Accounts after a sync of every snapshot, with routes from the meter
    route extract."""
    return route_assign(sync_all(spark, _rows(spark, root)).accounts, read_table(spark, root, "meter_routes"))
