"""Billing: bills and meter registers into the usage fact table, billed kW
demand onto it, and the checks that explain what the billing join keeps or
drops.

The usage table has one row per ``(account_number, billing_date)``.  A load
adds the first candidate of every unseen key (loaded bills are never
corrected) and then writes the day's billed demand onto every row with that
account and reading day.  Presets mirror the operational runs: a daily and a
monthly catch-up load, a bills-only load, a demand-only run and a demand
backfill from a fixed date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.functions.expressions import calendar_day, days_between, floor_long
from gridmart.operators.graph import chain_summary
from gridmart.operators.merge import insert_if_absent, split_rejects, update_matched
from gridmart.operators.dictionary import dense_sequence
from gridmart.operators.rows import bounded_broadcast, top_k
from gridmart.session import cut_lineage
from gridmart.sources.tables import read_table
from gridmart.sources.versions import read_version, write_version

BILLING_TABLES = ("invoice_master", "billing_summary", "meters_to_bill", "meter_reading",
                  "meter_reading_detail", "rate_item_types", "meter_reading_usage",
                  "account_usage")

USAGE_SCHEMA = T.StructType([
    T.StructField("account_number", T.LongType()),
    T.StructField("billing_date", T.DateType()),
    T.StructField("reading_date", T.DateType()),
    T.StructField("billed_amount", T.DecimalType(18, 2)),
    T.StructField("billed_usage", T.LongType()),
    T.StructField("billed_reading", T.DecimalType(18, 4)),
    T.StructField("billing_cycle", T.IntegerType()),
    T.StructField("billing_days", T.IntegerType()),
    T.StructField("billing_year", T.IntegerType()),
    T.StructField("billing_month", T.IntegerType()),
    T.StructField("billed_demand", T.DecimalType(18, 4)),
])
USAGE_KEY = ["account_number", "billing_date"]
FACT_COLUMNS = ["account_number", "billing_date", "reading_date", "billed_amount",
                "billed_usage", "billed_reading", "billing_cycle", "billing_days"]

# Register type name whose summed reads are the billed demand (exact text).
DEMAND_TYPE_NAME = "kW - Demand"
# Reading class excluded from billed usage: demand registers.
DEMAND_CLASS = "KW"
# Lookback of each run preset, in days before the run date.
DAILY_LOOKBACK_DAYS = 3
MONTH_LOOKBACK_DAYS = 32
# The demand backfill always starts here, whatever the run date.
BACKFILL_SINCE = dt.datetime(2016, 9, 1)
# The code table of register types is fixed and tiny; broadcasting it is safe
# up to this many rows, beyond which the planner joins it normally.
CODE_TABLE_MAX_ROWS = 10_000


@dataclass
class BillingTables:
    invoice_master: DataFrame
    billing_summary: DataFrame
    meters_to_bill: DataFrame
    meter_reading: DataFrame
    meter_reading_detail: DataFrame
    rate_item_types: DataFrame
    meter_reading_usage: DataFrame
    account_usage: DataFrame


def read_billing_tables(spark: SparkSession, root: str) -> BillingTables:
    return BillingTables(**{name: read_table(spark, root, name) for name in BILLING_TABLES})


def lookback_start(as_of: dt.date, days: int) -> dt.datetime:
    """Midnight of ``as_of`` minus ``days``: the run's lower bound, no upper bound."""
    return dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())


def _since(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


# --------------------------------------------------------------------------
# Billing facts
# --------------------------------------------------------------------------

def billing_candidates(t: BillingTables, since) -> DataFrame:
    """Billing facts plus the raw bill time ``_dts`` and raw reading time
    ``_read_at`` that order candidates in a load.

    Joins bills from ``since`` on to their invoice lines, billed reads,
    billed meter links, registers of non-demand classes, register usage and
    the opening read's usage rows (found by the link's stored id, rate and
    register type: a pointer, not the previous row).  Every combination
    counts, repeats included; the sum is taken over the raw group keys, so
    rows that print alike stay apart.
    """
    b = t.billing_summary.where(F.col("dts") >= _since(since)).select(
        F.col("bill_id").alias("b_bill"), F.col("dts").alias("_dts"), F.col("cycle").alias("b_cycle"))
    i = t.invoice_master.select(F.col("accountno").alias("i_acct"), F.col("invoiceno").alias("i_inv"),
                                F.col("key").alias("i_key"), F.col("amount").alias("i_amount"))
    r = t.meter_reading.where(F.col("billed") == "Y").select(
        F.col("reading_id").alias("r_id"), F.col("bill_id").alias("r_bill"),
        F.col("meterno").alias("r_meter"), F.col("rate_code").alias("r_rate"),
        F.col("reading_date").alias("_read_at"))
    links = t.meters_to_bill.where(F.col("billed") == "Y").select(
        F.col("accountno").alias("t_acct"), F.col("meterno").alias("t_meter"),
        F.col("frommeterreadingid").alias("t_from"), F.col("tometerreadingid").alias("t_to"))
    d = t.meter_reading_detail.select(F.col("meter_reading_detail_id").alias("d_id"),
                                      F.col("reading_id").alias("d_read"),
                                      F.col("rate_item_type_id").alias("d_type"),
                                      F.col("value").alias("d_value"))
    rit = bounded_broadcast(
        t.rate_item_types.where(F.col("class_name") != DEMAND_CLASS).select(
            F.col("rate_item_type_id").alias("x_type"), F.col("type").alias("x_code")),
        CODE_TABLE_MAX_ROWS)
    u = t.meter_reading_usage.select(F.col("meter_reading_detail_id_to").alias("u_detail"),
                                     F.col("usage").alias("u_usage"))
    a = t.account_usage.select(F.col("reading_id").alias("a_read"), F.col("rate_code").alias("a_rate"),
                               F.col("type").alias("a_type"), F.col("reading_date").alias("a_date"))
    joined = (b.join(i, F.col("i_key") == F.col("b_bill"))
              .join(r, F.col("r_bill") == F.col("i_inv"))
              .join(links, (F.col("t_acct") == F.col("i_acct")) & (F.col("t_meter") == F.col("r_meter"))
                    & (F.col("t_to") == F.col("r_id")))
              .join(d, F.col("d_read") == F.col("r_id"))
              .join(rit, F.col("x_type") == F.col("d_type"))
              .join(u, F.col("u_detail") == F.col("d_id"))
              .join(a, (F.col("a_read") == F.col("t_from")) & (F.col("a_rate") == F.col("r_rate"))
                    & (F.col("a_type") == F.col("x_code"))))
    grouped = (joined
               .withColumn("g_reading", F.coalesce(F.col("d_value"), F.lit(0).cast("decimal(18,4)")))
               .withColumn("g_days", days_between(F.col("_read_at"), F.col("a_date")))
               .groupBy("i_acct", "_dts", "_read_at", "u_usage", "g_reading", "b_cycle", "g_days")
               .agg(F.sum("i_amount").alias("amount")))
    return grouped.select(
        F.col("i_acct").alias("account_number"),
        calendar_day(F.col("_dts")).alias("billing_date"),
        calendar_day(F.col("_read_at")).alias("reading_date"),
        F.col("amount").cast("decimal(18,2)").alias("billed_amount"),
        floor_long(F.col("u_usage")).alias("billed_usage"),
        F.col("g_reading").cast("decimal(18,4)").alias("billed_reading"),
        F.col("b_cycle").cast("int").alias("billing_cycle"),
        F.col("g_days").cast("int").alias("billing_days"),
        "_dts", "_read_at")


def billing_facts(t: BillingTables, since) -> DataFrame:
    """Per bill, meter and register group since ``since``: account, billing
    and reading days, summed invoice amount, floored usage, register reading,
    cycle and days in the period."""
    return billing_candidates(t, since).select(*FACT_COLUMNS)


# --------------------------------------------------------------------------
# Demand
# --------------------------------------------------------------------------

def billed_demand_reads(account_usage: DataFrame, since) -> DataFrame:
    """Billed demand register reads from ``since`` on (type name matched exactly)."""
    return account_usage.where((F.col("billed") == "Y") & (F.col("type_name") == DEMAND_TYPE_NAME)
                               & (F.col("reading_date") >= _since(since)))


def demand_sums(account_usage: DataFrame, since) -> DataFrame:
    """Summed billed demand per account, raw read time and type name, with a
    rank by read time, account and type name."""
    sums = (billed_demand_reads(account_usage, since)
            .groupBy("accountno", "reading_date", "type_name")
            .agg(F.sum("usage").alias("demand"))
            .withColumn("reading_day", calendar_day(F.col("reading_date"))))
    # The global rank is a distributed dense sequence, not an unpartitioned
    # window (which would pull every row into one task).
    ranked = dense_sequence(sums, ["reading_date", "accountno", "type_name"], "rank")
    return ranked.select("accountno", "reading_date", "type_name", "reading_day",
                         F.col("demand").cast("decimal(28,4)").alias("demand"),
                         F.col("rank").cast("long").alias("rank"))


def daily_billed_demand(account_usage: DataFrame, since) -> DataFrame:
    """Per account and reading day: the summed demand at the day's latest
    read time (a later re-read replaces earlier ones), that time and the
    number of distinct read times of the day."""
    per_time = (billed_demand_reads(account_usage, since)
                .groupBy("accountno", "reading_date").agg(F.sum("usage").alias("demand")))
    return (per_time.groupBy("accountno", calendar_day(F.col("reading_date")).alias("reading_day"))
            .agg(F.max("reading_date").alias("read_at"),
                 F.max_by("demand", "reading_date").alias("demand"),
                 F.count(F.lit(1)).alias("reads"))
            .select("accountno", "reading_day", "read_at",
                    F.col("demand").cast("decimal(28,4)").alias("demand"), "reads"))


def apply_demand(usage: DataFrame, account_usage: DataFrame, since) -> DataFrame:
    """Write each account's daily billed demand onto every usage row with
    that account and reading day; a NULL sum overwrites, and demand matching
    no row adds nothing."""
    daily = daily_billed_demand(account_usage, since)
    return update_matched(usage, daily, on={"account_number": "accountno", "reading_date": "reading_day"},
                          columns={"billed_demand": "demand"})


# --------------------------------------------------------------------------
# Loads
# --------------------------------------------------------------------------

@dataclass
class BillingLoad:
    """Result of one load: the next usage table, rejected candidates (with
    their key and reason) and the per-day audit of added/existing candidates."""
    table: DataFrame
    rejects: DataFrame
    audit: DataFrame


CANDIDATE_ORDER = ["_dts", "_read_at", "billed_usage", "billed_reading", "billing_cycle",
                   "billing_days", "billed_amount"]


def _reject_reason() -> F.Column:
    return (F.when(F.col("account_number").isNull(), F.lit("null_account"))
            .when(F.col("billing_date").isNull(), F.lit("null_billing_date"))
            .when(F.col("reading_date").isNull(), F.lit("null_reading_date")))


def _audit(candidates: DataFrame, added: DataFrame) -> DataFrame:
    """Candidates per billing day as 'Adding' (first row of each new key) or
    'Exists' (the rest), without a per-key window: one 'Adding' per added key."""
    total = candidates.groupBy("billing_date").agg(F.count(F.lit(1)).alias("_all"))
    adding = added.groupBy("billing_date").agg(F.count(F.lit(1)).alias("_add"))
    both = total.join(adding, "billing_date", "left").fillna(0, ["_add"])
    rows = F.array(F.struct(F.lit("Adding").alias("action"), F.col("_add").alias("rows")),
                   F.struct(F.lit("Exists").alias("action"), (F.col("_all") - F.col("_add")).alias("rows")))
    return (both.select("billing_date", F.explode(rows).alias("_r"))
            .select("billing_date", "_r.action", F.col("_r.rows").cast("long").alias("rows"))
            .where(F.col("rows") > 0))


def billing_load(prior: DataFrame, t: BillingTables, bills_since=None, demand_since=None,
                 store_candidates: bool = False) -> BillingLoad:
    """One billing load onto ``prior``.

    With ``bills_since`` set, bill candidates from then on add unseen keys
    (first candidate by raw bill time, then raw reading time, usage, reading,
    cycle, days and amount; NULL keys or reading days are rejected).  With
    ``demand_since`` set, daily billed demand from then on is written onto
    the table.  Prior rows never change except ``billed_demand``.
    ``store_candidates`` joins the extracts once for table, rejects and audit.
    """
    table = prior.select(*USAGE_SCHEMA.fieldNames())
    spark = prior.sparkSession
    rejects = spark.createDataFrame([], "account_number bigint, billing_date date, "
                                        "reading_date date, reason string")
    audit = spark.createDataFrame([], "billing_date date, action string, rows bigint")
    if bills_since is not None:
        cands = billing_candidates(t, bills_since)
        if store_candidates:
            cands = cut_lineage(cands)
        good, bad = split_rejects(cands, _reject_reason())
        rejects = bad.select("account_number", "billing_date", "reading_date", "reason")
        rows = good.select(
            *FACT_COLUMNS, *CANDIDATE_ORDER[:2],
            F.year("billing_date").alias("billing_year"), F.month("billing_date").alias("billing_month"),
            F.lit(None).cast("decimal(18,4)").alias("billed_demand"))
        staged = table.withColumn("_dts", F.lit(None).cast("timestamp_ntz")).withColumn(
            "_read_at", F.lit(None).cast("timestamp_ntz"))
        merged, added = insert_if_absent(staged, rows, USAGE_KEY, CANDIDATE_ORDER)
        table = merged.select(*USAGE_SCHEMA.fieldNames())
        audit = _audit(good, added)
    if demand_since is not None:
        table = apply_demand(table, t.account_usage, demand_since)
    return BillingLoad(table=table, rejects=rejects, audit=audit)


def billing_load_preset(preset: str, prior: DataFrame, t: BillingTables, as_of: dt.date,
                        store_candidates: bool = False) -> BillingLoad:
    """The operational run presets.

    ``daily`` and ``month`` load bills and demand over 3 and 32 days;
    ``accounts_only`` loads bills over 3 days; ``demand_only`` applies 3 days
    of demand; ``backfill`` applies demand from the fixed backfill date.
    """
    daily = lookback_start(as_of, DAILY_LOOKBACK_DAYS)
    if preset == "daily":
        return billing_load(prior, t, daily, daily, store_candidates)
    if preset == "month":
        month = lookback_start(as_of, MONTH_LOOKBACK_DAYS)
        return billing_load(prior, t, month, month, store_candidates)
    if preset == "accounts_only":
        return billing_load(prior, t, daily, None, store_candidates)
    if preset == "demand_only":
        return billing_load(prior, t, None, daily)
    if preset == "backfill":
        return billing_load(prior, t, None, BACKFILL_SINCE)
    raise ValueError(f"unknown billing preset {preset!r}")


def empty_usage(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], USAGE_SCHEMA)


REJECT_SCHEMA = T.StructType([
    T.StructField("account_number", T.LongType()), T.StructField("billing_date", T.DateType()),
    T.StructField("reading_date", T.DateType()), T.StructField("reason", T.StringType()),
])
AUDIT_SCHEMA = T.StructType([
    T.StructField("billing_date", T.DateType()), T.StructField("action", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def run_billing_load(spark: SparkSession, root: str, table_root: str, preset: str,
                     as_of: dt.date) -> tuple[int, BillingLoad]:
    """One operational run: the latest version of the usage table under
    ``table_root`` (empty if there is none) is the prior state; the preset
    runs against the extracts under ``root``; the new table is written as the
    next version, with the run's rejects and audit beside it under the same
    version number.  Returns the version and the load as read back.
    """
    usage_root = f"{table_root.rstrip('/')}/usage"
    prior = read_version(spark, usage_root, USAGE_SCHEMA)
    load = billing_load_preset(preset, prior, read_billing_tables(spark, root), as_of, store_candidates=True)
    version = write_version(load.table, usage_root)
    load.rejects.write.mode("errorifexists").parquet(f"{table_root.rstrip('/')}/rejects/version={version}")
    load.audit.write.mode("errorifexists").parquet(f"{table_root.rstrip('/')}/audit/version={version}")
    return version, BillingLoad(
        table=read_version(spark, usage_root, USAGE_SCHEMA, version),
        rejects=read_version(spark, f"{table_root.rstrip('/')}/rejects", REJECT_SCHEMA, version),
        audit=read_version(spark, f"{table_root.rstrip('/')}/audit", AUDIT_SCHEMA, version))


# --------------------------------------------------------------------------
# Checks and reports
# --------------------------------------------------------------------------

def reading_period_days(meters_to_bill: DataFrame, meter_reading: DataFrame) -> DataFrame:
    """Per billing link: the opening and closing read days and the days
    between them (NULL when a read is missing)."""
    days = meter_reading.select("reading_id", calendar_day(F.col("reading_date")).alias("day"))
    f = days.select(F.col("reading_id").alias("_f"), F.col("day").alias("from_date"))
    to = days.select(F.col("reading_id").alias("_t"), F.col("day").alias("to_date"))
    return (meters_to_bill.join(f, F.col("_f") == F.col("frommeterreadingid"), "left")
            .join(to, F.col("_t") == F.col("tometerreadingid"), "left")
            .select("accountno", "meterno", "tometerreadingid", "billed", "from_date", "to_date",
                    F.datediff("to_date", "from_date").cast("int").alias("days")))


def unmatched_invoices(invoice_master: DataFrame, meter_reading: DataFrame) -> DataFrame:
    """Invoices no meter reading points at (the billing join drops them)."""
    pointed = meter_reading.where(F.col("bill_id").isNotNull()).select(F.col("bill_id").alias("invoiceno"))
    return (invoice_master.join(pointed, "invoiceno", "left_anti")
            .groupBy("invoiceno")
            .agg(F.min("accountno").alias("accountno"), F.min("key").alias("key"),
                 F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(28,2)").alias("amount")))


def unapplied_demand(account_usage: DataFrame, usage: DataFrame, since) -> DataFrame:
    """Daily billed demand that matches no usage row, so a load writes it nowhere."""
    targets = usage.select(F.col("account_number").alias("accountno"),
                           F.col("reading_date").alias("reading_day"))
    return daily_billed_demand(account_usage, since).join(targets, ["accountno", "reading_day"], "left_anti")


def monthly_billing_summary(facts: DataFrame) -> DataFrame:
    """Totals per billing year, month and cycle (a NULL cycle is its own group)."""
    return (facts.groupBy(F.year("billing_date").alias("billing_year"),
                          F.month("billing_date").alias("billing_month"),
                          F.col("billing_cycle"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("account_number").alias("accounts"),
                 F.sum("billed_amount").cast("decimal(28,2)").alias("amount"),
                 F.sum("billed_usage").cast("long").alias("usage"),
                 F.max("billing_days").alias("max_days")))


# Relative standard deviation of the distinct-account sketch: well inside
# the 5% error allowed per day.
DISTINCT_ACCOUNTS_RSD = 0.01


def distinct_accounts_per_day(account_usage: DataFrame) -> DataFrame:
    """Approximate distinct accounts (HyperLogLog++) and exact rows per reading day.

    The sketch merges map-side, so a day dominated by one account or a huge
    day never gathers its account numbers in one task.
    """
    return (account_usage.groupBy(calendar_day(F.col("reading_date")).alias("reading_day"))
            .agg(F.approx_count_distinct("accountno", DISTINCT_ACCOUNTS_RSD).cast("double").alias("accounts_est"),
                 F.count(F.lit(1)).alias("rows")))


def same_day_rebills(billing_summary: DataFrame, invoice_master: DataFrame) -> DataFrame:
    """Accounts billed more than once on one day, with the position of each
    bill (1 is the one a load keeps: earliest time, then smallest bill id)."""
    owner = invoice_master.groupBy(F.col("key").alias("bill_id")).agg(F.min("accountno").alias("accountno"))
    bills = (billing_summary.join(owner, "bill_id")
             .withColumn("billing_date", calendar_day(F.col("dts"))))
    # Bills per account and day are few (a rebill or two), so this window's
    # partitions stay small even for the largest account.
    w = Window.partitionBy("accountno", "billing_date")
    return (bills.withColumn("bills", F.count(F.lit(1)).over(w))
            .where(F.col("bills") >= 2)
            .withColumn("position", F.row_number().over(w.orderBy("dts", "bill_id")).cast("int"))
            .select("accountno", "billing_date", "bill_id", "dts", "position", "bills"))


def usage_row_multiplicity(detail: DataFrame, usage: DataFrame) -> DataFrame:
    """Registers with no usage row or several, which drop or multiply sums."""
    per = usage.groupBy(F.col("meter_reading_detail_id_to").alias("meter_reading_detail_id")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("usage").alias("_total"))
    return (detail.join(per, "meter_reading_detail_id", "left")
            .select("meter_reading_detail_id", "reading_id", "rate_item_type_id",
                    F.coalesce("_n", F.lit(0)).cast("long").alias("usage_rows"),
                    F.col("_total").cast("decimal(28,4)").alias("usage_total"))
            .where(F.col("usage_rows") != 1))


TOP_DEMAND_ACCOUNTS = 10


def top_demand_accounts(account_usage: DataFrame, since) -> DataFrame:
    """Per month, the ten accounts with the highest daily billed demand.

    Accounts are first reduced to one peak per month (an aggregate), so the
    ranking window holds one row per account and month.
    """
    daily = daily_billed_demand(account_usage, since).where(F.col("demand").isNotNull())
    month = F.trunc("reading_day", "month").alias("month")
    peaks = (daily.groupBy(month, "accountno")
             .agg(F.max("demand").alias("peak_demand"),
                  F.min_by("reading_day", F.struct(F.negative("demand"), "reading_day")).alias("peak_day")))
    ranked = top_k(peaks, ["month"], [F.desc("peak_demand"), F.asc("accountno")], TOP_DEMAND_ACCOUNTS)
    return ranked.select("month", "rank", "accountno", "peak_demand", "peak_day")


# Energy register types: total, on-peak and off-peak kWh.
ENERGY_TYPES = ["E", "P", "O"]


def monthly_energy_by_rate(account_usage: DataFrame) -> DataFrame:
    """Billed energy usage per month, rate code and register type."""
    return (account_usage.where((F.col("billed") == "Y") & F.col("type").isin(ENERGY_TYPES))
            .groupBy(F.trunc("reading_date", "month").cast("date").alias("month"), "rate_code", "type")
            .agg(F.sum("usage").cast("decimal(28,4)").alias("usage"),
                 F.count(F.lit(1)).alias("reads"),
                 F.countDistinct("accountno").alias("accounts")))


def usage_duplicate_rows(account_usage: DataFrame) -> DataFrame:
    """Exact repeated usage rows (NULLs equal) with their number of copies."""
    cols = account_usage.columns
    return (account_usage.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def rate_change_drops(meters_to_bill: DataFrame, meter_reading: DataFrame,
                      account_usage: DataFrame) -> DataFrame:
    """Billed links the billing join drops because the opening read's usage
    rows carry other rate codes than the closing read."""
    closing = meter_reading.where(F.col("billed") == "Y").select(
        F.col("reading_id").alias("tometerreadingid"), F.col("rate_code").alias("closing_rate"))
    links = meters_to_bill.where(F.col("billed") == "Y").join(closing, "tometerreadingid")
    opening = (account_usage.groupBy(F.col("reading_id").alias("frommeterreadingid"))
               .agg(F.array_sort(F.collect_set("rate_code")).alias("opening_rates")))
    return (links.join(opening, "frommeterreadingid")
            .where(~F.array_contains("opening_rates", F.col("closing_rate")))
            .select("tometerreadingid", "accountno", "meterno", "closing_rate", "opening_rates"))


def meter_reading_chains(meters_to_bill: DataFrame) -> DataFrame:
    """Per meter: distinct links, chain starts and ends, forks, and the
    longest chain of links (NULL when the links contain a cycle)."""
    edges = meters_to_bill.select(F.col("meterno").alias("group"), F.col("frommeterreadingid").alias("src"),
                                  F.col("tometerreadingid").alias("dst"))
    return chain_summary(edges).withColumnRenamed("group", "meterno")


# Matches that an invoice line needs to reach the usage table, in order.
LOSS_POINTS = ("read", "link", "register", "usage", "opening")


def billing_reconciliation(t: BillingTables, since) -> DataFrame:
    """Per account and billing day whose invoiced sum differs from the amount that
    a load of bills since then leaves in the usage table: both amounts and the
    ``cause``.

    The cause is ``amount`` if the table has the day.  Otherwise it is the first of
    :data:`LOSS_POINTS` that none of the day's lines reaches.  Only the lines of
    missing days are followed through the joins.
    """
    bills = t.billing_summary.where(F.col("dts") >= _since(since)).select(F.col("bill_id").alias("key"), calendar_day(F.col("dts")).alias("billing_date"))
    key = ["accountno", "billing_date"]
    lines = t.invoice_master.select("accountno", "invoiceno", "key", "amount").join(bills, "key")
    loaded = billing_load(empty_usage(t.invoice_master.sparkSession), t, since).table.select(
        F.col("account_number").alias("accountno"), "billing_date", F.col("billed_amount").alias("loaded"), F.lit(True).alias("_has"))
    sums = lines.groupBy(*key).agg(F.sum("amount").cast("decimal(28,2)").alias("invoiced")).join(loaded, key, "left")
    open_days = cut_lineage(sums.where(F.col("_has").isNull() | ~F.col("invoiced").eqNullSafe(F.col("loaded"))))

    lost = lines.join(open_days.where("_has is null").select(*key), key, "left_semi").select(*key, "invoiceno").distinct()
    reads = t.meter_reading.where("billed = 'Y'").select(F.col("bill_id").alias("invoiceno"), "reading_id", "meterno", "rate_code")
    links = t.meters_to_bill.where("billed = 'Y'").select("accountno", "meterno", F.col("tometerreadingid").alias("reading_id"),
                                                          F.col("frommeterreadingid").alias("_opening"))
    types = t.rate_item_types.where(F.col("class_name") != DEMAND_CLASS).select("rate_item_type_id", "type")
    registers = t.meter_reading_detail.join(bounded_broadcast(types, CODE_TABLE_MAX_ROWS), "rate_item_type_id").select(
        "reading_id", F.col("meter_reading_detail_id").alias("_register"), "type")
    usage = t.meter_reading_usage.select(F.col("meter_reading_detail_id_to").alias("_register"), F.lit(True).alias("_usage")).distinct()
    opening = t.account_usage.select(F.col("reading_id").alias("_opening"), "rate_code", "type", F.lit(True).alias("_opened")).distinct()
    followed = (lost.join(reads, "invoiceno", "left").join(links, ["accountno", "meterno", "reading_id"], "left")
                .join(registers, "reading_id", "left").join(usage, "_register", "left").join(opening, ["_opening", "rate_code", "type"], "left"))
    reached = F.lit(0)
    for step in ("_opened", "_usage", "_register", "_opening", "reading_id"):
        reached = F.when(F.col(step).isNotNull(), reached + 1).otherwise(0)
    points = F.array(*map(F.lit, LOSS_POINTS))
    causes = followed.groupBy(*key).agg(F.get(points, F.max(reached)).alias("_cause"))
    return open_days.join(causes, key, "left").select(*key, "invoiced", "loaded", F.when(F.col("_has"), "amount").otherwise(F.col("_cause")).alias("cause"))


def billing_cycle_lag(t: BillingTables) -> DataFrame:
    """Per billing cycle and month of the bill run: bills, billed closing reads
    and the days from read to bill.  A bill and a read make one pair, however many
    invoice lines join them."""
    bills = t.billing_summary.select("bill_id", "cycle", "dts")
    lines = t.invoice_master.select("accountno", F.col("invoiceno").alias("_invoice"), F.col("key").alias("bill_id")).distinct()
    reads = t.meter_reading.where("billed = 'Y'").select("reading_id", "meterno", "reading_date", F.col("bill_id").alias("_invoice"))
    links = (t.meters_to_bill.where("billed = 'Y'")
             .select("accountno", "meterno", F.col("tometerreadingid").alias("reading_id")).distinct())
    pairs = (lines.join(reads, "_invoice").join(links, ["accountno", "meterno", "reading_id"])
             .select("bill_id", "reading_id", "reading_date").distinct().join(bills, "bill_id"))
    lag = days_between(F.col("dts"), F.col("reading_date"))
    return pairs.groupBy("cycle", F.trunc("dts", "month").alias("month")).agg(
        F.countDistinct("bill_id").alias("bills"), F.count("*").alias("reads"), F.min(lag).alias("min_days"),
        F.avg(lag).alias("mean_days"), F.max(lag).alias("max_days"))


# --------------------------------------------------------------------------
# Jobs: read the extracts under ``root`` and run with whole-history defaults
# --------------------------------------------------------------------------

# "Since the beginning": a lower bound before any extract, so a job covers
# the whole history of its tables.
HISTORY_START = dt.datetime(1900, 1, 1)
# The run date whose lookbacks start at HISTORY_START: a first load.
FIRST_DAILY_RUN = HISTORY_START.date() + dt.timedelta(days=DAILY_LOOKBACK_DAYS)
FIRST_MONTH_RUN = HISTORY_START.date() + dt.timedelta(days=MONTH_LOOKBACK_DAYS)
# The usage table a demand backfill runs on: bills loaded from here on.
BACKFILL_BILLS_SINCE = dt.datetime(2016, 8, 1)


def billing_facts_job(spark: SparkSession, root: str) -> DataFrame:
    return billing_facts(read_billing_tables(spark, root), HISTORY_START)


def billing_load_daily_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_billing_tables(spark, root)
    return billing_load_preset("daily", empty_usage(spark), t, FIRST_DAILY_RUN).table


def billing_load_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_billing_tables(spark, root)
    return billing_load_preset("month", empty_usage(spark), t, FIRST_MONTH_RUN).table


def billing_load_accounts_only_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_billing_tables(spark, root)
    return billing_load_preset("accounts_only", empty_usage(spark), t, FIRST_DAILY_RUN).table


def demand_load_only_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_billing_tables(spark, root)
    bills = billing_load(empty_usage(spark), t, lookback_start(FIRST_DAILY_RUN, MONTH_LOOKBACK_DAYS)).table
    return billing_load_preset("demand_only", bills, t, FIRST_DAILY_RUN).table


def demand_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_billing_tables(spark, root)
    bills = billing_load(empty_usage(spark), t, BACKFILL_BILLS_SINCE).table
    return billing_load_preset("backfill", bills, t, FIRST_DAILY_RUN).table


def billing_load_audit_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_billing_tables(spark, root)
    return billing_load(empty_usage(spark), t, HISTORY_START).audit


def daily_billed_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_billed_demand(read_table(spark, root, "account_usage"), HISTORY_START)


def demand_sums_job(spark: SparkSession, root: str) -> DataFrame:
    return demand_sums(read_table(spark, root, "account_usage"), HISTORY_START)


def reading_period_days_job(spark: SparkSession, root: str) -> DataFrame:
    return reading_period_days(read_table(spark, root, "meters_to_bill"), read_table(spark, root, "meter_reading"))


def unmatched_invoices_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_invoices(read_table(spark, root, "invoice_master"), read_table(spark, root, "meter_reading"))


def unapplied_demand_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_billing_tables(spark, root)
    usage = billing_load(empty_usage(spark), t, HISTORY_START).table
    return unapplied_demand(t.account_usage, usage, HISTORY_START)


def monthly_billing_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_billing_summary(billing_facts(read_billing_tables(spark, root), HISTORY_START))


def meter_reading_chains_job(spark: SparkSession, root: str) -> DataFrame:
    return meter_reading_chains(read_table(spark, root, "meters_to_bill"))


def distinct_accounts_per_day_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_accounts_per_day(read_table(spark, root, "account_usage"))


def same_day_rebills_job(spark: SparkSession, root: str) -> DataFrame:
    return same_day_rebills(read_table(spark, root, "billing_summary"), read_table(spark, root, "invoice_master"))


def usage_row_multiplicity_job(spark: SparkSession, root: str) -> DataFrame:
    return usage_row_multiplicity(read_table(spark, root, "meter_reading_detail"),
                                  read_table(spark, root, "meter_reading_usage"))


def top_demand_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return top_demand_accounts(read_table(spark, root, "account_usage"), HISTORY_START)


def monthly_energy_by_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_energy_by_rate(read_table(spark, root, "account_usage"))


def usage_duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return usage_duplicate_rows(read_table(spark, root, "account_usage"))


def rate_change_drops_job(spark: SparkSession, root: str) -> DataFrame:
    return rate_change_drops(read_table(spark, root, "meters_to_bill"), read_table(spark, root, "meter_reading"),
                             read_table(spark, root, "account_usage"))


def billing_cycle_lag_job(spark: SparkSession, root: str) -> DataFrame:
    return billing_cycle_lag(read_billing_tables(spark, root))


# Invoices from here on are reconciled.
RECONCILED_SINCE = dt.datetime(2015, 1, 1)


def billing_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return billing_reconciliation(read_billing_tables(spark, root), RECONCILED_SINCE)
