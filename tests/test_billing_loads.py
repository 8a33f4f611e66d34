"""Billing loads as operational runs on versioned usage tables: a rerun with
its own output as prior changes nothing, prior rows keep their bill columns,
and demand applies to every matching row."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridmart.plans import billing
from tests.conftest import data_root

BILL_COLUMNS = [c for c in billing.USAGE_SCHEMA.fieldNames() if c != "billed_demand"]


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("preset", ["daily", "month", "accounts_only", "demand_only", "backfill"])
def test_rerun_changes_nothing(spark, scratch, preset):
    root, tables = data_root("sf0.001"), os.path.join(scratch, preset)
    as_of = dt.date(2016, 10, 15)
    # A first month-long bill load gives the demand-only presets rows to update.
    v0, seeded = billing.run_billing_load(spark, root, tables, "month", as_of)
    v1, first = billing.run_billing_load(spark, root, tables, preset, as_of)
    v2, second = billing.run_billing_load(spark, root, tables, preset, as_of)
    assert (v0, v1, v2) == (1, 2, 3)
    assert _same(first.table, second.table)
    if preset in ("demand_only", "backfill"):
        assert first.table.count() == seeded.table.count()
    if preset != "demand_only" and preset != "backfill":
        adding = second.audit.where(F.col("action") == "Adding")
        assert adding.isEmpty()


def test_prior_rows_keep_their_bills(spark, scratch):
    root, tables = data_root("sf0.001"), os.path.join(scratch, "chain")
    _, before = billing.run_billing_load(spark, root, tables, "accounts_only", dt.date(2016, 6, 15))
    _, after = billing.run_billing_load(spark, root, tables, "month", dt.date(2016, 9, 1))
    assert before.table.select(*BILL_COLUMNS).exceptAll(after.table.select(*BILL_COLUMNS)).isEmpty()
    assert after.table.groupBy(*billing.USAGE_KEY).count().where("count > 1").isEmpty()


def test_demand_reaches_every_matching_row(spark):
    # Made-up usage rows: two bills of one account share a reading day; a
    # third has another day.  Demand reads: two sums on the day, the later wins.
    usage = spark.createDataFrame([
        (1, dt.date(2016, 5, 2), dt.date(2016, 5, 1)), (1, dt.date(2016, 5, 3), dt.date(2016, 5, 1)),
        (1, dt.date(2016, 6, 2), dt.date(2016, 6, 1)),
    ], "account_number long, billing_date date, reading_date date")
    for c in billing.USAGE_SCHEMA.fields:
        if c.name not in usage.columns:
            usage = usage.withColumn(c.name, F.lit(None).cast(c.dataType))
    usage = usage.select(*billing.USAGE_SCHEMA.fieldNames())
    reads = spark.createDataFrame([
        (1, 10, "R1", "D", "kW - Demand", dt.datetime(2016, 5, 1, 8), "4.5", "Y"),
        (1, 10, "R1", "D", "kW - Demand", dt.datetime(2016, 5, 1, 8), "0.5", "Y"),
        (1, 11, "R1", "D", "kW - Demand", dt.datetime(2016, 5, 1, 9), "7.0", "Y"),
        (1, 12, "R1", "D", "kW - demand", dt.datetime(2016, 5, 1, 10), "99", "Y"),
        (1, 13, "R1", "D", "kW - Demand", dt.datetime(2016, 6, 1, 9), "3.0", "N"),
    ], "accountno long, reading_id long, rate_code string, type string, type_name string, "
       "reading_date timestamp_ntz, usage string, billed string").withColumn(
        "usage", F.col("usage").cast("decimal(18,4)"))
    out = {(r.billing_date, float(r.billed_demand) if r.billed_demand is not None else None)
           for r in billing.apply_demand(usage, reads, dt.datetime(2016, 1, 1)).collect()}
    assert out == {(dt.date(2016, 5, 2), 7.0), (dt.date(2016, 5, 3), 7.0), (dt.date(2016, 6, 2), None)}


@pytest.mark.parametrize("preset,days", [("daily", 3), ("month", 32)])
def test_presets_look_back_so_many_days(spark, preset, days):
    """Bills and billed demand from midnight that many days before the run count,
    those of the day before don't."""
    t = billing.read_billing_tables(spark, data_root("sf0.001"))
    as_of = dt.date(2016, 10, 15)
    since = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    load = billing.billing_load_preset(preset, billing.empty_usage(spark), t, as_of).table
    want = billing.billing_facts(t, billing.HISTORY_START).where(F.col("billing_date") >= F.lit(since.date()))
    keys = billing.USAGE_KEY
    assert not load.isEmpty() and _same(load.select(*keys), want.select(*keys).distinct())
    demand = billing.daily_billed_demand(t.account_usage, since).select(
        F.col("accountno").alias("account_number"), F.col("reading_day").alias("reading_date"), F.col("demand").cast("decimal(18,4)").alias("d"))
    assert load.join(demand, ["account_number", "reading_date"], "left").where("not billed_demand <=> d").isEmpty()


def test_distinct_accounts_per_day(spark):
    root = data_root("sf0.01")
    exact = {r.day: r.n for r in billing.read_billing_tables(spark, root).account_usage.groupBy(F.to_date("reading_date").alias("day"))
             .agg(F.countDistinct("accountno").alias("n")).collect()}
    rows = [tuple(r) for r in billing.distinct_accounts_per_day_job(spark, root).collect()]
    assert {r[0] for r in rows} == set(exact)
    assert all(abs(r[1] - exact[r[0]]) <= max(2, 0.15 * exact[r[0]]) for r in rows)
