"""Consumption: what meters use between two reads, held against their own past,
the weather and the energy bought from the wholesale supplier.

A billed period runs from an opening to a closing read.  Its usage is that of the
closing read's energy registers.  Everything here is built on one narrow row per
period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.functions.expressions import DECIMAL_TEXT, strip_text
from gridmart.operators.merge import split_rejects
from gridmart.operators.rows import bounded_broadcast, keep_last
from gridmart.operators.sequence import fill_forward
from gridmart.plans.billing import CODE_TABLE_MAX_ROWS
from gridmart.plans.reports import MAILING_STATUSES
from gridmart.plans.weather import loaded_temperatures, weather_daily_temperature
from gridmart.sources.tables import read_table

# Register types that measure energy: total, on-peak and off-peak.
ENERGY_TYPES = ("E", "P", "O")
METER = ["accountno", "meterno"]
# Periods that tell what a meter usually uses, and how many it takes at least.
USUAL_PERIODS = 12
LEAST_PERIODS = 3
EXCEPTION_FACTOR = 2.0
# Mean temperature (Fahrenheit) that needs neither heating nor cooling.
BALANCE_TEMPERATURE = 65.0
FITTED_PERIODS = 12
WEATHER_STATION = "QAAA"
# Estimates are held against the usage of periods from here on.
ESTIMATED_SINCE = dt.date(2016, 1, 1)
# A century of days; the day table of one station is broadcast up to this size.
CALENDAR_MAX_ROWS = 40_000
POWER_BILL_PREFIX = "DP-"


def read_periods(links: DataFrame, readings: DataFrame) -> DataFrame:
    """``links`` between two known reads with ``opened`` and ``closed``, the days
    of these reads, ``closed_at``, ``rate_code`` and ``days``, which may be 0 or
    less."""
    opening = readings.select(F.col("reading_id").alias("frommeterreadingid"), F.to_date("reading_date").alias("opened"))
    closing = readings.select(F.col("reading_id").alias("tometerreadingid"), F.col("reading_date").alias("closed_at"), "rate_code")
    return (links.join(closing, "tometerreadingid").join(opening, "frommeterreadingid")
            .withColumn("closed", F.to_date("closed_at")).withColumn("days", F.datediff("closed", "opened")))


def energy_usage(details: DataFrame, types: DataFrame, usage: DataFrame) -> DataFrame:
    """``usage`` of each read's energy registers (``reading_id``); repeated usage
    rows count each, and a read without any has no row."""
    energy = bounded_broadcast(types.where(F.col("type").isin(*ENERGY_TYPES)).select("rate_item_type_id"), CODE_TABLE_MAX_ROWS)
    registers = details.join(energy, "rate_item_type_id").select("reading_id", F.col("meter_reading_detail_id").alias("_d"))
    return (registers.join(usage, F.col("_d") == F.col("meter_reading_detail_id_to"))
            .groupBy("reading_id").agg(F.sum("usage").cast("decimal(28,4)").alias("usage")))


def billed_usage(links: DataFrame, readings: DataFrame, energy: DataFrame) -> DataFrame:
    """Periods of at least a day with their ``usage`` and ``daily`` use."""
    return (read_periods(links, readings).where("days > 0")
            .join(energy.withColumnRenamed("reading_id", "tometerreadingid"), "tometerreadingid")
            .withColumn("daily", F.col("usage").cast("double") / F.col("days")))


def usage_exceptions(periods: DataFrame, factor: float = EXCEPTION_FACTOR) -> DataFrame:
    """Periods whose daily use is more than ``factor`` times, or less than one
    ``factor``-th of, the median of the meter's twelve periods before (``usual``).

    At least three periods must come before; ``usual`` must be positive.  The
    window sorts one meter's periods, of which there is about one a month.
    """
    before = Window.partitionBy(*METER).orderBy("closed_at", "tometerreadingid").rowsBetween(-USUAL_PERIODS, -1)
    past = F.array_sort(F.collect_list("daily").over(before))
    n = F.size("_past")
    median = (F.get("_past", F.floor((n - 1) / 2).cast("int")) + F.get("_past", F.floor(n / 2).cast("int"))) / 2
    kind = (F.when(F.col("daily") > factor * F.col("usual"), F.lit("high"))
            .when(F.col("daily") < F.col("usual") / factor, F.lit("low")))
    return (periods.withColumn("_past", past).where(n >= LEAST_PERIODS).withColumn("usual", median)
            .where("usual > 0").withColumn("kind", kind).where("kind is not null")
            .select("tometerreadingid", *METER, F.col("closed").alias("reading_day"), "days", "usage", "daily", "usual", "kind"))


def learn_usage(periods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What later estimates need, as two tables to store.

    The first has a row per meter and ``month`` with a closing read: its last
    twelve periods until then (``recent``) and ``next_month``, up to which nothing
    newer is known.  The second has the ``mean`` daily use per rate code and month.
    """
    month = F.trunc("closed", "month").alias("month")
    seasons = periods.groupBy("rate_code", month).agg(F.avg("daily").alias("mean"))
    period = F.struct("closed_at", "tometerreadingid", "daily", "rate_code", month.alias("month"))
    months = periods.groupBy(*METER, month).agg(F.collect_list(period).alias("_now"))
    meter = Window.partitionBy(*METER).orderBy("month")
    before = F.flatten(F.collect_list("_now").over(meter.rowsBetween(Window.unboundedPreceding, 0)))
    states = months.select(*METER, "month", F.slice(F.sort_array(before, asc=False), 1, USUAL_PERIODS).alias("recent"),
                           F.lead("month").over(meter).alias("next_month"))
    return states, seasons


def estimate_usage(wanted: DataFrame, states: DataFrame, seasons: DataFrame) -> DataFrame:
    """``wanted`` (``id``, ``accountno``, ``meterno``, ``month`` and ``days``) with
    ``estimate``, from what was known before that month.

    Each recent period of the meter is scaled by how the use at its rate a year
    before the month compares with that in the period's own month; the median of
    these, times the days, is the estimate.  Meters without an earlier month are
    left out.
    """
    known = states.withColumnRenamed("month", "_known")
    rows = wanted.join(known, METER).where("month > _known and (next_month is null or month <= next_month)")
    rows = rows.select("id", "days", F.add_months("month", -12).alias("_year_ago"), F.inline("recent"))
    mean = bounded_broadcast(seasons, CODE_TABLE_MAX_ROWS)
    then = mean.select("rate_code", "month", F.col("mean").alias("_then"))
    target = mean.select("rate_code", F.col("month").alias("_year_ago"), F.col("mean").alias("_target"))
    rows = rows.join(then, ["rate_code", "month"], "left").join(target, ["rate_code", "_year_ago"], "left")
    scaled = F.col("daily") * F.coalesce(F.col("_target") / F.nullif("_then", F.lit(0.0)), F.lit(1.0))
    return rows.groupBy("id").agg((F.greatest(F.median(scaled), F.lit(0.0)) * F.first("days")).alias("estimate")).join(wanted, "id")


def missed_read_estimates(periods: DataFrame, first_day: dt.date) -> DataFrame:
    """Periods closing from ``first_day`` on beside the usage that would have been
    estimated for them if the closing read had failed."""
    late = periods.where(F.col("closed") >= F.lit(first_day)).select(
        F.col("tometerreadingid").alias("id"), *METER, F.trunc("closed", "month").alias("month"), "days", "usage")
    return estimate_usage(late, *learn_usage(periods)).select(F.col("id").alias("tometerreadingid"), *METER, "days", "usage", "estimate")


def _degree_totals(weather_days: DataFrame, first, last) -> DataFrame:
    """Running totals before each calendar day (``day``) from ``first`` to the day
    after ``last``: weather days, heating and cooling degrees.  The window holds
    the days of one station."""
    above = F.col("t_mean") - BALANCE_TEMPERATURE
    days = weather_days.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.date_add(F.lit(last), 1))).alias("obs_date"))
    before = Window.orderBy("obs_date").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda value: F.coalesce(F.sum(F.when(F.col("t_mean").isNotNull(), value)).over(before), F.lit(0))
    return days.join(weather_days, "obs_date", "left").select(
        F.col("obs_date").alias("day"), total(F.lit(1)).alias("n"), total(F.greatest(-above, F.lit(0.0))).alias("heating"),
        total(F.greatest(above, F.lit(0.0))).alias("cooling"))


def meter_weather_response(periods: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Per meter the least-squares fit of its periods' daily use by the mean
    heating and cooling degrees of their days: ``base_use``,
    ``per_heating_degree`` and ``per_cooling_degree``.

    Degrees of a period come from running totals at its two ends, so no period is
    spread over its days.  The fit needs means, variances and covariances only,
    which tasks combine.  It is NULL with fewer than twelve periods and where it
    isn't unique.
    """
    first, last = weather_days.where("t_mean is not null").agg(F.min("obs_date"), F.max("obs_date")).first()
    if first is None:  # periods without weather days are left out
        first = last = dt.date(1970, 1, 1)
    totals = bounded_broadcast(_degree_totals(weather_days, first, last), CALENDAR_MAX_ROWS)
    inside = lambda day: F.least(F.greatest(F.col(day), F.lit(first)), F.date_add(F.lit(last), 1))
    at = lambda end: totals.select(F.col("day").alias(f"_{end}"), F.struct("n", "heating", "cooling").alias(f"_{end}_totals"))
    p = (periods.select(*METER, "daily", inside("opened").alias("_from"), inside("closed").alias("_to"))
         .join(at("from"), "_from").join(at("to"), "_to"))
    part = lambda c: F.col(f"_to_totals.{c}") - F.col(f"_from_totals.{c}")
    p = p.withColumn("n", part("n")).where("n > 0")
    h, c, y = part("heating") / F.col("n"), part("cooling") / F.col("n"), F.col("daily")
    p = p.select(*METER, h.alias("h"), c.alias("c"), y.alias("y"))
    m = p.groupBy(*METER).agg(
        F.count("*").alias("periods"), *[F.avg(v).alias(f"m{v}") for v in "hcy"], F.var_pop("h").alias("hh"), F.var_pop("c").alias("cc"),
        F.covar_pop("h", "c").alias("hc"), F.covar_pop("h", "y").alias("hy"), F.covar_pop("c", "y").alias("cy"))
    apart = F.expr("hh * cc - hc * hc")
    # Rounding leaves a trace of variance where there is none.
    unique = (F.col("periods") >= FITTED_PERIODS) & F.expr("hh > 1e-12 and cc > 1e-12") & (apart > F.expr("1e-9 * hh * cc"))
    fitted = lambda value: F.when(unique, value)
    return (m.withColumn("per_heating_degree", fitted(F.expr("hy * cc - cy * hc") / F.nullif(apart, F.lit(0.0))))
            .withColumn("per_cooling_degree", fitted(F.expr("cy * hh - hy * hc") / F.nullif(apart, F.lit(0.0))))
            .withColumn("base_use", F.expr("my - per_heating_degree * mh - per_cooling_degree * mc"))
            .select(*METER, "periods", "base_use", "per_heating_degree", "per_cooling_degree"))


def power_bills(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The supplier's bills among landed ``files`` as (readable, rejected).

    A bill names the delivery point, the period and the columns, then has one
    line for each day of the period.  Readable ones have ``days``, a list of
    (``day``, ``kwh``, ``kw``); rejected ones a ``reason``: ``cut_short`` (no line
    break at the end), ``bad_header``, ``bad_line`` or ``missing_days``.
    """
    lines = F.split("body", "\n")
    rows = files.where(F.col("name").startswith(POWER_BILL_PREFIX)).withColumn("_lines", lines)
    month = F.try_to_date(F.concat(F.regexp_extract(F.get("_lines", 1), r"^Period: ([0-9]{4}-[0-9]{2})$", 1), F.lit("-01")), "yyyy-MM-dd")
    header = (F.get("_lines", 0).rlike(r"^Delivery Point: .+$") & month.isNotNull() & (F.get("_lines", 2) == "Date,kWh,kW"))
    body = F.slice("_lines", 4, F.greatest(F.size("_lines") - 4, F.lit(0)))
    number = DECIMAL_TEXT[1:-1]

    def day(line: Column) -> Column:
        f = F.split(line, ",")
        return F.struct(F.try_to_date(F.get(f, 0), "yyyy-MM-dd").alias("day"), F.get(f, 1).try_cast("double").alias("kwh"),
                        F.get(f, 2).try_cast("double").alias("kw"))

    rows = rows.withColumn("_month", month).withColumn("days", F.transform(body, day))
    whole = F.forall(body, lambda x: x.rlike(f"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}},{number},{number}$"))
    expected = F.sequence("_month", F.last_day("_month"))
    reason = (F.when(F.element_at("_lines", -1) != "", F.lit("cut_short"))
              .when(~F.coalesce(header, F.lit(False)), F.lit("bad_header"))
              .when(~whole, F.lit("bad_line"))
              .when(F.array_sort(F.transform("days", lambda d: d["day"])) != expected, F.lit("missing_days")))
    good, bad = split_rejects(rows, reason)
    return (good.select("file_id", "name", "modified_at", "days"), bad.select("file_id", "name", "modified_at", "reason"))


def power_bill_corrections(files: DataFrame) -> DataFrame:
    """Days on which a readable bill differs from the version before it, with the
    figures of both; NULL where a version lacks the day.  The window holds the few
    versions of one bill."""
    versions = Window.partitionBy("name").orderBy("modified_at", "file_id")
    pairs = power_bills(files)[0].withColumn("_before", F.lag("days").over(versions)).where("_before is not null")
    all_days = F.array_union(F.transform("days", lambda d: d["day"]), F.transform("_before", lambda d: d["day"]))
    of = lambda version, day: F.get(F.filter(version, lambda d: d["day"] == day), 0)
    rows = pairs.select("file_id", "name", F.inline(F.transform(all_days, lambda day: F.struct(
        day.alias("day"), of("_before", day).alias("b"), of("days", day).alias("a")))))
    same = F.col("b.kwh").eqNullSafe(F.col("a.kwh")) & F.col("b.kw").eqNullSafe(F.col("a.kw"))
    return rows.where(~same).select("file_id", "day", "name", F.col("b.kwh").alias("kwh_before"), F.col("a.kwh").alias("kwh_after"),
                                    F.col("b.kw").alias("kw_before"), F.col("a.kw").alias("kw_after"))


def closed_account_usage(periods: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Periods with usage whose account was closed when they began, by the latest
    service snapshot until then that contains the account.

    An account's status in a snapshot is that of its last row.  Snapshots and
    periods of an account are put in one time order, in which each period takes
    the status before it; an account with very many meters is sorted by months.
    """
    number = strip_text(F.col("accountno"))
    plain = number.try_cast("long")
    rows = snapshots.select(plain.alias("accountno"), number.alias("_text"), "snapshot_date", "row_seq", "acct_status").where(
        F.col("_text") == F.col("accountno").cast("string"))
    states = keep_last(rows.drop("_text"), ["accountno", "snapshot_date"], ["row_seq"]).select(
        "accountno", F.col("snapshot_date").alias("opened"), F.lit(0).cast("long").alias("_id"), F.struct("snapshot_date", "acct_status").alias("_state"))
    timed = periods.where("usage > 0").withColumn("_id", F.lit(1).cast("long")).unionByName(states, allowMissingColumns=True)
    known = fill_forward(timed, ["accountno"], ["opened", "_id", "tometerreadingid"], F.trunc("opened", "month"), "_state", "_known")
    status = F.col("_known.acct_status")
    return known.where((F.col("_id") == 1) & (status != "") & ~status.isin(*MAILING_STATUSES)).select(
        "tometerreadingid", *METER, "_known.snapshot_date", "_known.acct_status", F.col("opened").alias("from_day"), F.col("closed").alias("to_day"), "usage")


def energy_balance_monthly(files: DataFrame, links: DataFrame, readings: DataFrame, energy: DataFrame) -> DataFrame:
    """Per calendar month the energy bought and sold and the loss in per cent.

    Of a bill sent again the latest readable version counts, of a period billed
    again the one with the latest closing read.  Sold energy is spread evenly
    over the days of its period, by months rather than by days.
    """
    latest = keep_last(power_bills(files)[0], ["name"], ["modified_at", "file_id"])
    bought = latest.select(F.inline("days")).select(F.trunc("day", "month").alias("month"), F.col("kwh").alias("purchased"))

    periods = read_periods(links.where("billed = 'Y'"), readings)
    periods = (keep_last(periods, ["frommeterreadingid"], ["closed_at", "tometerreadingid"]).where("days > 0")
               .join(energy.withColumnRenamed("reading_id", "tometerreadingid"), "tometerreadingid"))
    months = F.sequence(F.trunc("opened", "month"), F.trunc(F.date_sub("closed", 1), "month"), F.expr("interval 1 month"))
    parts = periods.select("opened", "closed", "days", "usage", F.explode(months).alias("month"))
    held = F.datediff(F.least("closed", F.add_months("month", 1)), F.greatest("opened", "month"))
    sold = parts.select("month", (F.col("usage").cast("double") * held / F.col("days")).alias("sold"))

    both = bought.withColumn("sold", F.lit(None).cast("double")).unionByName(sold.withColumn("purchased", F.lit(None).cast("double")))
    return (both.groupBy("month").agg(F.coalesce(F.sum("purchased"), F.lit(0.0)).alias("purchased_kwh"),
                                      F.coalesce(F.sum("sold"), F.lit(0.0)).alias("sold_kwh"))
            .withColumn("loss_pct", 100 * (F.col("purchased_kwh") - F.col("sold_kwh")) / F.nullif("purchased_kwh", F.lit(0.0))))


# --------------------------------------------------------------------------
# Jobs over the extracts under ``root``
# --------------------------------------------------------------------------

def _energy(spark: SparkSession, root: str) -> DataFrame:
    return energy_usage(*(read_table(spark, root, t) for t in ("meter_reading_detail", "rate_item_types", "meter_reading_usage")))


def _billed_usage(spark: SparkSession, root: str) -> DataFrame:
    return billed_usage(read_table(spark, root, "meters_to_bill"), read_table(spark, root, "meter_reading"), _energy(spark, root))


def usage_exceptions_job(spark: SparkSession, root: str) -> DataFrame:
    """Periods of unusual use over all meters."""
    return usage_exceptions(_billed_usage(spark, root))


def missed_read_estimates_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimates for all periods of the last year."""
    return missed_read_estimates(_billed_usage(spark, root), ESTIMATED_SINCE)


def meter_weather_response_job(spark: SparkSession, root: str) -> DataFrame:
    """The weather response of every meter, by one station's temperatures."""
    days = weather_daily_temperature(loaded_temperatures(read_table(spark, root, "weather_pages"), WEATHER_STATION))
    return meter_weather_response(_billed_usage(spark, root), days)


def energy_balance_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Energy bought against energy sold over the whole history."""
    return energy_balance_monthly(read_table(spark, root, "landing_files"), read_table(spark, root, "meters_to_bill"),
                                  read_table(spark, root, "meter_reading"), _energy(spark, root))


def power_bill_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    """All corrections that the supplier sent."""
    return power_bill_corrections(read_table(spark, root, "landing_files"))


def closed_account_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Usage of closed accounts over the whole history."""
    return closed_account_usage(_billed_usage(spark, root), read_table(spark, root, "service_rows"))


def power_bill_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined power bills with the reason."""
    return power_bills(read_table(spark, root, "landing_files"))[1]
