"""Reliability: outage minutes per meter served, by the settings in force.

The counties of the outage summary and the meters they serve change over the
years.  Each change arrives as a JSON settings document, in force from its
modification time.  Documents are checked before they count; one that cannot be
trusted is quarantined with a reason and the settings before it stay in force.

Each poll finds its settings by an as-of join: polls and documents are put in
one time order and every poll takes the last document before it.  No poll is
compared with other documents, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.operators.merge import split_rejects
from gridmart.operators.rows import bounded_broadcast
from gridmart.operators.sequence import fill_forward
from gridmart.plans.outages import is_integer_type, polls_until_next
from gridmart.sources.tables import read_table, spread

SETTINGS_PREFIX = "outage-settings"
# Documents sent to all tasks at most; beyond that they are joined.
SETTINGS_MAX_ROWS = 10_000
# Years before that set the threshold of major event days.
THRESHOLD_YEARS = 5


def outage_settings(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The settings documents among landed ``files`` as (valid, rejected).

    Valid ones have ``file_id``, ``modified_at`` and ``counties``, a list of
    (``id``, ``name``, ``served``).  Rejected ones have a ``reason``:
    ``malformed`` (no JSON object), ``bad_counties`` (no list of ids and names),
    ``bad_counts`` (no list of names and positive whole numbers),
    ``repeated_name`` or ``missing_count`` (a county without meters served).
    """
    doc = F.try_parse_json("body")
    entries = {part: F.try_variant_get(doc, f"$.{part}", "array<variant>") for part in ("counties", "counts")}

    def good(entry: Column, number: str, least: int) -> Column:
        value = F.try_variant_get(entry, f"$.{number}", "variant")
        named = F.schema_of_variant(F.try_variant_get(entry, "$.name", "variant")) == "STRING"
        return F.coalesce(named & is_integer_type(F.schema_of_variant(value))
                          & (F.try_variant_get(entry, f"$.{number}", "bigint") >= least), F.lit(False))

    def names(part: str) -> Column:
        return F.transform(entries[part], lambda e: F.try_variant_get(e, "$.name", "string"))

    def all_good(part: str, number: str, least: int) -> Column:
        return F.coalesce(F.forall(entries[part], lambda e: good(e, number, least)), F.lit(False))

    repeated = [F.size(F.array_distinct(names(p))) < F.size(names(p)) for p in entries]
    reason = (F.when(~F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False)), F.lit("malformed"))
              .when(~all_good("counties", "id", -2 ** 63) | (F.size(entries["counties"]) == 0), F.lit("bad_counties"))
              .when(~all_good("counts", "count", 1), F.lit("bad_counts"))
              .when(repeated[0] | repeated[1], F.lit("repeated_name"))
              .when(F.size(F.array_except(names("counties"), names("counts"))) > 0, F.lit("missing_count")))
    valid, rejected = split_rejects(files.where(F.col("name").startswith(SETTINGS_PREFIX)), reason)

    def served(name: Column) -> Column:
        hit = F.filter(entries["counts"], lambda e: F.try_variant_get(e, "$.name", "string") == name)
        return F.try_variant_get(F.get(hit, 0), "$.count", "bigint")

    def county(entry: Column) -> Column:
        name = F.try_variant_get(entry, "$.name", "string")
        return F.struct(F.try_variant_get(entry, "$.id", "bigint").alias("id"), name.alias("name"), served(name).alias("served"))

    return (valid.select("file_id", "modified_at", F.transform(entries["counties"], county).alias("counties")),
            rejected.select("file_id", "name", "modified_at", "reason"))


def with_settings(polls: DataFrame, settings: DataFrame) -> DataFrame:
    """``polls`` with the ``counties`` in force at ``polled_at``: those of the
    latest document until then, of equally late ones that with the largest
    ``file_id``.  Polls before the first document are left out."""
    times = settings.select(F.col("modified_at").alias("_at"), F.lit(0).alias("_poll"), F.col("file_id").alias("_id"),
                            F.col("file_id").alias("_settings"))
    rows = polls.withColumns({"_at": F.col("polled_at"), "_poll": F.lit(1), "_id": F.col("poll_id"),
                              "_settings": F.lit(None).cast("long")}).unionByName(times, allowMissingColumns=True)
    found = fill_forward(rows.withColumn("_all", F.lit(0)), ["_all"], ["_at", "_poll", "_id"], F.to_date("_at"), "_settings", "_in_force")
    # A document found again has the same id and text.
    documents = settings.groupBy(F.col("file_id").alias("_in_force")).agg(F.first("counties").alias("counties"))
    return (found.where("_poll = 1").join(bounded_broadcast(documents, SETTINGS_MAX_ROWS), "_in_force")
            .select(*polls.columns, "counties"))


def outages_by_settings(polls: DataFrame, files: DataFrame) -> DataFrame:
    """Per well-formed poll and county in force, and with a NULL ``name`` for all
    of them together: ``out`` and ``served`` meters and the ``minutes`` until the
    next poll.  The total sums meters out and meters served."""
    rows = with_settings(polls_until_next(polls), outage_settings(files)[0])

    def out(name: Column) -> Column:
        hits = F.filter(F.coalesce("areas", F.array()), lambda a: a["County"] == name)
        return F.coalesce(F.try_element_at(hits, F.lit(-1))["Count"].cast("bigint"), F.lit(0))

    counted = F.transform("counties", lambda c: F.struct(c["name"].alias("name"), out(c["name"]).alias("out"), c["served"].alias("served")))
    rows = rows.select("polled_at", "minutes", counted.alias("c"))
    total = F.struct(F.lit(None).cast("string").alias("name"),
                     F.aggregate("c", F.lit(0).cast("long"), lambda n, x: n + x["out"]).alias("out"),
                     F.aggregate("c", F.lit(0).cast("long"), lambda n, x: n + x["served"]).alias("served"))
    return rows.select("polled_at", "minutes", F.inline(F.concat(F.array(total), "c")))


def _saidi() -> Column:
    return F.sum(F.col("out") * F.col("minutes") / F.col("served")).alias("saidi_minutes")


def outage_saidi_monthly(polls: DataFrame, files: DataFrame) -> DataFrame:
    """Per UTC month and county, and with a NULL ``name`` in total: meter-minutes
    out, and outage minutes per meter served (SAIDI)."""
    return (outages_by_settings(polls, files).groupBy(F.trunc("polled_at", "month").alias("month"), "name")
            .agg(F.sum(F.col("out") * F.col("minutes")).alias("meter_minutes"), _saidi()))


def outage_major_event_days(polls: DataFrame, files: DataFrame) -> DataFrame:
    """Per UTC day its outage minutes per meter served, and whether these exceed
    the year's threshold for major events.

    The threshold is ``exp(a + 2.5 b)``, with mean and standard deviation of the
    logarithms over the days with outages in the five years before.  With fewer
    than two such days there is none, and ``major_event`` is NULL.
    """
    days = (outages_by_settings(polls, files).where("name is null").groupBy(F.to_date("polled_at").alias("day"))
            .agg(_saidi()).withColumn("year", F.year("day")))
    after = F.explode(F.transform(F.sequence(F.lit(1), F.lit(THRESHOLD_YEARS)), lambda n: F.col("year") + n))
    log = F.log("saidi_minutes")
    thresholds = (days.where("saidi_minutes > 0").select("saidi_minutes", after.alias("year")).groupBy("year")
                  .agg(F.exp(F.avg(log) + 2.5 * F.stddev_samp(log)).alias("threshold"), F.count("*").alias("_n"))
                  .where("_n > 1").drop("_n"))
    return (days.join(thresholds, "year", "left")
            .select("day", "saidi_minutes", "threshold", (F.col("saidi_minutes") > F.col("threshold")).alias("major_event")))


def outage_saidi_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Outage minutes per meter from the polls and settings documents under ``root``."""
    return outage_saidi_monthly(spread(read_table(spark, root, "outage_polls")), read_table(spark, root, "landing_files"))


def outage_settings_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined settings documents with the reason."""
    return outage_settings(read_table(spark, root, "landing_files"))[1]


def outage_major_event_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Major event days over the whole history of polls."""
    return outage_major_event_days(spread(read_table(spark, root, "outage_polls")), read_table(spark, root, "landing_files"))
