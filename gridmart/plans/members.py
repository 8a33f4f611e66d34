"""Members: people listed more than once, and who comes to the annual meeting.

The same person is often keyed again under a new number, with a slip in the last
name.  Two listings match if first name and address are equal and the last names
differ by at most one inserted, deleted or replaced character.  No pair of
listings is compared for that.  Each name yields keys which only matching names
share: itself, itself with one character masked, and, where such a name is listed
at the same address, itself with one character deleted.  People who share a key,
directly or through others, form a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.operators.graph import connected_groups
from gridmart.plans.reports import MAILING_STATUSES
from gridmart.sources.tables import read_table

ADDRESS = ("street_no", "street_name", "street_type", "unit", "city", "state", "zip")


def plain_text(text: Column) -> Column:
    """Lower case, trimmed, each run of white space one blank; NULL is empty."""
    return F.coalesce(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), F.lit(""))


def name_keys(listings: DataFrame) -> DataFrame:
    """``(item, link)``: each listing's ``item`` with the keys of its last name
    (see above).  ``listings`` has ``item``, ``place`` (what must be equal) and
    ``last_name``."""
    rows = listings.distinct()
    # Only places with several people can hold a match.
    shared = rows.groupBy("place").agg(F.min("item").alias("_a"), F.max("item").alias("_b")).where("_a < _b").select("place")
    rows = rows.join(shared, "place", "left_semi")
    n = F.col("last_name")
    spots = F.sequence(F.lit(1), F.length(n))
    without = lambda i: F.concat(F.substring(n, F.lit(1), i - 1), F.substring(n, i + 1, F.length(n)))
    own = rows.select("item", "place", n.alias("key"), F.lit(0).alias("spot"))
    masked = rows.select("item", "place", F.explode(F.transform(spots, lambda i: F.struct(without(i).alias("key"), i.alias("spot")))).alias("m"))
    deleted = masked.select("item", "place", "m.key").distinct().join(
        own.select("place", "key").distinct(), ["place", "key"], "left_semi")
    keys = (own.unionByName(masked.select("item", "place", "m.key", "m.spot"))
            .unionByName(deleted.withColumn("spot", F.lit(0))))
    return keys.select("item", F.struct("place", "key", "spot").alias("link"))


def duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts that match others: ``contact_id``, ``group_id`` (the smallest
    contact of the group), ``contacts`` (its size) and ``accounts`` (distinct
    accounts that list any of them).

    Case and extra blanks don't matter, accents do.  A listing without first
    name, last name or street matches nothing.
    """
    listed = contacts.where("contact_id is not null")
    text = {c: plain_text(F.col(c)) for c in ("first_name", "last_name", *ADDRESS)}
    rows = listed.select(F.col("contact_id").alias("item"), F.struct(*[text[c].alias(c) for c in ("first_name", *ADDRESS)]).alias("place"),
                         text["last_name"].alias("last_name"))
    rows = rows.where("place.first_name <> '' and last_name <> '' and place.street_name <> ''")
    groups = connected_groups(name_keys(rows)).where("size > 1").select(F.col("item").alias("contact_id"), "group_id", F.col("size").alias("contacts"))
    accounts = (listed.select("contact_id", "accountno").join(groups, "contact_id").groupBy("group_id")
                .agg(F.countDistinct("accountno").alias("accounts")))
    return groups.join(accounts, "group_id").select("contact_id", "group_id", "contacts", "accounts")


def meeting_turnout(registrations: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per meeting year: registrations, distinct members, those who never came
    before, those with an active account now, and first and last registration."""
    active = contacts.where(F.col("account_status").isin(*MAILING_STATUSES)).select("memberno").distinct().withColumn("_active", F.lit(1))
    debut = registrations.groupBy("memberno").agg(F.min("meetingyear").alias("_debut"))
    members = (registrations.select("memberno", "meetingyear").distinct().join(debut, "memberno").join(active, "memberno", "left")
               .groupBy("meetingyear").agg(
                   F.count("*").alias("members"), F.count(F.when(F.col("_debut") == F.col("meetingyear"), 1)).alias("first_time"),
                   F.count("_active").alias("active_members")))
    totals = registrations.groupBy("meetingyear").agg(F.count("*").alias("registrations"), F.min("dts").alias("first_at"), F.max("dts").alias("last_at"))
    return totals.join(members, "meetingyear").select("meetingyear", "registrations", "members", "first_time", "active_members", "first_at", "last_at")


def duplicate_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of duplicate contacts in the whole contact list."""
    return duplicate_contacts(read_table(spark, root, "account_contacts"))


def meeting_turnout_job(spark: SparkSession, root: str) -> DataFrame:
    """Turnout of every annual meeting."""
    return meeting_turnout(read_table(spark, root, "member_annual_meeting"), read_table(spark, root, "account_contacts"))
