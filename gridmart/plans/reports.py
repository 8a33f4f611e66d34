"""Reports: the member mailing list and annual-meeting registrations.

Both are exports for people outside the warehouse, so their text form is
exact: the mailing list is a CSV file with a header, text quoted and numbers
bare, CRLF line ends; registrations are unquoted ``memberno,ISO-time`` lines.
Sorting is a global range-partitioned sort; the sorted order is carried as a
``rank`` column (a distributed sequence) so that it survives any later
shuffle and can be checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.functions.expressions import address_line, csv_quote, iso_timestamp, strip_text, zip_format
from gridmart.operators.dictionary import dense_sequence
from gridmart.sources.tables import read_table

# Account statuses that receive mail.
MAILING_STATUSES = ("Active", "Active Not Billed", "Not Final")
# Attribute holding an account's attention line.
ATTENTION_ATTRIBUTE = "Account Attention Line"
PRIMARY_CONTACT = "Primary Contact"
# Mailing list columns, in file order, as printed in the header.
MAILING_HEADER = ("Accountno", "Last Name", "First Name", "Middle Name", "Attn", "Address", "City",
                  "State", "Zip Code", "Rate Code", "Attention")
MAILING_COLUMNS = ["accountno", "last_name", "first_name", "middle_name", "attn", "address", "city",
                   "state", "zip_code", "rate_code", "attention"]


def attribute_lookup(attributes: DataFrame, name: str) -> DataFrame:
    """``(accountno, value)``: each account's greatest value of attribute ``name``."""
    return (attributes.where(F.col("name") == name)
            .groupBy("accountno").agg(F.max("value").alias("value")))


def split_name(name: Column) -> tuple[Column, Column, Column]:
    """Last, first and middle name from ``LAST, FIRST MIDDLE`` text; a name
    without a comma is all last name."""
    parts = F.split(name, ",", 2)
    last = strip_text(F.get(parts, 0))
    rest = F.split(strip_text(F.coalesce(F.get(parts, 1), F.lit(""))), r"\s+", 2)
    first = F.nullif(F.get(rest, 0), F.lit(""))
    middle = F.get(rest, 1)
    return last, first, middle


def mailing_list(rows: DataFrame, attributes: DataFrame | None = None,
                 statuses: Sequence[str] = MAILING_STATUSES) -> DataFrame:
    """The mailing list of the latest service snapshot.

    One row per active account and service location (an account with
    several meters appears once per meter, with that meter's rate); names
    come from the account's customer name, the address joins number, street,
    type and unit with single spaces (a missing part leaves a double space),
    nine-digit ZIPs print as ``12345-6789``.  Rows are sorted by last, first
    and middle name (NULLs last) and then stripped of outer white space.
    """
    latest = rows.agg(F.max("snapshot_date").alias("d")).first()["d"]
    snap = rows.where((F.col("snapshot_date") == F.lit(latest)) & F.col("acct_status").isin(list(statuses)))
    last, first, middle = split_name(F.col("customer_name"))
    out = snap.select(
        F.col("accountno").try_cast("long").alias("accountno"), last.alias("last_name"),
        first.alias("first_name"), middle.alias("middle_name"), F.lit(None).cast("string").alias("attn"),
        address_line(F.col("street_no"), F.col("street_name"), F.col("street_type"), F.col("unit")).alias("address"),
        "city", "state", zip_format(F.col("zip")).alias("zip_code"), "rate_code", "row_seq",
        F.col("accountno").alias("_acct_text"))
    if attributes is not None:
        att = attribute_lookup(attributes, ATTENTION_ATTRIBUTE).withColumnRenamed("accountno", "_acct_text")
        out = out.join(att, "_acct_text", "left").withColumnRenamed("value", "attention")
    else:
        out = out.withColumn("attention", F.lit(None).cast("string"))
    return _in_name_order(out, "row_seq")


def _in_name_order(out: DataFrame, *ties: str) -> DataFrame:
    order = [F.asc_nulls_last("last_name"), F.asc_nulls_last("first_name"), F.asc_nulls_last("middle_name"),
             *map(F.asc, ties)]
    ranked = dense_sequence(out, order, "rank")
    text = [c for c in MAILING_COLUMNS if c != "accountno"]
    return ranked.select("rank", "accountno", *[strip_text(F.col(c)).alias(c) for c in text])


def contact_mailing_list(contacts: DataFrame, rows: DataFrame, statuses: Sequence[str] = MAILING_STATUSES) -> DataFrame:
    """The mailing list by primary contact, in the form of :func:`mailing_list`.

    One row per active account, primary contact and meter, with the contact's
    name, attention name and mailing address and the account's attention line.
    An account without a primary contact is listed by the customer name and
    address of the latest service snapshot in ``rows``, which also stands in
    for a missing status.
    """
    address = ("street_no", "street_name", "street_type", "unit", "city", "state", "zip")
    names = ("last_name", "first_name", "middle_name", "attn")
    accounts = contacts.groupBy("accountno").agg(
        F.max("account_status").alias("status"), F.first("meters", ignorenulls=True).alias("meters"))
    primary = contacts.where(F.col("contact_code") == PRIMARY_CONTACT).select(
        "accountno", F.struct(*[F.nullif(strip_text(F.col(c)), F.lit("")).alias(c) for c in names], *address).alias("contact"))
    attributes = contacts.select("accountno", F.inline("attributes"))
    attention = attribute_lookup(attributes, ATTENTION_ATTRIBUTE).withColumnRenamed("value", "attention")

    latest = rows.agg(F.max("snapshot_date").alias("d")).first()["d"]
    last, first, middle = split_name(F.col("customer_name"))
    customer = F.struct(last.alias("last_name"), first.alias("first_name"), middle.alias("middle_name"),
                        F.lit(None).cast("string").alias("attn"), *address)
    served = (rows.where(F.col("snapshot_date") == F.lit(latest)).groupBy(F.col("accountno").alias("_text"))
              .agg(F.min_by(F.struct("acct_status", customer.alias("customer")), "row_seq").alias("served"),
                   F.collect_list(F.struct("rate_code")).alias("served_rates"))
              .withColumn("accountno", F.col("_text").try_cast("long")))
    rates = F.coalesce(F.transform("meters", lambda m: m.rate_code), F.transform("served_rates", lambda m: m.rate_code))
    listed = (accounts.join(served, "accountno", "full")
              .where(F.coalesce("status", "served.acct_status").isin(list(statuses)))
              .join(primary, "accountno", "left").join(attention, "accountno", "left")
              .select("accountno", "attention", F.coalesce("contact", "served.customer").alias("to"),
                      F.explode_outer(rates).alias("rate_code")))
    out = listed.select(
        "accountno", *[f"to.{c}" for c in names],
        address_line(F.col("to.street_no"), F.col("to.street_name"), F.col("to.street_type"), F.col("to.unit")).alias("address"),
        "to.city", "to.state", zip_format(F.col("to.zip")).alias("zip_code"), "rate_code", "attention")
    return _in_name_order(out, "accountno", "rate_code", "address")


def csv_report_lines(df: DataFrame, columns: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """``(rank, line)``: text fields quoted (NULL as ``""``, inner quotes
    doubled), numeric fields bare."""
    empty = F.lit('""')
    fields = [F.coalesce(F.col(c).cast("string"), empty) if c in numeric
              else F.when(F.col(c).isNull(), empty).otherwise(csv_quote(F.col(c)))
              for c in columns]
    return df.select("rank", F.concat_ws(",", *fields).alias("line"))


def mailing_list_lines(mailing: DataFrame) -> DataFrame:
    """The mailing list as CSV lines, with the header as rank 0."""
    lines = csv_report_lines(mailing, MAILING_COLUMNS, ["accountno"])
    header = mailing.sparkSession.createDataFrame(
        [(0, ",".join(f'"{h}"' for h in MAILING_HEADER))], "rank long, line string")
    return header.unionByName(lines)


def write_lines(lines: DataFrame, path: str, line_sep: str) -> None:
    """Write ``(rank, line)`` rows as one text file in rank order."""
    (lines.repartitionByRange(1, "rank").sortWithinPartitions("rank").select("line")
     .write.mode("errorifexists").option("lineSep", line_sep).text(path))


def meeting_registrations(registrations: DataFrame, year: int) -> DataFrame:
    """``(rank, memberno, regtime, line)`` for one meeting year in time
    order; ``line`` is ``memberno,ISO-time`` (``T`` separator, a fraction only
    when it is not zero, ``None`` for a missing time)."""
    one = registrations.where(F.col("meetingyear") == year)
    ranked = dense_sequence(one, [F.asc_nulls_last("dts"), F.asc("memberno")], "rank")
    iso = F.coalesce(iso_timestamp(F.col("dts")), F.lit("None"))
    return ranked.select("rank", "memberno", F.col("dts").alias("regtime"),
                         F.concat_ws(",", F.coalesce(F.col("memberno").cast("string"), F.lit("None")), iso)
                         .alias("line"))


def mailing_list_export_job(spark: SparkSession, root: str) -> DataFrame:
    """The mailing list of the account contacts under ``root`` as CSV lines."""
    contacts = spark.read.parquet(f"{root.rstrip('/')}/account_contacts.parquet")
    return mailing_list_lines(contact_mailing_list(contacts, read_table(spark, root, "service_rows")))


def meeting_registration_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Registrations for the latest annual meeting under ``root``."""
    registrations = spark.read.parquet(f"{root.rstrip('/')}/member_annual_meeting.parquet")
    year = registrations.agg(F.max("meetingyear")).first()[0]
    return meeting_registrations(registrations, year)
