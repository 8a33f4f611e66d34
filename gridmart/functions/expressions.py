"""Scalar column expressions.

All are built-in Spark expressions, so they run inside whole-stage codegen;
none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_day(ts: Column) -> Column:
    """The calendar day of a timestamp: the time of day is dropped."""
    return F.to_date(ts)


def days_between(end: Column, start: Column) -> Column:
    """Whole days between the calendar days of two timestamps."""
    return F.datediff(F.to_date(end), F.to_date(start))


def floor_long(x: Column) -> Column:
    """``FLOOR`` of a decimal quantity as a 64-bit integer."""
    return F.floor(x).cast("long")


def iso_timestamp(ts: Column) -> Column:
    """ISO text with a ``T``; six fraction digits only when the fraction is
    non-zero (``2016-03-04T09:05:00`` or ``2016-03-04T09:05:00.120000``)."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.when(F.date_format(ts, "SSSSSS") == "000000", whole).otherwise(frac)


def sentinel_to_double(text: Column, sentinel: str | None) -> Column:
    """A feed field as a double, where its own sentinel text means 0."""
    value = text.try_cast("double")
    if sentinel is None:
        return value
    return F.when(text == sentinel, F.lit(0.0)).otherwise(value)


DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def address_line(*parts: Column) -> Column:
    """Parts joined by single spaces, a NULL part acting as empty text, so a
    missing middle part leaves a double space."""
    return F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts])


def strip_text(text: Column) -> Column:
    """Outer white space removed, Unicode white space included (``trim``
    only removes spaces)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def zip_split(zip_: Column, zip4: Column) -> tuple[Column, Column]:
    """With nine or more characters, ZIP becomes its first five and ZIP+4 the
    next four characters, whatever they are; otherwise both stay."""
    long_zip = F.length(zip_) >= 9
    return (F.when(long_zip, F.substring(zip_, 1, 5)).otherwise(zip_),
            F.when(long_zip, F.substring(zip_, 6, 4)).otherwise(zip4))


def zip_format(zip_: Column) -> Column:
    """Nine digits printed as ``12345-6789``; anything else as given."""
    return F.regexp_replace(zip_, r"^([0-9]{5})([0-9]{4})$", "$1-$2")


def feed_key(station: Column, day: Column) -> Column:
    """Feed page key: upper-cased station, then unpadded year/month/day."""
    return F.format_string("%s/%d/%d/%d", F.upper(station), F.year(day), F.month(day),
                           F.dayofmonth(day))


def snapshot_label(ts: Column) -> Column:
    """Counter line time label: zero-padded date, unpadded hour and minute
    (``2016/03/04 9:5``), in the session zone (UTC)."""
    return F.date_format(ts, "yyyy/MM/dd H:m")


def csv_quote(text: Column) -> Column:
    """A CSV field: NULL stays empty and unquoted; any other value, '' too, is
    double-quoted with inner quotes doubled."""
    return F.when(text.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')))


def xml_escape(text: str) -> str:
    """Escape a literal for XML text content (used on configured names)."""
    return (text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
            .replace('"', "&quot;").replace("'", "&apos;"))
