"""Meter routes: the order in which readers walk, and who must be visited again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.operators.dictionary import dense_sequence
from gridmart.operators.rows import keep_last
from gridmart.sources.tables import read_table

# Days a meter may go unread.
MAX_DAYS_UNREAD = 35
# The day that the re-read job of the extracts is run for.
REREAD_DAY = dt.date(2016, 12, 20)


def current_routes(routes: DataFrame) -> DataFrame:
    """Each meter's last row of the route extract that names a meter, book and
    place in the book."""
    return keep_last(routes.dropna(subset=["meterno", "meter_book", "book_sequence"]), ["meterno"], ["row_seq"])


def overdue_meter_reads(routes: DataFrame, readings: DataFrame, as_of: dt.date, max_days: int = MAX_DAYS_UNREAD) -> DataFrame:
    """Meters on a route that were last read more than ``max_days`` days before
    ``as_of``, or never, with their ``stop`` in the book from 1.

    Stops come from one distributed sequence over all books, less where each book
    starts in it, so a large book isn't sorted in one task.
    """
    last = readings.where(F.col("reading_date") < F.lit(as_of)).groupBy("meterno").agg(F.max(F.to_date("reading_date")).alias("last_read"))
    overdue = (current_routes(routes).join(last, "meterno", "left")
               .withColumn("days_unread", F.datediff(F.lit(as_of), "last_read"))
               .where(F.col("last_read").isNull() | (F.col("days_unread") > max_days)))
    numbered = dense_sequence(overdue, ["meter_book", "book_sequence", "meterno"], "_seq")
    starts = numbered.groupBy("meter_book").agg(F.min("_seq").alias("_start"))
    return numbered.join(starts, "meter_book").select(
        "meterno", "meter_book", "book_sequence", "last_read", "days_unread", (F.col("_seq") - F.col("_start") + 1).alias("stop"))


def overdue_meter_reads_job(spark: SparkSession, root: str, as_of: dt.date = REREAD_DAY) -> DataFrame:
    """The re-read list of all routes."""
    return overdue_meter_reads(read_table(spark, root, "meter_routes"), read_table(spark, root, "meter_reading"), as_of)
