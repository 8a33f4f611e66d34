"""Readers for raw landed files and database tables.

Pages, captures and polls arrive as files before they are tables.  The
readers below turn such landings into the table shapes the pipelines take:

* weather history pages under ``<root>/station=<code>/page_date=<yyyy-mm-dd>/``,
  one text file per fetch, the file's modification time being the fetch time;
* firewall counter captures under ``<root>/host=<name>/``, one text file per
  capture named with its UTC minute ``yyyyMMddHHmm`` (``202001311405.txt``).

Each file is read whole (``wholetext``), so a page or capture of any length
is one row, and Spark splits the work by file.  Spark's file sources skip
zero-length files, so an empty fetch yields no row (it has no lines to load).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# File name stamp of a capture: its UTC minute.
CAPTURE_STAMP = r"([0-9]{12})"
CAPTURE_STAMP_FORMAT = "yyyyMMddHHmm"


def landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """``(station, page_date, fetched_at, body)`` for every page file under ``root``."""
    files = spark.read.schema("value string, station string, page_date date").text(root, wholetext=True)
    return files.select("station", "page_date",
                        F.col("_metadata.file_modification_time").alias("fetched_at"),
                        F.col("value").alias("body"))


def landed_captures(spark: SparkSession, root: str) -> DataFrame:
    """``(host, captured_at, capture)`` for every capture file under ``root``;
    files without a minute stamp in their name get a NULL time."""
    files = spark.read.schema("value string, host string").text(root, wholetext=True)
    stamp = F.regexp_extract(F.col("_metadata.file_name"), CAPTURE_STAMP, 1)
    return files.select("host",
                        F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit(CAPTURE_STAMP_FORMAT))
                        .alias("captured_at"),
                        F.col("value").alias("capture"))


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """A database table (or parenthesised query) read in ``partitions``
    parallel ranges of the numeric ``column`` between ``lower`` and
    ``upper``; filters applied afterwards are pushed into each range query.
    Connection details are always arguments."""
    if column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Insert the rows of ``df`` into a database table (for example the rows
    an insert-if-absent step returned as added)."""
    df.write.jdbc(url, table, mode="append", properties=properties)


def landed_page_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """:func:`landed_pages` as a stream: each new page file under ``root``
    arrives once, in modification order, whatever its page day."""
    reader = spark.readStream.schema("value string, station string, page_date date")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    files = reader.text(root, wholetext=True)
    return files.select("station", "page_date",
                        F.col("_metadata.file_modification_time").alias("fetched_at"),
                        F.col("value").alias("body"))
