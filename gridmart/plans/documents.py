"""Bill documents: files of a landing folder into a document table.

The table only grows.  A file is stored if its name is new or if its size or
modification time differs from the copy stored last, the test a file mirror uses;
a file that leaves the landing folder stays in the table.  The test needs names,
sizes and times only, which Parquet reads without the bodies beside them, so a run
that finds nothing new reads no body and writes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.operators.merge import file_changes
from gridmart.operators.rows import keep_last
from gridmart.plans.consumption import POWER_BILL_PREFIX
from gridmart.session import cut_lineage, scratch_path
from gridmart.sources.tables import read_table
from gridmart.sources.warehouse import Warehouse

DOCUMENTS = "documents"
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("length", T.LongType()),
    T.StructField("modificationTime", T.TimestampType()), T.StructField("run", T.IntegerType()), T.StructField("content", T.BinaryType()),
])


def document_store(spark: SparkSession, root: str) -> Warehouse:
    """The document table below the folder ``root``: a row per file and change,
    ``run`` counting the ingests that stored something."""
    return Warehouse(spark, root, {DOCUMENTS: DOCUMENT_SCHEMA})


def landing_folder(spark: SparkSession, landing: str, pattern: str = "*") -> DataFrame:
    """The files under ``landing`` (all depths) matching the glob ``pattern``, in
    the form that :func:`ingest_documents` takes; ``name`` is the path below
    ``landing``.  Bodies are read only where ``content`` is used."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(landing))
    folder = re.sub("^[a-zA-Z][a-zA-Z0-9+.-]*:", "", landing).rstrip("/")
    return files.select(F.regexp_extract("path", re.escape(folder) + "/(.*)$", 1).alias("name"), "length", "modificationTime",
                        "content", F.col("path").alias("file"), F.col("modificationTime").alias("seen_at"))


def landed_bills(files: DataFrame) -> DataFrame:
    """The power bills of the ``landing_files`` table in the same form."""
    return files.where(F.col("name").startswith(POWER_BILL_PREFIX)).select(
        "name", F.col("size").alias("length"), F.col("modified_at").alias("modificationTime"), F.col("body").cast("binary").alias("content"),
        F.col("file_id").alias("file"), F.col("pulled_at").alias("seen_at"))


def ingest_documents(store: Warehouse, landed: DataFrame) -> DataFrame:
    """Store the new and changed files of ``landed``; returns each file's name,
    length, modification time and ``change`` (``new``, ``changed`` or
    ``unchanged``).

    ``landed`` has a row per file found (``file`` identifies it), with ``content``
    and ``seen_at``; of rows with one name the one seen last counts.
    """
    stored = store.read(DOCUMENTS).drop("content")
    run = (stored.agg(F.max("run")).first()[0] or 0) + 1
    found = keep_last(landed.select("name", "length", "modificationTime", "file", "seen_at"), ["name"], ["seen_at", "file"])
    changes = cut_lineage(file_changes(keep_last(stored, ["name"], ["run"]), found))
    fresh = changes.where("change <> 'unchanged'")
    oldest = fresh.agg(F.min("modificationTime")).first()[0]
    if oldest is not None:
        # The time lets the scan skip files; the ids pick the right ones.
        bodies = landed.where(F.col("modificationTime") >= F.lit(oldest)).join(fresh.select("file"), "file", "left_semi")
        store.append(DOCUMENTS, bodies.withColumn("run", F.lit(run)))
        store.commit()
    return changes.select("name", "length", "modificationTime", "change")


def bill_document_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """The power bills under ``root`` in a new document table, without bodies."""
    store = document_store(spark, scratch_path(spark, "documents"))
    ingest_documents(store, landed_bills(read_table(spark, root, "landing_files")))
    return store.read(DOCUMENTS).drop("content")
