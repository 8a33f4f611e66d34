"""Versioned Parquet tables.

Plain Parquet has no ``MERGE``, and overwriting a path that is being read
fails, so every load writes the next state of a table to a new
``version=N`` folder.  Readers take the largest version.  One writer per
table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _version_folders(spark: SparkSession, table_root: str) -> dict[int, bool]:
    """Number of each ``version=N`` folder and whether its write was completed,
    from the storage's listing; an empty version has no rows to tell of it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(table_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    found = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("version=") and name[8:].isdigit():
            found[int(name[8:])] = fs.exists(hadoop.Path(status.getPath(), "_SUCCESS"))
    return found


def latest_version(spark: SparkSession, table_root: str) -> int | None:
    """The largest completed version under ``table_root`` (None if there is none)."""
    return max((v for v, done in _version_folders(spark, table_root).items() if done), default=None)


def write_version(df: DataFrame, table_root: str, version: int | None = None) -> int:
    """Write ``df`` as a new version of the table and return its number.

    A folder that a failed write left keeps its number and is never read.
    """
    if version is None:
        version = max(_version_folders(df.sparkSession, table_root), default=0) + 1
    df.write.mode("errorifexists").parquet(f"{table_root.rstrip('/')}/version={version}")
    return version


def read_version(spark: SparkSession, table_root: str, schema: T.StructType,
                 version: int | None = None) -> DataFrame:
    """Read one version (default the latest); an absent table reads as empty."""
    if version is None:
        version = latest_version(spark, table_root)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_root.rstrip('/')}/version={version}")
