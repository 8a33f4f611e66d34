"""Several stored tables that change together.

Every write goes to a folder of its own, ``<table>/version=N``.  A commit is one
small table, ``commits/version=N``, that lists the folders which make up each
table.  Readers take the newest finished commit, so all changes of a run appear
at once; a run that stops before its commit leaves folders that nothing reads.

A table can grow by folders, so that a nightly run writes only its new rows, or be
replaced as a whole.  One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridmart.sources.versions import read_version, write_version

COMMIT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("version", T.IntegerType())])


class Warehouse:
    """The tables of one folder as of the newest commit when it was opened, with
    ``schemas`` for tables that don't exist yet.  Writes count after
    :meth:`commit`."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas
        self.parts: dict[str, list[int]] = {name: [] for name in schemas}
        for row in read_version(spark, f"{self.root}/commits", COMMIT_SCHEMA).collect():  # a row per write
            self.parts.setdefault(row["table_name"], []).append(row["version"])
        self.next = {name: list(parts) for name, parts in self.parts.items()}

    def _read(self, name: str, parts: list[int]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*(f"{self.root}/{name}/version={v}" for v in sorted(parts)))

    def read(self, name: str) -> DataFrame:
        """The table as committed."""
        return self._read(name, self.parts[name])

    def pending(self, name: str) -> DataFrame:
        """The table as the next commit will leave it."""
        return self._read(name, self.next[name])

    def _write(self, name: str, df: DataFrame) -> int:
        return write_version(df.select(*self.schemas[name].fieldNames()), f"{self.root}/{name}")

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df``; returns them as stored.  No rows, no part."""
        version = self._write(name, df)
        rows = self._read(name, [version])
        if not rows.isEmpty():
            self.next[name].append(version)
        return rows

    def replace(self, name: str, df: DataFrame) -> None:
        """Let ``df`` be the whole table."""
        self.next[name] = [self._write(name, df)]

    def commit(self) -> bool:
        """Make all writes visible together; False if nothing was written."""
        if self.next == self.parts:
            return False
        rows = [(name, v) for name, parts in self.next.items() for v in parts]
        write_version(self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1), f"{self.root}/commits")
        self.parts = {name: list(parts) for name, parts in self.next.items()}
        return True
