"""A Spark sink that writes each row as a file of its own, under a given name.

Receivers of outage summaries and counter lines expect one document per file.
Spark's own file sinks name files themselves, so this is a data source: every task
writes its rows under temporary names and moves each file to its final name when it
is complete.  A task that runs again after a failure replaces its files by the same
ones, so readers never see half a file or a second copy.  ``_SUCCESS`` appears when
all tasks are done.

The folder may be local, or in any store that pyarrow's file systems reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

FORMAT = "document_files"


@dataclass
class Written(WriterCommitMessage):
    files: int


class DocumentWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def _open(self) -> tuple[fs.FileSystem, str]:
        if "://" in self.path or self.path.startswith("file:"):
            store, folder = fs.FileSystem.from_uri(self.path)
        else:
            store, folder = fs.LocalFileSystem(), self.path
        store.create_dir(folder, recursive=True)
        return store, folder.rstrip("/")

    def write(self, iterator: Iterator) -> Written:
        store, folder = self._open()
        files = 0
        for name, document in iterator:
            if not name or "/" in name or name.startswith(("_", ".")):
                raise ValueError(f"not a file name: {name!r}")
            unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(unfinished) as out:
                out.write((document or "").encode())
            store.move(unfinished, f"{folder}/{name}")
            files += 1
        return Written(files)

    def commit(self, messages: list) -> None:
        store, folder = self._open()
        store.open_output_stream(f"{folder}/_SUCCESS").close()

    def abort(self, messages: list) -> None:
        """Finished files stay; the next run replaces them."""


class DocumentFiles(DataSource):
    """``save(path)`` for rows of a ``name`` and a ``document``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> DocumentWriter:
        return DocumentWriter(self.options["path"])


def write_documents(documents: DataFrame, path: str) -> None:
    """Write each row of ``documents`` (``name``, ``document``) as a file below
    ``path``.  Names must be unique; a NULL document is an empty file."""
    documents.sparkSession.dataSource.register(DocumentFiles)
    rows = documents.select(documents["name"].cast("string"), documents["document"].cast("string"))
    rows.write.format(FORMAT).mode("append").save(path)
