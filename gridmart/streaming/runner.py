"""Run a micro-batch transform over a file stream into a table.

Every stream here is a ``readStream`` over landed files, a transform applied
to each micro-batch with ``foreachBatch`` and a Parquet sink.  Each batch is
written to its own ``batch_id=N`` folder with overwrite, so a batch that
Spark retries after a failure replaces its own output instead of adding it
twice; together with the checkpoint this gives exactly-once output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from gridmart.sources.tables import SCHEMAS, table_path


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (those whose name
    matches the glob ``pattern``, if given), oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stream of source table ``name`` under ``root``, which is one Parquet file
    or a folder of them."""
    # Streams take a single file only through a glob; this one matches the name alone.
    return file_stream(spark, table_path(root, f"{{{name}}}"), SCHEMAS[name])


def run_batches(source: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
                name: str | None = None) -> None:
    """Apply ``each(batch, batch_id)`` to everything available now, then stop.

    Restarting with the same ``checkpoint`` resumes after the last committed
    batch; ``each`` must be idempotent per batch id.
    """
    writer = (source.writeStream.foreachBatch(each)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def batch_folder(sink: str, batch_id: int) -> str:
    """The folder one micro-batch writes (and overwrites when retried)."""
    return f"{sink.rstrip('/')}/batch_id={batch_id}"


def run_available(source: DataFrame, transform: Callable[[DataFrame, int], DataFrame], sink: str,
                  checkpoint: str, name: str | None = None) -> None:
    """Write ``transform(batch, batch_id)`` of every available batch to ``sink``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        transform(batch, batch_id).write.mode("overwrite").parquet(batch_folder(sink, batch_id))

    run_batches(source, each, checkpoint, name)


def read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All rows written so far (the batch folder column dropped)."""
    try:
        return spark.read.schema(schema).parquet(sink).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_batches_before(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows that batches ``0 .. batch_id - 1`` appended under ``root``.

    Tables grown by a stream keep each batch's rows in its own
    ``batch_id=N`` folder; a batch's prior state is the folders before it,
    so replaying a batch sees exactly what it saw the first time.  The
    ``batch_id`` filter prunes folders at planning time.
    """
    with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(with_batch).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.where(df["batch_id"] < batch_id).select(*schema.fieldNames())
