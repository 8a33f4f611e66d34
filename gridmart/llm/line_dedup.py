"""Drop lines that many documents share.

Lines are counted by hash, once per document.  Those in enough documents go
into shards, each a minimal perfect hash with fingerprints and counts, and
documents look their lines up there instead of being joined with them.  The
shards are sent to the tasks in groups of bounded size; normally one group holds
them all, and every further group costs another pass over the documents.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.llm.hash_index import HashCounts
from gridmart.llm.texts import (
    WHITE_SPACE, characters, count_in, map_blocks, read_table, span_hashes, split_lines, split_words, stored)

MIN_DOCUMENTS = 10
MIN_CHARACTERS = 1
SHARD_LINES = 500_000
GROUP_SHARDS = 16  # at most about 100 MB in a task


def _line_keys(texts: pa.Array, min_characters: int):
    """Lines of the texts, the hash of each line without outer white space and
    in lower case, and whether it is long enough to be dropped."""
    words = split_words(texts, WHITE_SPACE)
    start, end, first = split_lines(words)
    a, b = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    some = b > a
    low = np.where(some, np.append(words.start, 0)[a], 0)
    high = np.where(some, np.append(words.end, 0)[b - 1], 0)
    long = some & (count_in(characters(words.data), low, high) >= min_characters)
    return words, start, end, first, span_hashes(words.data, low, high), long


def _count_lines(min_characters: int):
    def count(block: pa.RecordBatch) -> pa.RecordBatch:
        _, _, _, first, keys, long = _line_keys(block.column("text"), min_characters)
        found = [np.unique(keys[a:b][long[a:b]]) for a, b in zip(first[:-1], first[1:])]
        keys, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.record_batch({"line": keys.view(np.int64), "n": n})
    return count


def _build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    index = HashCounts(rows.column("line").to_numpy().view(np.uint64), rows.column("n").to_numpy())
    return pa.table({"shard": [key[0].as_py()], "payload": pa.array([pickle.dumps(index)], pa.binary())})


def _drop_lines(shards, n_shards: int, min_characters: int, add: bool):
    def drop(block: pa.RecordBatch) -> pa.RecordBatch:
        words, start, end, first, keys, long = _line_keys(block.column("text"), min_characters)
        gone, shard = np.zeros(len(keys), bool), (keys.view(np.int64) & ((1 << 63) - 1)) % n_shards
        for k, index in shards.value.items():
            mine = np.flatnonzero(long & (shard == k))
            gone[mine] = index.get(keys[mine]) > 0
        texts, data = block.column("text").to_pylist(), words.data.tobytes()
        dropped = np.add.reduceat(gone, first[:-1], dtype=np.int64) if len(texts) else np.zeros(0, np.int64)
        for i in np.flatnonzero(dropped):
            stay = first[i] + np.flatnonzero(~gone[first[i]:first[i + 1]])
            texts[i] = b"\n".join(data[a:b] for a, b in zip(start[stay], end[stay])).decode()
        out = {name: block.column(name) for name in block.schema.names} | {"text": pa.array(texts, pa.string())}
        lines = np.diff(first)
        if add:  # an earlier pass has counted all lines
            out["n_dropped"] = pa.array(dropped + block.column("n_dropped").to_numpy())
        else:
            out |= {"n_lines": pa.array(lines), "n_dropped": pa.array(dropped)}
        return pa.record_batch(out)
    return drop


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """``docs`` with the lines dropped from ``text`` that at least
    ``min_documents`` rows hold, compared without outer white space and with
    A-Z lower-cased, and with the columns ``n_lines`` and ``n_dropped``, which
    replace columns of these names.

    Null stays null and counts as one empty line, like an empty text.  Blank
    lines are never dropped.  A text that loses all lines becomes empty.
    Repeated rows count as that many documents.
    """
    out = docs.drop("n_lines", "n_dropped")
    frequent = stored(map_blocks(docs.select("text"), _count_lines(min_characters), "line long, n long")
                      .groupBy("line").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents), "lines")
    n_shards = frequent.count() // SHARD_LINES + 1
    shard = F.col("line").bitwiseAND(F.lit((1 << 63) - 1)) % n_shards
    index = stored(frequent.withColumn("shard", shard).groupBy("shard").applyInArrow(
        _build_shard, "shard long, payload binary"), "line-index")
    schema = T.StructType([*out.schema, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    for low in range(0, n_shards, GROUP_SHARDS):
        rows = index.where(F.col("shard").between(low, low + GROUP_SHARDS - 1)).collect()
        group = docs.sparkSession.sparkContext.broadcast({r.shard: pickle.loads(r.payload) for r in rows})
        out = map_blocks(out if low == 0 else stored(out, "pass"),
                         _drop_lines(group, n_shards, min_characters, low > 0), schema)
    return out


def drop_shared_lines_job(spark, root: str) -> DataFrame:
    """Per document of the ``documents`` table: lines, dropped lines and the
    digest of the text that is left."""
    return drop_shared_lines(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
