"""Pack tokenised documents into training sequences of fixed length.

Documents longer than a sequence fill whole sequences; what is left of them, and
all shorter documents, are packed uncut.  Their lengths, in steps of 16
tokens, make a histogram.  Column generation finds patterns of lengths that fill
a sequence: a linear program sets how often each pattern is used, its dual
prices tell what a length is worth, and a knapsack finds a better pattern until
there is none.  Rounded down, the plan is followed by giving every document a
rank among those of its length.  The few documents that rounding leaves over,
a number that doesn't grow with the data, are joined end to end and cut.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.llm.texts import map_blocks, read_table, stored

SEQUENCE_TOKENS = 2048
STEP = 16
_MEMO_WORDS = 500_000  # twice as many words at most are kept, 150 MB in a task


class _WordIds(dict):
    """Token ids of words, little-endian, looked up once per word: the
    tokenizers meant here treat white space as a border and drop it."""

    def __init__(self, definition: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer, self.older = Tokenizer.from_str(definition), {}

    def __missing__(self, word: bytes) -> bytes:
        out = self.older.get(word)
        if out is None:
            out = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= _MEMO_WORDS:  # words in use come back from the older ones
                self.older = dict(self)
                self.clear()
            self[word] = out
        return out


_memos: dict[str, _WordIds] = {}


def _memo(definition: str) -> _WordIds:
    """The ids known in this worker; they outlive its tasks."""
    if definition not in _memos:
        _memos.clear()
        _memos[definition] = _WordIds(definition)
    return _memos[definition]


def _tokenize(definition, end_id: int, length: int):
    end, size = np.array([end_id], "<u4").tobytes(), 4 * length

    def run(block: pa.RecordBatch) -> pa.RecordBatch:
        memo = _memo(definition.value)
        rows, starts, parts, totals = [], [], [], []
        for i, text in enumerate(block.column("text").cast(pa.binary()).to_pylist()):
            ids = b"".join([*map(memo.__getitem__, (text or b"").split()), end])
            for at in range(0, len(ids), size):
                rows.append(i)
                starts.append(at // 4)
                parts.append(ids[at:at + size])
                totals.append(len(ids) // 4)
        return pa.record_batch({"doc_id": block.column("doc_id").take(pa.array(rows, pa.int64())),
                                "start": pa.array(starts, pa.int64()), "ids": pa.array(parts, pa.binary()),
                                "doc_tokens": pa.array(totals, pa.int64())})
    return run


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How many items of each size to take for the highest total price."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = int(np.searchsorted(sizes, room, "right"))
        best[room], taken[room] = best[room - 1], -1
        if fits:
            values = prices[:fits] + best[room - sizes[:fits]]
            k = int(values.argmax())
            if values[k] > best[room]:
                best[room], taken[room] = values[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        k = taken[room]
        if k < 0:
            room -= 1
        else:
            pattern[k] += 1
            room -= int(sizes[k])
    return pattern


def cutting_patterns(demand: dict[int, int], capacity: int, rounds: int = 1500) -> list[tuple[dict[int, int], int]]:
    """Patterns ``{size: items}`` of total size ``capacity`` at most, each with
    a whole number of uses, that need about the fewest sequences and never more
    items than ``demand``."""
    sizes = np.array(sorted(k for k, n in demand.items() if n > 0), int)
    if not len(sizes):
        return []
    need = np.array([demand[k] for k in sizes.tolist()], float)
    patterns = np.diag(capacity // sizes).astype(float)  # a column for each pattern in use
    inverse = np.diag(1.0 / (capacity // sizes))
    for _ in range(rounds):
        prices = inverse.sum(axis=0)
        new = _best_pattern(prices, sizes, capacity)
        if (prices * new).sum() <= 1.001:  # then the plan is within 0.1 % of the best
            break
        uses, change = (inverse * need).sum(axis=1), (inverse * new).sum(axis=1)
        ratio = np.full(len(sizes), np.inf)
        np.divide(np.maximum(uses, 0), change, out=ratio, where=change > 1e-9)
        out = int(ratio.argmin())
        patterns[:, out] = new
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    uses = np.maximum(np.floor((inverse * need).sum(axis=1) + 1e-6), 0)
    while ((over := (patterns * uses).sum(axis=1) > need)).any():  # after rounding errors
        uses[np.flatnonzero(patterns[over.argmax()] * uses)[0]] -= 1
    return [({int(s): int(a) for s, a in zip(sizes, column) if a}, int(n)) for column, n in zip(patterns.T, uses) if n > 0]


def _cut_rest(rest: list[tuple[int, int]], length: int, sequence: int) -> list[tuple[int, int, int, int, int]]:
    """Join documents end to end and cut them into sequences; what doesn't fill
    the last one goes into sequences whose lengths are powers of two.
    Rows: piece, first token, tokens, sequence, offset."""
    left = sum(n for _, n in rest)
    out, room, offset = [], 0, 0
    for piece, n in rest:
        at = 0
        while at < n:
            if not room:
                room = length if left >= length else 1 << (left.bit_length() - 1)
                sequence, offset = sequence + 1, 0
            take = min(room, n - at)
            out.append((piece, at, take, sequence, offset))
            at, room, offset, left = at + take, room - take, offset + take, left - take
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all ``docs`` (``doc_id``, ``text``) in their sequences:
    ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``ids`` (little-endian 32-bit token ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  Every document ends with ``end_id``.

    A null or empty text has that one token.  Repeated rows are packed each.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    definition = spark.sparkContext.broadcast(open(tokenizer_path, encoding="utf-8").read())
    pieces = stored(map_blocks(docs, _tokenize(definition, end_id, length),
                               f"doc_id {kind}, start long, ids binary, doc_tokens long")
                    .withColumn("length", F.shiftright(F.octet_length("ids").cast("long"), 2))
                    .withColumn("piece", F.monotonically_increasing_id()), "tokens")

    size = F.ceil(F.col("length") / STEP).cast("int")
    short = pieces.where(F.col("length") < length).select("piece", "length", size.alias("size"),
                                                          F.shiftright("piece", 33).alias("part"))
    # Ranks by size: counted within a part, after the items of earlier parts.
    parts = short.groupBy("size", "part").agg(F.count("*").alias("n"))
    demand = dict(parts.groupBy("size").agg(F.sum("n")).collect())  # a row for each size at most
    before = F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n")
    ranked = (short.withColumn("rank", F.row_number().over(Window.partitionBy("size", "part").orderBy("piece")) - 1)
              .join(parts.select("size", "part", before.alias("before")), ["size", "part"])
              .select("piece", "length", "size", (F.col("rank") + F.col("before")).alias("rank")))
    plan, given, sequences = [], dict.fromkeys(demand, 0), 0
    for pattern, uses in cutting_patterns(demand, length // STEP):
        for item, each in pattern.items():
            plan.append((item, given[item], given[item] + each * uses, each, sequences))
            given[item] += each * uses
        sequences += uses
    plan = F.broadcast(spark.createDataFrame(plan, "size int, low long, high long, each long, first long"))
    placed = stored(ranked.join(plan, (ranked.size == plan.size) & F.col("rank").between(F.col("low"), F.col("high") - 1), "left")
                    .select("piece", "length", (F.col("first") + F.expr("(rank - low) div each")).alias("sequence_id")), "placed")
    whole = placed.where("sequence_id is not null").select(
        "piece", F.lit(0).cast("long").alias("cut"), F.col("length").alias("taken"), "sequence_id",
        (F.sum("length").over(Window.partitionBy("sequence_id").orderBy("piece")) - F.col("length")).alias("offset"))
    rest = sorted(tuple(r) for r in placed.where("sequence_id is null").select("piece", "length").collect())
    cuts = _cut_rest(rest, length, sequences)
    full_from = cuts[-1][3] + 1 if cuts else sequences + 1
    cuts = spark.createDataFrame(cuts, "piece long, cut long, taken long, sequence_id long, offset long")

    columns = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    full = pieces.where(F.col("length") == length).withColumn("sequence_id", F.col("piece") + full_from).withColumn(
        "offset", F.lit(0).cast("long"))
    packed = pieces.where(F.col("length") < length).join(whole.unionByName(cuts), "piece").select(
        "doc_id", (F.col("start") + F.col("cut")).alias("start"), F.col("taken").alias("length"),
        F.col("ids").substr((4 * F.col("cut") + 1).cast("int"), (4 * F.col("taken")).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", "offset")
    return full.select(*columns).unionByName(packed.select(*columns))


def pack_documents_job(spark, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document of ``documents`` lies, with the
    checksum of its token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, root, "documents"), path)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
