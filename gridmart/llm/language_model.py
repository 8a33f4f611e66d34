"""Score documents with a probabilistic suffix tree over words.

Tokens are the white-space separated words of a text, lower-cased, and one end.
The next token depends on the longest suffix of the tokens before it that the
tree retains, up to ``DEPTH`` of them.  A context is retained if it occurs often
enough to judge and describes its next tokens better than the context without
its first word.  Both are absolute measures, so the tree grows with the texts it
learns from.  What a context hasn't seen is estimated by the shorter one.  The
root is a unigram model with add-one smoothing, whose score is returned as well.

Runs of words are counted length by length, and only where both shorter runs in
them are frequent; a bit filter of bounded size tells tasks which may be.

The tree is a table of runs of tokens with a gain each: what the run adds to the
logarithm of a text's probability wherever it stands.  A run adds what its last
token gains by the words before it, and as a context what it leaves for tokens
it hasn't seen.  So the score of a text is the sum over its runs, in any order.
Tasks hold the most frequent runs and words; the others are joined by hash,
where none is frequent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.hash_index import HashCounts
from gridmart.llm.texts import WHITE_SPACE, blocks, map_blocks, mix, read_table, split_words, stored

DEPTH = 2  # words in the longest context
MIN_SEEN = 4  # occurrences of a token after its context
MIN_CONTEXT = 16  # occurrences
MIN_GAIN = 3.0  # nats saved over all occurrences of a context
SMOOTHING = 5.0
MAX_COMMON_WORDS = 2_000_000
MAX_COMMON_RUNS = 4_000_000  # 60 MB in a task; all others are joined
MAX_FILTER_BITS = 1 << 28
_KEEP = 4_000_000
_SCALE = 1 << 32  # for logarithms as whole numbers
_END = np.uint64(0x9E3779B97F4A7C15)
_MARK = np.uint64(255)  # keys of runs leave these bits free for a mark of a text


class KeyFilter:
    """A bit for each of many keys, their marks included.  Other keys may share
    a bit, so what passes is checked again by a join."""

    def __init__(self, keys: DataFrame):
        size = min(MAX_FILTER_BITS, 1 << (16 * keys.count() + 63).bit_length())
        slot = F.expr(f"(shiftrightunsigned(key, 8) ^ shiftleft(key & 255, 12)) & {size - 1}L")
        found = (keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow())
        self.words = np.zeros(size // 64, np.uint64)
        self.words[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys >> np.uint64(8)) ^ ((keys & _MARK) << np.uint64(12))
        word = self.words[((slot >> np.uint64(6)) & np.uint64(len(self.words) - 1)).astype(np.int64)]
        return (word >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and the end of each text, and the text of each."""
    words = split_words(texts, WHITE_SPACE)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], _END, np.uint64)
    tokens[np.arange(len(words.start)) + words.doc] = words.hashes()
    return tokens, np.repeat(np.arange(len(first) - 1), np.diff(first))


def _runs(tokens: np.ndarray, doc: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """All runs of ``length`` tokens within a text: their keys, those of each
    without its last and without its first token, and their texts."""
    keys = context = suffix = tokens
    for k in range(1, length):
        context, suffix = keys[:-1], keys[1:]
        keys = (mix(context) + tokens[k:]) & ~_MARK
    inside = doc[length - 1:] == doc[:len(keys)]
    return keys[inside], context[inside], suffix[inside], doc[:len(keys)][inside]


def _marks(tokens: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """One of 256 marks for each text, the same wherever the text is read."""
    return mix(np.add.reduceat(tokens, np.flatnonzero(np.diff(doc, prepend=-1)))) & _MARK if len(doc) else tokens


class _Tally:
    """Counts of keys, merged before they take much memory.  Keys that differ
    in nothing but ``mark`` are one, and the smallest mark stays."""

    def __init__(self, mark: np.uint64):
        self.mark, self.parts, self.size = mark, [], 0

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.append(True, (keys[1:] ^ keys[:-1]) & ~self.mark != 0)[:len(keys)])

    def add(self, keys: np.ndarray):
        keys = np.sort(keys)
        first = self._first(keys)
        self.parts.append((keys[first], np.diff(first, append=len(keys))))
        self.size += len(first)
        if self.size > _KEEP:
            self.merge()

    def merge(self):
        if len(self.parts) > 1:
            keys, counts = (np.concatenate(x) for x in zip(*self.parts))
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            first = self._first(keys)
            self.parts = [(keys[first], np.add.reduceat(counts, first) if len(first) else counts)]
        self.size = sum(len(k) for k, _ in self.parts)

    def rows(self):
        self.merge()
        for keys, counts in self.parts:
            yield from pa.table({"key": keys.view(np.int64), "n": counts}).to_batches(max_chunksize=100_000)
        self.parts, self.size = [], 0


def _count_tokens(texts: DataFrame) -> DataFrame:
    """``key`` and ``n`` of all tokens."""
    def count(batches):
        tally = _Tally(np.uint64(0))
        for block in blocks(batches):
            tally.add(_tokens(block.column("text"))[0])
            if tally.size > _KEEP:
                yield from tally.rows()
        yield from tally.rows()
    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _count_runs(texts: DataFrame, length: int, frequent) -> DataFrame:
    """``key`` and ``n`` of the runs of ``length`` tokens in which both runs one
    shorter pass the filter ``frequent``, and the ``mark`` of a text with each."""
    def count(batches):
        tally = _Tally(_MARK)
        for block in blocks(batches):
            tokens, doc = _tokens(block.column("text"))
            keys, context, suffix, at = _runs(tokens, doc, length)
            chosen = frequent.value.has(context) & frequent.value.has(suffix)
            tally.add(keys[chosen] | _marks(tokens, doc)[at[chosen]])
            if tally.size > _KEEP:
                yield from tally.rows()
        yield from tally.rows()
    return (texts.mapInArrow(count, "key long, n long").groupBy(F.col("key").bitwiseAND(-256).alias("key"))
            .agg(F.sum("n").alias("n"), F.min(F.col("key").bitwiseAND(255)).alias("mark")))


def _parts_of_runs(texts: DataFrame, length: int, wanted) -> DataFrame:
    """``key`` of the runs that pass the filter ``wanted``, with the keys of
    ``context`` (without the last token) and ``suffix`` (without the first).

    The filter holds each run with the mark of one text, so that not every task
    that meets a run reports it."""
    def find(batches):
        seen = np.zeros(0, np.uint64)
        for block in blocks(batches):
            tokens, doc = _tokens(block.column("text"))
            keys, context, suffix, at = _runs(tokens, doc, length)
            chosen = np.flatnonzero(wanted.value.has(keys | _marks(tokens, doc)[at]))
            keys, first = np.unique(keys[chosen], return_index=True)
            at = np.searchsorted(seen, keys)
            new = np.append(seen, _END)[at] != keys  # _END is no key of a run
            chosen = chosen[first[new]]
            yield pa.record_batch({"key": keys[new].view(np.int64), "context": context[chosen].view(np.int64),
                                   "suffix": suffix[chosen].view(np.int64)})
            seen = np.insert(seen, at[new], keys[new]) if len(seen) < _KEEP else keys
    return (texts.mapInArrow(find, "key long, context long, suffix long")
            .groupBy("key").agg(F.min("context").alias("context"), F.min("suffix").alias("suffix")))


@dataclass
class LanguageModel:
    """``vocabulary`` (``key``, ``n``) counts tokens, ``tree`` (``key``, ``n``,
    ``gain``) has the runs that change a score, in units of 1 / 2**32 nats."""

    vocabulary: DataFrame
    tree: DataFrame
    tokens: int
    distinct: int


def learn(texts: DataFrame) -> LanguageModel:
    """A model of the column ``text``; a null, empty or blank text has only its
    end.  The model's tables are stored, so it can score other texts later."""
    texts = texts.select("text")
    broadcast = texts.sparkSession.sparkContext.broadcast
    vocabulary = stored(_count_tokens(texts), "vocabulary")
    distinct, tokens = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    shorter = vocabulary.where(F.col("n") >= MIN_SEEN).withColumn("log", F.log((F.col("n") + 1) / (tokens + distinct + 1.0)))
    gains = []
    for length in range(2, DEPTH + 2):
        frequent = broadcast(KeyFilter(shorter))
        counts = stored(_count_runs(texts, length, frequent).where(F.col("n") >= MIN_SEEN), "runs")
        marked = broadcast(KeyFilter(counts.select(F.col("key").bitwiseOR(F.col("mark")).alias("key"))))
        runs = stored(
            counts.drop("mark").join(_parts_of_runs(texts, length, marked), "key")
            .join(shorter.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
            .join(shorter.select(F.col("key").alias("suffix"), F.col("log").alias("before")), "suffix").drop("suffix"), "contexts")
        seen = F.col("n") / (F.col("total") + SMOOTHING)
        contexts = (
            runs.groupBy("context").agg(F.max("total").alias("total"), F.sum("n").alias("kept"),
                                        F.sum(F.col("n") * (F.log(seen) - F.col("before"))).alias("saved"))
            .withColumn("rest", F.log((F.col("total") - F.col("kept") + SMOOTHING) / (F.col("total") + SMOOTHING)))
            .where((F.col("total") >= MIN_CONTEXT)
                   & (F.col("saved") + (F.col("total") - F.col("kept")) * F.col("rest") >= MIN_GAIN)))
        shorter = stored(
            runs.join(contexts.select("context", "rest"), "context", "left")
            .withColumn("log", F.coalesce(F.log(seen + F.exp(F.col("rest") + F.col("before"))), "before"))
            .select("key", "n", "log", (F.col("log") - F.col("before") - F.col("rest")).alias("gain")), "estimates")
        gains += [shorter.where(F.col("gain").isNotNull()).select("key", "n", "gain"),
                  contexts.select(F.col("context").alias("key"), F.col("total").alias("n"), F.col("rest").alias("gain"))]
    tree = gains[0]
    for more in gains[1:]:
        tree = tree.unionAll(more)
    tree = tree.groupBy("key").agg(F.max("n").alias("n"), F.round(F.sum("gain") * _SCALE).cast("long").alias("gain"))
    return LanguageModel(vocabulary, stored(tree, "tree"), tokens, distinct)


def _split_common(tree: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The most frequent rows, ``MAX_COMMON_RUNS`` at most, and the others."""
    often = F.floor(4 * F.log2("n"))
    least, rows = None, 0
    for level, n in sorted(tree.groupBy(often).count().collect(), reverse=True):  # 250 levels at most
        rows += n
        if rows > MAX_COMMON_RUNS:
            break
        least = level
    common = often >= least if least is not None else F.lit(False)
    return tree.where(common), tree.where(~common)


def _index(table: DataFrame, value: str) -> HashCounts:
    table = table.select("key", value).toArrow()
    return HashCounts(table.column("key").to_numpy().view(np.uint64), table.column(value).to_numpy())


def _lists(keys: np.ndarray, doc: np.ndarray, texts: int) -> pa.Array:
    order = np.argsort(doc, kind="stable")
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[order], np.arange(texts + 1)).astype(np.int32)),
                                    pa.array(keys[order].view(np.int64)))


def _scorer(model):
    def score(block: pa.RecordBatch) -> pa.Table:
        words, runs, present, joined = model.value
        tokens, doc = _tokens(block.column("text"))
        n, counts = len(block), words.get(tokens)
        rare, gain, others = counts == 0, np.zeros(n), []
        for length in range(1, DEPTH + 2):
            keys, _, _, at = _runs(tokens, doc, length)
            gains, held = np.zeros(len(keys), np.int64), np.flatnonzero(present.has(keys))
            gains[held] = runs.get(keys[held])
            gain += np.bincount(at, gains, n)
            other = (gains == 0) & joined.has(keys)
            others.append((keys[other], at[other]))
        return pa.table({
            **{c: block.column(c) for c in block.schema.names if c != "text"},
            "n_tokens": np.bincount(doc, minlength=n), "common": np.bincount(doc[~rare], minlength=n),
            "logs": np.bincount(doc, np.log10(counts + 1.0), n), "gain": gain,
            "rare": _lists(tokens[rare], doc[rare], n), "runs": _lists(*(np.concatenate(x) for x in zip(*others)), n)})
    return score


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``n_tokens``, ``n_known``
    (tokens the model has seen), ``train_tokens``, ``base_score`` (unigrams) and
    ``score`` (suffix tree), both log10 probabilities of the whole text."""
    least = model.tokens / MAX_COMMON_WORDS
    common, others = _split_common(model.tree)
    indexes = _index(model.vocabulary.where(F.col("n") >= least), "n"), _index(common, "gain"), KeyFilter(common), KeyFilter(others)
    own = [f for f in docs.schema if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in own),
                        "n_tokens long, common long, logs double, gain double, rare array<long>, runs array<long>"])
    scored = stored(map_blocks(docs, _scorer(docs.sparkSession.sparkContext.broadcast(indexes)), schema)
                    .withColumn("row", F.monotonically_increasing_id()), "scored")
    words = (scored.select("row", F.explode("rare").alias("key")).join(model.vocabulary.where(F.col("n") < least), "key")
             .groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1.0)).alias("more")))
    runs = (scored.select("row", F.explode("runs").alias("key")).join(others.select("key", F.col("gain").alias("other")), "key")
            .groupBy("row").agg(F.sum("other").alias("other")))
    base = (F.col("logs") + F.coalesce("more", F.lit(0.0))
            - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1.0)))
    return (scored.join(words, "row", "left").join(runs, "row", "left")
            .select(*(f"`{f.name}`" for f in own), "n_tokens", (F.col("common") + F.coalesce("found", F.lit(0))).alias("n_known"),
                    F.lit(model.tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (base + (F.col("gain") + F.coalesce("other", F.lit(0))) / (_SCALE * float(np.log(10)))).alias("score")))


def score_documents(docs: DataFrame, held_out) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) the scores of
    :func:`score_texts`, and ``held_out``.

    The model learns from the rows for which the column ``held_out`` is false or
    null.  A null, empty or blank text has only its end.  Repeated rows each
    count and each get a result.  Without training rows every token is unknown.
    """
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return score_texts(docs, learn(docs.where(~F.col("held_out"))))


def score_documents_job(spark, root: str) -> DataFrame:
    """Scores of all ``documents``, a seventh of which the model doesn't see."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_table(spark, root, "documents"), held_out)
