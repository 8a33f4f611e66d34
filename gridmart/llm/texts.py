"""Words of many texts at once, as numpy arrays, for code that runs in tasks.

Arrow hands a task a batch of texts as one buffer.  The functions here split
that buffer into words, hash every word and hash runs of words without a
Python loop over words.  Batches are cut into blocks of bounded size first, so
the arrays stay small whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from gridmart.session import scratch_path

BLOCK_BYTES = 2 << 20

_U64 = np.uint64


def _table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


# Bytes that end a word: white space, or every ASCII byte but letters and digits.
WHITE_SPACE = _table(b" \t\n\v\f\r")
NOT_ALPHANUMERIC = _table(bytes(b for b in range(128) if not chr(b).isalnum()))

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
_STEP = _U64(0x9E3779B97F4A7C13)
_UNSTEP = _U64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return x ^ (x >> _U64(32))


_BYTE_HASH = mix(np.arange(1, 257, dtype=_U64) * _U64(0xA0761D6478BD642F))
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = np.cumprod(np.concatenate([np.ones(1, _U64), np.full(max(n, BLOCK_BYTES), base)]), dtype=_U64)
        if n <= 2 * BLOCK_BYTES:  # what one very long text needs isn't kept
            _powers[name] = have
    return have[:n]


@dataclass
class Words:
    """Words in order of appearance; ``first`` has each text's first word and
    one entry more, so text ``d`` owns ``first[d]:first[d + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    bounds: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, fold: bool = True) -> np.ndarray:
        """64-bit hash of each word, A-Z taken as a-z if ``fold``."""
        return span_hashes(self.data, self.start, self.end, fold)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit hashes of the byte spans ``start:end``, A-Z taken as a-z if ``fold``."""
    sums = np.zeros(len(data) + 1, _U64)
    values = (_BYTE_HASH[FOLD] if fold else _BYTE_HASH)[data]
    np.cumsum(values * _power("up", _STEP, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power("down", _UNSTEP, len(data) + 1)[start])


def count_in(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many bytes of each span ``start:end`` are flagged."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[end] - sums[start]


def characters(data: np.ndarray) -> np.ndarray:
    """Flags the first byte of each UTF-8 character."""
    return (data & 0xC0) != 0x80


def split_lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every line of the texts, and each text's first
    line; an empty text has one empty line."""
    breaks = np.flatnonzero(words.data == 10)
    first = np.searchsorted(breaks, words.bounds) + np.arange(len(words.bounds))
    start = np.empty(first[-1], np.int64)
    end = np.empty(first[-1], np.int64)
    after = np.ones(first[-1] + 1, bool)
    after[first] = False
    start[first[:-1]] = words.bounds[:-1]
    start[after[:-1]] = breaks + 1
    end[first[1:] - 1] = words.bounds[1:]
    end[after[1:]] = breaks
    return start, end, first


def split_words(texts: pa.Array, separators: np.ndarray) -> Words:
    """The maximal runs of bytes that aren't ``separators`` in each text; a
    null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
    bounds = offsets - low if len(texts) else np.zeros(1, np.int64)
    inside = ~separators[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    start[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(start)
    return Words(data, starts, np.flatnonzero(end) + 1, np.searchsorted(starts, bounds), bounds)


def run_hashes(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive words within a text, and
    the first word of each.  A text with fewer words, but some, has one run:
    all its words."""
    n = len(hashes)
    index, last = np.arange(n), np.repeat(words.first[1:], np.diff(words.first))
    total = np.zeros(n, _U64)
    for k in range(min(length, n)):
        part = mix(hashes[k:] + _U64(k * 2 + 1))
        total[:n - k] += np.where(index[k:] < last[:n - k], part, _U64(0))
    whole = (index + length <= last) | (index == np.repeat(words.first[:-1], np.diff(words.first)))
    return mix(total[whole]), index[whole]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in slices with about ``BLOCK_BYTES`` of ``column`` at most;
    a longer text is alone in its slice."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def map_blocks(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table | None],
               schema: str, column: str = "text") -> DataFrame:
    """``function`` applied to bounded slices of ``df`` (see :func:`blocks`)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, column):
            out = function(block)
            yield from out.to_batches() if isinstance(out, pa.Table) else [out] if out is not None else []

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared scratch folder and read
    back, so later steps neither repeat its work nor lose it with an executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
