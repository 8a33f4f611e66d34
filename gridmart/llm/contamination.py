"""Find and remove passages of benchmark items in documents.

The items' words form one suffix automaton.  Streaming a document through it
gives, at every word, the longest run ending there that occurs in some item.  A
run of at least ten words, or a whole shorter item, contaminates its words.

Only stretches of a document whose three-word runs all occur in items go
through the automaton, which loses nothing: every longer match lies in one.
Items are split over several automata if they are many; each costs a pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.llm.texts import NOT_ALPHANUMERIC, map_blocks, read_table, run_hashes, split_words, stored

WINDOW_WORDS = 10
MAX_COVERAGE = 0.5
AUTOMATON_CHARACTERS = 4_000_000


class ItemAutomaton:
    """Suffix automaton of word sequences that knows the items of each state."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int):
        self.window = window
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = []
        for _, words in items:
            state = 0
            for word in words:
                state = self._append(state, word)
            ends.append(state)
        #: items that contain a state's runs; items shorter than a window that end a state's longest run
        self.items: list[set] = [set() for _ in self.step]
        self.short: list[list] = [[] for _ in self.step]
        for (name, words), end in zip(items, ends):
            if 0 < len(words) < window:
                self.short[end].append(name)
            state = 0
            for word in words:
                state = self.step[state][word]
                up = state
                while up > 0 and name not in self.items[up]:
                    self.items[up].add(name)
                    up = self.link[up]

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.step) - 1

    def _append(self, last: int, word: int) -> int:
        """The state of the run that ends in ``last`` and goes on with ``word``."""
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.step[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """A state of its own for the shorter runs of ``known``."""
        part = self._state(self.length[last] + 1, dict(self.step[known]), self.link[known])
        self.link[known] = part
        while last >= 0 and self.step[last].get(word) == known:
            self.step[last][word] = part
            last = self.link[last]
        return part

    def matches(self, words: list[int]):
        """``(start, end, items)`` of contaminating runs, by end."""
        state = length = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.step[state]:
                continue
            state, length = self.step[state][word], length + 1
            up, above = state, length
            if length >= self.window:
                while self.length[self.link[up]] >= self.window:
                    up = self.link[up]
                yield at - length, at, self.items[up]
            while up > 0:  # whole short items that end here
                if self.short[up] and self.length[up] <= above:
                    yield at - self.length[up], at, self.short[up]
                up = self.link[up]


def _scanner(items: list[tuple[str | None, str | None]], window: int, more: bool, add: bool):
    """A function that marks the words of a block which ``items`` contaminate,
    ``add``-ing to marks it has, and, unless ``more`` items follow, removes them."""
    built: list = []

    def build():
        words = split_words(pa.array([t for _, t in items], pa.string()), NOT_ALPHANUMERIC)
        hashes, sizes = words.hashes(), np.diff(words.first)
        seed = int(min(3, sizes[sizes > 0].min(initial=3)))
        lists = [hashes[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:])]
        seeds = np.unique(run_hashes(words, hashes, seed)[0])
        maybe = np.zeros(1 << 22, bool)
        maybe[(seeds & np.uint64((1 << 22) - 1)).astype(np.int64)] = True
        built.extend([ItemAutomaton([(n, w) for (n, _), w in zip(items, lists)], window), seed, seeds, maybe])

    def scan(block: pa.RecordBatch) -> pa.RecordBatch:
        if not built:
            build()
        automaton, seed, seeds, maybe = built
        words = split_words(block.column("text"), NOT_ALPHANUMERIC)
        hashes, doc = words.hashes(), words.doc
        runs, at = run_hashes(words, hashes, seed)
        here = np.flatnonzero(maybe[(runs & np.uint64((1 << 22) - 1)).astype(np.int64)])
        at = at[here[np.isin(runs[here], seeds)]]
        hit = np.zeros(len(doc), bool)
        found = [set(x or ()) for x in block.column("items").to_pylist()] if add else [set() for _ in range(len(block))]
        if add:
            for i, marks in enumerate(block.column("marks").to_pylist()):
                hit[words.first[i]:words.first[i + 1]] = np.frombuffer(marks, bool)
        cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(doc[at]) != 0)) + 1
        for stretch in np.split(at, cut) if len(at) else ():
            low = stretch[0]
            for a, b, names in automaton.matches(hashes[low:stretch[-1] + seed].tolist()):
                hit[low + a:low + b] = True
                found[doc[low]].update(names)
        out = {name: block.column(name) for name in block.schema.names} | {
            "items": pa.array([sorted(x - {None}) for x in found], pa.list_(pa.string()))}
        if more:
            marks = [hit[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
            return pa.record_batch(out | {"marks": pa.array(marks, pa.binary())})
        out.pop("marks", None)
        n, n_hit = np.diff(words.first), np.bincount(doc[hit], minlength=len(block))
        texts, data = block.column("text").to_pylist(), words.data.tobytes()
        for i in np.flatnonzero(n_hit):
            mine = np.append(False, np.append(hit[words.first[i]:words.first[i + 1]], False))
            edges = np.flatnonzero(np.diff(mine)).reshape(-1, 2) + words.first[i]
            keep = [words.bounds[i], *np.column_stack([words.start[edges[:, 0]], words.end[edges[:, 1] - 1]]).ravel(),
                    words.bounds[i + 1]]
            texts[i] = b"".join(data[a:b] for a, b in zip(keep[::2], keep[1::2])).decode()
        return pa.record_batch({**out, "text": pa.array(texts, pa.string()), "n_words": n, "n_hit": n_hit,
                                "contaminated": n_hit > 0})
    return scan


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the contaminated words of ``text``, and with ``n_words``
    and ``n_hit`` (before removal), ``items`` (sorted ids of items found, as
    strings) and ``contaminated``, which replace columns of these names.

    ``benchmark`` has ``item_id`` and ``text``.  Items without words match
    nothing; items without an id contaminate but are not listed; repeated items
    count once.  Null stays null and has no words.
    """
    docs = docs.drop("n_words", "n_hit", "items", "contaminated", "marks")
    groups, size = [[]], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        if size > AUTOMATON_CHARACTERS:
            groups.append([])
            size = 0
        groups[-1].append(tuple(row))
        size += len(row.text or "")
    text, found = docs.schema, [T.StructField("items", T.ArrayType(T.StringType()))]
    last = [*(T.StructField(k, T.LongType()) for k in ("n_words", "n_hit")), T.StructField("contaminated", T.BooleanType())]
    out = docs
    for k, items in enumerate(groups):
        more = k < len(groups) - 1
        schema = T.StructType([*text, *found, *([T.StructField("marks", T.BinaryType())] if more else last)])
        out = map_blocks(stored(out, "marks") if k else out, _scanner(items, window, more, k > 0), schema)
    return out


def find_benchmark_passages_job(spark, root: str) -> DataFrame:
    """Contamination of every document of ``documents`` by ``benchmark`` items."""
    found = remove_benchmark_passages(read_table(spark, root, "documents").select("doc_id", "text"),
                                      read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
