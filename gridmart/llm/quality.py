"""Quality filtering by weak supervision.

Rules look at counts of a text and vote good or bad, or abstain.  None is
trusted as it stands: expectation maximisation estimates from their agreement
over all documents how often each rule is right about good and about bad texts.
A document is kept if its posterior probability of being good is at least one
half, and if it has enough words and little enough repetition.

Votes depend on a document only through one of a few thousand vote patterns, so
the estimation works on pattern counts, however many documents there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.llm.texts import (
    WHITE_SPACE, characters, count_in, map_blocks, mix, read_table, run_hashes, span_hashes, split_lines, split_words)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_FROM = 0.5

#: Name of each rule, the share it looks at, and where it votes good and bad:
#: good up to the first bound, bad from the second on, no vote between them.
RULES = (
    ("symbols", "symbols per word", 0.05, 0.2),
    ("repeated lines", "repeated lines among lines with words", 0.1, 0.5),
    ("repeated words", "words in repeated runs of three", 0.1, 0.5),
    ("capitals", "A-Z among ASCII letters", 0.15, 0.5),
    ("long words", "characters per word beyond 7", 1.0, 5.0),
    ("exclamations", "exclamation marks per word", 0.05, 0.5),
    ("few sentences", "words per sentence mark, in hundreds", 0.4, 1.0),
)
#: How often a rule that doesn't abstain votes good and bad, about good and about
#: bad texts, and the share of all texts that this is worth as evidence.
PRIOR = ((0.995, 0.005, 1.0), (0.85, 0.15, 0.05))
REPORT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_byte = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "symbol": b"#*$%&|<>", "upper": bytes(range(65, 91)), "lower": bytes(range(97, 123)),
    "exclamation": b"!", "sentence": b".!?"}.items()}


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the entries found at least twice in their text, and of those
    that have an equal one before them."""
    keys = mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1)))
    slot = (keys & np.uint64((1 << 20) - 1)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slot, minlength=1 << 20)[slot] > 1)  # few, and all repeats
    order = maybe[np.argsort(keys[maybe], kind="stable")]
    same = keys[order[1:]] == keys[order[:-1]]
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    any_[order[1:][same]] = any_[order[:-1][same]] = True
    later[order[1:][same]] = True
    return any_, later


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of :data:`REPORT` for each text, and the rules' votes packed
    into ``pattern``: two bits a rule, 1 for good, 2 for bad."""
    words = split_words(texts, WHITE_SPACE)
    low, high = words.bounds[:-1], words.bounds[1:]
    n = np.diff(words.first)
    total = {k: count_in(flags[words.data], low, high) for k, flags in _byte.items()}
    inside = np.append(0, np.cumsum(count_in(characters(words.data), words.start, words.end)))
    chars = inside[words.first[1:]] - inside[words.first[:-1]]

    start, end, first = split_lines(words)
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    owner = np.repeat(np.arange(len(n)), np.diff(first))
    _, later = _repeats(span_hashes(words.data, start, end, fold=False)[filled], owner[filled])
    lines, repeated = (np.bincount(o, minlength=len(n)) for o in (owner[filled], owner[filled][later]))

    runs, at = run_hashes(words, words.hashes(fold=False), 3)
    doc = words.doc
    again = at[_repeats(runs, doc[at])[0]]
    covered = np.zeros(len(doc) + 2, bool)
    for k in range(3):
        covered[again + k] = True
    covered = np.bincount(doc[covered[:len(doc)]], minlength=len(n))

    each = np.maximum(n, 1)
    shares = (total["symbol"] / each, repeated / np.maximum(lines, 1), covered / each,
              total["upper"] / np.maximum(total["upper"] + total["lower"], 1), chars / each - 7,
              total["exclamation"] / each, n / (100 * np.maximum(total["sentence"], 0.5)))
    pattern = np.zeros(len(n), np.int64)
    for k, (share, (_, _, good, bad)) in enumerate(zip(shares, RULES)):
        pattern |= np.where(share <= good, 1, np.where(share >= bad, 2, 0)) << (2 * k)
    return dict(zip(REPORT, (n, chars, total["symbol"], repeated, covered))) | {"pattern": pattern}


def base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a text with each vote pattern is good.

    Given the class, rules are held to be independent, and one that abstains
    says nothing.  The prior says that rules seldom condemn good texts and that
    a bad text breaks few rules; it keeps the classes from swapping their meaning.
    """
    votes = (patterns[:, None] >> (2 * np.arange(len(RULES)))) & 3
    good = np.where((votes == 2).any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        logs = []
        for share, prior in zip((good, 1 - good), PRIOR):
            weight = share * counts
            says = np.stack([(weight[:, None] * (votes == v)).sum(axis=0) + prior[2] * counts.sum() * prior[v - 1] for v in (1, 2)])
            says = np.vstack([np.zeros(len(RULES)), np.log(says / says.sum(axis=0))])
            logs.append(np.log(weight.sum() + 0.05 * counts.sum()) + np.take_along_axis(says, votes, axis=0).sum(axis=1))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return new


def _patterns(block: pa.RecordBatch) -> pa.RecordBatch:
    m = measures(block.column("text"))
    pattern, n = np.unique(m["pattern"][~base_failed(m)], return_counts=True)
    return pa.record_batch({"pattern": pattern, "n": n})


def _judge(good: dict[int, float]):
    def judge(block: pa.RecordBatch) -> pa.RecordBatch:
        m = measures(block.column("text"))
        failed = base_failed(m)
        p = np.array([good.get(int(x), 0.0) for x in m["pattern"]])
        return pa.record_batch({name: block.column(name) for name in block.schema.names}
                               | {k: m[k] for k in REPORT}
                               | {"base_failed": failed, "quality": p, "kept": ~failed & (p >= KEEP_FROM)})
    return judge


def assess_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of :data:`REPORT`, ``base_failed`` (too few or
    too many repeated words), ``quality`` (posterior probability) and ``kept``;
    these replace columns of the same names.

    Null, empty and blank texts have no words and are not kept.  Repeated rows
    get equal results.
    """
    added = [*((k, T.LongType()) for k in REPORT), ("base_failed", T.BooleanType()), ("quality", T.DoubleType()),
             ("kept", T.BooleanType())]
    docs = docs.drop(*(k for k, _ in added))
    seen = map_blocks(docs.select("text"), _patterns, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    seen = np.array([tuple(r) for r in seen.collect()], np.int64).reshape(-1, 2)  # at most 3 ** rules
    good = dict(zip(seen[:, 0].tolist(), posteriors(seen[:, 0], seen[:, 1]).tolist())) if len(seen) else {}
    return map_blocks(docs, _judge(good), T.StructType([*docs.schema, *(T.StructField(k, t) for k, t in added)]))


def assess_quality_job(spark, root: str) -> DataFrame:
    """Counts and verdict per document of the ``documents`` table."""
    return assess_quality(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
