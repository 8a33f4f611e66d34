"""The conversation trie against one built turn by turn.  All turns are made up."""

import hashlib
import random
import re

from gridmart.llm.prefix_trie import conversation_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn long, role string, text string, name string, depth int, words string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list]) -> set:
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for path, who in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c in sorted(who) if len(conversations[c]) == len(path))
        out.add((min(who), len(path), min(members[path[:-1]]) if path else None, len(who),
                 sum(len(p) == len(path) + 1 for p in below),
                 sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in members) for p in below),
                 sum((len(members[p]) - 1) * len(WORD.findall(p[-1][1])) for p in below if p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def check(spark, conversations):
    rows = [(c, t if t else None, role or None, text or None, "clash", 1, "clash")
            for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(turns, ids)
    assert found.columns == COLUMNS
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_trie(conversations)


def test_trie_equals_plain_trie(spark):
    rng = random.Random(3)
    texts = ["", "a", "a b", " \t", "Ää ö\nü", "x" * 20_000]
    conversations = {c: [(rng.choice(["user", "assistant", ""]), rng.choice(texts)) for _ in range(rng.randint(0, 6))]
                     for c in range(1, 60)}
    for c in range(60, 90):  # beginnings shared with others, and copies
        conversations[c * 1000] = conversations[rng.randint(1, 59)][:rng.randint(0, 6)] + rng.choice([[], [("user", "more of it")]])
    conversations[-5] = [("user", "again")] * 37
    conversations[7777] = [("user", "again")] * 33 + [("user", "other")]
    check(spark, conversations)


def test_copies_that_fill_several_blocks(spark):
    check(spark, {c: [("user", "the same")] for c in range(4000, 9000)} | {1: []})


def test_no_conversations_or_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(empty).count() == 0
    assert conversation_trie(spark.createDataFrame([(None, 1, "user", "of nobody", "", 0, "")], SCHEMA)).count() == 0
    root = conversation_trie(empty, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in root] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
