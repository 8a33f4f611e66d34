"""The corpus operators against plain versions of what they compute, on small
made-up rows: nulls, empty and blank texts, ties, repeated rows, clashing
column names and empty tables included."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmart.llm import (
    archives, chat, contamination, language_model, licenses, line_dedup, near_duplicates, packing, personal_data, quality)
from gridmart.llm.hash_index import HashCounts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, n_words string, found int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_texts():
    """Random words, near copies, shared lines, and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeÄéß", k=rng.randint(1, 6))) for _ in range(300)]
    texts = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(1, 200))
        texts.append(" ".join(words) + "\n" + rng.choice(["Shared Line", " shared line\t", "own " + words[0]]))
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words) + "\nlast")
    return [*texts, None, "", " \n\t ", "\n\n", "one", "a b c d", "a b c d", texts[0], "x" * 50_000, "word " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 7) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t in enumerate(made_up_texts())}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = WORDS.findall(lower(t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = by_id(near_duplicates.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_shared_lines(docs, texts):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    count = Counter(k for t in texts.values() for k in {key(x) for x in t.split("\n")})
    for i, r in by_id(line_dedup.drop_shared_lines(docs, min_documents=5)).items():
        kept = [x for x in texts[i].split("\n") if not (key(x) and count[key(x)] >= 5)]
        assert (r.text or "") == "\n".join(kept)
        assert (r.n_lines, r.n_dropped) == (texts[i].count("\n") + 1, texts[i].count("\n") + 1 - len(kept))


def test_quality_counts(docs, texts):
    for i, r in by_id(quality.assess_quality(docs)).items():
        w = WORDS.findall(texts[i])
        runs = Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k in range(len(w) - 2) if runs[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in texts[i].split("\n") if WORDS.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w))


def test_quality_rules_agree_on_junk():
    good, one_bad = 0b01010101010101, 0b01010101010110
    p = quality.posteriors(np.array([good, one_bad]), np.array([950, 50]))
    assert p[0] >= quality.KEEP_FROM > p[1]


def test_benchmark_passages(spark, docs, texts):
    long = " ".join(ALPHANUMERIC.findall(texts[0])[:25])
    items = [(1, long), (2, "a b c"), (3, None), (4, ""), (5, "c d"), (None, "b c d"), (1, long)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for n, t in items:
        w = ALPHANUMERIC.findall(lower(t or ""))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(n)
    for i, r in by_id(contamination.remove_benchmark_passages(docs, benchmark)).items():
        w, hit, found = ALPHANUMERIC.findall(lower(texts[i])), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names - {None}
        assert (r.n_words, r.n_hit, r.items, r.contaminated) == (len(w), len(hit), sorted(map(str, found)), bool(hit))
        assert ALPHANUMERIC.findall(lower(r.text or "")) == [x for k, x in enumerate(w) if k not in hit]


def test_many_items_take_several_automata(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(1, "a b c"), (2, "c d")], "item_id long, text string")
    once = by_id(contamination.remove_benchmark_passages(docs, benchmark))
    monkeypatch.setattr(contamination, "AUTOMATON_CHARACTERS", 1)
    assert by_id(contamination.remove_benchmark_passages(docs, benchmark)) == once


def test_language_model(docs, texts):
    held_out = F.col("doc_id") % 7 == 2
    count = Counter(w for i, t in texts.items() if i % 7 != 2 for w in [*WORDS.findall(lower(t)), None])
    total = sum(count.values())
    for i, r in by_id(language_model.score_documents(docs, held_out)).items():
        tokens = [*WORDS.findall(lower(texts[i])), None]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 7 == 2, len(tokens), sum(t in count for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in tokens))
        assert math.isfinite(r.score) and r.score < 0


def plain_suffix_tree(texts):
    """The chance of a token after others by a suffix tree of ``texts``, written plainly."""
    m, count = language_model, Counter()
    for t in texts:
        tokens = (*WORDS.findall(lower(t)), None)
        count.update(tokens[i:i + k] for k in range(1, m.DEPTH + 2) for i in range(len(tokens) - k + 1))
    words = [r for r in count if len(r) == 1]
    total = sum(count[w] for w in words)
    following, retained = {}, {}
    for run, n in count.items():
        if len(run) > 1 and n >= m.MIN_SEEN:
            following.setdefault(run[:-1], {})[run[-1]] = n

    def chance(context, token):
        if not context:
            return (count[token,] + 1) / (total + len(words) + 1)
        shorter = chance(context[1:], token)
        if context not in retained:
            return shorter
        n = count[context] + m.SMOOTHING
        return following[context].get(token, 0) / n + retained[context] * shorter

    for context in sorted(following, key=len):
        n, kept = count[context], following[context]
        rest = (n - sum(kept.values()) + m.SMOOTHING) / (n + m.SMOOTHING)
        saved = sum(k * math.log(k / (n + m.SMOOTHING) / chance(context[1:], t)) for t, k in kept.items())
        if n >= m.MIN_CONTEXT and saved + (n - sum(kept.values())) * math.log(rest) >= m.MIN_GAIN:
            retained[context] = rest
    return chance, retained, words


@pytest.fixture(scope="module")
def chained_texts():
    """Made-up texts in which the next word depends on the two before it."""
    rng, texts = random.Random(3), []
    for i in range(120):
        words = ["w1", "w2"]
        for _ in range(rng.randint(0, 150)):
            words.append(f"w{(int(words[-1][1:]) * 3 + int(words[-2][1:])) % 11}" if rng.random() < 0.8 else f"W{rng.randrange(40)}".lower())
        texts.append(" ".join(words))
    return [*texts, None, "", "unseen w1 w2", "w1 " * 3000]


def test_suffix_tree_equals_a_plain_one(spark, chained_texts, monkeypatch):
    df = spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(chained_texts)], SCHEMA).repartition(3)
    chance, retained, words = plain_suffix_tree([t or "" for i, t in enumerate(chained_texts) if i % 5])
    assert {len(c) for c in retained} == {1, 2}
    for context in [(), *retained]:  # one more word stands for all unseen ones
        assert sum(chance(context, w) for w, in words) + chance(context, "another") == pytest.approx(1)
    got = by_id(language_model.score_documents(df, F.col("doc_id") % 5 == 0))
    for i, t in enumerate(chained_texts):
        tokens = (*WORDS.findall(lower(t or "")), None)
        expected = sum(math.log10(chance(tokens[max(0, k - language_model.DEPTH):k], w)) for k, w in enumerate(tokens))
        assert got[i].score == pytest.approx(expected, abs=1e-5)
    held_out = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)

    # Runs and words too rare for the tasks' own tables are joined instead.
    monkeypatch.setattr(language_model, "MAX_COMMON_RUNS", 20)
    monkeypatch.setattr(language_model, "MAX_COMMON_WORDS", 20)
    joined = by_id(language_model.score_documents(df, F.col("doc_id") % 5 == 0))
    assert all(joined[i][c] == pytest.approx(got[i][c]) for i in got for c in ("n_known", "base_score", "score"))


def test_stored_model_scores_new_texts(spark, chained_texts):
    model = language_model.learn(spark.createDataFrame([(t,) for t in chained_texts], "text string"))
    new = spark.createDataFrame([("a", "w1 w2 w7 w1"), ("b", "w1 w7 w2 w1"), ("c", None)], "name string, text string")
    got = {r.name: r for r in language_model.score_texts(new, model).collect()}
    assert got["a"].base_score == pytest.approx(got["b"].base_score) and got["a"].score > got["b"].score + 0.5
    assert got["c"].n_tokens == 1


def test_personal_data(spark):
    # Made up for the test.
    text = ("mail a.b@c.example.org_x@d.example or 10.0.0.256 and 1.2.3.4, card 4111 1111 1111 1111, not 4111 1111 1111 1112,"
            " +1 (555) 010-9999; GB82 WEST 1234 5698 7654 32; password=abc123def456ghi7 ü abc123def456ghi7")
    df = spark.createDataFrame([(1, text, "", 1), (2, None, "", 1), (3, "", "", 1), (4, "1" * 30_000, "", 1)], SCHEMA)
    got = by_id(personal_data.find_personal_data(df))
    assert [(s.kind, s.value) for s in got[1].found] == [
        ("email", "a.b@c.example.org"), ("email", "_x@d.example"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("secret", "abc123def456ghi7")]
    assert all(text[s.start:s.end] == s.value for s in got[1].found)
    assert [got[i].found for i in (2, 3, 4)] == [[], [], []]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_base_spans_of_whole_tables(spark, scale):
    def luhn(digits):
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    digits = lambda value: re.sub("[^0-9]", "", value)
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)}
    root, want = os.path.join(os.environ["TEST_DATA_DIR"], scale), {}
    for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect():
        spans = {k: [m.span() for m in re.finditer(p, r.text or "") if valid(m[0])] for k, (p, valid) in kinds.items()}
        joined = ",".join(f"{k}:{a}:{b}" for k, found in spans.items() for a, b in found)
        want[r.doc_id] = (*map(len, spans.values()), hashlib.sha256(joined.encode()).hexdigest())
    rows = personal_data.find_personal_data_job(spark, root).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in rows} == want


@pytest.mark.parametrize("text, numbers", [
    ("DE89370400440532013000 Thanks", ["DE89370400440532013000"]),
    ("IBAN DE89370400440532013000 BIC COBADEFFXXX", ["DE89370400440532013000"]),
    ("ü DE89 3704 0044 0532 0130 00 EUR 12", ["DE89 3704 0044 0532 0130 00"]),
    ("AT12 DE89 3704 0044 0532 0130 00 GB82 WEST 1234 5698 7654 32",
     ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"]),
    ("DE88370400440532013000 DE893704004405320130001", []),
])
def test_account_numbers_before_other_words(spark, text, numbers):
    # Published sample numbers and made-up neighbours.
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text, "", 1)], SCHEMA)).first().found
    spans = [s for s in found if s.kind == "iban"]
    assert [s.value for s in spans] == numbers and all(text[s.start:s.end] == s.value for s in spans)


def test_long_secrets(spark):
    secret = "ab12" * 75  # made up for the test
    found = personal_data.find_personal_data(spark.createDataFrame([(1, f"token={secret} end", "", 1)], SCHEMA)).first().found
    assert [(s.kind, s.start, s["value"]) for s in found] == [("secret", 6, secret)]


def test_licenses(spark):
    df = spark.createDataFrame([
        (1, "Under THE MIT\nLicense. Apache License, Version 2.0; cc-by-nc", "", 1), (2, None, "", 1), (3, "", "", 1),
        (4, "x Permission is hereby granted, free of charge, to any person obtaining a copy", "", 1),
        (5, "free license software", "", 1)], SCHEMA)
    got = by_id(licenses.find_licenses(df))
    assert [(n.label, n.start, n.phrase) for n in got[1].notices] == [("mit", 0, True), ("apache-2", 4, True), ("cc-by-nc", 9, True)]
    assert [(n.label, n.start, n.phrase) for n in got[4].notices] == [("mit", 1, False)]
    assert [got[i].notices for i in (2, 3, 5)] == [[], [], []] and got[2].n_words == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_license_places_of_whole_tables(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    want = {}
    for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect():
        words = ALPHANUMERIC.findall(lower(r.text or ""))
        found = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        starts = [i for i, _ in found]
        want[r.doc_id] = (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))
    rows = licenses.find_licenses_job(spark, root).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == want
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


def test_license_words_are_weighed_by_all_documents(spark):
    notice = "permission is hereby granted free of charge to any person obtaining a copy"
    texts = [notice.replace("to any", "for every"), *["Is this free of ads? Write to a person, any person"] * 30]
    df = spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(texts)], SCHEMA)
    count = Counter(w for t in texts for w in set(re.findall("[a-z]+", t.lower())))
    rarity = [math.log((len(texts) + 2) / (count[w] + 1)) for w in notice.split()]
    missing = sum(r for w, r in zip(notice.split(), rarity) if w in ("to", "any"))
    notices = by_id(licenses.find_licenses(df))[0].notices
    assert [n.label for n in notices] == ["mit"] and notices[0].score == pytest.approx(1 - missing / sum(rarity))


@pytest.mark.parametrize("role", ["user", "a\nb", "\\n<|im_end|>", ""])
def test_chat_round_trip(role):
    for text in ["", "plain", "<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|>", "<\\\\|im_start|><|im_end|>", "\n", "a<"]:
        assert chat.parse(chat.render(role, text)) == [(role, text)]


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "ok<|im_end|>"), (1, 0, "user", None), (None, 0, None, "x"), (2, 0, "user", "hi")]
    got = {r.conv_id: r for r in chat.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1].n_turns == 2 and got[1].loss_chars == 12
    assert got[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nok<|im_end|>\n").hexdigest()
    assert got[None].turns_sha256 == hashlib.sha256(b"\nx\n").hexdigest() and got[2].loss_chars == 0


def test_packing(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = Tokenizer.from_file(path), packing.pack_documents(docs, path).collect()
    found, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        found.setdefault(r.doc_id, {})[r.start] = ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in texts.items():
        ids = [x for _, part in sorted(found[i].items()) for x in part]
        assert ids == tokenizer.encode(t, add_special_tokens=False).ids + [1]
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_archives(spark, scratch):
    same = "é" * 600
    pages = spark.createDataFrame([(1, "http://a/ b", same), (9, None, same), (3, "u", None), (4, "u", "small"), (5, "u", "small"),
                                   (None, "u", same)], "page_id long, url string, html string")
    archives.write_archives(pages, f"{scratch}/archives")
    got = {r.record_id: r for r in archives.read_archives(spark, f"{scratch}/archives").collect()}
    assert {k: (r.record_type, r.payload_bytes, r.refers_to) for k, r in got.items()} == {
        "urn:page:1": ("revisit", 1200, "urn:page:9"), "urn:page:9": ("response", 1200, None), None: ("revisit", 1200, "urn:page:9"),
        "urn:page:3": ("response", 0, None), "urn:page:4": ("response", 5, None), "urn:page:5": ("response", 5, None)}
    assert got["urn:page:9"].payload.decode() == same and got["urn:page:1"].payload_digest == hashlib.sha1(same.encode()).hexdigest()


def test_hash_counts():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    index = HashCounts(keys[:4000], np.arange(1, 4001))
    assert (index.get(keys[:4000]) == np.arange(1, 4001)).all() and not index.get(keys[4000:]).any()


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicates, line_dedup.drop_shared_lines, quality.assess_quality, personal_data.find_personal_data,
    licenses.find_licenses, lambda d: language_model.score_documents(d, F.lit(False)),
    lambda d: contamination.remove_benchmark_passages(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
