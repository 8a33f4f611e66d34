"""Find licence notices by rare words and their positions, in SQL functions.

Notices are templates of words.  How rare a licence word is follows from the
number of documents that hold it.  A document's occurrences of a template's
rarest words each say where the template would have to start; starts on which
two of them agree are candidates, and a candidate counts if the template's key
phrase stands in its place.  Short phrases are found the same way, by their
rarest word, and have to match in full.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.texts import read_table

#: Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening words of common notices, with the phrase that must be there.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    ("apache-2", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    ("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("mpl-2", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "use copy modify and or distribute"),
    ("cc-by-nc", "creative commons attribution noncommercial", "attribution noncommercial"),
)
ANCHORS = 3
#: Every phrase and notice has one of these words.
_HINT = r"(?i)licen[sc]e|by[^0-9a-z\x{80}-\x{10ffff}]+nc|hereby|redistribution|software|noncommercial"
_WORD = r"[0-9A-Za-z\x{80}-\x{10ffff}]+"


def _words_at(words: Column, start: Column, phrase: list[str]) -> Column:
    return F.slice(words, start + 1, len(phrase)) == F.array(*map(F.lit, phrase))


def _starts(postings: Column, word: str, offset: int) -> Column:
    """Where a template starts by each place of ``word``, its word ``offset``."""
    mine = F.filter(postings, lambda p: (p.word == word) & (p.at >= offset))
    return F.transform(mine, lambda p: p.at - offset)


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words`` and ``notices``, which replace columns of these
    names: an array of ``label``, ``start`` (in words), ``phrase`` (found in full
    as one of :data:`PHRASES`) and ``score``, the share of the template's rarity
    that stands in place.

    Null and empty texts have no words and no notices.
    """
    out = docs.drop("n_words", "notices", "_words", "_postings")
    text = F.coalesce(F.col("text"), F.lit(""))
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    vocabulary = sorted({w for t in [*PHRASES, *(n for _, n, _ in NOTICES)] for w in t.split()})
    words = F.regexp_extract_all(lower, F.lit(_WORD), F.lit(0))

    present = docs.select(F.explode(F.array_intersect(words, F.array(*map(F.lit, vocabulary)))).alias("word"))
    total, df = docs.count(), dict(present.groupBy("word").count().collect())  # a row for each licence word at most
    rarity = {w: math.log((total + 2) / (df.get(w, 0) + 1)) for w in vocabulary}

    out = out.withColumn("n_words", F.regexp_count(text, F.lit(_WORD)).cast("long"))
    out = out.withColumn("_words", F.when(text.rlike(_HINT), words))
    anchors: dict[str, list[int]] = {}
    for template in [*PHRASES, *(n for _, n, _ in NOTICES)]:
        split = template.split()
        anchors[template] = sorted(range(len(split)), key=lambda k: (-rarity[split[k]], k))[:ANCHORS]
    rare = sorted({t.split()[k] for t, ks in anchors.items() for k in ks})
    places = F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    out = out.withColumn("_postings", F.filter(places, lambda p: p.word.isin(rare)))

    notices, words = [], F.col("_words")
    def notice(label, start, phrase, score):
        return F.struct(F.lit(label).alias("label"), start.cast("long").alias("start"), F.lit(phrase).alias("phrase"),
                        score.cast("double").alias("score"))
    for phrase, label in PHRASES.items():
        split, first = phrase.split(), anchors[phrase][0]
        starts = F.filter(_starts(F.col("_postings"), split[first], first), lambda s: _words_at(words, s, split))
        notices.append(F.transform(starts, lambda s: notice(label, s, True, F.lit(1.0))))
    for label, template, key in NOTICES:
        split, key = template.split(), key.split()
        at = next(k for k in range(len(split)) if split[k:k + len(key)] == key)
        by_word = [_starts(F.col("_postings"), split[k], k) for k in anchors[template]]
        agreed = F.array_distinct(F.concat(*(F.array_intersect(a, b) for i, a in enumerate(by_word) for b in by_word[:i])))
        agreed = F.filter(agreed, lambda s: _words_at(words, s + at, key))
        weight = sum(rarity[w] for w in split)
        def share(s):
            return sum((F.when(F.get(words, s + k) == w, rarity[w]).otherwise(0.0) for k, w in enumerate(split)), F.lit(0.0)) / weight
        notices.append(F.transform(agreed, lambda s: notice(label, s, False, F.least(share(s), F.lit(1.0)))))
    none = F.from_json(F.lit("[]"), "array<struct<label:string,start:long,phrase:boolean,score:double>>")
    return out.withColumn("notices", F.when(F.size("_postings") > 0, F.concat(*notices)).otherwise(none)).drop("_words", "_postings")


def find_licenses_job(spark, root: str) -> DataFrame:
    """Licence phrases and labels per document of the ``documents`` table."""
    out = find_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n.label))), ",")
    out = out.withColumn("_base", F.filter("notices", lambda n: n.phrase))
    starts = F.transform("_base", lambda n: n.start)
    return out.select("doc_id", "n_words", F.size("_base").cast("long").alias("n_base"),
                      F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                      labels(F.col("_base")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
                      F.coalesce(F.array_max(F.transform("notices", lambda n: n.score)), F.lit(0.0)).alias("score"))
