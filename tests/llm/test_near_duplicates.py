"""Links hidden among documents from one template.  All texts are made up."""

import itertools
import random

import pytest

from gridmart.llm import near_duplicates as nd


def template_texts(count, hidden, seed):
    """Texts that differ from one template in seven words each, so that any two
    are about 70 % alike, and ``hidden`` pairs that differ in five words each."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    spots = list(range(5, 395, 6))

    def edited(places, name):
        text = list(words)
        for p in places:
            text[p] = f"{name}x{p}"
        return text

    texts = [edited(rng.sample(spots, 7), i) for i in range(count)]
    for h in range(hidden):
        places = rng.sample(spots, 12)
        for k in (0, 1):
            text = edited(places[:2], f"common{h}")
            for p in places[2 + 5 * k:7 + 5 * k]:
                text[p] = f"own{h}{k}x{p}"
            texts.insert(rng.randrange(len(texts)), text)
    return [" ".join(t) for t in texts]


def plain_groups(texts):
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("block,copies", [(1024, 0), (64, 0), (64, 150)])
def test_links_in_crowded_buckets(spark, monkeypatch, block, copies):
    monkeypatch.setattr(nd, "BLOCK", block)
    texts = template_texts(350, 3, block + copies)
    # Near copies of one document: a large group that the others must be compared with.
    texts += [texts[0] + f" end {i}" for i in range(copies)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    want = plain_groups(texts)
    assert len(set(want)) < len(texts)
    assert {r.doc_id: r.component_id for r in nd.near_duplicates(docs).collect()} == dict(enumerate(want))
