"""Chain summaries and connected groups against brute force in plain Python,
on the tables and on made-up links with forks, self-links and cycles."""

from collections import defaultdict
from functools import lru_cache

import pytest

from gridmart.operators import graph
from gridmart.operators.graph import chain_summary, connected_groups
from gridmart.plans import billing
from tests.conftest import data_root


def brute_chain(links):
    """Per group: (links, starts, ends, forks, longest or None on a cycle)."""
    out = {}
    by_group = defaultdict(set)
    for g, s, d in links:
        by_group[g].add((s, d))
    for g, edges in by_group.items():
        srcs = {s for s, _ in edges}
        dsts = {d for _, d in edges}
        nxt = defaultdict(list)
        for s, d in edges:
            nxt[s].append(d)
        state = {}

        def has_cycle(n):
            state[n] = 1
            for m in nxt[n]:
                if state.get(m) == 1 or (m not in state and has_cycle(m)):
                    return True
            state[n] = 2
            return False

        cyclic = any(n not in state and has_cycle(n) for n in srcs | dsts)
        longest = None
        if not cyclic:
            @lru_cache(maxsize=None)
            def depth(n):
                return max((1 + depth(m) for m in nxt[n]), default=0)
            longest = max(depth(n) for n in srcs)
        forks = sum(1 for s in srcs if len(nxt[s]) >= 2)
        out[g] = (len(edges), len(srcs - dsts), len(dsts - srcs), forks, longest)
    return out


def test_made_up_links(spark):
    # Made-up reading links: a plain chain, a fork, a cycle, a self-link and
    # a repeated link.
    links = [("m1", 1, 2), ("m1", 2, 3), ("m1", 3, 4), ("m1", 3, 4),
             ("m2", 1, 2), ("m2", 1, 3), ("m2", 3, 5), ("m2", 5, 6),
             ("m3", 1, 2), ("m3", 2, 3), ("m3", 3, 1), ("m3", 3, 9),
             ("m4", 7, 7)]
    df = spark.createDataFrame(links, "group string, src long, dst long")
    got = {r.group: (r.links, r.starts, r.ends, r.forks, r.longest) for r in chain_summary(df).collect()}
    assert got == brute_chain(links)
    assert got["m2"][4] == 3 and got["m3"][4] is None and got["m4"][4] is None


def test_chains_of_small_groups_take_no_rounds(spark, monkeypatch):
    """Made-up links in groups below and above the size for one task: equal to
    brute force, and only the large groups are peeled round by round."""
    links = [("long", i, i + 1) for i in range(12)] + [("tie", 1, 2), ("tie", 1, 3), ("tie", 2, 4), ("tie", 3, 4), ("tie", 1, 4)]
    links += [(f"m{i}", i, i + 1) for i in range(20)] + [("loop", 1, 2), ("loop", 2, 1), ("big loop", 0, 1)]
    links += [("big loop", i, i % 9 + 1) for i in range(1, 10)]
    df = spark.createDataFrame(links, "group string, src long, dst long")
    peeled, peel = [], graph.peel_large_groups
    monkeypatch.setattr(graph, "peel_large_groups", lambda e: peeled.append({r.group for r in e.collect()}) or peel(e))
    for limit, large in ((100, []), (6, [{"long", "big loop"}])):
        monkeypatch.setattr(graph, "SMALL_GROUP_LINKS", limit)
        got = {r.group: (r.links, r.starts, r.ends, r.forks, r.longest) for r in chain_summary(df).collect()}
        assert got == brute_chain(links) and peeled == large


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_meter_reading_chains_brute_force(spark, scale):
    root = data_root(scale)
    rows = spark.read.parquet(f"{root}/meters_to_bill.parquet").collect()
    want = brute_chain([(r.meterno, r.frommeterreadingid, r.tometerreadingid) for r in rows])
    got = {r.meterno: (r.links, r.starts, r.ends, r.forks, r.longest)
           for r in billing.meter_reading_chains_job(spark, root).collect()}
    assert got == want


def test_connected_groups_chain_of_links(spark):
    # Made-up items linked in a long path a-b-c-...: one group, smallest label.
    items = [f"a{i:03d}" for i in range(40)]
    pairs = [(items[i], f"k{i}") for i in range(40)] + [(items[i + 1], f"k{i}") for i in range(39)]
    df = spark.createDataFrame(pairs, "item string, link string")
    got = {r.item: (r.group_id, r.size) for r in connected_groups(df).collect()}
    assert got == {i: ("a000", 40) for i in items}
