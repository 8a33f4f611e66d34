"""Graph iterations as Spark jobs: reading chains and connected groups.

Large groups run a fixed-point loop of joins and aggregates.  Each round works
only on what changed in the round before, checks convergence with one count, and
cuts lineage with a reliable checkpoint so a lost executor never replays
earlier rounds.  Only reading chains of few links are gathered, many groups to a
task, so that they are shuffled once and not once a round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.rows import bounded_broadcast
from gridmart.session import cut_lineage

# Groups of more links are spread over tasks.
SMALL_GROUP_LINKS = 50_000
# Links of small groups that a task takes at once, on average.
BUCKET_LINKS = 200_000
# Groups set apart that are sent to all tasks at most.
BROADCAST_GROUPS = 500_000


def chain_summary(edges: DataFrame) -> DataFrame:
    """Per ``group`` of directed ``src -> dst`` links (repeats count once):
    ``links``, ``starts`` (sources that are no target), ``ends`` (targets that
    are no source), ``forks`` (sources of two or more links) and ``longest``,
    the number of links on the longest directed path, NULL if the group's
    links contain a cycle.

    Counts are map-side combined aggregates; for the longest path see
    :func:`longest_paths`.  No large group is gathered into one task.
    """
    e = cut_lineage(edges.select("group", "src", "dst").distinct())
    srcs = e.select("group", F.col("src").alias("node")).distinct()
    dsts = e.select("group", F.col("dst").alias("node")).distinct()
    out_deg = e.groupBy("group", "src").agg(F.count(F.lit(1)).alias("_deg"))
    links = e.groupBy("group").agg(F.count(F.lit(1)).alias("links"))
    forks = out_deg.groupBy("group").agg(F.sum(F.when(F.col("_deg") >= 2, 1).otherwise(0)).alias("forks"))
    starts = srcs.join(dsts, ["group", "node"], "left_anti").groupBy("group").agg(
        F.count(F.lit(1)).alias("starts"))
    ends = dsts.join(srcs, ["group", "node"], "left_anti").groupBy("group").agg(
        F.count(F.lit(1)).alias("ends"))
    longest = longest_paths(e)
    return (links.join(starts, "group", "left").join(ends, "group", "left")
              .join(forks, "group", "left").join(longest, "group", "left")
              .select("group", "links",
                      F.coalesce("starts", F.lit(0)).cast("long").alias("starts"),
                      F.coalesce("ends", F.lit(0)).cast("long").alias("ends"),
                      F.coalesce("forks", F.lit(0)).cast("long").alias("forks"),
                      F.col("longest").cast("long").alias("longest")))


def longest_paths(e: DataFrame) -> DataFrame:
    """``(group, longest)``: longest path length per group of the distinct links
    ``e``, NULL with a cycle.  Groups with an unknown end are left out.

    Small groups are shuffled once and peeled within tasks, whatever the length of
    their paths; :func:`peel_large_groups` takes the others.
    """
    known = F.col("src").isNotNull() & F.col("dst").isNotNull()
    apart = bounded_broadcast(cut_lineage(
        e.groupBy("group").agg(F.count(F.lit(1)).alias("_n"), F.every(known).alias("_known"))
        .where((F.col("_n") > SMALL_GROUP_LINKS) | ~F.col("_known"))), BROADCAST_GROUPS)
    small = e.where(F.col("group").isNotNull()).join(apart, "group", "left_anti")
    buckets = e.count() // BUCKET_LINKS + 1
    longest = (small.groupBy(F.pmod(F.xxhash64("group"), F.lit(buckets)))
               .applyInArrow(peel_small_groups, "group string, longest long"))
    large = e.join(apart.where("_known"), "group", "left_semi")
    return longest if large.isEmpty() else longest.unionByName(peel_large_groups(large))


def peel_small_groups(links: pa.Table) -> pa.Table:
    """:func:`peel_large_groups` for whole groups in memory."""
    groups = links["group"].combine_chunks().dictionary_encode()
    group = np.tile(groups.indices.to_numpy(), 2).astype(np.int64)
    ids = np.unique(np.concatenate([links["src"].to_numpy(), links["dst"].to_numpy()]), return_inverse=True)[1]
    nodes, ends = np.unique(group * len(group) + ids, return_inverse=True)
    src, dst = np.split(ends, 2)
    dst = dst[np.argsort(src)]
    n_out, waiting = (np.bincount(x, minlength=len(nodes)) for x in (src, dst))
    first_out = np.cumsum(n_out) - n_out
    depth = np.zeros(len(nodes), np.int64)
    frontier, rounds = np.flatnonzero(waiting == 0), 0
    while len(frontier):
        rounds += 1
        n = n_out[frontier]
        leaving = np.repeat(first_out[frontier] - np.cumsum(n) + n, n) + np.arange(n.sum())
        freed, k = np.unique(dst[leaving], return_counts=True)
        waiting[freed] -= k
        frontier = freed[waiting[freed] == 0]
        depth[frontier] = rounds
    longest, cyclic = np.zeros(len(groups.dictionary), np.int64), np.zeros(len(groups.dictionary), bool)
    of_node = nodes // len(group)
    np.maximum.at(longest, of_node, depth)
    cyclic[of_node[waiting > 0]] = True
    return pa.table({"group": groups.dictionary, "longest": pa.array(longest, mask=cyclic)})


def peel_large_groups(e: DataFrame) -> DataFrame:
    """``(group, longest)``: longest path length per group, NULL with a cycle.

    Nodes are peeled in topological order, all groups at once: round 0 takes
    the nodes no link points to, and each later round takes the nodes whose
    last incoming link came from the round before.  A node's round is the
    length of the longest path ending at it.  Nodes that are never peeled
    lie on or behind a cycle, so their group gets NULL.  The number of rounds
    is the longest path plus one, whatever the size of a group, and each
    round touches only the links leaving the nodes just peeled.
    """
    links = cut_lineage(e)
    nodes = (links.select("group", F.col("src").alias("node"))
             .unionByName(links.select("group", F.col("dst").alias("node"))).distinct())
    indeg = links.groupBy("group", F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    # Nodes still waiting for some incoming links, with how many are left.
    waiting = cut_lineage(indeg)
    frontier = cut_lineage(nodes.join(indeg, ["group", "node"], "left_anti")
                           .withColumn("depth", F.lit(0).cast("long")))
    peeled = [frontier]
    depth = 0
    while True:
        depth += 1
        out_links = links.select(F.col("group").alias("_g"), F.col("src").alias("_s"), F.col("dst").alias("_d"))
        freed = (frontier.join(out_links, (F.col("group") == F.col("_g")) & (F.col("node") == F.col("_s")))
                 .groupBy(F.col("_g").alias("group"), F.col("_d").alias("node"))
                 .agg(F.count(F.lit(1)).alias("_k")))
        updated = (waiting.join(freed, ["group", "node"], "left")
                   .select("group", "node", (F.col("deg") - F.coalesce("_k", F.lit(0))).alias("deg")))
        # One reliable checkpoint per round; the frontier and the waiting
        # nodes are both read from it.
        updated = cut_lineage(updated)
        frontier = updated.where(F.col("deg") == 0).select(
            "group", "node", F.lit(depth).cast("long").alias("depth"))
        waiting = updated.where(F.col("deg") > 0)
        if frontier.isEmpty():
            break
        peeled.append(frontier)
    done = peeled[0]
    for f in peeled[1:]:
        done = done.unionByName(f)
    longest = done.groupBy("group").agg(F.max("depth").alias("longest"))
    cyclic = waiting.select("group").distinct().withColumn("_cyc", F.lit(True))
    return (longest.join(cyclic, "group", "full_outer")
            .select("group", F.when(F.col("_cyc"), F.lit(None)).otherwise(F.col("longest"))
                    .cast("long").alias("longest")))


def connected_groups(pairs: DataFrame) -> DataFrame:
    """Connected groups of ``item`` values linked through shared ``link`` values.

    ``pairs`` holds ``(item, link)``.  Returns ``(item, group_id, size)`` with
    ``group_id`` the smallest item of the group, for every item.  Labels
    spread item -> link -> item as minimums until nothing changes; each
    minimum is a map-side combined aggregate, so a link or item with a third
    of all pairs is reduced in every task before the shuffle.  Every round
    also lets an item take its label's own label (pointer jumping); labels
    are always items of the same group, so this only shortens the way to the
    group's smallest item: a long path of links settles in about log rounds
    instead of one round per link.
    """
    p = cut_lineage(pairs.select("item", "link").distinct())
    label = cut_lineage(p.select("item").distinct().withColumn("label", F.col("item")))
    while True:
        link_min = p.join(label, "item").groupBy("link").agg(F.min("label").alias("_lm"))
        item_min = p.join(link_min, "link").groupBy("item").agg(F.min("_lm").alias("_im"))
        spread_ = (label.join(item_min, "item", "left")
                   .select("item", "label", F.least("label", F.coalesce("_im", "label")).alias("_new")))
        hop = label.select(F.col("item").alias("_via"), F.col("label").alias("_hop"))
        nxt = cut_lineage(spread_.join(hop, F.col("_new") == F.col("_via"), "left")
                          .select("item", "label", F.least("_new", F.coalesce("_hop", "_new")).alias("_new")))
        changed = nxt.where(F.col("_new") < F.col("label")).limit(1).count()
        label = nxt.select("item", F.col("_new").alias("label"))
        if changed == 0:
            break
        label = cut_lineage(label)
    sizes = label.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return label.join(sizes, "label").select("item", F.col("label").alias("group_id"), "size")
