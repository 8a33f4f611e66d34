"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
direction.  Vectors close to a split go to both sides, so that neighbours rarely
part, and several trees catch those that do.  Splits are fitted on a sample of
``SAMPLE`` vectors; every vector then takes its way through all trees.

Two passes over the leaves find the links.  The first compares 256-bit sketches
and keeps vectors that may have a neighbour; the second compares those in full.
Union-find joins the links to groups, in which all vectors are compared once more
to count their links.

Crowds of very similar vectors would fill whole leaves.  They show in the sample,
and all vectors within half the allowed angle of one centre are linked with each
other, so their links are counted without a comparison.  Vectors near such a
crowd are compared with its members in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.components import components
from gridmart.llm.texts import read_table, stored
from gridmart.llm.whitening import finite_vectors, matrix

SIMILAR = 0.9  # cosine
SAMPLE = 20_000
CROWD = 50  # sampled vectors around one centre
TREES = 6
LEAF = 1000
OVERLAP = 0.11  # of the spread of the vectors, on each side of a split
BLOCK = 4096
_BITS = 256
_FAR_BITS = 65  # 5 deviations beyond what differs between vectors at 0.9
_SKETCH = [f"s{i}" for i in range(_BITS // 64)]
_ANGLE = np.arccos(SIMILAR)
_IN_CROWD = np.cos(_ANGLE / 2) + 1e-12
_NEAR_CROWD = np.cos(1.5 * _ANGLE) - 1e-12


def unit_vectors(column: pa.Array) -> np.ndarray:
    x = matrix(column)
    x = x / np.abs(x).max(axis=1, initial=0, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class Forest:
    """Directions (a row for each tree and level) and the split of every node."""

    levels: int
    directions: np.ndarray
    splits: np.ndarray
    sketch: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, seed: int = 7) -> Forest:
        random, size = np.random.default_rng(seed), max(sample.shape[1], 1)
        levels = 0
        while rows * 0.55 ** levels > LEAF and len(sample) * 0.55 ** levels > 32:
            levels += 1
        directions = random.normal(size=(TREES, levels, size))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        forest = cls(levels, directions, np.zeros((TREES, 1 << levels)), random.normal(size=(size, _BITS)))
        for tree in range(TREES):
            row, node = np.arange(len(sample)), np.ones(len(sample), np.int64)
            for level in range(levels):
                along = sample @ directions[tree, level]
                order = np.lexsort((along[row], node))
                nodes, first, count = np.unique(node[order], return_index=True, return_counts=True)
                forest.splits[tree, nodes] = along[row[order[first + count // 2]]]
                row, node = forest._descend(along, tree, row, node)
        return forest

    def _descend(self, along, tree, row, node):
        over = along[row] - self.splits[tree, node]
        margin = OVERLAP / np.sqrt(self.directions.shape[2])
        left, right = over < margin, over >= -margin
        return np.append(row[left], row[right]), np.append(2 * node[left], 2 * node[right] + 1)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector's index and a leaf that it is in."""
        found = []
        for tree in range(TREES):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for level in range(self.levels):
                row, node = self._descend(vectors @ self.directions[tree, level], tree, row, node)
            found.append((row, node + (tree << 40)))
        return tuple(map(np.concatenate, zip(*found)))

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.sketch > 0, axis=1).view(np.uint64)


def _crowds(sample: np.ndarray) -> np.ndarray:
    """Centres such that each has ``CROWD`` vectors of the sample around it that
    belong to no centre before."""
    around = np.array([], np.int64)
    for at in range(0, len(sample), 1024):
        around = np.append(around, (sample[at:at + 1024] @ sample.T >= _IN_CROWD).sum(axis=1))
    dense, centres = sample[np.argsort(-around, kind="stable")[:(around >= CROWD).sum()]], []
    free = np.ones(len(dense), bool)
    for v in dense:
        close = free & (dense @ v >= _IN_CROWD)
        if close.sum() >= CROWD:
            centres.append(v)
            free &= ~close
    return np.array(centres).reshape(len(centres), sample.shape[1])


def _candidates(table: pa.Table) -> pa.Table:
    """Of a leaf, the vectors whose sketch is close to another one's."""
    sketch = [table.column(c).to_numpy().view(np.uint64) for c in _SKETCH]
    some = np.zeros(len(table), bool)
    for at in range(0, len(table), 512):
        here = slice(at, at + 512)
        apart = sum(np.bitwise_count(s[here, None] ^ s).astype(np.uint16) for s in sketch)
        some[here] = (apart <= _FAR_BITS).sum(axis=1) > 1
    return table.select(["id"]).filter(pa.array(some))


def _linked(table: pa.Table) -> pa.Table:
    """Links within one group: how many each vector has, and the first vector of
    the group that it is connected to.  Vectors with a ``side`` are compared with
    those of the other side only."""
    ids, u = table.column("id"), unit_vectors(table.column("vector").combine_chunks())
    side = table.column("side").to_numpy()
    links, rows = np.zeros(len(u), np.int64), np.arange(len(u))

    def hits(chosen):
        for at in range(0, len(chosen), 512):
            part = chosen[at:at + 512]
            hit = u[part] @ u[chosen].T >= SIMILAR
            hit &= (side[part, None] != side[chosen]) | (side[part, None] < 0)
            hit &= part[:, None] != chosen
            yield slice(at, at + 512), hit

    for here, hit in hits(rows):
        links[here] = hit.sum(axis=1)
    rows = np.flatnonzero(links)
    label, before = np.arange(len(rows)), None
    while before is None or (label != before).any():
        before = label.copy()
        for here, hit in hits(rows):
            label[here] = np.minimum(label[here], np.where(hit, label, len(rows)).min(axis=1))
        label = label[label]
    return pa.table({"id": ids.take(pa.array(rows)), "links": pa.array(links[rows]), "link": ids.take(pa.array(rows[label]))})


def _in_blocks(rows: DataFrame, sizes: DataFrame, key: str) -> DataFrame:
    """``rows`` with the pairs of blocks in which each vector meets all others
    with the same ``key``, of which there may be any number.  ``side`` tells
    apart the two blocks of a pair."""
    rows = rows.join(sizes, key).withColumn("_own", F.pmod(F.xxhash64("id"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = rows.withColumn("_other", other)
    return rows.select(key, F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"), "id", "vector",
                       F.when(F.col("_own") == F.col("_other"), -1).otherwise((F.col("_own") > F.col("_other")).cast("int")).alias("side"))


def _near_crowds(profiles: DataFrame, schema: str) -> DataFrame:
    """Links between members of a crowd and vectors near it that belong to none
    or to an earlier one."""
    near = profiles.select("id", "vector", F.explode("near").alias("crowd"))
    touched = near.groupBy("crowd").agg(F.ceil(F.count("*") / BLOCK).alias("outside"))
    sizes = (profiles.where("crowd is not null").groupBy("crowd").agg(F.ceil(F.count("*") / BLOCK).alias("inside")).join(touched, "crowd"))
    # There are at most SAMPLE / CROWD crowds.
    grid = lambda rows, own, other, side: rows.join(F.broadcast(sizes), "crowd").select(
        "crowd", F.pmod(F.xxhash64("id"), own).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other),
        "id", "vector", F.lit(side).alias("side"))
    pairs = grid(profiles.select("id", "vector", "crowd"), "inside", "outside", 0).unionByName(grid(near, "outside", "inside", 1))
    return pairs.groupBy("crowd", "inside", "outside").applyInArrow(_linked, schema)


def similar_vectors(embeddings: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Per row its id, ``n_links`` (other vectors with a cosine of ``SIMILAR`` or
    more that were found), ``component_id`` (the smallest id reachable over
    links) and ``kept``, true for the one vector that stands for its component.

    Vectors that are null or zero, hold null or non-finite entries or have
    another length than most link with nothing, nor do rows without an id, which
    are kept.  Rows that repeat an id count as one vector, the smallest of them,
    and get equal results.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    everything = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    kind, vector = (everything.schema[c].dataType.simpleString() for c in ("id", "vector"))
    links = f"id {kind}, links long, link {kind}"
    rows = finite_vectors(everything.where("id is not null"), "vector").where(F.exists("vector", lambda c: c != 0))
    count, distinct = rows.agg(F.count("*"), F.countDistinct("id")).first()
    if distinct < count:
        rows = rows.groupBy("id").agg(F.min("vector").alias("vector"))
    # The sample is the same whatever the partitions.
    sample = unit_vectors(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks())
    centres = _crowds(sample)
    alone = sample[(sample @ centres.T < _IN_CROWD).all(axis=1)]
    shared = spark.sparkContext.broadcast((centres, Forest.fit(alone, distinct * len(alone) // max(len(sample), 1))))

    def profile(batches):
        centres, _ = shared.value
        for batch in batches:
            close = unit_vectors(batch.column("vector")) @ centres.T
            member = close >= _IN_CROWD
            crowd = np.where(member.any(axis=1), member.argmax(axis=1) if len(centres) else 0, -1)
            near = (close >= _NEAR_CROWD) & (np.arange(len(centres)) > crowd[:, None]) if len(centres) else close > 2
            yield pa.record_batch({**{c: batch.column(c) for c in ("id", "vector")}, "crowd": pa.array(crowd, mask=crowd < 0),
                                   "near": pa.array([np.flatnonzero(n) for n in near], pa.list_(pa.int64()))})

    profiles = stored(rows.mapInArrow(profile, f"id {kind}, vector {vector}, crowd long, near array<long>"), "profiles")
    sparse = profiles.where("crowd is null").select("id", "vector")

    def sketched(batches):
        for batch in batches:
            u, forest = unit_vectors(batch.column("vector")), shared.value[1]
            row, leaf = forest.leaves(u)
            sketch = forest.sketches(u)[row].view(np.int64)
            yield pa.record_batch({"leaf": leaf, "id": batch.column("id").take(pa.array(row))}
                                  | {c: sketch[:, i].copy() for i, c in enumerate(_SKETCH)})

    def placed(batches):
        for batch in batches:
            row, leaf = shared.value[1].leaves(unit_vectors(batch.column("vector")))
            yield pa.record_batch({"leaf": leaf, **{c: batch.column(c).take(pa.array(row)) for c in ("id", "vector")},
                                   "side": np.full(len(row), -1, np.int32)})

    maybe = stored(sparse.mapInArrow(sketched, f"leaf long, id {kind}, " + ", ".join(f"{c} long" for c in _SKETCH)).groupBy("leaf")
                   .applyInArrow(_candidates, f"id {kind}").distinct(), "candidates")
    found = stored(sparse.join(maybe, "id", "left_semi").mapInArrow(placed, f"leaf long, id {kind}, vector {vector}, side int")
                   .groupBy("leaf").applyInArrow(_linked, links).select("id", "link"), "links")
    beside = stored(_near_crowds(profiles, links), "links")
    crowds = profiles.where("crowd is not null").groupBy("crowd").agg(F.min("id").alias("link"), (F.count("*") - 1).alias("links"))
    inside = stored(profiles.where("crowd is not null").select("id", "crowd").join(F.broadcast(crowds), "crowd").select("id", "links", "link"), "links")

    edges = found.unionByName(beside.select("id", "link")).unionByName(inside.select("id", "link"))
    groups = components(edges.withColumnRenamed("id", "item"))
    groups = groups.withColumnRenamed("member", "id")
    members = found.select("id").distinct().join(groups, "id")
    sizes = members.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    counted = (_in_blocks(sparse.join(members, "id"), sizes, "component_id").groupBy("component_id", "low", "high")
               .applyInArrow(_linked, links))
    totals = (counted.unionByName(beside).unionByName(inside).groupBy("id").agg(F.sum("links").alias("n_links")))
    out = everything.select("id").join(groups, "id", "left").join(totals, "id", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def similar_vectors_job(spark, root: str) -> DataFrame:
    """Groups of near-duplicate vectors over the whole ``embeddings`` table."""
    return similar_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")
