"""Near-duplicate documents by SuperMinHash signatures.

Each document becomes the set of its five-word shingles.  Equal sets are
collapsed first, so a group of exact copies costs one signature however large
it is.  SuperMinHash gives every shingle a random permutation of the signature
slots and a value that grows with the rank of the slot; slots are filled rank
by rank and a document stops as soon as no later rank can lower a slot.

Documents that agree in a band of the signature share a bucket.  Three steps find
the links in it without comparing all members of a large group with each other:

1. Every member is compared with one pivot, the same in all buckets that hold it.
   Union-find joins the links to groups.
2. Buckets of three and more that still hold several groups may hide a link.
   There the members outside the largest group are compared with all the others,
   by their signatures alone.  What is alike forms crowds.
3. In each crowd the same is done with the full shingle sets, which travel once.

Large buckets and crowds are cut into blocks that tasks compare side by side.  A
link counts only if the full sets reach the similarity asked for.  A pair at 75 %
shares no bucket once in 200,000 times, and its signatures differ too much for a
comparison in full about once in 20,000 times.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.components import components
from gridmart.llm.texts import WHITE_SPACE, map_blocks, mix, read_table, run_hashes, split_words, stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS = 32
ROWS = 4
_SLOTS = BANDS * ROWS
_ALIKE = 76  # equal slots, 4 deviations below what is expected at 75 %
BLOCK = 1024  # documents compared with as many others in one task
_U64 = np.uint64


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; one shingle if a text
    has fewer than five words, none if it has no words."""
    words = split_words(texts, WHITE_SPACE)
    hashes, first = run_hashes(words, words.hashes(), SHINGLE_WORDS)
    cut = np.searchsorted(first, words.first)
    return [np.unique(hashes[a:b]) for a, b in zip(cut[:-1], cut[1:])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, a row for each non-empty set."""
    sizes = np.array([len(s) for s in sets])
    best = np.full((len(sets), _SLOTS), np.iinfo(np.uint64).max, _U64)
    flat = best.reshape(-1)
    items = np.concatenate(sets) if sets else np.zeros(0, _U64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = None
    for rank in range(_SLOTS):
        draw = mix(items + _U64((2 * rank + 1) * 0xC2B2AE3D27D4EB4F % (1 << 64)))
        pick = rank + (((draw & _U64(0xFFFF)) * _U64(_SLOTS - rank)) >> _U64(16)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            at = np.arange(len(items))
            slot = order[at, pick]
            order[at, pick] = order[:, rank]
        np.minimum.at(flat, owner * _SLOTS + slot, (_U64(rank) << _U64(48)) | (draw >> _U64(16)))
        # A later rank gives larger values, so full signatures are final.
        full = (best < (_U64(rank + 1) << _U64(48))).all(axis=1)
        going = ~full[owner]
        if not going.any():
            break
        if order is None:
            items, owner, first = items[going], owner[going], pick[going]
            order = np.tile(np.arange(_SLOTS, dtype=np.uint8), (len(items), 1))
            order[np.arange(len(items)), first] = 0
        elif going.sum() < 0.7 * len(going):
            items, owner, order = items[going], owner[going], order[going]
    return best


def _profile(block: pa.RecordBatch) -> pa.RecordBatch:
    sets = shingle_sets(block.column("text"))
    some = [i for i, s in enumerate(sets) if len(s)]
    slots = signatures([sets[i] for i in some])
    sketches: list = [None] * len(sets)
    for i, row in zip(some, slots.astype(np.uint8)):
        sketches[i] = row.tobytes()
    grid = mix(slots.reshape(-1, BANDS, ROWS))
    for row in range(ROWS):  # order within a band counts
        grid[:, :, row] *= _U64(2 * row + 3)
    bands = mix(grid.sum(axis=2, dtype=_U64) + np.arange(BANDS, dtype=_U64)).view(np.int64)
    lengths = np.zeros(len(sets) + 1, np.int32)
    lengths[np.array(some, int) + 1] = BANDS
    return pa.record_batch({
        "doc_id": block.column("doc_id"),
        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
        "set_key": pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets],
                            pa.binary()),
        "sketch": pa.array(sketches, pa.binary()),
        "bands": pa.ListArray.from_arrays(pa.array(np.cumsum(lengths, dtype=np.int32)), pa.array(bands.reshape(-1)))})


def _sets(block: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch({"member": block.column("doc_id"),
                            "shingles": pa.array([s.tobytes() for s in shingle_sets(block.column("text"))],
                                                 pa.binary())})


def _sketch_matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, _SLOTS)


def _alike(batches):
    """Of joined pairs, those whose signatures allow a link."""
    for batch in batches:
        equal = (_sketch_matrix(batch.column("a")) == _sketch_matrix(batch.column("b"))).sum(axis=1)
        yield batch.select(["item", "link"]).filter(pa.array(equal >= _ALIKE))


def _similar(batches):
    """Of joined pairs, those whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            a, b = (np.frombuffer(x.as_buffer(), _U64) for x in (left, right))
            both = np.sort(np.concatenate([a, b]))
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= SIMILAR_PERCENT * (len(both) - common))
        yield batch.select(["item", "link"]).filter(pa.array(keep))


def _common_shingles(probes: pa.ChunkedArray, rows: pa.ChunkedArray):
    """For each probe, how many shingles it shares with each row, and how many
    there are in both together."""
    sets = [np.frombuffer(s, _U64) for s in [*probes.to_pylist(), *rows.to_pylist()]]
    sizes = np.array([len(s) for s in sets])
    names, ids = np.unique(np.concatenate(sets), return_inverse=True)
    first, n = np.append(0, np.cumsum(sizes)), len(probes)
    inside = np.zeros(len(names) + 1, np.int32)
    for p in range(n):
        own = ids[first[p]:first[p + 1]]
        inside[own] = 1
        common = np.add.reduceat(inside[ids[first[n]:]], first[n:-1] - first[n])
        inside[own] = 0
        yield common, sizes[n:] + sizes[p] - common


def _compared(table: pa.Table) -> pa.Table:
    """One block of probes against one of rows: what is alike, by full sets if the
    table has them, else by sketches, with the first document it is connected to."""
    probe = table.column("probe")
    probes, rows = table.filter(probe), table.filter(pc.invert(probe))
    hits = np.zeros((len(probes), len(rows)), bool)
    if len(probes) and len(rows):
        if "shingles" in table.column_names:
            for p, (common, union) in enumerate(_common_shingles(probes.column("shingles"), rows.column("shingles"))):
                hits[p] = 100 * common >= SIMILAR_PERCENT * union
        else:
            a, b = (_sketch_matrix(t.column("sketch")) for t in (probes, rows))
            for p in range(len(a)):
                hits[p] = (b == a[p]).sum(axis=1) >= _ALIKE
        label = [t.column("label").to_numpy(zero_copy_only=False) for t in (probes, rows)]
        hits &= label[0][:, None] != label[1]
    left, right, none = np.arange(len(probes)), np.full(len(rows), len(probes)), len(probes)
    while hits.any():  # labels settle along the links of the block
        right = np.where(hits, left[:, None], none).min(axis=0)
        new = np.minimum(left, np.where(hits, right, none).min(axis=1))
        if (new == left).all():
            break
        left = new
    some = hits.any(axis=1)
    item = pa.chunked_array([*probes.column("member").filter(pa.array(some)).chunks, *rows.column("member").filter(pa.array(right < none)).chunks],
                            table.schema.field("member").type)
    link = probes.column("member").take(pa.array(np.concatenate([left[some], right[right < none]])))
    return pa.table({"item": item.combine_chunks(), "link": link.combine_chunks()})


def _across(rows: DataFrame, key: str, kind: str) -> DataFrame:
    """What is alike (``item``, ``link``) among the ``rows`` with one ``key`` but
    different labels: all rows outside a key's most frequent label are probes and
    meet all its rows, block by block."""
    labels = rows.groupBy(key, "label").agg(F.count("*").alias("_c"))
    tops = (labels.groupBy(key).agg(F.max(F.struct("_c", "label")).alias("_top"), F.sum("_c").alias("_n"), F.count("*").alias("_g"))
            .where("_g > 1").select(key, F.col("_top.label").alias("_main"), F.ceil(F.col("_n") / BLOCK).alias("blocks"),
                                    F.ceil((F.col("_n") - F.col("_top._c")) / BLOCK).alias("probe_blocks")))
    rows = rows.join(tops, key)
    own = lambda parts: F.pmod(F.xxhash64("member"), parts)
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    data = [c for c in ("member", "label", "sketch", "shingles") if c in rows.columns]
    grid = (rows.select(key, own("blocks").alias("_b"), every("probe_blocks").alias("_p"), F.lit(False).alias("probe"), *data)
            .unionByName(rows.where("label <> _main").select(key, every("blocks").alias("_b"), own("probe_blocks").alias("_p"),
                                                             F.lit(True).alias("probe"), *data)))
    return grid.groupBy(key, "_b", "_p").applyInArrow(_compared, f"item {kind}, link {kind}")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, its group's
    ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept``, true for the one document that stands for the group.

    Null, empty and blank texts have no shingles and link with nothing, and so
    does a row without an id, which is kept.  Repeated rows get equal results.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    profiles = stored(map_blocks(docs, _profile, f"doc_id {kind}, n_shingles long, set_key binary, sketch binary, bands array<long>"),
                      "profiles")
    classes = stored(profiles.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("member"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"),
        F.first("sketch").alias("sketch"), F.first("bands").alias("bands")), "classes")
    keyed = classes.select("member", "size", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("_n"), F.min(F.struct(F.xxhash64("member"), "member", "size")).alias("_pivot")).where("_n > 1")
    buckets = stored(keyed.join(shared, "key").select("key", "_n", "member", "size", F.col("_pivot.member").alias("pivot"),
                                                      F.col("_pivot.size").alias("pivot_size")), "buckets")
    sketches = classes.select("member", "sketch")

    def with_sets(members: DataFrame) -> DataFrame:
        wanted = docs.join(members.select(F.col("member").alias("doc_id")).distinct(), "doc_id", "left_semi")
        # Rows that repeat an id have one set only.
        return stored(map_blocks(wanted, _sets, f"member {kind}, shingles binary").dropDuplicates(["member"]), "sets")

    near = 100 * F.least("size", "pivot_size") >= SIMILAR_PERCENT * F.greatest("size", "pivot_size")
    pairs = buckets.where((F.col("member") != F.col("pivot")) & near).select(F.col("member").alias("item"), F.col("pivot").alias("link")).distinct()
    pairs = stored(pairs.join(sketches.select(F.col("member").alias("item"), F.col("sketch").alias("a")), "item")
                   .join(sketches.select(F.col("member").alias("link"), F.col("sketch").alias("b")), "link")
                   .select("item", "link", "a", "b").mapInArrow(_alike, f"item {kind}, link {kind}"), "pairs")
    sets = with_sets(pairs.select(F.explode(F.array("item", "link")).alias("member")))
    links = stored(pairs.join(sets.select(F.col("member").alias("item"), F.col("shingles").alias("left")), "item")
                   .join(sets.select(F.col("member").alias("link"), F.col("shingles").alias("right")), "link")
                   .mapInArrow(_similar, f"item {kind}, link {kind}"), "links")
    groups = components(links)

    def labelled(rows: DataFrame) -> DataFrame:
        return rows.join(groups, "member", "left").withColumn("label", F.coalesce("component_id", "member")).drop("component_id")

    # In buckets of two the pivot has met all.
    crowded = labelled(buckets.where("_n > 2").select("key", "member")).join(sketches, "member")
    alike = stored(_across(crowded, "key", kind), "alike")
    if not alike.isEmpty():
        crowds = components(alike).withColumnRenamed("component_id", "crowd")
        more = stored(_across(labelled(crowds).join(with_sets(crowds), "member"), "crowd", kind), "links")
        if not more.isEmpty():
            groups = components(links.unionByName(more))

    # Only sets with copies or links need a lookup.
    named = (classes.join(groups, "member", "left").where("copies > 1 or component_id is not null")
             .select("set_key", F.coalesce("component_id", "member").alias("component_id")))
    out = profiles.drop("bands", "sketch").join(named, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicates_job(spark, root: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"))
