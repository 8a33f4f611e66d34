"""Conversations merged into a trie of shared beginnings.

Chats made from one prompt or branched from one another begin with the same
turns.  A trie holds each beginning once and tells how many conversations share
it, where they branch and how many words needn't be repeated.

The trie is built by a van Emde Boas recursion.  Conversations are cut at half
the depth; the beginning up to the cut gets a name, a digest that equal
beginnings share.  The named halves make the upper trie and the rest, sorted by
name, a forest of lower tries.  All of these are cut again at half their depth,
in one step, until each holds single turns.  On the way back the totals of lower
tries are grafted onto the nodes above their cut, in steps of doubling height.
A trie of depth ``d`` thus takes about ``log2(d)`` steps each way.  All rows are
narrow and keyed by conversation and depth, so no conversation, shared beginning
or group of copies gathers in one task.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.texts import stored
from gridmart.operators.dictionary import dense_sequence

WORD = r"[^\x20\x09-\x0D]+"
_IDS = 4096  # whose decimal forms are joined in one row


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _numbered(turns: DataFrame) -> DataFrame:
    """Each turn's digest and words with ``at``, its place from 0.  A global sort
    finds the places, as one conversation may hold many of all turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", _digest(F.length(role).cast("string"), F.lit(":"), role, text).alias("name"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    turns = stored(dense_sequence(turns, ["conv_id", F.asc_nulls_first("turn"), "name"], "_seq"), "turns")
    first = turns.groupBy("conv_id").agg(F.min("_seq").alias("_first"))
    return stored(turns.join(first, "conv_id").select("conv_id", (F.col("_seq") - F.col("_first")).alias("at"), "name", "words"),
                  "turns")


def _beginnings(turns: DataFrame, conversations: DataFrame, levels: int) -> DataFrame:
    """The name of every beginning: ``conv_id``, ``depth`` (turns), ``name``."""
    at = F.col("at")
    stretches = [turns.select("conv_id", "at", "name")]  # of 1, 2, 4, ... turns
    for _ in range(1, levels):
        stretches.append(stored(
            stretches[-1].groupBy("conv_id", F.shiftright("at", 1).alias("at"))
            .agg(F.min_by("name", "at").alias("_a"), F.max_by("name", "at").alias("_b"), F.count("*").alias("_n"))
            .where("_n = 2").select("conv_id", "at", _digest(F.col("_a"), F.col("_b")).alias("name")), "stretches"))
    cuts = conversations.select("conv_id", F.lit(0).cast("long").alias("at"), F.lit(b"").alias("name"))
    for stretch in reversed(stretches):
        halves = stretch.where(at % 2 == 0).select("conv_id", F.shiftright("at", 1).alias("at"), F.col("name").alias("_half"))
        deeper = cuts.join(halves, ["conv_id", "at"]).select("conv_id", (at * 2 + 1).alias("at"), _digest(F.col("name"), F.col("_half")).alias("name"))
        cuts = stored(cuts.select("conv_id", (at * 2).alias("at"), "name").unionByName(deeper), "cuts")
    return cuts.withColumnRenamed("at", "depth")


def _hashed(batches):
    """SHA-256 of each name's joined ``ids``, which come in order; a name's rows
    may spread over batches."""
    name, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()):
            if key != name:
                if digest:
                    done.append((name, digest.hexdigest()))
                name, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.record_batch([pa.array([d[k] for d in done], t) for k, t in ((0, pa.binary()), (1, pa.string()))], ["name", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([name], pa.binary()), pa.array([digest.hexdigest()])], ["name", "ends_sha256"])


def _ends(beginnings: DataFrame) -> DataFrame:
    """Per node at which conversations end, the digest of their ids."""
    ends = beginnings.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"))
    joined = ends.groupBy("name", F.floor(F.col("conv_id") / _IDS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return joined.repartition("name").sortWithinPartitions("name", "block").select("name", "ids").mapInArrow(
        _hashed, "name binary, ends_sha256 string")


def _grafted(nodes: DataFrame, beginnings: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with ``n_leaves`` and ``saved_tokens`` summed over subtrees.

    Before each step they are sums over tries of the height ``half``; the step
    adds the lower tries of twice that height to all nodes above them.
    """
    for level in range(levels):
        half = 1 << level
        within = F.col("depth") % (2 * half)
        lower = nodes.where(within == half).select("conv_id", F.col("depth").alias("cut"), "n_leaves", "saved_tokens")
        grafts = (beginnings.where(within < half).select("conv_id", "name", (F.col("depth") - within + half).alias("cut"))
                  .join(lower, ["conv_id", "cut"])
                  .groupBy("name").agg(F.sum("n_leaves").alias("_l"), F.sum("saved_tokens").alias("_s")))
        nodes = stored(nodes.join(grafts, "name", "left")
                       .withColumn("n_leaves", F.col("n_leaves") + F.coalesce("_l", F.lit(0)))
                       .withColumn("saved_tokens", F.col("saved_tokens") + F.coalesce("_s", F.lit(0))).drop("_l", "_s"), "nodes")
    return nodes


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``
    (``conv_id`` long, ``turn``, ``role``, ``text``; other columns are ignored).

    ``conv_id`` is the smallest conversation with that beginning and, with
    ``depth`` (its number of turns), names the node; ``parent_conv_id`` with the
    depth before names its parent.  Further columns: ``n_convs``, ``n_children``,
    ``n_leaves`` (of the subtree), ``saved_tokens`` (words that the subtree's
    conversations needn't repeat) and ``ends_sha256``, the SHA-256 of the ids of
    the conversations that end there, in order and joined by commas.

    Turns are ordered by ``turn``, nulls first; equal ones in a fixed order.  A
    null role or text counts as empty.  Repeated rows are turns of their own.
    Turns without ``conv_id`` are left out.  ``conversations`` (``conv_id``) adds
    conversations without turns, which end at the root.  Without conversations
    there is no node.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    turns = _numbered(turns)
    levels = ((turns.agg(F.max("at")).first()[0] or 0) + 1).bit_length()
    beginnings = _beginnings(turns, ids.where("conv_id is not null").distinct(), levels)
    nodes = stored(beginnings.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                                  F.first("depth").alias("depth")), "nodes")
    parents = beginnings.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    words = turns.select("conv_id", (F.col("at") + 1).alias("depth"), "words")
    nodes = nodes.join(parents, ["conv_id", "depth"], "left").join(words, ["conv_id", "depth"], "left")
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "name", "left").select(
        "name", "conv_id", "depth", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))).alias("saved_tokens")), "nodes")
    above = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (_grafted(nodes, beginnings, levels).join(above, "parent", "left").join(_ends(beginnings), "name", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
