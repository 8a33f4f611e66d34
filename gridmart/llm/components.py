"""Connected components of links, by union-find in tasks and label rounds."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.texts import stored


def _forest(batches):
    """Union-find over the links of one task: each document with its root, so
    that at most one link per document leaves the task."""
    root: dict = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for batch in batches:
        for a, b in zip(batch.column("item").to_pylist(), batch.column("link").to_pylist()):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    if root:
        yield pa.RecordBatch.from_pylist([{"item": x, "link": find(x)} for x in root])


def components(links: DataFrame) -> DataFrame:
    """Each linked ``member`` of ``links`` (``item``, ``link``) with its
    ``component_id``, the smallest member it is connected to.

    A round costs one shuffle: every member takes the smallest label among its
    own and its neighbours', then that label's own label.  Labels are kept as
    tables, whose size Spark knows, so it can broadcast small ones.
    """
    kind = links.schema["item"].dataType.simpleString()
    forest = stored(links.mapInArrow(_forest, f"item {kind}, link {kind}"), "forest")
    edges = forest.where("item <> link")
    edges = edges.unionByName(edges.select(F.col("link").alias("item"), F.col("item").alias("link")))
    labels = stored(forest.groupBy("item").agg(F.min("link").alias("label")), "labels")
    while True:
        near = edges.join(labels.select(F.col("item").alias("link"), "label"), "link")
        best = (labels.select("item", "label", F.col("label").alias("old"))
                .unionByName(near.select("item", "label", F.lit(None).cast(kind).alias("old")))
                .groupBy("item").agg(F.min("label").alias("best"), F.max("old").alias("old")))
        hop = labels.select(F.col("item").alias("best"), "label")
        labels = stored(best.join(hop, "best").select("item", "label", "old"), "labels")
        if labels.where("label <> old").isEmpty():
            return labels.select(F.col("item").alias("member"), F.col("label").alias("component_id"))
