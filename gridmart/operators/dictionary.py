"""Surrogate-key dictionaries: ``(dictionary, id, label)`` tables whose ids
never move once given.

New labels are numbered after the current largest id in the order of their
first appearance.  Numbering uses a distributed dense sequence (a range
partitioned sort plus per-partition offsets) rather than one global window,
so a dictionary with millions of labels (street names, say) is numbered by
all executors at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.operators.rows import bounded_broadcast
from gridmart.session import cut_lineage

DICTIONARY_SCHEMA = T.StructType([
    T.StructField("dictionary", T.StringType(), False),
    T.StructField("id", T.LongType(), False),
    T.StructField("label", T.StringType(), True),
])


def dense_sequence(df: DataFrame, order: Sequence[str | Column], name: str = "seq") -> DataFrame:
    """Attach ``name``: 1, 2, 3, ... over all rows of ``df`` in ``order``.

    The sort range-partitions the rows; after a reliable checkpoint fixes the
    partitions, each partition's rows count from the number of rows in the
    partitions before it.  The offsets table has one row per partition, so
    broadcasting it is bounded by the partition count.
    """
    ordered = cut_lineage(df.orderBy(*order))
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + local + 1)
            .drop("_pid", "_mid", "_off"))


def _nth_allowed(n: Column, reserved: Sequence[int]) -> Column:
    """The n-th positive integer that is not reserved (reserved ids are skipped)."""
    out = n
    for r in sorted(reserved):
        out = F.when(out >= r, out + 1).otherwise(out)
    return out


def extend_dictionaries(dims: DataFrame, first_seen: DataFrame,
                        reserved: dict[str, Sequence[int]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Give every unseen label an id after its dictionary's largest id.

    ``first_seen`` holds ``(dictionary, label, first)`` with one row per
    label; ``first`` orders new labels (their first appearance).  ``reserved``
    lists ids a dictionary never hands out.  Returns ``(new_dims, added)``.
    """
    reserved = reserved or {}
    new = first_seen.join(dims.select("dictionary", "label"), ["dictionary", "label"], "left_anti")
    numbered = dense_sequence(new, ["dictionary", "first", "label"], "_seq")
    # Per dictionary: where its new labels start in the sequence, and how many
    # ids it already uses.  Both tables hold one row per dictionary.
    starts = numbered.groupBy("dictionary").agg(F.min("_seq").alias("_start"))
    used = dims.groupBy("dictionary").agg(F.max("id").alias("_max"))
    base = starts.join(used, "dictionary", "left").fillna(0, ["_max"])
    rank = F.col("_seq") - F.col("_start") + 1
    ids = None
    for d, rs in reserved.items():
        skipped = F.lit(0)
        for r in rs:
            skipped = skipped + F.when(F.col("_max") >= r, 1).otherwise(0)
        cand = _nth_allowed(F.col("_max") - skipped + rank, rs)
        ids = (ids if ids is not None else F).when(F.col("dictionary") == d, cand)
    plain = F.col("_max") + rank
    idcol = ids.otherwise(plain) if ids is not None else plain
    added = (numbered.join(F.broadcast(base), "dictionary")
             .select("dictionary", idcol.cast("long").alias("id"), "label"))
    return dims.select("dictionary", "id", "label").unionByName(added), added


def labels_first_seen(rows: DataFrame, fields: dict[str, str], order: Sequence[str | Column],
                      skip_empty: bool) -> DataFrame:
    """``(dictionary, label, first)`` for every distinct label of ``fields``
    (dictionary name -> column), ``first`` the smallest ``order`` struct.

    One unpivot and one aggregate cover all dictionaries in a single pass.
    ``skip_empty`` drops '' and NULL, which encode as id 0 and create nothing.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dictionary"), F.col(c).alias("label"))
                      for d, c in fields.items()])
    long = rows.select(F.struct(*[F.col(c) if isinstance(c, str) else c for c in order]).alias("_o"),
                       F.explode(pairs).alias("_p")).select("_o", "_p.dictionary", "_p.label")
    if skip_empty:
        long = long.where(F.col("label").isNotNull() & (F.col("label") != ""))
    return long.groupBy("dictionary", "label").agg(F.min("_o").alias("first"))


# Labels sent to all tasks at most: about 50 MB.
BROADCAST_LABELS = 500_000


def sized_dictionaries(dims: DataFrame) -> DataFrame:
    """``dims`` materialised, and marked for a broadcast if they are small."""
    return bounded_broadcast(cut_lineage(dims), BROADCAST_LABELS)


def encode(df: DataFrame, dims: DataFrame, dictionary: str, column: str, alias: str,
           empty_is_zero: bool) -> DataFrame:
    """Replace ``column`` by its id in ``dictionary`` as ``alias``.

    With ``empty_is_zero`` '' and NULL encode as 0.  Pass ``dims`` through
    :func:`sized_dictionaries` first, so that rows with a frequent label aren't
    shuffled to one task.
    """
    d = dims.where(F.col("dictionary") == dictionary).select(
        F.col("label").alias(f"_l_{alias}"), F.col("id").alias(f"_id_{alias}"))
    j = df.join(d, F.col(column) == F.col(f"_l_{alias}"), "left")
    idc = F.col(f"_id_{alias}")
    if empty_is_zero:
        idc = F.when(F.col(column).isNull() | (F.col(column) == ""), F.lit(0).cast("long")).otherwise(idc)
    return j.withColumn(alias, idc).drop(f"_l_{alias}", f"_id_{alias}")
