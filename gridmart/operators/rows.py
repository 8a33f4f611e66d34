"""Choosing rows: first or last per key, ordered reports, bounded broadcasts.

First-wins and last-wins are aggregates (``min_by`` / ``max_by`` over a struct
of the ordering columns), not windows: a hash aggregate combines map-side, so a
key holding a third of all rows is reduced in every task before the shuffle
instead of being sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
          largest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    payload = F.struct(*[F.col(c) for c in rest])
    rank = F.struct(*_cols(order))
    agg = F.max_by(payload, rank) if largest else F.min_by(payload, rank)
    return (df.groupBy(*keys).agg(agg.alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
            .select(*df.columns))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The first row of each key in ``order`` (ascending, NULLs first).

    The order should be total within a key; rows tied on every order column
    are interchangeable for the caller.
    """
    return _pick(df, keys, order, largest=False)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The last row of each key in ``order``: the last write wins."""
    return _pick(df, keys, order, largest=True)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Beyond the bound the DataFrame is returned as is and the planner (with
    AQE's runtime statistics) picks a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          rank_name: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their rank 1..k.

    Two phases keep every window small: rows are first ranked within
    ``(group, salt)`` slices of a group (salt from a hash of the whole row) and
    only each slice's first ``k`` survive; the final ranking then sees at most
    ``salt_buckets * k`` rows per group, however large the group is.
    ``order`` must be total for ranks to be deterministic.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_name, F.row_number().over(w2).cast("int")).where(F.col(rank_name) <= k)
