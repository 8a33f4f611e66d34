"""Table maintenance: each operator takes the current table and a batch and
returns the next state of the table.  All are idempotent: applying the same
batch to their own output changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.operators.rows import keep_first, keep_last


def split_rejects(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, rejected): ``reason`` is NULL for good rows.

    Rejected rows keep all their columns plus a ``reason`` column, so a bad
    row is reported with its key and the rest of the batch still loads.
    """
    tagged = df.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return good, tagged.where(F.col("reason").isNotNull())


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                     order: Sequence[str | Column]) -> tuple[DataFrame, DataFrame]:
    """Add the first batch row of every key the target lacks.

    Existing rows never change.  Returns ``(new_target, added_rows)``.
    """
    first = keep_first(batch, keys, order)
    added = first.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(added.select(*target.columns)), added


def update_matched(target: DataFrame, updates: DataFrame, on: dict[str, str],
                   columns: dict[str, str]) -> DataFrame:
    """Overwrite ``columns`` (target name -> update name) on every target row
    whose ``on`` columns (target name -> update name) match an update row.

    ``updates`` must hold one row per key.  A NULL in the update overwrites;
    update rows matching nothing add nothing.
    """
    u = updates.select(*[F.col(src).alias(f"_k_{dst}") for dst, src in on.items()],
                       *[F.col(src).alias(f"_v_{dst}") for dst, src in columns.items()],
                       F.lit(True).alias("_hit"))
    cond = [F.col(dst) == F.col(f"_k_{dst}") for dst in on]
    joined = target.join(u, cond, "left")
    out = [F.when(F.col("_hit"), F.col(f"_v_{c}").cast(target.schema[c].dataType))
           .otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
           for c in target.columns]
    return joined.select(*out)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           order: Sequence[str | Column] | None = None,
           unmatched: dict[str, object] | None = None) -> DataFrame:
    """Insert new keys and overwrite the columns the batch carries on known
    keys; the last batch row of each key wins; other target columns survive.

    Without ``order`` the batch must already hold one row per key.
    ``unmatched`` sets columns (name -> value) on target rows the batch lacks,
    in the same join, so "flag what the snapshot no longer contains" costs no
    second pass.
    """
    last = keep_last(batch, keys, order) if order is not None else batch
    carried = [c for c in last.columns if c not in keys and c in target.columns]
    b = last.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in carried],
                    F.lit(True).alias("_in_batch"))
    joined = target.withColumn("_in_target", F.lit(True)).join(b, list(keys), "full_outer")
    unmatched = unmatched or {}
    out = []
    for c in target.columns:
        if c in keys:
            col = F.col(c)
        elif c in carried:
            col = F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(F.col(c))
        else:
            col = F.col(c)
        if c in unmatched:
            col = F.when(F.col("_in_batch").isNull(), F.lit(unmatched[c]).cast(target.schema[c].dataType)).otherwise(col)
        out.append(col.alias(c))
    return joined.select(*out)


def high_water_mark(df: DataFrame, time_col: str):
    """The newest ``time_col`` in ``df`` (None when empty): one scalar."""
    return df.agg(F.max(time_col).alias("mark")).first()["mark"]


def high_water_append(target: DataFrame, source: DataFrame, time_col: str,
                      mark=None) -> tuple[DataFrame, DataFrame]:
    """Append source rows strictly newer than the target's newest ``time_col``.

    Rows at or below the mark are never copied, even when missing from the
    target; an empty target takes everything.  ``mark`` may be passed when the
    caller already knows it.  Returns ``(new_target, added)``.
    """
    if mark is None:
        mark = high_water_mark(target, time_col)
    fresh = source if mark is None else source.where(F.col(time_col) > F.lit(mark))
    return insert_if_absent(target, fresh, [time_col], [time_col])


def file_changes(archive: DataFrame, landing: DataFrame) -> DataFrame:
    """Class landed files as ``new``, ``changed`` or ``unchanged`` against the
    archive by name, size and modification time.
    """
    a = archive.select(F.col("name").alias("_name"), F.col("length").alias("_len"),
                       F.col("modificationTime").alias("_mtime"))
    j = landing.join(a, F.col("name") == F.col("_name"), "left")
    same = (F.col("length").eqNullSafe(F.col("_len"))
            & F.col("modificationTime").eqNullSafe(F.col("_mtime")))
    change = (F.when(F.col("_name").isNull(), F.lit("new"))
              .when(same, F.lit("unchanged")).otherwise(F.lit("changed")))
    return j.withColumn("change", change).drop("_name", "_len", "_mtime")
