"""Changelog folds: latest value per key, validity intervals, snapshots.

A changelog is a feed of versions per key, some of them deletes. Folding it
keeps, per key, the version that sorts last; a key whose last version is a
delete has no row. The folds are aggregations with map-side partial results,
so a key that carries a large share of all versions costs one partial row per
task before the shuffle, never a whole task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlink.operators.joins import micros


def latest_by_key(changes: DataFrame, on: str, order_by: list[str], deleted: str = "deleted") -> DataFrame:
    """One row per key whose greatest change by ``order_by`` is not a delete.

    Ties in ``order_by`` should not occur; list enough columns to break them.
    The result keeps every column of ``changes`` except ``deleted``.
    """
    cols = [c for c in changes.columns if c != on]
    last = F.max_by(F.struct(*cols), F.struct(*order_by))
    folded = changes.groupBy(on).agg(last.alias("_last"))
    keep = [c for c in cols if c != deleted]
    return (folded.where(~F.col(f"_last.{deleted}"))
            .select(on, *[F.col("_last").getField(c).alias(c) for c in keep]))


def snapshot_as_of(changes: DataFrame, on: str, time_col: str, order_by: list[str], as_of,
                   deleted: str = "deleted") -> DataFrame:
    """The table as it stood at ``as_of``: latest change at or before it, deletes removed.

    The time bound is a plain filter on the time column, so it reaches the scan.
    """
    bounded = changes.where(F.col(time_col) <= F.lit(as_of).cast("timestamp"))
    return latest_by_key(bounded, on, order_by, deleted)


def next_in_time(df: DataFrame, on: str, time_col: str, seq_col: str, into: str = "next_time",
                 bucket="1 hour") -> DataFrame:
    """Add the time of each row's successor in its key's ``(time, seq)`` order.

    The successor is found with ``lead`` inside ``(key, time bucket)``; a row
    that is last in its bucket takes the first time of the key's next
    non-empty bucket, found by a coarse pass over per-bucket first rows. A key's
    rows are therefore never gathered into one task. The last row of a key gets
    null.
    """
    bw = micros(bucket)
    t = F.unix_micros(F.col(time_col))
    x = df.withColumn("_b", F.floor(t / bw))
    firsts = x.groupBy(on, "_b").agg(F.min(F.col(time_col)).alias("_first"))
    w_coarse = Window.partitionBy(on).orderBy("_b")
    following = firsts.select(on, "_b", F.lead("_first").over(w_coarse).alias("_following"))
    w_fine = Window.partitionBy(on, "_b").orderBy(time_col, seq_col)
    inside = x.withColumn("_in", F.lead(F.col(time_col)).over(w_fine))
    out = inside.join(following, [on, "_b"], "left")
    return out.select(*df.columns, F.coalesce("_in", "_following").alias(into))


def with_previous(df: DataFrame, on: str, order_by: list[str], columns: list[str], into: str = "previous",
                  bucket="1 hour") -> DataFrame:
    """Add ``into``: ``columns`` of the row before each one in its key's order, null for a key's first row.

    ``order_by`` starts with the event time. As in ``next_in_time``, ``lag`` runs inside
    ``(key, time bucket)``, and a bucket's first row takes the last row of the key's previous
    non-empty bucket, so a busy key is spread over many tasks.
    """
    x = df.withColumn("_b", F.floor(F.unix_micros(F.col(order_by[0])) / micros(bucket))).withColumn("_own", F.struct(*columns))
    lasts = x.groupBy(on, "_b").agg(F.max_by("_own", F.struct(*order_by)).alias("_last"))
    earlier = lasts.select(on, "_b", F.lag("_last").over(Window.partitionBy(on).orderBy("_b")).alias("_earlier"))
    inside = x.withColumn("_before", F.lag("_own").over(Window.partitionBy(on, "_b").orderBy(*order_by)))
    return inside.join(earlier, [on, "_b"], "left").select(*df.columns, F.coalesce("_before", "_earlier").alias(into))


def validity_history(versions: DataFrame, on: str, time_col: str, seq_col: str,
                     deleted: str = "deleted", bucket="1 hour") -> DataFrame:
    """One row per non-delete version with ``valid_from`` and ``valid_to``.

    ``valid_to`` is the time of the key's next version (update or delete) in
    ``(time, seq)`` order, null for the last. For any instant T the row with
    ``valid_from <= T < valid_to`` is the version a point-in-time lookup at T
    uses, except where the next version shares its time.
    """
    nxt = next_in_time(versions, on, time_col, seq_col, "valid_to", bucket)
    return (nxt.where(~F.col(deleted))
            .withColumnRenamed(time_col, "valid_from")
            .drop(deleted))
