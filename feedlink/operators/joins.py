"""Time-band and point-in-time joins of keyed feeds.

Both joins partition on the key *and* a time bucket, so one very busy key is
spread over many tasks instead of landing in one.

``interval_join`` is an inner equi-join on the key with a band condition on
event time (both bounds inclusive). Each left row is copied to the buckets its
band touches (at most two, with the default bucket of twice the band), each
right row sits in its own bucket, and the exact band condition runs after the
equi-join on ``(key, bucket)``; every pair is found exactly once.

``asof_join`` gives every probe row the version of its key with the greatest
``(time, seq)`` at or before the probe's time. Within a bucket a running
``last`` over ``(time, side, seq)`` finds the version, versions sorting before
probes at equal times. The version in force at a bucket's start is carried in
from a coarse pass over per-bucket last versions, whose size per key is bounded
by the number of buckets, not by the key's traffic.

``nearest_gap`` works the same way in both directions: it measures how far each
probe is from the closest event of its key, however far that is.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNITS = {"microsecond": 1, "millisecond": 1000, "second": 10 ** 6, "minute": 60 * 10 ** 6,
          "hour": 3600 * 10 ** 6, "day": 86400 * 10 ** 6}


def micros(span) -> int:
    """Microseconds of a duration given as a timedelta, a number of seconds, or
    text such as ``'60 seconds'``, ``'1 day'`` or ``'23 hours 58 minutes'``."""
    if isinstance(span, dt.timedelta):
        return int(round(span.total_seconds() * 10 ** 6))
    if isinstance(span, (int, float)):
        return int(round(span * 10 ** 6))
    total = 0
    parts = re.findall(r"(-?\d+(?:\.\d+)?)\s*([a-z]+?)s?\b", span.strip().lower())
    if not parts:
        raise ValueError(f"cannot read duration {span!r}")
    for number, unit in parts:
        if unit not in _UNITS:
            raise ValueError(f"unknown unit {unit!r} in {span!r}")
        total += float(number) * _UNITS[unit]
    return int(round(total))


def _us(col: Column) -> Column:
    return F.unix_micros(col)


def interval_join(left: DataFrame, right: DataFrame, on: str, left_time: str, right_time: str,
                  within, how: str = "inner", bucket=None) -> DataFrame:
    """Join rows with equal ``on`` and times at most ``within`` apart.

    ``how`` is ``inner`` (every pair; all left columns and the right columns
    other than ``on``), ``left_semi`` or ``left_anti`` (left rows with or
    without a partner). ``left`` and ``right`` must not share column names
    other than ``on``. ``bucket`` (default ``2 * within``) is the width of the
    time buckets added to the join key; the side whose rows are not returned on
    their own is copied to the buckets its band touches.
    """
    w = micros(within)
    b = micros(bucket) if bucket is not None else max(2 * w, 1)

    def spread(df, time_col):
        t = _us(F.col(time_col))
        return df.withColumn("_jb", F.explode(F.sequence(F.floor((t - w) / b), F.floor((t + w) / b))))

    def own(df, time_col):
        return df.withColumn("_jb", F.floor(_us(F.col(time_col)) / b))

    if how == "inner":
        lx, rx = spread(left, left_time), own(right, right_time)
    elif how in ("left_semi", "left_anti"):
        lx, rx = own(left, left_time), spread(right, right_time)
    else:
        raise ValueError(f"unsupported join type {how!r}")
    rx = rx.withColumnRenamed(on, "_jk").withColumnRenamed("_jb", "_jb_r")
    lt, rt = _us(F.col(left_time)), _us(F.col(right_time))
    cond = ((F.col(on) == F.col("_jk")) & (F.col("_jb") == F.col("_jb_r"))
            & (rt >= lt - w) & (rt <= lt + w))
    joined = lx.join(rx, cond, how)
    if how != "inner":
        return joined.select(*left.columns)
    right_cols = [c for c in right.columns if c != on]
    return joined.select(*left.columns, *right_cols)


def asof_join(probes: DataFrame, versions: DataFrame, on: str, probe_time: str, version_time: str,
              version_seq: str, into: str = "version", bucket="10 minutes",
              probe_keys: DataFrame | None = None) -> DataFrame:
    """Attach to each probe row the latest version of its key at its time.

    ``versions`` holds one row per version: ``on``, ``version_time``,
    ``version_seq`` and any payload columns. The result is every probe row
    (exactly once, probe columns unchanged) plus ``into``, a struct of the
    version's columns other than ``on``, or null when the key has no version at
    or before the probe's time. A version at exactly the probe's time applies;
    equal times go to the greater ``version_seq``. Deleting versions are
    versions like any other: the caller decides what a delete means, so an
    older version is never reached past a newer delete.

    ``probes`` is read twice unless ``probe_keys`` is given: rows of ``on`` and
    ``probe_time`` that include those of every probe. Probes that are costly to
    compute, such as the result of a join, can take them from their inputs.
    """
    bw = micros(bucket)
    pcols = probes.columns
    vcols = [c for c in versions.columns if c != on]
    p_struct = F.struct(*[F.col(c) for c in pcols])
    v_struct = F.struct(*[F.col(c) for c in vcols])

    p = probes.select(F.col(on).alias("_key"), _us(F.col(probe_time)).alias("_t"),
                      p_struct.alias("_p"))
    p = p.withColumn("_b", F.floor(F.col("_t") / bw))
    # A null key matches nothing, so versions without a key are never candidates.
    v = versions.where(F.col(on).isNotNull()).select(F.col(on).alias("_key"), _us(F.col(version_time)).alias("_t"),
                        F.col(version_seq).cast("long").alias("_s"), v_struct.alias("_v"))
    v = v.withColumn("_b", F.floor(F.col("_t") / bw))
    p_type = p.schema["_p"].dataType
    v_type = v.schema["_v"].dataType

    # Coarse pass: the last version of each (key, bucket), then for every bucket
    # holding probes, the last version of the buckets before it.
    v_last = v.groupBy("_key", "_b").agg(F.max_by("_v", F.struct("_t", "_s")).alias("_v"))
    keys = probes if probe_keys is None else probe_keys
    probe_buckets = keys.select(F.col(on).alias("_key"), F.floor(_us(F.col(probe_time)) / bw).alias("_b")).distinct()
    coarse = (probe_buckets.select("_key", "_b", F.lit(0).alias("_o"), F.lit(None).cast(v_type).alias("_v"))
              .unionByName(v_last.select("_key", "_b", F.lit(1).alias("_o"), "_v")))
    w_coarse = Window.partitionBy("_key").orderBy("_b", "_o").rowsBetween(Window.unboundedPreceding, 0)
    carry = (coarse.withColumn("_c", F.last("_v", ignorenulls=True).over(w_coarse))
             .where((F.col("_o") == 0) & F.col("_c").isNotNull())
             .select("_key", "_b", (F.col("_b") * bw - 1).alias("_t"), F.lit(-1).alias("_o"),
                     F.lit(None).cast("long").alias("_s"), F.col("_c").alias("_v"),
                     F.lit(None).cast(p_type).alias("_p")))

    # Fine pass within each (key, bucket): carried version, versions, probes.
    fine = (v.select("_key", "_b", "_t", F.lit(0).alias("_o"), "_s", "_v", F.lit(None).cast(p_type).alias("_p"))
            .unionByName(carry)
            .unionByName(p.select("_key", "_b", "_t", F.lit(1).alias("_o"), F.lit(None).cast("long").alias("_s"),
                                  F.lit(None).cast(v_type).alias("_v"), "_p")))
    w_fine = Window.partitionBy("_key", "_b").orderBy("_t", "_o", "_s").rowsBetween(Window.unboundedPreceding, 0)
    out = (fine.withColumn("_a", F.last("_v", ignorenulls=True).over(w_fine))
           .where(F.col("_o") == 1))
    return out.select(*[F.col("_p").getField(c).alias(c) for c in pcols], F.col("_a").alias(into))


def nearest_gap(probes: DataFrame, events: DataFrame, on: str, time_col: str, into: str = "gap_us",
                bucket="10 minutes", probe_keys: DataFrame | None = None) -> DataFrame:
    """Add ``into``: microseconds from each probe to the closest event with equal ``on``, before or after it.

    It is null where the key has no event. Both sides have the columns ``on`` and ``time_col``;
    ``probe_keys`` is as in ``asof_join``.
    """
    bw = micros(bucket)
    none = F.lit(None).cast("long")

    def timed(df):
        return df.select(F.col(on).alias("_key"), F.unix_micros(time_col).alias("_t")).withColumn("_b", F.floor(F.col("_t") / bw))

    e = timed(events.where(F.col(on).isNotNull())).distinct()
    # Coarse pass: for every bucket with probes, the closest events in the buckets before and after it.
    buckets = (e.groupBy("_key", "_b").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
               .unionByName(timed(probes if probe_keys is None else probe_keys).select("_key", "_b").distinct()
                            .select("_key", "_b", none.alias("_first"), none.alias("_last")))
               .groupBy("_key", "_b").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last")))
    # Frames that reach to the end are computed anew for every row, so times ahead use the opposite order.
    w, others = Window.partitionBy("_key"), (Window.unboundedPreceding, -1)
    around = buckets.select("_key", "_b", F.last("_last", True).over(w.orderBy("_b").rowsBetween(*others)).alias("_before"),
                            F.last("_first", True).over(w.orderBy(F.desc("_b")).rowsBetween(*others)).alias("_after"))

    # Fine pass within each (key, bucket), over probes, events and the two times from outside.
    probe = F.struct(*probes.columns)
    p = probes.select(F.col(on).alias("_key"), F.unix_micros(time_col).alias("_t"), probe.alias("_p"))
    p = p.withColumn("_b", F.floor(F.col("_t") / bw)).withColumn("_e", none)
    outside = around.select("_key", "_b", F.explode(F.array("_before", "_after")).alias("_t")).where("_t is not null")
    known = e.select("_key", "_b", "_t").unionByName(outside).select(
        "_key", "_b", "_t", F.col("_t").alias("_e"), F.lit(None).cast(p.schema["_p"].dataType).alias("_p"))
    w, so_far = Window.partitionBy("_key", "_b"), (Window.unboundedPreceding, 0)
    before = F.last("_e", True).over(w.orderBy("_t").rangeBetween(*so_far))
    after = F.last("_e", True).over(w.orderBy(F.desc("_t")).rangeBetween(*so_far))
    found = (p.unionByName(known).withColumn("_gap", F.least(F.col("_t") - before, after - F.col("_t")))
             .where("_p is not null"))
    return found.select(*[F.col("_p").getField(c).alias(c) for c in probes.columns], F.col("_gap").alias(into))
