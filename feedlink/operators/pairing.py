"""One-to-one pairing of two feeds, closest records first."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlink.operators.joins import micros
from feedlink.session import new_run_dir

# Width of the stretches of an id's time in which a task pairs records on its own.
STRETCH = micros("6 hours")


def pair_closest(left: DataFrame, right: DataFrame, within, bucket="10 minutes") -> DataFrame:
    """Pairs of records of equal ``id`` at most ``within`` apart, each record in one pair at most.

    Both inputs have ``id, partition, offset, ts``. The result is that of going through all candidate pairs by
    their time difference, ties by the left record's ``(ts, partition, offset)`` and then the right one's, and
    taking each one whose records are both still free. It has ``id`` and ``left`` and ``right``, structs of
    ``t`` (microseconds), ``partition`` and ``offset``.

    Candidate pairs are never listed. In each round every free record proposes its closest partner, which is
    among its neighbours in time, and two records that propose each other are a pair: no candidate of
    either comes before it. Paired records leave, and so do those without a partner in
    reach. Records meet within (id, time bucket), so a busy id is spread over many tasks.

    Pairs may wait for each other in long chains. Before each round, tasks follow these chains within
    stretches of time (``pair_nearby``), so that only chains across their borders take further rounds.
    """
    spark, band, width = left.sparkSession, micros(within), micros(bucket)
    if width < band:
        raise ValueError("a bucket is at least as wide as the band")
    folder = new_run_dir(spark, "pairing")
    free = None
    for side, feed in enumerate((left, right)):
        rows = feed.where("id is not null").select("id", F.lit(side).alias("side"), F.unix_micros("ts").alias("t"), "partition", "offset")
        free = rows if free is None else free.unionByName(rows)
    free = free.where("t is not null")
    rounds = []
    while True:
        path = f"{folder}/round-{len(rounds) // 2}"
        pair_nearby(free, band, len(rounds) // 2).write.parquet(f"{path}-nearby")
        nearby = spark.read.parquet(f"{path}-nearby")
        proposals(nearby.where("right is null").drop("right"), band, width).write.parquet(path)
        proposed = spark.read.parquet(path)
        rounds.append(nearby.where("right is not null").select("id", F.struct("t", "partition", "offset").alias("left"), "right"))
        rounds.append(proposed.where("agreed and side = 0").select("id", "left", "right"))
        if proposed.isEmpty():
            break
        free = proposed.where("not agreed").select("id", "side", "t", "partition", "offset")
    pairs = rounds[0]
    for found in rounds[1:]:
        pairs = pairs.union(found)
    return pairs


def pair_nearby(free: DataFrame, band: int, turn: int) -> DataFrame:
    """Pair the free records whose partner is certain from the records around them.

    The result has the free records that may still find a partner, and the paired ones of side 0
    with their partner in ``right``. Stretches are shifted by half in every other ``turn``.
    """
    span = max(STRETCH, 4 * band)
    shift = turn % 2 * (span // 2)
    stretch = F.floor((F.col("t") - shift) / span)
    rows = free.repartition("id", stretch).sortWithinPartitions("id", "t", "partition", "offset")

    def run(batches):
        held, first = None, True
        for batch in batches:
            if held is not None:
                yield _pair_batch(held, band, span, shift, first, False)
                first = False
            held = batch
        if held is not None and held.num_rows:
            yield _pair_batch(held, band, span, shift, first, True)

    return rows.mapInArrow(run, "id string, side int, t long, partition int, offset long, "
                                "right struct<t: long, partition: int, offset: long>")


def _pair_batch(batch: pa.RecordBatch, band: int, span: int, shift: int, first_batch: bool, last_batch: bool) -> pa.RecordBatch:
    """``pair_nearby`` for consecutive records, sorted by ``id, t, partition, offset``."""
    n = batch.num_rows
    partner, left = np.full(n, -1), np.arange(n)
    if not (batch.column("partition").null_count or batch.column("offset").null_count):
        side, t = (batch.column(c).to_numpy() for c in ("side", "t"))
        ids = batch.column("id").dictionary_encode().indices.to_numpy()
        number, inside = np.divmod(t - shift, span)
        group = np.concatenate([[0], np.cumsum((np.diff(ids) != 0) | (np.diff(number) != 0))])
        # Times on one line, where the records of different stretches are out of each other's reach.
        at = group * (span + band + 1) + inside
        # The closest times before and after each record at which there may be records that are not in this batch.
        low, high = at - inside - 1, at - inside + span
        if not first_batch:
            low[group == 0] = at[0]
        if not last_batch:
            high[group == group[-1]] = at[-1]
        room = np.minimum(at - low, high - at)
        while True:
            sides = [left[side[left] == s] for s in (0, 1)]
            if not all(len(s) for s in sides):
                left = left[room[left] <= band]
                break
            chosen, gap = np.full(n, -1), np.full(n, band + 1)
            for own, other in (sides, sides[::-1]):
                chosen[own], gap[own] = _closest(at[own], at[other], other)
            certain = gap < room
            first = sides[0][gap[sides[0]] <= band]
            second = chosen[first]
            agreed = (chosen[second] == first) & certain[first] & certain[second]
            first, second = first[agreed], second[agreed]
            partner[first], partner[second] = second, first
            left = left[(partner[left] < 0) & ((gap[left] <= band) | (room[left] <= band))]
            if not len(first):
                break
    paired = np.flatnonzero((partner >= 0) & (batch.column("side").to_numpy() == 0))
    rows = np.concatenate([paired, left])
    mates = batch.take(pa.array(np.concatenate([partner[paired], np.zeros(len(left), dtype=np.int64)])))
    names = ["t", "partition", "offset"]
    right = pa.StructArray.from_arrays([mates.column(c) for c in names], names=names, mask=pa.array(np.arange(len(rows)) >= len(paired)))
    kept = batch.take(pa.array(rows))
    names = ["id", "side", "t", "partition", "offset"]
    return pa.RecordBatch.from_arrays([*(kept.column(c) for c in names), right], names=[*names, "right"])


def _closest(own: np.ndarray, other: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each time the row of the closest other record, the first of equally close ones, and how far it is."""
    following = np.minimum(np.searchsorted(other, own, "left"), len(other) - 1)
    last = np.searchsorted(other, own, "right") - 1
    # Of several records at one time the first counts.
    before = np.searchsorted(other, other[np.maximum(last, 0)], "left")
    far = np.iinfo(np.int64).max
    gap_before = np.where(last >= 0, own - other[before], far)
    gap_after = np.where(other[following] >= own, other[following] - own, far)
    return rows[np.where(gap_before <= gap_after, before, following)], np.minimum(gap_before, gap_after)


def proposals(free: DataFrame, band: int, width: int) -> DataFrame:
    """The free records that have a partner in reach, with the pair that each proposes and whether both agree."""
    t = F.col("t")
    # A record is also shown to the next bucket if its band reaches there.
    shown = free.withColumn("bucket", F.explode(F.array_distinct(F.array(
        F.floor((t - band) / width), F.floor(t / width), F.floor((t + band) / width)))))
    forwards = Window.partitionBy("id", "bucket").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    backwards = Window.partitionBy("id", "bucket").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, 0)
    # Among records of one time the least partition and offset comes first, from both directions.
    before = F.struct("t", (-F.col("partition")).alias("partition"), (-F.col("offset")).alias("offset"))
    after = F.struct("t", "partition", "offset")
    near = shown
    for side in (0, 1):
        near = near.withColumn(f"before_{side}", F.max(F.when(F.col("side") == side, before)).over(forwards))
    for side in (0, 1):
        near = near.withColumn(f"after_{side}", F.min(F.when(F.col("side") == side, after)).over(backwards))
    own = near.where(F.col("bucket") == F.floor(t / width))
    last, following = (F.when(F.col("side") == 0, F.col(f"{name}_1")).otherwise(F.col(f"{name}_0")) for name in ("before", "after"))
    own = own.withColumn("last", last).withColumn("following", following)
    partner = F.least(
        F.when(F.expr("last is not null"), F.struct((t - F.col("last.t")).alias("gap"), F.col("last.t").alias("t"),
                                                    (-F.col("last.partition")).alias("partition"),
                                                    (-F.col("last.offset")).alias("offset"))),
        F.when(F.expr("following is not null"), F.struct((F.col("following.t") - t).alias("gap"), "following.t",
                                                         "following.partition", "following.offset")))
    found = own.withColumn("partner", partner).where(F.col("partner.gap") <= band)
    mine, other = after, F.struct("partner.t", "partner.partition", "partner.offset")
    pair = found.select("id", "side", "t", "partition", "offset", F.when(F.col("side") == 0, mine).otherwise(other).alias("left"),
                        F.when(F.col("side") == 0, other).otherwise(mine).alias("right"))
    both = Window.partitionBy("id", "left", "right")
    return pair.withColumn("agreed", F.count("*").over(both) == 2)
