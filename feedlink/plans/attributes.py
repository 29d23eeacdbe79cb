"""Jobs over the attribute changelog: current table, snapshots, history, merges.

A *change* is an attribute record with a decodable key that is valid, or has a
null value (a delete). Repeated deliveries count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.operators.changelog import latest_by_key, snapshot_as_of, validity_history, with_previous
from feedlink.plans.common import Feeds
from feedlink.sources.topics import append_batch, exists, folder_names, read_raw, stored_bytes

# Order of changes of one id in the current table: the greatest offset wins,
# ties across partitions go to the later timestamp, then the higher partition.
CHANGE_ORDER = ["offset", "ts", "partition"]
# Order of versions in event time: (ts, offset).
VERSION_ORDER = ["ts", "offset"]


def _changes(feeds: Feeds) -> DataFrame:
    return feeds.attribute_versions().select("id", "detail", "ts", "partition", "offset", "deleted")


def latest_attributes(spark: SparkSession, base: str) -> DataFrame:
    """The current attribute table: last change per id, deletes removed."""
    return latest_by_key(_changes(Feeds(spark, base)), "id", CHANGE_ORDER).select(
        "id", "detail", "ts", "partition", "offset")


def attribute_snapshot_as_of(spark: SparkSession, base: str, as_of="2024-03-11 00:00:00") -> DataFrame:
    """The attribute table as it stood at ``as_of`` in event time."""
    snap = snapshot_as_of(_changes(Feeds(spark, base)), "id", "ts", VERSION_ORDER, as_of)
    return snap.select("id", "detail", "ts", "offset")


def attribute_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validity intervals of every non-delete version, written as a history table."""
    feeds = Feeds(spark, base)
    versions = _changes(feeds).select("id", "detail", "offset", "ts", "deleted")
    hist = validity_history(versions, "id", "ts", "offset").select(
        "id", "detail", "offset", "valid_from", "valid_to")
    path = feeds.out_dir("attribute_history", out)
    hist.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def attribute_log_prune(spark: SparkSession, base: str, since="2024-03-11 00:00:00", out: str | None = None) -> DataFrame:
    """The changelog without the versions that no lookup from ``since`` on can need, as a new topic folder.

    Kept are all versions after ``since``, the one in force at ``since`` per id, and each id's last change in
    the order of the current table, deletes included. Snapshots and lookups at any time from ``since`` on and
    the current table are the same on the pruned log; pruning it again changes nothing.
    """
    feeds = Feeds(spark, base)
    feeds.keep_typed("attribute", with_detail=False)
    changes = feeds.valid("attribute", with_detail=False, tombstones=True)
    at = F.lit(since).cast("timestamp")
    record = F.struct("partition", "offset")
    needed = changes.groupBy("id").agg(
        F.max_by(record, F.when(F.col("ts") <= at, F.struct("ts", "offset", "partition"))).alias("in_force"),
        F.max_by(record, F.struct(*CHANGE_ORDER)).alias("last"))
    kept = (needed.select(F.explode(F.array("in_force", "last")).alias("record")).where("record is not null").select("record.*")
            .unionByName(changes.where(F.col("ts") > at).select("partition", "offset")))
    path = feeds.out_dir("attribute_log_prune", out)
    append_batch(feeds.raw("attribute").join(kept, ["partition", "offset"], "left_semi").distinct(), path)
    feeds.release()
    return read_raw(spark, path)


def attribute_churn_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC date: updates, deletes, and ids whose value some record of that day changed.

    A record changes the value if the id has another array than before it, or gains or loses its value.
    """
    states = with_previous(_changes(Feeds(spark, base)), "id", ["ts", "offset", "partition"], ["detail"])
    # A delete has no detail, and neither has an id before its first record.
    changed = ~F.col("detail").eqNullSafe(F.col("previous.detail"))
    return states.groupBy(F.to_date("ts").alias("date")).agg(
        F.count_if(~F.col("deleted")).alias("updates"), F.count_if("deleted").alias("deletes"),
        F.count_distinct(F.when(changed, F.col("id"))).alias("changed_ids"))


# -- merging batches into a current table ------------------------------------------


# A table is folded into a full copy after this many batches, if they have outgrown the last copy, and after
# this many in any case.
FEW_BATCHES, MANY_BATCHES = 8, 256


def _last_changes(changes: DataFrame) -> DataFrame:
    """The last change per id, deletes included."""
    cols = [c for c in changes.columns if c != "id"]
    return (changes.groupBy("id").agg(F.max_by(F.struct(*cols), F.struct(*CHANGE_ORDER)).alias("_c"))
            .select("id", *[F.col("_c").getField(c).alias(c) for c in cols]))


def merge_changes(spark: SparkSession, table: str, changes: DataFrame) -> str:
    """Merge a batch of changes into the table stored at ``table``; return the folder with the batch.

    A batch adds only its own last changes (``table/v=<n>``); files of earlier ones stay as they are. Readers
    fold the batches on top of the last full copy (``table/full=<n>``, everything up to batch n). A new copy
    is written once the batches since the last one are larger than it, so that, however large the table, each change
    is rewritten a few times only. Deletes are kept, so merging is a max over the change order: merging
    a batch twice, or an older batch again, changes nothing.
    """
    number = max(versions(spark, table), default=-1) + 1
    path = f"{table}/v={number:08d}"
    _last_changes(changes).write.mode("append").parquet(path)
    full, batches = _parts(spark, table)
    if len(batches) >= FEW_BATCHES:
        grown = sum(stored_bytes(spark, p) for p in batches) > sum(stored_bytes(spark, p) for p in full)
        if grown or len(batches) >= MANY_BATCHES:
            read_merged(spark, table, with_deletes=True).write.mode("append").parquet(f"{table}/full={number:08d}")
    return path


def versions(spark: SparkSession, table: str, kind: str = "v") -> list[int]:
    """Numbers of all batches (or ``full`` copies) of a merged table, also of unfinished ones."""
    return [int(name.split("=")[1]) for name in folder_names(spark, table) if name.startswith(f"{kind}=")]


def _parts(spark: SparkSession, table: str) -> tuple[list[str], list[str]]:
    """Folders of the last complete full copy, if any, and of the complete batches since then."""
    def complete(kind, after=-1):
        paths = [f"{table}/{kind}={n:08d}" for n in sorted(versions(spark, table, kind)) if n > after]
        return [p for p in paths if exists(spark, f"{p}/_SUCCESS")]
    full = complete("full")[-1:]
    return full, complete("v", int(full[0].split("=")[-1]) if full else -1)


def read_merged(spark: SparkSession, table: str, with_deletes: bool = False) -> DataFrame | None:
    """A merged table as of its last complete batch (deletes removed unless asked), or None before the first."""
    full, batches = _parts(spark, table)
    if not full + batches:
        return None
    df = spark.read.parquet(*full, *batches)
    df = _last_changes(df) if batches else df
    return df if with_deletes else df.where(~F.col("deleted")).drop("deleted")


def attribute_table_merge(spark: SparkSession, base: str, batches: int = 4, out: str | None = None) -> DataFrame:
    """Merge the changelog into a current table in consecutive offset ranges.

    The offset range of the changelog is cut into ``batches`` consecutive
    ranges, merged in order; the final table equals the current attribute table.
    """
    feeds = Feeds(spark, base)
    changes = _changes(feeds)
    table = feeds.out_dir("attribute_table_merge", out)
    lo, hi = changes.agg(F.min("offset"), F.max("offset")).first()
    if lo is None:
        return latest_by_key(changes, "id", CHANGE_ORDER).select("id", "detail", "ts", "partition", "offset")
    step = max(1, -(-(hi - lo + 1) // batches))
    for i in range(batches):
        start, stop = lo + i * step, lo + (i + 1) * step
        batch = changes.where((F.col("offset") >= start) & (F.col("offset") < stop))
        merge_changes(spark, table, batch)
    return read_merged(spark, table).select("id", "detail", "ts", "partition", "offset")
