"""Raw topic logs: read as batch or stream, and append exactly once.

A topic is landed as a folder (or single file) of Parquet rows with the fixed
raw schema ``key, value, topic, partition, offset, timestamp``. Record identity
is ``(topic, partition, offset)``; a record delivered twice is two identical
rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.schemas import HEARTBEAT, RAW_SCHEMA, TOPIC_PARTITIONS, TOPIC_TABLES

# Compressed bytes of each log that a micro-batch of a job without event-time state takes, so that its
# tasks stay small however much has piled up.
BATCH_BYTES = 128 << 20


def table_path(base: str, table: str) -> str:
    """Path of a landed table under a folder of tables."""
    return os.path.join(base, f"{table}.parquet")


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a raw topic log with its fixed schema (never inferred)."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_feed(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """Batch read of one of the four input feeds from a folder of tables."""
    return read_raw(spark, table_path(base, TOPIC_TABLES[feed]))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    fs, hpath = _fs_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)] if fs.exists(hpath) else []


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under a folder."""
    fs, hpath = _fs_path(spark, path)
    return fs.getContentSummary(hpath).getLength()


def batch_done(spark: SparkSession, out_path: str, batch_id: int) -> bool:
    """Whether a micro-batch already wrote its output to ``out_path``."""
    return exists(spark, f"{out_path}/_batches/{batch_id}")


def mark_batch_done(spark: SparkSession, out_path: str, batch_id: int) -> None:
    """Record that a micro-batch's output is complete (written after the data)."""
    spark.createDataFrame([(batch_id,)], "batch long").coalesce(1).write.mode("append").parquet(
        f"{out_path}/_batches/{batch_id}")


def stream_raw(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
               max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a raw topic log, from its earliest data.

    ``path`` is a folder of Parquet files, or one file (then its folder is
    watched for that file name). The file source records the files it has
    consumed in the query's checkpoint, so a restarted query resumes after the
    last read file. Where a Kafka connector is installed,
    ``spark.readStream.format("kafka")`` with ``startingOffsets=earliest``
    yields the same columns. A micro-batch takes all new files unless one of the limits is given;
    a limit on files goes before one on bytes.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def with_partition_watermark(log: DataFrame, lateness: str, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """``log``, a raw stream, with a watermark ``lateness`` behind its slowest partition.

    Spark takes a watermark from the latest record it has seen and, where a query has several, uses
    the least one. A watermark on the whole log would follow the fastest partition and drop records of
    partitions that are read later. So each partition gets a watermark of its own, on a second
    read of its two narrow columns that adds no rows. A partition without records holds event
    time back; ``write_heartbeats`` moves it on.
    """
    timed = log.withWatermark("timestamp", lateness)
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) if f.name not in ("partition", "timestamp") else F.col(f.name)
               for f in RAW_SCHEMA]
    for partition in range(partitions):
        clock = log.where(F.col("partition") == partition).select(*nothing).withWatermark("timestamp", lateness)
        timed = timed.unionByName(clock.where("timestamp is null"))
    return timed


def write_heartbeats(spark: SparkSession, path: str, at, partitions: int = TOPIC_PARTITIONS) -> None:
    """Append a record without key and value at time ``at`` to every partition of the log at ``path``.

    Streams take nothing from it but its time, so idle partitions and the end of a finite
    input don't hold results back.
    """
    number = int(at.timestamp() * 1_000_000)
    rows = [(None, None, HEARTBEAT, partition, number, at) for partition in range(partitions)]
    append_batch(spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1), path)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """``path``, created as an empty folder if there is nothing yet."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)
    return path


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per record identity.

    Copies of a record are identical in every column, so a hash ``distinct`` over
    the projected columns removes them with a map-side pre-aggregation; unlike a
    keyed ``dropDuplicates`` it stays a hash aggregate for binary columns.
    """
    return raw.distinct()


def append_batch(df: DataFrame, out_path: str) -> None:
    """Append a batch of raw or typed rows to an output topic folder."""
    df.write.mode("append").parquet(out_path)


def append_stream(df: DataFrame, out_path: str, checkpoint: str, trigger_once: bool = True,
                  query_name: str | None = None, partition_by: list[str] | None = None):
    """Append a stream to a Parquet folder with exactly-once file commits.

    The file sink writes a commit log next to the data, and the checkpoint keeps
    source progress, so a stopped query restarts without loss or repeats.
    """
    writer = (df.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def written_identities(spark: SparkSession, out_path: str, batch: DataFrame, identity: list[str]) -> DataFrame | None:
    """Identities of ``batch`` that ``out_path`` may already hold, or None if it holds nothing.

    A repeated delivery carries its record's offset, so only the offset range
    of each topic partition in this batch can hold it. The ranges are a table of one row
    per topic partition that the earlier output is joined with.
    """
    try:
        seen = spark.read.parquet(out_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if "offset" not in identity:
        return seen.select(*identity)
    keys = [c for c in identity if c != "offset"]
    ranges = batch.groupBy(*keys).agg(F.min("offset").alias("_first"), F.max("offset").alias("_last"))
    return seen.select(*identity).join(ranges, keys).where("offset between _first and _last").select(*identity)


def append_missing(rows: DataFrame, out_path: str, identity: list[str], batch_id: int, encode=lambda df: df) -> None:
    """Append the rows of a micro-batch whose identity ``out_path`` lacks, under the batch's id.

    Rows that an interrupted run of the same batch already wrote count as written, so a
    replay only adds the rest.
    """
    seen = written_identities(rows.sparkSession, out_path, rows, identity)
    fresh = rows if seen is None else rows.join(seen, identity, "left_anti")
    encode(fresh).write.mode("append").parquet(f"{out_path}/batch={batch_id}")


def append_new_records(out_path: str, identity: list[str]):
    """A ``foreachBatch`` writer that appends each record identity only once.

    Each micro-batch drops repeated deliveries, removes identities already in
    the output folder, and appends what is left under its own batch id, then
    marks the batch done. A batch replayed after a restart finds its mark and
    writes nothing again; one stopped between its data and its mark finds its own
    rows. Nothing is ever deleted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_done(spark, out_path, batch_id):
            return
        fresh = batch.distinct().persist()
        append_missing(fresh, out_path, identity, batch_id)
        mark_batch_done(spark, out_path, batch_id)
        fresh.unpersist()

    return write


def append_stream_once_per_record(df: DataFrame, out_path: str, checkpoint: str,
                                  identity: tuple = ("topic", "partition", "offset"), trigger_once: bool = True):
    """Stream ``df`` into ``out_path`` so each record identity lands exactly once."""
    writer = (df.writeStream.foreachBatch(append_new_records(out_path, list(identity)))
              .option("checkpointLocation", checkpoint))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
