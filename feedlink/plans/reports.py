"""Monitoring reports over the landed topics: audits, dead letters, skew, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlink.functions.avro import decode_columns, frame_schema_id
from feedlink.operators.arrival import with_clock
from feedlink.operators.decode import key_decoder
from feedlink.plans.common import Feeds
from feedlink.schemas import AVRO_FEEDS
from feedlink.sources.topics import append_batch

ALL_FEEDS = ["order", "diagnostic", "attribute", "json"]
AVRO_FEED_NAMES = ["order", "diagnostic", "attribute"]


def _union(frames: list[DataFrame]) -> DataFrame:
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    return df


def feed_audit(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per topic partition: rows, records, repeats, null keys and values, bad records,
    offset and time ranges. The audit table is written for the run and returned."""
    feeds = Feeds(spark, base)
    rows = _union([feeds.typed(f, keep_raw=True).select(
        "topic", "partition", "offset", "ts", (F.col("status") == "bad").alias("bad"),
        F.col("key").isNull().alias("nk"), F.col("value").isNull().alias("nv")) for f in ALL_FEEDS])
    per_record = rows.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.max("bad").alias("bad"), F.max("nk").alias("nk"),
        F.max("nv").alias("nv"), F.min("ts").alias("ts_min"), F.max("ts").alias("ts_max"))
    audit = per_record.groupBy("topic", "partition").agg(
        F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("nk"), 1)).alias("null_keys"), F.count(F.when(F.col("nv"), 1)).alias("null_values"),
        F.count(F.when(F.col("bad"), 1)).alias("bad"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("ts_min").alias("min_ts"), F.max("ts_max").alias("max_ts"))
    audit = audit.select("topic", "partition", "rows", "records",
                         (F.col("rows") - F.col("records")).alias("repeated"), "null_keys", "null_values",
                         "bad", "min_offset", "max_offset", "min_ts", "max_ts")
    path = feeds.out_dir("feed_audit", out)
    audit.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def bad_records(feeds: Feeds) -> DataFrame:
    """Every undecodable record of the four topics with its raw bytes and reason."""
    frames = []
    for f in ALL_FEEDS:
        t = feeds.typed(f, keep_raw=True).where(F.col("status") == "bad")
        frames.append(t.select("topic", "partition", "offset", "reason", "key", "value",
                               F.col("ts").alias("timestamp")))
    return _union(frames).distinct()


def bad_record_quarantine(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Append every undecodable record, raw bytes and reason, to a dead-letter table."""
    feeds = Feeds(spark, base)
    path = feeds.out_dir("bad_record_quarantine", out)
    append_batch(bad_records(feeds), path)
    return spark.read.parquet(path)


def late_records(records: DataFrame, gap_ms: int, bucket_offsets: int = 100_000) -> DataFrame:
    """Records whose timestamp lies more than ``gap_ms`` behind the greatest
    timestamp of a lower offset in the same topic partition."""
    lag = F.unix_micros("clock") - F.unix_micros("timestamp")
    return (with_clock(records, bucket_offsets).withColumn("_lag", lag).where(F.col("_lag") > gap_ms * 1000)
            .select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                    F.floor(F.col("_lag") / 1000).cast("long").alias("lag_ms")))


def late_record_report(spark: SparkSession, base: str, gap_seconds: int = 60) -> DataFrame:
    """Records that arrived late, with how far behind their partition's clock they were."""
    feeds = Feeds(spark, base)
    records = _union([feeds.raw(f).select("topic", "partition", "offset", "timestamp")
                      for f in ALL_FEEDS]).distinct()
    return late_records(records, gap_seconds * 1000)


def correlation_lag_by_partition(spark: SparkSession, base: str) -> DataFrame:
    """How far records lie behind their partition's clock: counts and exact quantiles per Avro topic partition.

    The quantiles come from counts per lag. These are summed up within each minute of lag, on
    top of the totals of the minutes before it, so no partition is sorted in one task.
    """
    feeds = Feeds(spark, base)
    records = _union([feeds.raw(f).select("topic", "partition", "offset", "timestamp") for f in AVRO_FEED_NAMES]).distinct()
    behind = F.greatest(F.coalesce(F.unix_micros("clock") - F.unix_micros("timestamp"), F.lit(0)), F.lit(0))
    where = ["topic", "partition"]
    counts = (with_clock(records).select(*where, behind.alias("us")).withColumn("lag", F.expr("us div 1000"))
              .groupBy(*where, F.expr("lag div 60000").alias("minute"), "lag")
              .agg(F.count("*").alias("n"), F.count_if(F.col("us") > 0).alias("late")))
    minutes = counts.groupBy(*where, "minute").agg(F.sum("n").alias("in_minute"))
    earlier = Window.partitionBy(*where).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select(*where, "minute", F.coalesce(F.sum("in_minute").over(earlier), F.lit(0)).alias("below"),
                             F.sum("in_minute").over(Window.partitionBy(*where)).alias("total"))
    so_far = Window.partitionBy(*where, "minute").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    summed = counts.withColumn("inside", F.sum("n").over(so_far)).join(minutes, [*where, "minute"])
    reached = F.col("below") + F.col("inside")

    def quantile(thousandths: int):
        return F.min(F.when(reached * 1000 >= F.col("total") * thousandths, F.col("lag")))

    return summed.groupBy(*where).agg(
        F.sum("n").alias("records"), F.sum("late").alias("late_records"), quantile(500).alias("p50_lag_ms"),
        quantile(990).alias("p99_lag_ms"), quantile(999).alias("p999_lag_ms"), F.max("lag").alias("max_lag_ms"))


def hot_key_report(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The ``top`` ids with most valid records per Avro topic, with their share."""
    feeds = Feeds(spark, base)
    valid = _union([feeds.valid(f, with_detail=False).select(F.lit(AVRO_FEEDS[f]).alias("topic"), "id")
                    for f in AVRO_FEED_NAMES])
    per_id = valid.groupBy("topic", "id").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("id").asc())
    ranked = per_id.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    totals = per_id.groupBy("topic").agg(F.sum("records").alias("_total"))
    return ranked.join(totals, "topic").select(
        "topic", F.col("rank").cast("int").alias("rank"), "id", "records",
        (F.col("records") / F.col("_total")).cast("double").alias("share"))


def daily_distinct_keys_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ids per Avro topic and UTC day (HyperLogLog++ sketches)."""
    feeds = Feeds(spark, base)
    valid = _union([feeds.valid(f, with_detail=False).select(F.lit(AVRO_FEEDS[f]).alias("topic"), "id", "ts")
                    for f in AVRO_FEED_NAMES])
    return valid.groupBy("topic", F.to_date("ts").alias("date")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids"))


def schema_id_usage(spark: SparkSession, base: str) -> DataFrame:
    """Records per schema id in the key and value framing of each Avro topic."""
    feeds = Feeds(spark, base)
    reg = feeds.registry
    frames = []
    for f in AVRO_FEED_NAMES:
        topic = AVRO_FEEDS[f]
        # Only the framing is read; copies are removed after it is extracted.
        ids = feeds.raw(f).select(
            "topic", "partition", "offset",
            F.col("key").isNull().alias("_nk"), frame_schema_id("key").alias("_kid"),
            F.col("value").isNull().alias("_nv"), frame_schema_id("value").alias("_vid")).distinct()
        for part, null_col, id_col in (("key", "_nk", "_kid"), ("value", "_nv", "_vid")):
            registered = sorted(reg.ids_for(f"{topic}-{part}"))
            frames.append(ids.where(~F.col(null_col)).select(
                "topic", F.lit(part).alias("part"), F.col(id_col).alias("schema_id"),
                F.coalesce(F.col(id_col).isin(registered), F.lit(False)).alias("registered")))
    return _union(frames).groupBy("topic", "part", "schema_id", "registered").agg(
        F.count(F.lit(1)).alias("records")).select("topic", "part", "schema_id", "registered", "records")


def copartition_check(spark: SparkSession, base: str) -> DataFrame:
    """Ids whose records sit in more than one partition number across the Avro topics."""
    feeds = Feeds(spark, base)
    frames = []
    for f in AVRO_FEED_NAMES:
        raw = feeds.raw(f).where(F.col("key").isNotNull()).select("topic", "partition", "offset", "key")
        k = decode_columns(raw, {"_k": ("key", key_decoder(feeds.registry, AVRO_FEEDS[f]))},
                           ["topic", "partition", "offset"])
        frames.append(k.where(F.col("_k.error").isNull()).select(
            "topic", "partition", "offset", F.col("_k.id").alias("id")))
    records = _union(frames).distinct()
    per_id = records.groupBy("id").agg(F.array_sort(F.collect_set("partition")).alias("partitions"),
                                       F.count(F.lit(1)).alias("records"))
    return per_id.where(F.size("partitions") > 1)


# -- the same results in SQL ----------------------------------------------------
# Byte-level reports stated in plain SQL over the landed tables (DuckDB
# dialect), used to check the jobs above row for row.

TOPIC_RECORDS_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM order_topic UNION ALL SELECT * FROM diagnostic_topic
    UNION ALL SELECT * FROM attribute_topic UNION ALL SELECT * FROM order_json_topic))
"""

LATE_RECORDS_SQL = TOPIC_RECORDS_SQL + """,
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM r)
SELECT topic, "partition", "offset", "timestamp" AS ts,
       CAST(floor((epoch_us(prior_max) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lag_ms
FROM p WHERE epoch_us(prior_max) - epoch_us("timestamp") > 60000000
"""

SCHEMA_ID_USAGE_SQL = """
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", key, value FROM (
    SELECT * FROM order_topic UNION ALL SELECT * FROM diagnostic_topic UNION ALL SELECT * FROM attribute_topic)),
parts AS (
  SELECT topic, 'key' AS part, hex(key) AS h FROM r WHERE key IS NOT NULL
  UNION ALL SELECT topic, 'value' AS part, hex(value) AS h FROM r WHERE value IS NOT NULL),
ids AS (
  SELECT topic, part,
         CASE WHEN length(h) >= 10 AND substr(h, 1, 2) = '00'
              THEN CAST(CASE WHEN CAST(('0x' || substr(h, 3, 8)) AS BIGINT) >= 2147483648
                             THEN CAST(('0x' || substr(h, 3, 8)) AS BIGINT) - 4294967296
                             ELSE CAST(('0x' || substr(h, 3, 8)) AS BIGINT) END AS INTEGER) END AS schema_id
  FROM parts)
SELECT i.topic, i.part, i.schema_id,
       coalesce(bool_or(s.schema_id IS NOT NULL), false) AS registered, CAST(count(*) AS BIGINT) AS records
FROM ids i LEFT JOIN schema_subjects s ON s.schema_id = i.schema_id AND s.subject = i.topic || '-' || i.part
GROUP BY i.topic, i.part, i.schema_id
"""

READ_TOPIC_SQL = TOPIC_RECORDS_SQL + """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM r
"""
