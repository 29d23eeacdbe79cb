"""Typed frames: raw topic records classified and decoded.

An Avro record is valid when its key and value are framed (byte 0, a schema id
registered for the topic's key or value subject) and their bodies decode to
their last byte. A record with a valid key and a null value is a tombstone.
Otherwise it is bad, with the first failing check as its reason: ``no_key``,
then the key's ``header``/``schema``/``body``, then the value's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlink.functions import json_codec
from feedlink.functions.avro import FieldDecoder, decode_columns
from feedlink.functions.keys import hashed_uuid
from feedlink.sources.registry import Registry

# Records that a task of ``once_per_record`` takes. Their payloads fit in its memory however large the log is.
TASK_RECORDS = 100_000
KEY_FIELDS = [("id", "string")]
VALUE_FIELDS = [("detail", "array_int")]


def key_decoder(registry: Registry, topic: str) -> FieldDecoder:
    return FieldDecoder(registry.key_ids(topic), KEY_FIELDS)


def value_decoder(registry: Registry, topic: str, fields=None, defaults=None) -> FieldDecoder:
    return FieldDecoder(registry.value_ids(topic), fields or VALUE_FIELDS, defaults)


def avro_typed(raw: DataFrame, registry: Registry, topic: str, keep_raw: bool = False, once: bool = False) -> DataFrame:
    """Classify and decode every raw record of an Avro topic.

    Columns: ``topic, partition, offset, status, reason, id, detail, ts``, and
    the raw ``key, value`` with ``keep_raw``. Values of any registered version
    are read with the ``detail`` field only. Copies of a record stay copies, unless
    a batch is read with ``once``; see ``once_per_record`` and ``valid_records``.
    """
    raw = once_per_record(raw) if once else spread_for_decoding(raw)
    df = _decoded(raw, key_decoder(registry, topic), value_decoder(registry, topic), keep_raw)
    return typed_from_decoded(df, keep_raw)


def spread_for_decoding(raw: DataFrame) -> DataFrame:
    """Spread a batch scan over all cores before the decode when it has fewer splits.

    A log landed as a few large row groups scans as a few tasks; decoding is
    the expensive step, so its rows are hashed on the record identity into as
    many partitions as the session runs in parallel. Scans that already have
    that many splits, and streams, are left as they are.
    """
    if raw.isStreaming:
        return raw
    target = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() >= target:
        return raw
    return raw.repartition(target, "partition", "offset")


def once_per_record(raw: DataFrame) -> DataFrame:
    """A batch of raw records, one row per record identity, in tasks of about ``TASK_RECORDS`` records.

    Copies of a record are equal in every column. They are removed before the decode, because the
    framed bytes of a payload take less than half the memory of its ints.
    """
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // TASK_RECORDS))
    return raw.repartition(tasks, "partition", "offset").distinct()


def _decoded(raw: DataFrame, kdec: FieldDecoder, vdec: FieldDecoder, keep_raw: bool = False) -> DataFrame:
    """Raw records with their decoded key ``_k`` and value ``_v`` structs."""
    keep = ["topic", "partition", "offset", "ts", "_key_null", "_value_null"] + (["key", "value"] if keep_raw else [])
    df = raw.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                    F.col("key").isNull().alias("_key_null"), F.col("value").isNull().alias("_value_null"),
                    F.col("key").alias("_kb"), F.col("value").alias("_vb"), *(["key", "value"] if keep_raw else []))
    return decode_columns(df, {"_k": ("_kb", kdec), "_v": ("_vb", vdec)}, keep)


def typed_from_decoded(df: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Status, reason, id and detail from decoded key and value structs."""
    k, v = F.col("_k"), F.col("_v")
    reason = (F.when(F.col("_key_null"), F.lit("no_key"))
              .when(k.getField("error").isNotNull(), k.getField("error"))
              .when(F.col("_value_null"), F.lit(None).cast("string"))
              .otherwise(v.getField("error")))
    status = (F.when(reason.isNotNull(), F.lit("bad"))
              .when(F.col("_value_null"), F.lit("tombstone"))
              .otherwise(F.lit("ok")))
    return (df.withColumn("reason", reason).withColumn("status", status)
            .select("topic", "partition", "offset", "status", "reason",
                    F.when(F.col("status") != "bad", k.getField("id")).alias("id"),
                    F.when(F.col("status") == "ok", v.getField("detail")).alias("detail"),
                    "ts", *(["key", "value"] if keep_raw else [])))


def valid_records(typed: DataFrame, columns: list[str], tombstones: bool = False, once: bool = False) -> DataFrame:
    """Valid records (and tombstones if asked), one row per record identity.

    The projection happens before the de-duplication, so the shuffle that
    removes repeated deliveries carries only the columns the caller needs.
    """
    keep = F.col("status") == "ok"
    if tombstones:
        keep = keep | (F.col("status") == "tombstone")
    cols = list(columns)
    for c in ("partition", "offset"):
        if c not in cols:
            raise ValueError("the record identity (partition, offset) must be kept")
    valid = typed.where(keep).select(*cols)
    return valid if once else valid.distinct()


def avro_feed(raw: DataFrame, registry: Registry, topic: str, tombstones: bool = False,
              with_detail: bool = True) -> DataFrame:
    """Valid records of an Avro topic as ``id, partition, offset, ts[, detail][, deleted]``."""
    once = with_detail and not raw.isStreaming
    return avro_valid(avro_typed(raw, registry, topic, once=once), tombstones, with_detail, once)


def avro_valid(typed: DataFrame, tombstones: bool = False, with_detail: bool = True, once: bool = False) -> DataFrame:
    """Valid records (and tombstones if asked) of a typed Avro frame, once per identity.

    ``once`` says that the frame has no copies of a record.
    """
    cols = ["id", "partition", "offset", "ts"]
    if with_detail:
        cols.append("detail")
    if tombstones:
        typed = typed.withColumn("deleted", F.col("status") == "tombstone")
        cols.append("deleted")
    return valid_records(typed, cols, tombstones, once)


def avro_key_times(raw: DataFrame, registry: Registry, topic: str) -> DataFrame:
    """``id, ts`` of every record whose key decodes, whatever its value. Values are neither read nor decoded."""
    keys = decode_columns(raw.select("key", F.col("timestamp").alias("ts")), {"_k": ("key", key_decoder(registry, topic))}, ["ts"])
    return keys.where("_k.error is null and _k.id is not null").select("_k.id", "ts")


def avro_without_value(raw: DataFrame, registry: Registry, topic: str) -> DataFrame:
    """Records whose key decodes but whose value is null or does not: ``id, partition, offset, ts``, once each."""
    df = _decoded(spread_for_decoding(raw), key_decoder(registry, topic), value_decoder(registry, topic))
    k, v = F.col("_k"), F.col("_v")
    return (df.where(~F.col("_key_null") & k.getField("error").isNull()
                     & (F.col("_value_null") | v.getField("error").isNotNull()))
            .select(k.getField("id").alias("id"), "partition", "offset", "ts").distinct())


def avro_evolved(raw: DataFrame, registry: Registry, topic: str) -> DataFrame:
    """Read values of every registered version with the subject's latest schema, once per record identity.

    Fields the writer lacks take the reader's defaults. Columns: the typed
    frame's plus the reader's extra fields and ``writer_version``.
    """
    subject = f"{topic}-value"
    reader = registry.latest(subject)
    fields = list(reader.fields)
    defaults = dict(reader.defaults)
    versions = registry.ids_for(subject)
    version_of = F.create_map(*[x for sid, s in sorted(versions.items())
                                for x in (F.lit(sid), F.lit(s.version))])
    df = _decoded(once_per_record(raw), key_decoder(registry, topic), value_decoder(registry, topic, fields, defaults))
    extra = [name for name, _ in fields if name != "detail"]
    k, v = F.col("_k"), F.col("_v")
    ok = (~F.col("_key_null") & ~F.col("_value_null") & k.getField("error").isNull()
          & v.getField("error").isNull())
    return df.where(ok).select("topic", "partition", "offset", k.getField("id").alias("id"),
                               v.getField("detail").alias("detail"),
                               *[v.getField(name).alias(name) for name in extra],
                               version_of[v.getField("schema_id")].alias("writer_version"), "ts")


def json_typed(raw: DataFrame, salt: str, keep_raw: bool = False) -> DataFrame:
    """Classify and decode every raw record of a JSON order topic.

    Columns: ``topic, partition, offset, status, reason, id, detail, deleted,
    ts, has_id``. ``reason`` is ``key`` when the key does not decode, else ``value``.
    A key without an ``id`` gets a fresh UUID derived from ``salt`` and the
    record's identity, so copies of a record agree on it.
    """
    k = json_codec.parse_key(F.col("key"))
    parsed = json_codec.parse_values(raw, "value", "_v")
    df = parsed.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                       k.alias("_k"), "_v", *(["key", "value"] if keep_raw else []))
    key_bad = F.col("_k.status") == "bad"
    status = F.when(key_bad, "bad").otherwise(F.col("_v.status"))
    reason = F.when(key_bad, "key").when(F.col("_v.status") == "bad", "value")
    fresh = hashed_uuid(F.lit(salt), F.col("topic"), F.col("partition"), F.col("offset"))
    ident = F.when(F.col("_k.has_id"), F.col("_k.id")).otherwise(fresh)
    return (df.withColumn("status", status)
            .select("topic", "partition", "offset", "status", reason.alias("reason"),
                    F.when(F.col("status") != "bad", ident).alias("id"),
                    F.when(F.col("status") == "ok", F.col("_v.detail")).alias("detail"),
                    F.when(F.col("status") == "ok", F.lit(False))
                    .when(F.col("status") == "tombstone", F.lit(True)).alias("deleted"),
                    "ts", F.when(F.col("status") != "bad", F.col("_k.has_id")).alias("has_id"),
                    *(["key", "value"] if keep_raw else [])))
