"""Correlation and enrichment jobs over the order, diagnostic and attribute feeds.

A *match* is a valid order and a valid diagnostic of the same id whose event
times are at most one minute apart (bounds inclusive); m orders and n
diagnostics of an id in range give m x n matches. A match's time T is the later
of the two. *Enrichment* looks up the attribute version of the id at time T:
the valid attribute record or delete with the greatest ``(ts, offset)`` at or
before T; a delete, or no version, means no attribute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.functions.avro import avro_decoder, avro_int_array_encoder, avro_string_encoder, int_array_record
from feedlink.operators.arrival import greatest_known, with_clock
from feedlink.operators.decode import VALUE_FIELDS, avro_without_value, once_per_record
from feedlink.operators.joins import asof_join, interval_join, micros, nearest_gap
from feedlink.operators.pairing import pair_closest
from feedlink.plans.common import Feeds
from feedlink.schemas import AVRO_FEEDS, MATCH_WINDOW, PAYLOAD_LENGTH, RESULT_TOPIC
from feedlink.sources.registry import Registry
from feedlink.sources.topics import append_batch

# Width of the time buckets that spread a busy id over tasks in the lookup.
LOOKUP_BUCKET = "10 minutes"


def constant_payload():
    """The value of a correlated match: the ints 1..249."""
    return F.sequence(F.lit(1), F.lit(PAYLOAD_LENGTH))


def matches(feeds: Feeds, within=MATCH_WINDOW, with_detail: bool = False) -> DataFrame:
    """Order-diagnostic matches: ``id``, both identities and times, ``ts`` = T."""
    orders = feeds.valid("order", with_detail=with_detail)
    diags = feeds.valid("diagnostic", with_detail=with_detail)
    o = orders.select("id", F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"),
                      F.col("ts").alias("order_ts"),
                      *([F.col("detail").alias("order_detail")] if with_detail else []))
    d = diags.select("id", F.col("partition").alias("diagnostic_partition"),
                     F.col("offset").alias("diagnostic_offset"), F.col("ts").alias("diagnostic_ts"),
                     *([F.col("detail").alias("diagnostic_detail")] if with_detail else []))
    joined = interval_join(o, d, "id", "order_ts", "diagnostic_ts", within)
    return joined.withColumn("ts", F.greatest("order_ts", "diagnostic_ts"))


def enriched_matches(feeds: Feeds, within=MATCH_WINDOW, encode=None) -> DataFrame:
    """Matches with the attribute in force at T: adds ``attribute`` (struct or null).

    T is the time of one of the two records. So the attribute is looked up for every record before they are
    matched, and a busy id's matches, which are far more than its records, are neither shuffled nor sorted.
    ``encode`` is as in ``lookup_attribute``.
    """
    sides = []
    for feed in ("order", "diagnostic"):
        found = lookup_attribute(feeds, feed, encode)
        sides.append(found.select("id", *(F.col(c).alias(f"{feed}_{c}") for c in ("partition", "offset", "ts", "attribute"))))
    later = F.col("order_ts") > F.col("diagnostic_ts")
    return interval_join(*sides, "id", "order_ts", "diagnostic_ts", within).select(
        "id", *_MATCH_KEY, F.greatest("order_ts", "diagnostic_ts").alias("ts"),
        F.when(later, F.col("order_attribute")).otherwise(F.col("diagnostic_attribute")).alias("attribute"))


def lookup_attribute(feeds: Feeds, feed: str, encode=None) -> DataFrame:
    """The valid records of a feed, without payload, with ``attribute``: their id's version at their time.

    It is null if there is none or the version is a delete. ``encode``, a column function, is applied to the
    payload of every version before the lookup.
    """
    detail = F.col("detail") if encode is None else encode(F.col("detail"))
    versions = feeds.attribute_versions().select(
        "id", F.col("ts").alias("_vts"), F.col("offset").alias("_voffset"),
        detail.alias("_vdetail"), F.col("deleted").alias("_vdeleted"))
    joined = asof_join(feeds.valid(feed, with_detail=False), versions, "id", "ts", "_vts", "_voffset", "_version",
                       LOOKUP_BUCKET, feeds.key_times(feed))
    attribute = F.when(F.col("_version").isNotNull() & ~F.col("_version._vdeleted"),
                       F.struct(F.col("_version._vts").alias("ts"), F.col("_version._voffset").alias("offset"),
                                F.col("_version._vdetail").alias("detail")))
    return joined.withColumn("attribute", attribute).drop("_version")


_MATCH_KEY = ["order_partition", "order_offset", "diagnostic_partition", "diagnostic_offset"]


def order_diagnostic_correlate(spark: SparkSession, base: str) -> DataFrame:
    """Every match, carrying the constant payload 1..249 whatever either payload holds."""
    m = matches(Feeds(spark, base))
    return m.select("id", *_MATCH_KEY, "ts", constant_payload().alias("detail"))


def correlate_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Every match with the attribute's payload at T, else 1..249 (never the order's)."""
    e = enriched_matches(Feeds(spark, base))
    detail = F.when(F.col("attribute").isNotNull(), F.col("attribute.detail")).otherwise(constant_payload())
    return e.select("id", *_MATCH_KEY, "ts", detail.alias("detail"))


def _rekey(df: DataFrame) -> DataFrame:
    """Rebuild a result as an output key ``struct(id)`` and value ``struct(detail)``."""
    return df.select(*_MATCH_KEY, F.struct("id").alias("key"), F.struct("detail").alias("value"), "ts")


def correlate_enrich_rekey(spark: SparkSession, base: str) -> DataFrame:
    """As ``correlate_enrich``, re-keyed into output key and value structs."""
    return _rekey(correlate_enrich(spark, base))


def correlate_rekey(spark: SparkSession, base: str) -> DataFrame:
    """Every match re-keyed, with the constant payload."""
    return _rekey(order_diagnostic_correlate(spark, base))


def encoded_result(registry: Registry, time: Column, has_attribute: Column | None = None,
                   attribute_value: Column | None = None) -> list[Column]:
    """``key, value, timestamp`` of a match for the output topic, as framed Avro.

    The value is the attribute's where the match has one, else the constant payload. Both are encoded before
    records are matched, because a busy id has far more matches than records.
    """
    value = int_array_record(range(1, PAYLOAD_LENGTH + 1), registry.id_of(f"{RESULT_TOPIC}-value", 1))
    if has_attribute is not None:
        value = F.when(has_attribute, attribute_value).otherwise(value)
    key = avro_string_encoder(registry.id_of(f"{RESULT_TOPIC}-key", 1))(F.col("id"))
    return [key.alias("key"), value.alias("value"), time.alias("timestamp")]


def publish(feeds: Feeds, encoded: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Append encoded rows to an output topic folder and read back what was written."""
    path = feeds.out_dir(name, out)
    append_batch(encoded, path)
    return feeds.spark.read.parquet(path).select(*encoded.columns)


def correlate_enrich_publish(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The flagship job: correlate, enrich at match time, re-key, publish as framed Avro.

    Records of the three topics that do not decode are set aside with their
    reason in ``_quarantine`` beside the published rows.
    """
    feeds = Feeds(spark, base)
    feeds.keep_typed("order", "diagnostic", with_detail=False)
    feeds.keep_typed("attribute")
    path = feeds.out_dir("correlate_enrich_publish", out)
    bad = None
    for feed in ("order", "diagnostic", "attribute"):
        b = feeds.typed(feed).where(F.col("status") == "bad").select("topic", "partition", "offset", "reason")
        bad = b if bad is None else bad.unionByName(b)
    append_batch(bad.distinct(), f"{path}/_quarantine")
    e = enriched_matches(feeds, encode=avro_int_array_encoder(feeds.registry.id_of(f"{RESULT_TOPIC}-value", 1)))
    encoded = e.select(*encoded_result(feeds.registry, F.col("ts"), F.col("attribute").isNotNull(), F.col("attribute.detail")))
    published = publish(feeds, encoded, "correlate_enrich_publish", path)
    feeds.release()
    return published


def correlate_publish(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Correlate, re-key and publish each match as framed Avro with payload 1..249."""
    feeds = Feeds(spark, base)
    return publish(feeds, matches(feeds).select(*encoded_result(feeds.registry, F.col("ts"))), "correlate_publish", out)


def interval_join_day(spark: SparkSession, base: str, within="1 day") -> DataFrame:
    """Matches within a configurable band (one day by default), keeping both payloads."""
    m = matches(Feeds(spark, base), within, with_detail=True)
    return m.select("id", *_MATCH_KEY, "order_ts", "diagnostic_ts", "ts", "order_detail", "diagnostic_detail")


def _orders_with_attribute(feeds: Feeds) -> DataFrame:
    """Valid orders with ``attribute`` and their own ``detail``.

    The lookup shuffles and sorts orders without their payloads. These join it as framed bytes, which take less than
    half the memory of their ints, in tasks of bounded size. They are neither shuffled again nor sorted, and decoded last.
    """
    payloads = once_per_record(feeds.raw("order")).select("partition", "offset", "value")
    decode = avro_decoder(feeds.registry.value_ids(AVRO_FEEDS["order"]), VALUE_FIELDS)
    return (payloads.join(lookup_attribute(feeds, "order").hint("shuffle_hash"), ["partition", "offset"])
            .withColumn("detail", decode(F.col("value")).getField("detail")))


def asof_left_join(spark: SparkSession, base: str) -> DataFrame:
    """Every valid order with the attribute version of its id at the order's time."""
    e = _orders_with_attribute(Feeds(spark, base))
    return e.select("id", "partition", "offset", "ts", F.col("detail").alias("order_detail"),
                    F.col("attribute.ts").alias("attribute_ts"),
                    F.col("attribute.offset").alias("attribute_offset"),
                    F.col("attribute.detail").alias("attribute_detail"))


def order_attribute_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Every valid order with its id's attribute payload at its time, else its own payload."""
    e = _orders_with_attribute(Feeds(spark, base))
    detail = F.when(F.col("attribute").isNotNull(), F.col("attribute.detail")).otherwise(F.col("detail"))
    return e.select("id", "partition", "offset", "ts", F.col("attribute.offset").alias("attribute_offset"),
                    detail.alias("detail"))


def unmatched_orders(spark: SparkSession, base: str) -> DataFrame:
    """Valid orders without any valid diagnostic of their id within one minute."""
    feeds = Feeds(spark, base)
    orders = feeds.valid("order", with_detail=False)
    diags = feeds.valid("diagnostic", with_detail=False).select(
        "id", F.col("ts").alias("diagnostic_ts"))
    return interval_join(orders, diags, "id", "ts", "diagnostic_ts", MATCH_WINDOW, how="left_anti") \
        .select("id", "partition", "offset", "ts")


def unmatched_diagnostic_causes(spark: SparkSession, base: str, within=MATCH_WINDOW) -> DataFrame:
    """Valid diagnostics without a valid order of their id within a minute, and why.

    ``cause`` is the first that holds: ``unusable`` (an order of the id is near, but its value is null or
    does not decode), ``case`` (a valid order is near whose id differs only in the case of A-Z), ``time``
    (the id has valid orders, all further away) or ``none``. ``gap_ms`` is the time to the id's closest valid order.
    """
    feeds = Feeds(spark, base)
    feeds.keep_typed("order", "diagnostic", with_detail=False)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    orders, diagnostics = (feeds.valid(feed, with_detail=False).withColumn("folded", F.translate("id", upper, lower))
                           for feed in ("order", "diagnostic"))
    unusable = avro_without_value(feeds.raw("order"), feeds.registry, AVRO_FEEDS["order"])
    w = micros(within)
    found = nearest_gap(diagnostics, orders, "id", "ts", "gap").where(f"gap is null or gap > {w}")
    found = nearest_gap(found, unusable, "id", "ts", "unusable_gap", probe_keys=diagnostics)
    found = nearest_gap(found, orders, "folded", "ts", "folded_gap", probe_keys=diagnostics)
    cause = (F.when(F.col("unusable_gap") <= w, "unusable").when(F.col("folded_gap") <= w, "case")
             .when(F.col("gap").isNotNull(), "time").otherwise("none"))
    return found.select("id", "partition", "offset", "ts", cause.alias("cause"), F.floor(F.col("gap") / 1000).cast("long").alias("gap_ms"))


def match_rate_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC hour of order time: orders, orders with a match, and matches."""
    feeds = Feeds(spark, base)
    orders = feeds.valid("order", with_detail=False)
    per_order = (matches(feeds).groupBy("order_partition", "order_offset")
                 .agg(F.count(F.lit(1)).alias("n")))
    o = orders.select(F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"), "ts")
    joined = o.join(per_order, ["order_partition", "order_offset"], "left")
    return (joined.groupBy(F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.col("n")).alias("matched_orders"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("matches")))


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.9, 0.99]


def correlation_delay_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of diagnostic time minus order time (ms) over all matches.

    ``percentile_approx`` keeps a mergeable sketch per task, so the matches are
    never gathered; its rank error is at most ``N / accuracy``.
    """
    m = matches(Feeds(spark, base))
    delay = F.unix_millis("diagnostic_ts") - F.unix_millis("order_ts")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = m.agg(F.percentile_approx(delay, qs, accuracy).alias("_v"))
    return agg.select(F.posexplode(qs).alias("_i", "q"), "_v").select(
        F.col("q").cast("double").alias("q"), F.col("_v")[F.col("_i")].cast("long").alias("delay_ms"))


def enrichment_coverage_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC date of T: matches, matches with an attribute, and their share."""
    e = enriched_matches(Feeds(spark, base))
    return (e.groupBy(F.to_date("ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count(F.col("attribute")).alias("with_attribute"))
            .withColumn("share", (F.col("with_attribute") / F.col("matches")).cast("double")))


def order_diagnostic_pairing(spark: SparkSession, base: str, within=MATCH_WINDOW) -> DataFrame:
    """Each order with at most one diagnostic of its id and the other way round, closest in time first."""
    feeds = Feeds(spark, base)
    pairs = pair_closest(feeds.valid("order", with_detail=False), feeds.valid("diagnostic", with_detail=False), within)
    return pairs.select("id", F.col("left.partition").alias("order_partition"), F.col("left.offset").alias("order_offset"),
                        F.col("right.partition").alias("diagnostic_partition"), F.col("right.offset").alias("diagnostic_offset"),
                        F.floor((F.col("right.t") - F.col("left.t")) / 1000).cast("long").alias("delay_ms"))


def enrichment_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose attribute turned out different because a version arrived late.

    A version counts as published once its topic partition's clock had reached it: its arrival time is the greatest
    timestamp up to its offset, whatever the records. ``published_detail`` comes from the versions that had arrived by
    the order's time, ``corrected_detail`` from all versions up to that time. Both fall back to the order's own payload.
    """
    feeds = Feeds(spark, base)
    arrivals = with_clock(feeds.raw("attribute").select("topic", "partition", "offset", "timestamp").distinct()).select(
        "partition", "offset", F.greatest("timestamp", "clock").alias("arrival"))
    versions = feeds.attribute_versions().join(arrivals.hint("merge"), ["partition", "offset"]).select(
        "id", "ts", "arrival", F.struct("ts", "offset", "partition", "deleted", "detail").alias("version"))
    orders = feeds.valid("order", with_detail=False)
    found = greatest_known(orders, versions.withColumnRenamed("arrival", "known"), "id", "ts", "published")
    found = greatest_known(found, versions.withColumnRenamed("ts", "known"), "id", "ts", "corrected")
    changed = found.where("not (published.ts <=> corrected.ts and published.offset <=> corrected.offset "
                          "and published.partition <=> corrected.partition)")
    payloads = feeds.valid("order").select("partition", "offset", F.col("detail").alias("own"))
    published, corrected = (F.when(F.expr(f"{v} is not null and not {v}.deleted"), F.col(f"{v}.detail")).otherwise(F.col("own"))
                            for v in ("published", "corrected"))
    # Payloads take far more memory than their compressed files suggest, so they are never broadcast.
    return (changed.join(payloads.hint("merge"), ["partition", "offset"])
            .select("id", "partition", "offset", "ts", published.alias("published_detail"), corrected.alias("corrected_detail"))
            .where("published_detail <> corrected_detail"))
