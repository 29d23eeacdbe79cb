"""The correlation jobs on feeds derived from a generic ``events`` table.

``events(event_id, ts, user_id, event_type, value, props)`` is split into the
three feeds by event type: ``purchase`` rows are orders, ``click`` rows
diagnostics, ``signup`` rows attribute updates and ``error`` rows attribute
deletes. The key is the user id as text and ``seq`` the event id. Payloads are
``[tag, event_id, floor(value)]`` with tag 1, 2 or 3 for the source feed, so a
result shows which record supplied its payload. Every events row counts;
repeated event ids are not removed.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.operators.changelog import latest_by_key
from feedlink.operators.joins import asof_join, interval_join
from feedlink.operators.windows import window_stats
from feedlink.plans.correlate import LOOKUP_BUCKET, constant_payload
from feedlink.session import use_utc
from feedlink.sources.topics import table_path

# event_type of each feed, and the tag leading its payloads.
FEED_OF_TYPE = {"purchase": ("order", 1), "click": ("diagnostic", 2), "signup": ("attribute", 3),
                "error": ("attribute", None)}

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _int_or_null(c: Column) -> Column:
    return F.when(c.between(INT_MIN, INT_MAX), c.cast("int"))


def _floor_int_or_null(v: Column) -> Column:
    ok = v.isNotNull() & ~F.isnan(v) & (v >= float(INT_MIN)) & (v < float(INT_MAX) + 1.0)
    return F.when(ok, F.floor(v).cast("int"))


def read_events(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(base, "events"))


def feed_split(events: DataFrame, keep_null_keys: bool = True) -> DataFrame:
    """``feed, event_id, id, ts, seq, detail, deleted`` for the four event types."""
    et = F.col("event_type")
    feed = F.when(et == "purchase", "order").when(et == "click", "diagnostic").when(
        et.isin("signup", "error"), "attribute")
    tag = F.when(et == "purchase", 1).when(et == "click", 2).when(et == "signup", 3)
    detail = F.when(et == "error", F.lit(None)).otherwise(
        F.array(tag.cast("int"), _int_or_null(F.col("event_id")), _floor_int_or_null(F.col("value"))))
    df = events.where(et.isin(*FEED_OF_TYPE)).select(
        feed.alias("feed"), "event_id", F.col("user_id").cast("string").alias("id"),
        F.col("ts").cast("timestamp").alias("ts"), F.col("event_id").alias("seq"),
        detail.cast("array<int>").alias("detail"), (et == "error").alias("deleted"))
    if not keep_null_keys:
        df = df.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    return df


def _feeds(spark: SparkSession, base: str):
    split = feed_split(read_events(spark, base), keep_null_keys=False)
    orders = split.where(F.col("feed") == "order").drop("feed", "deleted")
    diags = split.where(F.col("feed") == "diagnostic").drop("feed", "deleted")
    attrs = split.where(F.col("feed") == "attribute").drop("feed")
    return orders, diags, attrs


def events_feed_split(spark: SparkSession, base: str) -> DataFrame:
    """The order, diagnostic and attribute feeds derived from ``events``."""
    return feed_split(read_events(spark, base))


def events_live_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Current attribute per user: the change with the greatest (seq, ts) wins; deletes remove."""
    _, _, attrs = _feeds(spark, base)
    return latest_by_key(attrs.select("id", "detail", "ts", "seq", "deleted"), "id", ["seq", "ts"])


def _matches(orders: DataFrame, diags: DataFrame, within) -> DataFrame:
    o = orders.select("id", F.col("event_id").alias("order_event_id"), F.col("ts").alias("order_ts"))
    d = diags.select("id", F.col("event_id").alias("diagnostic_event_id"), F.col("ts").alias("diagnostic_ts"))
    return interval_join(o, d, "id", "order_ts", "diagnostic_ts", within).withColumn(
        "ts", F.greatest("order_ts", "diagnostic_ts"))


def events_interval_join(spark: SparkSession, base: str, within="1 minute") -> DataFrame:
    """Purchase-click pairs of a user at most ``within`` apart."""
    orders, diags, _ = _feeds(spark, base)
    return _matches(orders, diags, within).select(
        "id", "order_event_id", "diagnostic_event_id", "order_ts", "diagnostic_ts", "ts")


def _lookup(probes: DataFrame, attrs: DataFrame, time_col: str, probe_keys: DataFrame | None = None) -> DataFrame:
    versions = attrs.select("id", F.col("ts").alias("_vts"), F.col("seq").alias("_vseq"),
                            F.col("detail").alias("_vdetail"), F.col("deleted").alias("_vdeleted"))
    joined = asof_join(probes, versions, "id", time_col, "_vts", "_vseq", "_version", LOOKUP_BUCKET,
                       probe_keys)
    has = F.col("_version").isNotNull() & ~F.col("_version._vdeleted")
    return joined.withColumn("has_attribute", F.coalesce(has, F.lit(False))).withColumn(
        "_attr_detail", F.col("_version._vdetail")).drop("_version")


def events_asof_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase with the user's attribute at its time, else its own payload."""
    orders, _, attrs = _feeds(spark, base)
    e = _lookup(orders.select("id", "event_id", "ts", "detail"), attrs, "ts")
    detail = F.when(F.col("has_attribute"), F.col("_attr_detail")).otherwise(F.col("detail"))
    return e.select("id", "event_id", "ts", "has_attribute", detail.alias("detail"))


def events_correlate_enrich_day(spark: SparkSession, base: str, within="1 day") -> DataFrame:
    """Purchases and clicks within a day, enriched with the attribute at the match time."""
    orders, diags, attrs = _feeds(spark, base)
    m = _matches(orders, diags, within).select("id", "order_event_id", "diagnostic_event_id", "ts")
    e = _lookup(m, attrs, "ts", orders.select("id", "ts").union(diags.select("id", "ts")))
    detail = F.when(F.col("has_attribute"), F.col("_attr_detail")).otherwise(constant_payload())
    return e.select("id", "order_event_id", "diagnostic_event_id", "ts", "has_attribute", detail.alias("detail"))


def events_window_stats(spark: SparkSession, base: str, seconds: int = 43200,
                        as_of="2024-01-30 00:00:00") -> DataFrame:
    """Order and diagnostic counts in the window and the probe statistic, as one row."""
    orders, diags, _ = _feeds(spark, base)
    st = window_stats(orders, diags, seconds, as_of)
    return st.select(F.col("left_count").alias("order_count"), F.col("right_count").alias("diagnostic_count"),
                     F.col("matches").alias("probe_matches"), F.col("mean").alias("probe_mean"))


# -- the same results in SQL ----------------------------------------------------
# The same results stated in plain SQL over the ``events`` table (DuckDB
# dialect), used to check the jobs above row for row.

EVENT_FEEDS_SQL = """
WITH f AS (
  SELECT CASE event_type WHEN 'purchase' THEN 'order' WHEN 'click' THEN 'diagnostic' ELSE 'attribute' END AS feed,
         event_id, CAST(user_id AS VARCHAR) AS id, CAST(ts AS TIMESTAMP) AS ts, event_id AS seq,
         CASE WHEN event_type = 'error' THEN NULL ELSE [
           CASE event_type WHEN 'purchase' THEN 1 WHEN 'click' THEN 2 ELSE 3 END,
           CASE WHEN event_id BETWEEN -2147483648 AND 2147483647 THEN CAST(event_id AS INTEGER) END,
           CASE WHEN value IS NULL OR isnan(value) OR value < -2147483648 OR value >= 2147483648 THEN NULL
                ELSE CAST(floor(value) AS INTEGER) END] END AS detail,
         event_type = 'error' AS deleted
  FROM events WHERE event_type IN ('purchase', 'click', 'signup', 'error')),
o AS (SELECT row_number() OVER () AS oid, * FROM f WHERE feed = 'order' AND id IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT * FROM f WHERE feed = 'diagnostic' AND id IS NOT NULL AND ts IS NOT NULL),
a AS (SELECT * FROM f WHERE feed = 'attribute' AND id IS NOT NULL AND ts IS NOT NULL)
"""

EVENTS_FEED_SPLIT_SQL = EVENT_FEEDS_SQL + """
SELECT feed, event_id, id, ts, seq, detail, deleted FROM f
"""

EVENTS_LIVE_ATTRIBUTES_SQL = EVENT_FEEDS_SQL + """
SELECT id, detail, ts, seq FROM a
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, ts DESC) = 1 AND NOT deleted
"""

EVENTS_INTERVAL_JOIN_MINUTE_SQL = EVENT_FEEDS_SQL + """
SELECT o.id, o.event_id AS order_event_id, d.event_id AS diagnostic_event_id, o.ts AS order_ts,
       d.ts AS diagnostic_ts, greatest(o.ts, d.ts) AS ts
FROM o JOIN d ON o.id = d.id AND d.ts BETWEEN o.ts - INTERVAL 60 SECOND AND o.ts + INTERVAL 60 SECOND
"""

EVENTS_ASOF_ENRICH_SQL = EVENT_FEEDS_SQL + """,
v AS (SELECT o.oid, a.detail AS adetail, a.deleted AS adeleted FROM o JOIN a ON o.id = a.id AND a.ts <= o.ts
      QUALIFY row_number() OVER (PARTITION BY o.oid ORDER BY a.ts DESC, a.seq DESC) = 1)
SELECT o.id, o.event_id, o.ts, coalesce(NOT v.adeleted, false) AS has_attribute,
       CASE WHEN coalesce(NOT v.adeleted, false) THEN v.adetail ELSE o.detail END AS detail
FROM o LEFT JOIN v ON o.oid = v.oid
"""

EVENTS_CORRELATE_ENRICH_DAY_SQL = EVENT_FEEDS_SQL + """,
m AS (SELECT row_number() OVER () AS mid, o.id, o.event_id AS order_event_id, d.event_id AS diagnostic_event_id,
             greatest(o.ts, d.ts) AS ts
      FROM o JOIN d ON o.id = d.id AND d.ts BETWEEN o.ts - INTERVAL 1 DAY AND o.ts + INTERVAL 1 DAY),
v AS (SELECT m.mid, a.detail AS adetail, a.deleted AS adeleted FROM m JOIN a ON m.id = a.id AND a.ts <= m.ts
      QUALIFY row_number() OVER (PARTITION BY m.mid ORDER BY a.ts DESC, a.seq DESC) = 1)
SELECT m.id, m.order_event_id, m.diagnostic_event_id, m.ts, coalesce(NOT v.adeleted, false) AS has_attribute,
       CASE WHEN coalesce(NOT v.adeleted, false) THEN v.adetail ELSE CAST(range(1, 250) AS INTEGER[]) END AS detail
FROM m LEFT JOIN v ON m.mid = v.mid
"""

EVENTS_WINDOW_STATS_SQL = EVENT_FEEDS_SQL + """,
ow AS (SELECT * FROM o WHERE ts BETWEEN TIMESTAMP '2024-01-30 00:00:00' - INTERVAL 43200 SECOND
                              AND TIMESTAMP '2024-01-30 00:00:00'),
c AS (
  SELECT CAST((SELECT count(*) FROM ow) AS BIGINT) AS order_count,
         CAST((SELECT count(*) FROM d WHERE ts BETWEEN TIMESTAMP '2024-01-30 00:00:00' - INTERVAL 43200 SECOND
                                              AND TIMESTAMP '2024-01-30 00:00:00') AS BIGINT) AS diagnostic_count,
         CAST((SELECT count(*) FROM ow JOIN d ON ow.id = d.id
               AND d.ts BETWEEN TIMESTAMP '2024-01-30 00:00:00' - INTERVAL 86400 SECOND
                            AND TIMESTAMP '2024-01-30 00:00:00' + INTERVAL 43200 SECOND) AS BIGINT) AS probe_matches)
SELECT order_count, diagnostic_count, probe_matches,
       CASE WHEN order_count > 0 THEN CAST(probe_matches AS DOUBLE) / order_count END AS probe_mean
FROM c
"""
