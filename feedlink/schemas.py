"""Fixed schemas and constants of the order feeds."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw landing of a keyed topic, one row per delivered record.
RAW_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

PAYLOAD = T.ArrayType(T.IntegerType())

# Topic names of the four input feeds and the output feeds.
ORDER_TOPIC = "feed.order"
DIAGNOSTIC_TOPIC = "feed.order.diagnostic"
ATTRIBUTE_TOPIC = "feed.order.attribute"
ORDER_JSON_TOPIC = "feed.order.json"
RESULT_TOPIC = "feed.order.result"
RESULT_JSON_TOPIC = "feed.order.result.json"

# Table names of the landed topics, by feed.
TOPIC_TABLES = {
    "order": "order_topic",
    "diagnostic": "diagnostic_topic",
    "attribute": "attribute_topic",
    "json": "order_json_topic",
}
AVRO_FEEDS = {"order": ORDER_TOPIC, "diagnostic": DIAGNOSTIC_TOPIC, "attribute": ATTRIBUTE_TOPIC}

# Number of elements of the constant payloads: the value of a correlated match
# is the ints 1..249, and a JSON order without a detail field holds 249 ones.
PAYLOAD_LENGTH = 249

# The correlation band of the order pipelines: one minute either side.
MATCH_WINDOW = "60 seconds"

# Allowed lateness of the streaming joins: the 24 h retention of a join window
# minus its 1 minute size and the 1 minute band, i.e. 23 h 58 min.
STREAM_LATENESS = "1438 minutes"

# Partitions of every topic, numbered from 0.
TOPIC_PARTITIONS = 12
# Topic name of records that only move event time in their partition.
HEARTBEAT = "heartbeat"
