"""Strict JSON typing of order keys and values, against a plain-Python reading."""

import pytest
from pyspark.sql import functions as F

from feedlink.functions import json_codec
from feedlink.operators.decode import json_typed
from tests import brute

# Made-up records covering the decoding rules: defaults, nulls, white space,
# unknown fields, malformed text, strings, decimals and out-of-range numbers.
VALUES = [
    b'{"detail":[1,2,3]}', b'{}', b'{"detail":null}', b'{"detail":[]}', b' { "detail" : [ 1 , -2 ] } ',
    b'{\n "detail": [\n  5,\n  6\n ]\n}', b'{"detail":[null,7]}', b"null", b" null\n", None, b"",
    b'{"detail":[1],"extra":1}', b'{"detail":[1,2', b'{"detail":["1"]}', b'{"detail":[1.5]}',
    b'{"detail":[1e2]}', b'{"detail":[2147483648]}', b'{"detail":[-2147483648,2147483647]}',
    b'{"detail":[01]}', b'{"detail":[1,]}', b'{"detail":[,1]}', b'[1]', b'{"detail":1}',
    b'{"detail":[99999999999999999999]}', b'{"detail":[1 2]}', b'{"detail":[true]}',
]
KEYS = [
    b'{"id":"abc"}', b'{}', b'{"id":null}', b'{ "id" : "x" }', b'{"id":"\\u00e9\\"q"}', None, b"",
    b'{"id":1}', b'{"id":"a","z":1}', b'{"id":"A-\xc3\xa9"}', b"null", b'{"id":"a"',
]


def test_values_match_plain_reading(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "value binary")
    got = [tuple(r) for r in json_codec.parse_values(df, "value", "p").select("p.status", "p.detail").collect()]
    want = [brute.json_value(v) for v in VALUES]
    assert got == want


def test_keys_match_plain_reading(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "key binary")
    got = [tuple(r) for r in df.select(json_codec.parse_key(F.col("key")).alias("p"))
           .select("p.status", "p.has_id", "p.id").collect()]
    want = [brute.json_key(k) for k in KEYS]
    assert got == want


def test_encode_is_compact_and_round_trips(spark):
    df = spark.createDataFrame([("é\"x", [1, -2]), (None, None)], "id string, detail array<int>")
    rows = df.select(json_codec.encode_key(F.col("id")).alias("k"),
                     json_codec.encode_value(F.col("detail")).alias("v")).collect()
    assert rows[0].k == '{"id":"é\\"x"}'.encode()
    assert rows[0].v == b'{"detail":[1,-2]}'
    assert (rows[1].k, rows[1].v) == (b'{"id":null}', b'{"detail":null}')
    back = spark.createDataFrame([(r.k, r.v) for r in rows], "key binary, value binary")
    parsed = json_codec.parse_values(back, "value", "v").select(json_codec.parse_key(F.col("key")).alias("k"), "v")
    assert [(r.k.id, r.v.detail) for r in parsed.collect()] == [("é\"x", [1, -2]), (None, None)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_topic_typing_matches_plain_reading(spark, sf):
    from tests.conftest import data_dir
    path = f"{data_dir(sf)}/order_json_topic.parquet"
    raw = spark.read.parquet(path)
    typed = json_typed(raw, "salt").select("partition", "offset", "status", "id", "detail", "deleted", "has_id")
    got = {(r.partition, r.offset): (r.status, r.id if r.has_id else "<fresh>", r.detail, r.deleted)
           for r in typed.collect()}
    want = {}
    for r in brute.read_rows(path):
        kst, has, kid = brute.json_key(r["key"])
        vst, det = brute.json_value(r["value"])
        if kst == "bad" or vst == "bad":
            want[(r["partition"], r["offset"])] = ("bad", "<fresh>", None, None)
        else:
            want[(r["partition"], r["offset"])] = (vst, kid if has else "<fresh>", det if vst == "ok" else None,
                                                   vst == "tombstone")
    assert got == want
