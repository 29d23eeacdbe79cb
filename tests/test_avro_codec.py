"""Avro framing and body codec: fixed byte vectors, error classes, round trips."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlink.functions.avro import (avro_decoder, avro_int_array_encoder, avro_string_encoder, decode_batch,
                                     decode_columns, encode_int_arrays, encode_string_record)
from feedlink.plans.correlate import encoded_result
from feedlink.sources.registry import Registry, WriterSchema

V1 = WriterSchema(2, "feed.order-value", 1, (("detail", "array_int"),))
V2 = WriterSchema(9, "feed.order-value", 2, (("detail", "array_int"), ("note", "string")), (("note", ""),))
KEY = WriterSchema(1, "feed.order-key", 1, (("id", "string"),))
DETAIL = [("detail", "array_int")]


def framed(schema_id: int, body_hex: str) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + bytes.fromhex(body_hex.replace(" ", ""))


def decode_values(values, writers=None, fields=DETAIL, defaults=None):
    out = decode_batch(pa.array(values, type=pa.binary()), writers or {2: V1, 9: V2}, fields, defaults)
    return out.to_pylist()


BODY_VECTORS = [
    ([], "00"),
    ([1, 2, 3], "06 02 04 06 00"),
    ([-1, 64, 2147483647], "06 01 8001 feffffff0f 00"),
    ([-2147483648], "02 ffffffff0f 00"),
]


@pytest.mark.parametrize("detail,body", BODY_VECTORS)
def test_decode_byte_vectors(detail, body):
    (row,) = decode_values([framed(2, body)])
    assert row == {"schema_id": 2, "error": None, "detail": detail}


@pytest.mark.parametrize("detail,body", BODY_VECTORS)
def test_encode_byte_vectors(detail, body):
    (out,) = encode_int_arrays(pa.array([detail], type=pa.list_(pa.int32())), 2).to_pylist()
    assert out == framed(2, body)


def test_payload_1_to_249_is_438_body_bytes():
    (out,) = encode_int_arrays(pa.array([list(range(1, 250))], type=pa.list_(pa.int32())), 8).to_pylist()
    assert len(out) == 5 + 438
    assert out[5:8] == bytes.fromhex("f20302")
    assert decode_values([out], {8: V1})[0]["detail"] == list(range(1, 250))


def test_blocks_concatenate():
    two_blocks = framed(2, "04 02 04 02 06 00")
    sized_block = framed(2, "05 06 02 04 06 00")
    rows = decode_values([two_blocks, sized_block])
    assert [r["detail"] for r in rows] == [[1, 2, 3], [1, 2, 3]]


def test_error_classes():
    rows = decode_values([
        b"\x01\x00\x00\x00\x02\x00",          # wrong first byte
        b"\x00\x00\x00",                       # shorter than the header
        b"",                                   # empty bytes
        framed(77, "00"),                      # unknown schema id
        framed(2, "06 02 04"),                 # truncated body
        framed(2, "02 02 00 00"),              # bytes after the end
        framed(2, "02 ffffffffff0f 00"),       # item longer than an int
        None,
    ])
    assert [r["error"] for r in rows] == ["header", "header", "header", "schema", "body", "body", "body", None]
    assert all(r["detail"] is None for r in rows)


def test_version_two_note_is_read_or_dropped():
    note = "Grüße  "
    raw = framed(9, "02 02 00") + bytes([len(note.encode()) << 1]) + note.encode()
    assert decode_values([raw])[0]["detail"] == [1]
    evolved = decode_values([raw, framed(2, "02 02 00")], fields=[("detail", "array_int"), ("note", "string")],
                            defaults={"note": ""})
    assert [(r["detail"], r["note"]) for r in evolved] == [([1], note), ([1], "")]


def test_key_record():
    (key,) = encode_string_record(["a"], 1)
    assert key == b"\x00\x00\x00\x00\x01" + bytes.fromhex("0261")
    rows = decode_batch(pa.array([key, framed(1, "04 61"), framed(1, "03")], type=pa.binary()), {1: KEY},
                        [("id", "string")]).to_pylist()
    assert [(r["error"], r["id"]) for r in rows] == [(None, "a"), ("body", None), ("body", None)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(-2 ** 31, 2 ** 31 - 1), max_size=40) | st.none(), max_size=20))
def test_round_trip_arrays(values):
    encoded = encode_int_arrays(pa.array(values, type=pa.list_(pa.int32())), 2)
    decoded = decode_batch(encoded, {2: V1}, DETAIL).to_pylist()
    assert [r["detail"] for r in decoded] == values


def test_codec_as_column_functions(spark):
    df = spark.createDataFrame([([1, 2, 3],), ([],), (None,)], "detail array<int>")
    enc = df.select(avro_int_array_encoder(2)(F.col("detail")).alias("v"))
    dec = enc.select(avro_decoder({2: V1}, DETAIL)(F.col("v")).alias("d")).select("d.detail")
    assert [r.detail for r in dec.collect()] == [[1, 2, 3], [], None]


def test_keys_are_framed_by_spark_alone(spark):
    ids = ["", "a", "x" * 63, "x" * 64, "\u00e9" * 40, "x" * 8191, "x" * 8192, "y" * 1_100_000, None]
    keys = spark.createDataFrame([(i, id_) for i, id_ in enumerate(ids)], "i int, id string").select(
        "i", avro_string_encoder(77)(F.col("id")).alias("key"))
    assert [r.key and bytes(r.key) for r in keys.orderBy("i").collect()] == encode_string_record(ids, 77)
    assert "Python" not in keys._jdf.queryExecution().executedPlan().toString()


def test_the_payload_of_matches_is_encoded_once(spark, small):
    columns = encoded_result(Registry.load(spark, small), F.col("ts"))
    rows = spark.range(3).select(F.lit("a").alias("id"), F.current_timestamp().alias("ts")).select(*columns)
    assert "Python" not in rows._jdf.queryExecution().executedPlan().toString()
    assert {bytes(r.value)[5:] for r in rows.collect()} == {encode_int_arrays(pa.array([list(range(1, 250))]), 1)[0].as_py()[5:]}


def test_attributes_are_encoded_before_they_are_matched(spark, small):
    columns = encoded_result(Registry.load(spark, small), F.col("ts"), F.col("found"), F.col("payload"))
    rows = spark.createDataFrame([("a", True, b"framed"), ("b", False, None)], "id string, found boolean, payload binary")
    rows = rows.coalesce(1).withColumn("ts", F.current_timestamp()).select(*columns).collect()
    assert bytes(rows[0].value) == b"framed" and len(rows[1].value) > 249


def test_large_batches_are_decoded_in_parts(spark):
    class Sizes:
        spark_type = T.StructType().add("size", "long")
        reader = staticmethod(lambda column: pa.StructArray.from_arrays([pa.array([len(column)] * len(column), pa.int64())], ["size"]))

    records = spark.range(0, 4000, 1, 1).selectExpr("id", "cast(cast(id as string) as binary) as body")
    rows = decode_columns(records, {"seen": ("body", Sizes())}, ["id"]).select("id", "seen.size").collect()
    assert [r.id for r in rows] == list(range(4000))
    assert max(r.size for r in rows) <= 2000
