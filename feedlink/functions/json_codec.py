"""JSON order records as Spark SQL expressions.

A key is an object ``{"id": <string or null>}`` and a value an object
``{"detail": [<int or null>, ...]}``; both compact or with white space between
tokens. Decoding is strict: an unknown field, a malformed or empty text, a
string, a decimal or a number beyond the int range makes the record bad. A
value without ``detail`` takes the default payload of 249 ones, a ``null``
element becomes 0, and the text ``null`` is a tombstone, like a null value.

Everything here is a built-in expression (regular expressions, ``from_json``,
``transform``), so decoding stays in the JVM and in whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlink.schemas import PAYLOAD_LENGTH

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1
_WS = r"[ \t\n\r]*"
# Possessive repeats: strings of any length match without backtracking or recursion.
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'

# A value object: optional "detail" holding null or an array (group 2 is the
# text between the brackets, checked element by element below).
VALUE_SHAPE = rf'(?s)^{_WS}\{{{_WS}(?:"detail"{_WS}:{_WS}(null|\[(.*)\]){_WS})?\}}{_WS}$'
# Characters an array of JSON integers and nulls can be written with.
ELEMENT_ALPHABET = r"^[0-9nul, \t\n\r-]*$"
NULL_TEXT = rf"^{_WS}null{_WS}$"
# A key object: optional "id" holding null or a JSON string.
KEY_SHAPE = rf'^{_WS}\{{{_WS}(?:"id"{_WS}:{_WS}(null|{_JSON_STRING}){_WS})?\}}{_WS}$'


def _text(col: Column) -> Column:
    """The text of UTF-8 bytes; null where they are not valid UTF-8."""
    return F.try_validate_utf8(col.cast("string"))


def parse_values(df: DataFrame, value: str = "value", out: str = "_v") -> DataFrame:
    """Add ``out``, a struct<status, detail> parsing the JSON value column ``value``.

    status is 'ok', 'tombstone' or 'bad'. The parse runs in stages (shape,
    then the element list, then the verdict), each a projection of its own, so
    the text is matched and the elements converted once per record even though
    several results depend on them.
    """
    tmp = [f"_jv{i}" for i in range(6)]
    text, shape_ok, detail_text, inner, items, inner_ok = tmp
    df = df.withColumn(text, _text(F.col(value)))
    df = (df.withColumn(shape_ok, F.col(text).rlike(VALUE_SHAPE))
          .withColumn(detail_text, F.regexp_extract(F.col(text), VALUE_SHAPE, 1))
          .withColumn(inner, F.regexp_extract(F.col(text), VALUE_SHAPE, 2)))
    # The element list may hold only digits, signs, commas, white space and the
    # letters of null; within that alphabet the JVM's JSON reader rejects every
    # malformed list (missing or extra commas, leading zeros, partial words) and
    # leaves it null, as it does for numbers beyond the long range.
    longs = F.from_json(F.concat(F.lit("["), F.col(inner), F.lit("]")), "array<bigint>")
    df = (df.withColumn(inner_ok, F.col(inner).rlike(ELEMENT_ALPHABET))
          .withColumn(items, F.when(F.col(inner_ok), longs)))
    in_range = F.col(items).isNotNull() & ~F.exists(
        F.col(items), lambda x: F.coalesce((x < F.lit(_INT_MIN)) | (x > F.lit(_INT_MAX)), F.lit(False)))
    tombstone = F.col(value).isNull() | F.col(text).rlike(NULL_TEXT)
    ok = F.col(shape_ok) & ((F.col(detail_text) == "") | (F.col(detail_text) == "null") | in_range)
    status = F.when(tombstone, "tombstone").when(ok, "ok").otherwise("bad")
    df = df.withColumn("_jv_status", status)
    detail = (F.when(F.col("_jv_status") != "ok", F.lit(None))
              .when(F.col(detail_text) == "", F.array_repeat(F.lit(1), PAYLOAD_LENGTH))
              .when(F.col(detail_text) == "null", F.lit(None))
              .otherwise(F.transform(F.col(items), lambda x: F.coalesce(
                  F.when(x.between(_INT_MIN, _INT_MAX), x.cast("int")), F.lit(0)))))
    df = df.withColumn(out, F.struct(F.col("_jv_status").alias("status"), detail.cast("array<int>").alias("detail")))
    return df.drop(*tmp, "_jv_status")


def parse_key(key: Column) -> Column:
    """struct<status, has_id, id>: status 'ok' or 'bad'; a null key is 'ok' with a null id."""
    k = _text(key)
    shape_ok = k.rlike(KEY_SHAPE)
    id_text = F.regexp_extract(k, KEY_SHAPE, 1)
    parsed = F.from_json(k, "id STRING").getField("id")
    status = F.when(key.isNull(), "ok").when(shape_ok, "ok").otherwise("bad")
    has_id = F.when(status == "ok", key.isNull() | (id_text != ""))
    ident = F.when(key.isNull() | (status == "bad") | (id_text == "null"), F.lit(None)).otherwise(parsed)
    return F.struct(status.alias("status"), has_id.alias("has_id"), ident.alias("id"))


def encode_key(ident: Column) -> Column:
    """UTF-8 bytes of the compact key object; ``{"id":null}`` for a null id."""
    return F.to_json(F.struct(ident.alias("id")), {"ignoreNullFields": "false"}).cast("binary")


def encode_value(detail: Column) -> Column:
    """UTF-8 bytes of the compact value object; ``{"detail":null}`` for a null payload."""
    return F.to_json(F.struct(detail.alias("detail")), {"ignoreNullFields": "false"}).cast("binary")
