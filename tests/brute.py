"""Straightforward one-record-at-a-time versions of the feed semantics, for tests.

These decode records with plain Python loops and compute joins with nested
loops, independently of the library, to check its results on small tables.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def varint(b: bytes, p: int, limit: int = 10):
    v, shift = 0, 0
    for _ in range(limit):
        if p >= len(b):
            raise ValueError("truncated")
        x = b[p]
        p += 1
        v |= (x & 0x7F) << shift
        if x < 0x80:
            return v, p
        shift += 7
    raise ValueError("varint too long")


def zz(u: int) -> int:
    return (u >> 1) ^ -(u & 1)


def read_string(b: bytes, p: int):
    n, p = varint(b, p)
    n = zz(n)
    if n < 0 or p + n > len(b):
        raise ValueError("bad string")
    return b[p:p + n].decode("utf-8", "replace"), p + n


def read_int_array(b: bytes, p: int):
    out = []
    while True:
        c, p = varint(b, p)
        c = zz(c)
        if c == 0:
            return out, p
        if c < 0:
            c = -c
            _, p = varint(b, p)
        for _ in range(c):
            u, p = varint(b, p, 5)
            if u > 0xFFFFFFFF:
                raise ValueError("int overflow")
            out.append(zz(u))


def frame(b):
    if b is None:
        return None, None
    if len(b) < 5 or b[0] != 0:
        return "header", None
    return None, int.from_bytes(b[1:5], "big", signed=True)


def decode_key(b: bytes, allowed: set):
    err, sid = frame(b)
    if err:
        return err, None
    if sid not in allowed:
        return "schema", None
    try:
        s, p = read_string(b, 5)
    except ValueError:
        return "body", None
    return (None, s) if p == len(b) else ("body", None)


def decode_value(b: bytes, allowed: dict):
    """``allowed`` maps schema id to whether the writer adds a trailing string."""
    err, sid = frame(b)
    if err:
        return err, None
    if sid not in allowed:
        return "schema", None
    try:
        arr, p = read_int_array(b, 5)
        if allowed[sid]:
            _, p = read_string(b, p)
    except ValueError:
        return "body", None
    return (None, arr) if p == len(b) else ("body", None)


REGISTRY = {
    "feed.order": ({1}, {2: False, 9: True}),
    "feed.order.diagnostic": ({3}, {4: False}),
    "feed.order.attribute": ({5}, {6: False}),
}


def typed_avro(path: str, topic: str) -> dict:
    """(partition, offset) -> (status, reason, id, detail, ts) for one Avro topic."""
    keys, values = REGISTRY[topic]
    out = {}
    for r in read_rows(path):
        ident = (r["partition"], r["offset"])
        if r["key"] is None:
            out[ident] = ("bad", "no_key", None, None, r["timestamp"])
            continue
        kerr, kid = decode_key(r["key"], keys)
        if kerr:
            out[ident] = ("bad", kerr, None, None, r["timestamp"])
        elif r["value"] is None:
            out[ident] = ("tombstone", None, kid, None, r["timestamp"])
        else:
            verr, arr = decode_value(r["value"], values)
            out[ident] = ("bad", verr, None, None, r["timestamp"]) if verr else ("ok", None, kid, arr, r["timestamp"])
    return out


def encode_varint(u: int) -> bytes:
    out = bytearray()
    while True:
        b = u & 0x7F
        u >>= 7
        out.append(b | (0x80 if u else 0))
        if not u:
            return bytes(out)


def encode_int_array(values: list[int], schema_id: int) -> bytes:
    body = b""
    if values:
        body = encode_varint(len(values) << 1) + b"".join(
            encode_varint(((v << 1) ^ (v >> 31)) & 0xFFFFFFFF) for v in values)
    return b"\x00" + schema_id.to_bytes(4, "big") + body + b"\x00"


def encode_string(s: str, schema_id: int) -> bytes:
    b = s.encode("utf-8")
    return b"\x00" + schema_id.to_bytes(4, "big") + encode_varint(len(b) << 1) + b


_INT = re.compile(r"-?(0|[1-9][0-9]*)\Z")


def json_value(b):
    """('ok', detail) | ('tombstone', None) | ('bad', None) by the strict rules."""
    if b is None:
        return "tombstone", None
    try:
        text = b.decode("utf-8")
        if text.strip(" \t\n\r") == "null":
            return "tombstone", None
        doc = json.loads(text, parse_float=lambda s: (_ for _ in ()).throw(ValueError()),
                         parse_constant=lambda s: (_ for _ in ()).throw(ValueError()))
    except (ValueError, UnicodeDecodeError):
        return "bad", None
    if not isinstance(doc, dict) or set(doc) - {"detail"}:
        return "bad", None
    if "detail" not in doc:
        return "ok", [1] * 249
    d = doc["detail"]
    if d is None:
        return "ok", None
    if not isinstance(d, list):
        return "bad", None
    out = []
    for x in d:
        if x is None:
            out.append(0)
        elif isinstance(x, bool) or not isinstance(x, int) or not -2 ** 31 <= x < 2 ** 31:
            return "bad", None
        else:
            out.append(x)
    return "ok", out


def json_key(b):
    """('ok', has_id, id) | ('bad', None, None)."""
    if b is None:
        return "ok", True, None
    try:
        doc = json.loads(b.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "bad", None, None
    if not isinstance(doc, dict) or set(doc) - {"id"}:
        return "bad", None, None
    if "id" not in doc:
        return "ok", False, None
    if doc["id"] is not None and not isinstance(doc["id"], str):
        return "bad", None, None
    return "ok", True, doc["id"]
