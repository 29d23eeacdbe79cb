"""Avro binary encoding of framed records, as column functions.

A framed record is byte ``0``, the writer's schema id as 4 big-endian bytes,
then the Avro binary body. The bodies used by the feeds are records of strings,
ints, longs, booleans and arrays of ints. Arrays are a sequence of blocks: a
zig-zag varint item count (negative when a byte size follows), the items, and a
terminating count of 0.

Decoding walks each body with the writer schema that its id names and projects
the fields of a reader schema, filling fields the writer lacks from the reader's
defaults. The work runs on the executors as Arrow-batched functions: a short
per-record walk over block headers, with every array item of a batch decoded
in one vectorised NumPy pass. Framing checks that need no body walk are plain
Spark expressions (``frame_schema_id``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlink.sources.registry import WriterSchema

HEADER_LEN = 5

# Reasons a framed record does not decode.
ERR_HEADER = "header"
ERR_SCHEMA = "schema"
ERR_BODY = "body"

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "boolean": T.BooleanType(),
    "array_int": T.ArrayType(T.IntegerType()),
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "boolean": pa.bool_(),
    "array_int": pa.list_(pa.int32()),
}


def frame_schema_id(col: Column | str) -> Column:
    """Schema id of a framed record: bytes 2 to 5 as a big-endian int.

    Null unless the bytes start with ``0`` and hold at least 5 bytes.
    """
    c = F.col(col) if isinstance(col, str) else col
    unsigned = F.conv(F.hex(F.substring(c, 2, 4)), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when((F.length(c) >= HEADER_LEN) & (F.substring(c, 1, 1) == F.unhex(F.lit("00"))),
                  signed.cast("int"))


# ---------------------------------------------------------------------------
# decoding


def _varint(raw: bytes, p: int, end: int, max_bytes: int = 10):
    """Unsigned varint at ``p``: (value, next position), or (0, -1) if invalid."""
    value = 0
    shift = 0
    for _ in range(max_bytes):
        if p >= end:
            return 0, -1
        b = raw[p]
        p += 1
        value |= (b & 0x7F) << shift
        if b < 0x80:
            return value, p
        shift += 7
    return 0, -1


def _zigzag(u: int) -> int:
    return (u >> 1) ^ -(u & 1)


def _binary_parts(arr: pa.Array):
    """Offsets (from 0), bytes and a NumPy view of exactly this array's values."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if arr.type == pa.large_binary():
        otype = np.int64
    elif arr.type == pa.binary():
        otype = np.int32
    else:
        arr = arr.cast(pa.large_binary())
        otype = np.int64
    n = len(arr)
    bufs = arr.buffers()
    if n == 0 or bufs[1] is None:
        return np.zeros(n + 1, dtype=np.int64), b"", np.zeros(0, dtype=np.uint8)
    offsets = np.frombuffer(bufs[1], dtype=otype)[arr.offset: arr.offset + n + 1].astype(np.int64)
    lo, hi = int(offsets[0]), int(offsets[-1])
    raw = bufs[2].slice(lo, hi - lo).to_pybytes() if bufs[2] is not None and hi > lo else b""
    return offsets - lo, raw, np.frombuffer(raw, dtype=np.uint8)


def _zz64(u: np.ndarray) -> np.ndarray:
    """Zig-zag decoding of unsigned varint values."""
    return (u >> np.uint64(1)).astype(np.int64) ^ -(u & np.uint64(1)).astype(np.int64)


def _read_varints(pad: np.ndarray, p: np.ndarray, end: np.ndarray, max_bytes: int = 10):
    """The varint at each position ``p`` (bounded by ``end``): value, next position, found."""
    val = np.zeros(len(p), dtype=np.uint64)
    nxt = p.copy()
    done = np.zeros(len(p), dtype=bool)
    for j in range(max_bytes):
        pos = p + j
        live = ~done & (pos < end)
        if not live.any():
            break
        b = pad[np.where(live, pos, 0)].astype(np.uint64)
        val = np.where(live, val | ((b & np.uint64(0x7F)) << np.uint64(7 * j)), val)
        term = live & (b < 0x80)
        nxt = np.where(term, pos + 1, nxt)
        done |= term
    return val, nxt, done


def _gather_strings(raw_view: np.ndarray, start: np.ndarray, length: np.ndarray, present: np.ndarray) -> pa.Array:
    """UTF-8 strings cut from the batch bytes; invalid sequences become U+FFFD."""
    n = len(start)
    lens = np.where(present, length, 0).astype(np.int64)
    offs = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(lens, out=offs[1:])
    total = int(offs[-1])
    if total:
        idx = np.repeat(start - offs[:-1], lens) + np.arange(total, dtype=np.int64)
        body = raw_view[idx].tobytes()
    else:
        body = b""
    validity = pa.array(present).buffers()[1] if not present.all() else None
    arr = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [validity, pa.py_buffer(offs.tobytes()),
                                                                  pa.py_buffer(body)],
                                           null_count=int((~present).sum()))
    try:
        return arr.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([None if v is None else v.decode("utf-8", "replace") for v in arr.to_pylist()],
                        type=pa.string())


class _Reader:
    """Decodes a batch of framed records into the fields of a reader schema.

    A vectorised pass settles every record whose fields are strings and
    arrays written as one block (or empty): header, schema id, lengths and
    block bounds are checked for all records at once. The few records it
    cannot settle (several blocks, byte-size blocks, other field types, or
    malformed bodies) are walked one at a time. Array items of all records are
    then decoded together.
    """

    def __init__(self, writers: dict[int, WriterSchema], reader_fields: list[tuple[str, str]],
                 reader_defaults: dict):
        self.writers = {int(k): v for k, v in writers.items()}
        self.reader_fields = reader_fields
        self.reader_defaults = reader_defaults
        for sid, w in self.writers.items():
            wf = dict(w.fields)
            for name, tag in reader_fields:
                if name in wf and wf[name] != tag:
                    raise ValueError(f"schema {sid}: field {name} is {wf[name]}, reader wants {tag}")
                if name not in wf and name not in reader_defaults:
                    raise ValueError(f"schema {sid} lacks {name}, which has no default")

    def __call__(self, arr: pa.Array) -> pa.StructArray:
        n = len(arr)
        offsets, raw, data = _binary_parts(arr)
        valid = ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        pad = np.concatenate([data, np.zeros(16, dtype=np.uint8)])
        ends = np.flatnonzero(data < 0x80)
        n_ends = len(ends)
        starts, stops = offsets[:-1], offsets[1:]
        wanted = {name: tag for name, tag in self.reader_fields}

        # Framing, for all records at once.
        hdr = valid & (stops - starts >= HEADER_LEN)
        hdr &= pad[np.where(hdr, starts, 0)] == 0
        sid = np.zeros(n, dtype=np.int64)
        if hdr.any():
            hs = starts[hdr]
            u = np.zeros(len(hs), dtype=np.int64)
            for i in range(1, 5):
                u = (u << 8) | pad[hs + i].astype(np.int64)
            sid[hdr] = np.where(u >= 2 ** 31, u - 2 ** 32, u)
        known = hdr & np.isin(sid, np.array(list(self.writers), dtype=np.int64))
        errors = np.full(n, None, dtype=object)
        errors[valid & ~hdr] = ERR_HEADER
        errors[hdr & ~known] = ERR_SCHEMA

        decoded = np.zeros(n, dtype=bool)
        str_start = {k: np.zeros(n, dtype=np.int64) for k, t in wanted.items() if t == "string"}
        str_len = {k: np.zeros(n, dtype=np.int64) for k in str_start}
        str_set = {k: np.zeros(n, dtype=bool) for k in str_start}
        scalars = {k: {} for k, t in wanted.items() if t in ("int", "long", "boolean")}
        arr_set = {k: np.zeros(n, dtype=bool) for k, t in wanted.items() if t == "array_int"}
        segs = []  # (rows, first terminator index, item count, field name)
        slow = []

        for sid_val, writer in self.writers.items():
            rows = np.flatnonzero(known & (sid == sid_val))
            if rows.size == 0:
                continue
            if any(tag not in ("array_int", "string") for _, tag in writer.fields):
                slow.extend(rows.tolist())
                continue
            p = starts[rows] + HEADER_LEN
            end = stops[rows]
            ok = np.ones(rows.size, dtype=bool)
            fsegs, fstr = [], []
            for name, tag in writer.fields:
                u, nxt, found = _read_varints(pad, p, end)
                v = _zz64(u)
                ok &= found
                if tag == "string":
                    ok &= (v >= 0) & (v <= end - nxt)
                    if name in wanted:
                        fstr.append((name, nxt, v))
                    p = np.where(ok, nxt + v, end)
                else:
                    # An item takes a byte at least, so a greater count is malformed.
                    ok &= (v >= 0) & (v <= end - nxt)
                    nonempty = ok & (v > 0)
                    k = np.searchsorted(ends, nxt)
                    last = k + v - 1
                    inside = nonempty & (last < n_ends)
                    lastpos = ends[np.where(inside, last, 0)] if n_ends else np.zeros(rows.size, dtype=np.int64)
                    inside &= lastpos + 1 < end
                    single = inside & (pad[np.where(inside, lastpos + 1, 0)] == 0)
                    ok &= ~nonempty | single
                    p = np.where(nonempty, lastpos + 2, nxt)
                    if name in wanted:
                        fsegs.append((name, k, v, nonempty))
            ok &= p == end
            slow.extend(rows[~ok].tolist())
            good = rows[ok]
            decoded[good] = True
            for name, k, v, nonempty in fsegs:
                sel = ok & nonempty
                segs.append((rows[sel], k[sel], v[sel], name))
                arr_set[name][good] = True
            for name, st, ln in fstr:
                str_start[name][good], str_len[name][good], str_set[name][good] = st[ok], ln[ok], True

        # Records the vectorised pass could not settle, one at a time.
        for i in slow:
            start, end = int(starts[i]), int(stops[i])
            writer = self.writers[int(sid[i])]
            p = start + HEADER_LEN
            ok = True
            row_segs, row_str, row_scalar, row_arrays = [], {}, {}, set()
            for name, tag in writer.fields:
                if tag == "string":
                    u, p = _varint(raw, p, end)
                    length = _zigzag(u)
                    if p < 0 or length < 0 or p + length > end:
                        ok = False
                        break
                    row_str[name] = (p, length)
                    p += length
                elif tag in ("int", "long"):
                    u, p = _varint(raw, p, end, 5 if tag == "int" else 10)
                    if p < 0:
                        ok = False
                        break
                    row_scalar[name] = _zigzag(u)
                elif tag == "boolean":
                    if p >= end or raw[p] > 1:
                        ok = False
                        break
                    row_scalar[name] = raw[p] == 1
                    p += 1
                else:
                    while True:
                        u, p = _varint(raw, p, end)
                        if p < 0:
                            ok = False
                            break
                        count = _zigzag(u)
                        if count == 0:
                            break
                        if count < 0:
                            count = -count
                            _, p = _varint(raw, p, end)
                            if p < 0:
                                ok = False
                                break
                        k = int(np.searchsorted(ends, p))
                        last = k + count - 1
                        if last >= n_ends or ends[last] >= end:
                            ok = False
                            break
                        row_segs.append((k, count, name))
                        p = int(ends[last]) + 1
                    if not ok:
                        break
                    row_arrays.add(name)
            if not ok or p != end:
                errors[i] = ERR_BODY
                continue
            decoded[i] = True
            for k, count, name in row_segs:
                if name in arr_set:
                    segs.append((np.array([i]), np.array([k]), np.array([count]), name))
            for name in row_arrays:
                if name in arr_set:
                    arr_set[name][i] = True
            for name, (st, ln) in row_str.items():
                if name in str_start:
                    str_start[name][i], str_len[name][i], str_set[name][i] = st, ln, True
            for name, value in row_scalar.items():
                if name in scalars:
                    scalars[name][i] = value

        # Array items of every record in one pass: item j of a block is the
        # varint that ends at the (k + j)-th terminator byte of the batch.
        arrays = {}
        for name in arr_set:
            parts = [s for s in segs if s[3] == name]
            rows_s = np.concatenate([s[0] for s in parts]) if parts else np.zeros(0, dtype=np.int64)
            k_s = np.concatenate([s[1] for s in parts]) if parts else np.zeros(0, dtype=np.int64)
            n_s = np.concatenate([s[2] for s in parts]).astype(np.int64) if parts else np.zeros(0, dtype=np.int64)
            order = np.argsort(rows_s, kind="stable")
            rows_s, k_s, n_s = rows_s[order], k_s[order], n_s[order]
            total = int(n_s.sum())
            if total:
                idx = np.arange(total, dtype=np.int64) - np.repeat(np.cumsum(n_s) - n_s, n_s) + np.repeat(k_s, n_s)
                e = ends[idx]
                s = ends[idx - 1] + 1
                length = e - s + 1
                u = np.zeros(total, dtype=np.uint64)
                for j in range(5):
                    m = length > j
                    u[m] |= (data[s[m] + j].astype(np.uint64) & np.uint64(0x7F)) << np.uint64(7 * j)
                item_rows = np.repeat(rows_s, n_s)
                bad = (length > 5) | (u > np.uint64(0xFFFFFFFF))
                if bad.any():
                    bad_rows = np.unique(item_rows[bad])
                    errors[bad_rows] = ERR_BODY
                    decoded[bad_rows] = False
                vals = _zz64(u).astype(np.int32)
            else:
                item_rows = np.zeros(0, dtype=np.int64)
                vals = np.zeros(0, dtype=np.int32)
            arrays[name] = (item_rows, vals)

        children = [pa.array(sid.astype(np.int32), mask=~hdr), pa.array(errors.tolist(), type=pa.string())]
        names = ["schema_id", "error"]
        lacks = {sid_val: [nm for nm in wanted if nm not in dict(w.fields)] for sid_val, w in self.writers.items()}
        for name, tag in self.reader_fields:
            names.append(name)
            defaulted = np.zeros(n, dtype=bool)
            for sid_val, missing in lacks.items():
                if name in missing:
                    defaulted |= decoded & (sid == sid_val)
            if tag == "array_int":
                item_rows, vals = arrays[name]
                present = decoded & (arr_set[name] | defaulted)
                if len(item_rows):
                    keep = decoded[item_rows]
                    item_rows, vals = item_rows[keep], vals[keep]
                counts = np.bincount(item_rows, minlength=n) if n else np.zeros(0, dtype=np.int64)
                if defaulted.any():
                    dflt = np.asarray(self.reader_defaults.get(name) or [], dtype=np.int32)
                    per_row = np.split(vals, np.cumsum(counts)[:-1]) if n else []
                    for i in np.flatnonzero(defaulted):
                        per_row[i] = dflt
                        counts[i] = len(dflt)
                    vals = np.concatenate(per_row) if per_row else np.zeros(0, dtype=np.int32)
                offs = np.zeros(n + 1, dtype=np.int32)
                np.cumsum(counts, out=offs[1:])
                children.append(pa.ListArray.from_arrays(pa.array(offs, type=pa.int32()),
                                                         pa.array(vals, type=pa.int32()),
                                                         mask=pa.array(~present)))
            elif tag == "string":
                present = decoded & str_set[name]
                col = _gather_strings(data, str_start[name], str_len[name], present)
                if defaulted.any():
                    values = col.to_pylist()
                    for i in np.flatnonzero(defaulted):
                        values[i] = self.reader_defaults[name]
                    col = pa.array(values, type=pa.string())
                children.append(col)
            else:
                values = [scalars[name].get(i) if decoded[i] else None for i in range(n)]
                for i in np.flatnonzero(defaulted):
                    values[i] = self.reader_defaults[name]
                children.append(pa.array(values, type=_ARROW_TYPES[tag]))
        return pa.StructArray.from_arrays(children, names=names)


# Records that ``decode_columns`` decodes at once. Its working arrays take many times the memory of the records.
DECODED_ROWS = 2_000


class FieldDecoder:
    """A picklable decoder of one binary column for ``decode_columns``."""

    def __init__(self, writers: dict[int, WriterSchema], reader_fields: list[tuple[str, str]],
                 reader_defaults: dict | None = None):
        self.reader = _Reader(writers, reader_fields, dict(reader_defaults or {}))
        self.spark_type = decoded_type(reader_fields)


def decode_columns(df, decoders: dict[str, tuple[str, FieldDecoder]], keep: list[str]):
    """Decode binary columns of ``df`` in Arrow batches, once per record.

    ``decoders`` maps an output name to (input column, decoder); each output is
    the decoder's result struct. ``keep`` names the input columns passed
    through unchanged. This runs as ``mapInArrow``: filters on the decoded
    fields stay above it, so a record is never decoded twice, while the
    caller is free to filter and prune the input before it.
    """
    from pyspark.sql import types as T  # local: keeps the module importable without a session

    inputs = sorted({col for col, _ in decoders.values()} | set(keep))
    fields = [df.schema[c] for c in keep]
    out_schema = T.StructType(fields + [T.StructField(name, dec.spark_type) for name, (_, dec) in decoders.items()])
    plan = [(name, col, dec.reader) for name, (col, dec) in decoders.items()]
    keep_cols = list(keep)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                arrays = [part.column(c) for c in keep_cols]
                arrays += [reader(part.column(col)) for _, col, reader in plan]
                yield pa.RecordBatch.from_arrays(arrays, names=keep_cols + [name for name, _, _ in plan])

    return df.select(*inputs).mapInArrow(run, out_schema)


def decode_batch(arr: pa.Array, writers: dict[int, WriterSchema], reader_fields: list[tuple[str, str]],
                 reader_defaults: dict | None = None) -> pa.StructArray:
    """Decode one Arrow batch of framed records (see ``avro_decoder``)."""
    return _Reader(writers, reader_fields, dict(reader_defaults or {}))(arr)


def decoded_type(reader_fields: list[tuple[str, str]]) -> T.StructType:
    """Spark type of a decoder's result struct."""
    return T.StructType(
        [T.StructField("schema_id", T.IntegerType()), T.StructField("error", T.StringType())]
        + [T.StructField(name, _SPARK_TYPES[tag]) for name, tag in reader_fields])


def avro_decoder(writers: dict[int, WriterSchema], reader_fields: list[tuple[str, str]],
                 reader_defaults: dict | None = None):
    """A column function decoding framed records under their writer schemas.

    ``writers`` maps each accepted schema id to its writer schema; any other id
    is a ``schema`` error. The result struct holds ``schema_id``, ``error``
    (null, ``header``, ``schema`` or ``body``) and the reader fields, which are
    null unless the record decodes exactly to its last byte. A null input gives
    a struct of nulls.
    """
    reader = _Reader(writers, reader_fields, dict(reader_defaults or {}))
    rtype = decoded_type(reader_fields)

    @F.arrow_udf(rtype)
    def decode(col: pa.Array) -> pa.Array:
        return reader(col)

    return decode


# ---------------------------------------------------------------------------
# encoding


def _varint_bytes(u: int) -> bytes:
    out = bytearray()
    while True:
        b = u & 0x7F
        u >>= 7
        if u:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode_string_record(values: list, schema_id: int) -> list:
    """Framed bodies of a record holding one string field."""
    header = b"\x00" + int(schema_id).to_bytes(4, "big", signed=True)
    out = []
    for v in values:
        if v is None:
            out.append(None)
            continue
        b = v.encode("utf-8")
        out.append(header + _varint_bytes(len(b) << 1) + b)
    return out


def encode_int_arrays(arr: pa.Array, schema_id: int) -> pa.Array:
    """Framed bodies of a record holding one array of ints, as one block.

    The body is the zig-zag varint count, the zig-zag varint items and a
    terminating ``0``; an empty array is the single byte ``0``. Null arrays
    give null.
    """
    n = len(arr)
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if arr.type != pa.list_(pa.int32()):
        arr = arr.cast(pa.list_(pa.int32()))
    valid = np.asarray(arr.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    loffs = arr.offsets.to_numpy().astype(np.int64)
    counts = np.where(valid, np.diff(loffs), 0)
    flat = arr.flatten() if n else pa.array([], type=pa.int32())
    item_rows = np.repeat(np.arange(n), np.diff(loffs)) if n else np.zeros(0, dtype=np.int64)
    vals = flat.to_numpy(zero_copy_only=False).astype(np.int64) if len(flat) else np.zeros(0, np.int64)
    keep = valid[item_rows] if len(item_rows) else np.zeros(0, dtype=bool)
    vals, item_rows = vals[keep], item_rows[keep]

    zz = ((vals << 1) ^ (vals >> 31)) & 0xFFFFFFFF
    nb = 1 + (zz >= 1 << 7) + (zz >= 1 << 14) + (zz >= 1 << 21) + (zz >= 1 << 28)
    czz = counts << 1
    cnb = np.ones(n, dtype=np.int64)
    for shift in (7, 14, 21, 28, 35, 42, 49, 56):
        cnb += czz >= (1 << shift)
    cnb = np.where(counts > 0, cnb, 0)
    item_bytes = np.bincount(item_rows, weights=nb, minlength=n).astype(np.int64) if n else np.zeros(0, np.int64)
    lengths = np.where(valid, HEADER_LEN + cnb + item_bytes + 1, 0)
    offs = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(lengths, out=offs[1:])
    out = np.zeros(int(offs[-1]), dtype=np.uint8)

    starts = offs[:-1]
    header = np.frombuffer(b"\x00" + int(schema_id).to_bytes(4, "big", signed=True), dtype=np.uint8)
    vrows = np.flatnonzero(valid)
    for j in range(HEADER_LEN):
        out[starts[vrows] + j] = header[j]
    # block count
    crow = np.flatnonzero(counts > 0)
    cz = czz[crow]
    for j in range(10):
        m = cnb[crow] > j
        if not m.any():
            break
        byte = (cz[m] >> (7 * j)) & 0x7F
        more = cnb[crow][m] > j + 1
        out[starts[crow][m] + HEADER_LEN + j] = (byte | np.where(more, 0x80, 0)).astype(np.uint8)
    # items
    if len(vals):
        before = np.cumsum(nb) - nb
        first_of_row = np.searchsorted(item_rows, item_rows)
        pos = starts[item_rows] + HEADER_LEN + cnb[item_rows] + (before - before[first_of_row])
        for j in range(5):
            m = nb > j
            byte = (zz[m] >> (7 * j)) & 0x7F
            more = nb[m] > j + 1
            out[pos[m] + j] = (byte | np.where(more, 0x80, 0)).astype(np.uint8)
    # terminating zero is already in place (buffer starts zeroed)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [
        pa.array(valid).buffers()[1] if not valid.all() else None,
        pa.py_buffer(offs.tobytes()), pa.py_buffer(out.tobytes())],
        null_count=int((~valid).sum())).cast(pa.binary())


def avro_int_array_encoder(schema_id: int):
    """Column function: framed Avro body of ``{detail: array<int>}``."""

    @F.arrow_udf(T.BinaryType())
    def encode(col: pa.Array) -> pa.Array:
        return encode_int_arrays(col, schema_id)

    return encode


def int_array_record(values, schema_id: int) -> Column:
    """A constant framed Avro body of ``{detail: array<int>}``, encoded once and not per row."""
    return F.lit(encode_int_arrays(pa.array([list(values)], type=pa.list_(pa.int32())), schema_id)[0].as_py())


def avro_string_encoder(schema_id: int):
    """Column function: framed Avro body of ``{id: string}``, as a plain Spark expression."""
    header = F.lit(b"\x00" + int(schema_id).to_bytes(4, "big", signed=True))

    def byte(n: Column) -> Column:
        return F.encode(F.char(n), "ISO-8859-1")

    def encode(col: Column) -> Column:
        # The zig-zag varint of a length is twice the length, seven bits a byte from the lowest on.
        size = F.octet_length(col).cast("long") * 2
        groups = [F.shiftright(size, 7 * i).bitwiseAND(F.lit(127)) for i in range(5)]
        length = F.when(size < 1 << 7, byte(size))
        for last in range(1, 5):
            length = length.when(size < 1 << 7 * (last + 1),
                                 F.concat(*[byte(g + 128) for g in groups[:last]], byte(groups[last])))
        return F.concat(header, length, col.cast("binary"))

    return encode
