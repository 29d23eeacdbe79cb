"""Web pages as WARC archives with an index of their records.

Every task writes its pages to an archive of its own, one gzip member per record,
and returns one index row per record. The stored index is what makes a record
exist: a task that is run again writes a new archive, and nothing refers to the old
one. Readers take any selection of index rows, sort it by place and fetch
neighbouring records with one read.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlink.llm.storage import stored
from feedlink.session import shared_dir

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("page_id long, url string, archive string, offset long, length long, payload_digest string, "
         "record_type string")


def record(page_id: int, url: str | None, payload: bytes, digest: str, date: str, refers_to: int | None) -> bytes:
    """One WARC record: the page's response, or a revisit of an earlier page with the same payload."""
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date),
            ("WARC-Payload-Digest", f"sha256:{digest}")]
    if url is not None:
        head.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD),
                 ("X-Payload-Length", str(len(payload)))]
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict, bytes]:
    """Header fields and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if lines[0] != "WARC/1.1":
        raise ValueError("not at the start of a WARC record")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def pack(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def payload_owners(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``digest, first_id`` of payloads of at least ``least_bytes`` that several rows share."""
    return (pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
            .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 100) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as WARC archives and return their index.

    The payload is the html in UTF-8; a null is an empty payload, and a null url is left out.
    Among equal payloads of at least ``least_bytes`` the smallest ``page_id`` is the
    response and the others revisit it. ``folder`` (by default a new one in the shared folder)
    is any place that PyArrow's file systems and all executors reach.
    """
    spark = pages.sparkSession
    folder = (folder or f"{shared_dir(spark)}/archives-{uuid.uuid4().hex[:12]}").replace("s3a://", "s3://")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    owners = stored(payload_owners(pages, least_bytes), "payloads")
    pages = pages.join(owners, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first_id") < F.col("page_id"), F.col("first_id"))).drop("first_id")

    def write(batches: Iterator[pa.RecordBatch]):
        store, root = fs.FileSystem.from_uri(folder)
        archive, out = f"{root}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            if out is None:
                store.create_dir(root)
                out = store.open_output_stream(archive, compression=None)
            places = []
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                page_id, url, payload, digest, refers_to = (v.as_py() for v in row)
                packed = pack(record(page_id, url, payload, digest, date, refers_to))
                places.append((out.tell(), len(packed), "response" if refers_to is None else "revisit"))
                out.write(packed)
            if places:
                offsets, lengths, kinds = zip(*places)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array([archive] * len(places)), pa.array(offsets),
                     pa.array(lengths), batch.column("digest"), pa.array(kinds)], names=INDEX_COLUMNS)
        if out is not None:
            out.close()

    return stored(pages.mapInArrow(write, INDEX), "index").withColumn("store", F.lit(folder))


INDEX_COLUMNS = [c.split()[0] for c in INDEX.split(", ")]


def ranges(rows: list, gap: int, most: int) -> Iterator[list]:
    """Groups of rows, sorted by place, that one read fetches: near each other and not too much."""
    group: list = []
    for row in rows:
        if group and (row[0] != group[-1][0] or row[1] - (group[-1][1] + group[-1][2]) > gap
                      or row[1] + row[2] - group[0][1] > most):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def read_records(index: DataFrame, gap: int = 1 << 16, most: int = 8 << 20) -> DataFrame:
    """The records of some index rows: ``page_id, url, record_type, refers_to, declared_digest,
    declared_bytes, payload`` as found in the archives.

    Records less than ``gap`` bytes apart are fetched together, up to ``most`` bytes at a time. A
    revisit has no payload of its own (null); its declared digest and size are those of the page it refers to.
    """
    schema = ("page_id long, url string, record_type string, refers_to long, declared_digest string, "
              "declared_bytes long, payload binary")
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]):
        store, opened, name = None, None, None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("archive", "offset", "length", "store")]
            for group in ranges(list(zip(*columns)), gap, most):
                archive, start = group[0][0], group[0][1]
                if archive != name:
                    store = store or fs.FileSystem.from_uri(group[0][3])[0]
                    opened, name = store.open_input_file(archive), archive
                data = opened.read_at(group[-1][1] + group[-1][2] - start, start)
                rows = []
                for _, offset, length, _ in group:
                    fields, payload = parse(zlib.decompress(data[offset - start: offset - start + length], 31))
                    response, url = fields["WARC-Type"] == "response", fields.get("WARC-Target-URI")
                    refers_to = fields.get("WARC-Refers-To")
                    rows.append((int(fields["WARC-Record-ID"][10:-1]), url, fields["WARC-Type"],
                                 refers_to and int(refers_to[10:-1]), fields["WARC-Payload-Digest"][7:],
                                 len(payload) if response else int(fields["X-Payload-Length"]),
                                 payload if response else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64(),
                                                                  pa.string(), pa.int64(), pa.binary()))], names=names)

    # A stretch of an archive is read by one task, in order. Index rows are small whatever they
    # stand for, so the number of tasks follows from the bytes to read.
    stretch = F.floor(F.col("offset") / F.lit(4 * most))
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // (4 * most) + 1
    placed = index.select("archive", "offset", "length", "store").repartition(tasks, "archive", stretch)
    return placed.sortWithinPartitions("archive", "offset").mapInArrow(read, schema)
