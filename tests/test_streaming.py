"""Streaming jobs equal their batch versions across micro-batches and restarts."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from tests.conftest import data_dir

FEEDS = {"order": "order_topic", "diagnostic": "diagnostic_topic", "attribute": "attribute_topic",
         "json": "order_json_topic"}
PARTS = 3


def split_log(base: str, folder: str) -> dict:
    """Each topic as PARTS files in arrival order: the k-th file holds the k-th
    third of every partition's offsets."""
    out = {}
    for feed, table in FEEDS.items():
        t = pq.read_table(f"{base}/{table}.parquet")
        pdf = t.select(["partition", "offset"]).to_pandas()
        rank = pdf.groupby("partition")["offset"].rank(method="dense")
        size = pdf.groupby("partition")["offset"].transform("nunique")
        cut = ((rank - 1) * PARTS // size).astype("int64").to_numpy()
        os.makedirs(f"{folder}/{feed}", exist_ok=True)
        out[feed] = [t.filter(pa.array(cut == k)) for k in range(PARTS)]
    return out


def land(parts: dict, folder: str, k: int) -> None:
    for feed, chunks in parts.items():
        os.makedirs(f"{folder}/{feed}", exist_ok=True)
        pq.write_table(chunks[k], f"{folder}/{feed}/part-{k}.parquet")


@pytest.fixture(scope="module")
def log():
    base = data_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="feedlink-log-")
    parts = split_log(base, folder)
    return base, folder, parts


def run_twice(spark, log, job, **kw):
    """Run with the first two files, stop, land the last file, restart."""
    base, _, parts = log
    folder = tempfile.mkdtemp(prefix="feedlink-stream-")
    for k in range(PARTS - 1):
        land(parts, folder, k)
    sources = {f: f"{folder}/{f}" for f in FEEDS}
    out = tempfile.mkdtemp(prefix="feedlink-out-")
    job(spark, base, out=out, sources=sources, max_files_per_trigger=1, **kw)
    land(parts, folder, PARTS - 1)
    return job(spark, base, out=out, sources=sources, max_files_per_trigger=1, **kw), out, folder


def late_identities(spark, base, lateness_s):
    from feedlink.plans.reports import late_record_report
    return {(r.topic, r.partition, r.offset) for r in late_record_report(spark, base, lateness_s).collect()}


def test_replayed_batches_write_each_record_once(spark):
    from feedlink.schemas import RAW_SCHEMA
    from feedlink.sources.topics import append_new_records
    out = tempfile.mkdtemp(prefix="feedlink-replay-") + "/out"
    rows = [(b"k", b"v", "t", 0, 1, dt.datetime(2024, 1, 1)), (b"k", b"w", "t", 0, 2, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows[:1], RAW_SCHEMA)
    write = append_new_records(out, ["topic", "partition", "offset"])
    write(df, 0)
    write(df, 0)  # the same batch replayed after a restart
    write(spark.createDataFrame(rows, RAW_SCHEMA).union(df), 1)  # a later batch repeating a delivery
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [1, 2]


class _ListState:
    """A list state in memory that counts its entries."""

    def __init__(self):
        self.entries = []

    def get(self):
        return iter(self.entries)

    def exists(self):
        return bool(self.entries)

    def appendList(self, entries):
        self.entries += entries

    def put(self, entries):
        self.entries = list(entries)

    def clear(self):
        self.entries = []
