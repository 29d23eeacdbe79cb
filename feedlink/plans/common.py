"""Shared inputs of the jobs: landed topics, the registry and typed feeds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pyspark import StorageLevel

from feedlink.operators.decode import avro_feed, avro_key_times, avro_typed, avro_valid, json_typed
from feedlink.schemas import AVRO_FEEDS
from feedlink.session import new_run_dir, use_utc
from feedlink.sources.registry import Registry
from feedlink.sources.topics import read_feed


class Feeds:
    """The four landed topics and the schema registry under one folder."""

    def __init__(self, spark: SparkSession, base: str, salt: str | None = None):
        use_utc(spark)
        self.spark = spark
        self.base = base
        self._registry = None
        self._kept = {}
        # Fresh keys of this run derive from this salt and record identities.
        self.salt = salt or uuid.uuid4().hex

    @property
    def registry(self) -> Registry:
        if self._registry is None:
            self._registry = Registry.load(self.spark, self.base)
        return self._registry

    def raw(self, feed: str) -> DataFrame:
        return read_feed(self.spark, self.base, feed)

    def keep_typed(self, *feeds: str, with_detail: bool = True) -> None:
        """Decode these feeds once for several consumers of this job.

        Without ``with_detail`` the payloads are left out, for jobs that never use them.

        Their typed frames are persisted (memory, spilling to disk) until
        ``release``; lost blocks are recomputed from the scan.
        """
        for feed in feeds:
            if feed not in self._kept:
                typed = self.typed(feed) if with_detail else self.typed(feed).drop("detail")
                self._kept[feed] = typed.persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        for df in self._kept.values():
            df.unpersist()
        self._kept = {}

    def typed(self, feed: str, keep_raw: bool = False) -> DataFrame:
        """Every record of a feed, classified (Avro or JSON typing)."""
        if not keep_raw and feed in self._kept:
            return self._kept[feed]
        if feed == "json":
            return json_typed(self.raw("json"), self.salt, keep_raw)
        return avro_typed(self.raw(feed), self.registry, AVRO_FEEDS[feed], keep_raw)

    def typed_once(self, feed: str) -> DataFrame:
        """Every record of an Avro feed, classified, one row per record identity."""
        return avro_typed(self.raw(feed), self.registry, AVRO_FEEDS[feed], once=True)

    def valid(self, feed: str, with_detail: bool = True, tombstones: bool = False, where=None) -> DataFrame:
        """Valid records of an Avro feed, one row per record identity:
        ``id, partition, offset, ts[, detail][, deleted]``.

        ``where`` is a condition on the raw columns applied before decoding
        (for example a time range on ``timestamp``), so that it reaches the scan
        and only matching records are decoded.
        """
        if where is None and feed in self._kept:
            return avro_valid(self._kept[feed], tombstones, with_detail)
        raw = self.raw(feed) if where is None else self.raw(feed).where(where)
        return avro_feed(raw, self.registry, AVRO_FEEDS[feed], tombstones, with_detail)

    def key_times(self, feed: str) -> DataFrame:
        """``id, ts`` of an Avro feed's records, among them all valid ones, at the cost of their keys alone."""
        if feed in self._kept:
            return self._kept[feed].where("id is not null").select("id", "ts")
        return avro_key_times(self.raw(feed), self.registry, AVRO_FEEDS[feed])

    def attribute_versions(self) -> DataFrame:
        """Attribute versions: valid records and deletes (valid key, null value)."""
        return self.valid("attribute", with_detail=True, tombstones=True)

    def out_dir(self, name: str, out: str | None = None) -> str:
        return out or new_run_dir(self.spark, name)
