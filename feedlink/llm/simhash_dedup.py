"""Near-duplicate documents by SimHash fingerprints.

Documents are linked when their 64-bit fingerprints differ in at most four bits.
Equal fingerprints count as one from the start. The others meet under fuzzy keys
(``golay_keys``), so that every pair in question shares at least one key:

* A key with two fingerprints gives one pair to verify.
* A key with more, up to ``most_together``, has all its fingerprints compared with
  each other in one task, which returns one link per fingerprint.
* Larger keys come from dense clouds of near copies. Their fingerprints are joined
  by midpoints instead: two of them differ in at most four bits exactly if some
  64-bit value is within two bits of both. Everything that meets at a midpoint is
  linked, so labels spread by aggregation alone, at a cost that grows with the number
  of fingerprints and not with that of their pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlink.llm.components import connected_components
from feedlink.llm.golay_keys import MOST_ERRORS, FuzzyKeys
from feedlink.llm.storage import broadcast_if_small, stored
from feedlink.llm.words import LOWER_ASCII

HASH_SEED = 42
# Fingerprints whose keys or midpoints a task hands over at once.
KEY_ROWS, MIDPOINT_ROWS = 2_000, 100
# n-grams whose bits are counted at once.
COUNTED_TOGETHER = 1 << 16


def fingerprint(text: str | None, n: int) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word ``n``-grams.

    Repeated n-grams count each time. A text of fewer words is one n-gram; without words
    the fingerprint is zero.
    """
    words = (text or "").encode().translate(LOWER_ASCII.tobytes()).split()
    if not words:
        return 0
    joined, n = b" ".join(words), min(n, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = map(slice, starts[: len(words) - n + 1].tolist(), ends[n - 1:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_TOGETHER):
        some = hashes[at: at + COUNTED_TOGETHER].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, n: int = 5) -> DataFrame:
    """``doc_id, print`` of every row; the fingerprint as a long with the same bits."""
    def judge(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, n) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        judge, "doc_id long, print long")


def fuzzy_keys(prints: DataFrame) -> DataFrame:
    """``key, print`` for every key of every row of ``prints(print)``."""
    def spread(batches):
        keys_of = FuzzyKeys()
        for batch in batches:
            own = batch.column("print").to_numpy()
            for at in range(0, len(own), KEY_ROWS):
                some = own[at: at + KEY_ROWS]
                keys, owner = keys_of(some.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(some[owner])], names=["key", "print"])

    return prints.select("print").mapInArrow(spread, "key long, print long")


def near(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MOST_ERRORS


def linked_within(prints: np.ndarray) -> np.ndarray:
    """For each of some distinct fingerprints the least one that links reach within the group."""
    close = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= MOST_ERRORS
    labels = prints
    while True:
        least = np.where(close, labels[None, :], np.iinfo(np.int64).max).min(axis=1)
        if np.array_equal(least, labels):
            return labels
        labels = least


def links_in_groups(members: DataFrame) -> DataFrame:
    """Links ``a, b`` among the fingerprints of each key of ``members(key, print)``; the groups are of limited size."""
    def compare(batches):
        for batch in batches:
            groups = [np.array(g, np.int64) for g in batch.column("prints").to_pylist()]
            labels = [linked_within(g) for g in groups]
            if groups:
                a, b = np.concatenate(groups), np.concatenate(labels)
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return members.groupBy("key").agg(F.collect_list("print").alias("prints")).select("prints").mapInArrow(
        compare, "a long, b long")


def links_by_midpoints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints of ``prints(print)`` which links among them reach.

    Each pass gives every midpoint the least and the greatest label around it and joins the two,
    until no midpoint sees different labels.
    """
    # Two fingerprints at an even distance meet after one or two changes each, at an odd one after one and two.
    flips = [1 << bit for bit in range(64)]
    changes = np.array(flips + [a | b for a, b in combinations(flips, 2)], np.uint64).view(np.int64)

    def spread(batches):
        for batch in batches:
            own, labels = batch.column("print").to_numpy(), batch.column("label").to_numpy()
            for at in range(0, len(own), MIDPOINT_ROWS):
                middle = own[at: at + MIDPOINT_ROWS, None] ^ changes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(middle.ravel()), pa.array(np.repeat(labels[at: at + MIDPOINT_ROWS], len(changes)))],
                    names=["middle", "label"])

    labelled = stored(prints.select("print", F.col("print").alias("label")), "labels")
    while True:
        around = labelled.mapInArrow(spread, "middle long, label long").groupBy("middle").agg(
            F.min("label").alias("a"), F.max("label").alias("b"))
        joined = stored(around.where("a <> b").select("a", "b").distinct(), "joined")
        if joined.isEmpty():
            return labelled.select(F.col("print").alias("a"), F.col("label").alias("b")).where("a <> b")
        parents = connected_components(joined).select(F.col("node").alias("label"), F.col("label").alias("parent"))
        labelled = stored(labelled.join(parents, "label", "left").select(
            "print", F.coalesce("parent", "label").alias("label")), "labels")


def link_fingerprints(docs: DataFrame, n: int = 5, most_together: int = 1_000) -> DataFrame:
    """``doc_id, print, component_id`` for every row of ``docs(doc_id, text, ...)``.

    ``component_id`` is the least ``doc_id`` that can be reached over links, the document's own
    included. Null texts and texts without words have the fingerprint zero and are linked like any
    other. Repeated rows are linked with each other. Rows without an id take part, but give
    no component its name. Other columns are ignored; an empty table gives an empty one.
    """
    prints = stored(with_fingerprint(docs, n), "prints")
    owners = stored(prints.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "owners")
    keys = fuzzy_keys(owners)
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("size"), F.min("print").alias("a"),
                                            F.max("print").alias("b")).where("size > 1"), "shared")

    def members(sizes: str) -> DataFrame:
        return keys.join(broadcast_if_small(stored(shared.where(sizes).select("key"), "keys")), "key")

    crowded = stored(members(f"size > {most_together}").select("print").distinct(), "crowded")
    links = (shared.where("size = 2").where(near("a", "b")).select("a", "b")
             .union(links_in_groups(members(f"size between 3 and {most_together}"))))
    if not crowded.isEmpty():
        links = links.union(links_by_midpoints(crowded))
    labels = connected_components(links).withColumnRenamed("node", "print")
    linked = stored(labels.join(owners, "print"), "linked")
    least = linked.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    linked = linked.join(least, "label").select("print", "component_id")
    classes = stored(owners.join(linked, "print", "left").select(
        "print", F.coalesce("component_id", "doc_id").alias("component_id")), "classes")
    return prints.join(classes, "print").select("doc_id", "print", "component_id")
