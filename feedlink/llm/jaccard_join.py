"""Similarity join of documents on their sets of word n-grams.

Two documents are linked when the Jaccard similarity of their n-gram sets
reaches a threshold. The join is exact:

1. Documents with equal sets share one set id and count as one from here on.
2. Sets meet through *segment signatures*. Two sets at or above the threshold
   differ in at most ``d`` n-grams, a number that their sizes bound. Dealing all
   n-grams by hash into ``d + 1`` segments leaves at least one segment in which
   the two agree completely, so they share that segment's hash. A common passage
   does not make a signature frequent, since a segment also holds n-grams of the
   rest of the text.
3. Every set that shares a signature meets one hub of it and another member by
   chance. Of these candidates each set tries one, and once more one that its
   component does not hold yet, then all that are left. That joins large groups of
   near copies at a cost that grows with their size, not with its square. Members of one signature that
   are still in different components are then compared with each other, so no link
   between components is missed.
4. Pairs first pass an exact bound (parities of n-gram counts per bin can differ
   in no more places than the sets do). Sets with more n-grams than bins have a second
   parity with as many bins as they need. The remaining pairs are decided by a
   prefix tree that holds the globally ordered sets of one hub's partners:
   partners share the overlap counted on their common path, and a subtree is left
   as soon as the n-grams still to come cannot reach the needed overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlink.llm.components import connected_components
from feedlink.llm.storage import broadcast_if_small, stored
from feedlink.llm.words import LOWER_ASCII, NOT_SPACE, mix, ngram_hashes, text_blocks

# Enough bins to tell sets of several thousand n-grams apart.
PARITY_WORDS = 32
# Least number of segments beyond those needed, see ``SizeLevels.segments``.
SPARE_SEGMENTS = 3
# Members of a signature, besides its hub, that are a set's first candidates.
CHANCE_PARTNERS = 1
# Signatures that a task hands over at once.
SIGNATURE_ROWS = 1 << 17
PARITIES = [f"parity_{i}" for i in range(PARITY_WORDS)]


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``n``-gram hashes of each text.

    A text of fewer words has its whole word sequence as its only member; a null
    or a text without words has the empty set.
    """
    for block in text_blocks(texts, NOT_SPACE, LOWER_ASCII):
        words = block.hashes()
        grams = ngram_hashes(words, n)
        for start, stop in zip(block.word_bounds[:-1], block.word_bounds[1:]):
            if stop - start >= n:
                members = np.sort(grams[start: stop - n + 1])
                yield members[np.concatenate(([True], members[1:] != members[:-1]))]
            elif stop > start:
                yield ngram_hashes(words[start:stop], int(stop - start))
            else:
                yield words[:0]


class SizeLevels:
    """Size classes such that similar sets lie in the same class or in neighbouring ones.

    Level ``i`` compares a smaller set of class ``i`` with a larger one of class
    ``i`` or ``i + 1``. It needs one segment more than the n-grams in which such a
    pair can differ.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.floor = [1]

    def level(self, size: int) -> int:
        while self.floor[-1] <= size:
            self.floor.append(max(self.floor[-1] + 1, -(-self.floor[-1] * 100 // self.percent)))
        return int(np.searchsorted(self.floor, size, "right")) - 1

    def segments(self, level: int) -> tuple[int, int]:
        """The number of segments, and how many of them are spare.

        With ``s`` spare segments, two similar sets agree in a segment that is not
        empty unless both have more than ``s`` empty ones. Only such sets also sign
        their empty segments, through which unrelated sets would meet. Hashing leaves
        a steady share of the segments empty, so ``s`` is the count to expect in the
        smallest sets of the level and four standard deviations more.
        """
        self.level(self.floor[min(level, len(self.floor) - 1)])
        smaller = self.floor[level + 1] - 1
        larger = smaller * 100 // self.percent
        needed = (smaller + larger) * (100 - self.percent) // (100 + self.percent) + 1
        # The spare segments themselves thin the others out by about a tenth.
        empty = needed * math.exp(-self.floor[level] / (1.1 * needed))
        spare = max(SPARE_SEGMENTS, math.ceil(empty + 4 * math.sqrt(empty)))
        return needed + spare, spare

    def signatures(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One hash per segment for both levels that a set of this size takes part in.

        The second array marks the hashes of the set's own level. The level below
        only serves to meet smaller sets, so two sets need not be compared
        where neither is at its own level.
        """
        level = self.level(len(members))
        found, own = [], []
        for i in range(max(level - 1, 0), level + 1):
            count, spare = self.segments(i)
            segment = (members >> np.uint64(17)) % np.uint64(count)
            order = np.argsort(segment, kind="stable")
            totals = np.concatenate(([np.uint64(0)], np.cumsum(mix(members[order]))))
            ends = np.searchsorted(segment[order], np.arange(count, dtype=np.uint64), "right")
            sums = np.diff(totals[ends], prepend=np.uint64(0))
            place = np.arange(count, dtype=np.uint64) + np.uint64((i + 1) << 32)
            filled = np.diff(ends, prepend=0) > 0
            if count - np.count_nonzero(filled) > spare:
                filled[:] = True
            found.append(mix(sums + mix(place))[filled])
            own.append(np.full(len(found[-1]), i == level))
        return np.concatenate(found), np.concatenate(own)


def parity_bits(members: np.ndarray) -> np.ndarray:
    """Whether each of ``64 * PARITY_WORDS`` hash bins holds an odd number of n-grams."""
    bins = np.bincount((members >> np.uint64(40)).astype(np.int64) % (64 * PARITY_WORDS),
                       minlength=64 * PARITY_WORDS) & 1
    return np.packbits(bins.astype(np.uint8)).view(np.int64)


def fine_parity(members: np.ndarray) -> np.ndarray | None:
    """The parities of a large set in at least one bin per n-gram, their number a power of two; None for others."""
    if len(members) <= 64 * PARITY_WORDS:
        return None
    bins = 1 << (len(members) - 1).bit_length()
    odd = np.bincount((members >> np.uint64(20)).astype(np.int64) % bins, minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def set_id(members: np.ndarray) -> int:
    """The identity of a set, equal for equal sets."""
    digest = mix(np.array([np.sum(mix(members)), len(members)], np.uint64))
    return int(mix(digest[:1] * np.uint64(3) + digest[1:]).view(np.int64)[0])


def row_key() -> Column:
    """The key by which a row's text is fetched again; it is never null and tells texts with the same id apart."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def set_profiles(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, row_key, n_shingles, set_id, is_first, fine, parity_*`` of every row.

    ``fine`` has the ``fine_parity`` of large sets. ``is_first`` marks the first of several equal sets within a task, so that a
    frequent set takes part in later shuffles once per task.
    """
    schema = ("doc_id long, row_key long, n_shingles long, set_id long, is_first boolean, fine array<long>, "
              + ", ".join(f"{c} long" for c in PARITIES))

    def profile(batches):
        seen = {None}
        for batch in batches:
            sizes, ids, first, fine, parities = [], [], [], [], []
            for members in ngram_sets(batch.column("text"), n):
                sizes.append(len(members))
                ids.append(set_id(members) if len(members) else None)
                first.append(ids[-1] not in seen)
                seen.add(ids[-1])
                fine.append(fine_parity(members) if first[-1] else None)
                parities.append(parity_bits(members) if first[-1] else np.zeros(PARITY_WORDS, np.int64))
            bits = np.array(parities, np.int64).reshape(-1, PARITY_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(first, pa.bool_()), pa.array(fine, pa.list_(pa.int64())), *(pa.array(np.ascontiguousarray(bits[:, i])) for i in range(PARITY_WORDS))],
                names=["doc_id", "row_key", "n_shingles", "set_id", "is_first", "fine", *PARITIES])

    return docs.select(F.col("doc_id").cast("long"), row_key(), "text").mapInArrow(profile, schema)


def set_signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``set_id, signature, own_level`` for every signature of every set, equal sets once per task.

    Signatures take about as much room as the texts. They go straight into the
    shuffle that brings equal ones together and are not stored before it.
    """
    def sign(batches):
        levels, seen = SizeLevels(percent), set()
        for batch in batches:
            found, waiting = [], 0
            for members in ngram_sets(batch.column("text"), n):
                if len(members) and (name := set_id(members)) not in seen:
                    seen.add(name)
                    signatures, own_level = levels.signatures(members)
                    found.append((np.full(len(signatures), name, np.int64), signatures.view(np.int64), own_level))
                    waiting += len(signatures)
                if waiting >= SIGNATURE_ROWS:
                    yield rows(found)
                    found, waiting = [], 0
            if waiting:
                yield rows(found)

    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)],
                                          names=["set_id", "signature", "own_level"])

    return docs.select("text").mapInArrow(sign, "set_id long, signature long, own_level boolean")


class PrefixTree:
    """Sets in one global order, with common beginnings stored once.

    A node holds a run of n-grams, the sets that end with it and its children by
    their first n-gram; ``longest`` and ``shortest`` are the sizes found below.
    """

    def __init__(self, run: np.ndarray, size: int):
        self.run, self.longest, self.shortest = run, size, size
        self.ends: list = []
        self.children: dict = {}

    @classmethod
    def of(cls, sets: dict) -> PrefixTree:
        root = cls(np.zeros(0, np.uint64), 0)
        root.shortest = 1 << 62
        for name, members in sets.items():
            root.insert(name, members)
        return root

    def insert(self, name, members: np.ndarray) -> None:
        node, rest = self, members
        while True:
            node.longest, node.shortest = max(node.longest, len(members)), min(node.shortest, len(members))
            if not len(rest):
                node.ends.append((name, len(members)))
                return
            child = node.children.get(int(rest[0]))
            if child is None:
                child = node.children[int(rest[0])] = PrefixTree(rest, len(members))
                child.ends.append((name, len(members)))
                return
            common = min(len(child.run), len(rest))
            differ = np.flatnonzero(child.run[:common] != rest[:common])
            common = int(differ[0]) if len(differ) else common
            if common < len(child.run):
                above = PrefixTree(child.run[:common], child.longest)
                above.shortest = child.shortest
                child.run = child.run[common:]
                above.children[int(child.run[0])] = child
                node.children[int(rest[0])] = child = above
            node, rest = child, rest[common:]

    def similar(self, probe: np.ndarray, percent: int) -> Iterator:
        """Names of the stored sets whose similarity with ``probe`` reaches ``percent``."""
        size = len(probe)
        waiting = [(self, 0, 0)]
        while waiting:
            node, depth, overlap = waiting.pop()
            if len(node.run):
                at = np.minimum(np.searchsorted(probe, node.run), size - 1)
                overlap += int(np.count_nonzero(probe[at] == node.run))
                depth += len(node.run)
            for name, length in node.ends:
                if 100 * overlap >= percent * (size + length - overlap):
                    yield name
            # The n-grams still to come are limited by the longest set below, and
            # the union is at least the shortest one's.
            most = min(overlap + node.longest - depth, size)
            if 100 * most >= percent * (size + max(node.shortest, most) - most):
                waiting.extend((child, depth, overlap) for child in node.children.values())


def similar_pairs(pairs: DataFrame, docs: DataFrame, owners: DataFrame, n: int, percent: int) -> DataFrame:
    """The rows of ``pairs(a, b)`` (set ids) that reach the similarity threshold."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = stored(owners.join(wanted, "set_id", "left_semi").select("set_id", "row_key"), "wanted")

    def members(batches):
        for batch in batches:
            # A text that has the same key by chance has another set.
            found = [(name, own.tobytes()) for name, own in zip(batch.column("set_id").to_pylist(),
                                                                ngram_sets(batch.column("text"), n))
                     if len(own) and set_id(own) == name]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()),
                                              pa.array([f[1] for f in found], pa.binary())], names=["set_id", "members"])

    texts = docs.select(row_key(), "text").join(broadcast_if_small(wanted), "row_key").select("set_id", "text")
    sets = stored(texts.mapInArrow(members, "set_id long, members binary").dropDuplicates(["set_id"]), "sets")

    def decide(batches):
        for batch in batches:
            hubs: dict = {}
            probes = {}
            for a, b, of_a, of_b in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "of_a", "of_b"))):
                probes[a] = of_a
                hubs.setdefault(a, {})[b] = np.frombuffer(of_b, np.uint64)
            found = [(a, b) for a, partners in hubs.items()
                     for b in PrefixTree.of(partners).similar(np.frombuffer(probes[a], np.uint64), percent)]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)],
                                             names=["a", "b"])

    both = (pairs.join(sets.select(F.col("set_id").alias("b"), F.col("members").alias("of_b")), "b")
            .join(sets.select(F.col("set_id").alias("a"), F.col("members").alias("of_a")), "a"))
    return both.select("a", "b", "of_a", "of_b").mapInArrow(decide, "a long, b long")


def can_be_similar(left: str, right: str, percent: int):
    """An exact bound from set sizes and parities; true for every pair at or above the threshold."""
    size_a, size_b = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    differ = sum((F.bit_count(F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}"))) for c in PARITIES), F.lit(0))
    return ((F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent)
            & (differ * (100 + percent) <= (size_a + size_b) * (100 - percent)))


def without_large_strangers(pairs: DataFrame, large: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs(a, b)`` that the fine parities of ``large(set_id, n_shingles, fine)`` don't rule out.

    Of two parities the one with twice as many bins is folded, so that the bins agree.
    """
    folded = ("if(size({0}) > size({1}), zip_with(slice({0}, 1, size({1})), slice({0}, size({1}) + 1, size({1})), (v, w) -> v ^ w), {0})")
    differ = F.expr(f"aggregate(zip_with({folded.format('of_a', 'of_b')}, {folded.format('of_b', 'of_a')}, "
                    "(v, w) -> bit_count(v ^ w)), 0, (total, n) -> total + n)")
    sized = pairs
    for side in ("a", "b"):
        sized = sized.join(large.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"size_{side}"),
                                        F.col("fine").alias(f"of_{side}")), side, "left")
    possible = differ * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)
    return sized.where(F.when(F.expr("of_a is null or of_b is null"), True).otherwise(possible)).select("a", "b")


def link_similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text, ...)``.

    ``component_id`` is the least ``doc_id`` that can be reached over links, the
    document's own included. A null text or one without words has no
    n-grams and is linked with nothing. Repeated rows and equal texts are linked
    with each other. Other columns are ignored; an empty table gives an empty one.
    """
    profiles = stored(set_profiles(docs, n), "profiles")
    owners = stored(profiles.where("set_id is not null").groupBy("set_id")
                    .agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key")), "owners")
    by_signature = set_signatures(docs, n, percent).selectExpr(
        "signature", "set_id", "own_level", "min(set_id) over (partition by signature) as hub",
        "max(set_id) over (partition by signature) as last", "max(own_level) over (partition by signature) as needed")
    shared = stored(by_signature.where("hub <> last and needed")
                    .select("signature", "set_id", "own_level", "hub").distinct(), "shared")
    traits = stored(profiles.where("is_first")
                    .select("set_id", "n_shingles", *PARITIES)
                    .join(shared.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"]),
                    "traits")
    large = stored(profiles.where("is_first and fine is not null").select("set_id", "n_shingles", "fine")
                   .dropDuplicates(["set_id"]), "large")

    def bounded(pairs: DataFrame) -> DataFrame:
        return (pairs.alias("p").join(traits.alias("x"), F.expr("p.a = x.set_id"))
                .join(traits.alias("y"), F.expr("p.b = y.set_id") & can_be_similar("x", "y", percent))
                .select("p.a", "p.b"))

    shuffled = Window.partitionBy("signature").orderBy(F.xxhash64("signature", "set_id"))
    met = shared.select("set_id", F.array("hub", *(
        F.lag("set_id", i).over(shuffled) for i in range(1, CHANCE_PARTNERS + 1))).alias("met"))
    partners = met.select("set_id", F.explode("met").alias("partner"))
    few = partners.where("set_id <> partner").select(F.greatest("set_id", "partner").alias("b"),
                                                     F.least("set_id", "partner").alias("a")).distinct()
    candidates = stored(without_large_strangers(stored(bounded(few), "candidates"), large, percent), "candidates")

    def joined_by_one_pair_each(pairs: DataFrame) -> DataFrame:
        """Links among the given pairs, of which each set needs to try one only."""
        return stored(similar_pairs(pairs.groupBy("b").agg(F.min("a").alias("a")), docs, owners, n, percent), "links")

    def apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
        """The pairs whose sets are in different components."""
        return (pairs.join(labels.select(F.col("node").alias("a"), F.col("label").alias("label_a")), "a", "left")
                .join(labels.select(F.col("node").alias("b"), F.col("label").alias("label_b")), "b", "left")
                .where("coalesce(label_a, a) <> coalesce(label_b, b)").select("a", "b"))

    links = joined_by_one_pair_each(candidates)
    labels = connected_components(links)
    links = links.union(joined_by_one_pair_each(apart(candidates, labels)))
    rest = apart(candidates, connected_components(links))
    links = links.union(stored(similar_pairs(rest, docs, owners, n, percent), "links"))
    labels = connected_components(links)

    # Signatures whose members are still in different components.
    marked = (shared.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
              .select("signature", "set_id", "own_level", F.coalesce("label", "set_id").alias("label")))
    parts = marked.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    split = stored(marked.join(parts.where("low <> high"), "signature").join(traits, "set_id"), "split")
    across = stored(split.alias("x").join(split.alias("y"), F.expr(
        "x.signature = y.signature and x.set_id < y.set_id and x.label <> y.label and (x.own_level or y.own_level)")
        & can_be_similar("x", "y", percent))
        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct(), "across")
    across = without_large_strangers(across, large, percent)
    links = links.union(stored(similar_pairs(across, docs, owners, n, percent), "links"))
    labels = connected_components(links)

    linked = labels.withColumnRenamed("node", "set_id").join(owners, "set_id")
    least = linked.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    linked = linked.join(least, "label").select("set_id", "component_id")
    classes = stored(owners.join(linked, "set_id", "left").select(
        "set_id", F.coalesce("component_id", "doc_id").alias("component_id")), "classes")
    return (profiles.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_per_component(docs: DataFrame, linked: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is its component's least one, each text of it once.

    ``linked`` is the result of ``link_similar_documents`` for ``docs``. Rows without an id stay.
    """
    ids = stored(linked.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("component_id") == F.col("doc_id")).alias("stays"), F.count("*").alias("n_rows")), "ids")
    special = stored(ids.where("not stays or n_rows > 1"), "ids")
    once = docs.join(broadcast_if_small(special), "doc_id", "left_anti")
    repeated = docs.join(broadcast_if_small(special.where("stays")), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.union(repeated.select(once.columns)).select(docs.columns)
