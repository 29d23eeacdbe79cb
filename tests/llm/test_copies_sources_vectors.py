"""Fingerprint links, the comparison of sources and whitening, each against a brute-force version."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from feedlink.llm import golay_keys, queries, simhash_dedup, source_audit, whitening

DRAW = random.Random(11)
WORDS = ["".join(DRAW.choice("abcdefgé") for _ in range(DRAW.randint(1, 7))) for _ in range(400)]


def prose(n):
    return " ".join(DRAW.choice(WORDS) for _ in range(n))


def edited(text):
    """The text with one word replaced."""
    words = text.split(" ")
    words[DRAW.randrange(len(words))] = DRAW.choice(WORDS)
    return " ".join(words)


def components(names, linked):
    """The least name that links reach from each name, by trying all pairs."""
    label = {name: name for name in names}
    pairs = [(a, b) for a, b in combinations(names, 2) if linked(a, b)]
    while changed := [(a, b) for a, b in pairs if label[a] != label[b]]:
        for a, b in changed:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.fixture(scope="module")
def texts():
    base = [prose(n) for n in (300, 300, 120, 40, 6, 3, 1)]
    near = [edited(edited(t)) for t in base for _ in range(25)]
    odd = [None, "", " \t\n", "Aa  BB\tcc d", "aa bb cc d", "x" * 5000, prose(20_000), "a " * 3000]
    return base + near + odd + base[:3] + [prose(DRAW.randint(1, 60)) for _ in range(60)]


def test_fingerprints_equal_sparks_own_hashes(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shingles = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles += [(i, " ".join(words[at: at + 4])) for at in range(max(len(words) - 3, min(len(words), 1)))]
    hashed = spark.createDataFrame(shingles, "doc_id long, shingle string").selectExpr("doc_id", "xxhash64(shingle) as h")
    votes = defaultdict(list)
    for row in hashed.collect():
        votes[row.doc_id].append(row.h)
    for row in simhash_dedup.with_fingerprint(frame, 4).collect():
        own = votes[row.doc_id]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in own) > len(own))
        assert row.print % (1 << 64) == expected


@pytest.mark.parametrize("most_together", [1000, 3])
def test_links_equal_all_pairs(spark, texts, most_together):
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, print int")
    rows = simhash_dedup.link_fingerprints(frame, 4, most_together).collect()
    prints = {r.doc_id: r.print % (1 << 64) for r in rows}
    assert len(rows) == len(prints) == len(texts)
    expected = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert len(set(expected.values())) < len(texts) - 20


def test_near_fingerprints_share_a_key():
    keys_of = golay_keys.FuzzyKeys()
    prints = np.array([DRAW.getrandbits(64) for _ in range(3000)], np.uint64)
    other = prints.copy()
    for i in range(len(other)):
        for bit in DRAW.sample(range(64), DRAW.randint(0, 4)):
            other[i] ^= np.uint64(1 << bit)
    sets = [defaultdict(set), defaultdict(set)]
    for found, values in zip(sets, (prints, other)):
        for key, owner in zip(*(a.tolist() for a in keys_of(values))):
            found[owner].add(key)
    assert all(sets[0][i] & sets[1][i] for i in range(len(prints)))
    assert max(map(len, sets[0].values())) <= 90


def test_midpoints_join_clouds(spark):
    prints = set()
    for _ in range(4):
        cloud = [DRAW.getrandbits(64)]
        for _ in range(30):
            cloud.append(DRAW.choice(cloud) ^ sum(1 << b for b in DRAW.sample(range(64), DRAW.randint(1, 6))))
        prints |= {p - (p >> 63 << 64) for p in cloud}
    links = simhash_dedup.links_by_midpoints(spark.createDataFrame([(p,) for p in prints], "print long"))
    found = {p: p for p in prints} | {r.a: r.b for r in links.collect()}
    assert found == components(sorted(prints), lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 4)


def audited(rows, min_docs, top):
    """The comparison of sources, word by word."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            values = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(p[s][t] - q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, own in (("pair", values), ("term", terms)):
                own.sort(key=lambda v: (-v[0], v[1].encode()))
                found |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(own, 1)
                          if part == "pair" or rank <= top}
    return found


def test_sources_equal_word_by_word_counts(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "MOST_WAITING", 100)
    rows = [(prose(DRAW.choice([0, 3, 50])), lang, source) for lang in ("en", "de", None) for source in ("a", "b", "", None, "ç")
            for _ in range(15)]
    rows += [("The THE the, don't 4x", "en", "a")] * 9 + [(None, "en", "silent"), (None, None, None), ("x", "fr", "b"), ("y", "fr", "a")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int")
    got = [tuple(r) for r in source_audit.audit_sources(frame, min_docs=8, top=20).collect()]
    assert len(got) == len(set(got)) and set(got) == audited(rows, 8, 20)
    assert source_audit.audit_sources(frame.where("false")).count() == 0


def test_sources_of_the_tables(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("text", "lang", "source").collect()]
    got = [tuple(r) for r in queries.compared_sources(spark, small).collect()]
    assert len(got) == len(set(got)) and set(got) == audited(rows, 30, 50)


def test_whitened_rows_equal_eigenvectors(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").collect()
    x = np.array([np.floor(64 * np.array(r.embedding, np.float64)) + 1_000_000 for r in rows])
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    got = queries.whitened_embeddings(spark, small).toPandas()
    assert len(got) == 32 * n and set(got.n) == {n} and got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    table = got.pivot(index="vec_id", columns="component", values="whitened").loc[[r.vec_id for r in rows]].to_numpy()
    expected = centred @ vectors[:, :32] / np.sqrt(values[:32])
    assert np.abs(table * np.sign((table * expected).sum(axis=0)) - expected).max() < 1e-6
    shares = got.groupby("component").explained.first().to_numpy()
    assert shares == pytest.approx(values[:32] / values.sum(), rel=1e-9)
    whole = x.astype(np.int64)
    deviations = ((n * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert dict(zip(got.vec_id, got.deviation)) == dict(zip([r.vec_id for r in rows], deviations.tolist()))


def test_whitening_of_nearly_dependent_rows(spark):
    """The last direction varies a hundred million times less than the first; one more doesn't vary at all."""
    noise = np.random.default_rng(5).normal(size=(400, 4)) * [1e4, 1.0, 1e-1, 1e-4]
    rows = np.column_stack([noise[:, 0] + noise[:, 3], noise[:, 0] - noise[:, 3], noise[:, 1], noise[:, 2], np.full(400, 7.0)])
    frame = spark.createDataFrame([(i, [float(v) for v in r], "x") for i, r in enumerate(rows)],
                                  "id long, vector array<double>, whitened string")
    fitted = whitening.fit_whitening(frame)
    assert len(fitted.components) == 4
    assert whitening.identity_error(frame, fitted) < 1e-4
    found = np.array([r.whitened for r in whitening.with_whitened(frame, fitted).orderBy("id").collect()])
    assert np.abs(found.T @ found / 400 - np.eye(4)).max() < 1e-4


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 0.0]), (6, []), (None, [3.0, 1.0]),
            (7, [1.0])]
    frame = spark.createDataFrame(rows, "key long, v array<double>")
    clean = whitening.clean_vectors(frame, "key", "v")
    assert sorted((r.id or 0, r.vector) for r in clean.collect()) == [(0, [3.0, 1.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0])]
    assert len(whitening.fit_whitening(clean).components) == 1
    same = clean.where("id = 1")
    nothing = whitening.fit_whitening(same)
    assert [r.whitened for r in whitening.with_whitened(same, nothing).collect()] == [[], []]
    assert whitening.fit_whitening(whitening.clean_vectors(frame.where("false"), "key", "v")) is None
