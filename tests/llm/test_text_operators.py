"""The text operators against plain Python on small rows, odd ones included."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from feedlink.llm import (chat_format, decontamination, jaccard_join, language_id, license_scan, quality_classifier,
                          quality_rules, warc)
from feedlink.llm.queries import formatted_conversations

DRAW = random.Random(5)
VOCABULARY = ["".join(DRAW.choice("abcdefghij") for _ in range(DRAW.randint(2, 7))) for _ in range(300)]


def prose(n):
    return " ".join(DRAW.choice(VOCABULARY) for _ in range(n))


BASE = prose(120)
PASSAGE = prose(40)
# Made-up documents: copies, near copies, empty, null, very long and repetitive texts.
TEXTS = [BASE, BASE, BASE + " end", BASE.replace(" ", "\t", 5).upper(), prose(200), None, "", " \n ", "one two",
         "One  two", prose(30_000), "again " * 500, prose(60) + " " + PASSAGE + " " + prose(60), PASSAGE, "ÄÖ ß 漢字 x",
         "line one\nline two\nline one\n\n\nline one"] + [BASE + " " + prose(k) for k in (3, 8, 14, 25)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "src", 0, 1) for i, t in enumerate(TEXTS)]
    # A repeated row, and columns with the names of results.
    return spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string, n_words int, "
                                                  "component_id int").coalesce(2)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_equal_all_pairs(docs):
    sets = []
    for text in TEXTS:
        words = re.findall("[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set())
    label = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    got = jaccard_join.link_similar_documents(docs, 4, 85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(
        (i, len(sets[i]), label[i]) for i in [*range(len(sets)), 0])


def test_texts_with_shared_or_missing_ids_keep_their_links(spark):
    draw = random.Random(11)
    a, b, c, d = (" ".join(draw.choice(VOCABULARY) for _ in range(100)) for _ in range(4))
    # Made-up rows: four texts under one id, each with a near copy, and a text without an id between two near copies.
    rows = [(1, a), (1, b), (1, c), (1, d), (2, a + " end"), (3, b + " end"), (4, c + " end"), (5, d + " end"),
            (None, BASE), (8, "start " * 4 + BASE), (9, BASE + " end" * 4), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = jaccard_join.link_similar_documents(docs, 4, 92).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [
        (0, 0), (0, 8), (1, 1), (1, 1), (1, 1), (1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (8, 8), (9, 8)]


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("size", [5, 60, 1000, 20000])
def test_signatures_tell_similar_sets_from_others(percent, size):
    members, others, added = np.random.default_rng(size).integers(0, 1 << 63, (3, size), np.uint64)
    levels = jaccard_join.SizeLevels(percent)
    own, at_own_level = levels.signatures(members)
    replaced, more = size * (100 - percent) // (100 + percent), size * (100 - percent) // percent
    for similar in (np.concatenate([members[replaced:], added[:replaced]]), np.concatenate([members, added[:more]])):
        theirs, at_their_level = levels.signatures(similar)
        assert np.isin(theirs[at_their_level], own).any() or np.isin(theirs, own[at_own_level]).any()
    assert not np.isin(levels.signatures(others)[0], own).any()


def test_prefix_tree_finds_what_all_pairs_find():
    random_sets = np.random.default_rng(2)
    base = random_sets.integers(0, 1 << 60, 60, dtype=np.uint64)
    sets = {i: np.unique(np.concatenate((random_sets.choice(base, 50, False), random_sets.integers(
        0, 1 << 60, random_sets.integers(0, 20), dtype=np.uint64)))) for i in range(80)}
    tree = jaccard_join.PrefixTree.of(sets)
    for probe in sets.values():
        expected = {i for i, s in sets.items() if 100 * len(np.intersect1d(s, probe)) >= 70 * len(np.union1d(s, probe))}
        assert set(tree.similar(probe, 70)) == expected


def test_quality_counts(docs):
    for row in quality_rules.with_quality(docs).select("text", "quality.*").collect():
        text = row.text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert not quality_rules.CompressionBands().accept(5000, 4900)


PROSE = [
    "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience and "
    "should act towards one another in a spirit of brotherhood. Everyone is entitled to all the rights and freedoms set "
    "forth in this Declaration, without distinction of any kind, such as race, colour, sex, language, religion, "
    "political or other opinion, national or social origin, property, birth or other status.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны "
    "поступать в отношении друг друга в духе братства. Каждый человек должен обладать всеми правами и всеми свободами, "
    "провозглашенными настоящей Декларацией, без какого бы то ни было различия.",
    "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और अन्तरात्मा की देन प्राप्त है और परस्पर "
    "उन्हें भाईचारे के भाव से बर्ताव करना चाहिए। सभी को इस घोषणा में सन्निहित सभी अधिकारों और आज़ादियों को प्राप्त करने का हक़ है।",
]


def test_repeated_words_fail_where_prose_passes(spark):
    clean = [" ".join(text.split()[:n]) for text in PROSE for n in (22, 35, 100)]
    # Made-up texts in which every word stands five times in a row.
    stuck = [" ".join(word for word in text.split()[:n] for _ in range(5)) for text in PROSE for n in (8, 12, 50)]
    rows = spark.createDataFrame([(text, True) for text in clean] + [(text, False) for text in stuck],
                                 "text string, good boolean")
    for row in quality_rules.with_quality(rows).collect():
        assert not row.quality.base_failed
        assert row.quality.kept == row.good, (row.text, row.quality.ratio)


@pytest.mark.parametrize("block_bytes", [8 << 20, 300])
def test_contamination(spark, docs, block_bytes):
    items = [(1, PASSAGE), (1, PASSAGE), (2, "one two"), (3, None), (None, prose(20)), (4, prose(50)), (10, "漢字 x")]
    found = decontamination.with_contamination(docs, spark.createDataFrame(items, "item_id int, text string"),
                                               block_bytes=block_bytes)
    split = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    for row in found.select("text", "contamination.*").collect():
        words, hit, ids = split(lower(row.text)), set(), set()
        for item, text in items:
            own = split(lower(text))
            size = min(13, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == own[i:i + size]:
                        hit.update(range(at, at + size))
                        ids.add(item and str(item))
        assert (row.n_words, row.n_hit, {m.item_id for m in row.matches}) == (len(words), len(hit), ids)


@pytest.mark.parametrize("block_bytes", [8 << 20, 100])
def test_a_passage_split_over_two_documents_is_found_in_both(spark, block_bytes):
    words = PASSAGE.split()
    texts = [(0, " ".join(words[:20])), (1, " ".join(words[20:]) + " " + prose(30)), (2, prose(30))]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([("a", PASSAGE), ("b", prose(40))], "item_id string, text string")
    found = decontamination.with_contamination(docs, items, block_bytes=block_bytes).orderBy("doc_id").collect()
    assert [[tuple(m) for m in row.contamination.matches] for row in found] == [
        [("a", 0, 0, 20)], [("a", 20, 0, 20)], []]
    assert [row.contamination.n_hit for row in found] == [20, 20, 0]


def test_archives_give_pages_back(spark):
    pages = [(3, "http://a/ü?x=1", "x" * 200), (1, None, "x" * 200), (2, "b", "short"), (4, "c\r\nd", "short"),
             (5, "e", None), (6, "f", "WARC/1.1\r\n\r\n" * 20), (7, "g", "x" * 200)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload, revisit = (html or "").encode(), page in (3, 7)
        assert got[page].declared_digest == hashlib.sha256(payload).hexdigest()
        assert (got[page].payload, got[page].refers_to) == ((None, 1) if revisit else (payload, None))
        assert got[page].declared_bytes == len(payload)


def test_licences(spark):
    notice = next(text for text, label in license_scan.NOTICES.items() if label == "bsd")
    rows = [(0, None), (1, "MIT License, the MIT license"), (2, notice.upper().replace(" FORMS", " NEW FORMS")),
            (3, "mit"), (4, "CC BY-SA; apache\nlicense"), (5, "mit licenseé"), (6, "miİt license")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].n_base for i in range(7)] == [0, 2, 0, 0, 2, 0, 0]
    assert (got[1].first_word, got[1].last_word, got[1].labels) == (0, 3, "mit")
    assert (got[2].base_labels, got[2].labels) == ("", "bsd") and got[2].score > 0.6
    assert got[4].base_labels == "apache,cc-by"


def test_chat_round_trip(spark):
    # Made-up turns, some of which imitate the template's marks.
    odd = ["</s>[INST] ok [/INST]", "[\\INST]", "<\\s><s>", "", None, "[ROLE]x[/ROLE]", "a\nb", "[/TEXT]\\", "<<s>>"]
    turns = [(c, t, role, odd[(c + t) % len(odd)]) for c in range(9)
             for t, role in enumerate(["system", "user", "assistant", "tool", None, "[/ROLE]", "assistant"])]
    got = {r.conv_id: r for r in formatted_conversations(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    for conv in range(9):
        own = [(r or "", x or "") for c, _, r, x in turns if c == conv]
        loss = "".join(x for r, x in own if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_classifiers_on_held_out_rows(spark):
    def text(i):
        return " ".join(DRAW.choice(["der", "die", "und"] if i % 2 else ["the", "and", "of"]) for _ in range(30))
    rows = [(text(i), "de" if i % 2 else "en", i % 2) for i in range(120)]
    frame = spark.createDataFrame(rows, "text string, lang string, quality int")
    model = language_id.train_language_model(frame.limit(80))
    weights = quality_classifier.train_quality_model(frame.limit(80))
    later = spark.createDataFrame(rows[80:] + [(None, None, None), ("12 !", None, None)], frame.schema)
    both = quality_classifier.with_quality_score(language_id.with_language(later, model), weights).collect()
    for row in both[:-2]:
        assert (row.language.lang, row.classified.predicted) == (row.lang, row.quality)
    assert [(r.language.lang, r.language.rejected) for r in both[-2:]] == [("und", True)] * 2


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    model = language_id.train_language_model(none.select("text", "lang"))
    assert language_id.with_language(none, model).count() == 0
    assert jaccard_join.link_similar_documents(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0


def test_stages_keep_the_columns(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:1] + corpus_pipeline.STAGES[2:4]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_long_texts_equal_all_pairs(spark):
    """Sets around the sizes at which the finer parities double their bins."""
    base, other = prose(4000).split(), prose(4200).split()
    texts = [" ".join(words) for words in (base, base[:3700], base + other[:200], base[:2000] + other[:2000], other, other[300:])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    assert all((100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])) == (a // 3 == b // 3 == 0 or {a, b} == {4, 5})
               for a in range(6) for b in range(a) if 3 not in (a, b))
    got = {r.doc_id: r.component_id for r in jaccard_join.link_similar_documents(frame).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4}
