"""Segmentation and counts against the SentencePiece library on the same vocabulary."""

import os
import random

import pytest
import sentencepiece

from feedlink.llm import segmentation, token_counts
from feedlink.llm.pieces import Vocabulary

# Made-up texts: several scripts, runs of blanks, control characters and long words.
TEXTS = [None, "", " ", "a", "  two  blanks  ", "tab\tand\nline", "naïve café, “quoted”", "日本語の文 漢字", "🎉🎉 party ok",
         "hello worlds again", "x" * 300, "the " * 400, "1234 5.6e7 a_b->c $_{x}", "\x00\x01 odd", "E" * 5 + "!!! ###"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(model):
    """The library's unigram tokenizer with the scores that the operators use."""
    formats = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    vocabulary, proto = Vocabulary.load(model), formats.ModelProto()
    proto.ParseFromString(model)
    proto.trainer_spec.model_type = 1
    for piece in proto.pieces:
        if piece.piece in vocabulary.scores and piece.type == 1:
            piece.score = vocabulary.scores[piece.piece]
    return sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    letters = "etaoin shrdlu, the-ing.\nEÉß"
    return TEXTS + ["".join(draw.choice(letters) for _ in range(draw.randint(1, 120))) for _ in range(150)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")


def test_counts_equal_the_library(spark, model, library, texts):
    rows = token_counts.with_token_count(frame(spark, texts), model).select("text", "tokens.*").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_tokens == len(library.encode(row.text or "")), row.text


def test_segmentations_equal_the_library(spark, model, library, texts):
    def score(ids):
        return sum(library.get_score(i) for i in ids if not library.is_byte(i))

    rows = segmentation.with_pieces(frame(spark, texts), model, n=4).select("text", "encoded.*").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.restored == (row.text is not None) or row.text is None
        assert row.n_pieces == len(row.ids)
        found = [row.ids] + [segmentation.apply_changes(row.ids, a.changes) for a in row.alternatives]
        assert len({tuple(f) for f in found}) == len(found)
        assert all(library.decode(f) == (row.text or "") for f in found)
        if row.text and len(row.text) < 150:
            expected = library.nbest_encode_as_ids(row.text, 4)
            assert [score(f) for f in found] == pytest.approx([score(e) for e in expected], abs=2e-3)


def test_empty_table(spark, model):
    nothing = frame(spark, []).coalesce(1)
    assert segmentation.with_pieces(nothing, model).collect() == []
    assert token_counts.with_token_count(nothing, model).collect() == []
