"""From crawled documents to the pieces that a language model trains on.

Each stage takes what the one before kept. Between stages the documents are written
to the cluster's shared folder, so a stage that fails can start again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlink.llm import decontamination, jaccard_join, language_id, quality_rules, queries, segmentation
from feedlink.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.with_quality(docs).where("quality.kept").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are written in."""
    model = language_id.train_language_model(docs.select("text", "lang"))
    return language_id.with_language(docs, model).where("not language.rejected").select(docs.columns)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return jaccard_join.one_per_component(docs, jaccard_join.link_similar_documents(docs))


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    checked = decontamination.with_contamination(docs, queries.table(spark, sf_dir, "benchmark"))
    return checked.where("not contamination.contaminated").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as vocabulary pieces, with the next best segmentations."""
    pieces = segmentation.with_pieces(docs, queries.piece_model(), keep=["doc_id", "lang", "source"])
    return pieces.select("doc_id", "lang", "source", "encoded.*")


STAGES = [
    ("quality rules", good_quality),
    ("language identification", known_language),
    ("near-copy removal", no_near_copies),
    ("benchmark decontamination", no_benchmark_text),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
