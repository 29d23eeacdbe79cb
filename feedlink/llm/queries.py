"""The operators as jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.llm import (chat_format, decontamination, jaccard_join, language_id, license_scan, quality_classifier,
                          quality_rules, segmentation, simhash_dedup, source_audit, token_counts, warc, whitening)
from feedlink.llm.storage import broadcast_if_small, stored


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A stable fold number of a row from its key."""
    return F.crc32(F.col(key).cast("string")) % folds


def linked_documents(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents whose sets of 4-word shingles overlap by 85 percent or more."""
    return jaccard_join.link_similar_documents(table(spark, base, "documents"), n=4, percent=85)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts of words, symbols and repeats per document and the compression verdict."""
    return quality_rules.with_quality(table(spark, base, "documents"), keep=["doc_id"]).select("doc_id", "quality.*")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, from a model that never saw a quarter of them."""
    docs = table(spark, base, "documents")
    model = language_id.train_language_model(docs.where(fold("doc_id", 4) != 2).select("text", "lang"))
    return language_id.with_language(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score", "language.rejected")


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """A learned quality score of every document, from a model that never saw a third of them."""
    docs = table(spark, base, "documents")
    labels = table(spark, base, "labels").where(fold("doc_id", 3) != 1).select("doc_id", "quality")
    drawn = broadcast_if_small(stored(quality_classifier.draw_labels(labels, "doc_id"), "labels"))
    weights = quality_classifier.train_quality_model(docs.select("doc_id", "text").join(drawn, "doc_id"))
    return quality_classifier.with_quality_score(docs, weights, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "classified.*")


def piece_model(folder: str | None = None) -> bytes:
    """The serialized piece vocabulary in ``folder`` (by default that of TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """The four best segmentations of every document and whether its pieces give the text back."""
    docs = segmentation.with_pieces(table(spark, base, "documents"), piece_model(tokenizers), keep=["doc_id"])
    return docs.select("doc_id", "encoded.*")


def document_token_counts(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """How many tokens every document has."""
    docs = token_counts.with_token_count(table(spark, base, "documents"), piece_model(tokenizers), keep=["doc_id"])
    return docs.select("doc_id", "tokens.*")


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in every document: how many words, from which items, and the verdict."""
    found = decontamination.with_contamination(table(spark, base, "documents"), table(spark, base, "benchmark"),
                                               keep=["doc_id"]).select("doc_id", "contamination.*")
    ids = F.array_sort(F.array_distinct(F.filter("matches.item_id", lambda i: i.isNotNull())))
    return found.select("doc_id", "n_words", "n_hit", F.size(ids).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), "contaminated", "matches")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, read every record back and describe what was read."""
    records = warc.read_records(warc.write_archives(table(spark, base, "pages")))
    return records.select("page_id", F.col("declared_bytes").alias("payload_bytes"), F.coalesce(
        F.sha2("payload", 256), "declared_digest").alias("payload_digest"), "record_type", "refers_to", "url")


def licensed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Licences that every document mentions or carries the notice of."""
    return license_scan.scan_licenses(table(spark, base, "documents"))


def fingerprinted_documents(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates that it belongs to."""
    linked = simhash_dedup.link_fingerprints(table(spark, base, "documents"), n=4)
    return linked.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding in whitened components, fitted on 64ths as whole numbers so that all tasks agree on the sums.

    ``deviation`` is the squared distance from the mean times the squared number of rows, a whole number; one
    beyond the range of a long is an error.
    """
    clean = whitening.clean_vectors(table(spark, base, "embeddings"), "vec_id", "embedding")
    steps = stored(clean.select("id", F.expr("transform(vector, v -> double(floor(64 * v) + 1000000))").alias("vector")),
                   "vectors")
    fitted = whitening.fit_whitening(steps, most=32)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    sums = F.array(*(F.lit(int(s)) for s in fitted.sums))
    shares = F.array(*(F.lit(float(v / fitted.total_variance)) for v in fitted.variances))
    distance = F.aggregate(F.zip_with("vector", sums, lambda x, s: fitted.n * x.cast("long") - s),
                           F.lit(0).cast("long"), lambda total, d: total + d * d)
    rows = (whitening.with_whitened(steps, fitted).select("id", distance.alias("deviation"), "whitened")
            .select("id", "deviation", F.posexplode("whitened")))
    return rows.select(F.col("id").alias("vec_id"), (F.col("pos") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                       "deviation", F.col("col").alias("whitened"), shares[F.col("pos")].alias("explained"),
                       F.lit(whitening.identity_error(steps, fitted)).alias("identity_error"))


def compared_sources(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each one apart."""
    return source_audit.audit_sources(table(spark, base, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and describe what reads back from the result."""
    read = chat_format.read_conversations(chat_format.format_conversations(conversations))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
