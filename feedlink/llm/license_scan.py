"""Licence mentions and licence notices in text, found by diagonal voting.

Every rolling k-gram of a text's words is joined to the places it has in the
templates. A copied passage keeps its order, so its k-grams vote for one diagonal
(place in the text minus place in the template); inserted or missing words move
the rest to a diagonal nearby. Neighbouring diagonals are merged and the merged
spans verified by how much of the template they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Phrases that name a licence.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening sentences of public licence texts and notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this work is licensed under a creative commons attribution": "cc-by",
}
NOTICE_GRAM = 4
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KELVIN = "K"


def words_of(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters and digits and of anything outside ASCII."""
    # The Kelvin sign is the one character outside ASCII whose small form is an ASCII letter.
    folded = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN), F.lit("ĸ")))
    return F.array_remove(F.split(folded, SEPARATORS), "")


def rolling_grams(words: Column, n: int) -> Column:
    """A hash of the ``n`` words from each place on; shorter at the end, which matches nothing."""
    return F.transform(words, lambda w, i: F.xxhash64(F.lit(n), w, *(F.get(words, i + k) for k in range(1, n))))


def template_grams(spark, phrases: dict, notices: dict) -> DataFrame:
    """``gram, template, label, is_phrase, place, grams``: one row per k-gram of each template.

    A phrase is a single k-gram of its own length. The row with gram 0 meets every document once.
    """
    rows = [(text, label, True, len(text.split())) for text, label in phrases.items()]
    rows += [(text, label, False, NOTICE_GRAM) for text, label in notices.items()]
    texts = spark.createDataFrame(rows, "template string, label string, is_phrase boolean, width int")
    words = F.split("template", " ")
    found = None
    for width in sorted({r[3] for r in rows}):
        own = (texts.where(F.col("width") == width)
               .select("*", F.posexplode(F.slice(rolling_grams(words, width), F.lit(1), F.size(words) - width + 1)),
                       (F.size(words) - width + 1).alias("grams"))
               .select(F.col("col").alias("gram"), "template", "label", "is_phrase", F.col("pos").alias("place"), "grams",
                       "width"))
        found = own if found is None else found.union(own)
    return found.union(spark.sql("select 0L, '', '', false, 0, 0, 0"))


def scan_licenses(docs: DataFrame, phrases: dict = PHRASES, notices: dict = NOTICES, least_share: float = 0.6,
                  most_shift: int = 4) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with the licences that its text mentions or carries.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for the places where a phrase stands
    literally; ``labels`` with those of notices too, of which at least ``least_share`` was found;
    ``score``, the largest share of any template found. Diagonals up to ``most_shift`` words apart are merged.
    A null text has no words. Repeated rows each get their row; other columns are ignored.
    """
    widths = sorted({len(p.split()) for p in phrases} | {NOTICE_GRAM})
    templates = template_grams(docs.sparkSession, phrases, notices)
    grams = F.concat(F.array(F.lit(0).cast("long")), *(rolling_grams(F.col("words"), n) for n in widths))
    placed = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
              .select("doc_id", "row", F.size("words").cast("long").alias("n_words"), F.posexplode(grams).alias("at", "gram")))
    # The template table is fixed and small.
    votes = (placed.join(F.broadcast(templates), "gram")
             .withColumn("word", F.when(F.col("n_words") > 0, (F.col("at") - 1) % F.col("n_words")))
             .repartition("row"))
    one_text = ["doc_id", "row", "n_words"]
    template = ["template", "label", "is_phrase", "grams", "width"]
    diagonals = votes.groupBy(*one_text, *template, (F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("word").alias("first"), F.max("word").alias("last"))
    in_order = Window.partitionBy(*one_text, *template).orderBy("diagonal", "first")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > most_shift, F.lit(True))
    spans = (diagonals.withColumn("span", F.sum((F.col("is_phrase") | apart).cast("int")).over(in_order))
             .groupBy(*one_text, *template, "span")
             .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last")))
    # Verified: enough of the template, within a stretch of about its length.
    share = F.when(F.col("grams") == 0, 0.0).otherwise(F.least(F.lit(1.0), F.col("votes") / F.col("grams")))
    compact = F.col("last") - F.col("first") < 2 * F.col("grams")
    spans = spans.withColumn("share", F.when(F.col("is_phrase") | compact, share).otherwise(0.0))
    phrase, found = F.col("is_phrase"), F.col("share") >= least_share
    labels = lambda which: F.concat_ws(",", F.array_sort(F.collect_set(F.when(which, F.col("label")))))
    return spans.groupBy(*one_text).agg(
        F.sum(F.when(phrase, F.col("votes")).otherwise(0)).alias("n_base"),
        F.min(F.when(phrase, F.col("first"))).alias("first_word"), F.max(F.when(phrase, F.col("last"))).alias("last_word"),
        labels(phrase).alias("base_labels"), labels(phrase | found).alias("labels"), F.max("share").alias("score")).drop("row")
