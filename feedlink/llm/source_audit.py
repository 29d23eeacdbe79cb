"""How much the sources of a language differ in their use of words.

Every group of texts (one language, one source) gives each word of the language's
vocabulary a smoothed share. Two groups are compared by the absolute differences
of these shares, summed over the whole vocabulary.

A share depends only on how often the word occurs in the group, and most words
occur rarely. So each group keeps, per number of occurrences, a bitmap of the words
that occur so often; the words that don't occur at all are the complement of the
others. For two groups, ANDing two bitmaps and counting bits tells how many words
have this pair of counts, and the difference of shares is multiplied by that number.
Bitmaps are 64 bits wide and hold words of about the same frequency, which keeps the
number of different counts in each low.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlink.llm.storage import stored

# Distinct words that a task gathers before it hands their counts over.
MOST_WAITING = 300_000
# Words that one task numbers.
WORDS_NUMBERED_TOGETHER = 1 << 11
SHARES = 1_000_000_000
SMOOTHING = 5

_BYTES = np.arange(256)
_LETTERS = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z")) | (_BYTES >= 0x80)
# Lower-cases ASCII letters and turns every other ASCII character into a blank.
WORDS_ONLY = np.where(_LETTERS, np.where(_BYTES < 0x80, _BYTES | 32, _BYTES), ord(" ")).astype(np.uint8).tobytes()


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, n_docs``: occurrences and documents with the term, in parts to be summed."""
    def count(batches):
        found: dict = {}

        def rows():
            for (lang, source), (times, texts) in found.items():
                terms = list(times)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                     pa.array(terms, pa.binary()).cast(pa.string()),
                     pa.array(list(times.values()), pa.int64()), pa.array([texts[t] for t in terms], pa.int64())],
                    names=["lang", "source", "term", "n", "n_docs"])

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                words = text.encode().translate(WORDS_ONLY).split()
                times, texts = found.setdefault((lang, source), (Counter(), Counter()))
                times.update(words)
                texts.update(set(words))
            if sum(len(times) for times, _ in found.values()) > MOST_WAITING:
                yield from rows()
                found = {}
        yield from rows()

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, n long, n_docs long")


def share(n: str, total: str = "total", n_terms: str = "n_terms") -> Column:
    """The smoothed share of a word with ``n`` of ``total`` occurrences, in exact integers."""
    return F.expr(f"1 + (cast({SHARES} as decimal(38, 0)) * ({n} + {SMOOTHING})) "
                  f"div ({total} + {SMOOTHING} * {n_terms})")


def numbered(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """``kept(lang, term, n)`` with a ``block`` of at most 64 words and a ``bit`` within it.

    Words of like frequency are numbered one after the other, a bounded number of words per task.
    """
    part = F.expr(f"pmod(xxhash64(term), 1 + n_terms div {WORDS_NUMBERED_TOGETHER})")
    number = F.row_number().over(Window.partitionBy("lang", "part").orderBy(F.desc("n"), "term")) - 1
    return (kept.join(sizes.select("lang", "n_terms"), "lang").withColumn("part", part).withColumn("number", number)
            .select("lang", "term", F.struct("part", F.expr("number div 64").alias("place")).alias("block"),
                    F.expr("cast(number % 64 as int)").alias("bit")))


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` over the rows of ``docs(text, lang, source, ...)``.

    Part ``pair`` compares each source with every other one of its language, by the summed absolute
    differences of their shares in billionths. Part ``term`` lists up to ``top`` words that the source uses more
    than its language does, by the difference of the shares. Words are runs of letters, and a
    language's vocabulary has those in at least ``min_docs`` of its rows. Null texts, languages and
    sources are read as empty ones. Repeated rows count each time. A group without words takes
    part with equal shares; in a language without a vocabulary all differences are zero. Other
    columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    found = stored(count_words(docs).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")), "found")
    kept = stored(found.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
                  .where(F.col("n_docs") >= min_docs).select("lang", "term", "n"), "kept")
    sizes = stored(kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("lang_total")), "sizes")
    counts = stored(found.select("lang", "source", "term", "n").join(
        numbered(kept, sizes), ["lang", "term"]), "counts")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
                    .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                            F.coalesce("n_terms", F.lit(0)).alias("n_terms"), "lang_total"), "groups")

    # One bitmap per group, block and count; what no count has, has the count zero.
    levels = counts.groupBy("lang", "source", "block", "n").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("words"))
    whole = counts.groupBy("lang", "block").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("all"))
    used = levels.groupBy("lang", "source", "block").agg(F.bit_or("words").alias("used"))
    absent = (groups.select("lang", "source").join(whole, "lang").join(used, ["lang", "source", "block"], "left")
              .select("lang", "source", "block", F.lit(0).cast("long").alias("n"),
                      F.expr("all & ~coalesce(used, 0L)").alias("words")).where("words <> 0"))
    bitmaps = stored(levels.unionByName(absent).join(groups, ["lang", "source"])
                     .select("lang", "source", "block", "words", share("n").alias("p")), "bitmaps")

    one, other = bitmaps.alias("one"), bitmaps.alias("other")
    cells = one.join(other, F.expr("one.lang = other.lang and one.block = other.block and one.source < other.source"))
    apart = stored(cells.groupBy("one.lang", F.col("one.source").alias("a"), F.col("other.source").alias("b")).agg(
        F.sum(F.expr("bit_count(one.words & other.words) * abs(one.p - other.p)")).alias("value")), "apart")
    differences = apart.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").union(
        apart.select("lang", "b", "a", "value"))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .where("source <> item").join(differences, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    terms = (counts.join(kept.withColumnRenamed("n", "lang_n"), ["lang", "term"]).join(groups, ["lang", "source"])
             .withColumn("value", share("n") - share("lang_n", "lang_total")).where("value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top))
