"""Conversations as one training text each, in a grammar that gives every turn back.

    <s>[SYS]be brief[/SYS][INST]question[/INST]answer</s>[INST]next question[/INST]next answer</s>

A user's turn stands between ``[INST]`` and ``[/INST]``, a system turn between ``[SYS]`` and
``[/SYS]``, an assistant's turn ends with ``</s>``, and any other role is written as
``[ROLE]name[/ROLE]text[/TEXT]``. A turn is first written as it is and parsed again; if
that does not return it unchanged, its control strings get a backslash after their first
character, which the parser takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN = "<s>"
CONTROL = r"(/?INST\]|/?SYS\]|/?ROLE\]|/TEXT\]|/?s>)"
TURN = (r"(?s)\[INST\].*?\[/INST\]|\[SYS\].*?\[/SYS\]|\[ROLE\].*?\[/ROLE\].*?\[/TEXT\]|.*?</s>")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + CONTROL, "$1$2$3")


def before_text(role: Column) -> Column:
    """What stands before a turn's text."""
    return (F.when(role == "user", "[INST]").when(role == "system", "[SYS]").when(role == "assistant", "")
            .otherwise(F.concat(F.lit("[ROLE]"), escaped(role), F.lit("[/ROLE]"))))


def after_text(role: Column) -> Column:
    return (F.when(role == "user", "[/INST]").when(role == "system", "[/SYS]").when(role == "assistant", "</s>")
            .otherwise("[/TEXT]"))


def parsed_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted text without its beginning mark."""
    def turn(part: Column) -> Column:
        def inside(left: int, right: int) -> Column:
            return unescaped(F.substring(part, F.lit(left + 1), F.length(part) - left - right))

        named = F.split(F.substring(part, F.lit(7), F.length(part) - 13), r"\[/ROLE\]", 2)
        role = (F.when(part.startswith("[INST]"), "user").when(part.startswith("[SYS]"), "system")
                .when(part.startswith("[ROLE]"), unescaped(F.get(named, 0))).otherwise("assistant"))
        text = (F.when(part.startswith("[INST]"), inside(6, 7)).when(part.startswith("[SYS]"), inside(5, 6))
                .when(part.startswith("[ROLE]"), unescaped(F.get(named, 1))).otherwise(inside(0, 4)))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` from ``turns(conv_id, turn, role, text)``.

    ``loss_spans`` are the places ``(start, length)`` of assistant texts in ``formatted``, in
    characters from 0; a model is trained on them alone. Turns stand in the order of ``turn``, then role and text, so
    repeated rows stay and have a fixed place. A null role or text is empty; rows with a null ``conv_id`` make up
    one conversation. Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    role, text = F.col("role"), F.col("text")
    plain = F.concat(before_text(role), text, after_text(role))
    same = parsed_turns(plain) == F.array(F.struct(role.alias("role"), text.alias("text")))
    written = turns.withColumn("written", F.when(same, text).otherwise(escaped(text)))
    written = written.select("conv_id", "turn", "role", "text", before_text(role).alias("before"), "written",
                             after_text(role).alias("after"))
    size = F.length("before") + F.length("written") + F.length("after")
    earlier = (Window.partitionBy("conv_id").orderBy("turn", "role", "text")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.sum(size).over(earlier) - F.length("written") - F.length("after") + len(BEGIN)
    placed = written.select("conv_id", F.struct(
        start.alias("start"), F.length("written").cast("long").alias("length"), (role == "assistant").alias("learned"),
        F.concat("before", "written", "after").alias("part")).alias("turn"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return whole.select("conv_id", F.concat(F.lit(BEGIN), F.array_join("turns.part", "")).alias("formatted"),
                        F.transform(F.filter("turns", lambda t: t.learned),
                                    lambda t: F.struct(t.start.alias("start"), t.length.alias("length"))).alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, loss_text, formatted_chars`` read back from formatted conversations.

    ``loss_text`` is everything under the loss mask without its escapes.
    """
    under_mask = F.transform("loss_spans", lambda s: unescaped(
        F.substring(F.col("formatted"), s.start.cast("int") + 1, s.length.cast("int"))))
    body = F.substring("formatted", F.lit(len(BEGIN) + 1), F.length("formatted"))
    return formatted.select("conv_id", parsed_turns(body).alias("turns"), F.array_join(under_mask, "").alias("loss_text"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
