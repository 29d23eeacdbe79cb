"""Observing feeds without changing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def observe_count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a record-count metric; it is filled when the frame is consumed."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("records")), obs


def drain(df: DataFrame) -> None:
    """Consume every record and discard it (the terminal no-op of a peek)."""
    df.write.format("noop").mode("overwrite").save()


def peek(df: DataFrame, name: str) -> dict:
    """Consume and discard every record of ``df``; return its observed counts."""
    observed, obs = observe_count(df, name)
    drain(observed)
    return obs.get
