"""Trailing-window queries over the order and diagnostic feeds.

Each takes a window length in seconds and the instant the window ends at; the
defaults are a report over one hour ending 2024-03-11 12:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlink.operators.windows import between_seconds, in_window, probe_stats, window_count, window_keys
from feedlink.plans.common import Feeds

DEFAULT_SECONDS = 3600
DEFAULT_AS_OF = "2024-03-11 12:00:00"


def order_window_keys(spark: SparkSession, base: str, seconds: int = DEFAULT_SECONDS,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Id of every valid order in the window, one row per record."""
    feeds = Feeds(spark, base)
    orders = feeds.valid("order", with_detail=False, where=in_window("timestamp", seconds, as_of))
    return window_keys(orders, seconds, as_of)


def order_window_count(spark: SparkSession, base: str, seconds: int = DEFAULT_SECONDS,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Number of valid order records in the window."""
    feeds = Feeds(spark, base)
    orders = feeds.valid("order", with_detail=False, where=in_window("timestamp", seconds, as_of))
    return window_count(orders, seconds, as_of)


def diagnostic_window_keys(spark: SparkSession, base: str, seconds: int = DEFAULT_SECONDS,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Id of every valid diagnostic in the window, one row per record."""
    feeds = Feeds(spark, base)
    diags = feeds.valid("diagnostic", with_detail=False, where=in_window("timestamp", seconds, as_of))
    return window_keys(diags, seconds, as_of)


def diagnostic_window_count(spark: SparkSession, base: str, seconds: int = DEFAULT_SECONDS,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Number of valid diagnostic records in the window."""
    feeds = Feeds(spark, base)
    diags = feeds.valid("diagnostic", with_detail=False, where=in_window("timestamp", seconds, as_of))
    return window_count(diags, seconds, as_of)


def join_probe_stats(spark: SparkSession, base: str, seconds: int = DEFAULT_SECONDS,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders of the window, their diagnostics in the probe range: count, total and mean."""
    feeds = Feeds(spark, base)
    s = int(seconds)
    orders = feeds.valid("order", with_detail=False, where=in_window("timestamp", s, as_of))
    diags = feeds.valid("diagnostic", with_detail=False, where=between_seconds("timestamp", -2 * s, s, as_of))
    return probe_stats(orders, diags, s, as_of)
