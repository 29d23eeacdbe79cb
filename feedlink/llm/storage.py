"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlink.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    This cuts the lineage, so that a lost executor costs at most one stage, and
    gives later joins the true size of the table.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``table``, a stored one with a few narrow columns, marked for broadcasting if its row count allows.

    A larger one is left to a shuffled join.
    """
    return F.broadcast(table) if table.count() <= most_rows else table
