"""Judgements on text, added to its rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INPUT = "annotate input"


def annotated(docs: DataFrame, name: str, fields: str, prepare: Callable[[], Callable], keep=None,
              **inputs: Column) -> DataFrame:
    """``docs`` with a struct column ``name`` that holds ``fields`` (a DDL string).

    ``prepare`` runs once per task and returns a function from a record batch
    with a string column ``text`` to one array per field. ``keep`` names the columns
    to return; by default all. ``inputs`` are further columns for that function
    alone. The judgements stay in one struct, so they cannot
    clash with columns of the table; an older column called ``name`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != name and (keep is None or f.name in keep)]
    record = T.StructType.fromDDL(fields)
    schema = T.StructType([*kept, T.StructField(name, record)])
    columns, parts = [f.name for f in kept], record.names

    def inputs_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(batch.column(INPUT))

    def judge(batches):
        judged = prepare()
        for batch in batches:
            if batch.num_rows:
                arrays = [a if isinstance(a, (pa.Array, pa.ChunkedArray)) else pa.array(a) for a in judged(inputs_of(batch))]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in columns), pa.StructArray.from_arrays(arrays, parts)],
                    names=[*columns, name])

    packed = docs.select(*columns, F.struct(F.col("text").cast("string").alias("text"), *(
        c.alias(n) for n, c in inputs.items())).alias(INPUT))
    return packed.mapInArrow(judge, schema)
