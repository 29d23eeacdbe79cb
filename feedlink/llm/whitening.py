"""Whitening of embeddings: uncorrelated components of unit variance.

The principal components of the centred rows come from their QR decomposition. It is
computed by shifted CholeskyQR: the Gram matrix of all rows is summed over the tasks and
factored on the driver, and the rows are multiplied by the inverse factor through a triangular
solve. The first factor is shifted away from singularity, so the rows come out
nearly orthogonal; further passes over the rows correct that to machine precision. The
product of the factors is the R of the whole matrix, and its singular vectors are the
components. Unlike the eigenvectors of one Gram matrix they don't lose half of the digits
of small components.

Only matrices of dimension x dimension leave the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# After the shifted pass, two more reach machine precision.
PASSES = 3
# Components with a smaller share of the largest deviation are rounding noise.
LEAST_DEVIATION = 1e-9


@dataclass
class Whitening:
    """What turns a row into its components."""

    n: int                   # rows that it was fitted on
    sums: np.ndarray         # of their entries, per dimension
    components: np.ndarray   # one row per component, by falling variance
    variances: np.ndarray
    total_variance: float

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.n) @ (self.components.T / np.sqrt(self.variances))


def rows_of(batch: pa.RecordBatch, column: str) -> np.ndarray:
    vectors = batch.column(column)
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def summed(vectors: DataFrame, part) -> np.ndarray:
    """The sum of ``part(rows)`` over all rows of ``vectors(vector)``, an array of fixed size, flattened."""
    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(rows_of(batch, "vector")).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["part"])

    parts = vectors.select("vector").mapInArrow(add, "part array<double>").select(F.posexplode("part").alias("at", "value"))
    sums = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")
    return sums["value"].to_numpy()


def orthogonalised(rows: np.ndarray, factors: list) -> np.ndarray:
    """``rows`` times the inverses of the triangular factors, one after the other."""
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def fit_whitening(vectors: DataFrame, most: int | None = None) -> Whitening | None:
    """Fit on all rows of ``vectors(vector)``, arrays of doubles of one length without nulls.

    Up to ``most`` components are kept. Directions without variance have none, so
    equal rows or fewer rows than dimensions give fewer components. None without rows.
    """
    n = vectors.count()
    if not n:
        return None
    sums = summed(vectors, lambda rows: rows.sum(axis=0))
    mean, size, factors, whole = sums / n, len(sums), [], np.eye(len(sums))
    for number in range(PASSES):
        done = list(factors)

        def gram(rows):
            q = orthogonalised(rows - mean, done)
            return q.T @ q

        squares = summed(vectors, gram).reshape(size, size)
        if not number:
            total = np.trace(squares)
            if total == 0:
                return Whitening(n, sums, np.zeros((0, size)), np.zeros(0), 0.0)
        shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.trace(squares)
        # Without variance in some direction the matrix stays singular and needs the shift again.
        if number and np.linalg.eigvalsh(squares)[0] > 0.5:
            shift = 0
        factors.append(np.linalg.cholesky(squares + shift * np.eye(size)).T)
        whole = factors[-1] @ whole
    _, deviations, components = np.linalg.svd(whole)
    kept = min(np.count_nonzero(deviations > LEAST_DEVIATION * deviations[0]), size if most is None else most)
    return Whitening(n, sums, components[:kept], deviations[:kept] ** 2 / n, float(np.sum(deviations ** 2) / n))


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """The largest entry by which the covariance of the whitened rows differs from the identity."""
    if not len(whitening.components):
        return 0.0
    found = summed(vectors, lambda rows: (w := whitening(rows)).T @ w).reshape(len(whitening.components), -1)
    return float(np.abs(found / whitening.n - np.eye(len(found))).max())


def with_whitened(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """``vectors(id, vector)`` with the components of each row in ``whitened``, an array of doubles."""
    shared = vectors.sparkSession.sparkContext.broadcast(whitening)

    def judge(batches):
        for batch in batches:
            if batch.num_rows:
                found = shared.value(rows_of(batch, "vector"))
                offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("vector"), pa.ListArray.from_arrays(offsets, found.ravel())],
                    names=["id", "vector", "whitened"])

    fields = f"id {vectors.schema['id'].dataType.simpleString()}, vector array<double>, whitened array<double>"
    return vectors.select("id", "vector").mapInArrow(judge, fields)


def clean_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, vector`` (doubles) of the rows whose vector has only finite entries.

    Null vectors and vectors with null, infinite or undefined entries are left out, and so are
    those of another length than most. Repeated rows stay.
    """
    rows = table.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = rows.where("vector is not null and size(vector) > 0 and forall(vector, v -> v is not null and abs(v) < double('infinity'))")
    common = finite.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return finite.where(F.size("vector") == (common["size"] if common else 0))
