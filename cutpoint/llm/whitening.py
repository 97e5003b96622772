"""Whitened principal components of embeddings, by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix A.  Each pass over them sums
a Gram matrix on the executors, factorises it, and solves the rows against the
triangular factor, which brings their columns closer to orthonormal.  The first
factor is shifted, so that it exists even if dimensions depend on each other.
The product R of the factors satisfies A = QR with orthonormal Q, so the
singular values and vectors of the small matrix R are those of A.  This keeps
the accuracy that a covariance matrix, which squares them, would lose.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutpoint.sources.shared import shared_dir

#: Passes that orthogonalise: the first shifted, two more for full precision.
PASSES = 3


@dataclass(frozen=True)
class Whitening:
    """Mean and components of ``n`` vectors; ``variance[i]`` belongs to the unit vector ``directions[i]``."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variance: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.n, self.sums)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.directions / np.sqrt(self.variance)[:, None]).T


def fixed_point(embeddings: DataFrame, steps: int = 1024, offset: int = 100_000) -> DataFrame:
    """(vec_id, vector): each entry as the whole number floor(steps * entry) + offset, so that sums are exact.

    ``embeddings`` needs vec_id and embedding; other columns are ignored.
    Leaves out vectors that are missing, empty, or hold a missing, infinite or
    not-a-number entry, and those of another length than the most common one
    (of equally common lengths, the greatest).
    """
    usable = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = usable.where("size(vector) > 0 and forall(vector, c -> c is not null and abs(c) < double('infinity'))")
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    whole = F.transform("vector", lambda c: F.floor(c * steps) + F.lit(offset).cast("long"))
    return usable.where(F.size("vector") == (lengths["length"] if lengths else 0)).select("vec_id", whole.alias("vector"))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean; the mean's whole part is taken off exactly before its fraction."""
    return (vectors - sums // n) - (sums % n) / n


def _solve(rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """The Q of rows = Q r, column by column, for an upper triangular r."""
    q = np.empty_like(rows)
    for j in range(r.shape[1]):
        q[:, j] = (rows[:, j] - q[:, :j] @ r[:j, j]) / r[j, j]
    return q


def _gram(vectors: DataFrame, width: int, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of ``rows_of`` all vectors: width x width numbers per task, added up before they reach the driver."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                rows = rows_of(_rows(batch))
                gram += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(gram.ravel())], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(partial, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    gram = np.zeros(width * width)
    for cell, value in cells:
        gram[cell] = value
    return gram.reshape(width, width)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular r with r'r = gram + shift; the shift grows from rounding size until the factor exists."""
    smallest = 11 * len(gram) * np.finfo(float).eps * max(np.trace(gram), np.finfo(float).tiny)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * smallest * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(1.0, 10 * shift)


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Mean and leading components of ``vectors`` (see :func:`fixed_point`), or None if they do not vary.

    Directions without variance are left out, so fewer than ``components`` may
    come back.  Each direction's largest entry is positive.
    """
    cells = vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x"), F.count("x")).orderBy("at").collect()
    if not cells:
        return None
    sums, n, width = np.array([c[1] for c in cells]), cells[0][2], len(cells)
    factors: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        rows = _centred(rows, n, sums)
        for r in factors:
            rows = _solve(rows, r)
        return rows

    r = np.eye(width)
    for i in range(PASSES):
        gram = _gram(vectors, width, orthogonalised)
        if not gram.any():
            return None
        factors.append(_factor(gram, 1.0 if i == 0 else 0.0))
        r = factors[-1] @ r
    _, singular, directions = np.linalg.svd(r)
    varied = np.flatnonzero(singular > singular[0] * width * 1e-14)[:components]
    directions = directions[varied]
    directions *= np.sign(directions[np.arange(len(varied)), np.abs(directions).argmax(1)])[:, None]
    return Whitening(n, sums, directions, singular[varied] ** 2 / n, float((singular**2).sum() / n))


def _squares(whole: np.ndarray) -> list[int]:
    """Exact sum of squares of each row."""
    if whole.size and whole.shape[1] * int(np.abs(whole).max()) ** 2 >= 1 << 63:
        whole = whole.astype(object)
    return (whole * whole).sum(1).tolist()


def whiten_embeddings(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Project every vector of ``embeddings`` on the leading principal components, scaled to unit variance.

    Returns one row per usable vector (see :func:`fixed_point`) and component:
    vec_id, component (from 1, by falling variance), n (vectors fitted on),
    deviation (n squared times the vector's squared distance from the mean,
    exact), whitened, explained (the component's share of the variance), and
    identity_error (how far the covariance of all whitened values is from the
    identity at most).  Repeated rows count as vectors of their own.  Tables
    without usable vectors, or with equal ones only, give no rows.
    """
    spark = embeddings.sparkSession
    folder = shared_dir(spark, "vectors")
    whole = fixed_point(embeddings)
    whole.write.parquet(folder)
    vectors = spark.read.schema(whole.schema).parquet(folder)
    schema = f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = fit_whitening(vectors, components)
    if model is None:
        return spark.createDataFrame([], schema)
    k = len(model.variance)
    error = float(np.abs(_gram(vectors, k, model.whiten) / model.n - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, each = _rows(batch), np.repeat(np.arange(batch.num_rows), k)
            deviation = pa.array(_squares(model.n * rows - model.sums), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(each), model.n)),
                deviation.take(pa.array(each)),
                pa.array(model.whiten(rows).ravel()),
                pa.array(np.tile(model.variance / model.total_variance, batch.num_rows)),
                pa.array(np.full(len(each), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)
