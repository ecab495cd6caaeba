"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are rounded down to 64ths, so that sums are exact and equal vectors count once.
Means and covariances come from sums that tasks add up; the components are found from
the covariance alone (``polar_eigen``) and sent to all tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.polar_eigen import EPS, leading_components
from tablescope.llm.storage import fresh_folder

#: Entries are 64ths, moved up so that they are positive.
STEP, SHIFT = 64, 1_000_000
#: Vectors with larger entries have no exact sums.
LARGEST = 2.0**40


def _grid(vectors: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """Rows with a usable vector, and those vectors as whole numbers in bytes."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    usable = sizes > 0
    usable[row[~(np.abs(flat) < LARGEST)]] = False  # null entries are NaN here
    whole = (np.floor(STEP * np.where(usable[row], flat, 0)).astype(np.int64) + SHIFT).tobytes()
    ends = 8 * np.cumsum(sizes)
    return np.flatnonzero(usable), [whole[ends[i] - 8 * sizes[i] : ends[i]] for i in np.flatnonzero(usable).tolist()]


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors stored as bytes, as rows of a matrix."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.int64).reshape(len(rows), -1) if rows else np.zeros((0, 0), np.int64)


def _totals(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of the array that part makes of a batch; its size depends on the dimensions only."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch["x"])).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = fit.select("x").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([x["value"] for x in sums.orderBy("place").collect()])


def whiten(vectors: DataFrame, id_column: str, vector_column: str, components: int = 16) -> DataFrame:
    """Project vectors on the leading components of their covariance, each scaled to variance 1.

    Other columns are ignored.  Rows whose vector is null, empty or holds null or
    non-finite entries (or such beyond 2^40) are left out, as are vectors that don't have
    the commonest number of dimensions (the larger one of equally common).  Every other
    row, also with a null or repeated id, gives a row for each component:
    the id, component (from 1, by falling variance), n (distinct vectors), deviation
    (sum over dimensions of (n * x - sum)^2, an error beyond 64 bits), whitened, explained
    (share of the variance) and identity_error (largest difference between the covariance
    of the whitened distinct vectors and the identity).  Components without variance are
    left out, so that equal vectors alone, or no vectors, give no rows.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[id_column].dataType.simpleString()

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = _grid(batch[vector_column])
            yield pa.RecordBatch.from_arrays([batch[id_column].take(pa.array(rows)), pa.array(whole, pa.binary())], ["id", "x"])

    stored = vectors.select(id_column, vector_column).mapInArrow(store, f"id {id_type}, x binary")
    path = fresh_folder(spark, "vectors")
    stored.select("x").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    sizes = fit.groupBy(F.octet_length("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    n = sizes["count"] if sizes else 0
    same_size = F.octet_length("x") == size
    fit, stored = fit.where(same_size), stored.where(same_size)

    sums = _totals(fit, lambda x: x.sum(axis=0), "long")

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    dimensions = size // 8
    covariance = _totals(fit, lambda x: centred(x).T @ centred(x), "double").reshape(dimensions, dimensions) / max(n, 1)
    values, axes = leading_components(covariance, components)
    spread = float(np.trace(covariance))
    real = values > dimensions * EPS * spread
    values, axes = values[real], axes[:, real]
    scaled = axes / np.sqrt(values)
    k = len(values)
    error = 0.0
    if k:
        own = _totals(fit, lambda x: (centred(x) @ scaled).T @ (centred(x) @ scaled), "double").reshape(k, k) / n
        error = float(np.abs(own - np.eye(k)).max())
    explained = values / spread if k else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            moved = n * _matrix(batch["x"]) - sums
            if (np.square(moved.astype(float)).sum(axis=1) > 9e18).any():
                raise OverflowError("deviations of these vectors don't fit into 64 bits")
            m = len(moved)
            columns = [
                batch["id"].take(pa.array(np.repeat(np.arange(m), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, n)),
                pa.array(np.repeat(np.square(moved).sum(axis=1), k)),
                pa.array((moved / n @ scaled).ravel()),
                pa.array(np.tile(explained, m)),
                pa.array(np.full(m * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    schema = f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return stored.mapInArrow(project, schema).withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 leading whitened components of every stored embedding."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
