"""Whitening of embeddings: rotated to their principal components and scaled to equal spread.

Entries are rounded to whole numbers, so that the scatter of all vectors is a sum of integers: exact, in
any order, on any number of machines. Its eigenvalues and components come from its exact characteristic
polynomial. Spark sums the scatter, finds the polynomial modulo each prime and the component of each
eigenvalue in tasks of their own, and projects all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm import exact_eigen
from fundlake.session import checkpoint_dir

#: An entry c becomes floor(SCALE * c) + SHIFT. Scaled entries beyond LARGEST count as that.
SCALE, SHIFT, LARGEST = 64, 1_000_000, 1 << 30
#: A long holds no greater deviation.
MOST = float(1 << 63) * (1 - 1e-9)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): vectors in whole numbers, without those that are null or hold null or non-finite entries."""
    infinite = float("inf")
    usable = F.coalesce(F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < infinite)), F.lit(False))
    scaled = lambda c: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), c.cast("double") * SCALE))
    return vectors.where(usable).select("vec_id", F.transform("embedding", lambda c: (F.floor(scaled(c)) + SHIFT).cast("int")).alias("x"))


def as_matrix(x: pa.Array) -> np.ndarray:
    """Equally long vectors as rows, less the shift."""
    return x.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(x), -1) - SHIFT


def scatter(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows in unlimited integers. Rows are split into two parts of 16 bits, whose products are exact in double precision."""
    total = np.zeros((rows.shape[1], rows.shape[1]), object)
    for i in range(0, len(rows), 1 << 20):
        low, high = (rows[i : i + (1 << 20)] & 0x7FFF).astype(float), (rows[i : i + (1 << 20)] >> 15).astype(float)
        ints = lambda m: m.astype(np.int64).astype(object)
        cross = ints(low.T @ high)
        total += ints(low.T @ low) + ((cross + cross.T) << 15) + (ints(high.T @ high) << 30)
    return total


def summed(fit: DataFrame, kind: str, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of a symmetric matrix, added up by Spark entry by entry."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + products(as_matrix(batch["x"]))
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_pydict({"i": i, "j": j, "v": [str(v) for v in total[i, j].tolist()]})

    entries = fit.mapInArrow(parts, "i long, j long, v string").groupBy("i", "j").agg(F.sum(F.col("v").cast(kind)).alias("v")).collect()
    size = max((e.i for e in entries), default=-1) + 1
    out = np.zeros((size, size), object)
    for e in entries:
        out[e.i, e.j] = out[e.j, e.i] = e.v
    return out


def principal_components(fit: DataFrame, matrix: np.ndarray, count: int) -> tuple[list[float], np.ndarray]:
    """The largest positive eigenvalues of an integer scatter matrix and their unit vectors as columns."""
    spark = fit.sparkSession
    modulo = exact_eigen.primes(exact_eigen.primes_needed(matrix))

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ps = batch["id"].to_pylist()
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "r": [exact_eigen.polynomial_modulo(matrix, modulo[i]).tolist() for i in ps]})

    found = spark.range(len(modulo)).mapInArrow(residues, "id long, r array<long>").collect()
    polynomial = exact_eigen.combine({modulo[f.id]: np.array(f.r) for f in found})
    roots = exact_eigen.largest_roots(polynomial, int(np.trace(matrix)), count)

    def components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch["id"].to_pylist():
                yield pa.RecordBatch.from_pydict({"id": [i], "v": [exact_eigen.null_space(matrix, roots[i]).T.ravel().tolist()]})

    spaces = spark.range(len(roots)).mapInArrow(components, "id long, v array<double>").orderBy("id").collect()
    values = [float(r) for r in roots for _ in range(r.times)]
    return values[:count], np.concatenate([np.array(s.v).reshape(-1, len(matrix)) for s in spaces])[:count].T


def whiten(vectors: DataFrame, count: int = 16) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding) and component, from 1 by falling eigenvalue, up to ``count``.

    The covariance is that of the n distinct vectors in whole numbers. whitened is the projection of the
    centred vector, over the root of the eigenvalue; explained is the eigenvalue's share of the trace;
    deviation is the squared distance from the mean, times n squared, exact (null where a long can't
    hold it); identity_error is the largest entry of the whitened vectors' covariance less the identity.

    Vectors that are null or hold null or non-finite entries are left out, and so are those of another
    length than most (the greater of two equally common). Directions without any spread are no
    components, so an empty table, or one vector in many copies, gives no rows. Repeated rows count
    once in the covariance and appear each in the result."""
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = whole_vectors(vectors)
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None or length.length < 1:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("x") == length.length)
    fit = rows.select("x").distinct().checkpoint()

    def with_ones(x: np.ndarray) -> np.ndarray:
        return np.append(np.ones((len(x), 1), x.dtype), x, axis=1)

    sums = np.vectorize(int, otypes=[object])(summed(fit, "decimal(38,0)", lambda x: scatter(with_ones(x))))
    n, total = sums[0, 0], sums[0, 1:]
    matrix = n * sums[1:, 1:] - total[:, None] * total
    if not any(np.diag(matrix)):
        return spark.createDataFrame([], schema)
    values, axes = principal_components(fit, matrix, count)
    scaled, sizes, trace = axes / np.sqrt(values), np.array(values), int(np.trace(matrix))
    n, total = np.int64(n), total.astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        z = with_ones((n * x - total) @ scaled)
        return z.T @ z

    spread = summed(fit, "double", products).astype(float) / n
    error = float(np.abs(spread[1:, 1:] - spread[0, 1:, None] * spread[0, 1:] - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = len(values)
            away = n * as_matrix(batch["x"]) - total
            fits = (away.astype(float) ** 2).sum(1) < MOST
            with np.errstate(over="ignore"):
                deviation = (away * away).sum(1)  # wraps on the way at most
            every = lambda v: np.repeat(v, k)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(every(np.arange(len(away))))), "component": pa.array(np.tile(np.arange(1, k + 1), len(away)), pa.int32()),
                "n": pa.array(np.full(k * len(away), n)), "deviation": pa.array(every(deviation), mask=every(~fits)), "whitened": (away @ scaled).ravel(),
                "explained": np.tile(sizes / trace, len(away)), "identity_error": np.full(k * len(away), error)})

    return rows.mapInArrow(project, schema)
