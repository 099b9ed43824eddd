"""Whitening of vectors by spectral divide and conquer.

The covariance of all distinct vectors is summed in parallel; it is a small
matrix, whatever the number of vectors. Its unitary polar factor, after a shift,
has the eigenvalue 1 where the covariance lies above the shift and -1 below, so
it gives the projectors on both sides. Each side is a smaller problem of the
same kind, down to single components. The factor itself comes from the QDWH
iteration, which uses QR decompositions only and converges in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.vectors import matrix, usable

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The unitary polar factor of a symmetric matrix by dynamically weighted Halley steps."""
    n = len(a)
    x = a / np.linalg.norm(a)
    # A lower bound of the least singular value; one that is too low costs a step at most.
    try:
        low = min(1.0, max(_EPS, 1 / np.linalg.norm(np.linalg.inv(x))))
    except np.linalg.LinAlgError:
        low = _EPS
    for _ in range(50):                  # about six steps are enough, whatever the matrix
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        parts = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * parts[:n] @ parts[n:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (p + q * low ** 2) / (1 + r * low ** 2))
        moved, x = np.linalg.norm(new - x), new
        if moved <= np.cbrt(_EPS) and 1 - low <= 10 * _EPS:
            break
    return x


def _split(a: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Orthonormal bases of the invariant subspaces above and below `shift`, and what still couples them."""
    n = len(a)
    above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
    k = int(round(np.trace(above)))
    if not 0 < k < n:
        return None
    # The projector's range, and then all that is orthogonal to it.
    basis = np.linalg.qr(above @ np.random.default_rng(n).normal(size=(n, k)))[0]
    basis = np.linalg.qr(np.hstack([above @ basis, np.eye(n)]))[0]
    high, rest = basis[:, :k], basis[:, k:n]
    return high, rest, float(np.linalg.norm(rest.T @ a @ high))


def spectral_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    scale = np.linalg.norm(a)

    def divide(part: np.ndarray, basis: np.ndarray) -> list[tuple[float, np.ndarray]]:
        n = len(part)
        middle = np.trace(part) / n
        if n == 1 or np.linalg.norm(part - middle * np.eye(n)) <= 4 * n * _EPS * scale:
            return [(float(part[i, i]), basis[:, i]) for i in range(n)]    # one value: any basis will do
        best = None
        # The mean lies between the least and the greatest value. Where it meets one, others part the rest better.
        spread = np.linalg.norm(part - middle * np.eye(n)) / np.sqrt(n)
        for shift in (0.0, 0.31, -0.31, 0.07, -0.07, 0.67, -0.67):
            found = _split(part, middle + shift * spread)
            if found and (best is None or found[2] < best[2]):
                best = found
            if best and best[2] <= 4 * n * _EPS * scale:
                break
        if best is None:
            return [(float(part[i, i]), basis[:, i]) for i in range(n)]
        out = []
        for side in best[:2]:
            inner = side.T @ part @ side
            out += divide((inner + inner.T) / 2, basis @ side)
        return out

    found = sorted(divide((a + a.T) / 2, np.eye(len(a))), key=lambda x: -x[0])
    return np.array([v for v, _ in found]), np.stack([x for _, x in found], axis=1)


def _whole(scale: float):
    """Vectors as whole numbers, scaled and cut downwards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(scale * matrix(batch.column("embedding"))).astype(np.int64)
            ends = pa.array(np.arange(len(x) + 1) * (x.shape[1] if len(x) else 0), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(x.reshape(-1)))], ["x"])
    return run


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number and the sum of a task's vectors."""
    count, total = 0, None
    for batch in batches:
        x = matrix(batch.column("x")).astype(np.int64)
        if len(x):
            count, total = count + len(x), x.sum(axis=0) + (0 if total is None else total)
    if count:
        yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([total])], ["count", "total"])


def _moments(centre: np.ndarray):
    """The sum of outer products of centred vectors, a row for each row of the matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            x = matrix(batch.column("x")).reshape(-1, len(centre)) - centre
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], ["i", "row"])
    return run


def _projected(scale: float, sums: np.ndarray, count: int, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(scale * matrix(batch.column("embedding"))).reshape(-1, len(sums))
            white, whole = (x - sums / count) @ weights, x.astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((whole * whole).sum(axis=1)), pa.array(whole @ sums), pa.array(list(white), pa.list_(pa.float64()))],
                ["vec_id", "squares", "product", "white"])
    return run


def _white(centre: np.ndarray, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = (matrix(batch.column("x")).reshape(-1, len(centre)) - centre) @ weights
            yield pa.RecordBatch.from_arrays([pa.array(white[:, i]) for i in range(white.shape[1])],
                                             [f"w{i}" for i in range(white.shape[1])])
    return run


def whitened_vectors(vectors: DataFrame, components: int = 4, scale: float = 256.0) -> DataFrame:
    """Every vector on the first principal components, scaled to unit variance.

    Entries c become whole numbers floor(scale * c); below 2^31 in size, all
    sums are exact. The covariance counts each distinct vector once, so copies
    don't weigh. Returns a row for each vector and component (from 1, by falling
    variance; as many as the vectors have dimensions, if fewer):

    * vec_id, component, n (distinct vectors);
    * deviation decimal: the squared distance of n times the vector from the sum of all, exact;
    * whitened: the centred vector on the component, by its standard deviation;
    * explained: the component's share of all variance;
    * identity_error: how far the covariance of `whitened`, measured over the distinct vectors, is from the identity.

    A component without variance has null in `whitened`, and without any variance
    `explained` is null too. Vectors that are null, empty or hold a null or
    non-finite entry are left out. Rows that repeat a vec_id count each. All
    vectors must have one length. An empty table gives an empty result.
    """
    out = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
           "identity_error double")
    spark = vectors.sparkSession
    rows = vectors.where(usable("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"),
                                                    F.col("embedding").cast("array<double>").alias("embedding"))
    distinct = stored(rows.select("embedding").mapInArrow(_whole(scale), "x array<long>").distinct(), "distinct-vectors")
    sums = {r.i: (r.s, r.n) for r in distinct.mapInArrow(_sums, "count long, total array<long>")
            .select("count", F.posexplode("total").alias("i", "v")).groupBy("i")
            .agg(F.sum("v").alias("s"), F.sum("count").alias("n")).collect()}          # a row for each dimension
    if not sums:
        return spark.createDataFrame([], out)
    count, total = sums[0][1], np.array([sums[i][0] for i in range(len(sums))], np.int64)
    centre = total / count

    # A row for each entry of the matrix, however many tasks there are.
    entries = (distinct.mapInArrow(_moments(centre), "i int, row array<double>").select("i", F.posexplode("row").alias("j", "v"))
               .groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow())
    covariance = np.zeros((len(total), len(total)))
    covariance[entries["i"].to_numpy(), entries["j"].to_numpy()] = entries["v"].to_numpy() / count
    values, basis = spectral_components(covariance)

    kept = min(components, len(total))
    variance = float(np.trace(covariance))
    flat = values[:kept] <= len(total) * _EPS * max(values[0], 0.0)
    weights = basis[:, :kept] / np.sqrt(np.where(flat, np.inf, values[:kept]))
    error = None
    live = np.flatnonzero(~flat)
    if len(live):
        pairs = [(int(i), int(j)) for i in live for j in live if i <= j]
        white = distinct.mapInArrow(_white(centre, weights), ", ".join(f"w{i} double" for i in range(kept)))
        measured = white.agg(*[F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs]).first()
        error = max(abs(v - (i == j)) for v, (i, j) in zip(measured, pairs))

    n, s = F.lit(count).cast("decimal(19,0)"), F.lit(str(int(sum(int(x) ** 2 for x in total)))).cast("decimal(38,0)")
    deviation = (n * n * F.col("squares").cast("decimal(19,0)")).cast("decimal(38,0)") - (
        n * F.col("product").cast("decimal(19,0)") * 2).cast("decimal(38,0)") + s
    shares = F.array(*[F.lit(float(v) / variance if variance > 0 else None).cast("double") for v in values[:kept]])
    at = F.col("place")
    placed = (rows.mapInArrow(_projected(scale, total, count, weights), "vec_id long, squares long, product long, white array<double>")
              .select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("white").alias("place", "white")))
    return placed.select(
        "vec_id", (at + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation",
        F.when(~F.element_at(F.array(*[F.lit(bool(x)) for x in flat]), at + 1), F.col("white")).alias("whitened"),
        F.element_at(shares, at + 1).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
