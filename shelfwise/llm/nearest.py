"""Exact top-k search by inner product with a pivot table.

Every vector's distances to a set of pivots are kept beside it. By the triangle
inequality, the largest difference between a query's and a candidate's pivot
distances bounds their distance from below, and so their inner product from
above: 2 <q, x> = |q|^2 + |x|^2 - |q - x|^2. A query evaluates candidates in the
order of that bound and stops when the next bound is below its k-th best score.

The same holds for whole blocks. Vectors near the same pivot share a block, which
keeps the range of its distances to each pivot. A query's k-th best score within
a sample is a score that its results reach at least. A block of queries meets
only the blocks of candidates whose ranges leave room for such a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.vectors import matrix, usable

PIVOTS = 32
SAMPLE = 2_000               # vectors that give pivots and least scores; any sample gives right results
BLOCK = 4096                 # candidates in a block
QUERIES = 512                # queries in a block
STEP = 64                    # candidates evaluated between two looks at the bound
_PACKED = "ids binary, vectors binary, pivots binary, least binary, low array<double>, high array<double>, reach double"
_CELL = ["cell", "away", "vec_id"]


def choose_pivots(points: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Points far from each other: each next one is the farthest from those before."""
    if not len(points):
        return points
    chosen = [int(np.argmax((points ** 2).sum(axis=1)))]
    away = np.full(len(points), np.inf)
    while len(chosen) < min(count, len(points)):
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(np.argmax(away)))
    return points[chosen]


def _cells(pivots: np.ndarray, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = np.floor(scale * matrix(batch.column("embedding")))
                table = np.stack([np.linalg.norm(x - p, axis=1) for p in pivots])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table.argmin(axis=0).astype(np.int32)), pa.array(table.min(axis=0)), *batch.columns],
                    [*_CELL[:2], *batch.schema.names])
    return run


def least_scores(ids: np.ndarray, x: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """Each query's k-th best score within the sample, itself left out; -inf where the sample has fewer."""
    if len(sample) < k:
        return np.full(len(x), -np.inf)
    scores = x @ sample.T
    scores[ids[:, None] == sample_ids] = -np.inf
    return np.partition(scores, -k, axis=1)[:, -k]


def _pack(pivots: np.ndarray, scale: float, size: int, sample: tuple[np.ndarray, np.ndarray, int] | None = None):
    """Blocks of candidates or, with a sample (ids, vectors, k), of queries.

    A query q and a candidate x can score s only if |q - x|^2 <= |x|^2 + |q|^2 - 2 s.
    `reach` is the block's largest share of the right side.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                ids, x = part.column("vec_id").to_numpy(), np.floor(scale * matrix(part.column("embedding")))
                table = np.stack([np.linalg.norm(x - p, axis=1) for p in pivots])
                least = least_scores(ids, x, *sample) if sample else np.zeros(0)
                squares = (x ** 2).sum(axis=1)
                reach = squares - 2 * least if sample else squares
                reach = (reach + 1e-9 * squares + 1e-3).max()          # rounding never hides a block
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array([a.tobytes()], pa.binary()) for a in (ids, x, table, least)],
                     pa.array([table.min(axis=1)]), pa.array([table.max(axis=1)]), pa.array([reach])],
                    ["ids", "vectors", "pivots", "least", "low", "high", "reach"])
    return run


def _within_reach(pivots: int) -> Column:
    """Whether a block of candidates can hold one of the k best of a block of queries."""
    gaps = [gap for i in range(pivots) for gap in (F.col("q_low")[i] - F.col("high")[i], F.col("low")[i] - F.col("q_high")[i])]
    return F.pow(F.greatest(F.lit(0.0), F.lit(0.0), *gaps), F.lit(2.0)) <= F.col("reach") + F.col("q_reach")


def best_of_block(query: np.ndarray, query_pivots: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  squares: np.ndarray, pivots: np.ndarray, k: int, least: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of one query's k best candidates in a block, ties to the smaller id.

    Candidates that score below `least` may be left out.
    """
    apart = np.zeros(len(ids))
    for distance, pivot in zip(query_pivots, pivots):
        np.maximum(apart, np.abs(pivot - distance), out=apart)
    bound = (query @ query + squares - apart * apart) / 2
    bound += 1e-9 * (query @ query + squares) + 1e-6     # rounding never hides a candidate
    bound[own] = -np.inf
    order = np.argsort(-bound)
    places, scores, at = np.zeros(0, np.int64), np.zeros(0), 0
    while at < len(order) and bound[order[at]] > -np.inf and bound[order[at]] >= least:
        # Each look takes twice as many as the one before.
        new = order[at:at + max(STEP, at)]
        new = new[bound[new] > -np.inf]
        at += max(STEP, at)
        places = np.concatenate([places, new])
        scores = np.concatenate([scores, vectors[new] @ query])
        best = np.lexsort((ids[places], -scores))[:k]
        places, scores = places[best], scores[best]
        if len(scores) == k:
            least = max(least, scores[-1])
    return places, scores


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                ids, wanted = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                queries = np.frombuffer(row["q_vectors"]).reshape(len(wanted), -1)
                pivots = np.frombuffer(row["pivots"]).reshape(-1, len(ids))
                query_pivots = np.frombuffer(row["q_pivots"]).reshape(-1, len(wanted)).T
                squares = (vectors ** 2).sum(axis=1)
                found = [best_of_block(q, p, ids == i, ids, vectors, squares, pivots, k, least)
                         for q, p, i, least in zip(queries, query_pivots, wanted, np.frombuffer(row["q_least"]))]
                places = np.concatenate([p for p, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(wanted, [len(p) for p, _ in found])), pa.array(ids[places]),
                     pa.array(np.concatenate([s for _, s in found]).astype(np.int64))],
                    ["query_id", "vec_id", "score"])
    return run


def paired_blocks(rows: DataFrame, every: int, k: int, scale: float) -> DataFrame:
    """Blocks of queries beside each block of candidates that can hold one of their k best."""
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow().combine_chunks()
    sample_ids = sample["vec_id"].to_numpy()
    points = np.floor(scale * matrix(sample["embedding"].combine_chunks())) if len(sample) else np.zeros((0, 0))
    pivots = choose_pivots(points)
    placed = rows.mapInArrow(_cells(pivots, scale), "cell int, away double, vec_id long, embedding array<double>")

    def packed(part: DataFrame, *how) -> DataFrame:
        near = part.repartitionByRange(*_CELL).sortWithinPartitions(*_CELL)
        return near.select("vec_id", "embedding").mapInArrow(_pack(pivots, scale, *how), _PACKED)

    blocks = stored(packed(placed, BLOCK), "candidates")
    asked = stored(packed(placed.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"]),
                          QUERIES, (sample_ids, points, k)), "queries")
    # Blocks of queries go to blocks of candidates within reach; no pair of single rows is formed.
    asked = asked.select(*[F.col(c).alias(f"q_{c}") for c in asked.columns])
    return blocks.join(asked, _within_reach(len(pivots))).select(
        "ids", "vectors", "pivots", "q_ids", "q_vectors", "q_pivots", "q_least")


def top_inner_products(vectors: DataFrame, every: int = 100, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """For each row whose vec_id is divisible by `every`: the k best of all other vectors.

    Components x become floor(scale * x) and scores are exact integer inner
    products. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id, and fewer candidates than k give fewer rows. Vectors that
    are null, empty or hold a null or non-finite component take no part. A
    query's own vec_id is never its candidate. Rows that repeat a vec_id count
    once each as candidates. All vectors that take part have one length.
    """
    rows = stored(vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")), "vectors")
    pairs = paired_blocks(rows, every, k, scale)
    found = stored(pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long"), "matches")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
