"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are projected on their leading principal directions and sorted by
the grid cells, one epsilon wide, that they fall into. The sequence is cut into
blocks. Starting from whole sequences, pairs of intervals are split again and
again, and a pair whose bounding boxes are more than epsilon apart is dropped:
projections only shorten distances, so it holds no link. What remains are pairs
of blocks, compared as matrices. A block pair reports how many links each vector
has and enough of them to keep its groups connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.storage import stored
from shelfwise.llm.vectors import matrix, usable

BLOCK = 1024                 # vectors compared at a time
SPLIT = 16                   # parts into which an interval of blocks is split
DIRECTIONS = 6               # leading principal directions of the grid
SAMPLE = 10_000              # vectors from which the directions are taken; any directions give right results


def _directions(vectors: DataFrame) -> np.ndarray:
    """The leading principal directions of a bounded sample of unit vectors."""
    rows = vectors.select("unit").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()["unit"]
    points = matrix(rows.combine_chunks()) if len(rows) else np.zeros((1, DIRECTIONS))
    _, _, found = np.linalg.svd(points - points.mean(axis=0), full_matrices=False)
    return found[:DIRECTIONS]


def _cells(directions: np.ndarray, epsilon: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                at = matrix(batch.column("unit")) @ directions.T
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in ("vec_id", "label", "copies", "embedding")],
                     pa.array(list(np.floor(at / epsilon).astype(np.int64)), pa.list_(pa.int64())),
                     pa.array(list(at), pa.list_(pa.float64()))],
                    ["vec_id", "label", "copies", "embedding", "cell", "place"])
    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs rows sorted by label and cell; a block holds one label."""
    number = (TaskContext.get().partitionId()) << 32
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(labels[1:] != labels[:-1]) + 1
        bounds = np.unique(np.concatenate([cuts, np.arange(0, len(batch), BLOCK), [len(batch)]]))
        for a, b in zip(bounds[:-1], bounds[1:]):
            part, number = batch.slice(a, b - a), number + 1
            place = matrix(part.column("place"))
            yield pa.RecordBatch.from_pylist([{
                "block": int(number), "label": int(labels[a]),
                "low": place.min(axis=0).tolist(), "high": place.max(axis=0).tolist(),
                "ids": part.column("vec_id").to_numpy().tobytes(),
                "copies": part.column("copies").to_numpy().tobytes(),
                "vectors": matrix(part.column("embedding")).tobytes()}], schema=_BLOCK_SCHEMA)


_BLOCK_SCHEMA = pa.schema([("block", pa.int64()), ("label", pa.int64()), ("low", pa.list_(pa.float64())),
                           ("high", pa.list_(pa.float64())), ("ids", pa.binary()), ("copies", pa.binary()),
                           ("vectors", pa.binary())])


def _local_groups(linked: np.ndarray) -> np.ndarray:
    """For each row, then each column, of a link matrix: the number of its group."""
    rows, columns = np.nonzero(linked)
    columns = columns + linked.shape[0]
    group = np.arange(sum(linked.shape))
    while True:
        low = np.minimum(group[rows], group[columns])
        new = group.copy()
        np.minimum.at(new, group[rows], low)
        np.minimum.at(new, group[columns], low)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                ids_a, ids_b = (np.frombuffer(row[k], np.int64) for k in ("a_ids", "b_ids"))
                n_a, n_b = (np.frombuffer(row[k], np.int64) for k in ("a_copies", "b_copies"))
                a = np.frombuffer(row["a_vectors"]).reshape(len(ids_a), -1)
                b = np.frombuffer(row["b_vectors"]).reshape(len(ids_b), -1)
                norms = np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)
                linked = a @ b.T / norms >= threshold
                same = row["a"] == row["b"]
                if same:
                    np.fill_diagonal(linked, False)
                group = _local_groups(linked)
                ids = np.concatenate([ids_a, ids_b])
                links = np.concatenate([linked @ n_b, np.zeros(len(ids_b), np.int64) if same else linked.T @ n_a])
                least = ids.copy()                   # of each group, held at the place of its first member
                np.minimum.at(least, group, ids)
                some = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(links[some]), pa.array(least[group[some]])],
                    ["vec_id", "links", "other"])
    return run


def _apart(directions: int) -> Column:
    """The squared distance between the boxes of two intervals."""
    gaps = [F.greatest(F.lit(0.0), F.col(f"a_low{i}") - F.col(f"b_high{i}"), F.col(f"b_low{i}") - F.col(f"a_high{i}"))
            for i in range(directions)]
    return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])


def _near_blocks(blocks: DataFrame, directions: int, epsilon: float) -> DataFrame:
    """(a, b) for the pairs of blocks that may hold links, from whole sequences down."""
    box = [*[F.col("low")[i].alias(f"low{i}") for i in range(directions)],
           *[F.col("high")[i].alias(f"high{i}") for i in range(directions)]]
    order = F.row_number().over(Window.partitionBy("label").orderBy("block")) - 1
    leaves = stored(blocks.select("label", "block", order.cast("long").alias("node"), *box), "intervals")
    last = leaves.agg(F.max("node")).first()[0] or 0
    levels = [leaves.drop("block")]
    while last >= SPLIT:
        last //= SPLIT
        levels.append(levels[-1].groupBy("label", F.floor(F.col("node") / SPLIT).alias("node")).agg(
            *[F.min(f"low{i}").alias(f"low{i}") for i in range(directions)],
            *[F.max(f"high{i}").alias(f"high{i}") for i in range(directions)]))

    def side(nodes: DataFrame, name: str) -> DataFrame:
        return nodes.select("label", *[F.col(c).alias(f"{name}_{c}") for c in nodes.columns if c != "label"])

    near = (F.col("a_node") <= F.col("b_node")) & (_apart(directions) <= epsilon * epsilon + 1e-9)
    pairs = side(levels[-1], "a").join(side(levels[-1], "b"), "label").where(near).select("label", "a_node", "b_node")
    for nodes in reversed(levels[:-1]):
        parents = pairs.select("label", F.col("a_node").alias("a_up"), F.col("b_node").alias("b_up"))
        pairs = (parents
                 .join(side(nodes, "a").withColumn("a_up", F.floor(F.col("a_node") / SPLIT)), ["label", "a_up"])
                 .join(side(nodes, "b").withColumn("b_up", F.floor(F.col("b_node") / SPLIT)), ["label", "b_up"])
                 .where(near).select("label", "a_node", "b_node"))
    names = leaves.select("label", "node", "block")
    return (pairs.join(names.toDF("label", "a_node", "a"), ["label", "a_node"])
            .join(names.toDF("label", "b_node", "b"), ["label", "b_node"]).select("a", "b"))


def vector_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Groups of vectors of one label whose cosine is at least `threshold`.

    Takes vec_id, embedding (all of one length) and label. Returns for each row:
    vec_id, n_links (other rows linked directly), component_id (least vec_id
    reachable by links, itself included) and kept (vec_id = component_id).
    Vectors that are null, zero, empty or hold a null or non-finite component,
    and those without a label, link with nothing. Repeated rows are vectors that
    link with each other.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    valid = rows.where(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).where(norm > 0)
    # Equal vectors are one: a group of copies costs as much as a single vector.
    classes = stored(valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
                     "vectors").withColumn("norm", norm).withColumn("unit", F.transform("embedding", lambda x: x / F.col("norm")))
    epsilon = float(np.sqrt(2 - 2 * threshold))
    directions = _directions(classes)
    placed = classes.select("vec_id", "label", "copies", "embedding", "unit").mapInArrow(
        _cells(directions, epsilon),
        "vec_id long, label long, copies long, embedding array<double>, cell array<long>, place array<double>")
    grid_order = ["label", "cell", "vec_id"]
    blocks = stored(placed.repartitionByRange(*grid_order).sortWithinPartitions(*grid_order).mapInArrow(
        _blocks, "block long, label long, low array<double>, high array<double>, ids binary, copies binary, vectors binary"),
        "blocks")

    def side(name: str) -> DataFrame:
        return blocks.select(F.col("block").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("ids", "copies", "vectors")])

    found = stored(_near_blocks(blocks, len(directions), epsilon).join(side("a"), "a").join(side("b"), "b")
                   .mapInArrow(_compare(threshold), "vec_id long, links long, other long"), "vector-links")
    roots = connected_components(found.select("vec_id", "other"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    named = (classes.select("label", "embedding", "vec_id", "copies").join(links, "vec_id", "left")
             .join(roots, F.col("vec_id") == F.col("node"), "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "vec_id").alias("root")))
    component = F.coalesce("root", "vec_id")
    return rows.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
