"""Near-duplicate documents by shingle similarity.

Fast similarity sketches put similar texts into common buckets, whole shingle
sets confirm the links, and connected components form the groups.

* Texts with equal shingle sets are one class from the start, so thousands of
  exact copies cost one comparison.
* In each bucket one member, a different one in each band, is compared with all
  others. That joins nearly every group with few comparisons.
* Buckets in which separate groups remain are then searched in full, across
  groups only. Blocks of members meet as matrices of sketches, and only pairs
  whose sketches leave a link possible are written out, each once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import shingles
from shelfwise.llm.components import connected_components
from shelfwise.llm.segments import release_memory
from shelfwise.llm.storage import numbered_columns, stored

# 32 bands of 4 coordinates miss a pair of similarity 0.8 with a chance of 5e-8.
BANDS, ROWS = 32, 4
# Sketches have more coordinates than the bands use, for close estimates: their standard
# error at similarity 0.8 is 0.018, and pairs four errors below the threshold are ruled out.
# Of links exactly at the threshold that loses 3 in 100,000, of all others next to none.
SKETCH = 512
ERRORS = 4
CHUNK = 256                      # members of a bucket in a block, about
SALTS = 64                       # parts into which the copies of a text are dealt


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """A key for each band of each sketch; equal keys mean equal coordinates."""
    parts = sketch[:, :BANDS * ROWS].reshape(len(sketch), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(ROWS):
        keys = shingles.mix(keys + parts[:, :, i])
    return keys


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in shingles.text_slices(batch.column("text")):
                sets, counts = shingles.shingle_sets(data, offsets, words)
                owner = np.repeat(np.arange(len(counts)), counts)
                total = np.zeros(len(counts), np.uint64)
                np.add.at(total, owner, shingles.mix(sets + np.uint64(1)))
                sketch = shingles.similarity_sketches(sets, counts, SKETCH)
                keys = band_keys(sketch)
                short = shingles.mix(sketch).astype(np.uint16)
                bands = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(np.where(counts > 0, BANDS, 0))), pa.int32()),
                    _signed(keys[counts > 0].reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], batch.column("text_hash")[first:end],
                     pa.array(shingles.mix(total + counts.astype(np.uint64)).view(np.int64), mask=counts == 0),
                     pa.array(counts.astype(np.int64)), bands, pa.array([x.tobytes() for x in short], pa.binary())],
                    ["doc_id", "text_hash", "set_id", "n_shingles", "bands", "sketch"])
        release_memory()
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in shingles.text_slices(batch.column("text")):
                sets, counts = shingles.shingle_sets(data, offsets, words)
                ends = np.append(0, np.cumsum(counts)) * 8
                raw = sets.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("set_id")[first:end],
                     pa.array([raw[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["set_id", "shingles"])
    return run


def _similar(percent: int):
    def sizes(column: pa.Array) -> np.ndarray:
        return np.array([len(x) // 8 for x in column.to_pylist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                n, m = sizes(batch.column("a_set")), sizes(batch.column("b_set"))
                hashes = np.frombuffer(b"".join(batch.column("a_set").to_pylist()
                                                + batch.column("b_set").to_pylist()), np.uint64)
                pair = np.concatenate([np.repeat(np.arange(len(n)), n), np.repeat(np.arange(len(m)), m)])
                keys = np.sort(hashes | pair.astype(np.uint64) << np.uint64(shingles.SHINGLE_BITS))
                twice = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(shingles.SHINGLE_BITS)
                common = np.bincount(twice.astype(np.int64), minlength=len(n))
                linked = pa.array(100 * common >= percent * (n + m - common))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a").filter(linked), batch.column("b").filter(linked)], ["a", "b"])
        release_memory()
    return run


class _Members:
    """A column of member lists as flat arrays."""

    def __init__(self, column: pa.Array):
        self.ends = np.append(0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False)))
        flat = column.flatten()
        self.ids, self.roots = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("set_id", "root"))
        self.hub = flat.field("is_hub").to_numpy(zero_copy_only=False)
        self.bands = flat.field("bands").flatten().to_numpy().reshape(-1, BANDS)
        self.sketch = np.frombuffer(b"".join(flat.field("sketch").to_pylist()), np.uint16).reshape(-1, SKETCH)

    def row(self, i: int) -> slice:
        return slice(self.ends[i], self.ends[i + 1])


def _possible(percent: int):
    """Pairs across groups that may be links, each in the first band that both members share."""
    share = percent / 100
    least = SKETCH * (share - ERRORS * (share * (1 - share) / SKETCH) ** 0.5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _Members(batch.column("others")), _Members(batch.column("members"))
            band, main = (batch.column(c).to_numpy() for c in ("band", "main"))
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i in range(len(batch)):
                x, y = a.row(i), b.row(i)
                open_pair = ((a.roots[x][:, None] != b.roots[y]) & ~a.hub[x][:, None] & ~b.hub[y]
                             & ((b.roots[y] == main[i]) | (a.ids[x][:, None] < b.ids[y])))
                m, n = np.nonzero(open_pair)
                for start in range(0, len(m), 1 << 14):
                    p, q = x.start + m[start:start + (1 << 14)], y.start + n[start:start + (1 << 14)]
                    near = (a.sketch[p] == b.sketch[q]).sum(axis=1) >= least
                    p, q = p[near], q[near]
                    first = (a.bands[p] == b.bands[q]).argmax(axis=1)
                    here = a.bands[p, first] == band[i]
                    left.append(a.ids[p[here]])
                    right.append(b.ids[q[here]])
            left, right = np.concatenate(left), np.concatenate(right)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(left, right)), pa.array(np.maximum(left, right))], ["a", "b"])
        release_memory()
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("b_set"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(_similar(percent), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by 100 * shared >= percent * all of their distinct shingles.

    Takes columns doc_id and text; others are ignored. Returns a row for each
    row of `docs`: doc_id, n_shingles (distinct shingles), component_id (least
    doc_id reachable by links), kept (doc_id = component_id) and text_hash
    (xxhash64 of the text, to tell rows of one doc_id apart). Words are runs of
    characters other than ASCII white space, with A-Z as a-z. A null text, or
    one without words, has no shingles and no links. Rows that repeat a doc_id
    are separate documents and carry the same id; a null doc_id is never a
    component_id unless no member has an id, and is then kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    rows = stored(docs.mapInArrow(
        _signatures(words), "doc_id long, text_hash long, set_id long, n_shingles long, bands array<long>, sketch binary"),
        "sketches")

    # Equal texts become one row here, before tasks deal them out again, however many copies there are.
    salt = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SALTS)).cast("int")
    classes = stored(rows.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("r"), F.first("bands").alias("bands"), F.collect_set(salt).alias("salts")), "classes")

    entries = classes.select("set_id", F.explode("bands").alias("band"))
    order = F.xxhash64("set_id", "band")      # another hub in each band
    hubs = (entries.groupBy("band")
            .agg(F.min(F.struct(order.alias("o"), "set_id")).alias("hub"), F.min("set_id").alias("low"),
                 F.max("set_id").alias("high"))
            .where("low != high").select("band", F.col("hub.set_id").alias("hub")))
    shared = stored(entries.join(hubs, "band").groupBy("band", "set_id").agg(F.min("hub").alias("hub")), "buckets")

    chosen = (classes.join(shared.select("set_id").distinct(), "set_id", "left_semi")
              .select("set_id", F.col("r.doc_id").alias("rep_id"), F.col("r.text_hash").alias("rep_hash")))
    sets = stored(docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("rep_id")) & (F.col("text_hash") == F.col("rep_hash")))
                  .select("set_id", "text").mapInArrow(_sets(words), "set_id long, shingles binary"), "shingles")

    def pair(x: str, y: str):
        return F.least(x, y).alias("a"), F.greatest(x, y).alias("b")

    tried = shared.where("set_id != hub").select(*pair("set_id", "hub")).distinct()
    links = stored(_confirmed(tried, sets, percent), "links")
    roots = connected_components(links)

    # Buckets that still hold several groups: all outside the largest group meet all others.
    member = shared.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "band", "set_id", "hub", F.coalesce("root", "set_id").alias("root"))
    groups = member.groupBy("band", "root").agg(F.count("*").alias("n"))
    largest = (groups.groupBy("band").agg(F.max(F.struct("n", "root")).alias("most"), F.count("*").alias("k"),
                                          F.sum("n").alias("size"))
               .where("k > 1 and size > 2")
               .select("band", F.col("most.root").alias("main"), F.ceil(F.col("size") / CHUNK).alias("chunks")))
    # A repeated row has the sketch of the row that it repeats.
    sketches = (rows.join(chosen.drop("set_id"), F.col("doc_id").eqNullSafe(F.col("rep_id")) & (F.col("text_hash") == F.col("rep_hash")))
                .select("set_id", "bands", "sketch").dropDuplicates(["set_id"]))
    member = stored(member.join(largest, "band").join(sketches, "set_id").select(
        "band", "main", F.pmod(F.xxhash64("set_id"), "chunks").alias("chunk"),
        F.struct("set_id", "root", (F.col("set_id") == F.col("hub")).alias("is_hub"), "bands", "sketch").alias("m")), "members")

    def blocks(members: DataFrame, name: str) -> DataFrame:
        return members.groupBy("band", "main", "chunk").agg(F.collect_list("m").alias(name)).drop("chunk")

    rest = (blocks(member.where("m.root != main"), "others").join(blocks(member, "members").drop("main"), "band")
            .mapInArrow(_possible(percent), "a long, b long").distinct())
    more = stored(_confirmed(rest, sets, percent), "links")
    if more.head(1):
        roots = connected_components(links.unionByName(more))

    named = (classes.join(roots, F.col("set_id") == F.col("node"), "left")
             .select("set_id", "salts", F.col("r.doc_id").alias("low"), F.coalesce("root", "set_id").alias("root")))
    least = named.groupBy("root").agg(F.min("low").alias("least"))
    # A class's name goes to each of its salts, so its copies meet it in many tasks.
    names = named.join(least, "root").select("set_id", F.explode("salts").alias("salt"), "least")
    component = F.coalesce("least", "doc_id")
    return rows.select("doc_id", "text_hash", "n_shingles", "set_id", salt.alias("salt")).join(names, ["set_id", "salt"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash")


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` with one document of each near-duplicate group.

    Of rows that repeat both doc_id and text, one stays. All columns pass through,
    whatever their names; null and empty texts stay.
    """
    found = near_duplicates(docs, words, percent).where("kept").select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("id_hash")).distinct()
    plain, name = numbered_columns(docs)
    hashed = plain.withColumn("hash", F.xxhash64(name["text"]))
    kept = hashed.join(found, F.col(name["doc_id"]).cast("long").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("id_hash")))
    return kept.dropDuplicates(["id", "id_hash"]).select(*name.values()).toDF(*docs.columns)
