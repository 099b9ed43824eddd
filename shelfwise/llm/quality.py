"""Document quality from labelled lines by a linear-chain conditional random field.

Each line is good or bad. Its own features and those of its neighbours weigh in,
and so does the label of the line before. The forward-backward pass gives each
line's chance of being good given the whole document, and the score of a
document is the mean of these chances, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfwise.llm.segments import release_memory
from shelfwise.llm.shingles import text_slices, word_hashes

TRAINING_DOCUMENTS = 6_000       # at most so many labelled documents are learned from
SLICE_BYTES = 2 << 20            # of texts scored at a time; features take some 60 times as much memory
_UPPER, _LETTER, _DIGIT, _MARK, _SYMBOL = range(5)
#: Upper bounds of the classes into which each feature of a line falls.
BINS = {
    "upper-case letters": (0.02, 0.05, 0.15, 0.4, 0.8),
    "symbols": (0.0, 0.01, 0.03, 0.08, 0.2),
    "digits": (0.0, 0.02, 0.1, 0.3),
    "marks": (0.005, 0.015, 0.03, 0.06, 0.12),
    "bytes a word": (3.0, 4.5, 6.0, 8.0, 12.0),
    "different words": (0.1, 0.3, 0.5, 0.7, 0.9),
    "words": (2, 6, 15, 40, 120),
    "seen in the text before": (0.0,),
}
WIDTH = max(map(len, BINS.values())) + 1
FEATURES = len(BINS) * WIDTH


def _classes() -> np.ndarray:
    table = np.full(256, 5, np.uint8)
    table[33:127] = _SYMBOL
    table[[ord(c) for c in ".,;:'\"-()?"]] = _MARK
    table[ord("0"):ord("9") + 1] = _DIGIT
    table[ord("a"):ord("z") + 1] = _LETTER
    table[128:] = _LETTER
    table[ord("A"):ord("Z") + 1] = _UPPER
    return table


_CLASS = _classes()


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(class of each feature of each line, bytes of each line, lines of each text).

    Lines without words are left out.
    """
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    bounds = np.append(starts, len(data))
    hashes, words = word_hashes(data, bounds) if len(starts) else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    kinds = _CLASS[data]
    sizes = np.diff(bounds)
    share = {}
    for kind in (_UPPER, _LETTER, _DIGIT, _MARK, _SYMBOL):
        total = np.append(0, np.cumsum(kinds == kind))
        share[kind] = total[bounds[1:]] - total[bounds[:-1]]
    line = np.repeat(np.arange(len(words)), words)
    order = np.lexsort((hashes, line))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (line[order][1:] != line[order][:-1])
    different = np.bincount(line[order][new], minlength=len(words))
    full = words > 0
    text = np.searchsorted(offsets, starts, "right") - 1
    # A line repeats if its words stood in the same text before.
    content = np.zeros(len(words), np.uint64)
    np.add.at(content, line, hashes * (np.arange(len(line)) - (np.cumsum(words) - words)[line] + 1).astype(np.uint64))
    order = np.lexsort((starts, content, text))
    repeated = np.zeros(len(words), bool)
    repeated[order[1:]] = (content[order][1:] == content[order][:-1]) & (text[order][1:] == text[order][:-1])
    letters = np.maximum(share[_UPPER] + share[_LETTER], 1)
    many = np.maximum(words, 1)
    values = [share[_UPPER] / letters, share[_SYMBOL] / sizes, share[_DIGIT] / sizes, share[_MARK] / sizes,
              sizes / many, different / many, words, repeated]
    codes = np.stack([np.searchsorted(b, v, "left") for b, v in zip(BINS.values(), values)], axis=1).astype(np.uint8)
    return codes[full], sizes[full], np.bincount(text[full], minlength=len(offsets) - 1)


@dataclass
class LineLabeller:
    """Weights of the random field over the labels bad (0) and good (1)."""

    own: np.ndarray              # of each feature's class, for "good"
    before: np.ndarray           # the same, for the line before
    after: np.ndarray
    change: np.ndarray           # [label before, label]
    empty: float                 # score of a text without words

    def _marks(self, codes: np.ndarray) -> np.ndarray:
        return codes + np.arange(len(BINS)) * WIDTH

    def _evidence(self, codes: np.ndarray, lines: np.ndarray) -> np.ndarray:
        at = self._marks(codes)
        first = np.cumsum(lines)[lines > 0] - lines[lines > 0]
        before, after = self.before[at].sum(axis=1), self.after[at].sum(axis=1)
        total = self.own[at].sum(axis=1)
        total[1:] += np.where(np.isin(np.arange(1, len(total)), first), 0, before[:-1])
        total[:-1] += np.where(np.isin(np.arange(1, len(total)), first), 0, after[1:])
        return np.clip(total, -30, 30)

    def chances(self, codes: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's chance of being good, and the expected label pairs over all lines."""
        size = len(codes)
        if not size:
            return np.zeros(0), np.zeros((2, 2))
        good = np.exp(self._evidence(codes, lines))
        emit = np.stack([1 / (1 + good), good / (1 + good)], axis=1)
        step = np.exp(self.change)
        order = np.argsort(-lines, kind="stable")
        first, lengths = (np.cumsum(lines) - lines)[order], lines[order]
        forward, backward = np.empty((size, 2)), np.ones((size, 2))
        # Texts run side by side, the longest first; those that have ended drop off the end.
        pairs = np.zeros((2, 2))
        for t in range(lengths[0]):
            at = first[:np.searchsorted(-lengths, -t, "left")] + t
            now = emit[at] if t == 0 else (forward[at - 1] @ step) * emit[at]
            forward[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(lengths[0] - 2, -1, -1):
            at = first[:np.searchsorted(-lengths, -(t + 1), "left")] + t
            ahead = emit[at + 1] * backward[at + 1]
            joint = forward[at][:, :, None] * step * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            now = ahead @ step.T
            backward[at] = now / now.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), pairs

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        codes, sizes, lines = line_features(data, offsets)
        good, _ = self.chances(codes, lines)
        text = np.repeat(np.arange(len(lines)), lines)
        weight = np.bincount(text, sizes, minlength=len(lines))
        total = np.bincount(text, sizes * good, minlength=len(lines))
        return np.where(lines > 0, total / np.maximum(weight, 1), self.empty)


def fit_lines(codes: np.ndarray, lines: np.ndarray, labels: np.ndarray, turns: int = 150,
              keep: float = 1e-3) -> LineLabeller:
    """Maximum-likelihood weights, where a document's lines all have its label."""
    model = LineLabeller(np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(FEATURES), np.zeros((2, 2)),
                         float(labels.mean()) if len(labels) else 0.5)
    if not len(codes) or labels.min() == labels.max():
        model.own += (model.empty - 0.5) * 2
        return model
    truth = np.repeat(labels, lines).astype(np.float64)
    many = np.maximum(lines - 1, 0)
    seen = np.diag([many[labels == 0].sum(), many[labels == 1].sum()]).astype(np.float64)
    at = model._marks(codes)
    first = np.zeros(len(codes), bool)
    first[(np.cumsum(lines) - lines)[lines > 0]] = True
    # Long documents don't outweigh the others: the step is by line, damped by Adagrad.
    history = [np.full(FEATURES, 1e-8) for _ in range(3)] + [np.full((2, 2), 1e-8)]
    for _ in range(turns):
        good, pairs = model.chances(codes, lines)
        off = truth - good
        ahead, behind = np.append(off[1:], 0), np.append(0, off[:-1])
        ahead[:-1][first[1:]] = 0
        behind[first] = 0
        slopes = [np.bincount(at.reshape(-1), np.repeat(x, len(BINS)), minlength=FEATURES) / len(codes)
                  for x in (off, ahead, behind)] + [(seen - pairs) / len(codes)]
        for weights, slope, past in zip((model.own, model.before, model.after, model.change), slopes, history):
            slope = slope - keep * weights
            past += slope * slope
            weights += 0.3 * slope / np.sqrt(past)
    return model


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column("text"), SLICE_BYTES, 1 << 20):
            codes, _, lines = line_features(data, offsets)
            ends = np.append(0, np.cumsum(lines))
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality")[first:end],
                 pa.array([codes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())], ["quality", "codes"])


def _score(model: LineLabeller):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = [i for i, name in enumerate(batch.schema.names) if name != "_scored_text"]
            for first, end, data, offsets in text_slices(batch.column("_scored_text"), SLICE_BYTES, 1 << 20):
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i)[first:end] for i in others], pa.array(model.scores(data, offsets))],
                    [*[batch.schema.names[i] for i in others], "score"])
        release_memory()
    return run


def is_held_out(doc_id: Column | str, parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept from learning, by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineLabeller:
    """Learns from the labelled documents that aren't held out, at most `limit` of them.

    The sample is the documents with the least hashes of their ids. Only the
    features of its lines reach the driver.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out("doc_id"))
              .groupBy("doc_id").agg(F.min("quality").cast("long").alias("quality"))
              .orderBy(F.xxhash64("doc_id")).limit(limit))
    # At most `limit` rows are broadcast.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(_codes, "quality long, codes binary").toArrow())
    codes = [np.frombuffer(x, np.uint8).reshape(-1, len(BINS)) for x in rows["codes"].to_pylist()]
    return fit_lines(np.concatenate(codes) if codes else np.zeros((0, len(BINS)), np.uint8),
                     np.array([len(x) for x in codes], np.int64), np.array(rows["quality"].to_pylist(), np.int64))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
                   limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Quality of every whole text: doc_id, held_out, score (0 to 1) and predicted.

    `labels` has doc_id and quality (1 good, 0 bad); null or other values are
    ignored, and a document labelled both ways counts as bad. predicted is 1 from
    a score of `threshold`. A null text, or one without words, gets the share of
    good documents among those learned from. Without labels all scores are 0.5.
    Columns other than doc_id and text are ignored.
    """
    model = fit_quality(docs, labels, limit)
    return (docs.select("doc_id", is_held_out("doc_id").alias("held_out"), F.col("text").alias("_scored_text"))
            .mapInArrow(_score(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
                   limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The rows of `docs` that score at least `threshold`, with their columns."""
    model = fit_quality(docs, labels, limit)
    columns = [f"c{i}" for i in range(len(docs.columns))]         # so that no column clashes with the score
    out = StructType([*[StructField(c, f.dataType) for c, f in zip(columns, docs.schema.fields)],
                      StructField("score", DoubleType())])
    return (docs.toDF(*columns).withColumn("_scored_text", F.col(columns[docs.columns.index("text")]))
            .mapInArrow(_score(model), out).where(F.col("score") >= threshold).drop("score").toDF(*docs.columns))
