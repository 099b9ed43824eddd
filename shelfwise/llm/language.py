"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For each bit, a binary classifier over
byte n-grams tells the languages with a 1 from those with a 0. A text goes to
the language whose codeword costs least, where each bit's loss depends on how
sure its classifier is. One wrong bit is outvoted by the others, and two
codewords of nearly equal cost mark the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.quality import is_held_out
from shelfwise.llm.shingles import text_slices

BUCKETS = 1 << 14                # hashed n-grams
GRAMS = (2, 4)                   # bytes in an n-gram
AMBIGUOUS = 0.2                  # least lead of the best language's score over the next

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[:65] = 32                 # digits, marks and white space only separate words
_LOWER[91:97] = 32
_LOWER[123:128] = 32


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket of the n-gram that starts at each byte, and which of them
    stay within their text."""
    letters = _LOWER[data]
    for size in GRAMS:
        if len(data) < size:
            continue
        code = np.zeros(len(data) - size + 1, np.uint64)
        for i in range(size):
            code = code << np.uint64(8) | letters[i:i + len(code)]
        inside = np.ones(len(data) + 1, bool)
        for i in range(1, size):
            inside[np.maximum(offsets - i, 0)] = False
        blank = np.uint64(int.from_bytes(b" " * size, "big"))
        inside = inside[:len(code)] & (code != blank)
        # A multiplicative hash: the high bits of the product.
        yield ((code + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(50)).astype(np.int64), inside


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of bits for each language.

    Up to seven languages get every way to split them in two; more get the most
    widely spaced of some random codes.
    """
    if languages <= 1:
        return np.ones((languages, 1), bool)
    if languages <= 7:
        splits = np.arange(1, 1 << (languages - 1))
        return (splits[None, :] >> np.arange(languages)[:, None] & 1).astype(bool)
    random = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(languages)))
    tries = [random.random((languages, bits)) < 0.5 for _ in range(50)]

    def spread(code: np.ndarray) -> int:
        apart = (code[:, None, :] != code[None, :, :]).sum(axis=2)
        return int(apart[~np.eye(languages, dtype=bool)].min())
    return max((c for c in tries if 0 < c.sum(axis=0).min() and c.sum(axis=0).max() < languages), key=spread)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-gram counts of each language over a task's texts."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        coded = batch.column("lang").dictionary_encode()
        names = coded.dictionary.to_pylist()
        langs = coded.indices.to_numpy(zero_copy_only=False)
        for first, end, data, offsets in text_slices(batch.column("text"), 1 << 20, 1 << 20):
            lang = np.repeat(langs[first:end], np.diff(offsets))
            for bucket, inside in gram_buckets(data, offsets):
                found = np.bincount((lang[:len(bucket)] * BUCKETS + bucket)[inside], minlength=len(names) * BUCKETS)
                for i, name in enumerate(names):
                    total[name] = total.get(name, 0) + found[i * BUCKETS:(i + 1) * BUCKETS]
    for name, found in total.items():
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(some)), pa.array(some), pa.array(found[some])],
                                         ["lang", "bucket", "n"])


class LanguageCodes:
    """Languages, their codewords and a weight of each n-gram for each bit."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.code = languages, codewords(len(languages))
        if not languages:
            return
        rates = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)   # languages count alike
        self.weights = np.stack([
            np.log(rates[bit].mean(axis=0)) - np.log(rates[~bit].mean(axis=0)) if 0 < bit.sum() < len(languages)
            else np.zeros(BUCKETS) for bit in self.code.T], axis=1).astype(np.float32)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(language number, score, lead over the next language) of each text."""
        texts = len(offsets) - 1
        margin, seen = np.zeros((texts, self.code.shape[1])), np.zeros(texts)
        for bucket, inside in gram_buckets(data, offsets):
            for i in range(self.code.shape[1]):
                total = np.append(0, np.cumsum(np.where(inside, self.weights[bucket, i], 0), dtype=np.float64))
                ends = np.minimum(offsets, len(bucket))
                margin[:, i] += total[ends[1:]] - total[ends[:-1]]
            total = np.append(0, np.cumsum(inside))
            seen += total[ends[1:]] - total[ends[:-1]]
        # n-grams overlap, so evidence grows with the root of their number.
        margin /= np.sqrt(np.maximum(seen, 1))[:, None]
        loss = np.stack([np.logaddexp(0, np.where(word, -margin, margin)).sum(axis=1) for word in self.code], axis=1)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        ranked = np.sort(chance, axis=1)
        return chance.argmax(axis=1), ranked[:, -1], ranked[:, -1] - (ranked[:, -2] if chance.shape[1] > 1 else 0)


def _predict(model: LanguageCodes):
    names = pa.array([*model.languages, "und"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            for first, end, data, offsets in text_slices(batch.column("text"), 1 << 20, 1 << 20):
                known = letters[first:end] & bool(model.languages)
                best, score, lead = (model.predict(data, offsets) if model.languages
                                     else (np.zeros(end - first, np.int64), np.zeros(end - first), np.zeros(end - first)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], batch.column("held_out")[first:end],
                     names.take(pa.array(np.where(known, best, len(names) - 1))), pa.array(np.where(known, score, 0.0)),
                     pa.array(~known | (lead < AMBIGUOUS))],
                    ["doc_id", "held_out", "lang_pred", "score", "ambiguous"])
    return run


def fit_languages(docs: DataFrame) -> LanguageCodes:
    """Learns from the texts of all documents that have a language and aren't held out.

    The driver receives one count per language and n-gram bucket.
    """
    rows = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out("doc_id", 3, 1))
            .select("text", "lang").mapInArrow(_counts, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict())
    languages = sorted(set(rows["lang"]))
    counts = np.zeros((len(languages), BUCKETS))
    number = {x: i for i, x in enumerate(languages)}
    counts[[number[x] for x in rows["lang"]], rows["bucket"]] = rows["n"]
    return LanguageCodes(languages, counts)


def language_ids(docs: DataFrame) -> DataFrame:
    """The language of every whole text: doc_id, held_out, lang_pred, score and ambiguous.

    Learns from doc_id, text and lang of `docs`, without the held-out third.
    lang_pred is one of the languages learned, or "und" with score 0 where the
    text is null or has no letter, or where nothing could be learned. score is
    the best language's share (0 to 1); ambiguous marks texts whose next
    language is close. Other columns are ignored.
    """
    model = fit_languages(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", is_held_out("doc_id", 3, 1).alias("held_out"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")).mapInArrow(
        _predict(model), f"doc_id {kind}, held_out boolean, lang_pred string, score double, ambiguous boolean")
