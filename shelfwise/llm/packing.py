"""Packing of tokenized documents into training sequences of fixed length.

Best fit over a histogram: the number of pieces of each length is all that the
plan needs. It places lengths from long to short, each into the fullest
sequences that still have room, for thousands of equal pieces at once. Pieces
then take the planned places of their length by their rank within it. The plan
has a few rows for each length, however many documents there are.
"""

from __future__ import annotations

import sys
import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.segments import SLICE_BYTES, distinct_segments, release_memory, row_sums
from shelfwise.llm.shingles import text_slices
from shelfwise.llm.storage import stored
from shelfwise.llm.token_counts import model_file

REMEMBERED_WORDS = 250_000        # in each of two generations: some 100 MB per Python worker
ROWS_PER_SALT = 100_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"

# Classes of bytes: white space, ASCII letters, ASCII marks that stand alone, all others.
_KIND = np.full(256, 3, np.uint8)
_KIND[33:127] = 2
_KIND[[ord("'"), ord("|")]] = 3      # parts of contractions and of special tokens
_KIND[[c for c in range(128) if chr(c).isalpha()]] = 1
_KIND[[0x20, *range(0x09, 0x0E)]] = 0


def _cuts(data: np.ndarray) -> np.ndarray:
    """After white space, and between ASCII letters and marks: places that no token crosses."""
    kind = _KIND[data]
    left, right = kind[:-1], kind[1:]
    return (left != right) & (right != 0) & ((left == 0) | ((left != 3) & (right != 3)))


def _byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds:
    """Token ids of words, encoded once for as long as a word keeps coming up.

    A full memory becomes the older generation, from which words move on when
    they are met again; words not met since are forgotten with it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.bytes = _byte_characters()
        self.known, self.ids, self.ends = {}, array("i"), array("q", [0])
        self._start()

    def _start(self) -> None:
        self.older = self.known, self.ids, self.ends
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def _encode(self, word: str) -> list[int]:
        """A word of plain Latin letters is one unit to the tokenizer, so its
        model can have it directly; all else takes the tokenizer's whole way."""
        bare = word.rstrip(" \n\r\t\x0b\x0c").lower()
        if bare.isalpha() and max(bare) < "ƀ" and unicodedata.is_normalized("NFC", bare):
            return [t.id for t in self.tokenizer.model.tokenize(
                "".join(map(self.bytes.__getitem__, bare.encode())))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def numbers(self, words: list[str]) -> np.ndarray:
        """The place of each word in `ends`."""
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self._start()
        known, ids, ends = self.known, self.ids, self.ends
        before, before_ids, before_ends = self.older
        for word in words:
            if word not in known:
                at = before.get(word)
                ids.extend(self._encode(word) if at is None else before_ids[before_ends[at]:before_ends[at + 1]])
                known[word] = len(ends) - 1
                ends.append(len(ids))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def texts(self, data: np.ndarray, offsets: np.ndarray, closing: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, each followed by `closing`, and their numbers."""
        segment, words, per_text = distinct_segments(data, offsets, _cuts)
        place = self.numbers(words)[segment]
        ends = np.frombuffer(self.ends, np.int64)
        lengths = ends[place + 1] - ends[place]
        counts = row_sums(lengths, per_text)
        # Each text's closing id takes a place after its words.
        text = np.repeat(np.arange(len(per_text)), per_text)
        target = np.cumsum(lengths) - lengths + text
        out = np.full(int(counts.sum()) + len(counts), closing, np.uint32)
        within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        out[np.repeat(target, lengths) + within] = np.frombuffer(self.ids, np.int32)[
            np.repeat(ends[place], lengths) + within]
        return out, counts + 1


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def _pieces(path: str, capacity: int, closing: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(path)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text"), SLICE_BYTES // 2, 1 << 20):
                ids, counts = known.texts(data, offsets, closing)
                if sys.byteorder == "big":
                    ids = ids.byteswap()
                raw = memoryview(ids).cast("B")
                cuts = -(-counts // capacity)
                owner = np.repeat(np.arange(len(counts)), cuts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                start = piece * capacity
                length = np.minimum(counts[owner] - start, capacity)
                begin = (np.cumsum(counts) - counts)[owner] + start
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end].take(pa.array(owner)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(length),
                     pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begin, begin + length)], pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
        release_memory()
    return run


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for `counts[length]` pieces of each length, as rows
    (length, first rank, end rank, first sequence, pieces in each sequence, offset).

    Lengths go from long to short. A length first takes the sequences with the
    least room that still holds it, as many pieces in each as fit, and opens new
    sequences for the rest.
    """
    plan, next_sequence = [], 0
    rooms: list[int] = []                                  # ascending
    spare: dict[int, list[tuple[int, int]]] = {}           # room -> ranges of sequences

    def give(room: int, first: int, end: int) -> None:
        if room and first < end:
            if room not in spare:
                insort(rooms, room)
                spare[room] = []
            spare[room].append((first, end))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, end = spare[room].pop()
                if not spare[room]:
                    del spare[room], rooms[at]
            else:
                room, first = capacity, next_sequence
                end = first - (-left // (capacity // length))
                next_sequence = end
            each = room // length
            used = min(end - first, -(-left // each))
            taken = min(left, used * each)
            plan.append((length, rank, rank + taken, first, each, capacity - room))
            give(room, first + used, end)
            full, part = divmod(taken, each)
            give(room - each * length, first, first + full)
            if part:
                give(room - part * length, first + full, first + full + 1)
            rank, left = rank + taken, left - taken
    return plan


def pack(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048, closing: int = 0) -> DataFrame:
    """Places of all documents in as few sequences of `capacity` tokens as best fit finds.

    A document is its text's ids without added tokens, then the id `closing`; a
    null or empty text is the closing id alone. Only longer documents are cut,
    into pieces of `capacity` ids and a shorter last one. Returns per piece:
    doc_id, piece, start, length, ids_crc32 (of little-endian unsigned 32-bit
    ids), sequence_id and offset. Sequences are filled without gaps from 0. Rows
    that repeat a doc_id are packed each; columns other than doc_id and text are
    ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = stored(rows.mapInArrow(_pieces(model_file(tokenizer_path, "word_bpe_49k.json"), capacity, closing), PIECE),
                    "pieces")
    # One row per length, so at most `capacity` rows reach the driver.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_best_fit(counts, capacity),
        "length long, first_rank long, end_rank long, first_sequence long, each long, room_from long")

    # A common length is ranked in many parts: a part's rank starts where the parts before it end.
    salts = max(64, sum(counts.values()) // ROWS_PER_SALT)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)))
    parts = (salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
             .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n"))
             .drop("n"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (salted.withColumn("row", F.row_number().over(within) - 1).join(parts, ["length", "salt"])
              .withColumn("rank", F.col("before") + F.col("row")))
    nth = F.col("rank") - F.col("first_rank")
    # The plan has a few rows for each of at most `capacity` lengths.
    return (ranked.join(F.broadcast(plan), "length").where("rank >= first_rank and rank < end_rank")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("room_from") + nth % F.col("each") * F.col("length")).alias("offset")))
