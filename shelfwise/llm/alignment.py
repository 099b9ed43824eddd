"""Alignment of the tokens of two tokenizers over the same texts.

Both tokenizers cover a text's bytes without gaps, so their tokens are two rows
of intervals. Sorted by start, a group ends wherever the next start reaches the
furthest end so far; within a group, tokens that overlap are linked. How often
two ids are linked in the whole corpus tells which id of one vocabulary stands
for an id of the other.

Both tokenizers also part a text before the space that precedes a word, so each
distinct word is encoded and aligned once. Texts travel in blocks: a block holds
its distinct id pairs once, and only these meet the corpus-wide counts.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.segments import distinct_segments, row_sums
from shelfwise.llm.shingles import text_slices
from shelfwise.llm.storage import settled, stored
from shelfwise.llm.token_counts import model_file, spaced

REMEMBERED_WORDS = 500_000       # per Python worker, about 200 MB; then its memory starts anew
BLOCK_BYTES = 4 << 20
_MARKS = ("", ",", "|", ";")
_NOTHING, _COMMA, _BAR, _SEMICOLON = range(4)

_BLOCK = ("block long, doc_id array<long>, figures binary, groups array<string>, words binary, links binary, "
          "pairs binary, tally array<struct<a: int, b: int, n: long>>")
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _cuts(data: np.ndarray) -> np.ndarray:
    """Before a single space between other characters: both tokenizers start a token there.

    A word that starts with an uncommon character is left with the word before
    it, since such a character may be white space, which can join the space.
    """
    starts_word = ((data > 0x20) & (data < 0x7F)) | (data == 0xC3)
    cut = np.zeros(len(data) - 1, bool)
    cut[:-1] = (data[:-2] > 0x20) & (data[1:-1] == 0x20) & starts_word[2:]
    return cut


def interval_groups(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval; groups are numbered from 0 by place.

    A group breaks where a start reaches the running maximum of all ends before it.
    """
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks) - 1
    return groups


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all overlapping tokens of two gapless rows, in order."""
    a_starts = np.append(0, a_ends[:-1])
    first = np.searchsorted(b_ends, a_starts, "right")
    last = np.searchsorted(b_ends, a_ends, "left")
    n = last - first + 1
    within = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(np.arange(len(n)), n), np.repeat(first, n) + within


class WordAligner:
    """Tokens, groups and links of words, each distinct word encoded and aligned once."""

    def __init__(self, a_path: str, b_path: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")        # each task has one core
        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True          # their strings in a text are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        # A byte-level vocabulary writes one character for each byte.
        self.a_size = np.array([len(self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())])
        self.b_bytes = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.b_size = np.array([len(x) for x in self.b_bytes])
        self.shown = [f"{i}{mark}" for size in (self.a_size, self.b_size) for i in range(len(size)) for mark in _MARKS]
        self.shown_size = np.array([len(x) for x in self.shown])
        self._start()

    def _start(self) -> None:
        self.known: dict[str, int] = {}
        #: Per word: tokens of A and B, groups, links, and 1 where the tokens don't spell the word.
        self.figures = array("q")
        self.groups: list[str] = []
        self.link_a, self.link_b, self.link_ends = array("i"), array("i"), array("q", [0])

    def places(self, words: list[str]) -> np.ndarray:
        """The place of each word in the memory."""
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self._start()
        new = [w for w in words if w not in self.known]
        for start in range(0, len(new), 8192):
            self._align(new[start:start + 8192])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _align(self, words: list[str]) -> None:
        """Adds new words. Each begins with the space that B puts before a text itself."""
        spelt = [w.encode() for w in words]
        a_ids = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        b_ids = self.b.encode([w[1:] for w in words], num_threads=1)
        bad = []
        if b"".join(map(self.b_bytes.__getitem__, chain.from_iterable(b_ids))) != b"".join(spelt):
            bad = [i for i, ids in enumerate(b_ids) if b"".join(map(self.b_bytes.__getitem__, ids)) != spelt[i]]
            for i in bad:
                a_ids[i], b_ids[i] = [], []
        counts = [np.fromiter(map(len, ids), np.int64, len(words)) for ids in (a_ids, b_ids)]
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
        ends = np.concatenate([np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])])
        group = interval_groups(ends - np.concatenate([self.a_size[a], self.b_size[b]]), ends)
        left, right = overlaps(ends[:len(a)], ends[len(a):])

        # Tokens by group, those of A first, each written with the mark that parts it from the next.
        word = np.concatenate([np.repeat(np.arange(len(words)), n) for n in counts])
        of_b = np.arange(len(group)) >= len(a)
        order = np.lexsort((of_b, group))
        same_word, same_group, same_side = (np.append(x[order][1:] == x[order][:-1], False) for x in (word, group, of_b))
        mark = np.where(same_group & same_side, _COMMA, np.where(same_group, _BAR, np.where(same_word, _SEMICOLON, _NOTHING)))
        shown = np.concatenate([a, b + len(self.a_size)])[order] * len(_MARKS) + mark
        text = "".join(map(self.shown.__getitem__, shown.tolist()))
        total = counts[0] + counts[1]
        text_ends = np.append(0, np.cumsum(self.shown_size[shown]))[np.append(0, np.cumsum(total))].tolist()

        links = np.bincount(word[left], minlength=len(words))
        groups = np.bincount(word[order][~same_group], minlength=len(words))
        self.link_ends.extend((len(self.link_a) + np.cumsum(links)).tolist())
        self.link_a.frombytes(a[left].astype(np.int32).tobytes())
        self.link_b.frombytes(b[right].astype(np.int32).tobytes())
        wrong = np.zeros(len(words), np.int64)
        wrong[bad] = 1
        self.figures.frombytes(np.stack([*counts, groups, links, wrong], axis=1).tobytes())
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups.extend(text[i:j] for i, j in zip(text_ends, text_ends[1:]))

    def links(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The links of the words at `places`: ids of A, ids of B and the number of each word's links."""
        ends = np.frombuffer(self.link_ends, np.int64)
        n = ends[places + 1] - ends[places]
        at = np.arange(int(n.sum())) + np.repeat(ends[places] - (np.cumsum(n) - n), n)
        a, b = (np.frombuffer(ids, np.int32)[at].astype(np.int64) if len(at) else at for ids in (self.link_a, self.link_b))
        return a, b, n


@lru_cache(maxsize=1)
def _aligner(a_path: str, b_path: str) -> WordAligner:
    return WordAligner(a_path, b_path)


def _blocks(a_path: str, b_path: str, hashed: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(a_path, b_path), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, end, data, offsets in text_slices(spaced(batch.column("text")), BLOCK_BYTES, 1 << 20):
                segment, words, per_text = distinct_segments(data, offsets, _cuts)
                places = aligner.places(words)
                figures = np.frombuffer(aligner.figures, np.int64).reshape(-1, 5)[places] if words else np.zeros((0, 5), np.int64)
                totals = np.stack([row_sums(column[segment], per_text) for column in figures.T])
                # One word that a tokenizer doesn't spell as it is leaves its whole text without tokens.
                whole = totals[4] == 0
                segment, per_text = segment[np.repeat(whole, per_text)], per_text * whole
                names, row, at = [aligner.groups[i] for i in places], segment.tolist(), 0
                groups = []
                for n in per_text.tolist():
                    text = ";".join([names[k] for k in row[at:at + n]])
                    groups.append(hashlib.sha256(text.encode()).hexdigest() if hashed and n else text)
                    at += n
                a, b, links = aligner.links(places)
                pairs, pair = np.unique(a << 32 | b, return_inverse=True)
                times = np.repeat(np.bincount(segment, minlength=len(words)), links)
                tally = pa.StructArray.from_arrays(
                    [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)),
                     pa.array(np.bincount(pair, times, len(pairs)).astype(np.int64))], ["a", "b", "n"])
                number += 1

                def one(values: pa.Array) -> pa.Array:
                    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), one(batch.column("doc_id")[first:end]),
                     pa.array([np.vstack([totals[:4] * whole, per_text]).astype(np.int64).tobytes()], pa.binary()),
                     one(pa.array(groups, pa.string())),
                     *[pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in (segment, links, pair)], one(tally)],
                    ["block", "doc_id", "figures", "groups", "words", "links", "pairs", "tally"])
    return run


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of documents from blocks and the corpus-wide counts of their pairs."""
    for batch in batches:
        for i in range(len(batch)):
            def ints(name: str, kind=np.int32) -> np.ndarray:
                return np.frombuffer(batch.column(name)[i].as_py(), kind)

            figures, words, links, pairs = ints("figures", np.int64).reshape(5, -1), ints("words"), ints("links"), ints("pairs")
            found = batch.column("counts")[i].values
            total, best = np.zeros((2, pairs.max() + 1 if len(pairs) else 0), np.int64)     # pairs of texts without tokens stay 0
            if found is not None:
                place = found.field("place").to_numpy()
                total[place], best[place] = found.field("total").to_numpy(), found.field("is_best").to_numpy(zero_copy_only=False)
            sums = [row_sums(row_sums(value[pairs], links)[words], figures[4]) for value in (best, total)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[i].values, *map(pa.array, [*figures[:4], *sums]), batch.column("groups")[i].values],
                [part.split()[0] for part in _RESULT.split(", ")])


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(a, b, total, is_best): how many links of all texts hold an id pair, and whether none with that b has more.

    There are at most as many rows as pairs of the two vocabularies that ever overlap.
    """
    counts = stored(blocks.select(F.explode("tally").alias("t")).groupBy("t.a", "t.b").agg(F.sum("t.n").alias("total"))
                    .where("total > 0"), "pair-counts")
    most = counts.groupBy("b").agg(F.max("total").alias("most"))
    return counts.join(most, "b").select("a", "b", "total", (F.col("total") == F.col("most")).alias("is_best"))


def aligned_tokens(docs: DataFrame, a_path: str | None = None, b_path: str | None = None, hashed: bool = False) -> DataFrame:
    """The tokens of every whole text by a byte-level vocabulary (A) and a SentencePiece model (B), aligned.

    Both read a space and then the text. Returns a row for each row of `docs`:

    * doc_id, n_a and n_b (tokens), n_groups, and n_links (overlapping pairs of tokens);
    * n_best: links whose id pair no other A id exceeds for its B id in the whole corpus, ties included;
    * count_sum: for all links, how many links of the corpus hold the same id pair, added up;
    * groups: ids as `a1,a2|b1;a3|b2,b3`, or the hexadecimal SHA-256 of that if `hashed`.

    Null and empty texts, and texts that B doesn't spell byte by byte (it reads
    U+2581 as a space), have no tokens: zeros and an empty `groups`. Rows that
    repeat a doc_id count each; other columns are ignored.
    """
    paths = model_file(a_path, "byte_bpe_50k.json"), model_file(b_path, "piece_bpe_32k.model")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def aligned() -> DataFrame:
        blocks = stored(rows.mapInArrow(_blocks(*paths, hashed), _BLOCK), "aligned-blocks")
        wanted = (blocks.select("block", F.posexplode("tally").alias("place", "t")).where("t.n > 0")
                  .select("block", "place", "t.a", "t.b"))
        counts = (wanted.join(pair_counts(blocks), ["a", "b"]).groupBy("block")
                  .agg(F.collect_list(F.struct("place", "total", "is_best")).alias("counts")))
        return blocks.drop("tally").join(counts, "block", "left").mapInArrow(_scored, _RESULT)

    # Stored, so that blocks reach Python a few at a time whatever the session's own batches are.
    return settled(docs.sparkSession, aligned, "aligned-tokens")
