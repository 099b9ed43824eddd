"""Token counts of whole texts and of all their prefixes.

For byte-pair pieces, the tokens of a prefix end in the one piece that may
follow the tokens of what stands before it. So the count at each place is the
count at an earlier place plus one, and one pass from left to right gives the
exact count of every prefix: `counts[i] = counts[i - len(last piece)] + 1`.
Questions on truncation and budgets are then lookups, and nothing is encoded
again. Pieces never hold a space after another character, nor a line break, so
the pass runs once for each distinct word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.segments import SLICE_BYTES, distinct_segments, row_sums
from shelfwise.llm.shingles import text_slices

REMEMBERED_WORDS = 1_000_000     # per Python worker, about 150 MB; then its memory starts anew
LONGEST_REMEMBERED = 64
_SHORT = (1,)
_SPACE, _BREAK = ord(" "), ord("\n")


class _Prefixes:
    """Counts and last pieces of the prefixes of one segment."""

    def __init__(self) -> None:
        self.text, self.counts, self.last = "", [0], [""]


class PrefixCounter:
    """Exact token counts of prefixes for a SentencePiece byte-pair model."""

    def __init__(self, model_path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(self.model.get_piece_size())
        self.pieces = {self.model.id_to_piece(i) for i in ids
                       if not (self.model.is_byte(i) or self.model.is_control(i)
                               or self.model.is_unknown(i) or self.model.is_unused(i))}
        endings: dict[str, set[int]] = {}
        for piece in self.pieces:
            endings.setdefault(piece[-2:], set()).add(len(piece))
        single = {x for x in self.pieces if len(x) == 1}
        #: By the last two characters: the lengths of pieces that can end there, longest first.
        self.endings = {x: tuple(sorted(n | ({1} if x[-1] in single else set()), reverse=True))
                        for x, n in endings.items()}
        self.follows: dict[tuple[str, str], bool] = {}
        self.totals: dict[str, int] = {}

    def _may_follow(self, last: str, piece: str) -> bool:
        """Whether the model leaves `last` and `piece` side by side. A line break,
        which no piece holds, keeps the model's own leading space apart."""
        found = self.model.encode("\n" + last + piece, out_type=str)[2:] == [last, piece]
        self.follows[last, piece] = found
        return found

    def prefixes(self, segment: str, state: _Prefixes | None = None) -> list[int]:
        """counts[i]: the tokens of the segment's first i characters.

        `state` keeps the work for one segment, so the next one starts where the two part.
        """
        text = segment.replace(" ", "▁")
        state = state or _Prefixes()
        counts, last, done = state.counts, state.last, 0
        for done, (x, y) in enumerate(zip(text, state.text)):
            if x != y:
                break
        else:
            done = min(len(text), len(state.text))
        del counts[done + 1:], last[done + 1:]
        state.text = text
        pieces, follows, endings = self.pieces, self.follows, self.endings
        for end in range(done + 1, len(text) + 1):
            for size in endings.get(text[end - 2:end] if end > 1 else text[0], _SHORT):
                start = end - size
                if start >= 0 and (piece := text[start:end]) in pieces:
                    before = last[start]
                    known = True if not before else follows.get((before, piece))
                    if known is None:
                        known = self._may_follow(before, piece)
                    if known:
                        counts.append(counts[start] + 1)
                        last.append(piece)
                        break
            else:                # an unknown character: a token for each of its bytes, joined to nothing
                counts.append(counts[end - 1] + len(text[end - 1].encode()))
                last.append("")
        return counts

    def totals_of(self, segments: list[str]) -> np.ndarray:
        """The tokens of each segment. New ones go in sorted order and share their prefixes' work."""
        known = self.totals
        if len(known) + len(segments) > REMEMBERED_WORDS:
            known.clear()
        new = sorted([x for x in segments if x not in known])
        state = _Prefixes()
        for segment in new:
            known[segment] = self.prefixes(segment, state)[-1]
        totals = np.fromiter(map(known.__getitem__, segments), np.int64, len(segments))
        for segment in new:
            if len(segment) > LONGEST_REMEMBERED:
                del known[segment]
        return totals


@lru_cache(maxsize=2)
def _counter(model_path: str) -> PrefixCounter:
    return PrefixCounter(model_path)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Before each run of spaces, and before and after each line break."""
    space, line = data == _SPACE, data == _BREAK
    return (space[1:] & ~space[:-1]) | line[1:] | line[:-1]


def _read(column: pa.Array) -> pa.Array:
    """Texts as the model reads them: the mark that stands for a space in its pieces is a space in a text too."""
    import pyarrow.compute as pc

    return pc.replace_substring(column, "▁", " ")


def spaced(column: pa.Array) -> pa.Array:
    """Texts with the space that the model puts before each text that isn't empty."""
    import pyarrow.compute as pc

    column = column.cast(pa.large_string()).fill_null("")
    before = pc.if_else(pc.equal(pc.binary_length(column), 0), "", " ").cast(pa.large_string())
    return pc.binary_join_element_wise(before, column, pa.scalar("", pa.large_string()))


def _longest_prefix(counter: PrefixCounter, words: list[str], limit: int) -> int:
    """Characters of the longest prefix with at most `limit` tokens; words[0] has the model's space."""
    tokens = chars = best = 0
    for word in words:
        if tokens > limit + len(word) * 4:
            break
        counts = counter.prefixes(word)
        fits = [i for i, n in enumerate(counts) if tokens + n <= limit]
        if fits:
            best = chars + fits[-1]
        tokens += counts[-1]
        chars += len(word)
    return max(0, best - 1)


def _count(model_path: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in batches:
            for first, end, data, offsets in text_slices(spaced(_read(batch.column("text"))), SLICE_BYTES, 1 << 20):
                numbers, words, per_text = distinct_segments(data, offsets, _cuts)
                each = counter.totals_of(words)[numbers]
                totals = row_sums(each, per_text)
                fits: list[int | None] = [None] * len(totals)
                begins = np.cumsum(per_text) - per_text
                for i in np.flatnonzero(totals > limit):
                    own = slice(begins[i], begins[i] + per_text[i])
                    # Only words near the limit need their inner prefixes.
                    near = int(np.searchsorted(np.cumsum(each[own]), limit, "right"))
                    far = max(0, near - 1)
                    chars = sum(len(words[k]) for k in numbers[own][:far])
                    before = int(each[own][:far].sum())
                    part = _longest_prefix(counter, [words[k] for k in numbers[own][far:near + 2]], limit - before)
                    fits[i] = chars + part
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], batch.column("n_bytes")[first:end],
                     pa.array(totals), pa.array(fits, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens", "fit_chars"])
    return run


def model_file(path: str | None, name: str) -> str:
    """`path`, or the named file in the folder that TOKENIZER_DIR gives."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(docs: DataFrame, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of every whole text, as the SentencePiece model gives them without added tokens.

    Returns a row for each row of `docs`: doc_id, n_bytes (UTF-8), n_tokens,
    over_limit (n_tokens > limit) and fit_chars, the length in characters of
    the longest prefix near the limit that has at most `limit` tokens (the whole
    text where it fits). A null text counts as empty: no bytes and no tokens.
    Columns other than doc_id and text are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(
        _count(model_file(model_path, "piece_bpe_32k.model"), limit),
        "doc_id long, n_bytes long, n_tokens long, fit_chars long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fit_chars")


def _every_prefix(model_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in batches:
            for first, end, data, offsets in text_slices(spaced(_read(batch.column("text"))), SLICE_BYTES, 1 << 20):
                numbers, words, per_text = distinct_segments(data, offsets, _cuts)
                inner = [np.array(counter.prefixes(w), np.int32) for w in words]
                rows, at = [], 0
                for n in per_text:
                    row, base = [np.zeros(1, np.int32)], 0
                    for k in numbers[at:at + n]:
                        row.append(inner[k][1:] + base)
                        base = row[-1][-1]
                    # The first place is the model's own space: no character of the text.
                    row = np.concatenate(row)[1:] if n else row[0]
                    row[0] = 0
                    rows.append(row)
                    at += n
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], pa.array(rows, pa.list_(pa.int32()))],
                    ["doc_id", "prefix_tokens"])
    return run


def prefix_token_counts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, prefix_tokens): prefix_tokens[i] is the exact token count of the first i characters.

    A null or empty text has the single entry 0. The table is four bytes a
    character; `token_counts` answers one limit without writing it.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _every_prefix(model_file(model_path, "piece_bpe_32k.model")), "doc_id long, prefix_tokens array<int>")
