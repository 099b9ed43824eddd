"""Aligned tokens against a plain two-pointer walk. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfwise.llm.alignment import aligned_tokens, interval_groups, overlaps
from shelfwise.llm.storage import stored

TEXTS = [None, "", " ", "\n", "a", "the price of a café au lait", "the  price \t of\r\n\n it  ", "naïve Ünïcode is  odd 　 spaces",
         "日本語のテキスト と 🙂🙂", "a ▁ mark that one model reads as a space", "<s> and <|endoftext|> and <0x0A> are text",
         "don't we'll 12345 3.14 x=y+1;", "the price of a café au lait", "zero\x00byte \x1c here", "long" * 2000, "word " * 700 + "end"]


def _walk(a: list[int], a_sizes: list[int], b: list[int], b_sizes: list[int]):
    """Groups and links, one token after the other."""
    i = j = 0
    a_end, b_end, links, groups = a_sizes[0], b_sizes[0], [(a[0], b[0])], [([a[0]], [b[0]])]
    while i + 1 < len(a) or j + 1 < len(b):
        same = a_end == b_end
        if same:
            groups.append(([], []))
        if a_end <= b_end:
            i += 1
            groups[-1][0].append(a[i])
        if same or b_end < a_end:
            j += 1
            groups[-1][1].append(b[j])
        a_end, b_end = a_end + (a_sizes[i] if same or a_end < b_end else 0), b_end + (b_sizes[j] if same or b_end < a_end else 0)
        links.append((a[i], b[j]))
    return groups, links


def _expected(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found, counts = [], Counter()
    for text in texts:
        a, b = one.encode(f" {text}", add_special_tokens=False).ids, two.encode(text or "")
        spelt = [bytes([int(p[3:-1], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(two.id_to_piece, b))]
        if not text or b"".join(spelt) != f" {text}".encode():
            found.append(None)
            continue
        groups, links = _walk(a, [len(one.id_to_token(i)) for i in a], b, list(map(len, spelt)))
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for row in found:
        if row is None:
            yield 0, 0, 0, 0, 0, 0, ""
            continue
        n_a, n_b, groups, links = row
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), shown)


def test_alignment_matches_a_plain_walk(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_links string")
    got = {r.doc_id: tuple(r)[1:] for r in aligned_tokens(docs.repartition(3)).collect()}
    want = dict(enumerate(_expected(TEXTS)))
    assert got == want
    assert sum(w[0] == 0 for w in want.values()) == 3
    hashed = {r.doc_id: r.groups for r in aligned_tokens(docs, hashed=True).collect()}
    assert hashed == {i: w[6] and hashlib.sha256(w[6].encode()).hexdigest() for i, w in want.items()}


def test_large_rows_are_stored_and_scored_a_few_at_a_time(spark):
    rows = spark.createDataFrame([(i, bytearray(os.urandom(1 << 20))) for i in range(40)], "id long, data binary").coalesce(1)
    groups = [file.metadata.row_group(i).num_rows for path in stored(rows, "t-large").inputFiles()
              for file in [pq.ParquetFile(path.removeprefix("file://"))] for i in range(file.num_row_groups)]
    assert sum(groups) == 40 and max(groups) <= 20
    found = aligned_tokens(spark.createDataFrame([(1, "one")], "doc_id long, text string"))
    assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "one"), (1, "one"), (1, None), (None, "two")], "doc_id long, text string")
    got = aligned_tokens(rows)
    assert got.count() == 4 and got.where("doc_id is null").first().n_a == 1
    assert aligned_tokens(rows.where(F.lit(False))).count() == 0


def test_intervals():
    starts, ends = np.array([0, 3, 0, 1, 5, 4]), np.array([3, 5, 1, 4, 6, 5])
    assert interval_groups(starts, ends).tolist() == [0, 0, 0, 0, 1, 0]
    a, b = overlaps(np.array([3, 5, 6]), np.array([1, 4, 5, 6]))
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 3)]
