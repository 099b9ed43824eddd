"""Corpus operations against brute force, round trips and held-out rows. All
texts, pages and vectors are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import packing
from shelfwise.llm.boilerplate import without_boilerplate
from shelfwise.llm.components import connected_components
from shelfwise.llm.html_text import visible_text
from shelfwise.llm.language import codewords, language_ids
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_duplicates import near_duplicates, without_near_duplicates
from shelfwise.llm.nearest import top_inner_products
from shelfwise.llm.packing import pack, plan_best_fit
from shelfwise.llm.quality import good_documents, quality_scores
from shelfwise.llm.token_counts import model_file, prefix_token_counts, token_counts
from shelfwise.llm.vector_duplicates import vector_duplicates

ODD_TEXTS = [None, "", " ", "\n\n", "▁ 1", "a▁ ▁b ▁", "word", "a  b\n c\t", "日本語 ▁x 🙂", "don't l'été <|endoftext|> X|y", "long" * 3000, "same text here", "same text here"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"
WORDS = [a + b for a in "ba ce di fo gu".split() for b in "la me ni po ru ta".split()]


def _docs(spark, rows):
    """Rows of (doc_id, text[, lang, source]); a column named score clashes on purpose."""
    return spark.createDataFrame([(r[0], r[1], *(r[2:] or ("en", "s1")), len(r[1] or ""), "own") for r in rows], DOCS)


def _odd(spark):
    return _docs(spark, [*enumerate(ODD_TEXTS), (None, "no id"), (4, "word"), (7, "another text", None, None)])


def _near_copies(n, seed):
    """Texts in families; members differ from their family's text in some words."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        base = random.Random(i % 6)
        words = [base.choice(WORDS) + base.choice(WORDS) for _ in range(60)]
        for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
            words[rng.randrange(60)] = rng.choice(WORDS)
        rows.append((i, " ".join(words)))
    return rows


def test_near_duplicates_match_brute_force(spark):
    rows = _near_copies(150, 1) + [(900, None), (901, ""), (902, "One two"), (903, "one  TWO"), (904, "two one")]
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    got = {r.doc_id: r for r in near_duplicates(_docs(spark, rows), words=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == root
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 16))
    rows = [(i, (centres[i % 8] + rng.normal(size=16) * 0.12).tolist(), i % 3 if i % 11 else None) for i in range(400)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(5)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None] * 16, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    fit = [(i, np.array(v), k) for i, v, k in rows if v and v[0] is not None and np.isfinite(v).all()]
    x, ids = np.stack([v for _, v, _ in fit]), np.array([i for i, _, _ in fit])
    norm = np.linalg.norm(x, axis=1)
    labels = np.array([-1 if k is None else k for _, _, k in fit])
    with np.errstate(invalid="ignore"):
        linked = (x @ x.T / norm[:, None] / norm >= 0.93) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(linked, False)
    root = ids.copy()
    while (new := np.minimum(root, np.where(linked, root, 10**9).min(axis=1))).tolist() != root.tolist():
        root = new
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates(table).collect()}
    assert got == dict(zip(ids.tolist(), zip(linked.sum(axis=1).tolist(), root.tolist()))) | {i: (0, i) for i in range(2000, 2004)}

    whole = np.floor(1024 * x).astype(np.int64)
    best = defaultdict(list)
    for r in top_inner_products(table, every=50, k=7).orderBy("query_id", "rank").collect():
        best[r.query_id].append((r.vec_id, r.score))
    for q in ids[ids % 50 == 0]:
        scores = whole @ whole[ids == q][0]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:7]
        assert best.pop(q) == [(ids[k], scores[k]) for k in order]
    assert not best


def test_token_counts_match_the_tokenizer(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _docs(spark, list(enumerate(ODD_TEXTS)))
    for r in token_counts(docs, limit=5).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert r.over_limit == (r.n_tokens > 5)
        if r.over_limit:
            assert len(model.encode(text[:r.fit_chars])) <= 5 < len(model.encode(text[:r.fit_chars + 1]))
    short = docs.where(F.length("text") < 100)
    for r in prefix_token_counts(short).collect():
        text = ODD_TEXTS[r.doc_id]
        assert r.prefix_tokens == [len(model.encode(text[:i])) for i in range(len(text) + 1)]


def test_packed_pieces_rebuild_the_documents(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = list(enumerate(ODD_TEXTS + [" ".join(WORDS[:i]) for i in range(1, 25)]))
    places = defaultdict(list)
    for r in pack(_docs(spark, rows), capacity=64).collect():
        ids = tokenizer.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids + [0]
        part = ids[r.piece * 64:(r.piece + 1) * 64]
        assert (r.start, r.length, r.ids_crc32) == (r.piece * 64, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_best_fit_plan_uses_few_sequences():
    plan = plan_best_fit({60: 10, 40: 10, 30: 4, 10: 7}, 100)
    assert max(first + -(-(end - rank) // each) for _, rank, end, first, each, _ in plan) == 12
    assert plan_best_fit({}, 100) == []


def test_quality_and_language_of_held_out_texts(spark):
    rng, rows, labels = random.Random(2), [], []
    tongues = {"aa": WORDS[:15], "bb": WORDS[15:]}
    for i in range(400):
        lang, good = ("aa", "bb")[i % 2], i % 5 != 0
        words = [rng.choice(tongues[lang]) + ("" if good else "%%%") for _ in range(rng.randrange(5, 60))]
        rows.append((i, " ".join(words) + "\n" + " ".join(words[:4]), lang, "s"))
        labels.append((i, int(good)))
    docs, marks = _docs(spark, rows + [(900, None), (901, "12 !!", None, None)]), spark.createDataFrame(labels, "doc_id long, quality int")
    scored = {r.doc_id: r for r in quality_scores(docs, marks).collect()}
    held = [i for i, r in scored.items() if r.held_out and i < 900]
    assert len(scored) == 402 and held and all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in scored.items())
    assert sum(scored[i].predicted == labels[i][1] for i in held) >= 0.95 * len(held)
    assert 0 <= scored[900].score <= 1
    kept = good_documents(docs, marks)
    assert kept.columns == docs.columns and 300 <= kept.count() <= 345
    named = {r.doc_id: r for r in language_ids(docs).collect()}
    held = [i for i, r in named.items() if r.held_out and i < 900]
    assert sum(named[i].lang_pred == rows[i][2] for i in held) >= 0.98 * len(held)
    assert named[900].lang_pred == named[901].lang_pred == "und"


def test_codewords_differ():
    for n in (2, 4, 7, 20):
        assert len({tuple(row) for row in codewords(n)}) == n


def test_shared_lines_go_and_copies_stay(spark):
    notice, own = "All made-up rights reserved.", "own words of document number"
    rows = [(i, f"{own} {i} and more of them here\n{notice}", "en", f"s{i % 12}") for i in range(24)]
    rows += [(100 + i, "a text that is copied whole to every site", "en", f"s{i}") for i in range(12)]
    got = {r.doc_id: r for r in without_boilerplate(_docs(spark, rows), min_sites=10).collect()}
    assert got[0].text == rows[0][1]                       # the first document keeps the notice
    assert all(got[i].text == rows[i][1].split("\n")[0] and got[i].n_chars == len(got[i].text) for i in range(1, 24))
    assert all(got[i].text == rows[24][1] for i in range(100, 112))
    assert without_boilerplate(_docs(spark, rows), min_sites=13).agg(F.sum("n_removed")).first()[0] == 0


def test_shared_lines_go_from_short_pages_and_from_copies(spark):
    notice, article = "A long made-up notice that is most of a short page.", "An article that twelve sites copied whole."
    rows = [(i, f"Own words {i:06}\n{notice}", "en", f"s{i % 12}") for i in range(24)]
    rows += [(100 + i, f"{article}\n{notice}", "en", f"s{i}") for i in range(12)]
    rows += [(200, notice, "en", "s1"), (201, f"{article}\nWith a line of its own.", "en", "s1")]
    got = {r.doc_id: r for r in without_boilerplate(_docs(spark, rows)).collect()}
    assert got[0].text == rows[0][1]
    assert all((got[i].text, got[i].n_removed) == (f"Own words {i:06}", 1) for i in range(1, 24))
    assert all((got[i].text, got[i].n_removed) == (article, 1) for i in range(100, 112))
    assert (got[200].text, got[200].n_chars, got[200].n_removed) == ("", 0, 1)
    assert got[201].text == "With a line of its own."


def test_mixture_meets_weights_and_passes_shortages_to_siblings(spark):
    rows = [(i, "x" * 400, "en" if i < 300 else "fr", f"s{i % 3}" if i < 300 else "s9") for i in range(340)]
    out = mix_sources(_docs(spark, rows), {"lang": {"en": 1.0, "fr": 1.0}}, fraction=0.5, epochs=2)
    tokens = {r.lang: r.n for r in out.groupBy("lang").agg(F.sum("n_tokens").alias("n")).collect()}
    assert tokens["fr"] == 40 * 2 * 100                    # all of it, twice
    assert abs(tokens["en"] - (340 * 50 - 8000)) <= 300    # the rest, by whole documents
    assert out.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    again = mix_sources(_docs(spark, rows), {"lang": {"en": 1.0, "fr": 1.0}}, fraction=0.5, epochs=2)
    assert out.select("doc_id", "epoch").exceptAll(again.select("doc_id", "epoch")).count() == 0


def test_weights_of_zero_leave_their_share_to_siblings(spark):
    rows = [(i, "x" * 400, ("en", "fr")[i % 2], f"s{i % 4}") for i in range(400)]
    out = mix_sources(_docs(spark, rows), {"lang": {"fr": 0.0}, "source": {"s0": 0.0, "s2": 3.0}}, fraction=0.2, epochs=1)
    taken = {(r.lang, r.source): r.n for r in out.groupBy("lang", "source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert taken == {("en", "s2"): 8000}
    by_domain = _docs(spark, rows).withColumn("domain", F.when(F.col("source") == "s0", "a").otherwise("b"))
    out = mix_sources(by_domain, {"source": {"s0": 0.0}, "domain": {"a": 9.0}}, fraction=0.7, epochs=1)
    assert out.agg(F.sum("n_tokens")).first()[0] == 28000


CLASHING = ["_id", "_text", "_hash", "_lines", "_tokens", "_order", "_lang", "hash", "id", "shared", "rest", "line", "passes", "label", "c0", "c3"]


def _clashing(spark, rows):
    """Documents with columns that have names used inside, each with a value of its own."""
    own = [F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")).alias(c) for c in CLASHING]
    return _docs(spark, rows).select("*", *own, F.lit(-1).alias("epoch"), F.lit(-2).alias("n_tokens"), F.lit(-3).alias("n_removed"))


def _untouched(out):
    for r in out.select("doc_id", *CLASHING, "score").collect():
        assert list(r)[1:] == [f"{c} {r.doc_id}" for c in CLASHING] + ["own"]


def test_columns_of_any_name_pass_through(spark):
    notice = "A made-up notice that all the sites share."
    docs = _clashing(spark, [(i, f"text number {i} with {i % 7} words of its own\n{notice}", "en", f"s{i}") for i in range(30)])
    clean = without_boilerplate(docs)
    assert clean.columns == docs.columns and clean.agg(F.sum("n_removed")).first()[0] == 29
    single = without_near_duplicates(docs.union(docs))
    assert single.columns == docs.columns and {r.epoch for r in single.collect()} == {-1}
    mixed = mix_sources(docs, epochs=1)
    assert {r.epoch for r in mixed.collect()} == {0} and mixed.count() == 30
    for out in (clean, single, mixed):
        _untouched(out)


@pytest.mark.parametrize("html, text", [
    ("<p>One<p>Two<ul><li>a<li>b</ul>", "One\n\nTwo\n\n- a\n- b"),
    ("<head><title>t</title><style>p{}</style><body>x<script>y</script><span hidden>z</span><b style='display: none'>w</b>", "x"),
    ("<table><tr><th>Name<th>N<tr><td>Longer<td>1</table>end", "Name    N\nLonger  1\n\nend"),
    ("<ol start=3><li>c<li>d</ol><pre>a\n  b</pre>x &amp; y<br>z", "3. c\n4. d\n\na\n  b\n\nx & y\nz"),
    ("<table><tr><td><p>One<p>Two<ul><li>a<li>b</ul><td><pre>if x:\n    y</pre></table>", "One\n\nTwo\n\n- a\n- b\n\nif x:\n    y"),
    ("<table><tr><td>k<td>v<tr><td><table><tr><td>a<td>1<tr><td>bcd<td>2</table><tr><td>long<td>w</table>",
     "k     v\n\na    1\nbcd  2\n\nlong  w"),
    (f"<table><tr><td>{'x' * 60}<td>1<tr><td>y<td>2</table>", f"{'x' * 60}  1\ny{' ' * 61}2"),
    (f"<table><tr><td>{'x' * 900}<td>1<td>a<tr><td>y<td>2<td>b</table>", f"{'x' * 900}  1  a\ny  2  b"),
    ("<table><tr><td rowspan=2>Both<td>a<td>1<tr><td>bcd<td>2<tr><td>c<td>e<td>3</table>", "Both  a    1\n      bcd  2\nc     e    3"),
    ("<table><tr><th colspan=2>Wide title<th>N<tr><td>a<td>b<td>1<tr><td colspan=900>rest</table>", "Wide title  N\na  b        1\nrest"),
    ("<table><tr><td rowspan=0>x<td>1<tr><td>2<tr><td>3<td rowspan=x>4</table>", "x  1\n   2\n   3  4"),
    ("<p>So <math><semantics><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>x=\\frac12</annotation></semantics></math>.",
     "So x= 1 2 ."),
    ("<p>a<svg><title>t</title><defs/><desc>d</desc><defs><text>e</text></defs><path d='M0'/><text>North</text><text>South</text></svg>b",
     "a North South b"),
    ("<p>Land<select><option>A<option selected>B<option>C</select>now", "Land B now"),
    ("<select><option disabled>Pick<optgroup label=g><option>A<option>B</select>", "A"),
    ("<select multiple><optgroup label=g><option>A<option>B</select>", "g\nA\nB"),
    ("<p>Code<textarea>\n<b>x</b>\n  y &lt;</textarea>end", "Code <b>x</b>\n  y < end"),
    ("<p>a<table><tr><td>" + "<div>" * 100_000 + "deep", "a\n\ndeep"), ("<ul><li>a<b><li>c</ul></b></i>d", "- a\n- c\n\nd"),
    (None, ""), ("", ""), ("</p></table><td>a</li>", "a"), ("<div>" * 5000 + "deep", "deep"), ("a < b <", "a < b <")])
def test_visible_text(html, text):
    assert visible_text(html) == text


def test_odd_and_empty_tables(spark):
    odd, empty = _odd(spark), _docs(spark, [])
    labels = spark.createDataFrame([(4, 1), (5, 0), (None, 1), (6, None)], "doc_id long, quality int")
    for docs in (odd, empty):
        n = docs.count()
        assert near_duplicates(docs).count() == n
        assert token_counts(docs).count() == n
        assert quality_scores(docs, labels).count() == n
        assert language_ids(docs).count() == n
        assert without_boilerplate(docs).count() == n
        assert pack(docs).select("doc_id", "piece").count() >= n
        assert mix_sources(docs, epochs=1).count() == n
        assert good_documents(docs, labels).columns == docs.columns
        kept = without_near_duplicates(docs)
        assert kept.columns == docs.columns and kept.where("text = 'same text here'").count() == min(n, 1)
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_duplicates(none).count() == top_inner_products(none).count() == 0


def test_forgotten_words_are_encoded_again(monkeypatch):
    """Ids stay the tokenizer's own when words move between generations or drop out."""
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 8)
    words = packing.WordIds(str(model_file(None, "word_bpe_49k.json")))
    texts = ["the cat sat on", "a mat, the cat", "naïve 1234 words here", "the cat again", "on a mat", "sat 1234", ""] * 3
    for text in texts:
        raw = np.frombuffer(text.encode(), np.uint8)
        ids, counts = words.texts(raw, np.array([0, len(raw)]), 0)
        assert ids.tolist() == [*words.tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert counts.tolist() == [len(ids)]
        assert len(words.known) <= 8
