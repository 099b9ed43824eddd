"""The corpus pipeline from documents to sequences. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from shelfwise.llm.storage import settled, stored
from shelfwise.sources.tables import new_run_dir

NOTICE = "All the made-up rights of this site are reserved."


def _folder(spark, rows, labels):
    folder = new_run_dir(spark, "t-corpus")
    docs = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("*", *[F.lit("own").alias(c) for c in ("_id", "_text", "score", "hash")]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_what_the_one_before_kept(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abdeilmnorstu") for _ in range(6)) for _ in range(300)]
    good = [" ".join(rng.choice(words) for _ in range(40)) for _ in range(120)]
    rows = [(i, f"{t}\n{NOTICE}", f"s{i % 12}") for i, t in enumerate(good)]
    rows += [(1000 + i, rows[i][1], "s1") for i in range(30)]                                   # exact copies
    rows += [(2000 + i, " ".join("$$%%&&##" for _ in range(40)), "s2") for i in range(60)]      # bad texts
    folder = _folder(spark, rows, [(i, int(i < 2000)) for i, _, _ in rows])
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "t-stage")
        seen[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == columns
        if name == "line dedup":
            assert docs.where(F.contains("text", F.lit(NOTICE))).count() <= 2
    assert seen["quality"] == seen["line dedup"] == {i for i, _, _ in rows if i < 2000}
    assert seen["near-duplicates"] == set(range(120))
    assert seen["packing"] == seen["mixture"] <= set(range(120)) and len(seen["mixture"]) >= 100
    assert {r.doc_id for r in run(spark, folder).collect()} == seen["packing"]


def test_intermediate_tables_are_removed(spark):
    made = []

    def make():
        step = stored(spark.range(3), "t-step")
        made.extend(step.inputFiles())
        return step.where("id > 0")
    kept = settled(spark, make, "t-result")
    assert kept.count() == 2 and made and not any(os.path.exists(f.removeprefix("file://")) for f in made)


def test_odd_and_empty_documents(spark):
    odd = [(1, None, None), (2, "", "s1"), (3, "one", "s1"), (3, "one", "s1"), (None, "two words", None)]
    for rows in (odd, []):
        packed = run(spark, _folder(spark, rows, [(1, 1), (2, None)]))
        assert (packed.count() > 0) == bool(rows)
