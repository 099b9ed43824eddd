"""Shuffled shards: a true permutation, whole rows and the same places each time. Rows are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.sharding import permuted, shuffled_into_shards, write_shards
from shelfwise.sources.tables import new_run_dir

ROWS = [(i, f"text {i}", "own", 1) for i in range(500)] + [(7, "repeated", None, None)] * 300 + [(None, None, None, None)] * 3


def _rows(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, place string, slot int")


@pytest.mark.parametrize("count", [1, 2, 3, 5, 8, 9, 1000, 4097])
def test_numbers_are_permuted(spark, count):
    places = [r[0] for r in spark.range(count).orderBy("id").select(permuted(F.col("id"), count)).collect()]
    assert sorted(places) == list(range(count))
    if count > 100:
        assert places != sorted(places)
        other = [r[0] for r in spark.range(count).orderBy("id").select(permuted(F.col("id"), count, seed=3)).collect()]
        assert sum(a == b for a, b in zip(places, other)) < 10


def test_shards_are_level_gapless_and_reproducible(spark):
    placed = shuffled_into_shards(_rows(spark), shards=7)
    assert placed.columns == ["doc_id", "text", "place", "shard", "slot"]
    rows, slots = placed.collect(), defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7)) and {len(s) for s in slots.values()} <= {len(ROWS) // 7, len(ROWS) // 7 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(tuple(r)[:3] for r in rows) == Counter(r[:3] for r in ROWS)
    again = shuffled_into_shards(_rows(spark).orderBy(F.rand(5)).repartition(5), shards=7).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


def test_written_shards_are_in_order(spark):
    folder = new_run_dir(spark, "t-shards")
    write_shards(_rows(spark), folder, shards=3)
    files = spark.read.parquet(folder).select("shard", "slot", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at")).collect()
    found = defaultdict(list)
    for r in sorted(files, key=lambda r: r.at):
        found[r.file].append((r.shard, r.slot))
    assert sum(map(len, found.values())) == len(ROWS) and all(x == sorted(x) for x in found.values())


def test_empty_table(spark):
    assert shuffled_into_shards(_rows(spark).where(F.lit(False))).count() == 0
