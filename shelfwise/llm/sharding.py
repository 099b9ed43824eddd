"""Reproducible shuffling of rows into shards of equal length.

Rows get global numbers in the order of a hash of their contents, and a Feistel
network permutes these numbers. The network works on the next power of two;
numbers that fall outside the table walk on along their cycle until they are
back inside, so the result is a permutation of exactly the table's numbers. A
row's shard and slot are then plain arithmetic on its permuted number: no shard
is ever counted or balanced. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

ROUNDS = 6
# A walk takes less than two steps on average, and each further one is at most half as likely.
SHORT_WALK, LONG_WALK = 12, 500


def _feistel(number: Column, bits: int, seed: int) -> Column:
    """A permutation of 0..2^bits-1. In turn, each half is changed by a hash of the other one."""
    low_bits = bits // 2
    low, high = (1 << low_bits) - 1, (1 << (bits - low_bits)) - 1

    def turn(value: Column, key: Column) -> Column:
        upper = value.bitwiseXOR(F.shiftleft(F.xxhash64(key, value.bitwiseAND(F.lit(low))).bitwiseAND(F.lit(high)), low_bits))
        lower = value.bitwiseXOR(F.xxhash64(key, F.shiftright(value, low_bits)).bitwiseAND(F.lit(low)))
        return F.when(key % 2 == 0, upper).otherwise(lower)

    keys = F.array(*[F.lit(seed * ROUNDS * 2 + i).cast("long") for i in range(ROUNDS)])
    return F.aggregate(keys, number, turn)


def permuted(number: Column, count: int, seed: int = 17) -> Column:
    """The place of `number` in a permutation of 0..count-1 that depends on `count` and `seed` alone."""
    bits = max(2, (count - 1).bit_length())

    def walk(start: Column, steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start,
                           lambda at, _: F.when(at < count, at).otherwise(_feistel(at, bits, seed)))

    near = walk(_feistel(number.cast("long"), bits, seed), SHORT_WALK)
    lost = F.raise_error(F.lit("a walk has not returned: take another seed")).cast("long")

    # `transform` names a walk's end, so that it is computed once.
    def far(start: Column) -> Column:
        return F.transform(F.array(walk(start, LONG_WALK)), lambda at: F.when(at < count, at).otherwise(lost))[0]
    return F.transform(F.array(near), lambda at: F.when(at < count, at).otherwise(far(at)))[0]


def numbered(rows: DataFrame) -> DataFrame:
    """`rows` with global numbers from 0 in the first column, in the order of a hash of all columns.

    The order does not depend on how the table is stored or read. Rows equal in
    every column are interchangeable, and are dealt over tasks like others.
    """
    names = [f"c{i}" for i in range(len(rows.columns))]
    order = ["order", "next", "copy"]          # two hashes tell even the rows of a very long table apart
    hashed = rows.toDF(*names).select("*", F.xxhash64(*names).alias("order"), F.xxhash64(F.lit(1), *names).alias("next"),
                                      F.monotonically_increasing_id().alias("copy"))
    # The sorted parts are written, so their numbers and lengths are fixed from here on.
    place = F.monotonically_increasing_id()
    parts = stored(hashed.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select(*names, F.shiftright(place, 33).alias("part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("place")), "numbered")
    sizes = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    # One row for each part of the table.
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return parts.join(before, "part").select((F.col("before") + F.col("place")).alias("number"), *names).toDF("number", *rows.columns)


def shuffled_into_shards(rows: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """`rows` with a shard (from 0) and a slot in it (from 0, without gaps), in the last two columns.

    The shuffle depends on the rows' contents, `shards` and `seed` only. Shard
    lengths differ by at most one. All rows pass through, nulls and repeated rows
    included, with all columns but those named shard or slot, which are replaced.
    Map columns can't be hashed and must be left out. An empty table gives an
    empty result.
    """
    rows = rows.select(*[f"`{c}`" for c in rows.columns if c not in ("shard", "slot")])
    names = [f"c{i}" for i in range(len(rows.columns))]
    plain = numbered(rows).toDF("number", *names)
    place = permuted(F.col("number"), max(1, plain.count()), seed)
    placed = plain.select(*names, place.alias("place"))
    return placed.select(*names, (F.col("place") % shards).cast("int").alias("shard"),
                         F.expr(f"place div {int(shards)}").alias("slot")).toDF(*rows.columns, "shard", "slot")


def write_shards(rows: DataFrame, folder: str, shards: int = 8, seed: int = 17) -> None:
    """Writes `rows` to folders shard=0, shard=1, ... of the new `folder`, in the order of their slots.

    A shard has as many files as its size asks for, each a range of its slots.
    """
    placed = shuffled_into_shards(rows, shards, seed)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
