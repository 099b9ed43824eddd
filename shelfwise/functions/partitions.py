"""How rows are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows to as many partitions as ``spark.sql.shuffle.partitions`` says, equal keys to the same one.

    A grouping by these keys then needs no shuffle, and no task has to hold the
    groups of the part of a table it reads. Left to itself, Spark merges partitions by their
    compressed size; ids compress so well that a task would get millions of them."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
