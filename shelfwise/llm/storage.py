"""Tables written once to the cluster's shared folder and read back."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.tables import new_run_dir

BATCH_BYTES = 16 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

#: Parquet measures a row group only after 100 rows unless told otherwise, and 100 blocks
#: of texts or vectors fill a task's memory, when written and again when read.
_ROW_GROUPS = {"parquet.block.size": str(BATCH_BYTES), "parquet.page.size.row.check.min": "1"}

#: Tables written since the innermost `settled` began.
_written: ContextVar[list[str]] = ContextVar("written", default=[])


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Removes tables that `stored` wrote in this run."""
    for path in paths:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def settled(spark: SparkSession, make: Callable[[], DataFrame], label: str) -> DataFrame:
    """The table that `make` returns, stored, without the intermediate tables that it took."""
    before = _written.set([])
    try:
        result = stored(make(), label)
        *used, kept = _written.get()
        remove_tables(spark, used)
    finally:
        _written.reset(before)
    _written.get().append(kept)
    return result


def numbered_columns(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """`df` with columns c0, c1, ... and the new name of each, so that none clashes with names used inside."""
    names = {name: f"c{i}" for i, name in enumerate(df.columns)}
    return df.toDF(*names.values()), names


@contextmanager
def bounded_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, Python workers get rows in batches of some 16 MB. Spark counts rows
    alone unless told otherwise, and 10,000 long texts or blocks of vectors fill a
    worker. A limit that the session already has stays."""
    if spark.conf.get(_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_SETTING)


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written as Parquet to a new shared folder and read again.

    This ends the lineage, so a lost executor costs a reread and no new
    computation, and Spark knows the true size when it picks a join.
    """
    path = new_run_dir(df.sparkSession, label)
    _written.get().append(path)
    with bounded_batches(df.sparkSession):
        df.write.options(**_ROW_GROUPS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
