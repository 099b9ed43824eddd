"""Pieces shared by the streaming jobs.

Every job writes each micro-batch to its own folder ``batch_id=N`` under an
output folder, replacing that folder if the batch runs again. After a stop, the
query restarts from its checkpoint and re-runs at most the unfinished batch,
so its folder is rewritten rather than appended to: nothing is lost or counted
twice. Final tables are small aggregations over these batch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.model import raw_schema
from shelfwise.sources.parts import path_exists


def read_feed(spark: SparkSession, source: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the raw table's files arriving in ``source``, oldest first."""
    return (spark.readStream.schema(raw_schema(table))
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def batch_writer(output: str, prepare=None):
    """A foreachBatch function writing each batch to ``output/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch, batch_id) if prepare else batch
        out.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """All batch folders written so far; none where a first write was stopped or
    never began. The schema is given, so a folder without files is no error, and
    unreadable files are."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.schema(schema + ", batch_id int").parquet(output)


def earlier_rows(spark: SparkSession, output: str, schema: str, batch_id: int, key: str, keys: DataFrame) -> DataFrame:
    """Rows of the batches before ``batch_id`` that have one of ``keys``.

    Ids mostly grow with time, and a batch's ids lie in a range of their own. The
    range is pushed to the scan, which skips the files of all other times, so a
    lookup reads the days that the batch reaches back to, not the whole log."""
    low, high = keys.agg(F.min(key), F.max(key)).first()
    return (read_batches(spark, output, schema).where((F.col("batch_id") < batch_id) & F.col(key).between(low, high))
            .join(keys, key, "left_semi").drop("batch_id"))


def finished_batches(spark: SparkSession, folder: str) -> list[int]:
    """The batches whose folders are complete, in order."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found)


def count_waiting(spark: SparkSession, arrived: str, counted: str, count: Callable[[list[int], int], None]) -> None:
    """Calls ``count`` with the batches set aside in ``arrived`` after the last one in ``counted``, and that last one
    (-1 if there is none). Does nothing where no batch waits."""
    done = max(finished_batches(spark, counted), default=-1)
    waiting = [i for i in finished_batches(spark, arrived) if i > done]
    if waiting:
        count(waiting, done)


class RunningTotals:
    """Sums per key over all batches, kept as changes and, every few batches, whole totals.

    A reader needs the last whole totals and the few changes after them, however
    many batches there were."""

    def __init__(self, spark: SparkSession, folder: str, keys: str, sums: list[str], whole_every: int = 10):
        self.spark, self.folder, self.whole_every = spark, folder, whole_every
        self.keys = [part.split()[0] for part in keys.split(", ")]
        self.sums = sums
        self.schema = ", ".join([keys, *[f"{c} long" for c in sums]])

    def read(self, before: int | None = None) -> DataFrame:
        """The totals, or those before a batch."""
        whole, changes = ([i for i in finished_batches(self.spark, f"{self.folder}/{kind}") if before is None or i < before]
                          for kind in ("totals", "changes"))
        last = max(whole, default=-1)
        paths = [f"{self.folder}/totals/batch_id={i}" for i in whole[-1:]]
        paths += [f"{self.folder}/changes/batch_id={i}" for i in changes if i > last]
        rows = self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
        return self._summed(rows)

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(c).cast("long").alias(c) for c in self.sums])

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Writes a batch's changes; again if the batch runs again."""
        place = f"{self.folder}/changes/batch_id={batch_id}"
        self._summed(changes).write.mode("overwrite").parquet(place)
        whole, changes = ([i for i in finished_batches(self.spark, f"{self.folder}/{kind}") if i <= batch_id]
                          for kind in ("totals", "changes"))
        last = max((i for i in whole if i < batch_id), default=-1)
        if sum(i > last for i in changes) >= self.whole_every:
            whole = self.read(before=batch_id).unionByName(self.spark.read.schema(self.schema).parquet(place))
            self._summed(whole).write.mode("overwrite").parquet(f"{self.folder}/totals/batch_id={batch_id}")
