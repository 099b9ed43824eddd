"""Incremental loading: merging newly arrived rows into keyed tables.

A keyed table is stored as Parquet partitioned by month. Merging a batch
rewrites only the months it touches: the months of its rows and the months
where its keys are already stored. The merged months are first written to a
staging folder, then swapped in with dynamic partition overwrite, so a merge
that fails leaves the table as it was, and running the same batch again gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import day, month_text
from shelfwise.model import MONTH_PART, RAW_SCHEMAS
from shelfwise.operators.quality import current_shipment_rows, validated_sales
from shelfwise.retail import Retail, latest_rows
from shelfwise.sources.parts import has_parts, read_parts, replace_parts
from shelfwise.sources.tables import new_run_dir
from shelfwise.streaming.common import finished_batches, read_feed, run_until_caught_up

PART = MONTH_PART


def merge_latest(spark: SparkSession, batch: DataFrame, target: str, key: str, order_col: str,
                 month_of: Column, staging: str) -> None:
    """Merge ``batch`` into the table at ``target``: per key, the row with the
    latest ``order_col`` wins, whichever batch brought it. A month whose last row
    moves to another month becomes empty."""
    batch = batch.withColumn(PART, F.coalesce(month_of, F.lit("none")))
    months = batch.select(PART)
    merged = batch
    if has_parts(spark, target, PART):
        stored = read_parts(spark, target).withColumn(PART, F.col(PART).cast("string"))
        moved = stored.join(batch.select(key).distinct(), key, "left_semi").select(PART)
        months = months.union(moved).distinct()
        merged = stored.join(months, PART, "left_semi").unionByName(batch)
    replace_parts(latest_rows(merged, key, order_col), target, PART, months, staging)


def ingest_sales_increment(spark: SparkSession, landing: str, tables: str, target: str,
                           quarantine: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Load raw sales files that arrived in ``landing`` since the last run.

    The file stream's checkpoint records which files were loaded, so each run
    reads only new ones. Checked rows are set aside by batch, and invalid ones go
    to ``quarantine/batch_id=N`` with a reason. Once the run has caught up, the
    valid rows, with ``sale_date`` as a date, are merged into ``target`` by sale_id (latest
    recorded_at wins) in one go, so the stored sales are read once in a run and
    not for each file. Batches that a stopped run left unmerged are merged by the
    next. Store and product ids are checked against the tables under ``tables``.
    Returns the merged table."""
    r = Retail.load(spark, tables)
    stores, products = r.stores, r.products
    checked, merged = f"{checkpoint}-checked", f"{checkpoint}-merged"

    def load(batch: DataFrame, batch_id: int) -> None:
        place = f"{checked}/batch_id={batch_id}"
        validated_sales(batch, stores, products).write.mode("overwrite").parquet(place)
        (spark.read.parquet(place).where(F.col("reason").isNotNull())
         .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))

    feed = read_feed(spark, landing, "store_sales", files_per_batch)
    run_until_caught_up(feed.writeStream.foreachBatch(load), checkpoint)
    last = max(finished_batches(spark, merged), default=-1)
    waiting = [i for i in finished_batches(spark, checked) if i > last]
    if waiting:
        rows = spark.read.parquet(*[f"{checked}/batch_id={i}" for i in waiting])
        valid = rows.where(F.col("reason").isNull()).drop("reason").withColumn("sale_date", day("sale_date"))
        merge_latest(spark, valid, target, "sale_id", "recorded_at", month_text(F.col("sale_date")),
                     f"{checkpoint}-staging/batch_id={waiting[-1]}")
        # Written after the merge: a run stopped in between merges these batches again, which changes nothing.
        spark.range(0).write.mode("overwrite").parquet(f"{merged}/batch_id={waiting[-1]}")
    return read_parts(spark, target).select(*[c for c, _ in RAW_SCHEMAS["store_sales"]])


def merge_current_sales(r: Retail, target: str) -> Retail:
    """Merge the raw sales of ``r`` into the table of current sales at ``target``
    (built if there is none) and return ``r`` reading its sales from there.

    ``r`` may hold all sales or only those that arrived since the last merge."""
    merge_latest(r.spark, r.store_sales, target, "sale_id", "recorded_at",
                 month_text(day("sale_date")), new_run_dir(r.spark, "staging"))
    return r.with_current_sales(target)


def apply_shipment_updates(spark: SparkSession, updates: DataFrame, target: str,
                           staging: str) -> DataFrame:
    """Upsert one increment of the shipment status log into the
    current-shipments table at ``target``: per shipment, the row with the
    latest status_updated_at, status normalised and dates parsed."""
    merge_latest(spark, current_shipment_rows(updates), target, "shipment_id",
                 "status_updated_at", month_text(F.col("shipment_date")), staging)
    return read_parts(spark, target).select(*[c for c, _ in RAW_SCHEMAS["shipments"]])


def merge_shipment_updates(source, path: str | None = None, /, target: str | None = None) -> DataFrame:
    """Merge the whole shipment status log into a current-shipments table
    (a new one under the shared folder unless ``target`` is given)."""
    r = source if isinstance(source, Retail) else Retail.load(source, path)
    target = target or new_run_dir(r.spark, "current-shipments")
    return apply_shipment_updates(r.spark, r.shipments, target, new_run_dir(r.spark, "staging"))
