"""Alerts for shipments that are not received in time, from the status log as a stream.

Each micro-batch is reduced to one row per shipment and written to its own
folder. An alert is written by the batch that finds its shipment overdue, and by
no other. The table of alerts is an aggregation over all rows, so a status that
reaches the log late counts in full, and a batch that runs again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import day
from shelfwise.model import AS_OF
from shelfwise.streaming.common import earlier_rows, read_batches, read_feed, run_until_caught_up

_NEWEST = ["warehouse_id", "store_id", "product_id", "shipment_date"]
_SCHEMA = ("shipment_id string, newest struct<status_updated_at: timestamp, warehouse_id: string, "
           "store_id: string, product_id: string, shipment_date: date>, closed_at timestamp")
_RAISED = "shipment_id string, warehouse_id string, store_id string, product_id string, shipment_date date, alert_date date"


def shipment_changes(log: DataFrame) -> DataFrame:
    """Per shipment: its newest row's ids and date, and when it was first closed
    (Received, Partially Received or Cancelled)."""
    closing = F.lower(F.trim("shipment_status")).isin("received", "partially received", "cancelled")
    return (log.withColumn("shipment_date", day("shipment_date"))
            .groupBy("shipment_id")
            .agg(F.max(F.struct("status_updated_at", *_NEWEST)).alias("newest"),
                 F.min(F.when(closing, F.col("status_updated_at"))).alias("closed_at")))


def _merged(changes: DataFrame) -> DataFrame:
    return changes.groupBy("shipment_id").agg(F.max("newest").alias("newest"), F.min("closed_at").alias("closed_at"))


def _is_late(after_days: int, now: Column) -> Column:
    """Whether a shipment was closed after its alert date, or is open and past it."""
    return F.date_add("newest.shipment_date", after_days) < F.coalesce(F.to_date("closed_at"), now)


def stream_open_shipment_alerts(spark: SparkSession, source: str, output: str, checkpoint: str,
                                after_days: int = 14, end_date: str = AS_OF,
                                files_per_batch: int = 1) -> DataFrame:
    """Raise an alert for each shipment still not received ``after_days`` after
    it was sent. Returns the alerts as of ``end_date``, as
    ``shipment_alerts_table`` reads them at any time.

    Each batch keeps its changes (``changes/``), the shipments still open after
    it (``open/``) and the alerts that fell due by its latest status (``raised/``,
    for whoever acts on them). It reads what the log holds on its own shipments,
    and the open ones of the batch before."""
    feed = read_feed(spark, source, "shipments", files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        shipment_changes(batch).sortWithinPartitions("shipment_id").write.mode("overwrite").parquet(
            f"{output}/changes/batch_id={batch_id}")
        changes = spark.read.schema(_SCHEMA).parquet(f"{output}/changes/batch_id={batch_id}")
        ids = changes.select("shipment_id")
        known = earlier_rows(spark, f"{output}/changes", _SCHEMA, batch_id, "shipment_id", ids)
        waiting = read_batches(spark, f"{output}/open", _SCHEMA).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        now = _merged(changes.unionByName(known)).unionByName(waiting.join(ids, "shipment_id", "left_anti"))
        late = F.coalesce(_is_late(after_days, changes.agg(F.to_date(F.max("newest.status_updated_at"))).scalar()), F.lit(False))
        raised = read_batches(spark, f"{output}/raised", _RAISED).where(F.col("batch_id") < batch_id).select("shipment_id")
        (now.where(late).join(raised, "shipment_id", "left_anti")
         .select("shipment_id", *[f"newest.{c}" for c in _NEWEST], F.date_add("newest.shipment_date", after_days).alias("alert_date"))
         .write.mode("overwrite").parquet(f"{output}/raised/batch_id={batch_id}"))
        now.where(~late & F.col("closed_at").isNull()).write.mode("overwrite").parquet(f"{output}/open/batch_id={batch_id}")

    run_until_caught_up(feed.writeStream.foreachBatch(apply), checkpoint)
    return shipment_alerts_table(spark, output, after_days, end_date)


def shipment_alerts_table(spark: SparkSession, output: str, after_days: int = 14,
                          end_date: str = AS_OF) -> DataFrame:
    """Shipments that were closed after their alert date, or not by the end date."""
    latest = _merged(read_batches(spark, f"{output}/changes", _SCHEMA).drop("batch_id"))
    return latest.where(_is_late(after_days, F.lit(end_date).cast("date"))).select(
        "shipment_id", *[f"newest.{c}" for c in _NEWEST],
        F.date_add("newest.shipment_date", after_days).alias("alert_date"), "closed_at")
