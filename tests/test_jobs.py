"""Merges, published tables and streams that survive corrections, stops and late
rows. All rows are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import sales
from shelfwise.sources import ingest
from shelfwise.sources.ingest import apply_shipment_updates
from shelfwise.sources.reconcile import compare_tables, reconcile_stored_tables
from shelfwise.sources.tables import load_retail_tables, new_run_dir
from shelfwise.streaming import common
from shelfwise.streaming.shipments_feed import stream_open_shipment_alerts
from tests.tables import STORES, at, frame, retail


def _shipment(i, sent, updated, status="In Transit"):
    return {"shipment_id": i, "warehouse_id": "WH1", "store_id": "ST001", "product_id": "P1", "quantity": 6,
            "shipment_date": sent, "shipment_status": status, "status_updated_at": at(updated)}


def _merge(spark, target, *rows):
    out = apply_shipment_updates(spark, frame(spark, "shipments", list(rows)), target, new_run_dir(spark, "t-staging"))
    return {(r.shipment_id, str(r.shipment_date)) for r in out.collect()}


def test_correction_that_empties_a_month_leaves_one_row(spark):
    target = new_run_dir(spark, "t-shipments")
    _merge(spark, target, _shipment("A", "2025-05-03", "2025-05-03"), _shipment("B", "2025-06-03", "2025-06-03"))
    assert _merge(spark, target, _shipment("A", "2025-06-01", "2025-06-05")) == {("A", "2025-06-01"), ("B", "2025-06-03")}
    assert _merge(spark, target, _shipment("C", "2025-05-09", "2025-06-06")) == {
        ("A", "2025-06-01"), ("B", "2025-06-03"), ("C", "2025-05-09")}


def test_merge_recovers_from_a_stopped_first_write(spark):
    target = new_run_dir(spark, "t-shipments")
    os.makedirs(target.removeprefix("file:") + "/_temporary/0")
    assert _merge(spark, target, _shipment("A", "2025-05-03", "2025-05-03")) == {("A", "2025-05-03")}


def _sale(i, qty, day, **more):
    return {"sale_id": f"S{i}", "store_id": "ST001", "product_id": "P1", "sale_date": day, "quantity_sold": qty,
            "total_amount": float(qty), "discount": 0.2, "recorded_at": at("2025-07-01")} | more


@pytest.mark.parametrize("months", [["2025-05", "2025-06"], None])
def test_emptied_month_disappears_from_daily_sales(spark, months):
    target = new_run_dir(spark, "t-daily")
    sales.daily_store_product_sales(retail(spark, store_sales=[_sale(1, 1, "2025-05-03"), _sale(2, 2, "2025-06-03")]), target=target)
    out = sales.daily_store_product_sales(retail(spark, store_sales=[_sale(2, 3, "2025-06-03")]), target=target, months=months)
    assert [(str(r.sale_date), r.units) for r in out.collect()] == [("2025-06-03", 3)]


def test_late_receipt_clears_its_alert_in_any_time_zone(spark):
    source, output, checkpoint = (new_run_dir(spark, f"t-{x}") for x in ("feed", "alerts", "checkpoint"))

    def arrive(*rows):
        frame(spark, "shipments", list(rows)).coalesce(1).write.mode("append").parquet(source)
        return {r.shipment_id: r.closed for r in stream_open_shipment_alerts(
            spark, source, output, checkpoint, end_date="2025-08-01").withColumn("closed", F.unix_timestamp("closed_at")).collect()}

    assert arrive(_shipment("A", "2025-05-01", "2025-05-01"), _shipment("B", "2025-05-01", "2025-05-01")) == {"A": None, "B": None}
    arrive(_shipment("C", "2025-07-30", "2025-07-30"))
    # A was received in time, but the log has it last; B came late.
    closed = _shipment("B", "2025-05-01", "2025-06-20", "Received")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = arrive(_shipment("A", "2025-05-01", "2025-05-05", "Received"), closed)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {"B": int(closed["status_updated_at"].timestamp())}


def _stopped(folder, batch):
    """Leaves what a write that was stopped half-way leaves."""
    os.makedirs(f"{folder.removeprefix('file:')}/batch_id={batch}/_temporary/0/task")


def test_unreadable_history_is_an_error(spark):
    history = new_run_dir(spark, "t-none")
    assert common.read_batches(spark, history, "a int").count() == 0
    _stopped(history, 0)
    assert common.read_batches(spark, history, "a int").count() == 0
    with open(f"{history.removeprefix('file:')}/batch_id=0/part-0.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        common.read_batches(spark, history, "a int").count()


def _land(spark, source, table, *rows):
    frame(spark, table, list(rows)).coalesce(1).write.mode("append").parquet(source)


def _stops_once(monkeypatch, owner, name, calls):
    """Makes a function fail when it is first called, and counts its calls."""
    real = getattr(owner, name)

    def run(*args, **more):
        calls.append(name)
        if len(calls) == 1:
            raise RuntimeError("stopped")
        return real(*args, **more)
    monkeypatch.setattr(owner, name, run)


def test_a_run_merges_all_its_files_at_once_and_after_a_stop(spark, monkeypatch):
    tables, source, work, calls = *(new_run_dir(spark, f"t-{x}") for x in ("tables", "feed", "ingest")), []
    frame(spark, "stores", STORES).write.parquet(f"{tables}/stores.parquet")
    frame(spark, "products", [{"product_id": "P1"}]).write.parquet(f"{tables}/products.parquet")
    _stops_once(monkeypatch, ingest, "merge_latest", calls)

    def load():
        return ingest.ingest_sales_increment(spark, source, tables, f"{work}/sales", f"{work}/bad", f"{work}/checkpoint").collect()
    for i in range(3):
        _land(spark, source, "store_sales", _sale(i, 1, "2025-05-03"), _sale(9, i + 1, "2025-06-04", recorded_at=at(f"2025-07-0{i + 1}")))
    with pytest.raises(RuntimeError):
        load()
    _land(spark, source, "store_sales", _sale(0, 5, "2025-07-03", recorded_at=at("2025-07-09")), _sale(4, 0, "2025-07-03"))
    assert {x.sale_id: x.quantity_sold for x in load()} == {"S0": 5, "S1": 1, "S2": 1, "S9": 3}
    assert len(load()) == 4 and len(calls) == 2


def test_running_totals_read_few_batches(spark):
    totals = common.RunningTotals(spark, new_run_dir(spark, "t-totals"), "k string", ["n"], whole_every=3)
    for batch in range(8):
        totals.add(spark.createDataFrame([("a", 1), ("a", batch), ("b", 1)], "k string, n long"), batch)
        assert dict(totals.read(before=batch + 1).collect()) == {"a": batch + 1 + sum(range(batch + 1)), "b": batch + 1}
    files = totals.read().inputFiles()
    assert {f.split("/")[-3] + "/" + f.split("/")[-2] for f in files} == {"totals/batch_id=5", "changes/batch_id=6", "changes/batch_id=7"}
    totals.add(spark.createDataFrame([("a", 5)], "k string, n long"), 5)            # the batch runs again
    assert dict(totals.read(before=6).collect()) == {"a": 5 + sum(range(5)) + 5, "b": 5}


def test_a_batch_looks_up_its_own_range_of_ids(spark):
    log = new_run_dir(spark, "t-log")
    spark.createDataFrame([("S1",), ("S5",), ("S7",)], "sale_id string").write.parquet(f"{log}/batch_id=0")
    found = common.earlier_rows(spark, log, "sale_id string", 1, "sale_id", spark.createDataFrame([("S5",), ("S6",)], "sale_id string"))
    assert [x.sale_id for x in found.collect()] == ["S5"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(sale_id,S5)" in plan and "LessThanOrEqual(sale_id,S6)" in plan


def test_each_alert_is_raised_by_one_batch(spark):
    source, output = new_run_dir(spark, "t-feed"), new_run_dir(spark, "t-alerts")
    _stopped(f"{output}/changes", 0)
    raised = []
    for rows in ([_shipment("A", "2025-05-01", "2025-05-01"), _shipment("B", "2025-05-01", "2025-05-01"), _shipment("D", None, "2025-05-01")],
                 [_shipment("C", "2025-05-20", "2025-05-20"), _shipment("B", "2025-05-01", "2025-05-05", "Received")],
                 [_shipment("A", "2025-05-01", "2025-05-25", "Received"), _shipment("B", "2025-05-01", "2025-05-01")],
                 [_shipment("A", "2025-05-01", "2025-05-25", "Received"), _shipment("E", "2025-07-01", "2025-07-01")]):
        _land(spark, source, "shipments", *rows)
        stream_open_shipment_alerts(spark, source, output, f"{output}-checkpoint", end_date="2025-07-01").collect()
        now = spark.read.parquet(f"{output}/raised").collect()
        raised.append(sorted((x.shipment_id, x.batch_id) for x in now))
    # A is overdue when C is sent, and C by July. B came in time, and D has no date.
    assert raised == [[], [("A", 1)], [("A", 1)], [("A", 1), ("C", 3)]]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_written_tables_load_again(spark, fmt):
    odd = [{"store_id": " a ", "store_name": 'says "x", y', "city": ""}, {"store_id": "b\\", "store_name": "two\nlines"}, {}]
    r = retail(spark, stores=STORES + odd + odd, store_sales=[
        _sale(1, 2, "2025-05-03"), _sale(2, 2, None), _sale(3, 2, "3 May", recorded_at=datetime(2025, 5, 3, 1, 2, 3, 456789))])
    target = new_run_dir(spark, "t-tables")
    counts = {x.table_name: tuple(x)[1:] for x in reconcile_stored_tables(r, target=target, fmt=fmt).collect()}
    assert len(counts) == 9 and counts["stores"] == (8, 8, 0, 0) and counts["store_sales"] == (3, 3, 0, 0)
    assert all(c[2:] == (0, 0) for c in counts.values())
    assert {x.table_name: x.row_count for x in load_retail_tables(spark, target, fmt).collect()}["stores"] == 8
    # A store lost from the copy and a sale added to it.
    changed = retail(spark, stores=STORES + odd + odd[:2], store_sales=[
        _sale(1, 2, "2025-05-03"), _sale(1, 2, "2025-05-03"), _sale(2, 2, None), _sale(3, 2, None, recorded_at=datetime(2025, 5, 3, 1, 2, 3, 456789))])
    counts = {x.table_name: tuple(x)[1:] for x in compare_tables(r, changed).collect()}
    assert counts["stores"] == (8, 7, 1, 0) and counts["store_sales"] == (3, 4, 0, 1)
