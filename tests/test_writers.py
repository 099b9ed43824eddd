"""Jobs that write tables: month-only rewrites, refusal to overwrite, and
publishing that leaves old tables intact when a report fails. Rows are made
up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import sales
from shelfwise.sources.tables import new_run_dir, shared_dir, write_retail_tables
from tests.tables import STORES, at, retail


def _sale(i, qty, day):
    return {"sale_id": f"S{i}", "store_id": "ST001", "product_id": "P1", "sale_date": day,
            "quantity_sold": qty, "total_amount": float(qty), "discount": 0.0,
            "recorded_at": at("2025-07-01")}


def test_daily_fact_rerun_replaces_only_that_month(spark):
    target = new_run_dir(spark, "t-daily")
    first = retail(spark, store_sales=[_sale(1, 1, "2025-05-03"), _sale(2, 2, "2025-06-03")])
    sales.daily_store_product_sales(first, target=target)
    second = retail(spark, store_sales=[_sale(1, 7, "2025-05-03"), _sale(3, 5, "2025-06-04")])
    out = sales.daily_store_product_sales(second, target=target, months=["2025-06"])
    got = {r.sale_date.isoformat(): r.units for r in out.collect()}
    assert got == {"2025-05-03": 1, "2025-06-04": 5}


def test_write_tables_refuses_to_overwrite_unless_asked(spark):
    r = retail(spark, stores=STORES, store_sales=[_sale(1, 1, "2025-05-03"), _sale(2, 1, None)])
    target = new_run_dir(spark, "t-write")
    counts = {x.table_name: x.rows_written for x in write_retail_tables(r, target=target).collect()}
    assert counts["stores"] == 2 and counts["store_sales"] == 2
    back = spark.read.parquet(f"{target}/store_sales")
    assert back.where(F.col("sale_month").isNull()).count() == 1
    with pytest.raises(Exception):
        write_retail_tables(r, target=target)
    write_retail_tables(r, target=target, mode="overwrite")


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self._dir = checkpoint_dir

    def getCheckpointDir(self):
        return self._dir


class _Conf:
    def get(self, key, default=None):
        return default


class _Session:
    """Stands in for a session on a cluster; only what shared_dir reads."""

    def __init__(self, master, checkpoint_dir=None):
        self.sparkContext = _Context(master, checkpoint_dir)
        self.conf = _Conf()


def test_shared_dir_uses_the_sessions_checkpoint_folder():
    session = _Session("yarn", "hdfs://shared/checkpoints/")
    assert shared_dir(session) == "hdfs://shared/checkpoints"


def test_shared_dir_refuses_a_local_folder_on_a_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session("spark://master:7077"))
