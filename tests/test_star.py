"""Reports over tables derived from the star schema: known population sizes
and agreements between reports that must hold on clean data."""

from __future__ import annotations

import os

import pytest

from shelfwise.plans.star import derive_retail


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return derive_retail(spark, os.path.join(data_dir, "sf0.001"))


def test_every_nation_and_supplier_takes_part(spark, data_dir, star):
    count = lambda t: spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{t}.parquet")).count()
    stores, warehouses = star.stores.select("store_id"), star.warehouses.select("warehouse_id")
    assert stores.distinct().count() == count("nation") and warehouses.distinct().count() == count("supplier")
    for facts in (star.store_sales, star.store_inventory, star.shipments):
        assert facts.select("store_id").distinct().exceptAll(stores).count() == 0
    assert star.store_sales.select("store_id").distinct().count() == count("nation")
    for facts in (star.warehouse_inventory, star.shipments):
        assert facts.select("warehouse_id").distinct().exceptAll(warehouses).count() == 0
