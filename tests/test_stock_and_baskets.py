"""Past stock, trapped stock, reorder policies and baskets: hand-worked cases,
laws over the stored tables and brute force. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
from datetime import timedelta

import pytest

from shelfwise.operators import  history
from shelfwise.retail import Retail
from tests.tables import at, retail


def _stock(i, quantity, product="P1", store="ST001", **more):
    return {"inventory_id": f"I{i}", "store_id": store, "product_id": product, "quantity": quantity} | more


def _sale(i, quantity, day, product="P1", store="ST001", amount=None, recorded="2026-03-25"):
    return {"sale_id": f"S{i}", "store_id": store, "product_id": product, "sale_date": day, "quantity_sold": quantity,
            "total_amount": amount, "recorded_at": at(recorded)}


def _received(i, quantity, day, status="Received"):
    return {"shipment_id": f"H{i}", "store_id": "ST001", "product_id": "P1", "quantity": quantity, "received_date": day,
            "shipment_status": status, "status_updated_at": at("2026-03-25")}


def test_stock_is_rebuilt_backwards(spark):
    r = retail(spark, store_inventory=[_stock(1, 20), _stock(2, 5), _stock(3, 1, None)],
               store_sales=[_sale(1, 3, "2026-03-01"), _sale(2, 4, "2026-02-28"), _sale(3, 8, "2025-03-31"), _sale(4, 9, None),
                            _sale(5, 1, "2026-03-27"), _sale(6, 7, "2026-02-01", "P2")],
               shipments=[_received(1, 30, "2026-02-10", " partially RECEIVED "), _received(2, 6, "2026-03-02", "In Transit")])
    got = {str(x.month_end): (x.units_received, x.units_sold, x.closing_stock) for x in history.stock_history(r).collect()}
    assert len(got) == 12 and got["2026-02-28"] == (30, 4, 28) and got["2026-01-31"] == (0, 0, 2) and got["2025-03-31"] == (0, 8, 2)


def test_positions_are_dealt_to_all_partitions(spark):
    r = retail(spark, store_inventory=[_stock(i, 20, f"P{i}") for i in range(50)], store_sales=[_sale(1, 3, "2026-03-01")])
    assert history.stock_history(r).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_month_ends_follow_from_each_other(spark, data_dir):
    rows = history.stock_history(Retail.load(spark, os.path.join(data_dir, "sf0.001"))).collect()
    stock = {(x.store_id, x.product_id, x.month_end): x for x in rows}
    for (store, product, end), x in stock.items():
        before = stock.get((store, product, end.replace(day=1) - timedelta(days=1)))
        if before:
            assert x.closing_stock == before.closing_stock + x.units_received - x.units_sold
    assert len({k[2] for k in stock}) == 12


def test_sales_lost_on_empty_days(spark):
    # 10 units came on March 17 and 10 sold by today: empty since the 24th, and before the delivery.
    r = retail(spark, products=[{"product_id": "P1", "unit_price": 2.0}], store_inventory=[_stock(1, 0), _stock(2, 5, "P2")],
               store_sales=[_sale(1, 4, "2026-03-20"), _sale(2, 6, "2026-03-24")], shipments=[_received(1, 10, "2026-03-17")])
    got = {x.product_id: tuple(x)[2:] for x in history.stockout_lost_sales(r, days=20).collect()}
    # Of 20 days, the 17th to the 23rd were stocked and sold 4 units; 6 sold on an empty day.
    assert got == {"P1": (13, max(0, 4 * 13 - 6 * 7) / 7, 2 * (4 * 13 - 6 * 7) / 7), "P2": (0, 0.0, None)}


def _with_baskets(spark, held: dict[int, list[str]], **more):
    lines = [(b, p) for b, products in held.items() for p in products]
    sales = [_sale(i, 2, "2025-05-01", p, amount=3.0) for i, (_, p) in enumerate(lines)]
    return retail(spark, store_sales=sales + more.get("sales", []),
                  sale_baskets=[{"sale_id": f"S{i}", "basket_id": b, "customer_id": b % 2 or None} for i, (b, _) in enumerate(lines)])
