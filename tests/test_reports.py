"""Hand-computed cases for the reports. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date

from shelfwise.operators import ( quality,
                                 sales)
from shelfwise.retail import Retail
from tests.tables import CATEGORIES, STORES, at, retail


def sale(i, qty, store="ST001", product="P1", day="2025-06-01", amount=None, price=None,
         discount=0.0, ts=None):
    return {"sale_id": f"S{i}", "store_id": store, "product_id": product, "sale_date": day,
            "quantity_sold": qty, "total_amount": amount, "unit_price": price,
            "discount": discount, "recorded_at": ts or at("2025-06-02")}


def inv(i, qty, store="ST001", product="P1", reorder=20, minimum=10, expiry=None):
    return {"inventory_id": f"I{i}", "store_id": store, "product_id": product, "quantity": qty,
            "reorder_level": reorder, "min_stock_level": minimum, "expiry_date": expiry}


PRODUCT = {"product_id": "P1", "product_name": "Serum", "category_id": "CAT01", "unit_price": 100.0,
           "cost_price": 40.0, "shelf_life_months": 12}


def test_sales_performance_two_stores_same_name(spark):
    stores = [dict(STORES[0]), dict(STORES[0], store_id="ST009")]
    r = retail(spark, stores=stores,
               store_sales=[sale(1, 1, amount=1.0), sale(2, 2, amount=2.0), sale(3, 3, amount=3.0),
                            sale(4, 1, store="ST009", amount=1.0)])
    rows = {x.store_id: x for x in sales.store_sales_performance(r).collect()}
    assert (rows["ST001"].num_transactions, rows["ST001"].total_units_sold,
            rows["ST001"].avg_units_per_transaction) == (3, 6, 2.0)
    assert len(rows) == 2


def test_sell_through_ratios(spark):
    stores = [{"store_id": s, "store_name": s} for s in ("A", "B", "C", "D")]
    r = retail(spark, stores=stores,
               store_inventory=[inv(1, 100, "A"), inv(2, 100, "B"), inv(3, 0, "C")],
               store_sales=[sale(1, 43, "A"), sale(2, 5, "C"), sale(3, 5, "D")])
    got = {x.store_id: (x.total_stock, x.total_units_sold, x.sell_through_ratio)
           for x in sales.store_sell_through(r).collect()}
    assert got == {"A": (100, 43, 0.43), "B": (100, 0, 0.0), "C": (0, 5, None), "D": (None, 5, None)}
    order = [x.store_id for x in sales.store_sell_through(r).collect()]
    assert order[:2] == ["A", "B"]


def test_monthly_product_sales_months_and_order(spark):
    premium = dict(PRODUCT, product_id="PRD0075")
    r = retail(spark, stores=STORES, products=[premium], store_sales=[
        sale(1, 1, product="PRD0075", day="2025-01-31"), sale(2, 1, product="PRD0075", day="2025-03-01"),
        sale(3, 1, product="PRD0075", day=None)])
    assert [x.year_month for x in sales.monthly_product_sales(r).collect()] == [None, "2025-01", "2025-03"]


def test_dedupe_keeps_latest_correction_and_drops_replays(spark):
    rows = [sale(1, 5, ts=at("2025-06-02")), sale(1, 5, ts=at("2025-06-02")),
            sale(1, 3, ts=at("2025-06-09")), sale(2, 1)]
    r = retail(spark, store_sales=rows)
    got = {x.sale_id: x.quantity_sold for x in quality.dedupe_sales(r).collect()}
    assert got == {"S1": 3, "S2": 1}


def test_quarantine_reasons_in_rule_order(spark):
    rows = [sale(1, 1, store=None), sale(2, 1, day="26/03/2025"), sale(3, 1, store="st001"),
            sale(4, 1, product="P9"), sale(5, 0), sale(6, -1), sale(7, None)]
    r = retail(spark, stores=STORES, products=[PRODUCT], store_sales=rows)
    got = {x.sale_id: x.reason for x in quality.quarantine_bad_sales(r).collect()}
    assert got == {"S1": "null_key", "S2": "bad_date", "S3": "unknown_store",
                   "S4": "unknown_product", "S5": "bad_quantity", "S7": "bad_quantity"}


def test_key_violations_and_orphans(spark):
    r = retail(spark, products=[PRODUCT, PRODUCT, dict(PRODUCT, product_id="P2", category_id="CAT99")],
               brands=[{"brand_id": None}], categories=CATEGORIES,
               store_sales=[sale(1, 1, product="P1 ")])
    keys = {(x.table_name, x.key_value): x.row_count for x in quality.key_violations(r).collect()}
    assert keys[("products", "P1")] == 2 and keys[("brands", None)] == 1
    orphans = {(x.table_name, x.key_name, x.key_value) for x in quality.orphan_references(r).collect()}
    assert ("products", "category_id", "CAT99") in orphans
    assert ("store_sales", "product_id", "P1 ") in orphans


def test_keys_are_dealt_to_tasks_before_they_are_counted(spark):
    # Nulls in several parts of a table, made up for the test, still give one count.
    rows = spark.range(0, 40, 1, 4).selectExpr("if(id % 2 = 0, null, 'I' || id % 20) AS inventory_id", "'ST001' AS store_id",
                                               "'P' || id AS product_id")
    found = quality.key_violations(Retail.from_frames(spark, store_inventory=rows))
    assert {x.key_value: x.row_count for x in found.collect()} == {None: 20} | {f"I{i}": 2 for i in range(1, 20, 2)}
    below = found._jdf.queryExecution().sparkPlan().toString().rsplit("Exchange", 1)
    assert len(below) == 2 and "Aggregate" not in below[1]


def test_audits_keep_each_key_of_a_table_apart(spark):
    # Odd rows: a null inventory_id, a null store_id, a repeated position and
    # a shipment naming an unknown warehouse and no store.
    rows = [dict(inv(1, 5), inventory_id=None), inv(2, 5), inv(3, 5),
            dict(inv(4, 5), store_id=None), inv(4, 5)]
    ship = {"shipment_id": "SH1", "warehouse_id": "WH9", "store_id": None, "product_id": "P1"}
    r = retail(spark, stores=STORES, products=[PRODUCT], categories=CATEGORIES,
               store_inventory=rows, shipments=[ship], warehouses=[{"warehouse_id": "WH1"}])
    keys = {(x.table_name, x.key_name, x.key_value): x.row_count
            for x in quality.key_violations(r).collect()}
    assert keys == {("store_inventory", "inventory_id", None): 1,
                    ("store_inventory", "inventory_id", "I4"): 2,
                    ("store_inventory", "store_id|product_id", None): 1,
                    ("store_inventory", "store_id|product_id", "ST001|P1"): 4}
    orphans = {(x.table_name, x.key_name, x.key_value): x.row_count
               for x in quality.orphan_references(r).collect()}
    assert orphans == {("shipments", "warehouse_id", "WH9"): 1}


def test_store_product_velocity_and_days_since_last_sale(spark):
    r = retail(spark, store_inventory=[inv(1, 5)],
               store_sales=[sale(1, 6, day="2025-02-01"), sale(2, -1, day="2025-03-01"),
                            sale(3, 2, day="2026-03-20")])
    v = sales.store_product_velocity(r).collect()[0]
    assert (v.units_year, v.avg_monthly_units) == (5, 0.4167)
    d = sales.days_since_last_sale(r).collect()[0]
    assert (d.last_sale_date, d.days_since_last_sale, d.never_sold) == (date(2026, 3, 20), 6, False)


def test_rolling_units_count_calendar_days(spark):
    r = retail(spark, store_sales=[sale(1, 1, day="2025-01-01"), sale(2, 2, day="2025-01-28"),
                                   sale(3, 4, day="2025-01-29")])
    got = {x.sale_date.isoformat(): x.units_28d for x in sales.rolling_28_day_units(r).collect()}
    assert got == {"2025-01-01": 1, "2025-01-28": 3, "2025-01-29": 6}


def test_monthly_growth_needs_the_previous_calendar_month(spark):
    r = retail(spark, store_sales=[sale(1, 1, day="2025-01-10", amount=100.0),
                                   sale(2, 1, day="2025-02-10", amount=150.0),
                                   sale(3, 1, day="2025-04-10", amount=50.0)])
    got = {x.year_month: (x.prev_revenue, x.growth) for x in sales.monthly_sales_growth(r).collect()}
    assert got == {"2025-01": (None, None), "2025-02": (100.0, 0.5), "2025-04": (None, None)}
