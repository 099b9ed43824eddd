"""Reports over the maintained table of current sales. Rows are made up for the tests."""

from __future__ import annotations

import pytest

from shelfwise.operators.sales import days_of_cover, store_sell_through, year_units
from shelfwise.retail import Retail
from shelfwise.sources.ingest import merge_current_sales
from shelfwise.sources.tables import new_run_dir
from tests.tables import STORES, at, retail


def _sale(i, qty, day, recorded="2025-07-01"):
    return {"sale_id": f"S{i}", "store_id": "ST001", "product_id": f"P{i}", "sale_date": day,
            "quantity_sold": qty, "total_amount": float(qty), "discount": 0.0, "recorded_at": at(recorded)}


def _units(r):
    return {x.product_id: x.units_year for x in year_units(r, 2025).collect()}


def test_corrections_replace_sales_and_other_years_are_not_read(spark):
    target = new_run_dir(spark, "t-current")
    first = retail(spark, stores=STORES, store_sales=[
        _sale(1, 1, "2025-05-03"), _sale(1, 2, "2025-05-03", "2025-07-02"), _sale(2, 3, "2024-12-31"),
        _sale(3, 4, "2025-12-31"), _sale(4, 5, None)])
    assert _units(merge_current_sales(first, target)) == _units(first) == {"P1": 2, "P3": 4}
    # One sale moves to another year and a new one arrives.
    later = retail(spark, stores=STORES, store_sales=[_sale(1, 2, "2024-05-03", "2025-07-03"), _sale(5, 6, "2025-01-01")])
    now = merge_current_sales(later, target)
    assert _units(now) == {"P3": 4, "P5": 6}
    assert {(x.sale_id, x.quantity_sold) for x in now.sales().collect()} == {
        ("S1", 2), ("S2", 3), ("S3", 4), ("S4", 5), ("S5", 6)}
    plan = year_units(now, 2025)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert "Window" not in plan
    assert "2025-01" in scan.split("PartitionFilters")[1].split("PushedFilters")[0]


@pytest.mark.parametrize("report", [store_sell_through, days_of_cover])
def test_reports_agree_with_raw_sales(spark, data_dir, report):
    raw = Retail.load(spark, f"{data_dir}/odd")
    kept = merge_current_sales(raw, new_run_dir(spark, "t-current"))
    assert sorted(map(repr, report(kept).collect())) == sorted(map(repr, report(raw).collect()))
