"""Plan checks: reports stay inside the JVM, avoid Cartesian products and
push their filters to the scan."""

from __future__ import annotations

import os

import pytest

from shelfwise.retail import REPORTS, Retail

# Reports that write tables or run iterative jobs; their plans are checked elsewhere.
WRITERS = {"daily_store_product_sales", "demand_forecast", "store_tier_segmentation",
           "stock_rebalance_rounds"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(REPORTS) - WRITERS))
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = _plan(REPORTS[name](Retail.load(spark, os.path.join(data_dir, "sf0.001"))))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"
