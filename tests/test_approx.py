"""Sketch-based reports against exact answers computed by DuckDB over the same
tables: each estimate must fall inside the error the report promises."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import pytest

from shelfwise.model import TABLE_NAMES
from shelfwise.retail import REPORTS, Retail

FOLDERS = ("sf0.01", "odd")

LATEST_SALES = """
SELECT * FROM store_sales
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) = 1
"""

LATEST_SHIPMENTS = """
SELECT * FROM shipments
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY status_updated_at DESC) = 1
"""


def _day(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(substr({col},1,10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime(substr({col},1,10), '%Y-%m-%d')::DATE END)")


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, spark, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return Retail.load(spark, path), con


def _groups(con, sql: str) -> dict:
    out = defaultdict(list)
    for key, value in con.execute(sql).fetchall():
        out[key].append(value)
    return {k: sorted(v) for k, v in out.items()}


def _rank_ok(values: list, v, q: float) -> bool:
    """True when some rank of ``v`` among ``values`` (1-based, sorted) lies
    within 1% of n of the exact quantile rank q * n."""
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    target, slack = q * n, 0.01 * n
    return hi >= lo and hi >= target - slack and lo <= target + slack


def test_distinct_products_within_five_percent(tables):
    r, con = tables
    exact = dict(((s, (rows, d)) for s, rows, d in con.execute(f"""
        SELECT store_id, count(*), count(DISTINCT product_id) FROM ({LATEST_SALES})
        WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND quantity_sold > 0
        GROUP BY store_id""").fetchall()))
    got = {x.store_id: (x.sale_rows, x.approx_products)
           for x in REPORTS["approx_distinct_skus_sold"](r).collect()}
    assert got.keys() == exact.keys()
    for store, (rows, d) in exact.items():
        g_rows, g_d = got[store]
        assert g_rows == rows, store
        assert abs(g_d - d) <= 0.05 * d and (d != 1 or g_d >= 1), (store, g_d, d)


def test_transaction_value_quantile_ranks(tables):
    r, con = tables
    values = _groups(con, f"""
        SELECT st.store_size_category, s.total_amount FROM ({LATEST_SALES}) s
        JOIN stores st USING (store_id) WHERE s.total_amount > 0""")
    rows = REPORTS["transaction_value_quantiles"](r).collect()
    assert {x.store_size_category for x in rows} == values.keys()
    for x in rows:
        vs = values[x.store_size_category]
        assert x.lines == len(vs)
        qs = (x.q25, x.q50, x.q75, x.q99)
        assert list(qs) == sorted(qs)
        for q, v in zip((0.25, 0.5, 0.75, 0.99), qs):
            assert _rank_ok(vs, v, q), (x.store_size_category, q, v)


def test_top_products_per_region_within_error(tables):
    r, con = tables
    units = defaultdict(dict)
    for region, product, u in con.execute(f"""
            SELECT st.region, s.product_id, sum(s.quantity_sold) FROM ({LATEST_SALES}) s
            JOIN stores st USING (store_id) WHERE s.quantity_sold > 0 GROUP BY ALL""").fetchall():
        units[region][product] = u
    listed = defaultdict(list)
    for x in REPORTS["approx_top_products_by_region"](r).collect():
        listed[x.region].append(x)
    assert listed.keys() == units.keys()
    for region, per_product in units.items():
        total = sum(per_product.values())
        tenth = sorted(per_product.values(), reverse=True)[:10][-1]
        rows = sorted(listed[region], key=lambda x: x.rank)
        assert [x.rank for x in rows] == list(range(1, min(10, len(per_product)) + 1))
        assert len({x.product_id for x in rows}) == len(rows)
        for x in rows:
            assert abs(x.units - per_product[x.product_id]) <= 0.001 * total, (region, x)
            assert per_product[x.product_id] >= tenth - 0.001 * total, (region, x)
        # Ties go by product_id, a null id first.
        order = [(-x.units, x.product_id is not None, x.product_id or "") for x in rows]
        assert order == sorted(order)
