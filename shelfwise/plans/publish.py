"""Publish report results as tables for a dashboard."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from shelfwise.retail import REPORTS, Retail
from shelfwise.sources.tables import new_run_dir

# The 22 core reports, in their customary order.
CORE_REPORTS = (
    "store_directory", "category_price_bands", "store_inventory_footprint",
    "store_sales_performance", "store_sell_through", "below_minimum_stock", "near_expiry_stock",
    "tier_category_sales", "category_sell_through", "category_margin", "store_margin",
    "tier_category_profit", "product_stock_status", "monthly_product_sales", "expiry_write_off",
    "store_shortage_status", "warehouse_cover_for_shortages", "open_shipments",
    "reorder_coverage", "repeat_discounts", "dead_stock", "tier_discount_comparison",
)
# Analyses built on the core reports.
DESCRIBED_ANALYSES = (
    "category_sell_through_corrected", "overstock_positions", "allocation_imbalance",
    "premium_misallocation", "write_off_by_location", "redistribution_plan", "ghost_shipments",
    "velocity_reorder_levels", "discount_effectiveness",
)
DEFAULT_REPORTS = CORE_REPORTS + DESCRIBED_ANALYSES
# Reports computed at the same time. Most end in steps of a few short tasks, which
# would leave the other cores idle.
AT_ONCE = 4


def publish_reports(source, path: str | None = None, /, output: str | None = None,
                    names=None, fmt: str = "parquet") -> DataFrame:
    """Compute each named report and write it as ``output/{name}``, replacing
    any earlier version whole. Each report is first written to a staging
    folder made for this run, and the finished folder is then renamed into
    place, so a failure at any point leaves a whole table. The version before
    moves to ``output/_replaced/<run>``, which is the caller's to keep or clear. The cleaned views all reports share are computed once
    into the staging folder first; then a few reports are computed at a time.
    Returns one row per report with the rows written."""
    r = source if isinstance(source, Retail) else Retail.load(source, path)
    spark = r.spark
    output = (output or new_run_dir(spark, "reports")).rstrip("/")
    run = uuid.uuid4().hex[:12]
    staging = f"{output}/_staging-{run}"
    r = r.materialized(f"{staging}/_views")
    names = list(names or DEFAULT_REPORTS)

    def publish(name: str) -> int:
        staged = f"{staging}/{name}"
        REPORTS[name](r).write.format(fmt).save(staged)
        _swap_in(spark, staged, f"{output}/{name}", f"{output}/_replaced/{run}/{name}")
        return spark.read.format(fmt).load(f"{output}/{name}").count()

    once = list(dict.fromkeys(names))
    with ThreadPoolExecutor(AT_ONCE) as pool:
        counts = dict(zip(once, pool.map(inheritable_thread_target(spark)(publish), once)))
    _remove_own_folder(spark, staging)
    return spark.createDataFrame([(name, counts[name]) for name in names], "report string, row_count bigint")


def _swap_in(spark, new: str, place: str, aside: str) -> None:
    """Rename the folder ``new`` to ``place``; what stood there moves to ``aside``,
    and back if the new folder can't take its place."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(place).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    had = fs.exists(path(place))
    if had:
        fs.mkdirs(path(aside).getParent())
        if not fs.rename(path(place), path(aside)):
            raise OSError(f"can't set aside {place}")
    done = False
    try:
        done = fs.rename(path(new), path(place))
    finally:
        if had and not done:
            fs.rename(path(aside), path(place))
    if not done:
        raise OSError(f"can't put a new table at {place}")


def _remove_own_folder(spark, folder: str) -> None:
    """Delete a staging folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
