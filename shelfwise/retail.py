"""The nine retail tables and the cleaned views every report builds on.

``Retail`` holds lazily read raw tables. Its derived views (current sales,
de-duplicated inventory, positions, current shipments, warehouse stock) are
plain DataFrames: nothing is cached or collected, so each report compiles into
one Catalyst plan that prunes columns and pushes filters down to the scan.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import day, month_text, pence, year_days
from shelfwise.model import MONTH_PART, RAW_SCHEMAS, TABLE_NAMES, raw_schema
from shelfwise.sources.parts import read_parts
from shelfwise.sources.tables import read_table


def latest_rows(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep each key's row with the latest ``order_col``.

    Rows tied on key and order column are identical copies, so either may be
    kept. ``row_number() = 1`` lets Spark insert a partial group limit before
    the shuffle, so a key repeated many times is cut down map-side and cannot
    overload one task.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def one_row_per(df: DataFrame, key: str) -> DataFrame:
    """Keep one of each group of identical copies sharing ``key``. Planned like
    ``latest_rows``: a partial limit per key before the shuffle, and columns
    not needed downstream are pruned from the scan."""
    w = Window.partitionBy(key).orderBy(key)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


_SUM_KEYS = ("store_id", "product_id", "sale_year", "discount", "complete")
_SUMS = ("n", "n_units", "units", "rev_p")


class Retail:
    """The nine tables of one retail data set."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame] | None = None,
                 path: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self._frames = dict(frames or {})
        self._stored: dict[str, str] = {}
        self._current_sales: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str, fmt: str = "parquet") -> "Retail":
        """Tables read on first use from ``{path}/{name}.{fmt}``."""
        return cls(spark, path=path, fmt=fmt)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Retail":
        """Tables given as DataFrames; a table not given is empty."""
        return cls(spark, frames=frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                self._frames[name] = self.spark.createDataFrame([], raw_schema(name))
            else:
                self._frames[name] = read_table(self.spark, self.path, name, self.fmt)
        return self._frames[name]

    # Raw tables -----------------------------------------------------------
    categories = property(lambda self: self.table("categories"))
    brands = property(lambda self: self.table("brands"))
    products = property(lambda self: self.table("products"))
    stores = property(lambda self: self.table("stores"))
    warehouses = property(lambda self: self.table("warehouses"))
    store_inventory = property(lambda self: self.table("store_inventory"))
    warehouse_inventory = property(lambda self: self.table("warehouse_inventory"))
    store_sales = property(lambda self: self.table("store_sales"))
    shipments = property(lambda self: self.table("shipments"))
    sale_baskets = property(lambda self: self.table("sale_baskets"))

    def materialized(self, folder: str) -> "Retail":
        """A copy whose cleaned views (current sales, de-duplicated inventory,
        current shipments) are computed once and written under ``folder``, so
        many reports share one de-duplication and their plans start from
        stored tables rather than a long lineage. Sales are also stored summed
        (see ``summed_sales``), so that not every report has to shuffle them all."""
        out = Retail(self.spark, dict(self._frames), self.path, self.fmt)
        for name, view in (("sales", self.sales()), ("inventory", self.inventory()),
                           ("current_shipments", self.current_shipments())):
            view.write.parquet(f"{folder}/{name}")
            out._stored[name] = f"{folder}/{name}"
        # The sums of one store and product lie in one file: a report that groups by
        # them has little left to shuffle.
        (out.summed_sales().groupBy(*_SUM_KEYS).agg(*[F.sum(c).alias(c) for c in _SUMS])
         .repartition("store_id", "product_id").write.parquet(f"{folder}/summed_sales"))
        out._stored["summed_sales"] = f"{folder}/summed_sales"
        return out

    def with_current_sales(self, folder: str) -> "Retail":
        """A copy that reads sales from the table at ``folder``, which
        ``merge_current_sales`` keeps up to date: one row per sale, stored by
        month. Reports then need no de-duplication, and those over a span of
        days read only its months."""
        out = Retail(self.spark, dict(self._frames), self.path, self.fmt)
        out._stored = {name: path for name, path in self._stored.items()
                       if name not in ("sales", "summed_sales")}
        out._current_sales = folder
        return out

    # Cleaned views --------------------------------------------------------
    def sales(self, first: Column | None = None, last: Column | None = None) -> DataFrame:
        """Current sales: each sale_id's latest row, with ``sale_day`` parsed;
        only those sold from day ``first`` to day ``last`` if both are given."""
        if "sales" in self._stored:
            rows = self.spark.read.parquet(self._stored["sales"])
        elif self._current_sales:
            rows = read_parts(self.spark, self._current_sales)
            if first is not None and last is not None:
                rows = rows.where(F.col(MONTH_PART).between(month_text(first), month_text(last)))
            rows = rows.select(*[F.col(c).cast(kind).alias(c) for c, kind in RAW_SCHEMAS["store_sales"]],
                               day("sale_date").alias("sale_day"))
        else:
            rows = (latest_rows(self.store_sales, "sale_id", "recorded_at")
                    .withColumn("sale_day", day("sale_date")))
        if first is not None and last is not None:
            rows = rows.where(F.col("sale_day").between(first, last))
        return rows

    def summed_sales(self, year: int | None = None) -> DataFrame:
        """Current sales for reports that only add them up; with ``year``, those
        dated in it. A row stands for one or more sales of one store, product,
        year and discount, which either all have both an amount and a quantity
        (``complete``) or all lack one: their number ``n``, how many have a
        quantity ``n_units``, their ``units`` and their revenue in pence ``rev_p``.

        Materialized tables hold these sums; otherwise each sale is a row of its
        own, so that a report still groups the sales only once."""
        if "summed_sales" in self._stored:
            rows = self.spark.read.parquet(self._stored["summed_sales"])
            return rows if year is None else rows.where(F.col("sale_year") == year)
        sales = self.sales() if year is None else self.sales(*year_days(year))
        has_units = F.col("quantity_sold").isNotNull()
        return sales.select("store_id", "product_id", F.year("sale_day").alias("sale_year"), "discount",
                            (has_units & F.col("total_amount").isNotNull()).alias("complete"),
                            F.lit(1).alias("n"), has_units.cast("int").alias("n_units"),
                            F.col("quantity_sold").alias("units"), pence("total_amount").alias("rev_p"))

    def inventory(self, condition=None) -> DataFrame:
        """Store inventory rows once per inventory_id, with ``expiry`` parsed.

        Rows sharing an inventory_id are identical copies, so a row filter
        (``condition``, which may use ``expiry``) gives the same result before
        or after de-duplication; applying it first lets it reach the scan."""
        if "inventory" in self._stored:
            rows = self.spark.read.parquet(self._stored["inventory"])
            return rows if condition is None else rows.where(condition)
        rows = self.store_inventory.withColumn("expiry", day("expiry_date"))
        if condition is not None:
            rows = rows.where(condition)
        return one_row_per(rows, "inventory_id")

    def store_tiers(self) -> DataFrame:
        """One row per store_id with its size category, however often the store is listed."""
        return (self.stores.groupBy("store_id")
                .agg(F.max("store_size_category").alias("store_size_category")))

    def positions(self) -> DataFrame:
        """One row per store and product: quantity summed, thresholds at their
        largest, earliest expiry and the number of inventory rows.

        Copies of an inventory row are identical, so the de-duplication is a
        hash aggregation by store, product and inventory_id and the sum a
        second one by store and product. Both combine map-side before their
        shuffle, and the first spreads even a store and product holding a
        large share of the rows across tasks by inventory_id."""
        if "inventory" in self._stored:
            rows = self.inventory()
        else:
            rows = (self.store_inventory.withColumn("expiry", day("expiry_date"))
                    .where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
                    .groupBy("store_id", "product_id", "inventory_id")
                    .agg(*[F.max(c).alias(c) for c in
                           ("quantity", "reorder_level", "min_stock_level", "expiry")]))
        return (rows.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
                .groupBy("store_id", "product_id")
                .agg(F.sum("quantity").alias("quantity"),
                     F.max("reorder_level").alias("reorder_level"),
                     F.max("min_stock_level").alias("min_stock_level"),
                     F.min("expiry").alias("expiry_date"),
                     F.count(F.lit(1)).alias("row_count")))

    def warehouse_rows(self, condition=None) -> DataFrame:
        """Warehouse inventory rows once per warehouse_inventory_id (copies are
        identical, so ``condition`` is applied first)."""
        rows = self.warehouse_inventory
        if condition is not None:
            rows = rows.where(condition)
        return one_row_per(rows, "warehouse_inventory_id")

    def warehouse_stock(self) -> DataFrame:
        """Units on hand summed per warehouse and product (rows once per
        warehouse_inventory_id, planned as in ``positions``)."""
        return (self.warehouse_inventory
                .groupBy("warehouse_id", "product_id", "warehouse_inventory_id")
                .agg(F.max("quantity_on_hand").alias("quantity_on_hand"))
                .groupBy("warehouse_id", "product_id")
                .agg(F.sum("quantity_on_hand").alias("warehouse_stock")))

    def current_shipments(self) -> DataFrame:
        """Each shipment_id's latest status row."""
        if "current_shipments" in self._stored:
            return self.spark.read.parquet(self._stored["current_shipments"])
        return latest_rows(self.shipments, "shipment_id", "status_updated_at")


REPORTS: dict[str, Callable[..., DataFrame]] = {}


def report(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Register a report. It may be called as ``fn(retail, **params)`` or as
    ``fn(spark, path, **params)``, which reads the tables from ``path``."""

    @functools.wraps(fn)
    def run(source, path: str | None = None, /, **params) -> DataFrame:
        r = source if isinstance(source, Retail) else Retail.load(source, path)
        return fn(r, **params)

    REPORTS[fn.__name__] = run
    return run


__all__ = ["REPORTS", "Retail", "TABLE_NAMES", "latest_rows", "report"]
