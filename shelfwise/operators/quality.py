"""Data checks and clean-up of the raw feeds: key audits, orphans, invalid
sales, amount mismatches and de-duplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import day, spread
from shelfwise.operators.replenishment import normalised_status
from shelfwise.retail import Retail, latest_rows, report

# Keys audited for nulls and repeats: (table, key columns).
KEYS = [
    ("categories", ("category_id",)),
    ("brands", ("brand_id",)),
    ("products", ("product_id",)),
    ("stores", ("store_id",)),
    ("warehouses", ("warehouse_id",)),
    ("store_inventory", ("inventory_id",)),
    ("warehouse_inventory", ("warehouse_inventory_id",)),
    ("store_sales", ("sale_id",)),
    ("shipments", ("shipment_id",)),
    ("store_inventory", ("store_id", "product_id")),
    ("warehouse_inventory", ("warehouse_id", "product_id")),
]

# Child column to parent table, joined on the same column name.
RELATIONSHIPS = [
    ("products", "category_id", "categories"),
    ("products", "brand_id", "brands"),
    ("store_sales", "store_id", "stores"),
    ("store_inventory", "store_id", "stores"),
    ("shipments", "store_id", "stores"),
    ("store_sales", "product_id", "products"),
    ("store_inventory", "product_id", "products"),
    ("shipments", "product_id", "products"),
    ("warehouse_inventory", "product_id", "products"),
    ("shipments", "warehouse_id", "warehouses"),
    ("warehouse_inventory", "warehouse_id", "warehouses"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _keyed(r: Retail, pairs: list[tuple[str, str, Column]]) -> DataFrame:
    """``(table, key_name, value)`` triples turned into rows ``table_name,
    key_name, key_value``, one per table row and key: each table is read once
    and its keys unpivoted with ``explode``."""
    grouped: dict[str, list[Column]] = {}
    for table, name, value in pairs:
        grouped.setdefault(table, []).append(
            F.struct(F.lit(name).alias("key_name"), value.alias("key_value")))
    return _union([r.table(table).select(F.lit(table).alias("table_name"),
                                         F.explode(F.array(*keys)).alias("_k"))
                   .select("table_name", "_k.key_name", "_k.key_value")
                   for table, keys in grouped.items()])


@report
def key_violations(r: Retail) -> DataFrame:
    """Key values that are null or occur in more than one row, per table and
    key, with their row counts. Every row counts, copies included.

    Each table is read once. Nearly all values are unique, so a task that counted
    those it reads would hold them all and combine few; values are dealt to the
    tasks first and counted there. Nulls, which may be many, stay with the part of
    the table they are in, and their counts are added up at the end."""
    pairs = []
    for table, cols in KEYS:
        value = F.col(cols[0])
        if len(cols) > 1:
            any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
            value = F.when(~any_null, F.concat_ws("|", *cols))
        pairs.append((table, "|".join(cols), value))
    key, null = ["table_name", "key_name", "key_value"], F.col("key_value").isNull()
    dealt = spread(_keyed(r, pairs).withColumn("part", F.when(null, F.spark_partition_id())), *key, "part")
    counted = dealt.groupBy(*key, "part").agg(F.count(F.lit(1)).alias("row_count"))
    return (counted.where(null | (F.col("row_count") > 1))
            .groupBy(*key).agg(F.sum("row_count").alias("row_count")))


@report
def orphan_references(r: Retail) -> DataFrame:
    """Child id values with no parent row of exactly that id, per relationship,
    with the number of child rows holding them.

    Each child table is read once and all its references are counted in one
    aggregation; one anti-join against the union of parent ids (one read per
    parent table) then keeps the values no parent holds."""
    refs = _keyed(r, [(child, col, F.col(col)) for child, col, _ in RELATIONSHIPS])
    counted = (refs.where(F.col("key_value").isNotNull())
               .groupBy("table_name", "key_name", "key_value")
               .agg(F.count(F.lit(1)).alias("row_count")))
    parents = {parent: col for _, col, parent in RELATIONSHIPS}
    known = _union([r.table(parent).select(F.lit(col).alias("key_name"),
                                           F.col(col).alias("key_value"))
                    for parent, col in parents.items()])
    return (counted.join(known, ["key_name", "key_value"], "left_anti")
            .select("table_name", "key_name", "key_value", "row_count"))


def validated_sales(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Raw sales with the first validation rule each breaks in ``reason`` (null if valid)."""
    stores = stores.select("store_id").distinct().withColumn("_store_ok", F.lit(True))
    products = products.select("product_id").distinct().withColumn("_product_ok", F.lit(True))
    s = sales.join(stores, "store_id", "left").join(products, "product_id", "left")
    reason = (F.when(F.col("store_id").isNull() | F.col("product_id").isNull(), "null_key")
              .when(day("sale_date").isNull(), "bad_date")
              .when(F.col("_store_ok").isNull(), "unknown_store")
              .when(F.col("_product_ok").isNull(), "unknown_product")
              .when(F.col("quantity_sold").isNull() | (F.col("quantity_sold") == 0),
                    "bad_quantity"))
    return s.withColumn("reason", reason).drop("_store_ok", "_product_ok")


@report
def quarantine_bad_sales(r: Retail) -> DataFrame:
    """Raw sales rows that fail validation, with the first rule each breaks:
    null_key, bad_date, unknown_store, unknown_product or bad_quantity."""
    return (validated_sales(r.store_sales, r.stores, r.products).where(F.col("reason").isNotNull())
            .select("sale_id", "recorded_at", "store_id", "product_id", "sale_date", "reason"))


@report
def sales_amount_mismatches(r: Retail) -> DataFrame:
    """Sales rows whose amount differs from selling price x quantity by more
    than half a penny. Decimal arithmetic keeps the comparison exact."""
    s = (r.store_sales.dropDuplicates(["sale_id", "recorded_at"])
         .where(F.col("unit_price").isNotNull() & F.col("quantity_sold").isNotNull()
                & F.col("total_amount").isNotNull()))
    expected = F.round(F.col("unit_price").cast("decimal(20,6)") * F.col("quantity_sold"), 2)
    diff = F.col("total_amount").cast("decimal(20,6)") - F.col("expected")
    return (s.withColumn("expected", expected).withColumn("diff", diff)
            .where(F.abs("diff") > F.lit(0.005).cast("decimal(4,3)"))
            .select("sale_id", "recorded_at", "quantity_sold", "unit_price", "total_amount",
                    F.col("expected").cast("double").alias("expected_amount"),
                    F.round("diff", 2).cast("double").alias("difference")))


@report
def dedupe_sales(r: Retail) -> DataFrame:
    """One current row per sale: replays dropped, the latest correction kept.
    Columns are returned unchanged."""
    return latest_rows(r.store_sales, "sale_id", "recorded_at")


def current_shipment_rows(shipments: DataFrame) -> DataFrame:
    """Each shipment's latest status row, status normalised, dates parsed."""
    return (latest_rows(shipments, "shipment_id", "status_updated_at")
            .select("shipment_id", "warehouse_id", "store_id", "product_id", "quantity",
                    day("shipment_date").alias("shipment_date"),
                    day("received_date").alias("received_date"),
                    normalised_status().alias("shipment_status"), "status_updated_at"))
