"""Build the nine retail tables from a TPC-H-style star schema.

The mapping uses integer arithmetic only (no hashing or randomness), so it is
deterministic and any engine can reproduce it. It keeps the named ids, dates
and thresholds the reports default to usable: a store for each nation, a
warehouse for each supplier, one product per part, sales from line items and
shipments from first line items. Nation and supplier keys count up from 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.model import RAW_SCHEMAS, TABLE_NAMES
from shelfwise.retail import Retail

# Part type prefix to retail category: id and name.
CATEGORY_OF_TYPE = {
    "ECONOMY": ("CAT01", "Skincare"), "LARGE": ("CAT02", "Beauty Tools"),
    "MEDIUM": ("CAT03", "Fragrance"), "PROMO": ("CAT04", "Makeup"),
    "SMALL": ("CAT05", "Haircare"), "STANDARD": ("CAT06", "Bodycare"),
}
WAREHOUSES_PER_PRODUCT = 6


def _tier(n):
    return (F.when(n == 0, "Flagship").when(n <= 4, "Large").when(n <= 8, "Boutique")
            .otherwise("Standard"))


def _fit(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in RAW_SCHEMAS[name]])


def derive_retail(spark: SparkSession, path: str) -> Retail:
    """The nine retail tables derived from ``region``, ``nation``,
    ``supplier``, ``part`` and ``lineitem`` under ``path``."""
    read = lambda t: spark.read.parquet(f"{path.rstrip('/')}/{t}.parquet")
    region, nation, supplier, part, lineitem = (read(t) for t in
                                                ("region", "nation", "supplier", "part", "lineitem"))
    cat_map = F.create_map(*[F.lit(x) for k, v in CATEGORY_OF_TYPE.items() for x in (k, v[0])])
    cat_name = F.create_map(*[F.lit(x) for k, v in CATEGORY_OF_TYPE.items() for x in (k, v[1])])
    type_prefix = F.split("p_type", " ")[0]

    n_stores, n_warehouses = nation.count(), supplier.count()

    stores = (nation
              .join(region, F.col("n_regionkey") == F.col("r_regionkey"))
              .select(F.format_string("ST%03d", F.col("n_nationkey") + 1).alias("store_id"),
                      F.concat(F.lit("Store "), "n_name").alias("store_name"),
                      F.col("n_name").alias("city"), F.col("r_name").alias("region"),
                      _tier(F.col("n_nationkey")).alias("store_size_category")))
    warehouses = (supplier
                  .join(nation, F.col("s_nationkey") == F.col("n_nationkey"), "left")
                  .select(F.format_string("WH%03d", F.col("s_suppkey") + 1).alias("warehouse_id"),
                          F.col("s_name").alias("warehouse_name"), F.col("n_name").alias("location"),
                          (F.lit(100000) * (F.col("s_suppkey") % 6 + 1)).alias("capacity_units")))
    brands = (part.select("p_brand").distinct()
              .select(F.format_string("BR%03d", F.split("p_brand", "#")[1].cast("int"))
                      .alias("brand_id"), F.col("p_brand").alias("brand_name")))
    categories = (part.select(type_prefix.alias("t")).distinct()
                  .select(cat_map[F.col("t")].alias("category_id"),
                          cat_name[F.col("t")].alias("category_name")))
    k = F.col("p_partkey")
    pc = 500 + 150 * F.col("p_size") + k % 100
    is_tool = type_prefix == "LARGE"
    prods = part.select(
        "p_partkey", "p_size", is_tool.alias("is_tool"),
        F.format_string("PRD%04d", k + 1).alias("product_id"),
        F.concat_ws(" ", "p_name", (k + 1).cast("string")).alias("product_name"),
        F.format_string("BR%03d", F.split("p_brand", "#")[1].cast("int")).alias("brand_id"),
        cat_map[type_prefix].alias("category_id"),
        pc.alias("pc"), F.floor(pc * (40 + k % 25) / 100).alias("cost_pc"),
        F.when(~is_tool, 6 + 6 * (F.col("p_size") % 6)).alias("shelf_life_months"))
    products = prods.select("product_id", "product_name", "brand_id", "category_id",
                            (F.col("pc") * 0.01).alias("unit_price"),
                            (F.col("cost_pc") * 0.01).alias("cost_price"), "shelf_life_months")

    d = F.datediff(F.to_date("l_shipdate"), F.lit("1995-01-01").cast("date"))
    line = F.concat_ws("-", "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", d.cast("string"))
    # The first store takes four shares of the orders, every other store one.
    n_sale = F.col("l_orderkey") % (n_stores + 3)
    n_sale = F.when(n_sale >= n_stores, 0).otherwise(n_sale)
    units = 1 + F.col("l_quantity").cast("long") % 5
    pct = 3 * F.round(F.col("l_discount") * 100).cast("long")
    sp = F.floor(F.col("pc") * (100 - pct) / 100)
    li = lineitem.join(prods.select("p_partkey", "product_id", "pc"),
                       F.col("l_partkey") == F.col("p_partkey"))
    sales = li.select(F.concat(F.lit("SA-"), line).alias("sale_id"),
                      F.format_string("ST%03d", n_sale + 1).alias("store_id"), "product_id",
                      F.date_format(F.date_add(F.lit("2024-11-01").cast("date"), (d % 510).cast("int")),
                                    "yyyy-MM-dd").alias("sale_date"),
                      units.alias("quantity_sold"), (sp * 0.01).alias("unit_price"),
                      (sp * units * 0.01).alias("total_amount"), (pct * 0.01).alias("discount"),
                      F.lit("2026-03-26 00:00:00").cast("timestamp").alias("recorded_at"))

    store_id = F.format_string("ST%03d", F.col("n") + 1)
    tier = _tier(F.col("n"))
    cap = F.when(tier == "Flagship", 60).when(tier == "Boutique", 300).otherwise(120)
    rl = 20 + F.col("p_size") % 21
    as_of = F.lit("2026-03-26").cast("date")
    expiry = F.when(~F.col("is_tool"), F.date_format(
        F.date_add(as_of, ((13 * k + 29 * F.col("n")) % 400 - 40).cast("int")), "yyyy-MM-dd"))
    # Every store (one per nation) and part with (k + n) % 11 != 0.
    inventory = (prods.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(max(n_stores, 1) - 1))))
                 .where(((k + F.col("n")) % 11 != 0) & (F.col("n") < n_stores))
                 .select(F.concat_ws("-", store_id, "product_id").alias("inventory_id"),
                         store_id.alias("store_id"), "product_id", ((37 * k + 11 * F.col("n")) % cap).alias("quantity"),
                         rl.alias("reorder_level"), F.floor(rl / 2).alias("min_stock_level"),
                         expiry.alias("expiry_date"), F.lit("2026-03-26").alias("last_updated")))
    # A few neighbouring warehouses stock each part, so stock grows with the
    # parts and not with parts times suppliers.
    among = max(n_warehouses, 1)
    near = F.sequence(F.lit(0), F.lit(min(WAREHOUSES_PER_PRODUCT, among) - 1))
    warehouse_id = F.format_string("WH%03d", F.col("w") + 1)
    wh_inventory = (prods.withColumn("i", F.explode(near)).withColumn("w", (k + F.col("i")) % among)
                    .where(F.col("w") < n_warehouses)
                    .select(F.concat_ws("-", warehouse_id, "product_id")
                            .alias("warehouse_inventory_id"), warehouse_id.alias("warehouse_id"), "product_id",
                            ((53 * k + 101 * F.col("w")) % 1200).alias("quantity_on_hand"),
                            F.lit("2026-03-26").alias("last_updated")))
    status = (F.when((F.col("l_returnflag") == "N") & (F.col("l_linestatus") == "O"), "In Transit")
              .when((F.col("l_returnflag") == "R") & (F.col("l_linestatus") == "O"),
                    "Partially Received").otherwise("Received"))
    shipped = F.date_add(F.lit("2025-02-01").cast("date"), (d % 400).cast("int"))
    received = F.when(status != "In Transit",
                      F.date_add(shipped, (1 + F.col("l_suppkey") % 7).cast("int")))
    shipments = (li.where(F.col("l_linenumber") == 1)
                 .select(F.concat(F.lit("SH-"), line).alias("shipment_id"),
                         F.format_string("WH%03d", F.col("l_suppkey") + 1).alias("warehouse_id"),
                         F.format_string("ST%03d", F.col("l_orderkey") % max(n_stores, 1) + 1)
                         .alias("store_id"),
                         "product_id", F.col("l_quantity").cast("long").alias("quantity"),
                         F.date_format(shipped, "yyyy-MM-dd").alias("shipment_date"),
                         F.date_format(received, "yyyy-MM-dd").alias("received_date"),
                         status.alias("shipment_status"),
                         F.lit("2026-03-26 00:00:00").cast("timestamp").alias("status_updated_at")))
    frames = {"categories": categories, "brands": brands, "products": products, "stores": stores,
              "warehouses": warehouses, "store_inventory": inventory,
              "warehouse_inventory": wh_inventory, "store_sales": sales, "shipments": shipments}
    return Retail.from_frames(spark, **{n: _fit(df, n) for n, df in frames.items()})


def derive_retail_from_star(spark: SparkSession, path: str) -> DataFrame:
    """Derive the nine tables and report each one's row count."""
    r = derive_retail(spark, path)
    parts = [r.table(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
