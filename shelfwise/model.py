"""Table schemas and the named parameters the reports default to."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()

# The nine raw tables as they arrive: ids and dates are text, money is pounds.
RAW_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "categories": [("category_id", S), ("category_name", S)],
    "brands": [("brand_id", S), ("brand_name", S)],
    "products": [("product_id", S), ("product_name", S), ("brand_id", S), ("category_id", S),
                 ("unit_price", D), ("cost_price", D), ("shelf_life_months", L)],
    "stores": [("store_id", S), ("store_name", S), ("city", S), ("region", S),
               ("store_size_category", S)],
    "warehouses": [("warehouse_id", S), ("warehouse_name", S), ("location", S),
                   ("capacity_units", L)],
    "store_inventory": [("inventory_id", S), ("store_id", S), ("product_id", S), ("quantity", L),
                        ("reorder_level", L), ("min_stock_level", L), ("expiry_date", S),
                        ("last_updated", S)],
    "warehouse_inventory": [("warehouse_inventory_id", S), ("warehouse_id", S), ("product_id", S),
                            ("quantity_on_hand", L), ("last_updated", S)],
    "store_sales": [("sale_id", S), ("store_id", S), ("product_id", S), ("sale_date", S),
                    ("quantity_sold", L), ("unit_price", D), ("total_amount", D),
                    ("discount", D), ("recorded_at", TS)],
    "shipments": [("shipment_id", S), ("warehouse_id", S), ("store_id", S), ("product_id", S),
                  ("quantity", L), ("shipment_date", S), ("received_date", S),
                  ("shipment_status", S), ("status_updated_at", TS)],
    "sale_baskets": [("sale_id", S), ("basket_id", L), ("customer_id", L)],
}

# The nine tables that every data set has; till receipts come beside them.
TABLE_NAMES = tuple(name for name in RAW_SCHEMAS if name != "sale_baskets")

# Text columns that hold dates, per table.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "store_inventory": ("expiry_date", "last_updated"),
    "warehouse_inventory": ("last_updated",),
    "store_sales": ("sale_date",),
    "shipments": ("shipment_date", "received_date"),
}


def raw_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in RAW_SCHEMAS[name]])


def typed_schema(name: str) -> T.StructType:
    """The raw schema with its date texts as dates."""
    dates = DATE_COLUMNS.get(name, ())
    return T.StructType([T.StructField(c, T.DateType() if c in dates else t, True)
                         for c, t in RAW_SCHEMAS[name]])


# The snapshot date the reports measure ages and expiry against.
AS_OF = "2026-03-26"
# Premium beauty tools that every store stocks.
PREMIUM = ("PRD0075", "PRD0077", "PRD0157", "PRD0159")
# Short-life skincare products.
SHORT_LIFE = ("PRD0137", "PRD0139", "PRD0052", "PRD0145")
# Promoted beauty tools.
PROMOTED = ("PRD0174", "PRD0170", "PRD0072")
# The two stores watched for skincare shortages.
SHORTAGE_STORES = ("ST012", "ST013")
# The two stores served by warehouse WH002.
LANE_STORES = ("ST003", "ST004")
# Stores compared across tiers for promoted products.
COMPARED_STORES = ("ST001", "ST003", "ST006", "ST007", "ST008")
# Shipment statuses, in their canonical spelling.
SHIPMENT_STATUSES = ("Received", "In Transit", "Partially Received", "Cancelled")
# Store size tiers.
TIERS = ("Flagship", "Large", "Standard", "Boutique")

#: The column by which tables merged by month are partitioned.
MONTH_PART = "part_month"
