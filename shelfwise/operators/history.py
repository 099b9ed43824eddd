"""Past stock, rebuilt backwards from today's stock, sales and deliveries.

Stock is only recorded as it is now. What a position held earlier is today's
stock plus what it sold since, less what it received since.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import day, spread
from shelfwise.model import AS_OF
from shelfwise.retail import Retail, report

_KEYS = ["store_id", "product_id"]


def stock_movements(r: Retail, first: str, as_of: str = AS_OF) -> DataFrame:
    """Store, product, day, units sold and units received, for sales and
    deliveries from day ``first`` to ``as_of``; and each position's current
    ``stock`` in rows without a day. Rows are as they come, neither joined nor
    summed, but those of a position are in one partition, so every use aggregates
    them without another shuffle."""
    days = F.lit(first).cast("date"), F.lit(as_of).cast("date")
    zero, placed = F.lit(0).cast("long"), F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    status = F.lower(F.trim("shipment_status"))
    received = (r.current_shipments().withColumn("day", day("received_date"))
                .where(placed & F.col("day").between(*days) & status.isin("received", "partially received")))
    moved = (r.sales(*days).where(placed)
             .select(*_KEYS, F.col("sale_day").alias("day"), F.coalesce("quantity_sold", zero).alias("sold"),
                     zero.alias("received"), zero.alias("stock"))
             .unionByName(received.select(*_KEYS, "day", zero.alias("sold"), F.coalesce("quantity", zero).alias("received"),
                                          zero.alias("stock")))
             .unionByName(r.inventory(placed).select(*_KEYS, F.lit(None).cast("date").alias("day"), zero.alias("sold"),
                                                     zero.alias("received"), F.coalesce("quantity", zero).alias("stock"))))
    return spread(moved, *_KEYS)


def _month_start(as_of: str, back: int) -> date:
    """The first day of the month that is ``back`` months before that of ``as_of``."""
    today = date.fromisoformat(as_of)
    year, month = divmod(today.year * 12 + today.month - 1 - back, 12)
    return date(year, month + 1, 1)


@report
def stock_history(r: Retail, as_of: str = AS_OF, months: int = 12) -> DataFrame:
    """Each store position's stock at the last ``months`` month-ends, with the
    units it sold and received in each month. Below zero, sales were recorded
    that no known delivery covers.

    A position's movements meet in one aggregation with a sum for each month; its
    month-ends are then worked out in the row, from the latest to the earliest."""
    starts = [_month_start(as_of, back) for back in range(months + 1)]         # this month first
    month = (F.year("day") * 12 + F.month("day"))
    sums = []
    for back, start in enumerate(starts):
        here = month == start.year * 12 + start.month
        sums += [F.sum(F.when(here, F.col(c)).otherwise(0)).alias(f"{c}_{back}") for c in ("sold", "received")]
    positions = (stock_movements(r, starts[-1].isoformat(), as_of).groupBy(*_KEYS)
                 .agg(F.sum("stock").alias("stock"), F.count_if(F.col("day").isNull()).alias("n_stock"), *sums)
                 .where("n_stock > 0"))
    rows, closing = [], F.col("stock")
    for back in range(1, months + 1):
        closing = closing + F.col(f"sold_{back - 1}") - F.col(f"received_{back - 1}")
        rows.append(F.struct(F.lit(starts[back - 1] - timedelta(days=1)).alias("month_end"),
                             F.col(f"received_{back}").alias("units_received"), F.col(f"sold_{back}").alias("units_sold"),
                             closing.alias("closing_stock")))
    return positions.select(*_KEYS, F.explode(F.array(*rows)).alias("m")).select(*_KEYS, "m.*")


@report
def stockout_lost_sales(r: Retail, as_of: str = AS_OF, days: int = 365) -> DataFrame:
    """Per store position: the days it ended without stock, and the units and list
    value it would have sold on them at the rate of its other days, beyond what it sold.

    Stock only changes on days with a sale or a delivery, so the days between two
    such days are counted at once."""
    last = date.fromisoformat(as_of)
    first = last - timedelta(days=days - 1)
    moved = (stock_movements(r, first.isoformat(), as_of).groupBy(*_KEYS, "day")
             .agg(F.sum("sold").alias("sold"), F.sum("received").alias("received"), F.sum("stock").alias("stock"),
                  F.count_if(F.col("day").isNull()).alias("n_stock")))
    # Newest first, with today's stock ahead of all: at most a row for each day of a position.
    back = Window.partitionBy(*_KEYS).orderBy(F.desc_nulls_first("day"))
    earlier = back.rowsBetween(Window.unboundedPreceding, -1)
    end_stock: Column = F.sum("stock").over(Window.partitionBy(*_KEYS)) + F.coalesce(
        F.sum(F.col("sold") - F.col("received")).over(earlier), F.lit(0))
    # A day's end stock lasts until the day before the next change.
    until = F.coalesce(F.lag("day").over(back), F.date_add(F.lit(last), 1))
    opening = F.sum(F.col("stock") + F.col("sold") - F.col("received")).over(Window.partitionBy(*_KEYS))
    spans = (moved.withColumns({"end_stock": end_stock, "opening": opening, "lasted": F.datediff(until, "day"),
                                "oldest": F.min("day").over(Window.partitionBy(*_KEYS)),
                                "held": F.sum("n_stock").over(Window.partitionBy(*_KEYS))}).where("held > 0"))
    empty = F.col("end_stock") <= 0
    before = F.datediff(F.coalesce("oldest", F.date_add(F.lit(last), 1)), F.lit(first))
    positions = (spans.groupBy(*_KEYS)
                 .agg(F.coalesce(F.sum(F.when(empty, F.col("lasted"))), F.lit(0)).alias("empty_later"),
                      F.max(F.when(F.col("opening") <= 0, before).otherwise(0)).alias("empty_before"),
                      F.coalesce(F.sum(F.when(empty & F.col("day").isNotNull(), F.col("sold"))), F.lit(0)).alias("sold_empty"),
                      F.sum("sold").alias("sold"))
                 .withColumn("empty_days", (F.col("empty_later") + F.col("empty_before")).cast("long")))
    stocked = F.lit(days) - F.col("empty_days")
    missed = F.greatest(F.lit(0), (F.col("sold") - F.col("sold_empty")) * F.col("empty_days") - F.col("sold_empty") * stocked)
    prices = r.products.groupBy("product_id").agg(F.max("unit_price").alias("unit_price"))
    return (positions.withColumn("lost_units", F.try_divide(missed.cast("double"), stocked.cast("double")))
            .join(prices, "product_id", "left")
            .select(*_KEYS, "empty_days", "lost_units", (F.col("lost_units") * F.col("unit_price")).alias("lost_revenue")))
