"""Sales reports. Each one aggregates the sales fact to its join keys before
joining dimensions, so the large table is reduced map-side and never shuffled
whole for a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import month_text, pence, pounds, ratio, sum_pence, year_days
from shelfwise.functions.ordering import running_total_desc
from shelfwise.model import AS_OF, PREMIUM
from shelfwise.retail import Retail, report
from shelfwise.sources.parts import read_parts, replace_parts, stored_parts
from shelfwise.sources.tables import new_run_dir, shared_dir


def pair_sales(sales: DataFrame, *extra_keys) -> DataFrame:
    """Sales summed per store and product (and any extra keys): rows, units,
    revenue in pence over non-null amounts."""
    return (sales.groupBy("store_id", "product_id", *extra_keys)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity_sold").alias("units"),
                 sum_pence("total_amount").alias("rev_p")))


def pair_totals(r: Retail) -> DataFrame:
    """All current sales summed per store and product, as by ``pair_sales``."""
    return (r.summed_sales().groupBy("store_id", "product_id")
            .agg(*[F.sum(c).alias(c) for c in ("n", "units", "rev_p")]))


@report
def store_sales_performance(r: Retail) -> DataFrame:
    """Per store: transactions, units, revenue and mean units per transaction."""
    per_store = (r.summed_sales().groupBy("store_id")
                 .agg(*[F.sum(c).alias(c) for c in ("n", "units", "n_units", "rev_p")]))
    keys = ["store_id", "store_name", "store_size_category"]
    return (per_store.join(r.stores, "store_id").groupBy(*keys)
            .agg(F.sum("n").alias("num_transactions"), F.sum("units").alias("total_units_sold"),
                 F.sum("n_units").alias("n_units"), F.sum("rev_p").alias("rev_p"))
            .select(*keys, "num_transactions", "total_units_sold",
                    pounds("rev_p").alias("total_revenue"),
                    ratio("total_units_sold", "n_units", 2).alias("avg_units_per_transaction"))
            .orderBy(F.desc("total_revenue")))


@report
def store_sell_through(r: Retail) -> DataFrame:
    """Per store: all-time units sold over current stock. Every store row
    appears; stock is null without inventory, units 0 without sales."""
    stock = r.inventory().groupBy("store_id").agg(F.sum("quantity").alias("total_stock"))
    sold = r.summed_sales().groupBy("store_id").agg(F.sum("units").alias("units"))
    units = F.coalesce("units", F.lit(0))
    return (r.stores.join(stock, "store_id", "left").join(sold, "store_id", "left")
            .select("store_id", "store_name", "store_size_category", "total_stock",
                    units.alias("total_units_sold"),
                    ratio(units, "total_stock", 3).alias("sell_through_ratio"))
            .orderBy(F.desc_nulls_last("sell_through_ratio")))


def _with_categories(r: Retail, df: DataFrame) -> DataFrame:
    return (df.join(r.products.select("product_id", "category_id"), "product_id")
            .join(r.categories, "category_id"))


@report
def tier_category_sales(r: Retail) -> DataFrame:
    """Per tier and category: units, revenue and the number of selling stores."""
    pairs = pair_totals(r)
    joined = _with_categories(r, pairs.join(r.stores.select("store_id", "store_size_category"),
                                            "store_id"))
    return (joined.groupBy("store_size_category", "category_name")
            .agg(F.sum("units").alias("total_units"), F.sum("rev_p").alias("rev_p"),
                 F.count_distinct("store_id").alias("num_stores"))
            .select("store_size_category", "category_name", "total_units",
                    pounds("rev_p").alias("total_revenue"), "num_stores")
            .orderBy("store_size_category", F.desc("total_revenue")))


@report
def monthly_product_sales(r: Retail, product_ids=PREMIUM) -> DataFrame:
    """Monthly units of the listed products per store; empty months absent."""
    sales = r.sales()
    if product_ids is not None:
        sales = sales.where(F.col("product_id").isin(list(product_ids)))
    monthly = (sales.groupBy("store_id", "product_id",
                             month_text(F.col("sale_day")).alias("year_month"))
               .agg(F.sum("quantity_sold").alias("units")))
    names = ["store_name", "store_size_category", "product_name"]
    return (monthly.join(r.stores, "store_id")
            .join(r.products.select("product_id", "product_name"), "product_id")
            .groupBy("store_id", "product_id", "year_month")
            .agg(F.sum("units").alias("units_sold"), *[F.max(c).alias(c) for c in names])
            .select("store_id", "store_name", "store_size_category", "product_id", "product_name",
                    "year_month", "units_sold")
            .orderBy("product_name", "store_name", "year_month"))


@report
def monthly_store_category_sales(r: Retail) -> DataFrame:
    """Monthly units, revenue and transactions per store and category."""
    sales = r.sales().where(F.col("store_id").isNotNull())
    pairs = pair_sales(sales, month_text(F.col("sale_day")).alias("year_month"))
    return (_with_categories(r, pairs)
            .groupBy("store_id", "category_name", "year_month")
            .agg(F.sum("units").alias("units"), F.sum("rev_p").alias("rev_p"),
                 F.sum("n").alias("transactions"))
            .select("store_id", "category_name", "year_month", "units",
                    pounds("rev_p").alias("revenue"), "transactions"))


def year_units(r: Retail, year: int) -> DataFrame:
    """Units sold per store and product with a sale date in the year."""
    return (r.summed_sales(year)
            .groupBy("store_id", "product_id")
            .agg(F.sum("units").alias("units_year")))


@report
def store_product_velocity(r: Retail, year: int = 2025) -> DataFrame:
    """Per store and product sold in the year: units and the mean per month
    (the year's units over twelve)."""
    return (year_units(r, year)
            .where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
            .select("store_id", "product_id", "units_year",
                    ratio("units_year", F.lit(12), 4).alias("avg_monthly_units")))


def daily_sales(r: Retail, first: Column | None = None, last: Column | None = None) -> DataFrame:
    """The daily sales fact per store, product and sale date, from day ``first``
    to day ``last`` if both are given."""
    sales = r.sales(first, last).where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
                            & F.col("sale_day").isNotNull())
    return (sales.groupBy("store_id", "product_id", F.col("sale_day").alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("quantity_sold").alias("units"),
                 sum_pence("total_amount").alias("rev_p"),
                 F.sum(F.when(F.col("discount") > 0, F.col("quantity_sold")))
                 .alias("discounted_units"))
            .select("store_id", "product_id", "sale_date", "transactions", "units",
                    pounds("rev_p").alias("revenue"), "discounted_units"))


@report
def daily_store_product_sales(r: Retail, target: str | None = None,
                              months: list[str] | None = None) -> DataFrame:
    """Build the daily sales fact and write it partitioned by sale month
    (``sale_month=YYYY-MM``). With ``months``, only those months are rebuilt and
    only their partitions are replaced; without, every month is. A rebuilt month
    that has no sales any more is empty afterwards. Returns the written table."""
    target = target or new_run_dir(r.spark, "daily-store-product-sales")
    span = (F.lit(f"{min(months)}-01").cast("date"), F.last_day(F.lit(f"{max(months)}-01"))) if months else ()
    fact = daily_sales(r, *span).withColumn("sale_month", month_text(F.col("sale_date")))
    if months is not None:
        fact = fact.where(F.col("sale_month").isin(list(months)))
        rebuilt = r.spark.createDataFrame([(m,) for m in months], "sale_month string")
    else:
        rebuilt = stored_parts(r.spark, target, "sale_month")
    replace_parts(fact, target, "sale_month", rebuilt, new_run_dir(r.spark, "staging"))
    return read_parts(r.spark, target).drop("sale_month")


@report
def brand_performance(r: Retail) -> DataFrame:
    """Per brand: products sold, units, revenue and realised gross profit."""
    both = F.col("total_amount").isNotNull() & F.col("quantity_sold").isNotNull()
    per_product = (r.sales().groupBy("product_id")
                   .agg(F.sum("quantity_sold").alias("units"),
                        sum_pence("total_amount").alias("rev_p"),
                        F.sum(F.when(both, pence("total_amount"))).alias("gp_rev_p"),
                        F.sum(F.when(both, F.col("quantity_sold"))).alias("gp_units")))
    joined = per_product.join(r.products.select("product_id", "brand_id", "cost_price"),
                              "product_id")
    profit = F.col("gp_rev_p") - pence("cost_price") * F.col("gp_units")
    per_brand = (joined.groupBy("brand_id")
                 .agg(F.count_distinct("product_id").alias("products_sold"),
                      F.sum("units").alias("units"), F.sum("rev_p").alias("rev_p"),
                      F.sum(profit).alias("gp_p")))
    return (per_brand.join(r.brands, "brand_id", "left")
            .select("brand_id", "brand_name", "products_sold", "units",
                    pounds("rev_p").alias("revenue"), pounds("gp_p").alias("gross_profit")))


@report
def sales_region_rollup(r: Retail) -> DataFrame:
    """Units and revenue by region and store, with region subtotals and a
    network total (a rollup over the per-store sums)."""
    per_store = (r.sales().groupBy("store_id")
                 .agg(F.sum("quantity_sold").alias("units"),
                      sum_pence("total_amount").alias("rev_p")))
    joined = per_store.join(r.stores.select("store_id", "region"), "store_id")
    level = (F.when(F.grouping_id() == 0, "store").when(F.grouping_id() == 1, "region")
             .otherwise("network"))
    return (joined.rollup("region", "store_id")
            .agg(level.alias("level"), F.count_distinct("store_id").alias("stores"),
                 F.sum("units").alias("units"), F.sum("rev_p").alias("rev_p"))
            .select("level", "region", "store_id", "stores", "units",
                    pounds("rev_p").alias("revenue")))


@report
def top_products_per_store(r: Retail, k: int = 10) -> DataFrame:
    """Per store, the k products with the highest revenue (ties by product id)."""
    sales = r.sales().where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
                            & F.col("total_amount").isNotNull())
    pairs = pair_sales(sales)
    w = Window.partitionBy("store_id").orderBy(F.desc("rev_p"), "product_id")
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("store_id", "rank", "product_id", pounds("rev_p").alias("revenue"), "units"))


@report
def product_abc_classes(r: Retail, a_share: float = 0.80, b_share: float = 0.95) -> DataFrame:
    """Class A, B or C per product by cumulative share of network revenue."""
    sales = r.sales().where(F.col("product_id").isNotNull() & F.col("total_amount").isNotNull())
    shared_dir(r.spark)
    # One row per product, checkpointed: the total and the banded running sum
    # below both read it, and neither should repeat the sales de-duplication.
    per_product = (sales.groupBy("product_id").agg(sum_pence("total_amount").alias("rev_p"))
                   .checkpoint())
    positive = per_product.where(F.col("rev_p") > 0)
    total = positive.agg(F.sum("rev_p")).scalar()
    ranked = running_total_desc(positive, "rev_p", "product_id", "cum_p")
    share = F.col("cum_p").cast("double") / total.cast("double")
    classes = ranked.select("product_id", "rev_p", F.round(share, 6).alias("cumulative_share"),
                            F.when(share <= a_share, "A").when(share <= b_share, "B")
                            .otherwise("C").alias("abc_class"))
    rest = per_product.where(F.col("rev_p") <= 0).select(
        "product_id", "rev_p", F.lit(None).cast("double").alias("cumulative_share"),
        F.lit("C").alias("abc_class"))
    return classes.unionByName(rest).select("product_id", pounds("rev_p").alias("revenue"),
                                            "cumulative_share", "abc_class")


@report
def monthly_sales_growth(r: Retail) -> DataFrame:
    """Per store and month with sales: revenue, the previous calendar month's
    revenue and the growth rate."""
    sales = r.sales().where(F.col("store_id").isNotNull() & F.col("sale_day").isNotNull())
    monthly = (sales.groupBy("store_id", F.trunc("sale_day", "month").alias("month"))
               .agg(sum_pence("total_amount").alias("rev_p")))
    # The month exactly one before, if the store sold in it: a range of one
    # month on a month index, within the store's few rows, with no join back.
    index = F.year("month") * 12 + F.month("month")
    prev = F.sum("rev_p").over(Window.partitionBy("store_id").orderBy(index).rangeBetween(-1, -1))
    return (monthly.withColumn("prev_p", prev)
            .select("store_id", month_text(F.col("month")).alias("year_month"),
                    pounds("rev_p").alias("revenue"), pounds("prev_p").alias("prev_revenue"),
                    ratio(F.col("rev_p") - F.col("prev_p"), "prev_p", 4).alias("growth")))


@report
def rolling_28_day_units(r: Retail, days: int = 28) -> DataFrame:
    """Per store, product and sale day: units that day and over the trailing
    ``days`` calendar days ending that day."""
    sales = r.sales().where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
                            & F.col("sale_day").isNotNull())
    daily = (sales.groupBy("store_id", "product_id", F.col("sale_day").alias("sale_date"))
             .agg(F.sum("quantity_sold").alias("units_day")))
    w = (Window.partitionBy("store_id", "product_id")
         .orderBy(F.unix_date("sale_date")).rangeBetween(-(days - 1), 0))
    return daily.withColumn("units_28d", F.sum("units_day").over(w))


@report
def price_realisation(r: Retail) -> DataFrame:
    """Per product: unit-weighted selling price against list price."""
    sales = r.sales().where((F.col("quantity_sold") > 0) & F.col("total_amount").isNotNull())
    per = (sales.groupBy("product_id")
           .agg(F.sum("quantity_sold").alias("units"), sum_pence("total_amount").alias("rev_p")))
    return (per.join(r.products.select("product_id", F.col("unit_price").alias("list_price")),
                     "product_id")
            .select("product_id", "units", pounds("rev_p").alias("revenue"), "list_price",
                    ratio("rev_p", F.col("units") * 100, 2).alias("realised_price"),
                    ratio("rev_p", F.col("units") * pence("list_price"), 4).alias("realisation")))


@report
def below_cost_sales(r: Retail) -> DataFrame:
    """Sales sold below the product's cost, with the loss."""
    sales = r.sales().where((F.col("quantity_sold") > 0) & F.col("unit_price").isNotNull())
    prods = r.products.select("product_id", "cost_price").where(F.col("cost_price").isNotNull())
    loss = (pence("cost_price") - pence("unit_price")) * F.col("quantity_sold")
    return (sales.join(prods, "product_id").where(F.col("unit_price") < F.col("cost_price"))
            .select("sale_id", "store_id", "product_id", "quantity_sold", "unit_price",
                    "cost_price", "discount", pounds(loss).alias("loss")))


@report
def sold_not_stocked(r: Retail) -> DataFrame:
    """Known store and product pairs that sold without any inventory row there."""
    pairs = (r.sales().groupBy("store_id", "product_id")
             .agg(F.count(F.lit(1)).alias("transactions"), F.sum("quantity_sold").alias("units"),
                  sum_pence("total_amount").alias("rev_p"),
                  F.min("sale_day").alias("first_sale"), F.max("sale_day").alias("last_sale")))
    stocked = r.store_inventory.select("store_id", "product_id")
    return (pairs.join(r.stores.select("store_id"), "store_id", "left_semi")
            .join(r.products.select("product_id"), "product_id", "left_semi")
            .join(stocked, ["store_id", "product_id"], "left_anti")
            .select("store_id", "product_id", "transactions", "units",
                    pounds("rev_p").alias("revenue"), "first_sale", "last_sale"))


@report
def product_store_coverage(r: Retail, year: int = 2025) -> DataFrame:
    """Per catalogue product: stores stocking it against stores selling it in
    the year, and stores that stock it without selling it."""
    stocking = (r.positions().where(F.col("quantity") > 0)
                .select("store_id", "product_id", F.lit(True).alias("stocks")))
    selling = (r.sales(*year_days(year))
               .where((F.col("quantity_sold") > 0) & F.col("store_id").isNotNull())
               .select("store_id", "product_id").distinct().withColumn("sells", F.lit(True)))
    # One row per store and product that stocks or sells it; both sides are
    # unique per pair, so a single outer join gives all three counts.
    stocks, sells = F.coalesce("stocks", F.lit(False)), F.coalesce("sells", F.lit(False))
    per_product = (stocking.join(selling, ["store_id", "product_id"], "full")
                   .groupBy("product_id")
                   .agg(F.count_if(stocks).alias("stores_stocking"),
                        F.count_if(sells).alias("stores_selling"),
                        F.count_if(stocks & ~sells).alias("stocked_not_selling")))
    out = r.products.select("product_id").distinct().join(per_product, "product_id", "left")
    return out.select("product_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                      ("stores_stocking", "stores_selling", "stocked_not_selling")])


@report
def days_of_cover(r: Retail, as_of: str = AS_OF, window_days: int = 90) -> DataFrame:
    """Per position: days of demand its stock covers at the recent sales rate."""
    t0 = F.lit(as_of).cast("date")
    recent = (r.sales(F.date_sub(t0, window_days), F.date_sub(t0, 1))
              .groupBy("store_id", "product_id").agg(F.sum("quantity_sold").alias("u")))
    u = F.coalesce("u", F.lit(0))
    cover = F.when(u > 0, ratio(F.col("quantity") * window_days, u, 1))
    return (r.positions().join(recent, ["store_id", "product_id"], "left")
            .select("store_id", "product_id", "quantity", u.alias("units_90"),
                    ratio(u, F.lit(window_days), 4).alias("daily_rate"),
                    cover.alias("days_of_cover")))


@report
def days_since_last_sale(r: Retail, as_of: str = AS_OF) -> DataFrame:
    """Per position: the last date it sold and how many days ago."""
    t0 = F.lit(as_of).cast("date")
    last = (r.sales().where(F.col("quantity_sold") > 0).groupBy("store_id", "product_id")
            .agg(F.max("sale_day").alias("last_sale_date")))
    return (r.positions().join(last, ["store_id", "product_id"], "left")
            .select("store_id", "product_id", "quantity", "last_sale_date",
                    F.datediff(t0, "last_sale_date").cast("long").alias("days_since_last_sale"),
                    F.col("last_sale_date").isNull().alias("never_sold")))


@report
def sales_by_weekday(r: Retail) -> DataFrame:
    """Per tier and day of the week (1 = Monday): transactions, units, revenue
    and the day's share of the tier's units, to plan staffing and deliveries."""
    weekday = ((F.dayofweek("sale_day") + 5) % 7 + 1).alias("weekday")
    per = (r.sales().where(F.col("sale_day").isNotNull())
           .groupBy("store_id", weekday)
           .agg(F.count(F.lit(1)).alias("transactions"), F.sum("quantity_sold").alias("units"),
                sum_pence("total_amount").alias("rev_p")))
    keys = ["store_size_category", "weekday"]
    g = (per.join(r.stores.select("store_id", "store_size_category"), "store_id")
         .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("transactions", "units", "rev_p")]))
    # One row per tier and weekday: a small table, so a window per tier is cheap.
    tier_units = F.sum("units").over(Window.partitionBy("store_size_category"))
    return g.select(*keys, "transactions", "units", pounds("rev_p").alias("revenue"),
                    ratio("units", tier_units, 4).alias("unit_share"))
