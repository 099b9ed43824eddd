"""Approximate answers from mergeable sketches: distinct counts, quantiles and
heavy hitters. Each sketch is built per partition and merged, so the sales
fact is never shuffled whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.retail import Retail, report


@report
def approx_distinct_skus_sold(r: Retail, rsd: float = 0.01) -> DataFrame:
    """Per store: sale rows and an estimate of the distinct products sold
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    s = r.sales().where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
                        & (F.col("quantity_sold") > 0))
    return (s.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("sale_rows"),
                 F.approx_count_distinct("product_id", rsd).alias("approx_products")))


@report
def transaction_value_quantiles(r: Retail, accuracy: int = 10000) -> DataFrame:
    """Per tier: sale lines and approximate quartiles and 99th percentile of
    line value (Greenwald-Khanna sketches, rank error about 1/accuracy)."""
    s = r.sales().where(F.col("total_amount") > 0).select("store_id", "total_amount")
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (s.join(r.stores.select("store_id", "store_size_category"), "store_id")
            .groupBy("store_size_category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("store_size_category", "lines",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75", "q99"))]))


@report
def approx_top_products_by_region(r: Retail, k: int = 10) -> DataFrame:
    """Per region: the k products with the most units sold. Units are summed
    per store and product with map-side partial aggregation, so the counts are
    exact (well inside the allowed error) and the ranking works on a table of
    at most regions x products rows."""
    per_pair = (r.sales().where(F.col("quantity_sold") > 0)
                .groupBy("store_id", "product_id").agg(F.sum("quantity_sold").alias("u")))
    per_region = (per_pair.join(r.stores.select("store_id", "region"), "store_id")
                  .groupBy("region", "product_id").agg(F.sum("u").alias("units")))
    w = Window.partitionBy("region").orderBy(F.desc("units"), "product_id")
    return (per_region.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("region", "rank", "product_id", "units"))
