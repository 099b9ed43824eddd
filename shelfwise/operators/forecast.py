"""Weekly demand forecast per store and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.retail import Retail, report
from shelfwise.sources.tables import new_run_dir, shared_dir


def weekly_units(r: Retail) -> DataFrame:
    """Units sold per store, category and week (weeks start on Monday)."""
    s = r.sales().where((F.col("quantity_sold") > 0) & F.col("sale_day").isNotNull())
    per = (s.groupBy("store_id", "product_id", F.date_trunc("week", "sale_day").cast("date")
                     .alias("week_start"))
           .agg(F.sum("quantity_sold").alias("u")))
    return (per.join(r.products.select("product_id", "category_id"), "product_id")
            .join(r.categories, "category_id")
            .groupBy("store_id", "category_name", "week_start")
            .agg(F.sum("u").alias("units")))


def seasonal_forecast(weekly: DataFrame, first_week: str, weeks: int,
                      recent_weeks: int = 8) -> DataFrame:
    """Forecast = a series' mean weekly units over the last ``recent_weeks``
    training weeks x a seasonal ratio taken from a year earlier: the network's
    units in the same week a year before the target, over its mean weekly units
    in the same ``recent_weeks`` window a year before the forecast start.

    The ratio carries last year's seasonal shape (such as the fall after the
    December peak) while the recent level carries this year's growth. It is
    pooled over all series, so it is stable where one store sells little. Only
    weeks before ``first_week`` are read; without last year's data the ratio
    is 1, which gives the recent mean."""
    start = F.lit(first_week).cast("date")
    year = 7 * 52
    # Training weeks are read by the level, the series, the network totals and
    # the seasonal base; a reliable checkpoint in the shared folder keeps the
    # sales behind them from being scanned and de-duplicated once for each.
    # They are one row per store, category and week, small beside the sales.
    shared_dir(weekly.sparkSession)
    train = weekly.where(F.col("week_start") < start).checkpoint()
    recent = train.where(F.col("week_start") >= F.date_sub(start, 7 * recent_weeks))
    level = (recent.groupBy("store_id", "category_name")
             .agg((F.sum("units") / F.lit(float(recent_weeks))).alias("level")))
    series = train.select("store_id", "category_name").distinct()
    network = train.groupBy("week_start").agg(F.sum("units").alias("net"))
    year_ago = network.where(F.col("week_start").between(
        F.date_sub(start, year + 7 * recent_weeks), F.date_sub(start, year + 1)))
    base = year_ago.agg(F.sum("net") / F.lit(float(recent_weeks))).scalar()
    index = network.select(F.date_add("week_start", year).alias("week_start"),
                           (F.col("net") / base).alias("season"))
    weeks_col = F.sequence(start, F.date_add(start, 7 * (weeks - 1)), F.expr("INTERVAL 7 DAYS"))
    return (series.join(level, ["store_id", "category_name"], "left")
            .withColumn("week_start", F.explode(weeks_col))
            .join(F.broadcast(index), "week_start", "left")
            .select("store_id", "category_name", "week_start",
                    F.greatest(F.lit(0.0), F.coalesce("level", F.lit(0.0))
                               * F.coalesce("season", F.lit(1.0))).alias("forecast_units")))


@report
def demand_forecast(r: Retail, first_week: str = "2026-01-05", weeks: int = 11,
                    target: str | None = None) -> DataFrame:
    """Forecast weekly units per store and category for the target weeks from
    sales dated before them, write the forecasts to a table and return it."""
    forecast = seasonal_forecast(weekly_units(r), first_week, weeks)
    target = target or new_run_dir(r.spark, "demand-forecast")
    forecast.write.mode("overwrite").parquet(target)
    return r.spark.read.parquet(target)
