"""Repeated store-to-store transfer rounds.

Each round pairs, per product, the i-th donor (largest surplus first) with the
i-th receiver (critical first, then largest need), moves the smaller of offer
and need, and updates both positions. Rounds repeat until no product has both
a donor and a receiver. Each round's positions are written to the shared
folder, which cuts the lineage so the plan does not grow with the rounds and a
lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import pence, pounds
from shelfwise.model import AS_OF
from shelfwise.retail import Retail, report
from shelfwise.sources.tables import new_run_dir


def rebalance_positions(r: Retail, as_of: str = AS_OF, demand_days: int = 90,
                        excess_multiple: int = 3) -> DataFrame:
    """Positions of known stores and products with the stock each must keep:
    the larger of the excess line (``excess_multiple`` x reorder level) and
    its own units sold over the last ``demand_days``."""
    t0 = F.lit(as_of).cast("date")
    recent = (r.sales(F.date_sub(t0, demand_days), F.date_sub(t0, 1))
              .groupBy("store_id", "product_id").agg(F.sum("quantity_sold").alias("recent")))
    keep = F.greatest(F.col("reorder_level") * excess_multiple,
                      F.coalesce("recent", F.lit(0)))
    return (r.positions()
            .join(r.stores.select("store_id").distinct(), "store_id", "left_semi")
            .join(r.products.select("product_id").distinct(), "product_id", "left_semi")
            .join(recent, ["store_id", "product_id"], "left")
            .where(F.col("quantity").isNotNull() & F.col("reorder_level").isNotNull())
            .select("store_id", "product_id", "quantity", "reorder_level",
                    F.coalesce("min_stock_level", F.lit(0)).alias("min_stock_level"),
                    keep.alias("keep")))


def _one_round(pos: DataFrame) -> DataFrame:
    """Transfers of one round: donor i to receiver i within each product."""
    give = (pos.where(F.col("quantity") > F.col("keep"))
            .select("product_id", F.col("store_id").alias("from_store_id"),
                    (F.col("quantity") - F.col("keep")).alias("offer")))
    take = (pos.where(F.col("quantity") < F.col("reorder_level"))
            .select("product_id", F.col("store_id").alias("to_store_id"),
                    (F.col("reorder_level") - F.col("quantity")).alias("need"),
                    (F.col("quantity") < F.col("min_stock_level")).alias("critical")))
    gi = F.row_number().over(Window.partitionBy("product_id")
                             .orderBy(F.desc("offer"), "from_store_id"))
    ti = F.row_number().over(Window.partitionBy("product_id")
                             .orderBy(F.desc("critical"), F.desc("need"), "to_store_id"))
    return (give.withColumn("i", gi).join(take.withColumn("i", ti), ["product_id", "i"])
            .select("product_id", "from_store_id", "to_store_id",
                    F.least("offer", "need").alias("units")))


def _apply(pos: DataFrame, moves: DataFrame) -> DataFrame:
    delta = (moves.select("product_id", F.col("from_store_id").alias("store_id"),
                          (-F.col("units")).alias("d"))
             .unionByName(moves.select("product_id", F.col("to_store_id").alias("store_id"),
                                       F.col("units").alias("d")))
             .groupBy("store_id", "product_id").agg(F.sum("d").alias("d")))
    return (pos.join(delta, ["store_id", "product_id"], "left")
            .withColumn("quantity", F.col("quantity") + F.coalesce("d", F.lit(0))).drop("d"))


@report
def stock_rebalance_rounds(r: Retail, work: str | None = None, max_rounds: int | None = None,
                           **position_args) -> DataFrame:
    """Run transfer rounds until no receiver can be served. Returns one row per
    round: transfers, units and list value moved, and receivers still short."""
    spark = r.spark
    work = work or new_run_dir(spark, "rebalance")
    prices = r.products.groupBy("product_id").agg(F.max("unit_price").alias("unit_price"))
    pos = rebalance_positions(r, **position_args)
    pos.write.parquet(f"{work}/positions/round=0")
    pos = spark.read.parquet(f"{work}/positions/round=0")
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        moves = _one_round(pos)
        moves.write.parquet(f"{work}/moves/round={rounds + 1}")
        moves = spark.read.parquet(f"{work}/moves/round={rounds + 1}")
        if moves.isEmpty():
            break
        rounds += 1
        # A product without a transfer this round keeps its positions and so
        # never transfers again: only the products that moved are carried on.
        moved = moves.select("product_id").distinct()
        _apply(pos.join(moved, "product_id", "left_semi"), moves).write.parquet(
            f"{work}/positions/round={rounds}")
        pos = spark.read.parquet(f"{work}/positions/round={rounds}")
    if rounds == 0:
        return spark.createDataFrame([], "round int, transfers bigint, units bigint, "
                                         "value double, receivers_left bigint")
    moves = spark.read.parquet(f"{work}/moves").where(F.col("round") <= rounds)
    short = _receivers_left(spark.read.parquet(f"{work}/positions"))
    per_round = (moves.join(prices, "product_id", "left")
                 .groupBy("round")
                 .agg(F.count(F.lit(1)).alias("transfers"), F.sum("units").alias("units"),
                      F.sum(F.col("units") * pence("unit_price")).alias("_v")))
    return (per_round.join(short, "round", "left")
            .select(F.col("round").cast("int").alias("round"), "transfers", "units",
                    pounds("_v").alias("value"),
                    F.coalesce("receivers_left", F.lit(0)).alias("receivers_left"))
            .orderBy("round"))


def _receivers_left(positions: DataFrame) -> DataFrame:
    """Receivers still short after each round ``k`` >= 1.

    ``positions`` holds every position at round 0 and, for each later round,
    only the positions of the products that moved in it. A product moves in
    rounds 1..m and then stays as it was after round m, so after round k it
    counts as its round-k rows if it moved in round k, else as its rows of
    its last round m < k."""
    short = (positions.groupBy("product_id", "round")
             .agg(F.count_if(F.col("quantity") < F.col("reorder_level")).alias("short")))
    moving = short.where(F.col("round") >= 1).groupBy("round").agg(F.sum("short").alias("a"))
    last = F.max("round").over(Window.partitionBy("product_id"))
    stopped = (short.withColumn("last", last).where(F.col("round") == F.col("last"))
               .groupBy(F.col("round").alias("stop")).agg(F.sum("short").alias("f")))
    # Rows per round, so a window over all of them is small: the running sum
    # of the products' final counts up to round k - 1 is added to round k.
    events = (moving.select("round", "a", F.lit(0).cast("long").alias("f"))
              .unionByName(stopped.select((F.col("stop") + 1).alias("round"),
                                          F.lit(None).cast("long").alias("a"),
                                          F.col("f").cast("long").alias("f"))))
    upto = Window.orderBy("round").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn("b", F.sum("f").over(upto)).where(F.col("a").isNotNull())
            .select("round", (F.col("a") + F.col("b")).alias("receivers_left")))
