"""Store segmentation by sales behaviour, to test size tiers against it."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.retail import Retail, report
from shelfwise.sources.tables import shared_dir

FEATURES = ("log_units", "mean_discount", "tools_share", "mean_basket")


def store_features(r: Retail, tools_category: str = "Beauty Tools") -> DataFrame:
    """Per store with sales: log(1 + units), mean discount, share of units in
    the tools category and mean units per sale, each standardised over stores."""
    s = (r.sales().where(F.col("quantity_sold") > 0)
         .join(r.products.select("product_id", "category_id"), "product_id")
         .join(r.categories, "category_id"))
    tools = F.when(F.col("category_name") == tools_category, F.col("quantity_sold")).otherwise(0)
    raw = (s.groupBy("store_id")
           .agg(F.log1p(F.sum("quantity_sold")).alias("log_units"),
                F.avg("discount").alias("mean_discount"),
                (F.sum(tools) / F.sum("quantity_sold")).alias("tools_share"),
                F.avg("quantity_sold").alias("mean_basket")))
    # Feature means and deviations: one row of eight numbers.
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    z = []
    for c in FEATURES:
        mean, dev = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        value = F.coalesce(F.col(c), F.lit(mean))
        z.append(((value - mean) / dev if dev > 0 else F.lit(0.0)).alias(c))
    return raw.select("store_id", *z)


def _nearest(centres: list[list[float]]):
    """The index of the nearest centre and the squared distance to it, as column expressions."""
    dist = [sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(FEATURES, centre))
            for centre in centres]
    best = F.lit(0)
    best_d = dist[0]
    for i, d in enumerate(dist[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best, best_d


@report
def store_tier_segmentation(r: Retail, k: int = 4, seed: int = 7, max_rounds: int = 1000) -> DataFrame:
    """Group stores into k segments by their standardised sales profile.

    k-means (Spark ML) seeds the segments; Lloyd rounds then run until no store
    changes segment, so every store is nearest to its own segment's mean. A segment that
    loses all its stores starts anew at the store farthest from its own mean. The
    centres are k x 4 numbers, the only values brought to the driver. Each
    round is checkpointed to the shared folder."""
    shared_dir(r.spark)
    feats = store_features(r).checkpoint()
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=20).fit(vec)
    seg = model.transform(vec).select("store_id", *FEATURES,
                                      F.col("prediction").cast("int").alias("segment"))
    for _ in range(max_rounds):
        centres_rows = (seg.groupBy("segment").agg(*[F.avg(c).alias(c) for c in FEATURES])
                        .orderBy("segment").collect())
        centres = [[row[c] for c in FEATURES] for row in centres_rows]
        if len(centres) < k:
            away = seg.withColumn("away", _nearest(centres)[1]).where("away > 0")
            centres += [[row[c] for c in FEATURES]
                        for row in away.orderBy(F.desc("away"), "store_id").limit(k - len(centres)).collect()]
        # A reliable checkpoint in the shared folder cuts the lineage each round.
        moved = seg.withColumn("next", _nearest(centres)[0]).checkpoint()
        labels = {row["segment"]: i for i, row in enumerate(centres_rows)}
        relabel = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
        changed = moved.where(relabel[F.col("segment")] != F.col("next")).count()
        seg = moved.select("store_id", *FEATURES, F.col("next").alias("segment"))
        if changed == 0:
            break
    else:
        raise RuntimeError(f"stores still change segment after {max_rounds} rounds")
    tiers = r.stores.groupBy("store_id").agg(F.max("store_size_category").alias("store_size_category"))
    return (seg.join(tiers, "store_id", "left")
            .select("store_id", "store_size_category", "segment"))
