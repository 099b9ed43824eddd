"""Mixing of sources to target weights.

Documents hang in a tree of domains, languages and sources. Each node's token
budget is shared among its children by weight. A child that cannot fill its
share gives the rest to its siblings; only what all of them cannot take goes
back up, since a node is never given more than everything below it can supply.
Each source then gives whole passes over its documents and a prefix of one more
pass, in seeded orders. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import numbered_columns, stored

LEVELS = ("domain", "lang", "source")
PARTS = 4096                     # of a source's seeded order; only one part is sorted


def about_tokens(text: str = "text") -> Column:
    """An estimate of a text's tokens by its size, four bytes to a token; tokenizers differ from it by language."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def length_domain(text: str = "text") -> Column:
    """The domain of a document that has none: long or short form."""
    return F.when(F.octet_length(text) >= 4000, "long form").otherwise("short form")


def _weight(level: str, weights: dict[str, float]) -> Column:
    """The weight of a node's name; names without one count 1."""
    found = F.lit(1.0)
    for name, weight in weights.items():
        found = F.when(F.col(level) == name, float(weight)).otherwise(found)
    return found


def share_budget(nodes: DataFrame, parents: list[str], level: str) -> DataFrame:
    """Adds `share` to nodes with budget (of the parent), weight and supply.

    Children fill up in the order of supply by weight. As long as one is full,
    the level at which the others share what is left keeps rising, so the
    highest level seen is the final one.
    """
    order = F.when(F.col("weight") > 0, F.col("supply") / F.col("weight")).otherwise(float("inf"))
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    rising = family.orderBy(order, level)
    full = F.coalesce(F.sum("supply").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    reached = nodes.withColumn("_level", F.when(open_weight > 0, (F.col("budget") - full) / open_weight))
    share = F.least(F.col("supply"), F.greatest(F.lit(0.0), F.max("_level").over(family) * F.col("weight")))
    return reached.withColumn("share", F.when(F.col("weight") > 0, F.coalesce(share, F.lit(0.0))).otherwise(0.0)).drop("_level")


def source_budgets(leaves: DataFrame, weights: dict[str, dict[str, float]], budget: float, epochs: int) -> DataFrame:
    """(domain, lang, source, tokens, share) for leaves with their tokens."""
    # What no weight admits is no supply, so that its share goes to others from the start.
    admitted = F.lit(True)
    for level in LEVELS:
        admitted &= _weight(level, weights.get(level, {})) > 0
    leaves = leaves.withColumn("supply", F.when(admitted, F.col("tokens") * float(epochs)).otherwise(0.0))
    above = None
    for depth, level in enumerate(LEVELS):
        parents = list(LEVELS[:depth])
        nodes = leaves.groupBy(*parents, level).agg(F.sum("supply").alias("supply"), F.sum("tokens").alias("tokens"))
        nodes = (nodes.withColumn("budget", F.lit(float(budget))) if above is None
                 else nodes.join(above.withColumnRenamed("share", "budget"), parents))
        shared = share_budget(nodes.withColumn("weight", _weight(level, weights.get(level, {}))), parents, level)
        above = shared.select(*parents, level, "share")
    return shared.select(*LEVELS, "tokens", "share")


def mix_sources(docs: DataFrame, weights: dict[str, dict[str, float]] | None = None, fraction: float = 1.0,
                epochs: int = 2, seed: int = 17, tokens: Column | None = None) -> DataFrame:
    """`docs` in the target mixture, with added domain (where missing), n_tokens and epoch.

    `weights` maps a level ("domain", "lang", "source") to weights by name; names
    left out weigh 1, and a weight of 0 or less takes nothing. The budget is
    `fraction` of all tokens, and no document is taken more than `epochs` times:
    it appears once for each pass, epoch 0 first. Within a source, the last pass
    ends before the document that would exceed the budget. `tokens` measures a
    document, such as a column of exact token counts. Without it, budgets and
    n_tokens are estimates of four bytes to a token, so shares in a tokenizer's
    own tokens differ somewhat from the weights. Null names are a group of their
    own. Documents without tokens cost nothing and stay with their source. Columns
    n_tokens and epoch of `docs` are replaced; all others pass through, whatever
    their names. Repeated rows are documents of their own that are taken together.
    """
    added = {"n_tokens": about_tokens() if tokens is None else tokens}
    if "domain" not in docs.columns:
        added["domain"] = length_domain()
    kept = [c for c in docs.columns if c not in ("n_tokens", "epoch")]
    sized, name = numbered_columns(docs.select(*[F.col(f"`{c}`") for c in kept], *[x.alias(c) for c, x in added.items()]))
    keys = [F.coalesce(F.col(name[c]).cast("string"), F.lit("")).alias(f"_{c}") for c in LEVELS]
    sized = sized.select("*", *keys, F.xxhash64(F.lit(seed), name["doc_id"], name["text"]).alias("_order"))
    slim = stored(sized.select(*[F.col(f"_{c}").alias(c) for c in LEVELS], F.col(name["n_tokens"]).alias("tokens"), "_order"), "sizes")

    leaves = stored(slim.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), "sources")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("share") / F.col("tokens") + 1e-9)).otherwise(F.when(F.col("share") >= 0, 1))
    plan = (source_budgets(leaves, {k: {n: max(0.0, w) for n, w in v.items()} for k, v in (weights or {}).items()},
                           total * fraction, epochs)
            .withColumn("passes", whole.cast("int"))
            .withColumn("rest", F.col("share") - F.col("passes") * F.col("tokens")).drop("tokens"))
    plan = stored(plan, "source-plan")

    # Where the last pass ends: sums by part of the order find the part, and only its documents are sorted.
    def turn(order: str, passes: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col(order), F.col(passes))
    part = F.shiftrightunsigned("turn", 52)
    placed = slim.join(plan.where("rest > 0"), list(LEVELS)).withColumn("turn", turn("_order", "passes")).withColumn("part", part)
    sums = placed.groupBy(*LEVELS, "part").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    upto = F.sum("n").over(Window.partitionBy(*LEVELS).orderBy("part"))
    last = (sums.withColumn("before", upto - F.col("n")).where("before <= rest and before + n > rest")
            .select(*LEVELS, "part", "before"))
    within = Window.partitionBy(*LEVELS).orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (placed.join(last, [*LEVELS, "part"]).withColumn("upto", F.col("before") + F.sum("tokens").over(within))
            .groupBy(*LEVELS, "part").agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("turn"))).alias("end_turn")))
    plan = stored(plan.join(ends, list(LEVELS), "left").select(
        *[F.col(c).alias(f"_{c}") for c in LEVELS], "passes", F.col("part").alias("end_part"), "end_turn"), "source-plan")

    now = turn("_order", "passes")
    now_part = F.shiftrightunsigned(now, 52)
    more = F.coalesce((now_part < F.col("end_part")) | ((now_part == F.col("end_part")) & (now <= F.col("end_turn"))), F.lit(False))
    times = F.col("passes") + more.cast("int")
    shown = [*kept, *[c for c in ("domain",) if c in added], "n_tokens"]
    return (sized.join(plan, [f"_{c}" for c in LEVELS]).withColumn("_times", times).where("_times > 0")
            .select(*[F.col(name[c]).alias(c) for c in shown], F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch")))
