"""Removal of lines that many sites share.

A sketch of the sites counts how widely each line is spread: sketches of a line
merge by aggregation, so a line on every page costs no more than another. Lines
whose estimate is near the threshold are counted exactly. All steps are
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import numbered_columns, stored

SKETCH = 10                      # 2^10 registers: a standard error of about 3 %
NEAR = 0.15                      # estimates so near the threshold are checked exactly


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def spread_lines(entries: DataFrame, min_sites: int) -> DataFrame:
    """(line, first_id) for the line keys that at least `min_sites` different sites have.

    `entries` has line, site and doc_id; first_id is the least doc_id with the line.
    """
    spread = stored(
        entries.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH)).alias("sketch"), F.min("doc_id").alias("first_id"))
        .select("line", "first_id", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - NEAR)), "line-spread")
    near = F.col("sites") <= min_sites * (1 + NEAR)
    exact = (entries.join(spread.where(near), "line", "left_semi").groupBy("line", "site").agg(F.lit(1).alias("one"))
             .groupBy("line").agg(F.count("site").alias("n")).where(F.col("n") >= min_sites))
    return stored(spread.where(~near).select("line", "first_id")
                  .unionByName(spread.where(near).join(exact, "line", "left_semi").select("line", "first_id")), "shared-lines")


def copied_lines(held: DataFrame, min_sites: int) -> DataFrame:
    """(line, _text) of shared lines that a text has because it was copied whole.

    `held` has line and _text, once for each document. Several documents have
    such a text, and fewer than `min_sites` different texts have the line.
    """
    texts = held.groupBy("line", "_text").agg(F.count("*").alias("copies"))
    few = texts.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") < min_sites)
    return stored(texts.where("copies > 1").join(few, "line", "left_semi").select("line", "_text"), "copied-lines")


def without_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 10, min_chars: int = 15) -> DataFrame:
    """`docs` with an added n_removed, and without the lines that `min_sites` or more sites share.

    Lines are compared without outer blanks and letter case; those under
    `min_chars` characters always stay. A shared line stays in the document with
    the least doc_id and goes from all others, however much of their text it is.
    Only a text that several documents have in full keeps the lines that fewer
    than `min_sites` different texts have: copies of the text spread them, and
    copies are left for document deduplication. n_chars is brought up to date
    where `docs` has it, and a column n_removed is replaced; all others pass
    through, whatever their names. Null texts and texts without lines stay as they
    are, a null site counts as no site, and repeated rows are treated alike.
    """
    plain, name = numbered_columns(docs)
    doc_id, whole, chars = F.col(name["doc_id"]), F.col(name["text"]), name.get("n_chars")
    key = plain.withColumn("hash", F.xxhash64(whole))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.trim(x)) >= min_chars)
    entries = key.select(doc_id.alias("doc_id"), F.col("hash").alias("_text"), F.col(name[site]).cast("string").alias("site"),
                         F.explode(F.array_distinct(F.transform(lines, _line_key))).alias("line"))
    shared = spread_lines(entries.select("doc_id", "site", "line"), min_sites)
    # Only keys of shared lines are gathered for a document, and each once.
    held = stored(entries.drop("site").join(shared, "line"), "held-lines")
    found = (held.where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
             .join(copied_lines(held, min_sites), ["line", "_text"], "left_anti")
             .groupBy("doc_id", "_text").agg(F.collect_set("line").alias("shared"))
             .select(F.col("doc_id").alias("id"), F.col("_text").alias("id_hash"), "shared"))
    joined = key.join(found, doc_id.eqNullSafe(F.col("id")) & (F.col("hash") == F.col("id_hash")), "left")
    rest = F.filter(F.split(whole, "\n"), lambda x: (F.length(F.trim(x)) < min_chars) | ~F.array_contains("shared", _line_key(x)))
    changed = F.col("shared").isNotNull()
    cleaned = joined.withColumn("rest", F.when(changed, rest))
    text = F.when(changed, F.array_join("rest", "\n")).otherwise(whole)
    new = {name["text"]: text}
    if chars:
        new[chars] = F.when(changed, F.length(text)).otherwise(F.col(chars)).cast(docs.schema["n_chars"].dataType)
    removed = F.when(changed, F.size(F.split(whole, "\n")) - F.size("rest")).otherwise(0)
    return cleaned.select(*[new.get(c, F.col(c)).alias(own) for own, c in name.items() if own != "n_removed"], removed.alias("n_removed"))
