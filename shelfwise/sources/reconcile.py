"""Proof that stored tables hold the rows they were written from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.model import TABLE_NAMES
from shelfwise.retail import Retail, report
from shelfwise.sources.tables import new_run_dir, typed, write_retail_tables


def compare_tables(source: Retail, stored: Retail) -> DataFrame:
    """Per table: its rows on both sides, and how many only one side has.

    Whole rows are compared, with date texts as dates. Equal rows are counted on
    both sides in one aggregation, so the order and the number of files don't
    matter, nulls equal nulls, and a row repeated n times counts n times."""
    def sides(name: str) -> DataFrame:
        both = [typed(r.table(name), name).withColumns({"in_source": F.lit(a), "in_stored": F.lit(1 - a)})
                for r, a in ((source, 1), (stored, 0))]
        a, b = F.sum("in_source"), F.sum("in_stored")
        rows = both[0].unionByName(both[1]).groupBy(*source.table(name).columns).agg(a.alias("a"), b.alias("b"))
        more = F.greatest(F.lit(0), F.col("a") - F.col("b")), F.greatest(F.lit(0), F.col("b") - F.col("a"))
        totals = zip(("source_rows", "stored_rows", "missing_rows", "extra_rows"), (F.col("a"), F.col("b"), *more))
        return rows.agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(c) for c, x in totals]).select(F.lit(name).alias("table_name"), "*")
    return reduce(DataFrame.unionByName, map(sides, TABLE_NAMES))


@report
def reconcile_stored_tables(r: Retail, target: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the nine tables to ``target`` (a new folder under the shared folder
    unless given), load them back as any later job would, and report per table the
    rows lost or gained."""
    target = target or new_run_dir(r.spark, "reconciled")
    write_retail_tables(r, target=target, fmt=fmt)
    return compare_tables(r, Retail.load(r.spark, target, fmt))
