"""Reading and writing the nine retail tables with fixed schemas."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import day
from shelfwise.model import DATE_COLUMNS, RAW_SCHEMAS, TABLE_NAMES, raw_schema
from shelfwise.sources.parts import path_exists


# CSV that gives back the same texts and times: blanks, quotes and microseconds included. A null is written as \N,
# to tell it from an empty text.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def table_path(path: str, name: str, fmt: str = "parquet") -> str:
    return f"{path.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from ``{path}/{name}.{fmt}`` with its fixed columns.

    Only the listed columns are selected and cast, so extra columns are ignored
    and a missing column fails the read with an analysis error.
    """
    location = table_path(path, name, fmt)
    folder = location.removesuffix(f".{fmt}")
    written = not path_exists(spark, location) and path_exists(spark, folder)
    if written:
        location = folder                # as write_retail_tables names them
    if fmt == "csv":
        # Dates stay text and are parsed by the reports; the header names the columns.
        # Written tables have many files, so a file may be read whole for texts with line breaks.
        options = CSV_OPTIONS | {"multiLine": True} if written else {"header": True}
        df = spark.read.options(mode="PERMISSIVE", **options).csv(location)
    else:
        df = spark.read.format(fmt).load(location)
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in RAW_SCHEMAS[name]])


def typed(df: DataFrame, name: str) -> DataFrame:
    """A raw table with its date texts parsed to dates (unparseable to null)."""
    dates = DATE_COLUMNS.get(name, ())
    return df.select(*[day(c).alias(c) if c in dates else F.col(c) for c in df.columns])


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by the cluster for intermediate and checkpoint data:
    the session's checkpoint directory. Only where none is set and the session
    runs in local mode is a fresh local folder created and registered; on a
    cluster a local folder would not be seen by other executors, so an unset
    checkpoint directory is an error there."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        found = tempfile.mkdtemp(prefix="shelfwise-")
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir() or found
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def load_retail_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the nine tables with their fixed schemas and report, per table, the
    rows read and the date texts that failed to parse. Nothing is dropped."""
    parts = []
    for name in TABLE_NAMES:
        df = read_table(spark, path, name, fmt)
        failed = [F.when(F.col(c).isNotNull() & day(c).isNull(), 1).otherwise(0)
                  for c in DATE_COLUMNS.get(name, ())]
        bad = F.sum(sum(failed[1:], failed[0])) if failed else F.lit(0)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.coalesce(bad, F.lit(0)).cast("long").alias("unparsed_dates"))
                     .select(F.lit(name).alias("table_name"), "row_count", "unparsed_dates"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_retail_tables(source, path: str | None = None, /, target: str | None = None,
                        mode: str = "errorifexists", fmt: str = "parquet") -> DataFrame:
    """Write the nine typed tables under ``target/{name}`` and report the rows
    read back from each. ``store_sales`` is partitioned by sale month
    (``sale_month``, null dates in their own partition). An existing table is an
    error unless ``mode="overwrite"``. Without a target, a new folder under the
    shared folder is used."""
    from shelfwise.retail import Retail

    r = source if isinstance(source, Retail) else Retail.load(source, path)
    spark = r.spark
    target = (target or new_run_dir(spark, "retail-tables")).rstrip("/")
    counts = []
    for name in TABLE_NAMES:
        df = typed(r.table(name), name)
        writer = df.write
        if name == "store_sales":
            df = df.withColumn("sale_month", F.date_format("sale_date", "yyyy-MM"))
            writer = df.write.partitionBy("sale_month")
        options = CSV_OPTIONS if fmt == "csv" else {}
        writer.mode(mode).format(fmt).options(**options).save(f"{target}/{name}")
        counts.append((name, read_table(spark, target, name, fmt).count()))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


__all__ = ["load_retail_tables", "new_run_dir", "raw_schema", "read_table", "shared_dir",
           "table_path", "typed", "write_retail_tables"]
