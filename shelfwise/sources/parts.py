"""Tables stored in parts (partitions by month) of which some are replaced.

Spark replaces a part only when it writes rows to it. So that a part can become
empty, it then gets one blank row, which `read_parts` leaves out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLANK = "blank_row"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def has_parts(spark: SparkSession, target: str, part: str) -> bool:
    """Whether the table has any part. Parts are renamed into place when they are
    whole, so a folder that a stopped first write left behind has none."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/{part}=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found is not None and len(found) > 0


def read_parts(spark: SparkSession, target: str) -> DataFrame:
    table = spark.read.parquet(target)
    return table.where(F.col(BLANK).isNull()).drop(BLANK) if BLANK in table.columns else table


def stored_parts(spark: SparkSession, target: str, part: str) -> DataFrame:
    """The names of the table's parts, none where there is no table."""
    if not has_parts(spark, target, part):
        return spark.createDataFrame([], f"{part} string")
    return spark.read.parquet(target).select(F.col(part).cast("string").alias(part)).distinct()


def replace_parts(rows: DataFrame, target: str, part: str, parts: DataFrame, staging: str) -> None:
    """Replace the parts of `rows`, and those named in `parts`, by `rows`.

    The rows are first written to `staging`, a new folder, so `rows` may read
    the target itself, and a failure until then leaves the target as it was.
    """
    spark = rows.sparkSession
    rows.write.mode("overwrite").partitionBy(part).parquet(staging)
    new = spark.read.schema(rows.schema).parquet(staging).withColumn(BLANK, F.lit(None).cast("boolean"))
    emptied = (parts.select(part).distinct().join(new.select(part).distinct(), part, "left_anti")
               .withColumn(BLANK, F.lit(True)))
    (new.unionByName(emptied, allowMissingColumns=True).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(target))
