"""Reading the corpus, storing intermediate tables and numbering rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroclim.session import run_folder


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{base}/documents.parquet")


#: Has Spark delete a query's shuffle files when the query ends, not when its plan is collected as garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, drop_shuffles: bool = False) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read finished files: a lost executor costs a re-read, and
    values such as row numbers cannot change between uses. ``drop_shuffles``
    frees the disk that the write's shuffles took as soon as it is done.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    if drop_shuffles:
        before = spark.conf.get(DROP_SHUFFLES, "false")
        spark.conf.set(DROP_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(DROP_SHUFFLES, before)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered_within(df: DataFrame, key: str, order: list[Column], name: str) -> DataFrame:
    """Add ``number``: a gapless count from 0 within each value of ``key``.

    ``key`` must have few distinct values. Rows are numbered within the blocks
    they were written in, and each block starts where the earlier blocks of its
    key end, so a key that holds most rows is still shared by all tasks.
    """
    blocks = stored(df.withColumn("_block", F.spark_partition_id()), name)
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.groupBy(key, "_block").agg(F.count(F.lit(1)).alias("_rows"))
              .select(key, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(key, "_block").orderBy(*order)) - 1
    return (blocks.withColumn("_inside", inside).join(starts, [key, "_block"])
            .withColumn("number", F.col("_start") + F.col("_inside"))
            .drop("_block", "_start", "_inside"))
