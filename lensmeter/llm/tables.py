"""Reading corpus tables and keeping intermediate results in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lensmeter.storage import new_run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus kept under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage and saves expensive columns from being computed again;
    the files survive the loss of any executor.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
