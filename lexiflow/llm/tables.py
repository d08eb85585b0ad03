"""Intermediate tables of one job, written to the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiflow.session import new_work_dir


class Scratch:
    """Writes tables that a job reads more than once, so that neither a lost executor nor a second
    reader computes them again, and removes those it has written once nothing needs them."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        folder = new_work_dir(self.spark, name)
        df.write.parquet(folder)
        kept = self.spark.read.schema(df.schema).parquet(folder)
        kept.folder = folder
        return kept

    def drop(self, *kept: DataFrame) -> None:
        """Remove tables that :meth:`keep` has written."""
        for df in kept:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(df.folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
