"""State that a stream's batches hand on as tables, one folder for each batch's epoch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


class EpochTables:
    """Tables under ``<folder>/<name>/epoch=<n>``, with a schema for each name.

    A batch reads the epochs before its own and overwrites its own, so a batch replayed after a
    crash gives the same state again."""

    def __init__(self, spark: SparkSession, folder: str, schemas: Mapping[str, str]) -> None:
        self.spark, self.folder, self.schemas = spark, folder.rstrip("/"), schemas
        self._written: set[tuple[str, int]] = set()

    def _place(self, path: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def latest(self, name: str, below: int = 1 << 62) -> int | None:
        """The last epoch before ``below`` that was written to the end."""
        files, path = self._place(f"{self.folder}/{name}/epoch=*/_SUCCESS")
        epochs = [int(f.getPath().getParent().getName()[6:]) for f in files.globStatus(path) or ()]
        return max((e for e in epochs if e < below), default=None)

    def read(self, name: str, epoch: int | None) -> DataFrame:
        """The table of one epoch; None gives an empty one."""
        if epoch is None:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.folder}/{name}/epoch={epoch}")

    def read_all(self, name: str) -> DataFrame:
        """The tables of all epochs together."""
        if self.latest(name) is None:
            return self.read(name, None)
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.folder}/{name}").drop("epoch")

    def write(self, df: DataFrame, name: str, epoch: int) -> DataFrame:
        """Write the table of an epoch and read it back."""
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/epoch={epoch}")
        self._written.add((name, epoch))
        return self.read(name, epoch)

    def forget(self, name: str, below: int) -> None:
        """Remove epochs before ``below`` that this object wrote, once no batch can ask for them again."""
        for old in [w for w in self._written if w[0] == name and w[1] < below]:
            files, path = self._place(f"{self.folder}/{old[0]}/epoch={old[1]}")
            files.delete(path, True)
            self._written.remove(old)
