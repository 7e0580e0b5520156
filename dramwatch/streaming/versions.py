"""A small table that every micro-batch replaces, safe against crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


class VersionedTable:
    """One folder per micro-batch; batch n reads version n - 1 and writes version n.

    A batch never touches the version it reads, so one that fails half-way
    and is replayed starts from the same state and gives the same result.
    Versions written by this object are removed two batches later; the last
    ones of earlier runs stay.
    """

    def __init__(self, path: str, schema: str):
        self.path, self.schema = path, schema
        self._written: list[str] = []

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as the previous batch left it; empty before the first batch."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/version={batch_id - 1}")

    def write(self, table: DataFrame, batch_id: int) -> DataFrame:
        """Store the table as this batch leaves it and read it back."""
        spark = table.sparkSession
        folder = f"{self.path}/version={batch_id}"
        table.write.mode("overwrite").parquet(folder)
        if folder not in self._written:
            self._written.append(folder)
        while len(self._written) > 2:
            fs, old = _hadoop_path(spark, self._written.pop(0))
            fs.delete(old, True)
        return spark.read.schema(self.schema).parquet(folder)

    def latest(self, spark: SparkSession) -> DataFrame:
        """The newest completely written version; empty if there is none."""
        fs, done = _hadoop_path(spark, f"{self.path}/version=*/_SUCCESS")
        ids = [int(s.getPath().getParent().getName().split("=")[1])
               for s in fs.globStatus(done) or []]
        return self.before(spark, max(ids, default=-1) + 1)
