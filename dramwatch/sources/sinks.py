"""Writing job outputs as Parquet tables.

Tables are replaced partition by partition: with dynamic partition overwrite
a rerun over some dates rewrites only those dates and leaves the rest alone,
so reruns never append duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | str | None = None,
                mode: str = "overwrite", cluster_by: Sequence[str] = (),
                gather: bool = False) -> str:
    """Write ``df`` to ``path``; ``overwrite`` replaces only the partitions present.

    ``cluster_by`` range-partitions the rows by (partition columns, cluster
    columns) first: each task then writes a few consecutive partition values
    in sorted files, and a very large partition value (a storm day) is split
    over several tasks by the cluster column instead of landing in one.
    ``gather`` brings the rows of each partition value together without sampling
    them; Spark splits values that are too large for one task.  Else every task
    writes a file for every value it holds, which for a table of many dates costs
    more than the rows themselves.
    """
    if isinstance(partition_by, str):
        partition_by = [partition_by]
    if partition_by and cluster_by:
        df = df.repartitionByRange(*partition_by, *cluster_by) \
            .sortWithinPartitions(*partition_by, *cluster_by)
    elif partition_by:
        if gather:
            df = df.hint("rebalance", *partition_by)
        # Sorting inside each task (no shuffle) lets a task write one
        # partition value after another instead of keeping many files open;
        # a repartition by date alone would put a whole day into one task.
        df = df.sortWithinPartitions(*partition_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_written(df_like: DataFrame, path: str) -> DataFrame:
    """Read a written table back with the column order of ``df_like``."""
    spark = df_like.sparkSession
    back = spark.read.schema(df_like.schema).parquet(path)
    return back.select(*df_like.columns)
