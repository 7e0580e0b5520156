"""Reading the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dramwatch.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``root`` with its declared schema."""
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
