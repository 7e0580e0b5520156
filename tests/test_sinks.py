"""Tables written by date: all rows, in few files."""

from pyspark.sql import functions as F

from dramwatch.sources.sinks import write_table


def test_gathered_dates_are_written_whole_and_to_few_files(spark, tmp_path):
    rows = spark.range(0, 6000, numPartitions=12).select(
        "id", F.when(F.col("id") % 7 != 0, F.date_add(F.lit("2025-01-01").cast("date"),
                                                     (F.col("id") % 7).cast("int"))).alias("day"))
    path = tmp_path / "table"
    write_table(rows, str(path), "day", gather=True)
    assert len(list(path.glob("day=*/*.parquet"))) == 7
    back = spark.read.parquet(str(path)).select("id", "day")
    assert back.exceptAll(rows).isEmpty() and back.count() == 6000
