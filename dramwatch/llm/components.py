"""Connected components of links between records, as rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramwatch.llm.texts import store


def _relink(pairs: DataFrame) -> DataFrame:
    """Replace each record's links (u, v) by links of its neighbours v to the least of u and them."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) of every record in ``links`` (columns ``a`` and ``b``).

    ``component`` is the least id that can be reached.  Alternating rounds pull
    larger and smaller neighbours towards the least one until every component is
    a star around it; their number grows with the logarithm of a component's
    size.  Each round is stored, so lineage stays short.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_relink(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        small = _relink(large)
        edges = store(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .unionByName(small.select("u", F.col("m").alias("v")))
                      .where("u <> v").distinct(), "components")
        now = edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("u", "v")), F.lit(0))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()))
