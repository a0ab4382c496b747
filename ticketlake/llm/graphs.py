"""Connected components of a large sparse graph, and tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so later steps never recompute it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node in ``edges`` (a, b): columns id, component.

    Alternates two steps, each a join and an aggregate: every node links its larger
    neighbours, then its smaller ones, to the smallest of them.  Paths halve at each turn until
    only stars around the components' smallest nodes are left.  Nodes without edges, and
    smallest nodes themselves, are not returned.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                         F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(low, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.withColumnRenamed("m", "v")))
        links = written(small.distinct(), "components")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now
