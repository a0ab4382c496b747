"""Groups of things that are linked, also by way of others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir


def linked_groups(links: DataFrame, member: str, shared: str) -> DataFrame:
    """``member`` and ``group``: the smallest member that it is linked to through shared values.

    ``links`` says which member has which shared value.  Each turn, groups that share a value join the
    smallest of them; what they joined may itself have joined another, so that is looked up until
    every group has found its last one.  Groups that share nothing with others leave the work.
    """
    spark = links.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = new_run_dir(spark, "linked-groups")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    groups = written(links.select(F.col(member), F.col(member).alias("group")).distinct())
    open_links = links.select(F.col(member).alias("group"), F.col(shared).alias("via")).distinct()
    while True:
        least = open_links.groupBy("via").agg(F.min("group").alias("to"), F.max("group").alias("most")).where(
            F.col("to") < F.col("most"))
        joins = written(open_links.join(least, "via").groupBy("group").agg(F.min("to").alias("to")))
        if joins.isEmpty():
            return groups
        while True:
            further = joins.select(F.col("group").alias("to"), F.col("to").alias("next"))
            joins = written(joins.join(further, "to").select(
                "group", F.col("next").alias("to"), (F.col("next") < F.col("to")).alias("moved")))
            moved = not joins.where("moved").isEmpty()
            joins = joins.select("group", "to")
            if not moved:
                break
        groups = written(groups.join(joins, "group", "left").select(member, F.coalesce("to", "group").alias("group")))
        open_links = written(open_links.join(joins, "group").select(F.col("to").alias("group"), "via").distinct())
