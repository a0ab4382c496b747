"""Step outputs that let a multi-step job resume after a stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import write_table


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file or a folder) exists on the session's file system."""
    try:
        spark.read.format("binaryFile").load(path).schema
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise
    return True


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a table write to ``path`` finished (its success marker exists)."""
    return path_exists(spark, path + "/_SUCCESS")


def step(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Run one step of a job: reuse its committed output, or build and write it.

    Reading the written table back cuts the lineage, so a lost executor in a later
    step recomputes from this table rather than from the job's first input.
    """
    if not is_committed(spark, path):
        write_table(build(), path)
    return spark.read.parquet(path)


def append_new(rows: DataFrame, path: str, key: str, row_id: str | None = None) -> DataFrame:
    """Append the rows whose ``key`` the table at ``path`` lacks, and return the whole table.

    ``row_id`` names a column of unique numbers, assigned on write, above those in the table.
    """
    spark, last = rows.sparkSession, -1
    if is_committed(spark, path):
        table = spark.read.parquet(path)
        rows = rows.join(table.select(key), key, "left_anti").select(*rows.columns)
        if row_id:
            last = table.agg(F.coalesce(F.max(row_id), F.lit(-1))).first()[0]
    if row_id:
        rows = rows.select((F.monotonically_increasing_id() + F.lit(last + 1)).alias(row_id), "*")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)
