"""Exactly-once sinks and readers of their results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.storage import path_exists, step
from ..sources.tables import table_path

BATCH_COLUMN = "batch_id"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB: de-duplication keys and per-ticket state
    grow with the data, beyond what the in-memory default should hold."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def stream_path(path: str) -> str:
    """File-stream path for a table given as a folder or a single Parquet file.

    A one-character glob makes Spark list the file (or the folder's files) instead
    of treating a plain file path as a folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``data_dir`` with its declared schema."""
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(table_path(data_dir, name)))


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_log(spark: SparkSession, path: str, schema: T.StructType,
             partitions: list[T.StructField] | None = None) -> DataFrame:
    """Every row of a batch-folder log, with ``batch_id`` (and any further
    partition columns the log was written with)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())]
                        + list(partitions or []))
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def read_parts(spark: SparkSession, path: str, schema: T.StructType, part: str) -> DataFrame:
    """The table kept by :func:`upsert_parts`, also before its first batch."""
    full = T.StructType([*schema.fields, T.StructField(part, T.DateType())])
    return spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)


def upsert_parts(rows: Callable[[], DataFrame], path: str, schema: T.StructType, key: str, part: str,
                 batch_id: int) -> None:
    """Put one batch's ``rows`` into the table at ``path``, which holds each ``key`` once.

    The table is partitioned by the date ``part``, which never changes for a key.  Only the parts
    that the rows fall into are written anew: their other rows and the batch's go to a folder of
    the batch first and then replace the parts in one commit.  A batch that is repeated after a
    stop publishes that folder again, whatever state the parts were left in.
    """
    spark = SparkSession.active()

    def merged() -> DataFrame:
        new = rows()
        touched = [day for day, in new.select(part).distinct().collect()]  # calendar days
        old = read_parts(spark, path, schema, part).where(F.col(part).isin(touched))
        return old.join(new.select(key), key, "left_anti").unionByName(new)

    staged = step(spark, batch_folder(path + "_batches", batch_id), merged)
    # rebalancing makes one file of a small part and several of a large one
    (staged.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part).parquet(path))


def write_in_time_order(events: DataFrame, path: str, time: str = "ts") -> None:
    """Write ``events`` so that a file stream over ``path`` reads them by ascending ``time``.

    Spark sorts the rows across all files in parallel.  File streams take the oldest file first, and
    tasks finish in any order, so the files are then dated in the order of their contents.  The file
    system must allow that, as local disks and HDFS do.
    """
    spark = events.sparkSession
    events.orderBy(time).write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = sorted((f for f in files.listStatus(folder) if f.getPath().getName().startswith("part-")),
                   key=lambda f: f.getPath().getName())
    last = max((f.getModificationTime() for f in parts), default=0)
    for place, part in enumerate(reversed(parts)):
        files.setTimes(part.getPath(), last - 10 * place, -1)


def latest_per_key(log: DataFrame, key: list[str]) -> DataFrame:
    """Current rows of an upsert log: for each key the row of the latest batch."""
    w = Window.partitionBy(*key).orderBy(F.col(BATCH_COLUMN).desc())
    return log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def run_available(query_builder: Callable[[], object]) -> None:
    """Start a query built with ``trigger(availableNow=True)`` and wait for it."""
    q = query_builder()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
