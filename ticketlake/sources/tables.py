"""Typed table reads, validated loads with quarantine, schema upgrades and writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import trim_white
from . import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the desk's tables from ``<data_dir>/<name>.parquet`` with its
    declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, name: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read one of the desk's tables from its relational database over JDBC.

    With ``partition_column`` (an integer key such as ``id``) and bounds, the read
    is split into ``num_partitions`` range queries run in parallel; the result is
    cast to the declared schema so it matches a Parquet snapshot column for column.
    """
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(url, name, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=props)
    else:
        df = spark.read.jdbc(url, name, properties=props)
    schema = schemas.TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write a snapshot to a new location (tables are never updated in place)."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


@dataclass
class Validated:
    """A validated snapshot and the rows set aside from it, with a reason column;
    ``tagged`` is every input row with its ``reason`` (NULL for kept rows)."""

    rows: DataFrame
    quarantine: DataFrame
    tagged: DataFrame


def _split(df: DataFrame, columns: list[str], reason: F.Column) -> Validated:
    """Split rows on a computed ``reason`` (NULL = keep)."""
    tagged = df.select(*columns, reason.alias("reason"))
    return Validated(tagged.filter(F.col("reason").isNull()).drop("reason"),
                     tagged.filter(F.col("reason").isNotNull()), tagged)


def _key_counts(df: DataFrame, key: str) -> DataFrame:
    """Occurrences per key; a partial aggregate, so hot keys never gather in one task."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_key_count"))


def validate_tickets(tickets: DataFrame) -> Validated:
    """Keep tickets whose id is present, not blank and unique; quarantine the rest."""
    counts = _key_counts(tickets.filter(F.col("id").isNotNull()), "id")
    joined = tickets.join(counts, "id", "left")
    reason = (
        F.when(F.col("id").isNull(), F.lit("missing id"))
        .when(trim_white("id") == "", F.lit("blank id"))
        .when(F.col("_key_count") > 1, F.lit("repeated id"))
    )
    return _split(joined, tickets.columns, reason)


def validate_ticket_messages(messages: DataFrame, tickets: DataFrame) -> Validated:
    """Keep messages with a unique id whose ticket exists; quarantine the rest.

    The ticket check is a left join against the distinct ticket ids, which Spark
    plans as a shuffle on ``ticket_id`` (or a broadcast when the ticket side is small
    enough at run time, decided by adaptive execution).
    """
    counts = _key_counts(messages.filter(F.col("id").isNotNull()), "id")
    known = tickets.select(F.col("id").alias("ticket_id")).filter(F.col("ticket_id").isNotNull()) \
        .distinct().withColumn("_known", F.lit(True))
    joined = messages.join(counts, "id", "left").join(known, "ticket_id", "left")
    reason = (
        F.when(F.col("id").isNull(), F.lit("missing id"))
        .when(F.col("_key_count") > 1, F.lit("repeated id"))
        .when(F.col("ticket_id").isNull(), F.lit("missing ticket"))
        .when(F.col("_known").isNull(), F.lit("unknown ticket"))
    )
    return _split(joined, messages.columns, reason)


def conform_schema(df: DataFrame, target: T.StructType, defaults: dict) -> DataFrame:
    """Bring an older extract up to ``target``: missing columns get their default
    (or NULL), present columns are cast and keep their values, NULLs included;
    columns outside the target are dropped."""
    present = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            cols.append(F.lit(value).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_tickets(df: DataFrame) -> DataFrame:
    return conform_schema(df, schemas.TICKETS, schemas.TICKET_DEFAULTS)


def conform_templates(df: DataFrame) -> DataFrame:
    return conform_schema(df, schemas.REPLY_TEMPLATES, schemas.TEMPLATE_DEFAULTS)


def drop_copies(df: DataFrame) -> DataFrame:
    """Drop redelivered copies of events.

    The event logs promise that rows sharing their key are exact copies, so a
    whole-row ``distinct`` removes them: a hash aggregate on the row with
    map-side partial aggregation, where de-duplicating on the key alone would
    plan a sort-based aggregate over every text column.
    """
    return df.distinct()
