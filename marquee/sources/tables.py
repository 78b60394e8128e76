"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; known tables are read with their declared schema."""
    reader = spark.read
    schema = schemas.BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Scan the whole trending-history table (a plain folder, or one the
    streaming job writes, partitioned by stream and batch).

    A missing or unreadable table raises; an empty ranking is never returned
    in place of a failed read.
    """
    table = spark.read.schema(schemas.RANKING_HISTORY).parquet(path)
    return table.select(*schemas.RANKING_HISTORY.fieldNames())


def read_ranking_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                      num_partitions: int = 8, lower: int = 0, upper: int = 1 << 20) -> DataFrame:
    """Scan a trending-history table kept in a SQL database, split on batch id."""
    return spark.read.jdbc(url, table, column="batch_id", lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties)


def append_ranking_jdbc(rows: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append flat window counts to a SQL table; failures raise.

    The write is at-least-once on its own; callers that retry a batch first
    delete that batch's rows (the Parquet history replaces its partition).
    """
    rows.write.mode("append").jdbc(url, table, properties=properties)
