"""Parallel extraction of a report feed from an operational SQL database.

The read is split into ``partitions`` range queries on a numeric column, so
each executor pulls one slice; the caller supplies the URL, the credentials
and the column bounds (for example from ``SELECT min(col), max(col)``). The
rows are then cast to the table's declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postventa.sources.tables import typed_stage


def read_feed_jdbc(
    spark: SparkSession,
    url: str,
    query_or_table: str,
    table: str,
    user: str,
    password: str,
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int,
    fetch_size: int = 10000,
    **options: str,
) -> DataFrame:
    """Read ``query_or_table`` over JDBC in ``partitions`` slices of
    ``partition_column`` and return it typed as table ``table``."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", query_or_table)
        .option("user", user)
        .option("password", password)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
        .option("fetchsize", str(fetch_size))
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return typed_stage(reader.load(), table)
