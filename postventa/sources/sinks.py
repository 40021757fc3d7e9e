"""Table writers.

Reports and loads are stored as Parquet tables partitioned by period. Loading some
periods replaces exactly their partitions and leaves the others as they are, so a
monthly job can be rerun for one month without touching the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def replace_partitions(
    df: DataFrame, location: str, partition_by: Sequence[str], periods: Iterable[tuple] = ()
) -> DataFrame:
    """Store ``df`` partitioned by ``partition_by`` (dates or integers), replacing the
    partitions it has rows for, and return those partitions as stored.

    ``periods`` are the partition values that were asked for. Where ``df`` has no row
    of one, its partition is replaced by an empty one, so that a period whose rows are
    gone from the source doesn't keep its old ones.

    Rows are not shuffled by period first: a period holding a large share of them would
    land in a single task. ``df`` is computed once; its partition values are noted while
    it is written."""
    spark = df.sparkSession
    written = Observation()
    noted = df.observe(written, F.collect_set(F.struct(*partition_by)).alias("periods"))
    noted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(location)
    filled = {tuple(row) for row in written.get["periods"]}
    no_rows = spark.createDataFrame([], df.drop(*partition_by).schema)
    for period in sorted(set(periods) - filled):
        folder = "/".join(f"{name}={value}" for name, value in zip(partition_by, period, strict=True))
        no_rows.write.mode("overwrite").parquet(f"{location}/{folder}")

    def is_period(period: tuple) -> Column:
        return reduce(Column.__and__, [F.col(n).eqNullSafe(F.lit(v)) for n, v in zip(partition_by, period, strict=True)])

    loaded = reduce(Column.__or__, [is_period(p) for p in filled], F.lit(False))
    return spark.read.schema(df.schema).parquet(location).filter(loaded)


def write_table(df: DataFrame, location: str) -> None:
    """Write ``df`` as an unpartitioned table, replacing what was there."""
    df.write.mode("overwrite").parquet(location)


def read_written(spark: SparkSession, location: str) -> DataFrame:
    """Read back a table written by this library."""
    return spark.read.parquet(location)
