"""Cutting a large table down to the rows a small result needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def only(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of the (non-null) values of the
    first column of ``keys``.

    Written as a semi join against the distinct keys and placed before a join
    with a small result: when the keys are few (one month of a report) the
    semi join is a broadcast filter on the scan, so a dimension that grows with
    the history is not shuffled whole; when they are many it costs one more
    shuffle of the keys only."""
    first = keys.columns[0]
    wanted = keys.select(F.col(first).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return df.join(wanted, column, "left_semi")
