"""Running totals and last known values within groups of any size.

A window over a group puts the whole group into one task. Here rows are sorted across
all tasks instead, so that a large group is cut into several chunks of neighbouring
rows. Windows run within the chunks, and each chunk then gets what the earlier chunks of
its group add. Only a group that goes on from one chunk to the next needs that, so there
are fewer such rows than chunks, and they are sent to every task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postventa.session import stored

CHUNK = "__chunk"


def in_chunks(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` stored in the order of ``keys`` and ``order``, cut into numbered chunks."""
    return stored(df.repartitionByRange(*keys, *order).withColumn(CHUNK, F.spark_partition_id()))


def _with_earlier(chunked: DataFrame, keys: Sequence[str], of_chunk: Column, of_earlier: Column) -> DataFrame:
    """``chunked`` with ``__earlier``: ``of_earlier`` over the values ``of_chunk`` (as
    ``__own``) of the same group's earlier chunks, null where there are none."""
    chunks = chunked.groupBy(*keys, CHUNK).agg(of_chunk.alias("__own"))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(*keys, CHUNK, of_earlier.over(earlier).alias("__earlier")).filter(F.col("__earlier").isNotNull())
    own, other = chunked.alias("own"), F.broadcast(carried).alias("carried")
    same = reduce(Column.__and__, [F.col(f"own.{c}").eqNullSafe(F.col(f"carried.{c}")) for c in (*keys, CHUNK)])
    return own.join(other, same, "left").select("own.*", "carried.__earlier")


def running_total(chunked: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the group up to this one.

    ``chunked`` comes from ``in_chunks`` with the same ``keys`` and ``order``, which
    tell all rows of a group apart."""
    within = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = _with_earlier(chunked, keys, F.sum(value), F.sum("__own"))
    total = F.sum(value).over(within) + F.coalesce("__earlier", F.lit(0))
    return summed.withColumn(name, total).drop("__earlier")


def last_known(chunked: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Replaces each null in ``value`` (any type) by the last value before it in the
    group, if there is one; see ``running_total``."""
    within = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    latest = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    carried = _with_earlier(chunked, keys, latest, F.last("__own", ignorenulls=True))
    return carried.withColumn(value, F.coalesce(F.last(value, ignorenulls=True).over(within), "__earlier")).drop("__earlier")
