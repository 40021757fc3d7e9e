"""Version handling of change-capture extracts.

Document headers arrive as versions; rows that agree on the key and the
version time are exact copies. The current version of a document is the row
with the greatest version time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Expressed as ``row_number() == 1``; Spark plans it with a partial
    window-group limit before the shuffle, so a key with many versions is cut
    down to one row per input partition before it is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return (
        df.withColumn("__rank", F.row_number().over(w))
        .filter(F.col("__rank") == 1)
        .drop("__rank")
    )


def current_headers(headers: DataFrame) -> DataFrame:
    """Current version of every document header (greatest ``fecha_modificacion``)."""
    usable = headers.filter(F.col("id").isNotNull() & F.col("fecha_modificacion").isNotNull())
    return latest_per_key(usable, ["id"], "fecha_modificacion")


def unique_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows equal on ``keys`` are exact copies."""
    return df.dropDuplicates(list(keys))


def unique_lines(lines: DataFrame) -> DataFrame:
    """Document lines without repeated extracts (rows equal in ``id`` are copies).

    Keyed on ``id`` alone, so a job that reads a few line columns only reads
    and shuffles those."""
    return unique_by(lines, ["id"])


def shared_stage(df: DataFrame) -> DataFrame:
    """Keep ``df`` once for the several readers of one job instead of deriving it
    again for each (a derived table read by many joins would otherwise be
    rescanned and reshuffled every time). Partitions live in executor memory
    and spill to local disk; a lost partition is recomputed from its lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
