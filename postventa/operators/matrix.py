"""Cross-tab ("matrix") reports in long form.

A matrix has a row hierarchy (for example business line > original/alternative
> brand) and one column dimension (for example sales channel). Every cell,
subtotal and grand total is one row of a grouping-sets aggregation: each prefix
of the row hierarchy, with and without the column. ``grouping_id`` tells a
rolled-up column (null) from a real null value: it has one bit per grouping
column, the first column being the most significant bit, set when rolled up.

The raw rows are first summed at the finest grain, so the grouping-sets
expansion runs over the distinct cells only, not over every input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_sets(rows: Sequence[str], column: str | None) -> list[list[str]]:
    """Every prefix of ``rows``, longest first, each with and without ``column``."""
    sets: list[list[str]] = []
    for k in range(len(rows), -1, -1):
        prefix = list(rows[:k])
        if column is not None:
            sets.append(prefix + [column])
        sets.append(prefix)
    return sets


def matrix_totals(
    df: DataFrame,
    rows: Sequence[str],
    column: str | None,
    measure: str | Column,
    name: str,
) -> DataFrame:
    """Sum of ``measure`` for every prefix of ``rows``, with and without ``column``.

    Returns ``grouping_id`` (int), the row columns, the column, and ``name``.
    Empty input gives empty output.
    """
    measure_col = F.col(measure) if isinstance(measure, str) else measure
    dims = list(rows) + ([column] if column is not None else [])
    cells = df.groupBy(*dims).agg(F.sum(measure_col).alias(name))
    sets = [[F.col(c) for c in s] for s in prefix_sets(rows, column)]
    return cells.groupingSets(sets, *[F.col(c) for c in dims]).agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.sum(name).alias(name)
    ).select("grouping_id", *dims, name)


def row_depth(rows: Sequence[str], grouping_id: str = "grouping_id", column: bool = True) -> Column:
    """Number of row columns that are not rolled up, from a matrix ``grouping_id``."""
    n = len(rows)
    shift = 1 if column else 0
    depth = F.lit(0)
    for i in range(n):
        bit = 1 << (n - 1 - i + shift)
        depth = depth + F.when((F.col(grouping_id).bitwiseAND(F.lit(bit))) == 0, 1).otherwise(0)
    return depth.cast("int")


def matrix_pivot(
    df: DataFrame,
    rows: Sequence[str],
    column: str,
    measure: str,
    values: Sequence[str],
    names: Sequence[str] | None = None,
    total: str = "total",
) -> DataFrame:
    """Wide matrix: one row per row group (every prefix of ``rows``), one column per
    listed value of ``column`` (exact match) and a total over all values.

    ``nivel`` is the grouping id over the row columns. Cells without input rows are
    null. The value list is fixed by the caller so the schema does not depend on
    the data.
    """
    names = list(names) if names is not None else list(values)
    cell_dims = list(rows) + [column]
    cells = df.groupBy(*cell_dims).agg(F.sum(measure).alias("__v"))
    aggs = [
        F.sum(F.when(F.col(column) == F.lit(v), F.col("__v"))).alias(n)
        for v, n in zip(values, names)
    ]
    sets = [[F.col(c) for c in rows[:k]] for k in range(len(rows), -1, -1)]
    return cells.groupingSets(sets, *[F.col(c) for c in rows]).agg(
        F.grouping_id().cast("int").alias("nivel"), *aggs, F.sum("__v").alias(total)
    ).select("nivel", *rows, *names, total)


def display_order_keys(rows: Sequence[str], level: str, column_bit: bool = False) -> list[Column]:
    """Sort keys of a matrix's row groups: groups ascending level by level, each
    subtotal before its children, the grand total last, real nulls before values."""
    n = len(rows)
    shift = 1 if column_bit else 0
    all_rolled = (1 << (n + shift)) - (1 << shift)
    grand = (F.col(level).bitwiseAND(F.lit(all_rolled)) == all_rolled).cast("int")
    keys: list[Column] = [grand.asc()]
    for i, c in enumerate(rows):
        bit = 1 << (n - 1 - i + shift)
        rolled = (F.col(level).bitwiseAND(F.lit(bit)) != 0).cast("int")
        keys.append(rolled.desc())
        keys.append(F.col(c).asc_nulls_first())
    return keys


def matrix_order(groups: DataFrame, rows: Sequence[str], level: str = "nivel") -> DataFrame:
    """Number the row groups 1..n in display order (column ``pos``).

    The numbered frame is the set of row groups of an already aggregated
    matrix, bounded by the dimensions' cardinality rather than by the data.
    """
    w = Window.orderBy(*display_order_keys(rows, level))
    return groups.withColumn("pos", F.row_number().over(w).cast("int"))


def matrix_drill(
    long: DataFrame,
    rows: Sequence[str],
    depth: int,
    path: Sequence[str | None] = (),
    grouping_id: str = "grouping_id",
) -> DataFrame:
    """Rows of a long matrix down to ``depth`` row levels, optionally only under the
    parent whose leading row values equal ``path`` (a null path value matches the group
    of nulls, not the totals above it).
    Adds ``profundidad``, the row depth of each row."""
    if not 0 <= depth <= len(rows):
        raise ValueError(f"depth must be between 0 and {len(rows)}")
    if len(path) > len(rows):
        raise ValueError(f"path has more than {len(rows)} values")
    out = long.withColumn("profundidad", row_depth(rows, grouping_id))
    cond = F.col("profundidad").between(len(path), depth)
    for c, v in zip(rows, path):
        cond = cond & F.col(c).eqNullSafe(F.lit(v))
    return out.filter(cond)
