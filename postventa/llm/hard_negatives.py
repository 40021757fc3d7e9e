"""Hard negatives for training embeddings: rows of another label that lie nearly as
close to an anchor as its true neighbours.

Closeness is an inner product of whole numbers. It is found by a vertical scan: the
vectors lie column by column, and each anchor reads the dimensions in the order of its
own largest components. After a few of them, the least and greatest value in every
column that is still to come bound what a row can reach, and rows that can't get
into any place that is still open are dropped. The results are exact.

Anchors go to the tasks in blocks of bounded size, one block after the other; the table
itself is never moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postventa.session import stored

POSITIVES, NEGATIVES = 5, 5
# A negative scores at least so many hundredths of the positive, and no more than it.
LEAST_SHARE = 80
SCALE = 256
DIMENSIONS_AT_ONCE = 8
ROWS_AT_ONCE = 32_768
ANCHORS_AT_ONCE = 20_000
# Sums of products below this are exact as floating-point numbers.
EXACT = 1 << 53


class Columns:
    """Vectors by column, with the least and greatest value of each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.values = np.ascontiguousarray(vectors[order].T)
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)

    def of_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))

    def scan(
        self, anchor: np.ndarray, rows: np.ndarray, limits: Callable[[np.ndarray], tuple[float, float]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` whose score can lie within the limits, and their scores.

        ``limits`` gets the least scores that the rows left can have, and returns the range
        of scores that still count."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        # What the dimensions from each place on can add, at least and at most.
        least, most = (np.append(side[::-1].cumsum()[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0)))
        score = np.zeros(len(rows), self.values.dtype)
        for start in range(0, len(order), DIMENSIONS_AT_ONCE):
            some = order[start : start + DIMENSIONS_AT_ONCE]
            columns = self.values[some]
            score = score + anchor[some] @ (columns if len(rows) == columns.shape[1] else columns[:, rows])
            done = start + len(some)
            low, high = limits(score + least[done])
            alive = (score + most[done] >= low) & (score + least[done] <= high)
            rows, score = rows[alive], score[alive]
            if not len(rows):
                break
        return rows, score


def best_first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def nearest_of_label(columns: Columns, own: int, label: int, anchor: np.ndarray, found: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows of the anchor's label among those ``found`` and ``columns``."""

    def limits(reached: np.ndarray) -> tuple[float, float]:
        bars = [found[1][-1]] if len(found[1]) == k else []
        if len(reached) >= k:
            bars.append(np.partition(reached, len(reached) - k)[len(reached) - k])
        return max(bars, default=-np.inf), np.inf

    same = columns.of_label(label)
    rows = np.arange(same.start, same.stop)
    rows, scores = columns.scan(anchor, rows[columns.ids[rows] != own], limits)
    return best_first(np.append(found[0], columns.ids[rows]), np.append(found[1], scores), k)


def nearest_below(
    columns: Columns, label: int, anchor: np.ndarray, windows: list[tuple[int, int]], found: list[tuple], k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, the ``k`` best rows of other labels within it, among
    those ``found`` and ``columns``."""

    def limits(_: np.ndarray) -> tuple[float, float]:
        open_from = [max(low, have[1][-1]) if len(have[1]) == k else low for (low, _), have in zip(windows, found, strict=True)]
        return min(open_from), max(high for _, high in windows)

    same = columns.of_label(label)
    rows = np.delete(np.arange(len(columns.ids)), same)
    rows, scores = columns.scan(anchor, rows, limits)
    result = []
    for (low, high), have in zip(windows, found, strict=True):
        inside = (scores >= low) & (scores <= high)
        result.append(best_first(np.append(have[0], columns.ids[rows[inside]]), np.append(have[1], scores[inside]), k))
    return result


def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Columns]:
    """The rows of a task, ``ROWS_AT_ONCE`` or a little more at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_AT_ONCE:
            yield Columns(*as_arrays(pa.Table.from_batches(held), size))
            held = []
    if sum(b.num_rows for b in held):
        yield Columns(*as_arrays(pa.Table.from_batches(held), size))


def as_arrays(rows: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors; whole numbers that could be inexact as floats stay Python's."""
    flat = rows.column("v").combine_chunks().flatten().to_numpy().reshape(-1, size)
    large = len(flat) and float(np.abs(flat).max()) ** 2 * size >= EXACT
    return rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), flat.astype(object if large else float)


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label``, ``v`` (components times ``scale``, rounded down) and ``n``
    (dimensions) of the rows that can take part."""
    doubles = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = doubles.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("v") > 0))
    return usable.withColumn("v", F.transform("v", lambda x: F.floor(x * scale))).withColumn("n", F.size("v"))


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, least_share: int = LEAST_SHARE, scale: int = SCALE
) -> DataFrame:
    """For each row of ``anchors`` and each of its ``positives`` best neighbours of the
    same label, the ``negatives`` best rows of other labels that score between
    ``least_share`` hundredths of that positive and as much as it.

    Both tables have ``vec_id``, ``embedding`` and ``label`` (a whole number). Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``
    and ``negative_score``: inner products of the components times ``scale``, rounded
    down. Ties go to the smaller ``vec_id``. A positive without such rows gives none.

    Rows with a null id or label, and vectors that are null, empty or hold null or
    non-finite components take no part. Vectors are only compared with anchors of the
    same length. Rows with the anchor's own id are not its neighbours, repeated rows
    count each time, and of anchors with the same id one is asked. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    table = whole_numbers(vectors, scale)
    asked = stored(whole_numbers(anchors, scale).groupBy("vec_id").agg(F.min(F.struct("n", "v", "label")).alias("row")).select("vec_id", "row.*"))
    parts = [
        (size, asked.filter((F.col("n") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(ceil(number / ANCHORS_AT_ONCE))) == block)))
        for size, number in asked.groupBy("n").count().collect()
        for block in range(ceil(number / ANCHORS_AT_ONCE))
    ]
    results = [negatives_of_block(table.filter(F.col("n") == size), own, size, positives, negatives, least_share) for size, own in parts]
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], empty)


def negatives_of_block(table: DataFrame, anchors: DataFrame, size: int, positives: int, negatives: int, least_share: int) -> DataFrame:
    """``hard_negatives`` of at most about ``ANCHORS_AT_ONCE`` anchors, as a stored table."""
    context = table.sparkSession.sparkContext
    asked = as_arrays(anchors.select("vec_id", "label", "v").toArrow(), size)
    sent = context.broadcast(asked)

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.int64), np.empty(0)
        found = [nothing] * len(sent.value[0])
        for columns in blocks(batches, size):
            found = [nearest_of_label(columns, own, label, v, have, positives) for own, label, v, have in zip(*sent.value, found, strict=True)]
        yield as_rows(sent.value[0], [0] * len(found), found)

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {own: row for row, own in enumerate(sent.value[0].tolist())}
        nothing = np.empty(0, np.int64), np.empty(0)
        state = {own: [nothing] * len(ranges) for own, ranges in windows.value.items()}
        for columns in blocks(batches, size):
            for own, ranges in windows.value.items():
                _, labels, v = sent.value
                state[own] = nearest_below(columns, labels[places[own]], v[places[own]], ranges, state[own], negatives)
        for own, found in state.items():
            yield as_rows([own] * len(found), range(len(found)), found)

    rows = table.select("vec_id", "label", "v")
    fields = "anchor_id long, place int, found_id long, score long"
    best = stored(first_places(rows.mapInArrow(find_positives, fields), positives))
    ranges: dict[int, list[tuple[int, int]]] = {}
    for row in best.orderBy("anchor_id", "rank").toLocalIterator():
        ranges.setdefault(row.anchor_id, []).append((-(-least_share * row.score // 100), row.score))
    windows = context.broadcast(ranges)
    found = first_places(rows.mapInArrow(find_negatives, fields), negatives)
    of_positive = best.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    joined = found.withColumnsRenamed({"found_id": "negative_id", "score": "negative_score"}).join(of_positive, ["anchor_id", "place"])
    result = stored(joined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
    sent.destroy()
    windows.destroy()
    return result


def first_places(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows that the tasks found for each anchor and place, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def as_rows(anchors: list[int], places: list[int], found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    sizes = [len(ids) for ids, _ in found]
    ids, scores = (np.concatenate([np.empty(0, np.int64), *(have[side] for have in found)]).tolist() for side in (0, 1))
    columns = [np.repeat(np.array(anchors, np.int64), sizes), np.repeat(np.array(places, np.int32), sizes), map(int, ids), map(int, scores)]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor_id", "place", "found_id", "score"])
