"""Document quality by histogram gradient-boosted trees over text statistics.

One pass turns every text into a short list of numbers. The trees are grown from a
bounded sample of labelled lists: feature values are put into bins, and each level
of a tree is chosen from sums of gradients per bin. All trees are complete, so a
forest is three arrays, and a whole batch of documents walks down a tree with one
numpy step per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postventa.llm.texts import per_value, read, utf8
from postventa.session import checkpointed

MAX_TRAINING_ROWS = 20_000
TREES, DEPTH, BINS = 60, 4, 64
RATE, SMOOTHING = 0.15, 5.0
LEAST_SCORE = 0.3

# Kinds of UTF-8 bytes; the first one takes what no other names.
KINDS = [b"", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\f\v", b"\n",
         b".,;:", b"!?", b"'\"()-", b"|", bytes(range(0xC0, 0x100)), bytes(range(0x80, 0xC0))]
KIND = np.zeros(256, np.uint8)
for _number, _members in enumerate(KINDS):
    KIND[list(_members)] = _number
LOWER, SPACE, NEWLINE, INNER_BYTE = 1, 4, 5, 11
BYTES_AT_ONCE = 1 << 22


def text_statistics(text: bytes | None) -> list[float]:
    """Size, words, lines and shares of character kinds; all 0 for an empty text."""
    text = text or b""
    kinds = np.zeros(len(KINDS))
    words = 0
    blank_before = True
    for at in range(0, len(text), BYTES_AT_ONCE):
        kind = KIND[np.frombuffer(text, np.uint8, min(BYTES_AT_ONCE, len(text) - at), at)]
        kinds += np.bincount(kind, minlength=len(KINDS))
        blank = (kind == SPACE) | (kind == NEWLINE)
        words += int(np.count_nonzero(blank[:-1] & ~blank[1:])) + int(blank_before and not blank[0])
        blank_before = bool(blank[-1])
    characters = max(kinds.sum() - kinds[INNER_BYTE], 1)
    lines = text.split(b"\n")
    repeated = 1 - len(set(lines)) / len(lines)
    sizes = [np.log1p(len(text)), np.log1p(words), characters / max(words, 1), words / len(lines), repeated]
    return [*map(float, sizes), *(kinds[:INNER_BYTE] / characters).tolist()]


def statistics(column: str) -> Column:
    return per_value(utf8(column), "x array<double>", lambda: lambda text: (text_statistics(text),))["x"]


@dataclass
class Forest:
    """Complete trees as arrays: per tree, a feature and threshold for each inner node
    in level order, and a value for each leaf."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows = np.arange(len(x))
        total = np.full(len(x), self.base)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow_forest(x: np.ndarray, y: np.ndarray) -> Forest:
    """Fit trees to labels ``y`` (0 or 1). Without both labels every score is the
    label's share, smoothed."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**DEPTH - 1
    trees = TREES if 0 < y.sum() < len(y) else 0
    forest = Forest(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not trees:
        return forest
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    width = x.shape[1]
    bins = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(width)], axis=1)
    total = np.full(len(x), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = y - chance, chance * (1 - chance)
        node = np.zeros(len(x), np.int64)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            cell = (((node - first) * width)[:, None] + np.arange(width)) * BINS + bins
            g, h = (
                np.bincount(cell.ravel(), np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                for v in (gradient, weight)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + SMOOTHING) + (all_g - g) ** 2 / (all_h - h + SMOOTHING) - all_g**2 / (all_h + SMOOTHING)
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            forest.feature[tree, first : first + nodes] = feature
            forest.threshold[tree, first : first + nodes] = cuts[cut, feature]
            own = node - first
            node = 2 * node + 1 + (bins[np.arange(len(x)), feature[own]] > cut[own])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (gradient, weight))
        forest.value[tree] = RATE * g / (h + SMOOTHING)
        total += forest.value[tree][leaf]
    return forest


def fit_quality_model(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Forest:
    """Learn from rows of ``x`` (statistics) and ``quality`` (0 or 1).

    At most ``max_rows`` rows are used, those with the smallest hashes; the forest
    doesn't gain from more."""
    sample = labelled.filter(F.col("quality").isin(0, 1)).orderBy(F.xxhash64("x", "quality")).limit(max_rows)
    rows = sample.select("x", "quality").toArrow()
    width = len(text_statistics(None))
    x = np.array(rows.column("x").to_pylist(), float).reshape(-1, width)
    return grow_forest(x, rows.column("quality").to_numpy().astype(float))


def quality_score(spark: SparkSession, forest: Forest, column: str = "x") -> Column:
    """Score from 0 to 1 for a column of statistics."""
    sent = spark.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(sent.value.score(batch.flatten().to_numpy().reshape(len(batch), -1)) if len(batch) else [], pa.float64())

    return F.arrow_udf(run, "double").asNondeterministic()(F.col(column))


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels.

    A document without id counts as held out; null texts score as empty ones."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    documents = checkpointed(read(spark, root, "documents").select("doc_id", held_out.alias("held_out"), statistics("text").alias("x")))
    labels = read(spark, root, "labels").select("doc_id", "quality")
    forest = fit_quality_model(documents.filter(~F.col("held_out")).join(labels, "doc_id"))
    scored = documents.select("doc_id", "held_out", quality_score(spark, forest).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
