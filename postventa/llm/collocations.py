"""Collocations: phrases whose words occur together far more often than by chance.

A phrase of two words or more scores by the ratio of its frequency to what its
parts would give by chance, at the cut where that ratio is lowest. Phrases are
grown word by word from their first words. A phrase's first word limits the score of
everything that begins with it, because a phrase is never more frequent than its
rest: ``1000 * n / f(first word)``. So rare first words are opened first, and a
language is finished as soon as no word that is still closed could lead to one of
its best phrases.

Words that are too rare for any phrase are left out of the texts first. Each step
then reads the texts once. It counts the phrases that lengthen an open phrase by
a frequent word, and those that occur as the rest of a phrase found before and whose
frequency its score needs. What is open or needed is sent to the tasks as bitmaps of
fixed size. A bit shared by several phrases only means that one too many is counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postventa.llm.texts import Words, cut_at_breaks, read, utf8, word_kinds
from postventa.session import stored

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
NO_LANGUAGE = "und"
# The first words opened in one step are up to so many times as frequent as in the step before.
WIDENING = 16
BITS = 1 << 25
BYTES_AT_ONCE = 1 << 22
ROW_BYTES = 1 << 12

KINDS = word_kinds(blanks=b" \t", breaks=b".,;:!?\n\v\f\r")
FACTOR = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def phrase_bit(language: str, phrase: str) -> int:
    """Place of a phrase in the bitmaps."""
    value = xxh64_intdigest(language.encode())
    for word in phrase.split(" "):
        value = (value * FACTOR + xxh64_intdigest(word.encode())) & MASK
    return value >> 64 - BITS.bit_length() + 1


def texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language put together, a break between them, in parts of about
    ``BYTES_AT_ONCE``. Longer texts are cut at breaks, which no phrase crosses."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            for part in cut_at_breaks(text.as_py() or b"", KINDS, BYTES_AT_ONCE):
                held[language].append(part)
                size += len(part)
                if size > BYTES_AT_ONCE:
                    yield from ((name, b"\n".join(own)) for name, own in held.items())
                    held.clear()
                    size = 0
    yield from ((name, b"\n".join(own)) for name, own in held.items())


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (one word) and ``a``, its number of occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, text in texts_by_language(batches):
            words = Words.of(text, KINDS)
            found = np.bincount(words.number, minlength=len(words.names))
            own = np.flatnonzero(found)
            names = words.names.take(pa.array(own)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(own), pa.string()), names, pa.array(found[own])], ["lang", "phrase", "a"])

    found = texts.mapInArrow(count, "lang string, phrase string, a long")
    return found.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes >> np.uint64(64 - BITS.bit_length() + 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def bitmap(phrases: DataFrame) -> np.ndarray:
    """The bits of ``lang`` and ``phrase``; ``BITS`` / 8 bytes, however many there are."""

    @F.arrow_udf("long")
    def bit(language: pa.Array, phrase: pa.Array) -> pa.Array:
        return pa.array(map(phrase_bit, language.to_pylist(), phrase.to_pylist()), pa.int64())

    at = phrases.select((bit("lang", "phrase") + 1).alias("at"))
    parts = at.groupBy(F.bitmap_bucket_number("at").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    whole = np.zeros(BITS // 8, np.uint8)
    for part, bits in parts.collect():
        whole[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return whole


def hashes_of(language: str, names: list[bytes]) -> tuple[np.ndarray, np.uint64]:
    """Hashes of words, and what to add to them for phrases of one word."""
    return np.fromiter(map(xxh64_intdigest, names), np.uint64, len(names)), np.uint64(xxh64_intdigest(language.encode()) * FACTOR & MASK)


def frequent_stretches(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """What all later steps read instead of the texts: ``lang`` and ``text``, with a line
    for each stretch of two frequent words or more. Rows hold about ``ROW_BYTES``."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, text in texts_by_language(batches):
            words = Words.of(text, KINDS)
            hashes, base = hashes_of(language, words.names.to_pylist())
            common = is_set(sent.value, base + hashes)[words.number]
            joined = common[:-1] & common[1:] & (words.piece[:-1] == words.piece[1:])
            kept = np.flatnonzero(np.append(joined, False) | np.insert(joined, 0, False)) if len(common) else np.empty(0, np.int64)
            if len(kept):
                gaps = pa.array([b"\n", b" "]).take(pa.array(np.append(joined, False)[kept].astype(np.int8)))
                lines = pc.binary_join_element_wise(words.names.take(pa.array(words.number[kept])), gaps, b"")
                rows = pa.array(cut_at_breaks(lines.buffers()[2].to_pybytes(), KINDS, ROW_BYTES), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(rows)), rows], ["lang", "text"])

    result = stored(texts.mapInArrow(shorten, "lang string, text binary"))
    sent.destroy()
    return result


def in_order(words: Words) -> np.ndarray:
    """Numbers of the words, with -1 between pieces and at both ends."""
    number = np.insert(words.number, np.flatnonzero(np.diff(words.piece)) + 1, -1)
    return np.concatenate([[-1], number, [-1]])


def in_groups(number: np.ndarray, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``start`` sorted so that equal phrases of ``size`` words are neighbours, and where
    each group begins."""
    words = int(number.max()) + 1
    key = number[start].astype(np.int64)
    for step in range(1, size):
        if step > 1:
            key = np.unique(key, return_inverse=True)[1]
        key = key * words + number[start + step]
    order = np.argsort(key, kind="stable")
    return start[order], np.flatnonzero(np.diff(key[order], prepend=-1))


def phrases_in(language: str, text: bytes, opened: np.ndarray, needed: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases to be counted in ``text``; see ``phrase_counts``."""
    words = Words.of(text, KINDS)
    names, number = words.names, in_order(words)
    hashes, base = hashes_of(language, names.to_pylist())
    neighbour = np.append(hashes.view(np.int64), 0)  # the last one stands for -1
    factor = np.uint64(FACTOR)
    begins = is_set(opened, base + hashes) | is_set(needed, base + hashes)
    start = np.flatnonzero(np.append(begins, False)[number])
    shorter = base + hashes[number[start]]
    for size in range(2, LONGEST + 1):
        last = number[start + size - 1]
        inside = last >= 0
        start, shorter = start[inside], shorter[inside]
        value = shorter * factor + hashes[last[inside]]
        grown = is_set(opened, shorter)
        chosen = grown | is_set(needed, value)
        if chosen.any():
            found, first = in_groups(number, start[chosen], size)
            columns = [names.take(pa.array(number[found[first] + step])) for step in range(size)]
            sides = neighbour[number[found - 1]], neighbour[number[found + size]]
            rows = [
                pa.array([language] * len(first), pa.string()),
                pc.binary_join_element_wise(*columns, b" ").cast(pa.string()),
                pa.array(np.full(len(first), size, np.int32)),
                pa.array(np.diff(first, append=len(found))),
                pa.array(grown[np.searchsorted(start, found[first])]),
                *(pa.array(f.reduceat(side, first)) for side in sides for f in (np.minimum, np.maximum)),
            ]
            yield pa.RecordBatch.from_arrays(rows, ["lang", "phrase", "size", "a", "grown", "before", "before_to", "after", "after_to"])
        shorter = value


def phrase_counts(stretches: DataFrame, opened: np.ndarray, needed: np.ndarray, least: int) -> DataFrame:
    """Phrases of ``least`` occurrences or more that lengthen an opened phrase by a
    frequent word (``grown``) or are needed themselves. ``needed`` also has the first
    words of all these phrases.

    ``whole`` is false for a phrase that always has the same neighbour on one side: it
    is then part of a longer phrase that is as frequent."""
    sent = stretches.sparkSession.sparkContext.broadcast((opened, needed))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, text in texts_by_language(batches):
            yield from phrases_in(language, text, *sent.value)

    sides = "before long, before_to long, after long, after_to long"
    found = stretches.mapInArrow(count, f"lang string, phrase string, size int, a long, grown boolean, {sides}")
    total = found.groupBy("lang", "phrase", "size").agg(
        F.sum("a").alias("a"),
        F.max("grown").alias("grown"),
        *(F.min(side).alias(side) for side in ("before", "after")),
        *(F.max(side).alias(side) for side in ("before_to", "after_to")),
    )

    def varies(side: str) -> Column:
        return (F.col(side) != F.col(f"{side}_to")) | (F.col(side) == 0)

    whole = (F.col("size") == LONGEST) | (varies("before") & varies("after"))
    result = stored(total.filter(F.col("a") >= least).select("lang", "phrase", "size", "a", "grown", whole.alias("whole")))
    sent.destroy()
    return result


def cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase with the two parts that every cut gives: ``k``, ``first``, ``rest``."""
    words = F.split("phrase", " ")
    placed = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    return placed.select(
        "*",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ").alias("rest"),
    )


def scored(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases whose parts have all been counted, with ``l``, ``r``, ``n`` and ``score``
    of their lowest cut."""
    counts = words.select("lang", "phrase", "a").union(phrases.select("lang", "phrase", "a"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    parts = cuts(phrases.filter("whole")).join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(F.broadcast(totals), "lang")

    def exact(column: str, digits: int) -> Column:
        return F.col(column).cast(f"decimal({digits},0)")

    joint = (exact("a", 15) * F.lit(1000).cast("decimal(4,0)")) * exact("n", 17)
    ratio = parts.withColumn("joint", joint).withColumn("chance", exact("l", 18) * exact("r", 18)).withColumn("score", F.expr("joint div chance"))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    by_phrase = ratio.groupBy("lang", "phrase", "size", "a", "n").agg(lowest, F.count(F.lit(1)).alias("known"))
    return by_phrase.filter(F.col("known") == F.col("size") - 1).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def ranked(phrases: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def collocations(documents: DataFrame, best: int = BEST, least: int = LEAST_COUNT) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank`` from 1, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words stand between blanks and tabs, with A-Z in lower case; a phrase has 2 to
    ``LONGEST`` of them and no punctuation or line break inside. ``a`` is the phrase's
    number of occurrences, ``l`` and ``r`` those of its parts at the lowest cut and ``n``
    all words of the language. Phrases under ``least`` occurrences and those within a
    longer phrase that is as frequent are left out. Ties go to the more frequent phrase,
    then by the bytes of the text. Null texts count as empty, a null language as
    ``NO_LANGUAGE``; repeated rows count each time. Without texts there are no rows.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), utf8("text").alias("text"))
    all_words = stored(word_counts(texts))
    totals = stored(all_words.groupBy("lang").agg(F.sum("a").alias("n")))
    words = stored(all_words.filter(F.col("a") >= least))
    most = words.agg(F.max("a")).first()[0] or 0
    stretches = frequent_stretches(texts, bitmap(words))

    nothing = words.limit(0).select("lang", "phrase", "a", F.lit(2).alias("size"), F.lit(True).alias("whole"))
    known, grown, needed = nothing, nothing, nothing.select("lang", "phrase")
    settled = totals.select("lang", F.lit(0).cast("long").alias("reached"))
    low = least
    while True:
        # Words that may still begin one of the best phrases, the rarest first.
        bound = F.expr("1000 * cast(n as decimal(20,0)) div a")
        first = words.filter((F.col("a") >= low) & (F.col("a") < low * WIDENING)).join(F.broadcast(totals), "lang").join(F.broadcast(settled), "lang")
        opened = bitmap(first.filter(bound >= F.col("reached")).select("lang", "phrase").union(grown.select("lang", "phrase")))
        begun = grown.select("lang", "phrase").union(needed).select("lang", F.substring_index("phrase", " ", 1).alias("phrase"))
        wanted = bitmap(needed.union(begun.distinct()))
        low *= WIDENING
        if opened.any() or wanted.any():
            found = phrase_counts(stretches, opened, wanted, least)
            grown = found.filter(F.col("grown") & (F.col("size") < LONGEST))
            known = stored(known.unionByName(found.drop("grown")).dropDuplicates(["lang", "phrase"]))
            rests = cuts(found).filter(F.col("k") < F.col("size") - 1).select("lang", F.col("rest").alias("phrase")).distinct()
            needed = rests.join(known, ["lang", "phrase"], "left_anti")
            last = ranked(scored(known, words, totals), best).filter(F.col("rank") == best)
            settled = stored(totals.join(last.select("lang", "score"), "lang", "left").select("lang", F.coalesce("score", F.lit(0)).alias("reached")))
        elif low > most:
            break
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return ranked(scored(known, words, totals), best).select(*columns)


def collocations_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The best collocations of every language in the documents."""
    return collocations(read(spark, root, "documents"))
