"""Toxic documents, and the sentences that make them so.

Labels only say whether a document is toxic, not where. So a document is taken as a
bag of sentences, each with a chance of its own, and is toxic unless every sentence is
harmless (noisy-or). Fitting that to the labels of documents puts the blame on the
sentences which toxic documents have and clean ones don't, and the same model then
points them out.

A sentence is judged by its words and their beginnings, so that inflected forms count
as well. Only those that stand out in toxic documents are used. A sentence without any
leaves the document's chance as it is, however many of them there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postventa.llm.texts import Words, cut_at_breaks, read, utf8, word_kinds
from postventa.session import stored

MAX_TRAINING_ROWS = 20_000
TOXIC_FROM = 0.5
# Signs of toxic text: at most so many, each in so many toxic documents and more often
# there than by chance, in standard deviations.
SIGNS, LEAST_DOCUMENTS, LEAST_DEVIATION = 2000, 5, 4.0
BEGINNINGS = range(3, 8)
STEPS, RATE, SMOOTHING = 400, 0.1, 0.002
BYTES_AT_ONCE = 1 << 22
KINDS = word_kinds(blanks=bytes(c for c in range(128) if not chr(c).isalpha()), breaks=b".!?\n")
FOUND = "score double, sentences array<struct<start:long,end:long,score:double>>"


def signs_of(word: bytes) -> list[str]:
    """A word, and its beginnings with a star."""
    text = word.decode(errors="replace")
    return [text, *(f"{text[:size]}*" for size in BEGINNINGS if size <= len(text))]


@dataclass
class Bags:
    """Words of several texts, joined: each word's text and sentence."""

    words: Words
    text: np.ndarray
    begin: np.ndarray  # where each part of a text starts among the joined ones
    offset: np.ndarray  # and in its own text


def bags(texts: pa.Array) -> Iterator[Bags]:
    """The texts in groups of about ``BYTES_AT_ONCE``; longer ones are cut between sentences."""
    held: list[tuple[int, int, bytes]] = []
    size = 0

    def joined() -> Bags:
        rows, offsets, parts = zip(*held, strict=True)
        begin = np.cumsum([0, *(len(part) + 1 for part in parts[:-1])])
        words = Words.of(b"\n".join(parts), KINDS)
        own = np.searchsorted(begin, words.start, side="right") - 1
        return Bags(words, np.array(rows)[own], begin[own], np.array(offsets)[own])

    for row, text in enumerate(texts):
        offset = 0
        for part in cut_at_breaks(text.as_py() or b"", KINDS, BYTES_AT_ONCE):
            held.append((row, offset, part))
            offset, size = offset + len(part), size + len(part)
            if size > BYTES_AT_ONCE:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Weights of signs, of a sentence with any, and of a document without such sentences."""

    weights: dict[str, float] = field(default_factory=dict)
    sentence: float = 0.0
    document: float = -3.0

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """``score`` of each text and the places of its toxic ``sentences``, in code points."""
        harmless = np.full(len(texts), np.log1p(-chance(np.array(self.document))))
        places: list[list[dict]] = [[] for _ in range(len(texts))]
        for bag in bags(texts):
            words = bag.words
            own = [[self.weights[s] for s in signs_of(w) if s in self.weights] for w in words.names.to_pylist()]
            telling = np.array([bool(w) for w in own], bool)[words.number]
            if not telling.any():
                continue
            weight = np.array([sum(w) for w in own])[words.number[telling]]
            piece, first, group = np.unique(words.piece[telling], return_index=True, return_inverse=True)
            score = chance(self.sentence + np.bincount(group, weight))
            np.add.at(harmless, bag.text[telling][first], np.log1p(-score))
            for at in np.flatnonzero(score >= TOXIC_FROM):
                begin, end = np.searchsorted(words.piece, [piece[at], piece[at] + 1])
                row, shift = int(bag.text[begin]), int(bag.offset[begin] - bag.begin[begin])
                text = texts[row].as_py()
                start, stop = int(words.start[begin]) + shift, int(words.end[end - 1]) + shift
                before = len(text[:start].decode(errors="replace"))
                size = len(text[start:stop].decode(errors="replace"))
                places[row].append({"start": before, "end": before + size, "score": float(score[at])})
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(-np.expm1(harmless)), pa.array(places, kind)], ["score", "sentences"])


def telling_signs(training: DataFrame) -> list[str]:
    """Signs that stand in more toxic documents than chance would put there."""
    toxic, clean = training.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not toxic or not clean:
        return []
    share = toxic / (toxic + clean)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("toxic").to_numpy()
            for bag in bags(batch.column("text")):
                if not len(bag.text):
                    continue
                pairs = np.unique(bag.text * len(bag.words.names) + bag.words.number)
                text, word = pairs // len(bag.words.names), pairs % len(bag.words.names)
                signs = [signs_of(name) for name in bag.words.names.to_pylist()]
                numbers: dict[str, int] = {}
                own = np.array([numbers.setdefault(s, len(numbers)) for word_signs in signs for s in word_signs], np.int64)
                sizes = np.array([len(s) for s in signs])
                first = np.cumsum(sizes) - sizes
                step = np.arange(sizes[word].sum()) - np.repeat(np.cumsum(sizes[word]) - sizes[word], sizes[word])
                sign = own[np.repeat(first[word], sizes[word]) + step]
                once = np.unique(np.repeat(text, sizes[word]) * len(numbers) + sign)
                seen = label[once // len(numbers)]
                found = [np.bincount(once[seen == side] % len(numbers), minlength=len(numbers)) for side in (1, 0)]
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.string()), *map(pa.array, found)], ["sign", "toxic", "clean"])

    counts = training.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(count, "sign string, toxic long, clean long")
    total = counts.groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    expected = (F.col("toxic") + F.col("clean")) * share
    deviation = (F.col("toxic") - expected) / F.sqrt(expected * (1 - share))
    chosen = total.filter(F.col("toxic") >= LEAST_DOCUMENTS).withColumn("deviation", deviation).filter(F.col("deviation") >= LEAST_DEVIATION)
    return [r.sign for r in chosen.orderBy(F.desc("deviation"), "sign").limit(SIGNS).select("sign").collect()]


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from the ``text`` of documents and their labels ``toxic`` (0 or 1), joined by
    ``doc_id``.

    At most ``max_rows`` labels are used, those with the smallest hashes. Without both
    labels among them, every text gets the same score."""
    usable = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    sample = usable.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows)
    training = stored(documents.select("doc_id", utf8("text").alias("text")).join(F.broadcast(sample), "doc_id"))
    signs = telling_signs(training)
    numbers = {sign: number for number, sign in enumerate(signs)}

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[list[int]]] = [[] for _ in range(batch.num_rows)]
            for bag in bags(batch.column("text")):
                own = [[numbers[s] for s in signs_of(word) if s in numbers] for word in bag.words.names.to_pylist()]
                telling = np.flatnonzero(np.array([bool(o) for o in own], bool)[bag.words.number])
                last = -1
                for at in telling:
                    if bag.words.piece[at] != last:
                        found[bag.text[at]].append([])
                        last = bag.words.piece[at]
                    found[bag.text[at]][-1].extend(own[bag.words.number[at]])
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.list_(pa.int32())))], ["toxic", "found"])

    rows = training.mapInArrow(evidence, "toxic int, found array<array<int>>").toArrow()
    return fit_noisy_or(signs, rows.column("toxic").to_numpy().astype(float), rows.column("found").to_pylist())


def fit_noisy_or(signs: list[str], toxic: np.ndarray, found: list[list[list[int]]]) -> ToxicityModel:
    """Weights that make the labels likeliest, given the signs in each document's sentences.

    Every document also has one sentence that stands for all that the signs don't tell."""
    document = np.array([row for row, sentences in enumerate(found) for _ in sentences], np.int64)
    sizes = [len(signs) for sentences in found for signs in sentences]
    sign = np.array([s for sentences in found for signs in sentences for s in signs], np.int64)
    sentence = np.repeat(np.arange(len(sizes)), sizes)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    x = np.concatenate([np.full(len(signs), 0.5), [-1.0, np.log(share / (1 - share))]])
    mean, square = np.zeros(len(x)), np.zeros(len(x))
    for step in range(1, STEPS + 1):
        of_sentence = chance(x[-2] + np.bincount(sentence, x[sign], len(sizes)))
        of_rest = chance(x[-1])
        harmless = np.log1p(-of_rest) + np.bincount(document, np.log1p(-of_sentence), len(toxic))
        total = np.maximum(-np.expm1(harmless), 1e-9)
        push = (toxic - total) / total
        by_sentence = push[document] * of_sentence
        slope = np.concatenate([np.bincount(sign, by_sentence[sentence], len(signs)), [by_sentence.sum(), (push * of_rest).sum()]])
        slope = slope / max(len(toxic), 1) - SMOOTHING * np.append(x[:-2], [0, 0]) / max(len(signs), 1)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(dict(zip(signs, x[:-2].tolist(), strict=True)), float(x[-2]), float(x[-1]))


def toxicity(spark: SparkSession, model: ToxicityModel, column: str = "text") -> Column:
    """A struct column with the ``score`` (0 to 1) of each text and its toxic ``sentences``:
    ``start`` and ``end`` in characters, end exclusive, and ``score``.

    Null and empty texts get the score of a text without any sign."""
    sent = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield sent.value.judge(batch)

    return F.arrow_udf(run, FOUND).asNondeterministic()(utf8(column))


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels.

    A document without id counts as held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    documents = read(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity_model(documents, read(spark, root, "labels").filter(~held_out))
    judged = documents.select("doc_id", held_out.alias("held_out"), toxicity(spark, model).alias("found"))
    scored = judged.select("doc_id", "held_out", "found.score", "found.sentences")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "sentences")
