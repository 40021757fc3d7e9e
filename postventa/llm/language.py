"""Language identification by multinomial naive Bayes over character trigrams.

Trigrams are hashed into a fixed number of buckets. Training counts the buckets
per language where the texts are and adds the counts up in Spark; the driver only
gets one number per language and bucket. The resulting matrix of log
probabilities goes to every task, which scores a text by summing the rows of its
trigrams.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postventa.llm.texts import per_value, read

BUCKET_BITS = 15
CHARACTERS_AT_ONCE = 1 << 18
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def trigram_buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket of every trigram of ``text`` in lower case, a piece at a time."""
    padded = f" {text.lower()} "
    for at in range(0, len(padded) - 2, CHARACTERS_AT_ONCE):
        piece = padded[at : at + CHARACTERS_AT_ONCE + 2].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(piece, np.uint32)
        mixed = (codes[:-2] * np.uint32(961) + codes[1:-1] * np.uint32(31) + codes[2:]) * np.uint32(2654435761)
        yield mixed >> np.uint32(32 - BUCKET_BITS)


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language of one partition of ``lang`` and ``text``."""
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            own = counts[lang.as_py()]
            for buckets in trigram_buckets(text.as_py()):
                own += np.bincount(buckets, minlength=len(own))
    for lang, own in counts.items():
        seen = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])], ["lang", "bucket", "n"]
        )


@dataclass
class LanguageModel:
    """Languages and, per trigram bucket, the log probability in each of them."""

    languages: list[str]
    log_probability: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability."""
        if text is None or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for buckets in trigram_buckets(text):
            total += self.log_probability[buckets].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``labelled`` that has a ``lang`` and a ``text``."""
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    parts = usable.mapInArrow(count_trigrams, "lang string, bucket long, n long")
    counts = parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = counts.column("lang").to_numpy()
    languages = sorted(set(names))
    matrix = np.ones((1 << BUCKET_BITS, len(languages)))
    matrix[counts.column("bucket").to_numpy(), np.searchsorted(languages, names) if languages else []] += counts.column("n").to_numpy()
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32))


def predicted_language(spark: SparkSession, model: LanguageModel, column: str = "text") -> Column:
    """Struct ``lang_pred``, ``score`` for a text column.

    The language is ``und`` with score 0 if the text is null or has no letter, or
    if the model was given nothing to learn from."""
    sent = spark.sparkContext.broadcast(model)
    return per_value(F.col(column), "lang_pred string, score double", lambda: sent.value.predict)


def keep_identified(documents: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``documents`` without those whose language stays undetermined or uncertain.

    The model learns from the ``lang`` labels of the same table."""
    found = predicted_language(documents.sparkSession, fit_language_model(documents))
    scored = documents.withColumn("__language", found)
    sure = (F.col("__language.lang_pred") != UNDETERMINED) & (F.col("__language.score") >= least_score)
    return scored.filter(sure).drop("__language")


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    documents = read(spark, root, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2).alias("held_out")
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    scored = documents.select("doc_id", "held_out", predicted_language(spark, model).alias("p"))
    return scored.select("doc_id", "held_out", "p.lang_pred", "p.score")
