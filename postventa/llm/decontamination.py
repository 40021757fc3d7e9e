"""Finding and removing benchmark passages in training documents.

The words of the test items form a generalised suffix automaton. A document's
words are streamed through it, which gives, at every word, the longest passage
ending there that also occurs in an item. Where that passage is at least a window
long, its words are hit. An item shorter than a window is a window by itself.

Most text never reaches the automaton: a stretch can only hold a window if each
of its word pairs occurs in some item, which numpy tests for a whole document at
once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import repeat
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postventa.llm.texts import per_value, read, utf8

WINDOW = 10
# Words of test items in one automaton; more items take further passes.
ITEM_WORDS_PER_PASS = 200_000
PAIR_SLOTS = 1 << 22
# Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
TO_WORDS = bytes(c if re.match(rb"[0-9a-z\x80-\xff]", bytes([c])) else 32 for c in bytes(range(256)).lower())
FOUND = "n_words long, hits array<struct<start:long,end:long>>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


class PassageIndex:
    """Suffix automaton over the words of test items."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int = WINDOW):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.length = [0]
        self.link = [-1]
        texts = [(item, [self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)]) for item, text in items]
        texts = [(item, words) for item, words in texts if words]
        for _, words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.shortest = min((min(len(words), window) for _, words in texts), default=0)
        self.pairs = np.zeros(PAIR_SLOTS, bool)
        self.windows: dict[int, set[str]] = defaultdict(set)
        self.short_items: dict[int, set[str]] = defaultdict(set)
        for item, words in texts:
            named = set() if item is None else {item}
            ids = np.array(words)
            self.pairs[self._slots(ids[:-1], ids[1:])] = True
            state = 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= window:
                    self.windows[self._window_state(state)] |= named
            if len(words) < window:
                self.short_items[state] |= named

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the passage that ends in state ``last``."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            target = self.next[last][word]
            fits = self.length[target] == self.length[last] + 1
            self.link[new] = target if fits else self._split(last, word, target)
        return new

    def _split(self, last: int, word: int, state: int) -> int:
        """Give the shorter passages of ``state`` that follow ``last`` a state of their own."""
        shorter = self._state(self.length[last] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = shorter
        while last != -1 and self.next[last].get(word) == state:
            self.next[last][word] = shorter
            last = self.link[last]
        return shorter

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _window_state(self, state: int) -> int:
        """State of the last ``window`` words of the passages in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    @staticmethod
    def _slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first * 1_000_003 + second) & PAIR_SLOTS - 1

    def _stretches(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """Parts of a document that are long enough and made of known word pairs."""
        known = ids >= 0
        if self.shortest > 1:
            known = known[:-1] & known[1:] & self.pairs[self._slots(ids[:-1], ids[1:])]
        edges = np.flatnonzero(np.diff(known, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2] + (self.shortest > 1)
        enough = ends - starts >= self.shortest
        return list(zip(starts[enough].tolist(), ends[enough].tolist(), strict=True))

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges of hit words, end exclusive, and the items they come from."""
        hits: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self.shortest or len(words) < self.shortest:
            return hits, items
        ids = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        for start, end in self._stretches(ids):
            state = matched = 0
            for at, word in enumerate(ids[start:end].tolist(), start + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if word in self.next[state]:
                    state = self.next[state][word]
                    matched += 1
                if matched >= self.window:
                    hits.append((at - self.window, at))
                    items |= self.windows[self._window_state(state)]
                if self.short_items:
                    whole = state if matched == self.length[state] else self.link[state]
                    while whole > 0:
                        if whole in self.short_items:
                            hits.append((at - self.length[whole], at))
                            items |= self.short_items[whole]
                        whole = self.link[whole]
        return hits, items


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as few ranges in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def item_passes(benchmark: DataFrame, words_per_pass: int) -> list[DataFrame]:
    """The test items in parts of about ``words_per_pass`` words."""
    items = benchmark.filter(F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), utf8("text").alias("text")
    )
    # A word takes two bytes at least, with the gap after it.
    bound = items.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    parts = max(1, ceil(bound / words_per_pass))
    return [items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) for part in range(parts)]


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, words_per_pass: int = ITEM_WORDS_PER_PASS, into: str = "passages"
) -> DataFrame:
    """``documents`` with a struct column ``into``: ``n_words``, ``hits`` (ranges
    of word positions, end exclusive) and ``items`` (ids of the items found).

    A null or wordless text has no hits, and items without text or words are left out.
    Items without an id are hit like others, but not listed. Items are sent to the tasks in parts of bounded size, each searched
    in a pass of its own, so a benchmark may have any size.
    """
    spark = documents.sparkSession
    found: list[Column] = []
    for part in item_passes(benchmark, words_per_pass):
        index = spark.sparkContext.broadcast(PassageIndex(((r.item_id, bytes(r.text)) for r in part.toLocalIterator()), window))

        def start(index=index):
            def search(text: bytes | None):
                words = words_of(text or b"")
                hits, items = index.value.search(words)
                return len(words), [{"start": a, "end": b} for a, b in merged(hits)], sorted(items)

            return search

        found.append(per_value(utf8("text"), FOUND, start))
    names = [f"__found_{i}" for i in range(len(found))]
    for name, column in zip(names, found, strict=True):
        documents = documents.withColumn(name, column)
    passages = F.struct(
        F.col(names[0])["n_words"].alias("n_words"),
        F.flatten(F.array(*(F.col(n)["hits"] for n in names))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(n)["items"] for n in names))))).alias("items"),
    )
    return documents.withColumn(into, passages).drop(*names)


def count_hits(hits: Column) -> Column:
    """Number of word positions in any of the ranges ``hits``, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(done: Column, hit: Column) -> Column:
        new = F.greatest(hit["end"], done["end"]) - F.greatest(hit["start"], done["end"])
        return F.struct((done["n"] + new).alias("n"), F.greatest(hit["end"], done["end"]).alias("end"))

    return F.aggregate(F.array_sort(hits), start, add, lambda done: done["n"])


def without_words(text: bytes, hits: list[tuple[int, int]]) -> str:
    """``text`` without the words at positions ``hits`` and what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in merged(hits):
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return (b"".join(kept) + text[at:]).decode("utf-8", "replace")


def decontaminate(documents: DataFrame, benchmark: DataFrame, max_coverage: float = 0.5, window: int = WINDOW) -> DataFrame:
    """``documents`` without benchmark passages.

    Hit words are cut out of their texts. A document with more than ``max_coverage``
    of its words hit goes entirely; all others keep their place."""
    columns = documents.columns
    found = benchmark_passages(documents, benchmark, window, into="__passages").withColumn("__hit", count_hits(F.col("__passages.hits")))
    left = found.filter(F.col("__hit") <= F.col("__passages.n_words") * max_coverage)
    hit_only = F.when(F.col("__hit") > 0, F.struct(utf8("text").alias("text"), F.col("__passages.hits").alias("hits")))

    def start():
        def cut(row):
            return (row and without_words(row["text"], [(h["start"], h["end"]) for h in row["hits"]]),)

        return cut

    cleaned = left.withColumn("__clean", per_value(hit_only, "text string", start))
    text = F.when(F.col("__hit") > 0, F.col("__clean.text")).otherwise(F.col("text"))
    return cleaned.withColumn("text", text).select(*(F.col(f"`{c}`") for c in columns))


def benchmark_passages_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """What each document shares with the benchmark."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    found = benchmark_passages(documents, read(spark, root, "benchmark"))
    hit = count_hits(F.col("passages.hits"))
    return found.select(
        "doc_id",
        F.col("passages.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
