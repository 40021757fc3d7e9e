"""Removing lines that repeat an earlier line, exactly or nearly.

Words are what stands between single spaces. A line goes if an earlier one
(smaller document id, then position) is the same, or lies within a tenth of the
longer line's words, and one word at least. Each word replaced, added or left out
counts. Lines under ``LEAST_WORDS`` words are only compared exactly.

Where the bound is one word, near copies are joined on deletion neighbourhoods. A
line emits one hashed key for each word left out; lines that differ in the word at
one position share that key, and a line with a word more shares one with the whole
shorter line. Every key then only needs its earliest line, so a popular key never
forms pairs, and candidates are verified word by word. One edit leaves the first or
the last words of a line as they were, so these are compared first, and only lines
that share them with a different line emit the full neighbourhood.

Longer lines are joined on pairs of neighbouring words. A few edits leave most pairs as
they were, so near copies share one of the first pairs if both put theirs in the same
order. Each line is then compared as a whole with the earliest line that shares a pair and
has nearly the same words, and where that is no near copy, with the ones after it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import lru_cache, reduce
from itertools import repeat
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postventa.llm.texts import read, row_hash, utf8
from postventa.session import stored

# Shorter lines are layout, such as brackets and rulers, and stay in their documents.
LEAST_CHARACTERS = 10
# Shorter lines have no near copies, as one word is much of what they say.
LEAST_WORDS = 5
# From this length on a tenth of the line is more than one word.
LONG = 20
# Rows of a few numbers that may be sent to every task.
ROWS_TO_SEND = 2_000_000
# Numbers of 64 bits by which candidates are told apart, a power of two.
PARITIES = 4
# Words are counted in as many classes before two lines are compared in order.
CLASSES = 512
LISTS_AT_ONCE = 500
LINES_PER_DOCUMENT = Decimal(10**10)
# Tells apart documents that share an id.
TIES = Decimal(10**8)
# Documents without an id are numbered from here on, by the hash of their row.
NO_ID = Decimal(10**19)
# Spark's seed for xxhash64.
SEED = 42
# Texts are described in parts of about this many bytes, which fit a processor's cache.
BYTES_AT_ONCE = 1 << 18
# Lines whose word pairs are sorted at once; their numbers take 16 bits of a sort key.
LINES_AT_ONCE = 1 << 16
FACTOR = 0x9E3779B97F4A7C15


def numbered(documents: DataFrame) -> DataFrame:
    """``row`` (hash of the document's row), ``first`` (the place of its first line; places
    are numbers that order lines by document and position) and ``text``."""
    row = row_hash(documents)
    unnumbered = row.cast("decimal(20,0)") + F.lit(NO_ID + 2**63)
    number = F.coalesce(F.col("doc_id").cast("decimal(20,0)"), unnumbered.cast("decimal(20,0)"))
    first = ((number * TIES + F.pmod(row, F.lit(int(TIES)))) * LINES_PER_DOCUMENT).cast("decimal(38,0)")
    return documents.select(row.alias("row"), first.alias("first"), "text")


def lines_at(documents: DataFrame, places: DataFrame) -> DataFrame:
    """The lines at ``places``: ``row``, ``place``, ``line`` and ``n`` (words), with the
    other columns of ``places``."""
    start = (F.col("place") - F.pmod(F.col("place"), F.lit(LINES_PER_DOCUMENT))).cast("decimal(38,0)")
    # Only documents with such a line are split.
    texts = numbered(documents).join(sent_if_small(places.select(start.alias("first"))), "first", "left_semi")
    split = texts.select("row", "first", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    place = (F.col("first") + F.col("at")).cast("decimal(38,0)")
    lines = split.select("row", place.alias("place"), "line", word_count(F.col("line")).alias("n"))
    return lines.join(sent_if_small(places), "place")


def word_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1


def neighbourhood(lines: DataFrame) -> DataFrame:
    """``key``, ``rank`` and ``whole`` for each line and each line less one word.

    ``whole`` is null for lines that may differ in the word at the same position,
    true for a line as it is and false for one without a word. The first kind adds up
    hashes of words with their positions, the others hashes of neighbouring words, so
    that leaving a word out takes a few operations however long the line is.
    """
    mask = F.lit((1 << 60) - 1)

    def total(hashes: Column) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda done, h: (done + h).bitwiseAND(mask))

    def hashed(first: Column, second: Column) -> Column:
        return F.xxhash64(first, second).bitwiseAND(mask)

    n, edge = F.col("n"), F.array(F.lit(""))
    placed = lines.select(
        "rank",
        "n",
        F.transform("words", hashed).alias("own"),
        F.concat(edge, "words", edge).alias("padded"),
    ).select(
        "rank",
        "n",
        "own",
        F.zip_with(F.slice("padded", 1, n + 1), F.slice("padded", 2, n + 1), hashed).alias("pairs"),
        F.zip_with(F.slice("padded", 1, n), F.slice("padded", 3, n), hashed).alias("bridges"),
    )
    summed = placed.select("*", total(F.col("own")).alias("all_own"), total(F.col("pairs")).alias("all_pairs"))

    def without(bridge: Column, at: Column) -> Column:
        pairs = F.get("pairs", at) + F.get("pairs", at + 1)
        return F.xxhash64(n - 1, (F.col("all_pairs") - pairs + bridge).bitwiseAND(mask))

    replaced = F.transform("own", lambda h, at: F.xxhash64(n, at, (F.col("all_own") - h).bitwiseAND(mask)))
    kinds = [(replaced, None), (F.transform("bridges", without), False), (F.array(F.xxhash64(n, "all_pairs")), True)]
    parts = [
        summed.select(F.explode(keys).alias("key"), "rank", F.lit(whole).cast("boolean").alias("whole")) for keys, whole in kinds
    ]
    return parts[0].union(parts[1]).union(parts[2])


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two word lists differ in at most one replaced, added or missing word."""

    def shared(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(differs == 0, F.size(x)).otherwise(differs - 1)

    return shared(a, b) + shared(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def in_order(documents: DataFrame, firsts: DataFrame, similar: DataFrame) -> DataFrame:
    """First occurrences of the lines ``similar`` (``line_id``), with a ``rank`` that
    follows their places."""
    places = stored(firsts.join(sent_if_small(stored(similar)), "line_id", "left_semi").select("line_id", F.col("original").alias("place")))
    found = lines_at(documents, places).filter(F.xxhash64("line") == F.col("line_id"))
    # Ids given out after a sort follow its order, and are shorter than places.
    return found.dropDuplicates(["place"]).orderBy("place").withColumn("rank", F.monotonically_increasing_id())


def copies_but_for_a_word(documents: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """First occurrences under ``LONG`` words that lie one edit from an earlier line:
    ``row``, ``place`` and ``original``, the place of the earliest such line."""
    ends = lines.select("line_id", F.explode("ends").alias("end"))
    shared = ends.groupBy("end").agg(F.min("line_id").alias("a"), F.max("line_id").alias("b")).filter("a < b")
    similar = ends.join(shared, "end", "left_semi").select("line_id").distinct()
    candidates = stored(in_order(documents, firsts, similar)).withColumn("words", F.split("line", " ")).drop("line")

    keys = neighbourhood(candidates)
    earliest = keys.groupBy("key").agg(
        F.min(F.when(~F.coalesce("whole", F.lit(False)), F.col("rank"))).alias("less"),
        F.min(F.when(F.coalesce("whole", F.lit(True)), F.col("rank"))).alias("same"),
        F.count(F.lit(1)).alias("members"),
    )
    other = F.when(F.col("whole"), F.col("less")).otherwise(F.col("same"))
    pairs = (
        keys.join(earliest.filter(F.col("members") > 1), "key")
        .select("rank", other.alias("earlier"))
        .filter(F.col("earlier") < F.col("rank"))
        .distinct()
    )
    originals = candidates.select(
        F.col("rank").alias("earlier"), F.col("place").alias("original"), F.col("words").alias("original_words")
    )
    compared = candidates.join(pairs, "rank").join(originals, "earlier")
    verified = compared.filter(within_one_edit(F.col("words"), F.col("original_words")))
    return verified.groupBy("row", "place").agg(F.min("original").alias("original"))


def class_counts(lists: pa.Array, classes: int) -> Iterator[np.ndarray]:
    """How many numbers of each list fall into each of ``classes`` classes, for some lists at
    a time, as a task's memory holds few such tables."""
    for low in range(0, len(lists), LISTS_AT_ONCE):
        part = lists.slice(low, LISTS_AT_ONCE)
        first = np.repeat(np.arange(len(part)) * classes, pc.list_value_length(part).to_numpy())
        yield np.bincount(first + part.flatten().to_numpy() % classes, minlength=len(part) * classes)


def wide_parity(hashes: Column) -> Column:
    """Like ``word_parity``, in ``PARITIES`` times 64 bits and from arrays of hashes: in lines
    of more than a hundred words, 64 bits no longer tell unrelated lines apart."""
    fields = [pa.field(f"p{k}", pa.int64()) for k in range(PARITIES)]

    def parities(batch: pa.Array) -> pa.Array:
        odd = [np.packbits((times & 1).astype(np.uint8), bitorder="little") for times in class_counts(batch, 64 * PARITIES)]
        numbers = np.concatenate([np.empty(0, np.uint8), *odd]).view(np.int64).reshape(-1, PARITIES)
        return pa.StructArray.from_arrays([pa.array(column.copy()) for column in numbers.T], fields=fields)

    return F.arrow_udf(parities, ", ".join(f"p{k} long" for k in range(PARITIES)))(hashes)


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of ``FACTOR`` and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.full(size, f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` with every bit depending on all others."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


class Lines:
    """The lines of some texts with their words, as arrays.

    ``n`` words a line, the first of them number ``begin``. Word ``i`` lies between bytes
    ``start[i]`` and ``end[i]``."""

    def __init__(self, data: bytes) -> None:
        """``data`` ends with a line break."""
        codes = np.frombuffer(data, np.uint8)
        self.end = np.flatnonzero((codes == 32) | (codes == 10))
        self.start = np.append(0, self.end[:-1] + 1)
        last = np.flatnonzero(codes[self.end] == 10)
        self.begin = np.append(0, last[:-1] + 1)
        self.n = last - self.begin + 1
        up, self.down = (p[: len(codes)] for p in powers(1 << len(codes).bit_length()))
        self.total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up, out=self.total[1:])

    def hashed(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the text from each word in ``first`` to that in ``last``."""
        start = self.start[first]
        return mixed((self.total[self.end[last]] - self.total[start]) * self.down[start])

    def words(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of the lines ``chosen``, and which of these each is in."""
        n = self.n[chosen]
        line = np.repeat(np.arange(len(chosen)), n)
        return np.arange(len(line)) + (self.begin[chosen] - np.cumsum(n) + n)[line], line


def line_ends(lines: Lines, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the first and last words of the lines ``chosen``, and the number of keys of each.

    One edit between lines, the longer of m words, leaves the first or the last
    (m - 1) / 2 words as they are, and so any smaller number of them. Taking the next
    lower power of two gives nearly all lines one size, whether the other line is
    longer or not."""
    n, begin = lines.n[chosen], lines.begin[chosen]
    sizes = [1 << np.log2((m - 1) / 2).astype(np.int64) for m in (n, n + 1)]
    keys = [k for size in sizes for k in (lines.hashed(begin, begin + size - 1), ~lines.hashed(begin + n - size, begin + n - 1))]
    differ = sizes[0] != sizes[1]
    used = np.stack([np.ones_like(differ)] * 2 + [differ] * 2, axis=1)
    return np.stack(keys, axis=1)[used], used.sum(axis=1)


def word_parity(hashes: np.ndarray, line: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` lines 64 bits that tell which words it has an odd number of
    times. Each edit changes two of them at most."""
    times = np.bincount(line * 64 + (hashes & np.uint64(63)).astype(np.int64), minlength=count * 64)
    return np.packbits((times & 1).astype(np.uint8), bitorder="little").view(np.uint64)


def word_pairs(hashes: np.ndarray, length: np.ndarray, line: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of neighbouring words by which lines of ``n`` words find their near copies,
    and the number of pairs of each line.

    An edit breaks two pairs at most, and a near copy is at most a ninth of the line's words
    away. So if both lines sort their pairs in the same order, the first pair that they
    share comes within the first two ninths in either. Longer words go first, as they
    are rarer."""
    same = line[1:] == line[:-1]
    shortness = 63 - np.minimum(length[1:] + length[:-1], 63).astype(np.uint64)
    pair = mixed(hashes[:-1] * np.uint64(3) + hashes[1:]) >> np.uint64(22)
    keys = np.sort((line[1:].astype(np.uint64) << np.uint64(48) | shortness << np.uint64(42) | pair)[same])
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    line = (keys >> np.uint64(48)).astype(np.int64)
    distinct = np.bincount(line, minlength=len(n))
    most = 2 * (n // 9) + 1
    kept = np.arange(len(keys)) - (np.cumsum(distinct) - distinct)[line] < most[line]
    return keys[kept] & np.uint64((1 << 48) - 1), np.minimum(distinct, most)


def listed(keys: list[np.ndarray], chosen: np.ndarray, counts: list[np.ndarray], size: int) -> pa.Array:
    """``size`` lists of keys, those of ``chosen`` with ``counts`` keys and the others empty."""
    sizes = np.zeros(size, np.int64)
    sizes[chosen] = np.concatenate([np.empty(0, np.int64), *counts])
    values = np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def described_texts(texts: list[bytes]) -> tuple[np.ndarray, list[pa.Array]]:
    """For each line of ``texts`` that isn't blank the number of its text, and the columns
    of ``described`` from ``at`` on."""
    data = b"\n".join([*texts, b""])
    split = data[:-1].split(b"\n")
    lines = Lines(data)
    filled = np.flatnonzero(np.fromiter((line != b"" and not line.isspace() for line in split), bool, len(split)))
    ids = np.fromiter(map(xxh64_intdigest, split, repeat(SEED)), np.uint64, len(split)).view(np.int64)
    # Which text each line is in, and how many lines come before that text.
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    text = np.searchsorted(text_ends, lines.start[lines.begin], side="right")
    at = np.arange(len(split)) - np.searchsorted(text, text)

    n = lines.n[filled]
    short = np.flatnonzero((n >= LEAST_WORDS) & (n < LONG))
    ends, end_counts = line_ends(lines, filled[short])
    # The longer of two near copies may be long and the other not.
    long = np.flatnonzero(n >= LONG - LONG // 10)
    parity = np.zeros(len(n), np.uint64)
    keys, key_counts = [], []
    for low in range(0, len(long), LINES_AT_ONCE):
        chosen = long[low : low + LINES_AT_ONCE]
        words, line = lines.words(filled[chosen])
        hashes = lines.hashed(words, words)
        parity[chosen] = word_parity(hashes, line, len(chosen))
        pairs, counts = word_pairs(hashes, lines.end[words] - lines.start[words], line, n[chosen])
        keys.append(pairs)
        key_counts.append(counts)
    return text[filled], [
        pa.array(at[filled]),
        pa.array(n.astype(np.int32)),
        pa.array(ids[filled]),
        listed([ends], short, [end_counts], len(n)),
        pa.array(parity.view(np.int64)),
        listed(keys, long, key_counts, len(n)),
    ]


def described_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of documents with ``row``, ``first`` and ``text``, some texts at a time."""
    names = ["row", "first", "at", "n", "line_id", "ends", "parity", "keys"]
    for batch in batches:
        texts = batch.column("text")
        part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if low < high:
                text, columns = described_texts(texts[low:high].to_pylist())
                owner = pa.array(text + low)
                yield pa.RecordBatch.from_arrays([batch.column("row").take(owner), batch.column("first").take(owner), *columns], names)


def described(documents: DataFrame) -> DataFrame:
    """One row per line that isn't blank, without its text: ``row`` (hash of the document's
    row), ``place``, ``n`` (words), ``line_id`` (hash of the line) and what near copies have
    in common: ``ends`` of short lines, ``parity`` and ``keys`` (word pairs) of long ones."""
    texts = numbered(documents).filter(F.col("text").isNotNull()).select("row", "first", utf8("text").alias("text"))
    schema = "row long, first decimal(38,0), at long, n int, line_id long, ends array<long>, parity long, keys array<long>"
    place = (F.col("first") + F.col("at")).cast("decimal(38,0)")
    return texts.mapInArrow(described_batches, schema).select("row", place.alias("place"), "n", "line_id", "ends", "parity", "keys")


def sent_if_small(rows: DataFrame) -> DataFrame:
    """``rows`` of a few numbers each, marked to be sent to every task if there are at most
    ``ROWS_TO_SEND``. Joins with more rows are left to the optimizer."""
    return F.broadcast(rows) if rows.count() <= ROWS_TO_SEND else rows


def as_characters(hashes: Column) -> Column:
    """A text with two characters for each word, from 36 bits of its hash.

    Texts of this kind are twice as many edits apart as the words."""
    free, fixed = np.int64(0x003F3F3F003F3F3F), np.uint64(0xF1808080F2808080).astype(np.int64)

    def characters(batch: pa.Array) -> pa.Array:
        codes = (batch.flatten().to_numpy() & free | fixed).astype(">i8").tobytes()
        ends = np.append(0, np.cumsum(pc.list_value_length(batch).to_numpy(), dtype=np.int32) * 8).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(codes)])

    return F.arrow_udf(characters, "string")(hashes)


def word_counts(hashes: Column) -> Column:
    """How many words of a line fall into each of ``CLASSES`` classes, 255 at most, as bytes."""

    def counts(batch: pa.Array) -> pa.Array:
        ends = np.arange(len(batch) + 1, dtype=np.int32) * np.int32(CLASSES)
        data = b"".join(np.minimum(times, 255).astype(np.uint8).tobytes() for times in class_counts(batch, CLASSES))
        return pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(data)])

    return F.arrow_udf(counts, "binary")(hashes)


def changed_words(one: Column, other: Column) -> Column:
    """By how much two ``word_counts`` differ. Each edit changes them by two at most, and
    they still tell lines of thousands of words apart."""

    def changed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pair in batches:
            found = [np.empty(0, np.int64)]
            for low in range(0, len(pair[0]), LISTS_AT_ONCE):
                a, b = (np.frombuffer(b"".join(c.slice(low, LISTS_AT_ONCE).to_pylist()), np.uint8).reshape(-1, CLASSES) for c in pair)
                found.append((np.maximum(a, b) - np.minimum(a, b)).sum(axis=1, dtype=np.int64))
            yield pa.array(np.concatenate(found))

    return F.arrow_udf(changed, "long")(one, other)


def edits(one: str, other: str) -> Column:
    """How many words two lines may differ in."""
    return F.floor(F.greatest(f"{one}.n", f"{other}.n") / 10).cast("int")


def comparable(one: str, other: str, parities: tuple[str, ...] = ("parity",)) -> Column:
    """Whether two lines can be near copies, going by their ``n`` and ``parities``."""
    n, m = F.col(f"{one}.n"), F.col(f"{other}.n")
    changed = [F.bit_count(F.col(f"{one}.{p}").bitwiseXOR(F.col(f"{other}.{p}"))) for p in parities]
    return (F.greatest(n, m) >= LONG) & (F.abs(n - m) <= edits(one, other)) & (reduce(add, changed) <= 2 * edits(one, other))


def with_likely_copies(similar: DataFrame) -> DataFrame:
    """``line_id`` of the lines that share a key with a line they can be a near copy of."""
    one, other = similar.alias("one"), similar.alias("other")
    shared = (F.col("one.key") == F.col("other.key")) & (F.col("one.line_id") != F.col("other.line_id"))
    # One such line is enough, so large groups of copies make no pairs.
    return one.join(other, shared & comparable("one", "other"), "left_semi").select("line_id").distinct()


def sharing_a_key(lines: DataFrame) -> DataFrame:
    """``line_id``, ``key``, ``n`` and ``parity`` of long lines for each key that a
    different line has as well."""
    group = Window.partitionBy("key")
    emitted = lines.select(F.explode("keys").alias("key"), "line_id")
    spans = emitted.select("*", F.min("line_id").over(group).alias("a"), F.max("line_id").over(group).alias("b"))
    shared = spans.filter("a < b").select("key", "line_id").distinct()
    long = lines.filter(F.size("keys") > 0).select("line_id", "n", "parity").dropDuplicates(["line_id"])
    return shared.join(long, "line_id")


def earliest_partners(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over lists of ``members`` that share a key. It finds for each member the
    first ``most`` earlier ones, later than its ``after``, that it can be a near copy of.

    All members are compared with the first of their list, then with the second and so
    on. Those that have found enough drop out, so a large group of copies takes few steps."""

    def partners(lists: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lists:
            sizes = batch.column(0).value_lengths().to_numpy()
            members = batch.column(0).flatten()
            group = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((members.field("rank").to_numpy(), group))
            rank, after, n, *parities = (members.field(c).to_numpy()[order] for c in ("rank", "after", "n", *(f"p{k}" for k in range(PARITIES))))
            upcoming = np.repeat(np.cumsum(sizes) - sizes, sizes)
            found = np.zeros(len(rank), np.int64)
            pairs = [np.empty((2, 0), np.int64)]
            searching = np.flatnonzero(after < rank)
            while len(searching := searching[upcoming[searching] < searching]):
                other = upcoming[searching]
                longer = np.maximum(n[searching], n[other])
                changed = sum(np.bitwise_count((p[searching] ^ p[other]).view(np.uint64)).astype(np.int64) for p in parities)
                likely = (longer >= LONG) & (np.abs(n[searching] - n[other]) <= longer // 10) & (changed <= longer // 10 * 2)
                likely &= rank[other] > after[searching]
                pairs.append(np.stack([rank[searching[likely]], rank[other[likely]]]))
                found[searching[likely]] += 1
                upcoming[searching] += 1
                searching = searching[found[searching] < most]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(pairs, axis=1)], ["rank", "earlier"])

    return partners


def copies_of_long_lines(documents: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """First occurrences that lie within a tenth of their words of an earlier line, the
    longer having ``LONG`` words or more; columns as in ``copies_but_for_a_word``."""
    similar = stored(sharing_a_key(lines))
    candidates = stored(
        in_order(documents, firsts, with_likely_copies(similar))
        .withColumn("hashes", F.transform(F.split("line", " "), lambda w: F.xxhash64(w)))
        .select(
            *("row", "place", "line_id", "rank", "n"),
            wide_parity(F.col("hashes")).alias("parities"),
            word_counts(F.col("hashes")).alias("counts"),
            as_characters(F.col("hashes")).alias("coded"),
        )
    )
    ranked = candidates.select("line_id", "rank", "n", "parities.*")
    keys = stored(similar.select("key", "line_id").join(sent_if_small(ranked), "line_id").drop("line_id"))

    def compared(pairs: DataFrame, column: str) -> DataFrame:
        """``pairs`` with ``n`` and ``column`` of both lines, as ``own`` and ``other``."""
        pairs = sent_if_small(pairs)
        texts = candidates.select("rank", "n", column)
        own, other = texts.alias("own"), texts.join(pairs.select(F.col("earlier").alias("rank")), "rank", "left_semi").alias("other")
        return own.join(pairs, F.col("own.rank") == pairs["rank"]).join(other, F.col("other.rank") == F.col("earlier"))

    def near(pairs: DataFrame) -> DataFrame:
        most = 2 * edits("own", "other")
        changed = changed_words(F.col("own.counts"), F.col("other.counts"))
        alike = stored(compared(pairs, "counts").filter(changed <= most).select("own.rank", "earlier"))
        distance = F.call_function("levenshtein", F.col("own.coded"), F.col("other.coded"), most)
        return compared(alike, "coded").filter(distance >= 0).groupBy("own.rank").agg(F.min("earlier").alias("earlier"))

    # Each line is compared with the earliest line that it can be a copy of. Where that is
    # none, more and more of the following ones are tried, until none are left.
    found = []
    most = 1
    searching = candidates.select("rank", F.lit(-1).cast("long").alias("after"))
    grouped = keys
    while True:
        done = F.coalesce("after", "rank").alias("after")
        members = grouped.join(sent_if_small(searching), "rank", "left").select(
            "key", F.struct("rank", done, F.col("n").cast("long").alias("n"), *(f"p{k}" for k in range(PARITIES))).alias("member")
        )
        lists = members.groupBy("key").agg(F.collect_list("member").alias("members"))
        partners = lists.filter(F.size("members") > 1).select("members").mapInArrow(earliest_partners(most), "rank long, earlier long")
        nearest = F.slice(F.sort_array(F.collect_set("earlier")), 1, most)
        tried = stored(partners.groupBy("rank").agg(nearest.alias("tried")))
        found.append(stored(near(tried.select("rank", F.explode("tried").alias("earlier")))))
        left = tried.filter(F.size("tried") == most).join(found[-1], "rank", "left_anti")
        searching = stored(left.select("rank", F.element_at("tried", -1).alias("after")))
        if searching.isEmpty():
            break
        open_keys = keys.join(sent_if_small(searching), "rank", "left_semi").select("key").distinct()
        grouped = keys.join(sent_if_small(stored(open_keys)), "key", "left_semi")
        most *= 16

    originals = candidates.select(F.col("rank").alias("earlier"), F.col("place").alias("original"))
    return candidates.join(reduce(DataFrame.union, found), "rank").join(originals, "earlier").select("row", "place", "original")


def near_copies(documents: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """First occurrences that are near copies of an earlier line: ``row``, ``place`` and
    ``original``, the place of the earliest such line."""
    both = copies_but_for_a_word(documents, lines, firsts).union(copies_of_long_lines(documents, lines, firsts))
    return both.groupBy("row", "place").agg(F.min("original").alias("original"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines that repeat an earlier one, each as ``row`` (hash of the document's row),
    ``doc_id``, ``line_no`` from 0, ``original_doc_id``, ``original_line_no`` and ``exact``.

    Null and empty texts have no lines. Documents without an id come after all
    others. Different rows are different documents, also with the same id or none; equal
    rows count as one. A line may repeat one that is itself removed.
    """
    lines = stored(described(documents))
    placed = lines.select("row", "place", "line_id")
    firsts = stored(placed.groupBy("line_id").agg(F.min("place").alias("original")))
    exact = placed.join(firsts, "line_id").filter(F.col("place") > F.col("original"))
    columns = ["row", "place", "original"]
    found = exact.select(*columns, F.lit(True).alias("exact")).unionByName(
        near_copies(documents, lines, firsts).select(*columns, F.lit(False).alias("exact"))
    )

    def document(place: str) -> Column:
        lines_per_id = F.lit(TIES * LINES_PER_DOCUMENT)
        number = (F.col(place) - F.pmod(F.col(place), lines_per_id)) / lines_per_id
        return F.when(number < F.lit(NO_ID), number).cast("long")

    def position(place: str) -> Column:
        return F.pmod(F.col(place), LINES_PER_DOCUMENT).cast("long")

    return found.select(
        "row",
        document("place").alias("doc_id"),
        position("place").alias("line_no"),
        document("original").alias("original_doc_id"),
        position("original").alias("original_line_no"),
        "exact",
    )


def drop_repeated_lines(documents: DataFrame, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``documents`` without repeated lines of ``least_characters`` or more; a document
    left without any text goes."""
    drops = repeated_lines(documents).groupBy("row").agg(F.collect_set("line_no").alias("__drop"))
    marked = documents.withColumn("__row", row_hash(documents)).join(drops.withColumnRenamed("row", "__row"), "__row", "left")
    lines = F.split("text", "\n")
    dropped = F.filter("__drop", lambda at: F.char_length(F.get(lines, at.cast("int"))) >= least_characters)
    kept = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), dropped)
    rest = F.array_join(F.transform(kept, lambda at: F.get(lines, at.cast("int"))), "\n")
    text = F.when(F.col("__drop").isNull(), F.col("text")).otherwise(rest)
    cut = marked.withColumn("text", text).filter(F.col("__drop").isNull() | F.col("text").rlike(r"\S"))
    return cut.select(*(F.col(f"`{c}`") for c in documents.columns))


def repeated_lines_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents that repeats an earlier line."""
    return repeated_lines(read(spark, root, "documents").select("doc_id", "text")).drop("row")
