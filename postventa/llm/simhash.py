"""Near-duplicate documents by SimHash fingerprint.

A document's fingerprint has 64 bits, each set if it is set in over half of the
hashes of the document's word shingles. Documents link when their fingerprints
differ in at most two bits, and a group is all that can be reached over links.

Links come from an inverted index over the fingerprint's eight byte positions.
Two differing bits touch at most two bytes, so linked fingerprints share at
least six positional bytes. The posting list of one byte holds 1/256 of the
corpus, and tallying pairs over such lists grows with its square. The index is
therefore keyed by every choice of six positions with their bytes: a pair meets
in a list exactly if its tally of shared bytes reaches six. The members of a list
differ only in the two free bytes, so no list exceeds 65,536 fingerprints, however
large the corpus. Inside a list the distance in bits is verified for each
fingerprint against the 136 values that lie within two bits of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postventa.llm.texts import per_value, read, row_hash, utf8
from postventa.operators.graph import connected_components
from postventa.session import checkpointed

SEED = 42
SHINGLES_AT_ONCE = 100_000
# The pairs of byte positions that may differ between linked fingerprints.
FREE_BYTES = list(combinations(range(8), 2))
# All 16-bit values with at most two bits set.
NEAR = np.array(sorted({0} | {1 << i | 1 << j for i in range(16) for j in range(16)}), np.uint16)


def simhash(text: bytes | None, words_per_shingle: int) -> int:
    """Fingerprint of ``text`` as a signed 64-bit number; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer words than a shingle is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, SHINGLES_AT_ONCE):
        part = words[at : min(at + SHINGLES_AT_ONCE, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprint(column: str, words_per_shingle: int = 3) -> Column:
    """Fingerprint of a text column, as a long."""
    made = per_value(utf8(column), "bits long", lambda: lambda text: (simhash(text, words_per_shingle),))
    return made["bits"]


def index_entries(fingerprints: DataFrame) -> DataFrame:
    """``free`` (which two bytes may differ), ``shared`` (the other six) and ``bits``."""
    entries = []
    for number, free in enumerate(FREE_BYTES):
        mask = sum(0xFF << 8 * i for i in range(8) if i not in free)
        signed = mask - (1 << 64) if mask >> 63 else mask
        entries.append(F.struct(F.lit(number).alias("free"), F.col("bits").bitwiseAND(F.lit(signed)).alias("shared")))
    return fingerprints.select("bits", F.explode(F.array(*entries)).alias("e")).select("e.free", "e.shared", "bits")


def groups_in_list(free: int, members: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each fingerprint of one posting list, the smallest position of a member
    that it reaches in steps of at most two bits. ``table`` has 65,536 entries
    above any position and is left that way."""
    low, high = FREE_BYTES[free]
    bits = members.view(np.uint64)
    values = (bits >> np.uint64(8 * low) & np.uint64(255) | (bits >> np.uint64(8 * high) & np.uint64(255)) << np.uint64(8)).astype(np.uint16)
    group = np.arange(len(values), dtype=np.int32)
    nearby = values[:, None] ^ NEAR
    while True:
        table[values] = group
        lowest = table[nearby].min(axis=1)
        if (lowest == group).all():
            break
        group = lowest
    table[values] = len(table)
    return group


def links(lists: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint and group key of the members that have a link in their list."""
    table = np.full(1 << 16, 1 << 16, np.int32)
    for batch in lists:
        ids, keys = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for free, members in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            members = members.values.to_numpy()
            group = groups_in_list(free, members, table)
            linked = np.bincount(group, minlength=len(group))[group] > 1
            ids.append(members[linked])
            keys.append(members[group[linked]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(keys))], ["id", "key"])


def fingerprint_groups(fingerprints: DataFrame) -> DataFrame:
    """``id`` and ``label`` of each distinct fingerprint in ``bits`` that links to another."""
    lists = index_entries(fingerprints).groupBy("free", "shared").agg(F.collect_list("bits").alias("members"))
    shared = lists.filter(F.size("members") > 1).select("free", "members")
    return connected_components(checkpointed(shared.mapInArrow(links, "id long, key long")))


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """Every row of ``documents`` as ``doc_id``, ``row``, ``bits``, ``component_id``, ``kept_row``.

    ``row`` is a hash of the whole row, ``component_id`` the smallest ``doc_id`` of
    the row's group and ``kept_row`` the ``row`` that represents it: that of the
    smallest id, a null id last. Texts that are null or have no words form a group.
    ``component_id`` is null if all ids of a group are. Copies share one fingerprint
    and enter the index once. Other columns only count towards ``row``.
    """
    rows = checkpointed(
        documents.select("doc_id", row_hash(documents).alias("row"), fingerprint("text", words_per_shingle).alias("bits"))
    )
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    distinct = checkpointed(rows.groupBy("bits").agg(F.min(order).alias("first")))
    groups = fingerprint_groups(distinct.select("bits"))
    labelled = distinct.join(groups, F.col("bits") == F.col("id"), "left").select(
        "bits", "first", F.coalesce("label", "bits").alias("label")
    )
    firsts = labelled.groupBy("label").agg(F.min("first").alias("kept"))
    kept = labelled.join(firsts, "label").select("bits", "kept")
    return rows.join(kept, "bits").select(
        "doc_id", "row", "bits", F.col("kept.doc_id").alias("component_id"), F.col("kept.row").alias("kept_row")
    )


def keep_one_per_group(documents: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``documents`` with one row left of each group of near duplicates."""
    found = near_duplicates(documents, words_per_shingle)
    kept = found.filter(F.col("row") == F.col("kept_row")).select(F.col("row").alias("__row")).distinct()
    rows = documents.withColumn("__row", row_hash(documents))
    return rows.join(kept, "__row").dropDuplicates(["__row"]).drop("__row")


def simhash_groups_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
