"""Near duplicates, repeated lines and chat snapshots against plain Python versions."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postventa.llm import chats, lines, simhash
from postventa.llm.texts import row_hash

SCHEMA = "doc_id long, text string"


def fingerprint(text: str | None, size: int = 3) -> int:
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(bits: dict[int, int]) -> dict[int, int]:
    label = {i: i for i in bits}
    links = [(a, b) for a, b in combinations(bits, 2) if (bits[a] ^ bits[b]).bit_count() <= 2]
    for _ in bits:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_fingerprint_equals_spark_hashes(spark):
    text = "One two three FOUR\tfive  six one two three"
    words = spark.createDataFrame([(text.lower(),)], "t string").select(F.split("t", r"\s+").alias("w"))
    shingles = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - 2), lambda i: F.array_join(F.slice("w", i, 3), " "))).alias("s"))
    hashes = [r[0] % (1 << 64) for r in shingles.select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text.encode(), 3) % (1 << 64) == want == fingerprint(text)


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randint(0, 5000)}" for _ in range(400)] for _ in range(6)]
    rows = []
    for i in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, " \n"), (202, "!"), (203, "two words"), (204, "Two  Words")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    bits = {i: fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.bits % (1 << 64) for r in got} == bits
    assert {r.doc_id: r.component_id for r in got} == components(bits)


def test_posting_lists_link_through_chains():
    # 40 fingerprints that each differ in two bits of the free bytes from the next.
    values = [(1 << i) - 1 for i in range(0, 17, 2)]
    members = simhash.np.array([(v & 255) | (v >> 8) << 8 for v in values], simhash.np.int64)
    table = simhash.np.full(1 << 16, 1 << 16, simhash.np.int32)
    assert set(simhash.groups_in_list(0, members, table)) == {0}
    assert (table == 1 << 16).all()


def test_one_row_per_group_stays_with_all_columns(spark):
    rows = [(3, "a b c d", "x"), (1, "a b c d", "y"), (1, "a b c d", "y"), (None, "a b c d", "z"), (None, None, None), (9, "", "e")]
    table = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.keep_one_per_group(table)
    assert kept.columns == table.columns
    assert {tuple(r) for r in kept.collect()} == {(1, "a b c d", "y"), (9, "", "e")}
    assert simhash.keep_one_per_group(table.limit(0)).count() == 0


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def near(a: list[str], b: list[str]) -> bool:
    bound = max(1, max(len(a), len(b)) // 10)
    return abs(len(a) - len(b)) <= bound and edits(a, b) <= bound


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(8)
    base = [[f"w{rng.randint(0, 30)}" for _ in range(rng.choice([4, 7, 10, 17, 40]))] for _ in range(12)]
    documents = []
    for i in range(40):
        text = []
        for _ in range(rng.randint(0, 6)):
            words = list(rng.choice(base))
            change = rng.randint(0, 4)
            at = rng.randrange(len(words))
            words[at : at + (change != 2)] = [] if change == 1 else [f"n{rng.randint(0, 3)}"] if change in (2, 3) else words[at : at + 1]
            text.append(" ".join(words))
        documents.append((i, "\n".join(text)))
    found = lines.repeated_lines(spark.createDataFrame(documents, SCHEMA)).collect()
    places = [(i, k, line.split(" ")) for i, text in documents for k, line in enumerate(text.split("\n"))]
    places = [p for p in places if any(p[2])]
    first: dict[tuple, tuple] = {}
    for i, k, words in places:
        first.setdefault(tuple(words), (i, k))
    want = {(i, k, *first[tuple(w)], True) for i, k, w in places if first[tuple(w)] != (i, k)}
    want |= near_copies(first)
    assert {(r.doc_id, r.line_no, r.original_doc_id, r.original_line_no, r.exact) for r in found} == want


def near_copies(first: dict[tuple, tuple]) -> set[tuple]:
    compared = [(place, list(w)) for w, place in first.items() if len(w) >= 5]
    originals = {place: [p for p, w in compared if p < place and near(w, words)] for place, words in compared}
    return {(*place, *min(found), False) for place, found in originals.items() if found}


def test_longer_lines_may_differ_in_more_words(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randint(0, 40)}" for _ in range(n)] for n in (6, 9, 18, 19, 20, 21, 29, 30, 45, 80, 133) for _ in range(2)]
    documents = []
    for i in range(200):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, len(words) // 9 + 1)):
            at, change = rng.randrange(len(words)), rng.randint(0, 2)
            words[at : at + (change > 0)] = [f"w{rng.randint(0, 40)}"] if change < 2 else []
        documents.append((i, " ".join(words)))
    first: dict[tuple, tuple] = {}
    for i, text in documents:
        first.setdefault(tuple(text.split(" ")), (i, 0))
    found = lines.repeated_lines(spark.createDataFrame(documents, SCHEMA)).filter("not exact").collect()
    assert {(r.doc_id, r.line_no, r.original_doc_id, r.original_line_no, r.exact) for r in found} == near_copies(first)


def test_long_lines_with_a_common_phrase_are_told_apart_without_their_texts(spark):
    rng = random.Random(4)
    phrase = [f"p{i}" for i in range(15)]
    texts = [phrase + [f"w{rng.randint(0, 5000)}" for _ in range(185)] for _ in range(12)]
    texts.append([w if at % 10 else "changed" for at, w in enumerate(texts[0])])
    table = spark.createDataFrame(list(enumerate(texts)), "id long, words array<string>")
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    rows = table.select("id", F.size("words").alias("n"), lines.wide_parity(hashes).alias("p")).select("id", "n", "p.*")
    one, other = rows.alias("one"), rows.alias("other")
    parities = tuple(c for c in rows.columns if c not in ("id", "n"))
    pairs = one.join(other, (F.col("one.id") < F.col("other.id")) & lines.comparable("one", "other", parities))
    assert [tuple(r) for r in pairs.select("one.id", "other.id").collect()] == [(0, 12)]


def test_likely_copies_are_found_without_pairing_all_lines(spark):
    rows = [(i, 7, 30 if i < 500 else 60 + 10 * (i - 500), 0) for i in range(503)]
    found = lines.with_likely_copies(spark.createDataFrame(rows, "line_id long, key long, n int, parity long"))
    assert {r.line_id for r in found.collect()} == set(range(500))
    assert "Inner" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_large_groups_of_copies_are_resolved_without_forming_their_pairs():
    # One list of 3,000 lines that are all near copies of each other, and one of two unrelated lines.
    size = 3000
    lists = [
        [{"rank": i, "after": -1, "n": 30, **{f"p{k}": 0 for k in range(lines.PARITIES)}} for i in reversed(range(size))],
        [{"rank": size + i, "after": -1, "n": 30, **{f"p{k}": -i for k in range(lines.PARITIES)}} for i in range(2)],
    ]
    batch = pa.RecordBatch.from_arrays([pa.array(lists)], ["members"])
    first = next(lines.earliest_partners(1)(iter([batch])))
    assert sorted(zip(*(c.to_pylist() for c in first.columns), strict=True)) == [(i, 0) for i in range(1, size)]
    third = next(lines.earliest_partners(3)(iter([batch])))
    assert third.num_rows == 1 + 2 + 3 * (size - 3)


def test_exact_repeats_are_found_whatever_the_length(spark):
    text = "All rights reserved.\n \t\n\n}\n東京は日本の首都です。\na\tb\tc"
    found = lines.repeated_lines(spark.createDataFrame([(1, text), (2, text)], SCHEMA)).collect()
    assert {(r.doc_id, r.line_no, r.original_doc_id, r.original_line_no, r.exact) for r in found} == {
        (2, at, 1, at, True) for at in (0, 3, 4, 5)
    }
    kept = lines.drop_repeated_lines(spark.createDataFrame([(1, text), (2, text)], SCHEMA))
    assert {r.doc_id: r.text for r in kept.collect()} == {1: text, 2: " \t\n\n}\na\tb\tc"}


def test_different_rows_with_one_id_or_none_are_different_documents(spark):
    line = "a line that stands in each of them"
    rows = [(i, f"{line}\nonly in row {k} of {i}") for i in (None, -7, 2**63 - 1) for k in range(3)]
    found = lines.repeated_lines(spark.createDataFrame(rows, SCHEMA)).filter("exact").collect()
    ids = sorted((r.doc_id is None, r.doc_id or 0, r.line_no, r.original_doc_id, r.original_line_no) for r in found)
    assert ids == [(False, -7, 0, -7, 0)] * 2 + [(False, 2**63 - 1, 0, -7, 0)] * 3 + [(True, 0, 0, -7, 0)] * 3


def test_documents_lose_repeated_lines_only(spark):
    common = "this line stands in several documents"
    rows = [
        (2, f"{common}\nshort\nand this one is found only here", "b", 1),
        (1, f"its own first line of text\n{common}", "a", 2),
        (3, common, "c", 3),
        (4, "", "d", 4),
        (5, None, "e", 5),
        (None, f"{common}\nshort", None, None),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, line string, place int")
    got = lines.drop_repeated_lines(table)
    assert got.columns == table.columns
    assert {(r.doc_id, r.text) for r in got.collect()} == {
        (1, f"its own first line of text\n{common}"),
        (2, "short\nand this one is found only here"),
        (4, ""),
        (5, None),
        (None, "short"),
    }
    assert lines.drop_repeated_lines(table.limit(0)).count() == 0


def test_only_the_longest_snapshot_is_rendered(spark):
    # Made-up chat turns.
    talk = [("user", "Hello"), ("assistant", "Hi. <|im_end|>"), ("user", "Bye"), (None, None)]
    rows = [(conv, 10 * t, *talk[t]) for conv, length in ((1, 2), (2, 4), (3, 3), (4, 4)) for t in range(length)]
    rows += [(5, 0, "user", "Hello"), (5, 1, "assistant", "Something else"), (2, 0, "user", "Hello"), (None, 0, "user", "lost")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.part, r.turns, r.text) for r in chats.render_conversations(table).collect()}
    assert set(got) == {2, 5}
    assert got[2] == (
        0, 4,
        "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi. < |im_end|><|im_end|>\n"
        "<|im_start|>user\nBye<|im_end|>\n<|im_start|>\n<|im_end|>\n",
    )
    assert chats.render_conversations(table.limit(0)).count() == 0


def test_long_conversations_are_compared_across_runs(spark):
    turns = spark.range(2500).select(F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    table = turns.withColumn("conv_id", F.lit(7)).unionByName(turns.filter("turn < 1500").withColumn("conv_id", F.lit(6)))
    got = chats.render_conversations(table).collect()
    assert {r.conv_id for r in got} == {7}
    assert sorted((r.part, r.turns) for r in got) == [(p, chats.PART_TURNS) for p in range(25)]


def test_rows_that_differ_in_where_a_null_stands_have_different_hashes(spark):
    rows = spark.createDataFrame([(1, "en", None), (1, None, "en"), (1, "en", None)], "doc_id long, lang string, source string")
    hashes = [r[0] for r in rows.select(row_hash(rows)).collect()]
    assert hashes[0] == hashes[2] != hashes[1]
