"""Archives, benchmark passages, mixing, and the pipeline over all of them."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postventa.llm import archives, decontamination, mixture
from postventa.llm.texts import read

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_archives_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "SEGMENT_BYTES", 1001)  # cuts characters of two bytes
    monkeypatch.setattr(archives, "CHUNK_BYTES", 700)
    big = "é\r\n\r\nWARC/1.1\r\n" * 400
    same = "repeated " * 200
    pages = {1: "a\n\nb\r\n", 2: None, 3: "", 4: big, 5: same, 6: same, 7: same, 8: "small", 9: "small"}
    rows = [(i, f"http://x.example/{i}", html) for i, html in pages.items()]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    archives.write_archives(table, f"{scratch}/warc")
    chunks = defaultdict(list)
    for row in archives.read_archives(spark, f"{scratch}/warc").collect():
        chunks[row.page_id].append(row)
    for i, html in pages.items():
        payload = (html or "").encode()
        own = sorted(chunks[i], key=lambda r: r.chunk_no)
        assert [r["last"] for r in own] == [False] * (len(own) - 1) + [True]
        assert (own[-1].payload_bytes, own[-1].payload_digest) == (len(payload), sha1(payload).hexdigest())
        assert (own[-1].record_type, own[-1].refers_to) == (("revisit", 7) if i in (5, 6) else ("response", None))
        assert b"".join(bytes(r.data) for r in own) == (b"" if i in (5, 6) else payload)
    assert len(chunks[4]) > 3
    archives.write_archives(table.limit(0), f"{scratch}/none")
    assert archives.read_archives(spark, f"{scratch}/none").count() == 0


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def passages(text: str | None, items: dict, window: int = 10) -> tuple[int, int, list[str]]:
    own, hit, found = words(text), set(), set()
    for item, passage in items.items():
        of = words(passage)
        size = min(window, len(of))
        for start in range(len(of) - size + 1) if of else []:
            for at in range(len(own) - size + 1):
                if own[at : at + size] == of[start : start + size]:
                    hit |= set(range(at, at + size))
                    found |= {str(item)} if item is not None else set()
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("words_per_pass", [10**6, 40])
def test_passages_match_all_windows(spark, words_per_pass):
    rng = random.Random(2)
    some = lambda n: " ".join(rng.choice("abcdé") for _ in range(n))
    items = {i: some(rng.choice([3, 9, 10, 11, 25])) for i in range(8)} | {50: "", 51: "!?", 52: "zebra"}
    texts = [(i, some(rng.randint(0, 60))) for i in range(40)]
    texts += [(100 + i, f"Q7 {p.upper()}, and more. {some(5)}") for i, p in items.items()] + [(300, None), (301, ""), (302, "a zebra")]
    table = spark.createDataFrame(texts, "doc_id long, text string").withColumn("items", F.lit(0))
    items[None] = "a b"
    benchmark = spark.createDataFrame([*items.items(), (60, None)], "item_id long, text string")
    found = decontamination.benchmark_passages(table, benchmark, words_per_pass=words_per_pass)
    got = found.select("doc_id", "passages", decontamination.count_hits(F.col("passages.hits")).alias("n_hit")).collect()
    assert {r.doc_id: (r.passages.n_words, r.n_hit, r.passages["items"]) for r in got} == {
        i: passages(t, items) for i, t in texts
    }


def test_passages_are_cut_out(spark):
    item = "what is the name of the highest mountain on this very large island"
    rest = "A document that has a good deal of text of its own, more than it shares with any test. "
    rows = [(1, f"{rest}{item.upper()}? {rest}", 1), (2, item, 2), (3, rest, 3), (4, None, 4), (5, "", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, passages int")
    clean = decontamination.decontaminate(table, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert clean.columns == table.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {1: f"{rest}? {rest}", 3: rest, 4: None, 5: ""}
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.decontaminate(table, none).count() == 5


def highest_quotients(votes: dict, seats: int) -> dict:
    has = dict.fromkeys(votes, 0)
    for _ in range(seats):
        has[min(votes, key=lambda k: (-votes[k] / (2 * has[k] + 1), k))] += 1
    return has


def test_apportionment_gives_each_seat_to_the_highest_quotient(spark):
    rng = random.Random(6)
    votes = {(g, k): rng.choice([0, 1, 7, 50, 1000, 5000]) + k for g in range(5) for k in range(1, 30)}
    seats = {0: 0, 1: 3, 2: 77, 3: 1000, 4: 12345}
    rows = [(g, k, v, seats[g]) for (g, k), v in votes.items()]
    table = spark.createDataFrame(rows, "g long, k long, votes long, seats long")
    got = mixture.sainte_lague(table, ["g"], "k", F.col("seats"), F.col("votes"), "won").collect()
    for g, n in seats.items():
        assert {r.k: r.won for r in got if r.g == g} == highest_quotients({k: v for (h, k), v in votes.items() if h == g}, n)


def test_mix_takes_near_its_targets(spark, data_dir):
    documents = read(spark, f"{data_dir}/sf0.01", "documents")
    mixed = mixture.mix(documents)
    rows = mixed.join(documents.select("doc_id", "source"), "doc_id").collect()
    total = sum(r.size for r in rows)
    sizes, targets, taken = {}, {}, defaultdict(int)
    for r in rows:
        sizes[r.source], targets[r.source] = r.source_size, r.target
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    left, open_sources = 1.5 * total, set(sizes)
    while over := {s for s in open_sources if left * weights[s] / sum(weights[o] for o in open_sources) > 2 * sizes[s]}:
        open_sources -= over
        left -= sum(2 * sizes[s] for s in over)
    for s in sizes:
        want = left * weights[s] / sum(weights[o] for o in open_sources) if s in open_sources else 2 * sizes[s]
        assert targets[s] == pytest.approx(want)
        assert taken[s] == pytest.approx(want, abs=mixture.BLOCK_WORDS * 4)
    again = mixture.mix(documents.repartition(7)).select("row", "taken")
    assert again.exceptAll(mixed.select("row", "taken")).isEmpty()


def test_mix_of_odd_documents(spark):
    rows = [(1, None, "a"), (2, "", None), (3, "one two three", None), (3, "one two three", None), (None, "x " * 900, "b"), (5, "y", "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("taken", F.lit(1))
    mixed = mixture.mix(table)
    assert mixed.count() == len(rows)
    texts = mixture.mixed_documents(table)
    assert texts.columns == [*table.columns, "pass"]
    drawn = texts.select(F.sum(mixture.word_count("text"))).first()[0]
    assert drawn == mixed.agg(F.sum("taken")).first()[0]
    assert mixture.mix(table.limit(0)).count() == 0


def test_stages_return_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    documents = read(spark, root, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, root)
        assert kept.columns == documents.columns
        assert 0.5 * documents.count() < kept.count() <= documents.count()
    assert corpus_pipeline.run(spark, root).count() > 0
