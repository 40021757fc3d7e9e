"""Collocations against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from postventa.llm import collocations
from postventa.llm.texts import Words, cut_at_breaks


def all_collocations(rows: list[tuple[str | None, str | None]], best: int, least: int) -> list[tuple]:
    """The same result from the counts of all phrases."""
    pieces = defaultdict(list)
    for language, text in rows:
        lowered = (text or "").encode().lower().decode()
        pieces[language or "und"] += [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n-\r]", lowered)]
    result = []
    for language, own in pieces.items():
        f = Counter(tuple(w[i : i + k]) for w in own for k in range(1, 6) for i in range(len(w) - k + 1))
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        inner = {part for p, a in f.items() if len(p) > 2 and a >= least for part in (p[1:], p[:-1]) if f[part] == a}
        scored = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and phrase not in inner:
                options = [(1000 * a * n // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(options)
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            result.append((language, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.mark.parametrize(("best", "least"), [(1000, 3), (7, 2), (3, 5)])
def test_collocations_are_those_of_all_phrases(spark, best, least):
    rng = random.Random(best)
    words = [f"w{i}" for i in range(30)] + ["Été", "AND", "and", "x y"]
    weights = [1 / (i + 1) for i in range(len(words))]
    fixed = ["w20 w21 w22", "w9 w9 w9 w9 w9 w9", "Rare Pair", "w1 w2, w3 w4 w5"]
    rows = []
    for number in range(80):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else " ".join(rng.choices(words, weights, k=6)) for _ in range(8)]
        rows.append((rng.choice(["en", "de", None]), rng.choice([" ", ". ", "\t", "\r\n", " ; "]).join(parts)))
    rows += [("en", None), ("en", ""), ("fr", "... "), ("fr", None), rows[0], rows[0], ("und", "w1 w2")]
    table = spark.createDataFrame([(*row, number) for number, row in enumerate(rows)], "lang string, text string, score int")
    found = collocations.collocations(table, best, least)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == all_collocations(rows, best, least)


def test_collocations_without_texts(spark):
    table = spark.createDataFrame([(None, None), ("en", "")], "lang string, text string")
    assert collocations.collocations(table).count() == collocations.collocations(table.limit(0)).count() == 0


def test_long_texts_are_cut_where_no_phrase_crosses():
    text = b"one two. three four, five six seven eight nine ten" * 5
    parts = list(cut_at_breaks(text, collocations.KINDS, 20))
    assert b"".join(parts) == text and len(parts) == 5
    assert all(part[:1] in b".," for part in parts[1:])
    assert list(cut_at_breaks(b"", collocations.KINDS, 20)) == [b""]


def test_words_of_a_text():
    words = Words.of(" É one,Two\ttwo".encode(), collocations.KINDS)
    names = words.names.to_pylist()
    assert [names[i].decode() for i in words.number] == ["É", "one", "two", "two"]
    assert words.piece.tolist() == [0, 0, 1, 1]
    assert len(Words.of(b"", collocations.KINDS).number) == len(Words.of(b" . ", collocations.KINDS).number) == 0
