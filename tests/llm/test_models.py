"""Language, quality and secret models on text they haven't seen, and the neighbour search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postventa.llm import language, neighbours, quality, secret_scan
from postventa.llm.texts import read


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_language_of_held_out_documents(spark, root):
    found = language.language_of_documents(spark, root).filter("held_out")
    known = read(spark, root, "documents").filter("lang is not null and length(text) >= 20").select("doc_id", "lang")
    right = found.join(known, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "12 + 34", "en"), (5, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    model = language.fit_language_model(table)
    found = table.select("doc_id", language.predicted_language(spark, model).alias("p")).collect()
    assert {r.doc_id: r.p.lang_pred for r in found} == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und"}
    assert all(0 <= r.p.score <= 1 for r in found)
    kept = language.keep_identified(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2}
    assert language.keep_identified(table.limit(0)).count() == 0
    assert language.keep_identified(table.withColumn("lang", F.lit(None).cast("string"))).count() == 0


def test_trigrams_are_the_same_in_pieces(monkeypatch):
    text = "A text that is longer than one piece. " * 9
    whole = np.concatenate(list(language.trigram_buckets(text)))
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 17)
    assert (np.concatenate(list(language.trigram_buckets(text))) == whole).all()
    assert len(whole) == len(text)


def test_quality_of_held_out_documents(spark, root):
    found = quality.quality_of_documents(spark, root)
    assert found.count() == read(spark, root, "documents").count()
    labelled = found.filter("held_out").join(read(spark, root, "labels"), "doc_id")
    right = labelled.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9


def test_forest_learns_a_rule_and_survives_one_label():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    forest = quality.grow_forest(x[:1500], y[:1500])
    assert ((forest.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    assert quality.grow_forest(x, np.ones(2000)).score(x[:1])[0] > 0.99
    assert quality.grow_forest(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_text_statistics(monkeypatch):
    text = "Two words\nTwo words\nÉté! ".encode()
    found = quality.text_statistics(text)
    assert found[1] == pytest.approx(np.log1p(5))
    assert found[4] == pytest.approx(1 / 3)
    monkeypatch.setattr(quality, "BYTES_AT_ONCE", 4)
    assert quality.text_statistics(text) == pytest.approx(found)
    assert len(quality.text_statistics(None)) == len(found)


def test_secret_patterns_and_places():
    # Made-up credentials.
    text = "É password = 'hunter2' token:abc AKIA" + "Z" * 16 + " x" + "0af" * 9 + "z api-key API_KEY=\"" + "ab12" * 8 + '"'
    model = secret_scan.SecretModel()
    model.weights[:, secret_scan.OUTSIDE] = 1
    found = secret_scan.secret_spans(model.prepare(), text)
    assert [(kind, text[a:b]) for a, b, kind in found] == [
        ("assign", "password = 'hunter2"),
        ("access", "AKIA" + "Z" * 16),
        ("hex", "0af" * 9),
        ("assign", 'API_KEY="' + "ab12" * 8),
        ("hex", "ab12" * 8),
    ]
    assert secret_scan.secret_spans(model, None) == secret_scan.secret_spans(model, "") == []


def made_up_logs(rng: random.Random, number: int) -> list[tuple[int, str]]:
    """Invented log lines, every second one with an invented credential."""
    words = "the server has been started again by user and reads from disk while it waits".split()
    rows = []
    for i in range(number):
        text = [rng.choice(words) for _ in range(40)]
        if i % 2:
            text.insert(rng.randrange(40), "token = " + "".join(rng.choice("0123456789abcdef") for _ in range(32)))
        rows.append((i, " ".join(text)))
    return rows


def test_secret_model_finds_what_patterns_miss(spark):
    rows = made_up_logs(random.Random(3), 400)
    model = secret_scan.fit_secret_model(spark.createDataFrame(rows, "doc_id long, text string"))
    secret = "0123456789ABCDEF".join(["7c", "e1"]) + "9d0b3c6a43eb"
    hidden = f"the server reads token = ({secret}) while it waits"
    found = secret_scan.secret_spans(model, hidden)
    assert [(hidden[a:b], kind) for a, b, kind in found] == [(secret, "model")]
    assert secret_scan.secret_spans(model, "the server has been started again by user") == []


def test_certain_tokens_do_not_change_the_best_path(spark):
    rows = made_up_logs(random.Random(4), 200)
    model = secret_scan.fit_secret_model(spark.createDataFrame(rows, "doc_id long, text string"))
    for _, text in rows[:40]:
        tokens = secret_scan.Tokens.of(text)
        labels = model.decode(model.weights[tokens.features(text, 0, len(tokens.start))].sum(axis=1), False, False)
        tagged = [(int(tokens.start[i]), int(tokens.end[i])) for i, label in enumerate(labels) if label]
        assert model.spans(text, tokens) == tagged


def test_neighbours_against_all_distances(spark, root):
    vectors = read(spark, root, "embeddings")
    found = neighbours.neighbours_of_embeddings(spark, root).collect()
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in vectors.collect() if r.embedding is not None]
    ids, points = np.array([i for i, _ in rows]), np.stack([v for _, v in rows])
    hits = wanted = 0
    for query in [r for r in rows if r[0] % 100 == 0]:
        distance = np.sqrt(((points - query[1]) ** 2).sum(axis=1))
        best = [int(ids[i]) for i in np.lexsort((ids, distance)) if ids[i] != query[0]][:10]
        mine = [r.vec_id for r in sorted((r for r in found if r.query_id == query[0]), key=lambda r: r["rank"])]
        hits, wanted = hits + len(set(best) & set(mine)), wanted + len(best)
    assert hits / wanted >= 0.9


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i, [1.0, float(i)]) for i in range(6)] + [(7, [1.0, 0.0]), (8, [1.0, 0.0])]
    bad = [(100, None), (101, [0.0, 0.0]), (102, [1.0, nan]), (103, [inf, 1.0]), (104, [None, 1.0]), (105, []), (None, [1.0, 1.0])]
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id in (0, 100, 101)"), 3).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(0, 1, 7, 0.0), (0, 2, 8, 0.0), (0, 3, 1, 1.0)]
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
