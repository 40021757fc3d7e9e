"""Toxicity on documents the model hasn't seen, and the sentences it blames."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from postventa.llm import toxicity
from postventa.llm.texts import read


def test_toxicity_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = toxicity.toxicity_of_documents(spark, root)
    assert found.count() == read(spark, root, "documents").count()
    held_out = found.filter("held_out").join(read(spark, root, "labels"), "doc_id")
    caught, wrong = held_out.agg(
        F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))), F.avg(F.when(F.col("toxic") == 0, F.col("predicted")))
    ).first()
    assert caught > 0.85 and wrong < 0.02


def made_up_documents(rng: random.Random, number: int) -> list[tuple[int, str, int]]:
    """Invented texts; every third one has an invented insult in one of its sentences."""
    words = "the train has left for town and nobody knows when it will be back again today".split()
    rows = []
    for i in range(number):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(rng.randrange(2, 9))]
        if i % 3 == 0:
            sentences[rng.randrange(len(sentences))] += f" you grumblor{rng.choice(['', 's', 'ette', 'ing'])} there"
        rows.append((i, ". ".join(sentences), int(i % 3 == 0)))
    return rows


def test_the_blame_falls_on_the_sentence(spark):
    rows = made_up_documents(random.Random(5), 300)
    odd = [(900, None, 1), (901, "", 0), (902, "?!", None), (903, "the train", 7), (None, "the train", 1)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int").withColumn("score", F.lit("x"))
    model = toxicity.fit_toxicity_model(table, table)
    text = "Été: the train has left. It will be back, GRUMBLORISH one! Nobody knows"
    asked = spark.createDataFrame([(1, text), (2, "the train has left"), (3, None), (4, ""), (5, text)], "doc_id long, text string")
    found = {r.doc_id: r.p for r in asked.select("doc_id", toxicity.toxicity(spark, model).alias("p")).collect()}
    assert found[1].score > 0.5 and found[5] == found[1]
    assert [text[s.start : s.end] for s in found[1].sentences] == ["It will be back, GRUMBLORISH one"]
    assert found[2] == found[3] == found[4] and found[2].score < 0.2 and found[2].sentences == []
    assert asked.limit(0).select(toxicity.toxicity(spark, model)).count() == 0


def test_harmless_sentences_add_nothing():
    model = toxicity.ToxicityModel({"bad": 3.0}, 0.0, -4.0)
    few, many = "it is bad. so it is.", "it is bad. " + "so it is. " * 5000
    scores = model.judge(pa.array([few.encode(), many.encode()])).field("score").to_pylist()
    assert scores[0] == scores[1]


def test_long_texts_are_judged_in_parts(monkeypatch):
    model = toxicity.ToxicityModel({"bad": 3.0}, 0.0, -4.0)
    texts = pa.array(["é is fine. it is bad here. so it is. bad! ".encode() * 4, None, b"bad"])
    whole = model.judge(texts).to_pylist()
    monkeypatch.setattr(toxicity, "BYTES_AT_ONCE", 15)
    parts = model.judge(texts).to_pylist()
    assert [p["sentences"] for p in parts] == [w["sentences"] for w in whole]
    assert all(abs(p["score"] - w["score"]) < 1e-12 for p, w in zip(parts, whole, strict=True))


def test_labels_of_one_kind_or_none(spark):
    rows = [(i, "some text here", 0) for i in range(9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for training in (table, table.withColumn("toxic", F.lit(1)), table.limit(0)):
        model = toxicity.fit_toxicity_model(table, training)
        assert model.weights == {}
        assert 0 <= model.judge(pa.array([b"some text"])).field("score")[0].as_py() <= 1
