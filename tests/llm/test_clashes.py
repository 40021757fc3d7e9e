"""Columns that the documents have already, and turns that differ only in what is null."""

from __future__ import annotations

from pyspark.sql import functions as F

from postventa.llm import chats, decontamination, mixture


def test_own_columns_keep_their_values(spark):
    rows = [(1, "some harmless words here", "a", 7, 9), (2, None, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, passages int, pass int")
    benchmark = spark.createDataFrame([("q", "words that stand in no document at all")], "item_id string, text string")
    left = decontamination.decontaminate(documents, benchmark)
    assert left.schema == documents.schema
    assert sorted(map(tuple, left.collect()), key=str) == sorted(rows, key=str)
    mixed = mixture.mixed_documents(documents.withColumn("text", F.repeat("text", 5000)))
    assert mixed.columns.count("pass") == 1
    assert {(r.doc_id, r.passages) for r in mixed.collect()} == {(1, 7)}


def test_turns_with_a_null_are_told_apart(spark):
    # Made-up turns.
    rows = [(1, 1, "a", None), (2, 1, None, "a"), (3, -1, "a", "x"), (3, None, "b", "y"), (4, 1, "a", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    placed = chats.with_prefix_hashes(turns)
    assert {r.conv_id for r in chats.maximal_conversations(placed).collect()} == {1, 2, 3}
    assert [r.role for r in placed.filter("conv_id = 3").orderBy("position").collect()] == ["b", "a"]
