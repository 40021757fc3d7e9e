"""Chat logs as training text, without the snapshots of growing conversations.

A log that is saved after every turn holds each conversation many times over, every
snapshot being the beginning of the next. Turns get a rolling hash of everything up
to them. A conversation whose last hash is also the hash of an earlier turn of
another one is a prefix of it, and an anti-join leaves it out. Only what remains is
rendered.

Rolling hashes combine the hashes of turns with their positions, so they are
computed in runs of turns and then joined up. No task needs a whole conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postventa.llm.texts import read

RUN_TURNS = 1000
PART_TURNS = 100
# Turns without a number come before all others.
NO_TURN = -(1 << 63)
START, END = "<|im_start|>", "<|im_end|>"


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` with ``position`` from 1 and ``prefix``, the hash of the conversation
    up to the turn. Repeated rows count once."""
    # Spark's hash passes over nulls, so which of the two is null is hashed as well.
    said = F.xxhash64("role", "text", F.col("role").isNull(), F.col("text").isNull())
    said = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.coalesce("turn", F.lit(NO_TURN)).alias("turn"), "role", "text", said.alias("said")
    )
    once = said.dropDuplicates(["conv_id", "turn", "said"]).withColumn("run", F.floor(F.col("turn") / RUN_TURNS))
    own = ["conv_id", "run"]
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)

    counts = once.groupBy(*own).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(*own, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    row = F.row_number().over(Window.partitionBy(*own).orderBy("turn", "said"))
    placed = once.join(counts, own).withColumn("position", F.col("before") + row).drop("before")

    hashed = placed.withColumn("mark", F.xxhash64("said", "position"))
    marks = hashed.groupBy(*own).agg(F.bit_xor("mark").alias("marks"))
    marks = marks.select(*own, F.coalesce(F.bit_xor("marks").over(earlier), F.lit(0)).alias("before"))
    up_to = Window.partitionBy(*own).orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = hashed.join(marks, own).withColumn("prefix", F.col("before").bitwiseXOR(F.bit_xor("mark").over(up_to)))
    return joined.select("conv_id", "position", "role", "text", "prefix")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that no other one continues. Of equal
    conversations the smallest id stays."""
    ends = turns.groupBy("conv_id").agg(F.max(F.struct("position", "prefix")).alias("end"))
    distinct = ends.groupBy("end.position", "end.prefix").agg(F.min("conv_id").alias("conv_id"))
    last = ends.select("conv_id", F.col("end.position").alias("last"))
    inner = turns.join(last, "conv_id").filter(F.col("position") < F.col("last")).select("position", "prefix").distinct()
    return distinct.join(inner, ["position", "prefix"], "left_anti").select("conv_id")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Training text of the maximal conversations in ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``), as ``conv_id``, ``part``, ``turns`` and ``text``.

    Turns stand in order of ``turn``, a null one first, between chat markers; markers
    inside a text are broken up. A null role or text is empty, and rows without
    ``conv_id`` belong to no conversation. A part holds up to ``PART_TURNS`` turns, so
    most conversations are one part and no row grows without bound.
    """
    hashed = with_prefix_hashes(turns)
    kept = hashed.join(maximal_conversations(hashed), "conv_id", "left_semi")

    def plain(column: str) -> Column:
        return F.replace(F.coalesce(F.col(column), F.lit("")), F.lit("<|"), F.lit("< |"))

    rendered = F.concat(F.lit(START), plain("role"), F.lit("\n"), plain("text"), F.lit(END + "\n"))
    part = F.floor((F.col("position") - 1) / PART_TURNS).alias("part")
    parts = kept.groupBy("conv_id", part).agg(F.collect_list(F.struct("position", rendered.alias("text"))).alias("said"))
    return parts.select(
        "conv_id", "part", F.size("said").alias("turns"), F.array_join(F.array_sort("said")["text"], "").alias("text")
    )


def rendered_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every maximal conversation as training text."""
    return render_conversations(read(spark, root, "conversations"))
