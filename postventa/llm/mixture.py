"""Mixing sources to target weights by Sainte-Lague apportionment.

Each source's texts are cut into blocks of equally many words. Blocks are
allocated to sources one at a time to the highest quotient
``target / (2 * blocks it has + 1)``, which gives each source a whole number of
blocks close to its target. The source's blocks are allocated in the same way to
its shards, and every shard takes that many blocks in a seeded random order,
starting over when it has taken all of its text.

A shard holds a hash part of one source. A source of n documents has about the
square root of n shards, so neither the documents of a shard nor the shards of a
source ever gather more rows than that, however large a source is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postventa.llm.texts import read, row_hash
from postventa.session import checkpointed

BLOCK_WORDS = 16
SEED = 7


def word_count(column: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """``sources`` (one row each: ``source``, ``source_size``) with ``target``.

    Sources in the order of their names, null last, take ``weights`` in turn. They
    share ``share`` times all words by weight, but none gets over ``most_repeats``
    times its own size; what is over goes to the others by weight. In the order of
    size per weight, the sources at their limit come first, so one running sum
    finds the level at which the rest is shared out.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    given = F.array(*(F.lit(float(w)) for w in weights))
    weighted = sources.select(
        "*",
        F.get(given, (F.row_number().over(by_name) - 1) % len(weights)).alias("weight"),
        (F.col("source_size") * float(most_repeats)).alias("limit"),
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * float(share)
    levels = weighted.withColumn(
        "level", (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    )
    # The first source below its limit sets the level; without one, all are at theirs.
    below = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    shared = levels.withColumn("level", F.max(below).over(everything))
    return shared.select(
        "source",
        "source_size",
        F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"),
    )


def sainte_lague(claims: DataFrame, group: Sequence[str], name: str, seats: Column, votes: Column, out: str) -> DataFrame:
    """``claims`` with ``out``: how many of the group's ``seats`` each row gets for its
    ``votes``. Ties go to the smaller ``name``.

    A row's share of the seats, rounded, is what it gets but for a few seats: a
    group of n rows is off by n / 2 seats at most, and settling that moves no row by
    more than its share of 3 n / 2 seats, and one. Only quotients in that range are
    compared, which are about 5 n for the group.
    """
    whole = Window.partitionBy(*group)
    cast = votes.cast("double")
    shares = claims.select(
        "*",
        seats.cast("long").alias("__seats"),
        cast.alias("__votes"),
        F.when(F.sum(cast).over(whole) > 0, cast / F.sum(cast).over(whole)).otherwise(0.0).alias("__part"),
        F.count(F.lit(1)).over(whole).alias("__rows"),
    )
    spread = F.ceil(F.col("__part") * F.col("__rows") * 1.5) + 1
    fair = F.round(F.col("__part") * F.col("__seats")).cast("long")
    bounds = shares.withColumn("__sure", F.greatest(fair - spread, F.lit(0))).withColumn("__to", fair + spread)
    tried = bounds.filter(F.col("__votes") > 0).select(
        "*", F.explode(F.sequence("__sure", "__to")).alias("__seat")
    )
    ranked = tried.select(
        *group,
        name,
        "__seat",
        (F.col("__seats") - F.sum(F.when(F.col("__seat") == F.col("__sure"), F.col("__sure"))).over(whole)).alias("__open"),
        F.row_number()
        .over(whole.orderBy((F.col("__votes") / (2 * F.col("__seat") + 1)).desc(), F.col(name).asc_nulls_last(), "__seat"))
        .alias("__rank"),
    )
    keys = list(dict.fromkeys([*group, name]))
    won = (
        ranked.filter(F.col("__rank") <= F.col("__open"))
        .groupBy(*(F.col(k).alias(f"__{k}") for k in keys))
        .agg(F.count(F.lit(1)).alias("__won"))
    )
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys))
    joined = bounds.join(won, same, "left")
    gets = F.when(F.col("__votes") > 0, F.col("__sure") + F.coalesce("__won", F.lit(0))).otherwise(0)
    return joined.select(*claims.columns, gets.cast("long").alias(out))


def mix(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: float = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """How many words of each document the mix takes, as ``row``, ``doc_id``, ``size``,
    ``source_size``, ``target`` and ``taken``.

    ``row`` is a hash of the whole row. Words taken more than once count each time,
    and no document gives more than its size times ``most_repeats``, rounded up to
    whole passes. Empty and null texts have size 0 and give nothing; a null source is
    a source. Equal rows and ids are told apart by nothing but their order, which
    doesn't change the result.
    """
    sized = checkpointed(documents.select(row_hash(documents).alias("row"), "doc_id", "source", word_count("text").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("__documents"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most_repeats)
    everything = sources.select("source", "__documents").withColumnRenamed("source", "__source")
    plan = targets.join(everything, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    plan = plan.withColumn("__all", F.lit(0)).withColumn("__total", F.sum("target").over(Window.partitionBy()))
    blocks = F.round(F.col("__total") / block_words)
    plan = sainte_lague(plan, ["__all"], "source", blocks, F.col("target"), "blocks").drop("__all", "__total")
    plan = checkpointed(plan.withColumn("shards", F.ceil(F.sqrt("__documents"))).withColumnRenamed("source", "__source"))

    mixed = sized.withColumn("__order", F.xxhash64(F.lit(seed), "row"))
    placed = mixed.join(plan, F.col("source").eqNullSafe(F.col("__source"))).withColumn(
        "shard", F.pmod("__order", F.col("shards"))
    )
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("blocks"))
    quotas = sainte_lague(shards, ["source"], "shard", F.col("blocks"), F.col("shard_size"), "quota").select(
        F.col("source").alias("__s"), F.col("shard").alias("__shard"), "shard_size", "quota"
    )
    same = F.col("source").eqNullSafe(F.col("__s")) & (F.col("shard") == F.col("__shard"))
    words = F.least(F.col("quota") * block_words, (F.col("shard_size") * most_repeats).cast("long"))
    in_order = Window.partitionBy("source", "shard").orderBy("__order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    drawn = placed.join(quotas, same).select(
        "row", "doc_id", "size", "source_size", "target", "shard_size", words.alias("words"),
        (F.sum("size").over(in_order) - F.col("size")).alias("start"),
    )
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    rest = F.col("words") - passes * F.col("shard_size")
    partly = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return drawn.select(
        "row", "doc_id", "size", "source_size", "target", (passes * F.col("size") + partly).cast("long").alias("taken")
    )


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document once per pass that takes words of it, with
    ``pass`` from 1 and its text cut to the words taken in that pass.

    A column ``pass`` that the documents have already is replaced. ``settings`` are those
    of ``mix``."""
    takes = mix(documents, **settings).filter(F.col("taken") > 0).groupBy("row")
    drawn = takes.agg(F.first("size").alias("__size"), F.collect_list("taken").alias("__takes"))
    passes = F.flatten(
        F.transform(
            "__takes",
            lambda taken: F.transform(
                F.sequence(F.lit(1).cast("long"), F.ceil(taken / F.col("__size"))),
                lambda at: F.struct(at.alias("pass"), F.least(F.col("__size"), taken - (at - 1) * F.col("__size")).alias("words")),
            ),
        )
    )
    chosen = drawn.select(F.col("row").alias("__row"), "__size", passes.alias("__passes"))
    distinct = documents.withColumn("__row", row_hash(documents)).dropDuplicates(["__row"])
    parts = distinct.join(chosen, "__row").withColumn("__part", F.explode("__passes"))
    first_words = F.array_join(
        F.slice(F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)")), F.lit(1), F.col("__part.words").cast("int")), ""
    )
    text = F.when(F.col("__part.words") < F.col("__size"), first_words).otherwise(F.col("text"))
    return parts.withColumn("text", text).select(*(F.col(f"`{c}`") for c in documents.columns if c.lower() != "pass"), F.col("__part.pass").alias("pass"))


def source_mix_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document."""
    documents = read(spark, root, "documents").select("doc_id", "text", "source")
    return mix(documents).select("doc_id", "size", "source_size", "target", "taken")
