"""Vehicles that several branches have in common, from small stored summaries.

A summary is a theta sketch of the vehicles that visited a branch in a month. Sketches
can be put together and intersected, so any choice of months and branches is answered
without reading the documents again. Up to 2^14 vehicles they are exact; beyond, counts
are off by about 1%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postventa.functions import month_start
from postventa.operators.documents import WORK_ORDER, not_voided
from postventa.operators.versions import current_headers
from postventa.session import output_location
from postventa.sources import read_table
from postventa.sources.sinks import replace_partitions

LOG_ENTRIES = 14


def visit_summaries(headers: DataFrame) -> DataFrame:
    """One summary (``vehiculos``) per branch and month of the work orders' vehicles."""
    visits = current_headers(headers).filter((F.col("sw") == WORK_ORDER) & not_voided() & F.col("id_cot_item_lote").isNotNull())
    return visits.groupBy("id_cot_bodega", month_start("fecha").alias("mes")).agg(F.theta_sketch_agg("id_cot_item_lote", LOG_ENTRIES).alias("vehiculos"))


def vehicles_shared_by_branches(summaries: DataFrame) -> DataFrame:
    """For each two branches, about how many vehicles visited either and how many both.

    Takes the stored summaries of the months asked for. There is one row per pair of
    branches, also if they share no vehicle, so each branch meets every other one."""
    branches = summaries.groupBy("id_cot_bodega").agg(F.theta_union_agg("vehiculos", LOG_ENTRIES).alias("v"))
    one, other = (branches.select(F.col("id_cot_bodega").alias(f"bodega_{k}"), F.col("v").alias(f"v_{k}")) for k in (1, 2))
    pairs = one.join(other, F.col("bodega_1") < F.col("bodega_2"))

    def count(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return pairs.select(
        "bodega_1",
        "bodega_2",
        count(F.theta_union("v_1", "v_2", LOG_ENTRIES)).alias("en_alguna"),
        count(F.theta_intersection("v_1", "v_2")).alias("en_ambas"),
    )


def vehicles_shared_by_branches_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Store the summaries by month, then answer from them alone."""
    target = output_location(spark, "visit_summaries", location)
    return vehicles_shared_by_branches(replace_partitions(visit_summaries(read_table(spark, root, "doc_headers")), target, ["mes"]))
