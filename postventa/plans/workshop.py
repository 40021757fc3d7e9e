"""Occupancy of the workshop and how long repairs take.

Both follow work orders from their opening to the vehicle's delivery. Orders that are
still open count up to the report's moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postventa.functions import days_between, ntz_literal
from postventa.operators.documents import WORK_ORDER, not_voided
from postventa.operators.ordered import in_chunks, running_total
from postventa.operators.versions import current_headers
from postventa.sources import read_table

# Moment used by the jobs, so that they return the same result at any time.
DEFAULT_AS_OF = dt.datetime(2024, 1, 1)


def orders_opened(headers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Current work orders that aren't voided and were opened before ``as_of``."""
    return current_headers(headers).filter((F.col("sw") == WORK_ORDER) & not_voided() & (F.col("fecha") < ntz_literal(as_of)))


def workshop_occupancy(headers: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Most vehicles in each branch at any one moment of each day, and at its close.

    A vehicle is there from its order's opening until just before its delivery, or until
    ``as_of`` (now unless given). With several open orders it counts once; an order
    without a vehicle counts as one of its own. Days run from the branch's first arrival
    to the last day before ``as_of``.
    """
    as_of = as_of or dt.datetime.now()
    until = F.least(F.coalesce("fecha_cambio_status_final", ntz_literal(as_of)), ntz_literal(as_of))
    stays = orders_opened(headers, as_of).select(
        "id_cot_bodega",
        F.col("id_cot_item_lote").alias("vehiculo"),
        F.when(F.col("id_cot_item_lote").isNull(), F.col("id")).alias("orden"),
        F.col("fecha").alias("desde"),
        until.alias("hasta"),
    ).filter(F.col("hasta") > F.col("desde"))
    ends = F.inline(F.array(*(F.struct(F.col(c).alias("momento"), F.lit(n).alias("cambio")) for c, n in (("desde", 1), ("hasta", -1)))))

    # Orders open per vehicle after each moment; the vehicle comes or goes where that leaves or reaches 0.
    vehicle = ["id_cot_bodega", "vehiculo", "orden"]
    moves = stays.select(*vehicle, ends).groupBy(*vehicle, "momento").agg(F.sum("cambio").alias("cambio"))
    opened = running_total(in_chunks(moves, vehicle, ["momento"]), vehicle, ["momento"], "cambio", "abiertas")
    there = (F.col("abiertas") > 0).cast("int") - (F.col("abiertas") - F.col("cambio") > 0).cast("int")
    changes = opened.select("id_cot_bodega", "momento", there.alias("cambio")).filter("cambio != 0")

    last = (as_of - dt.timedelta(microseconds=1)).date()
    first = stays.groupBy("id_cot_bodega").agg(F.to_date(F.min("desde")).alias("primero"))
    days = first.select("id_cot_bodega", F.explode(F.sequence("primero", F.lit(last))).alias("dia"))
    midnights = days.select("id_cot_bodega", F.col("dia").cast("timestamp_ntz").alias("momento"), F.lit(0).alias("cambio"))
    by_moment = changes.unionByName(midnights).groupBy("id_cot_bodega", "momento").agg(F.sum("cambio").alias("cambio"))
    branch = ["id_cot_bodega"]
    present = running_total(in_chunks(by_moment, branch, ["momento"]), branch, ["momento"], "cambio", "vehiculos")
    by_day = present.filter(F.col("momento") < ntz_literal(as_of)).groupBy("id_cot_bodega", F.to_date("momento").alias("dia"))
    return by_day.agg(F.max("vehiculos").alias("maximo"), F.max_by("vehiculos", "momento").alias("al_cierre"))


def repair_time_survival(headers: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Share of each branch's orders not delivered after so many days (Kaplan-Meier).

    Orders that are open at ``as_of`` (now unless given) count as at risk for the days
    they have lasted. One row per number of days at which an order was delivered. Orders
    delivered before they were opened don't count.
    """
    as_of = as_of or dt.datetime.now()
    delivered = F.coalesce(F.col("fecha_cambio_status_final") <= ntz_literal(as_of), F.lit(False))
    end = F.when(delivered, F.col("fecha_cambio_status_final")).otherwise(ntz_literal(as_of))
    orders = orders_opened(headers, as_of).filter(~delivered | (F.col("fecha_cambio_status_final") >= F.col("fecha")))
    by_days = orders.groupBy("id_cot_bodega", days_between("fecha", end).alias("dias")).agg(
        F.count(F.lit(1)).alias("terminan"), F.count_if(delivered).alias("entregadas")
    )
    # One row per branch and day by now, so a window holds no more than the calendar.
    longest_first = Window.partitionBy("id_cot_bodega").orderBy(F.desc("dias"))
    at_risk = by_days.withColumn("en_riesgo", F.sum("terminan").over(longest_first)).filter("entregadas > 0")
    so_far = Window.partitionBy("id_cot_bodega").orderBy("dias").rowsBetween(Window.unboundedPreceding, 0)
    left = F.product(1 - F.col("entregadas") / F.col("en_riesgo")).over(so_far)
    return at_risk.select("id_cot_bodega", "dias", "en_riesgo", "entregadas", left.alias("sin_entregar"))


def workshop_occupancy_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return workshop_occupancy(read_table(spark, root, "doc_headers"), as_of)


def repair_time_survival_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return repair_time_survival(read_table(spark, root, "doc_headers"), as_of)
