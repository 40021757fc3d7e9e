"""Parts that are billed together, for repair kits and stock planning."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postventa.operators.documents import INVOICE
from postventa.operators.versions import unique_lines
from postventa.plans.documents import valid_billing_headers
from postventa.session import stored
from postventa.sources import read_table

PARTS = "REPUESTOS"


def parts_per_order(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """The different parts that valid invoices bill for each work order (``pedido``, ``partes``)."""
    invoices = valid_billing_headers(headers).filter((F.col("sw") == INVOICE) & F.col("id_cot_cotizacion_sig").isNotNull())
    parts = unique_lines(lines.select("id", "id_cot_cotizacion", "id_cot_item", "tipo_operacion")).filter(F.col("tipo_operacion") == PARTS)
    billed = parts.join(invoices.select(F.col("id").alias("id_cot_cotizacion"), F.col("id_cot_cotizacion_sig").alias("pedido")), "id_cot_cotizacion")
    return billed.filter(F.col("id_cot_item").isNotNull()).groupBy("pedido").agg(F.collect_set("id_cot_item").alias("partes"))


def parts_billed_together(headers: DataFrame, lines: DataFrame, minimo: int = 2) -> DataFrame:
    """Every set of two or more parts that at least ``minimo`` work orders have in full.

    Credit notes and quantities don't count. ``soporte`` is the share of the orders with
    any parts. Sets within a larger set of the result are listed too."""
    orders = stored(parts_per_order(headers, lines))
    total = orders.count()
    # Half an order less than asked for, so that rounding the share can't ask for one more.
    share = (minimo - 0.5) / total if total >= minimo else 1.0
    sets = FPGrowth(itemsCol="partes", minSupport=share).fit(orders).freqItemsets
    found = sets.filter((F.size("items") >= 2) & (F.col("freq") >= minimo))
    return found.select(F.sort_array("items").alias("partes"), F.col("freq").alias("pedidos"), (F.col("freq") / F.lit(total)).alias("soporte"))


def parts_billed_together_job(spark: SparkSession, root: str) -> DataFrame:
    return parts_billed_together(read_table(spark, root, "doc_headers"), read_table(spark, root, "doc_lines"))
