"""Settling open invoices with open credit notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postventa.operators.documents import CREDIT_NOTE, INVOICE
from postventa.operators.ordered import in_chunks, last_known, running_total
from postventa.plans.documents import valid_billing_headers
from postventa.sources import read_table

BALANCE = "decimal(17,4)"
TOTAL = "decimal(38,4)"


def credit_allocation(headers: DataFrame) -> DataFrame:
    """Which of a payer's open invoices its open credit notes settle, oldest first.

    Credits and invoices are each laid end to end, by date and then id, along the payer's
    running totals. A credit settles the invoices that it lies beside, by the length of
    the overlap. Each overlap begins where one of the two begins, so going through
    the beginnings in order finds them all without comparing documents in pairs.
    """
    paid = F.coalesce(F.col("valor_aplicado"), F.lit(0))
    balance = (F.col("total_total") - paid).cast(BALANCE)
    amount = F.when(F.col("sw") == CREDIT_NOTE, F.abs(balance)).otherwise(balance)
    documents = valid_billing_headers(headers).select(F.col("id_cot_cliente").alias("id_cliente"), "sw", "fecha", "id", amount.alias("importe"))
    kind, by_age = ["id_cliente", "sw"], ["fecha", "id"]
    placed = running_total(in_chunks(documents.filter("importe > 0"), kind, by_age), kind, by_age, "importe", "hasta")
    begin = (F.col("hasta") - F.col("importe")).cast(TOTAL)

    def only(sw: int):
        return F.when(F.col("sw") == sw, F.struct("id", F.col("hasta").cast(TOTAL).alias("hasta")))

    payer, along = ["id_cliente"], ["desde", "sw"]
    beginnings = placed.select("id_cliente", begin.alias("desde"), "sw", only(CREDIT_NOTE).alias("nota"), only(INVOICE).alias("factura"))
    # A payer without open documents of both kinds has nothing to settle.
    both = placed.groupBy("id_cliente").agg(F.min("sw").alias("a"), F.max("sw").alias("b")).filter("a != b")
    chunked = in_chunks(beginnings.join(both.select("id_cliente"), "id_cliente", "left_semi"), payer, along)
    beside = last_known(last_known(chunked, payer, along, "nota"), payer, along, "factura")
    applied = (F.least("nota.hasta", "factura.hasta") - F.col("desde")).cast(BALANCE)
    settled = beside.filter(F.col("nota").isNotNull() & F.col("factura").isNotNull()).withColumn("aplicado", applied)
    return settled.filter("aplicado > 0").select("id_cliente", F.col("nota.id").alias("id_nota"), F.col("factura.id").alias("id_factura"), "aplicado")


def credit_allocation_job(spark: SparkSession, root: str) -> DataFrame:
    return credit_allocation(read_table(spark, root, "doc_headers"))
