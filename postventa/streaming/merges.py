"""Tables kept current from the documents that changed, batch by batch.

Header versions arrive in batches of any size and order, possibly again. Each batch
stores what it changes in a partition of its own, named by its number, and looks up
earlier batches only for the documents it holds. A batch that runs again after a failure
reads the same earlier batches and replaces its own partition, so a restart neither
loses nor repeats one. The current table is what the latest batch says about each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postventa.functions import month_start
from postventa.operators.documents import CREDIT_NOTE, INVOICE, is_valid_billing
from postventa.operators.versions import latest_per_key
from postventa.streaming.feeds import BATCH_COLUMN, log_batches

VERSION = ["id", "fecha_modificacion"]
BILLED = ["id_cot_bodega", "mes"]
AMOUNTS = {"facturas": "bigint", "notas": "bigint", "neto": "decimal(27,4)"}
BILLING = "id_cot_bodega BIGINT, mes DATE, facturas BIGINT, notas BIGINT, neto DECIMAL(27,4)"
SHARES = f"id BIGINT, fecha_modificacion TIMESTAMP_NTZ, {BILLING}"

VALUES = ["anulada", "fecha_cambio_status_final", "total_total", "id_cot_bodega"]
STATES = "anulada INT, fecha_cambio_status_final TIMESTAMP_NTZ, total_total DECIMAL(16,4), id_cot_bodega BIGINT"
VERSIONS = f"id BIGINT, fecha_modificacion TIMESTAMP_NTZ, {STATES}"
PERIODS = f"id BIGINT, desde TIMESTAMP_NTZ, hasta TIMESTAMP_NTZ, {STATES}, versiones BIGINT"


def _logged(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    """Rows stored by all batches so far, with the number of their batch."""
    schema = f"{columns}, {BATCH_COLUMN} BIGINT"
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing written yet


def _apply_batches(versions: DataFrame, checkpoint: str, apply: Callable[[DataFrame, int], None]) -> None:
    """Run ``apply`` on every batch of usable versions that has landed since the last run."""
    usable = versions.filter(F.col("id").isNotNull() & F.col("fecha_modificacion").isNotNull())
    writer = usable.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def _latest_batch(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows that the latest batch with a key stored for it."""
    newest = F.max(BATCH_COLUMN).over(Window.partitionBy(*keys))
    return rows.withColumn("__newest", newest).filter(F.col(BATCH_COLUMN) == F.col("__newest")).drop("__newest", BATCH_COLUMN)


# --- monthly billing -------------------------------------------------------------


def billing_shares(headers: DataFrame) -> DataFrame:
    """What each header version adds to its branch and month; nothing if it doesn't count."""

    def counted(value: Column, name: str) -> Column:
        return F.when(is_valid_billing(), value).otherwise(0).cast(AMOUNTS[name]).alias(name)

    net = F.col("sw") * F.abs(F.coalesce("total_total", F.lit(0)))
    return headers.select(
        *VERSION,
        "id_cot_bodega",
        month_start("fecha").alias("mes"),
        counted((F.col("sw") == INVOICE).cast("int"), "facturas"),
        counted((F.col("sw") == CREDIT_NOTE).cast("int"), "notas"),
        counted(net, "neto"),
    )


def _sums() -> list[Column]:
    return [F.sum(name).cast(kind).alias(name) for name, kind in AMOUNTS.items()]


def merge_billing(versions: DataFrame, checkpoint: str, target: str) -> DataFrame:
    """Monthly billing per branch, kept under ``target``, after the versions that have landed.

    A document's newer version takes its earlier share out of the branch and month it
    was in and adds the new one; older versions and replays change nothing. Only rows
    that a changed document leaves or enters are stored anew."""
    spark, documents = versions.sparkSession, target + "_documentos"

    def apply(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        earlier = _logged(session, documents, SHARES).filter(F.col(BATCH_COLUMN) < number)
        arrived = billing_shares(latest_per_key(batch, ["id"], "fecha_modificacion"))
        known = earlier.join(arrived.select("id"), "id", "left_semi").groupBy("id").agg(F.max("fecha_modificacion").alias("__known"))
        newer = F.col("__known").isNull() | (F.col("fecha_modificacion") > F.col("__known"))
        log_batches(documents)(arrived.join(known, "id", "left").filter(newer).drop("__known"), number)

        entered = _logged(session, documents, SHARES).filter(F.col(BATCH_COLUMN) == number)
        replaced = latest_per_key(earlier.join(entered.select("id"), "id", "left_semi"), ["id"], "fecha_modificacion")
        left = replaced.select(*BILLED, *((-F.col(name)).alias(name) for name in AMOUNTS))
        change = entered.select(*BILLED, *AMOUNTS).unionByName(left).withColumn("__changed", F.lit(True))
        before = _latest_batch(_logged(session, target, BILLING).filter(F.col(BATCH_COLUMN) < number), BILLED)
        both = before.withColumn("__changed", F.lit(False)).unionByName(change)
        after = both.groupBy(*BILLED).agg(*_sums(), F.bool_or("__changed").alias("__changed"))
        log_batches(target)(after.filter("__changed").drop("__changed"), number)

    _apply_batches(versions, checkpoint, apply)
    return _latest_batch(_logged(spark, target, BILLING), BILLED).filter("facturas + notas > 0")


# --- document history ------------------------------------------------------------


def unchanged_periods(versions: DataFrame) -> DataFrame:
    """Periods in which a document's ``VALUES`` stayed the same, from all its versions.

    A document has few versions, so each one's are put in order in a window."""
    in_time = Window.partitionBy("id").orderBy("fecha_modificacion")
    values = F.struct(*VALUES)
    numbered = versions.select(
        "*",
        F.row_number().over(in_time).alias("__at"),
        F.count(F.lit(1)).over(Window.partitionBy("id")).alias("__all"),
        F.lag(values).over(in_time).eqNullSafe(values).alias("__same"),
    )
    begins = numbered.filter(~F.col("__same"))
    following = F.coalesce(F.lead("__at").over(in_time), F.col("__all") + 1)
    return begins.select(
        "id",
        F.col("fecha_modificacion").alias("desde"),
        F.lead("fecha_modificacion").over(in_time).alias("hasta"),
        *VALUES,
        (following - F.col("__at")).cast("bigint").alias("versiones"),
    )


def merge_history(versions: DataFrame, checkpoint: str, target: str) -> DataFrame:
    """History of every document, kept under ``target``, after the versions that have landed.

    One row per period from ``desde`` until ``hasta`` (null for the last). A version that
    arrives late can split a stored period or join two, so the periods of the documents
    with new versions are made anew from all their versions; others stay as stored."""
    spark, seen = versions.sparkSession, target + "_versiones"

    def apply(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        earlier = _logged(session, seen, VERSIONS).filter(F.col(BATCH_COLUMN) < number)
        arrived = batch.select(*VERSION, *VALUES).dropDuplicates(VERSION)
        log_batches(seen)(arrived.join(earlier.select(*VERSION), VERSION, "left_anti"), number)

        known = _logged(session, seen, VERSIONS).filter(F.col(BATCH_COLUMN) <= number)
        changed = _logged(session, seen, VERSIONS).filter(F.col(BATCH_COLUMN) == number).select("id")
        log_batches(target)(unchanged_periods(known.drop(BATCH_COLUMN).join(changed, "id", "left_semi")), number)

    _apply_batches(versions, checkpoint, apply)
    return _latest_batch(_logged(spark, target, PERIODS), ["id"])
