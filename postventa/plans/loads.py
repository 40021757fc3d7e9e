"""Loads of the change-capture header extract into a current-document table.

Rows that cannot be placed (no id, no version time, unknown document class)
go to a quarantine table with the reason, next to the current table, instead
of being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postventa.operators.versions import latest_per_key
from postventa.session import output_location
from postventa.sources import read_table
from postventa.sources.sinks import read_written, write_table

# Document classes the header table may hold: work order, sub-order, invoice,
# credit note and the two rare other classes.
KNOWN_CLASSES = (46, 2, 1, -1, 12, 47)


def quarantine_reason() -> F.Column:
    """Why a header version cannot be loaded, or null when it can."""
    return (
        F.when(F.col("id").isNull(), F.lit("id nulo"))
        .when(F.col("fecha_modificacion").isNull(), F.lit("fecha_modificacion nula"))
        .when(F.col("sw").isNull() | ~F.col("sw").isin(*KNOWN_CLASSES), F.lit("sw desconocido"))
    )


def split_headers(headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current version of every usable document, unusable rows with ``motivo``)."""
    tagged = headers.withColumn("motivo", quarantine_reason())
    usable = tagged.filter(F.col("motivo").isNull()).drop("motivo")
    current = latest_per_key(usable, ["id"], "fecha_modificacion")
    return current, tagged.filter(F.col("motivo").isNotNull())


def doc_headers_current_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write the current-header table and its quarantine; return the table as stored."""
    headers = read_table(spark, root, "doc_headers")
    current, rejected = split_headers(headers)
    target = output_location(spark, "doc_headers_current", location)
    write_table(current, target)
    write_table(rejected, target + "_cuarentena")
    return read_written(spark, target).select(*headers.columns)
