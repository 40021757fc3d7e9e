"""What a document's header said at an earlier time.

Headers are extracted again whenever they change, so every row of the extract is one
version of a document, valid from its ``fecha_modificacion`` until the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postventa.operators.ordered import in_chunks, last_known
from postventa.operators.versions import unique_lines
from postventa.sources import read_table

HEADER_VALUES = ["anulada", "id_cot_bodega", "total_total", "fecha_cambio_status_final"]


def lines_with_header_in_force(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Each document line with the version of its header that applied when it was posted.

    That is the latest version up to the line's time. A line posted before the first
    version gets that one and is marked ``anticipada``. Lines without a header stay, with
    nulls. Versions and lines are put in one order by document and time, and each line
    takes the version last seen, so a document with many of both needs no pairs.
    """
    version = F.struct(F.col("fecha_modificacion").alias("version"), *HEADER_VALUES)
    versions = headers.filter(F.col("id").isNotNull() & F.col("fecha_modificacion").isNotNull()).select(
        F.col("id").alias("id_cot_cotizacion"), F.col("fecha_modificacion").alias("momento"), F.lit(None).cast("bigint").alias("id"), version.alias("vigente")
    )
    posted = unique_lines(lines.select("id", "id_cot_cotizacion", "fecha_tran")).select(
        "id_cot_cotizacion", F.col("fecha_tran").alias("momento"), "id", F.lit(None).cast(versions.schema["vigente"].dataType).alias("vigente")
    )
    # Nulls come first, so a version precedes the lines posted at the same moment.
    document, along = ["id_cot_cotizacion"], ["momento", "id"]
    known = last_known(in_chunks(versions.unionByName(posted), document, along), document, along, "vigente").filter(F.col("id").isNotNull())
    first = versions.groupBy("id_cot_cotizacion").agg(F.min_by("vigente", "momento").alias("primera"))
    joined = known.join(first, "id_cot_cotizacion", "left").withColumn("usada", F.coalesce("vigente", "primera"))
    early = F.when(F.col("usada").isNotNull(), F.col("vigente").isNull())
    return joined.select(
        "id", "id_cot_cotizacion", F.col("momento").alias("fecha_tran"), "usada.version", early.alias("anticipada"), *(f"usada.{c}" for c in HEADER_VALUES)
    )


def lines_with_header_in_force_job(spark: SparkSession, root: str) -> DataFrame:
    return lines_with_header_in_force(read_table(spark, root, "doc_headers"), read_table(spark, root, "doc_lines"))
