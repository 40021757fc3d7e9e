"""Structured Streaming versions of the feed aggregations and of the header merge.

Each stream reads Parquet files as they land in a folder, aggregates with
Spark's state store, and writes every micro-batch through ``foreachBatch`` into
a folder partitioned by batch id. A batch that is replayed after a failure
overwrites its own partition, so the output is exactly-once; the stream's
checkpoint records which files were processed, so a restart neither loses nor
repeats a file. The current result is the latest row per key across batches.

* Daily parts sales keep one state row per zone and sale day. Late rows (even
  far beyond the usual 60 days) still update their day, so there is no
  watermark; the state grows with the calendar, not with the sales.
* Net workshop orders drop replayed movements with streaming deduplication on
  (order, movement); rows may arrive in any order, so that state has no
  watermark and grows with the number of distinct movements.
* Header versions are reduced to the latest per id inside each batch and
  logged. Every run ends by merging the new batches into the stored table of
  current versions, which does not depend on how rows were split into batches,
  their order, or replays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postventa.functions import normalized_code
from postventa.operators.versions import latest_per_key
from postventa.sources.tables import SCHEMAS

BATCH_COLUMN = "lote"


def read_landing(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` with ``table``'s declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def daily_parts_sales(feed: DataFrame) -> DataFrame:
    """Per zone and sale day: lines, net and returns (negative net), updated as
    late rows arrive. Works on a stream or a table.

    No row is ever dropped for lateness, so there is no watermark: the state
    holds one small row per zone and sale day, which grows with the calendar,
    not with the number of sales.
    """
    out = feed.groupBy(normalized_code("zona").alias("zona_norm"), F.to_date("fecha").alias("dia")).agg(
        F.count(F.lit(1)).alias("lineas"),
        F.sum("neto").alias("neto"),
        F.sum(F.when(F.col("neto") < 0, F.col("neto")).otherwise(F.lit(0))).alias("devoluciones"),
    )
    return out.select(
        "zona_norm",
        "dia",
        "lineas",
        F.col("neto").cast("decimal(26,4)").alias("neto"),
        F.col("devoluciones").cast("decimal(26,4)").alias("devoluciones"),
    )


def daily_net_orders(feed: DataFrame) -> DataFrame:
    """Per zone and day: distinct orders opened, cancelled, and the net. Replayed
    (order, movement) rows count once. Works on a stream or a table."""
    moves = feed.dropDuplicates(["nro_orden", "sw"])
    out = moves.groupBy(normalized_code("zona").alias("zona_norm"), F.to_date("fecha").alias("dia")).agg(
        F.count(F.when(F.col("sw") == 1, 1)).alias("aperturas"),
        F.count(F.when(F.col("sw") == -1, 1)).alias("anulaciones"),
    )
    return out.withColumn("neto", F.col("aperturas") - F.col("anulaciones"))


def openings_with_cancellation(feed: DataFrame) -> DataFrame:
    """Each order's opening next to its cancellation, as far as they have arrived.

    Either may come first and the other much later, so both are kept per order and there
    is no watermark: the state holds one small row per order. An order whose opening
    hasn't arrived has a null ``apertura``. Works on a stream or a table."""
    opened = F.when(F.col("sw") == 1, F.struct("fecha", "zona", "tipo_orden"))
    orders = feed.groupBy("nro_orden").agg(F.min(opened).alias("o"), F.min(F.when(F.col("sw") == -1, F.col("fecha"))).alias("anulacion"))
    return orders.select(
        "nro_orden",
        "o.zona",
        "o.tipo_orden",
        F.col("o.fecha").alias("apertura"),
        "anulacion",
        F.datediff("anulacion", "o.fecha").alias("dias"),
    )


def log_batches(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(target)
        )

    return write


def start_to_log(
    updates: DataFrame, checkpoint: str, target: str, available_now: bool = True, output_mode: str = "update"
) -> StreamingQuery:
    """Run a streaming aggregation, logging each micro-batch's updated rows under
    ``target`` partitioned by batch id. ``available_now`` processes what has
    landed and stops; otherwise the query keeps running."""
    writer = (
        updates.writeStream.outputMode(output_mode)
        .foreachBatch(log_batches(target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """Current result of a logged stream: per key, the row of the latest batch."""
    logged = spark.read.parquet(target)
    return latest_per_key(logged, list(keys), BATCH_COLUMN).drop(BATCH_COLUMN)


# --- header versions -----------------------------------------------------------

HEADER_VERSION_COLUMNS = ["id", "sw", "anulada", "fecha", "fecha_cambio_status_final", "fecha_modificacion"]


def _merge_headers(target: str, rejects: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        usable = F.col("id").isNotNull() & F.col("fecha_modificacion").isNotNull()
        accepted = latest_per_key(batch.filter(usable), ["id"], "fecha_modificacion")
        for df, where in ((accepted, target), (batch.filter(~usable), rejects)):
            (
                df.withColumn(BATCH_COLUMN, F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH_COLUMN)
                .parquet(where)
            )

    return merge


def start_header_merge(versions: DataFrame, checkpoint: str, target: str, available_now: bool = True) -> StreamingQuery:
    """Merge arriving header versions by id: per batch, rows without id or
    version time go to ``target + '_rechazos'``; the others, reduced to the
    latest per id, are logged under ``target``."""
    writer = (
        versions.writeStream.foreachBatch(_merge_headers(target, target + "_rechazos"))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


SNAPSHOT_COLUMN = "hasta_lote"


def merge_headers(versions: DataFrame, checkpoint: str, target: str) -> DataFrame:
    """Merge the header versions that have landed and return the merged table as
    stored: one row per id, its latest version. A run without new files changes
    nothing."""
    spark = versions.sparkSession
    start_header_merge(versions, checkpoint, target).awaitTermination()
    snapshots = target + "_vigentes"
    upto = compact_headers(spark, target, snapshots)
    if upto is None:
        return spark.createDataFrame([], SCHEMAS["doc_headers"]).select(*HEADER_VERSION_COLUMNS)
    return _numbered(spark, snapshots, SNAPSHOT_COLUMN).filter(F.col(SNAPSHOT_COLUMN) == upto).select(*HEADER_VERSION_COLUMNS)


def compact_headers(spark: SparkSession, target: str, snapshots: str) -> int | None:
    """Fold the logged batches into a snapshot of the current versions, stored
    under ``snapshots`` in a new partition named by the last batch it covers
    (earlier snapshots and the log stay as they are). It starts from the newest
    snapshot, so only the batches after that are read from the log. Returns the last
    batch covered, or None if nothing was logged."""
    last = _last_number(spark, target, BATCH_COLUMN)
    if last is None or last == _last_number(spark, snapshots, SNAPSHOT_COLUMN):
        return last
    rows = _current_versions(spark, target, snapshots).filter(F.col(BATCH_COLUMN) <= last)
    (
        latest_per_key(rows, ["id"], "fecha_modificacion")
        .drop(BATCH_COLUMN)
        .withColumn(SNAPSHOT_COLUMN, F.lit(last))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_COLUMN)
        .parquet(snapshots)
    )
    return last


def _numbered(spark: SparkSession, folder: str, number: str) -> DataFrame:
    """Header versions stored in partitions by ``number``."""
    return spark.read.schema(f"{SCHEMAS['doc_headers']}, {number} BIGINT").parquet(folder)


def _last_number(spark: SparkSession, folder: str, number: str) -> int | None:
    try:
        stored = _numbered(spark, folder, number)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # nothing written yet
    return stored.agg(F.max(number)).first()[0]


def _current_versions(spark: SparkSession, target: str, snapshots: str | None) -> DataFrame:
    """Candidate rows of the current table: the newest snapshot (as batch -1)
    and the logged batches after it."""
    logged = _numbered(spark, target, BATCH_COLUMN)
    upto = _last_number(spark, snapshots, SNAPSHOT_COLUMN) if snapshots else None
    if upto is None:
        return logged
    newest = _numbered(spark, snapshots, SNAPSHOT_COLUMN).filter(F.col(SNAPSHOT_COLUMN) == upto).drop(SNAPSHOT_COLUMN)
    return newest.withColumn(BATCH_COLUMN, F.lit(-1)).unionByName(logged.filter(F.col(BATCH_COLUMN) > upto))


def current_headers_table(spark: SparkSession, target: str, snapshots: str | None = None) -> DataFrame:
    """The latest version of every id while a stream keeps running: from the newest
    snapshot (if any) and the batches logged since."""
    rows = _current_versions(spark, target, snapshots)
    return latest_per_key(rows, ["id"], "fecha_modificacion").select(*HEADER_VERSION_COLUMNS)
