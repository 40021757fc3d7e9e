"""Parts-sales and workshop-volume matrix reports.

Two feeds drive them: ``parts_feed`` (one row per sold parts line, with zone,
business line, original/alternative, brand, channel and net amount) and
``workshop_feed`` (order openings, +1, and cancellations, -1, with zone, order
type, vehicle line and make). The matrices are long frames with a
``grouping_id`` (see :mod:`postventa.operators.matrix`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postventa.functions import money_text, month_start, normalized_code, on_days
from postventa.operators.matrix import (
    matrix_drill,
    matrix_order,
    matrix_pivot,
    matrix_totals,
)
from postventa.operators.versions import unique_by
from postventa.session import output_location
from postventa.sources import read_table
from postventa.sources.sinks import replace_partitions

# Zone labels the reports accept.
ZONES = ("Zona 1", "Zona 2", "Zona 3")
# Sales channels shown as columns of the wide parts matrix, and their column names.
CHANNELS = ("ASEGURADORAS", "E-COMMERCE", "MAYOREO", "MOSTRADOR", "TALLER")
CHANNEL_COLUMNS = ("aseguradoras", "e_commerce", "mayoreo", "mostrador", "taller")

PARTS_ROWS = ("linea_negocio", "original_alt", "marca")
PARTS_COLUMN = "canal"
WORKSHOP_ROWS = ("tipo_orden", "linea_vh")
WORKSHOP_COLUMN = "marca_vh"

DEFAULT_AS_OF = dt.date(2023, 6, 15)
DEFAULT_START = dt.date(2021, 1, 1)
DEFAULT_END = dt.date(2023, 12, 31)

MONEY_SUM = "decimal(26,4)"


def _check_zones(zones: Sequence[str]) -> list[str]:
    zones = [zones] if isinstance(zones, str) else list(zones)
    if not zones:
        raise ValueError("at least one zone is required")
    return [z.rstrip().upper() for z in zones]


def in_zones(zones: Sequence[str]):
    """Zone filter comparing labels without case and trailing blanks."""
    return normalized_code("zona").isin(_check_zones(zones))


def month_bounds(as_of: dt.date | None) -> tuple[dt.date, dt.date]:
    """First and last day of ``as_of``'s calendar month, the present one unless given."""
    first = (as_of or dt.date.today()).replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


# --- parts matrix -----------------------------------------------------------


def parts_sales_by_channel(feed: DataFrame, zones: Sequence[str] = ZONES) -> DataFrame:
    """Net parts sales by business line > original/alternative > brand, across
    channel, with every subtotal and the grand total, for the given zones."""
    rows = feed.filter(in_zones(zones))
    out = matrix_totals(rows, PARTS_ROWS, PARTS_COLUMN, "neto", "neto")
    return out.withColumn("neto", F.col("neto").cast(MONEY_SUM))


def parts_matrix_pivot(feed: DataFrame, zones: Sequence[str] = ZONES) -> DataFrame:
    """Parts matrix as a wide table: one column per listed channel plus the total."""
    rows = feed.filter(in_zones(zones))
    out = matrix_pivot(rows, PARTS_ROWS, PARTS_COLUMN, "neto", CHANNELS, CHANNEL_COLUMNS)
    for c in (*CHANNEL_COLUMNS, "total"):
        out = out.withColumn(c, F.col(c).cast(MONEY_SUM))
    return out


def parts_matrix_order(feed: DataFrame, zones: Sequence[str] = ZONES) -> DataFrame:
    """Display position of every row group of the parts matrix."""
    groups = parts_matrix_pivot(feed, zones).select("nivel", *PARTS_ROWS)
    return matrix_order(groups, PARTS_ROWS).select("pos", "nivel", *PARTS_ROWS)


def parts_matrix_drill(
    feed: DataFrame,
    zones: Sequence[str] = ZONES,
    depth: int = 2,
    path: Sequence[str | None] = (),
) -> DataFrame:
    """Parts matrix expanded to ``depth`` row levels, optionally under one parent."""
    long = parts_sales_by_channel(feed, zones)
    return matrix_drill(long, PARTS_ROWS, depth, path).select(
        "grouping_id", "profundidad", *PARTS_ROWS, PARTS_COLUMN, "neto"
    )


def parts_matrix_display(feed: DataFrame, zones: Sequence[str] = ZONES) -> DataFrame:
    """Parts matrix with the amount as display text ('1,234,567.13')."""
    long = parts_sales_by_channel(feed, zones)
    return long.select(
        "grouping_id", *PARTS_ROWS, PARTS_COLUMN, money_text("neto").alias("neto_texto")
    )


def parts_monthly_matrices(feed: DataFrame, zones: Sequence[str] = ZONES) -> DataFrame:
    """The parts matrix of every month and zone, in one grouping-sets pass.

    ``periodo`` and ``zona`` lead every grouping set, so the ``grouping_id`` of
    the matrix columns keeps the values of the single-zone report."""
    labels = {z.rstrip().upper(): z for z in zones}
    label = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    rows = (
        feed.filter(in_zones(zones))
        .withColumn("periodo", month_start("fecha"))
        .withColumn("zona", label[normalized_code("zona")])
    )
    dims = ["periodo", "zona", *PARTS_ROWS, PARTS_COLUMN]
    cells = rows.groupBy(*dims).agg(F.sum("neto").alias("neto"))
    sets = []
    for k in range(len(PARTS_ROWS), -1, -1):
        prefix = ["periodo", "zona", *PARTS_ROWS[:k]]
        sets.append([F.col(c) for c in prefix + [PARTS_COLUMN]])
        sets.append([F.col(c) for c in prefix])
    return cells.groupingSets(sets, *[F.col(c) for c in dims]).agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("neto").cast(MONEY_SUM).alias("neto"),
    ).select("periodo", "zona", "grouping_id", *PARTS_ROWS, PARTS_COLUMN, "neto")


def parts_returns_by_brand(feed: DataFrame) -> DataFrame:
    """Sales, returns and return rate per normalised brand and channel."""
    rows = feed.filter(F.col("neto").isNotNull()).withColumn(
        "marca_norm", F.upper(F.trim(F.col("marca")))
    )
    out = rows.groupBy("marca_norm", "canal").agg(
        F.sum(F.when(F.col("neto") > 0, F.col("neto")).otherwise(F.lit(0))).alias("ventas"),
        (-F.sum(F.when(F.col("neto") < 0, F.col("neto")).otherwise(F.lit(0)))).alias("devoluciones"),
    )
    return out.select(
        "marca_norm",
        "canal",
        F.col("ventas").cast(MONEY_SUM).alias("ventas"),
        F.col("devoluciones").cast(MONEY_SUM).alias("devoluciones"),
        F.when(F.col("ventas") != 0, F.col("devoluciones").cast("double") / F.col("ventas").cast("double")).alias("tasa"),
    )


def parts_feed_late_audit(feed: DataFrame, late_hours: int = 48) -> DataFrame:
    """Rows registered more than ``late_hours`` after the sale, per zone and month."""
    delay = F.timestamp_diff("MICROSECOND", F.col("fecha"), F.col("registrado"))
    late = delay > F.lit(late_hours * 3600 * 1_000_000)
    rows = feed.select(
        normalized_code("zona").alias("zona_norm"),
        month_start("fecha").alias("mes"),
        "neto",
        late.alias("late"),
        F.timestamp_diff("HOUR", F.col("fecha"), F.col("registrado")).alias("delay_hours"),
    )
    return rows.groupBy("zona_norm", "mes").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count(F.when(F.col("late"), 1)).alias("tardias"),
        F.sum(F.when(F.col("late"), F.col("neto"))).cast(MONEY_SUM).alias("neto_tardio"),
        F.max(F.when(F.col("late"), F.col("delay_hours"))).alias("retraso_max_horas"),
    )


def parts_channel_mix(feed: DataFrame) -> DataFrame:
    """Per zone and month of sale: net sales of each channel and its share of the
    zone's month (null when that total is 0 or null). The total per zone and
    month is a second, small aggregation joined back, not a window over the
    month's rows."""
    rows = feed.select(normalized_code("zona").alias("zona_norm"), month_start("fecha").alias("mes"), "canal", "neto")
    cells = rows.groupBy("zona_norm", "mes", "canal").agg(F.sum("neto").alias("neto"))
    totals = cells.groupBy("zona_norm", "mes").agg(F.sum("neto").alias("__total"))
    joined = cells.join(totals, ["zona_norm", "mes"])
    share = F.when(F.col("__total") != 0, F.col("neto").cast("double") / F.col("__total").cast("double"))
    return joined.select(
        "zona_norm", "mes", "canal", F.col("neto").cast(MONEY_SUM).alias("neto"), share.alias("participacion")
    )


# --- workshop matrices ------------------------------------------------------


def _workshop_matrix(rows: DataFrame, name: str) -> DataFrame:
    moves = unique_by(rows, ["nro_orden", "sw"])
    out = matrix_totals(moves, WORKSHOP_ROWS, WORKSHOP_COLUMN, F.col("sw").cast("bigint"), name)
    return out.select("grouping_id", *WORKSHOP_ROWS, WORKSHOP_COLUMN, F.col(name).cast("bigint"))


def workshop_units(feed: DataFrame, zone: str = ZONES[0], as_of: dt.date | None = None) -> DataFrame:
    """Workshop units (openings less cancellations) of ``as_of``'s month for one zone,
    by order type > vehicle line, across make, with all subtotals."""
    first, last = month_bounds(as_of)
    rows = feed.filter(in_zones([zone]) & on_days("fecha", first, last))
    return _workshop_matrix(rows, "unidades")


def workshop_net_orders(
    feed: DataFrame,
    zone: str = ZONES[0],
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Net workshop orders (sum of the +1/-1 movements) for one zone and a date range."""
    if end < start:
        raise ValueError("end is before start")
    rows = feed.filter(in_zones([zone]) & on_days("fecha", start, end))
    return _workshop_matrix(rows, "sw_total")


def workshop_units_daily(feed: DataFrame) -> DataFrame:
    """Daily units per zone, order type, vehicle line and make: the grain the unit
    reports add up."""
    moves = unique_by(feed, ["nro_orden", "sw"])
    return moves.groupBy(
        normalized_code("zona").alias("zona_norm"),
        F.to_date("fecha").alias("dia"),
        "tipo_orden",
        "linea_vh",
        "marca_vh",
    ).agg(F.sum(F.col("sw").cast("bigint")).alias("unidades"))


def workshop_cancellation_rate(feed: DataFrame) -> DataFrame:
    """Per zone, month and order type: orders opened, orders cancelled and the
    cancellation rate (null without openings). Replayed movements count once."""
    moves = unique_by(feed, ["nro_orden", "sw"])
    out = moves.groupBy(normalized_code("zona").alias("zona_norm"), month_start("fecha").alias("mes"), "tipo_orden").agg(
        F.count(F.when(F.col("sw") == 1, 1)).alias("aperturas"),
        F.count(F.when(F.col("sw") == -1, 1)).alias("anulaciones"),
    )
    rate = F.when(F.col("aperturas") > 0, F.col("anulaciones") / F.col("aperturas"))
    return out.withColumn("tasa", rate)


# --- stacked reports --------------------------------------------------------

_STACK = ["section", "grouping_id", "r1", "r2", "r3", "col", "valor"]


def _parts_section(long: DataFrame) -> DataFrame:
    return long.select(
        F.lit("parts").alias("section"),
        "grouping_id",
        F.col("linea_negocio").alias("r1"),
        F.col("original_alt").alias("r2"),
        F.col("marca").alias("r3"),
        F.col("canal").alias("col"),
        F.col("neto").cast(MONEY_SUM).alias("valor"),
    )


def _workshop_section(long: DataFrame, measure: str) -> DataFrame:
    return long.select(
        F.lit("workshop").alias("section"),
        "grouping_id",
        F.col("tipo_orden").alias("r1"),
        F.col("linea_vh").alias("r2"),
        F.lit(None).cast("string").alias("r3"),
        F.col("marca_vh").alias("col"),
        F.col(measure).cast(MONEY_SUM).alias("valor"),
    )


def aftersales_daily(
    parts: DataFrame, workshop: DataFrame, zone: str = ZONES[0], as_of: dt.date | None = None
) -> DataFrame:
    """The month's parts matrix and workshop-units matrix for one zone, stacked,
    each row headed by the month's first and last day."""
    first, last = month_bounds(as_of)
    parts_long = parts_sales_by_channel(parts.filter(on_days("fecha", first, last)), [zone])
    units = workshop_units(workshop, zone, as_of)
    stacked = _parts_section(parts_long).unionByName(_workshop_section(units, "unidades"))
    return stacked.select(*_STACK, F.lit(first).alias("mes_inicio"), F.lit(last).alias("mes_fin"))


def aftersales_by_range(
    parts: DataFrame,
    workshop: DataFrame,
    zone: str = ZONES[0],
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Parts matrix and net-workshop-orders matrix for one zone and a date range, stacked."""
    parts_long = parts_sales_by_channel(parts.filter(on_days("fecha", start, end)), [zone])
    orders = workshop_net_orders(workshop, zone, start, end)
    stacked = _parts_section(parts_long).unionByName(_workshop_section(orders, "sw_total"))
    return stacked.select(*_STACK, F.lit(start).alias("fecha_inicio"), F.lit(end).alias("fecha_fin"))


# --- jobs over the tables under a root folder -------------------------------


def parts_sales_by_channel_job(spark: SparkSession, root: str, zones: Sequence[str] = ZONES) -> DataFrame:
    return parts_sales_by_channel(read_table(spark, root, "parts_feed"), zones)


def parts_matrix_pivot_job(spark: SparkSession, root: str, zones: Sequence[str] = ZONES) -> DataFrame:
    return parts_matrix_pivot(read_table(spark, root, "parts_feed"), zones)


def parts_matrix_order_job(spark: SparkSession, root: str, zones: Sequence[str] = ZONES) -> DataFrame:
    return parts_matrix_order(read_table(spark, root, "parts_feed"), zones)


def parts_matrix_drill_job(
    spark: SparkSession,
    root: str,
    zones: Sequence[str] = ZONES,
    depth: int = 2,
    path: Sequence[str | None] = (),
) -> DataFrame:
    return parts_matrix_drill(read_table(spark, root, "parts_feed"), zones, depth, path)


def parts_matrix_display_job(spark: SparkSession, root: str, zones: Sequence[str] = ZONES) -> DataFrame:
    return parts_matrix_display(read_table(spark, root, "parts_feed"), zones)


def parts_returns_by_brand_job(spark: SparkSession, root: str) -> DataFrame:
    return parts_returns_by_brand(read_table(spark, root, "parts_feed"))


def parts_feed_late_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return parts_feed_late_audit(read_table(spark, root, "parts_feed"))


def parts_monthly_snapshot_job(
    spark: SparkSession,
    root: str,
    location: str | None = None,
    months: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Store the parts matrix of every month and zone, partitioned by month.

    With ``months`` only those months are recomputed and their partitions
    replaced; other stored months stay as they are. Returns the rows this load
    stored (the partitions it replaced)."""
    feed = read_table(spark, root, "parts_feed")
    if months:
        cond = None
        for m in months:
            first, last = month_bounds(m)
            part = on_days("fecha", first, last)
            cond = part if cond is None else cond | part
        feed = feed.filter(cond)
    target = output_location(spark, "parts_monthly_snapshot", location)
    stored = replace_partitions(
        parts_monthly_matrices(feed), target, ["periodo"], {(m.replace(day=1),) for m in months or ()}
    )
    return stored.select("periodo", "zona", "grouping_id", *PARTS_ROWS, PARTS_COLUMN, "neto")


def parts_channel_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return parts_channel_mix(read_table(spark, root, "parts_feed"))


def workshop_cancellation_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return workshop_cancellation_rate(read_table(spark, root, "workshop_feed"))


def workshop_units_job(
    spark: SparkSession, root: str, zone: str = ZONES[0], as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    return workshop_units(read_table(spark, root, "workshop_feed"), zone, as_of)


def workshop_net_orders_job(
    spark: SparkSession,
    root: str,
    zone: str = ZONES[0],
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    return workshop_net_orders(read_table(spark, root, "workshop_feed"), zone, start, end)


def workshop_units_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return workshop_units_daily(read_table(spark, root, "workshop_feed"))


def aftersales_daily_job(
    spark: SparkSession, root: str, zone: str = ZONES[0], as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    return aftersales_daily(
        read_table(spark, root, "parts_feed"), read_table(spark, root, "workshop_feed"), zone, as_of
    )


def aftersales_by_range_job(
    spark: SparkSession,
    root: str,
    zone: str = ZONES[0],
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    return aftersales_by_range(
        read_table(spark, root, "parts_feed"),
        read_table(spark, root, "workshop_feed"),
        zone,
        start,
        end,
    )
