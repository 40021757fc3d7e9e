"""Workshop staff reports from the month-end HR snapshot: the roster at one
closing with conformed ids, branch-code conformance, headcount over time, the
partitioned snapshot load and monthly turnover.

Code tables here (companies, zones, brands, branches) are a handful of values;
they are applied as ``CASE`` expressions inside the scan's projection, not as
joins, so no shuffle or broadcast is needed for them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postventa.functions import month_start, ntz_literal, to_integer
from postventa.operators.versions import unique_by
from postventa.plans.lines import labour_lines
from postventa.session import output_location
from postventa.sources import read_table
from postventa.sources.sinks import replace_partitions

DEFAULT_CUTOFF = dt.date(2023, 6, 30)

# Companies kept in the roster and how they conform: 1, 3 and 10 report as 1, 2 as 3.
ROSTER_COMPANIES = (1, 2, 3, 10)
COMPANY_IDS = {1: 1, 3: 1, 10: 1, 2: 3}
# Distribution line and business line of the workshop staff.
DISTRIBUTION_LINE = "T"
BUSINESS_LINE = 5
# Job categories of workshop technicians and support staff.
JOB_CATEGORIES = (
    "MECANICA / Tecnicos Internos",
    "COLISIÓN / Tecnicos Internos",
    "MECANICA / Soporte Administrativo Operativo",
    "COLISIÓN / Soporte Administrativo Operativo",
    "OTRAS MARCAS / Otras Marcas",
)
TECHNICIAN_CATEGORIES = JOB_CATEGORIES[:2]
# Zone labels to zone ids.
ZONE_IDS = {"ZONA 1": 1, "ZONA 2": 2, "ZONA 3": 3}
# Brand names to brand ids; any other brand reports as 1.
BRAND_IDS = {"CHEVROLET": 1, "GAC": 2, "VOLKSWAGEN": 3}
DEFAULT_BRAND_ID = 1
# HR branch code (as a number) to the sales system's branch id.
BRANCH_IDS = {
    1: 1217, 2: 1238, 3: 1227, 4: 1232, 7: 1222, 24: 1183, 108: 1183, 27: 1203, 100: 1203,
    57: 1159, 59: 1161, 99: 1188, 101: 1198, 103: 1198, 104: 1208, 113: 1243, 114: 1302,
    115: 1303, 116: 1212,
}

STAFF_KEY = ["cod_mf", "fecha_cierre"]


def recode(col: Column, mapping: dict, default=None) -> Column:
    """Many-to-one recoding of ``col`` through ``mapping`` as one CASE expression."""
    expr = None
    for key, value in mapping.items():
        expr = (F.when(col == F.lit(key), F.lit(value)) if expr is None else expr.when(col == F.lit(key), F.lit(value)))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def conformed_branch(sucursal: str | Column = "sucursal") -> Column:
    """Sales-system branch id of an HR branch code ('007' and '7' alike)."""
    col = F.col(sucursal) if isinstance(sucursal, str) else sucursal
    return recode(to_integer(col), BRANCH_IDS).cast("int")


def conformed_zone(zona: str) -> Column:
    """Zone id of a zone label in any case, null for other labels."""
    return recode(F.upper(F.trim(zona)), ZONE_IDS).cast("int")


def roster_rows(staff: DataFrame) -> DataFrame:
    """Roster columns of every workshop employee row of every closing (no closing
    filter yet), exact repeats removed."""
    categories = [c.upper() for c in JOB_CATEGORIES]
    kept = staff.filter(
        F.col("cod_emp").isin(*ROSTER_COMPANIES)
        & (F.upper(F.trim("u_linea_dist")) == DISTRIBUTION_LINE)
        & (to_integer("u_linea_negocio") == BUSINESS_LINE)
        & F.col("u_departamento").isNotNull()
        & F.upper(F.trim("desc_fco")).isin(*categories)
    )
    kept = unique_by(kept, STAFF_KEY)
    return kept.select(
        F.col("cod_mf").alias("codigo_tecnico"),
        F.col("nom_mf").alias("nombre"),
        F.col("numero_doc").alias("nit"),
        F.col("fec_ing_mf").alias("fecha_ingreso"),
        "fecha_cierre",
        recode(F.col("cod_emp"), COMPANY_IDS).cast("int").alias("id_empresa"),
        F.col("nom_emp").alias("empresa"),
        conformed_zone("zona").alias("id_zona"),
        "zona",
        recode(F.upper(F.trim("u_marca")), BRAND_IDS, DEFAULT_BRAND_ID).cast("int").alias("id_marca"),
        F.col("u_marca").alias("marca"),
        F.col("cod_pue").alias("puesto"),
        F.col("sucursal").alias("cod_sucursal"),
        "unidad_organizativa",
        "desc_fco",
        conformed_branch("sucursal").alias("id_bodega_homologado"),
    )


def workshop_roster(staff: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Workshop staff at the closing of ``cutoff`` (exactly midnight), with
    conformed company, zone, brand and branch ids."""
    closing = dt.datetime.combine(cutoff, dt.time())
    return roster_rows(staff.filter(F.col("fecha_cierre") == ntz_literal(closing)))


def conform_branch_codes(staff: DataFrame) -> DataFrame:
    """Every HR branch code found, its number and the sales system's branch id."""
    codes = staff.select("sucursal").distinct()
    return codes.select(
        "sucursal", to_integer("sucursal").alias("valor"), conformed_branch("sucursal").alias("id_bodega_homologado")
    )


def is_month_end_midnight(col: str = "fecha_cierre") -> Column:
    c = F.col(col)
    return (F.to_date(c) == F.last_day(c)) & (c == F.to_date(c).cast("timestamp_ntz"))


def roster_headcount_trend(staff: DataFrame) -> DataFrame:
    """Roster headcount per month-end closing, company, zone and job category."""
    rows = roster_rows(staff.filter(is_month_end_midnight()))
    return rows.groupBy("fecha_cierre", "id_empresa", "id_zona", "desc_fco").agg(
        F.countDistinct("codigo_tecnico").alias("plantilla")
    )


def workshop_productivity(staff: DataFrame, headers: DataFrame, lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Technicians on the roster at each month's end and the labour hours billed in the
    month, per zone. Hours belong to the zone of the branch that bills them.

    Both sides are summed first and then stacked, so that rows without a zone meet too."""
    roster = roster_rows(staff.filter(is_month_end_midnight()))
    technicians = (
        roster.filter(F.upper(F.trim("desc_fco")).isin([c.upper() for c in TECHNICIAN_CATEGORIES]))
        .groupBy(month_start("fecha_cierre").alias("mes"), "id_zona")
        .agg(F.countDistinct("codigo_tecnico").alias("tecnicos"))
    )
    zones = branches.select(F.col("id").alias("doc_bodega"), conformed_zone("zona").alias("id_zona"))
    hours = (
        labour_lines(headers, lines)
        .filter(F.col("doc_empresa").isin(*ROSTER_COMPANIES))
        .groupBy("mes", "doc_bodega")
        .agg(F.sum("horas").alias("horas"))
        .join(zones, "doc_bodega", "left")
    )
    out = (
        technicians.unionByName(hours.drop("doc_bodega"), allowMissingColumns=True)
        .groupBy("mes", "id_zona")
        .agg(
            F.coalesce(F.sum("tecnicos"), F.lit(0)).cast("bigint").alias("tecnicos"),
            F.coalesce(F.sum("horas"), F.lit(0)).cast("decimal(20,2)").alias("horas"),
        )
    )
    per_head = F.col("horas").cast("double") / F.nullif(F.col("tecnicos"), F.lit(0))
    return out.withColumn("horas_por_tecnico", per_head)


def staff_turnover(staff: DataFrame) -> DataFrame:
    """Per month from the first to the last snapshot month: employees present,
    hires (first month ever) and leavers (present the month before, not now)."""
    presence = staff.select("cod_mf", month_start("fecha_cierre").alias("mes")).distinct()
    first = presence.groupBy("cod_mf").agg(F.min("mes").alias("mes"))
    previous = presence.select("cod_mf", F.add_months("mes", 1).alias("mes"))
    leavers = previous.join(presence, ["cod_mf", "mes"], "left_anti")
    span = presence.agg(F.min("mes").alias("lo"), F.max("mes").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("mes"))
    plantilla = presence.groupBy("mes").agg(F.count(F.lit(1)).alias("plantilla"))
    altas = first.groupBy("mes").agg(F.count(F.lit(1)).alias("altas"))
    bajas = leavers.groupBy("mes").agg(F.count(F.lit(1)).alias("bajas"))
    out = months.join(plantilla, "mes", "left").join(altas, "mes", "left").join(bajas, "mes", "left")
    return out.select(
        "mes",
        F.coalesce("plantilla", F.lit(0)).cast("bigint").alias("plantilla"),
        F.coalesce("altas", F.lit(0)).cast("bigint").alias("altas"),
        F.coalesce("bajas", F.lit(0)).cast("bigint").alias("bajas"),
    )


# --- jobs -------------------------------------------------------------------


def workshop_roster_job(spark: SparkSession, root: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    return workshop_roster(read_table(spark, root, "staff_months"), cutoff)


def conform_branch_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return conform_branch_codes(read_table(spark, root, "staff_months"))


def roster_headcount_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return roster_headcount_trend(read_table(spark, root, "staff_months"))


def workshop_productivity_job(spark: SparkSession, root: str) -> DataFrame:
    tables = (read_table(spark, root, name) for name in ("staff_months", "doc_headers", "doc_lines", "branches"))
    return workshop_productivity(*tables)


def staff_turnover_job(spark: SparkSession, root: str) -> DataFrame:
    return staff_turnover(read_table(spark, root, "staff_months"))


SNAPSHOT_COLUMNS = ["periodo", "cod_mf", "fecha_cierre", "nom_mf", "cod_emp", "desc_fco", "sucursal", "zona", "u_marca"]


def staff_snapshot_load_job(
    spark: SparkSession,
    root: str,
    location: str | None = None,
    months: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Store the snapshot without repeats, partitioned by closing month
    (``periodo``). With ``months``, only those months are loaded and only their
    partitions replaced. Returns the rows this load stored."""
    staff = read_table(spark, root, "staff_months").withColumn("periodo", month_start("fecha_cierre"))
    if months:
        staff = staff.filter(F.col("periodo").isin(*[m.replace(day=1) for m in months]))
    target = output_location(spark, "staff_months", location)
    stored = replace_partitions(
        unique_by(staff, STAFF_KEY), target, ["periodo"], {(m.replace(day=1),) for m in months or ()}
    )
    return stored.select(*SNAPSHOT_COLUMNS)


def roster_monthly_fact_job(
    spark: SparkSession, root: str, location: str | None = None, closings: Sequence[dt.date] | None = None
) -> DataFrame:
    """Store the workshop roster of every month-end closing, partitioned by the closing's
    day (``cierre``). With ``closings``, only those are loaded and replaced, also where no
    row is left. Closings at another time than a month's last midnight aren't month-ends."""
    staff = read_table(spark, root, "staff_months").filter(is_month_end_midnight())
    if closings:
        staff = staff.filter(F.to_date("fecha_cierre").isin(*closings))
    target = output_location(spark, "roster_monthly_fact", location)
    roster = roster_rows(staff)
    stored = replace_partitions(
        roster.withColumn("cierre", F.to_date("fecha_cierre")), target, ["cierre"], {(day,) for day in closings or ()}
    )
    return stored.select("fecha_cierre", *(c for c in roster.columns if c != "fecha_cierre"))
