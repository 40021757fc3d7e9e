"""Partitioned loads: rewriting some periods leaves the others alone, reruns
give the same table, and unusable rows go to quarantine."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from postventa.plans import  lines, loads, sales, staff
from postventa.plans.oracles import oracle_sql
from tests.compare import assert_same, duck, rows_of_spark
from tests.tables import table


def _root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_staff_snapshot_load_rerun_same(spark, data_dir, scratch):
    root = _root(data_dir)
    target = os.path.join(scratch, "staff")
    first = rows_of_spark(staff.staff_snapshot_load_job(spark, root, target), staff.SNAPSHOT_COLUMNS)
    staff.staff_snapshot_load_job(spark, root, target, months=[dt.date(2022, 2, 1)])
    second = rows_of_spark(staff.staff_snapshot_load_job(spark, root, target, months=[]), staff.SNAPSHOT_COLUMNS)
    assert first == second
    keys = spark.read.parquet(target).groupBy("cod_mf", "fecha_cierre").count()
    assert keys.filter("count > 1").count() == 0


def test_parts_snapshot_month_rewrite(spark, data_dir, scratch):
    root = _root(data_dir)
    target = os.path.join(scratch, "parts")
    cols = ["periodo", "zona", "grouping_id", "linea_negocio", "original_alt", "marca", "canal", "neto"]
    full = rows_of_spark(sales.parts_monthly_snapshot_job(spark, root, target), cols)
    sales.parts_monthly_snapshot_job(spark, root, target, months=[dt.date(2022, 5, 1)])
    assert rows_of_spark(spark.read.parquet(target), cols) == full


def test_header_quarantine(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    target = os.path.join(scratch, "headers")
    current = loads.doc_headers_current_job(spark, root, target)
    quarantined = spark.read.parquet(target + "_cuarentena")
    con = duck(root)
    bad = con.execute(
        "SELECT count(*) FROM doc_headers WHERE id IS NULL OR fecha_modificacion IS NULL "
        "OR sw IS NULL OR sw NOT IN (46, 2, 1, -1, 12, 47)"
    ).fetchone()[0]
    assert quarantined.count() == bad
    assert quarantined.filter(F.col("motivo").isNull()).count() == 0
    assert current.groupBy("id").count().filter("count > 1").count() == 0


def test_line_quarantine(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    target = os.path.join(scratch, "lines")
    clean = lines.doc_lines_clean_job(spark, root, target)
    orphans = spark.read.parquet(target + "_cuarentena")
    con = duck(root)
    total = con.execute("SELECT count(DISTINCT id) FROM doc_lines").fetchone()[0]
    assert clean.count() + orphans.count() == total


def test_load_returns_only_its_own_partitions(spark, data_dir, scratch):
    target = os.path.join(scratch, "staff_two")
    staff.staff_snapshot_load_job(spark, os.path.join(data_dir, "odd"), target)
    root = os.path.join(data_dir, "sf0.001")
    second = staff.staff_snapshot_load_job(spark, root, target)
    assert_same(second, duck(root), oracle_sql("staff_snapshot_load"))


def test_loading_a_month_without_rows_gives_none(spark, data_dir, scratch):
    target = os.path.join(scratch, "parts_none")
    assert sales.parts_monthly_snapshot_job(spark, _root(data_dir), target, months=[dt.date(1999, 1, 1)]).count() == 0


def _store_staff(spark, folder, rows):
    """A made-up staff extract; every row is a technician of zone 1."""
    technician = dict(nom_mf="ANA", cod_emp=1, u_departamento=1, u_linea_dist="T", u_linea_negocio="05", cod_pue=1,
                      desc_fco="MECANICA / Tecnicos Internos", sucursal="007", zona="zona 1")
    table(spark, "staff_months", [{**technician, **r} for r in rows]).write.parquet(f"{folder}/staff_months.parquet")
    return folder


def test_reloaded_closing_without_rows_ends_up_empty(spark, scratch):
    may, june = dt.datetime(2023, 5, 31), dt.datetime(2023, 6, 30)
    late = dt.datetime(2023, 6, 30, 23, 59)
    first = _store_staff(spark, scratch + "/one", [
        dict(cod_mf=1, fecha_cierre=may), dict(cod_mf=1, fecha_cierre=may), dict(cod_mf=1, fecha_cierre=june),
        dict(cod_mf=2, fecha_cierre=late),
    ])
    second = _store_staff(spark, scratch + "/two", [dict(cod_mf=3, fecha_cierre=june)])
    target = scratch + "/roster"

    def stored():
        rows = spark.read.parquet(target).select("codigo_tecnico", "fecha_cierre", "id_bodega_homologado").collect()
        return sorted(map(tuple, rows))

    staff.roster_monthly_fact_job(spark, first, target)
    assert stored() == [(1, may, 1222), (1, june, 1222)]
    staff.roster_monthly_fact_job(spark, first, target)
    assert stored() == [(1, may, 1222), (1, june, 1222)]
    assert staff.roster_monthly_fact_job(spark, second, target, closings=[may.date()]).count() == 0
    assert stored() == [(1, june, 1222)]
    loaded = staff.roster_monthly_fact_job(spark, second, target, closings=[may.date(), june.date()])
    assert [r.codigo_tecnico for r in loaded.collect()] == [3]
    assert stored() == [(3, june, 1222)]
