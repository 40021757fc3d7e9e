"""Laws the reports keep on the test tables: subtotals add up, rollups agree
with their detail, and the physical layout of the input does not matter."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from postventa.plans import lines, sales, staff
from tests.tables import table


def _root(data_dir, which="sf0.01"):
    return os.path.join(data_dir, which)


def test_matrix_children_add_up(spark, data_dir):
    long = sales.parts_sales_by_channel_job(spark, _root(data_dir))
    rows = long.collect()
    dims = ["linea_negocio", "original_alt", "marca", "canal"]
    by_gid: dict[int, dict[tuple, Decimal]] = {}
    for r in rows:
        by_gid.setdefault(r.grouping_id, {})[tuple(r[d] for d in dims)] = r.neto or Decimal(0)
    # rolling up one more row level (or the channel) sums the children exactly
    for child, parent, drop in ((0, 2, 2), (1, 3, 2), (2, 6, 1), (3, 7, 1), (6, 14, 0), (7, 15, 0), (0, 1, 3), (14, 15, 3)):
        sums: dict[tuple, Decimal] = {}
        for key, v in by_gid[child].items():
            k = tuple(None if i == drop else x for i, x in enumerate(key))
            sums[k] = sums.get(k, Decimal(0)) + v
        assert sums == by_gid[parent], (child, parent)


def test_daily_units_add_up_to_month(spark, data_dir):
    root = _root(data_dir)
    daily = sales.workshop_units_daily_job(spark, root)
    month = daily.filter((F.col("zona_norm") == "ZONA 1") & (F.col("dia") >= dt.date(2023, 6, 1))
                         & (F.col("dia") <= dt.date(2023, 6, 30))).agg(F.sum("unidades")).first()[0]
    grand = sales.workshop_units_job(spark, root, "Zona 1", dt.date(2023, 6, 15)).filter("grouping_id = 7").first()
    assert grand.unidades == month


def test_headcount_sums_to_roster(spark, data_dir):
    root = _root(data_dir)
    trend = staff.roster_headcount_trend_job(spark, root)
    at = trend.filter(F.col("fecha_cierre") == dt.datetime(2023, 6, 30)).agg(F.sum("plantilla")).first()[0]
    assert at == staff.workshop_roster_job(spark, root, dt.date(2023, 6, 30)).count()


def test_full_credit_in_month_nets_to_zero(spark):
    # made-up invoice and its full credit note in the same month and branch
    common = dict(id_emp=1, id_cot_bodega=7, id_cot_cliente=1, id_cot_tipo=1, numero_cotizacion=1,
                  fecha_modificacion=dt.datetime(2022, 5, 30))
    headers = table(spark, "doc_headers", [
        {**common, "id": 1, "sw": 1, "tipo_descripcion": "FACTURA", "fecha": dt.datetime(2022, 5, 2)},
        {**common, "id": 2, "sw": -1, "tipo_descripcion": "NC", "fecha": dt.datetime(2022, 5, 20)},
    ])
    line = dict(renglon=1, id_cot_item=1, porcentaje_iva=Decimal("12"), cantidad=Decimal("2"),
                fecha_tran=dt.datetime(2022, 5, 2))
    doc_lines = table(spark, "doc_lines", [
        {**line, "id": 10, "id_cot_cotizacion": 1, "precio_cotizado": Decimal("40"), "cantidad_und": Decimal("2"), "facturar_a": "C"},
        {**line, "id": 11, "id_cot_cotizacion": 1, "precio_cotizado": Decimal("5"), "cantidad_und": Decimal("3"), "facturar_a": "S"},
        {**line, "id": 20, "id_cot_cotizacion": 2, "precio_cotizado": Decimal("40"), "cantidad_und": Decimal("-2"), "facturar_a": "C"},
        {**line, "id": 21, "id_cot_cotizacion": 2, "precio_cotizado": Decimal("5"), "cantidad_und": Decimal("3"), "facturar_a": "S"},
    ])
    branches = table(spark, "branches", [dict(id=7, id_emp=1, descripcion="B", zona="Zona 1")])
    row = lines.monthly_billing_by_branch(headers, doc_lines, branches).collect()
    assert [(r.trabajo, r.insumos, r.lineas) for r in row] == [(Decimal(0), Decimal(0), 4)]
