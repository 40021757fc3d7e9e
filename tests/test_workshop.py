"""Hand-computed cases of occupancy, repair times, settlement and headers in force."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from postventa.operators.matrix import matrix_drill
from postventa.plans.history import lines_with_header_in_force
from postventa.plans.settlement import credit_allocation
from postventa.plans.workshop import repair_time_survival, workshop_occupancy
from tests.tables import table


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2023, 5, day, hour)


def orders(spark, rows: list[tuple]):
    names = ("id", "id_cot_item_lote", "fecha", "fecha_cambio_status_final")
    return table(spark, "doc_headers", [dict(zip(names, r, strict=True), sw=46, id_cot_bodega=1, fecha_modificacion=at(1)) for r in rows])


def test_occupancy_counts_vehicles_not_orders(spark):
    headers = orders(spark, [
        (1, 10, at(1, 9), at(2, 12)), (2, 10, at(1, 10), at(3)),  # the same vehicle, gone at midnight
        (3, 11, at(2, 12), at(2, 15)), (4, None, at(2, 13), at(2, 14)), (5, None, at(2, 13), at(2, 16)),
        (6, 12, at(4, 8), at(4, 8)), (7, 13, at(5, 8), None),
    ])
    found = {r.dia.day: (r.maximo, r.al_cierre) for r in workshop_occupancy(headers, at(7)).collect()}
    assert found == {1: (1, 1), 2: (4, 1), 3: (0, 0), 4: (0, 0), 5: (1, 1), 6: (1, 1)}


def test_survival_counts_open_orders_as_at_risk(spark):
    headers = orders(spark, [(1, 1, at(1), at(3)), (2, 2, at(1), at(3)), (3, 3, at(5), None), (4, 4, at(1), at(6)), (5, 5, at(4), at(2))])
    found = sorted(tuple(r)[1:] for r in repair_time_survival(headers, at(9)).collect())
    assert found == [(2, 4, 2, 0.5), (5, 1, 1, 0.0)]


def test_credits_settle_the_oldest_invoices(spark):
    names = ("id", "sw", "fecha", "total_total", "valor_aplicado")
    rows = [(1, 1, at(2), 100, 40), (2, 1, at(1), 30, None), (3, 1, at(3), 50, None), (10, -1, at(1), 70, None), (11, -1, at(9), -45, 0), (12, 1, at(1), None, 5)]
    documents = [dict(zip(names, (i, sw, f, t and Decimal(t), None if a is None else Decimal(a)), strict=True), id_cot_cliente=7, fecha_modificacion=at(1)) for i, sw, f, t, a in rows]
    other = dict(id=20, sw=1, fecha=at(1), total_total=Decimal(9), id_cot_cliente=8, fecha_modificacion=at(1))
    found = credit_allocation(table(spark, "doc_headers", [*documents, other])).collect()
    assert sorted(map(tuple, found)) == [(7, 10, 1, 40), (7, 10, 2, 30), (7, 11, 1, 20), (7, 11, 3, 25)]


def test_lines_take_the_header_of_their_time(spark):
    headers = table(spark, "doc_headers", [dict(id=1, fecha_modificacion=at(3), id_cot_bodega=5), dict(id=1, fecha_modificacion=at(5), anulada=4)])
    lines = [dict(id=n, id_cot_cotizacion=doc, fecha_tran=when) for n, doc, when in [(1, 1, at(2)), (2, 1, at(3)), (3, 1, at(5)), (4, 1, at(9)), (5, 2, at(9))]]
    found = lines_with_header_in_force(headers, table(spark, "doc_lines", lines + lines[:1]))
    rows = sorted((r.id, r.version and r.version.day, r.anticipada, r.id_cot_bodega, r.anulada) for r in found.collect())
    assert rows == [(1, 3, True, 5, None), (2, 3, False, 5, None), (3, 5, False, None, 4), (4, 5, False, None, 4), (5, None, None, None, None)]


def test_a_null_parent_is_not_the_total(spark):
    rows = [(6, None, None, 9), (2, None, None, 4), (2, "a", None, 5), (0, None, "x", 4), (0, "a", "x", 5)]
    long = spark.createDataFrame(rows, "grouping_id int, a string, b string, neto int")
    found = matrix_drill(long, ["a", "b"], 2, [None]).collect()
    assert sorted((r.grouping_id, r.neto) for r in found) == [(0, 4), (2, 4)]
