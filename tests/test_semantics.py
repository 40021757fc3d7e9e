"""Hand-computed cases on small rows built here. All names, ids and amounts
are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from postventa.plans import documents, lines, parties, sales, staff
from tests.tables import table

D = Decimal


def test_matrix_keeps_null_group_apart(spark):
    feed = table(spark, "parts_feed", [
        dict(fecha=dt.datetime(2021, 1, 5), registrado=dt.datetime(2021, 1, 5), zona="Zona 1 ", id_factura=1,
             linea_negocio="a", original_alt="o", marca="m", canal="c", neto=D("1")),
        dict(fecha=dt.datetime(2021, 1, 6), registrado=dt.datetime(2021, 1, 6), zona="ZONA 1", id_factura=2,
             linea_negocio="a", original_alt=None, marca="m", canal="d", neto=D("2")),
    ])
    long = sales.parts_sales_by_channel(feed, ["Zona 1"]).collect()
    assert len(long) == 14
    assert {r.grouping_id for r in long} == {0, 1, 2, 3, 6, 7, 14, 15}
    grand = [r for r in long if r.grouping_id == 15]
    assert len(grand) == 1 and grand[0].neto == D("3")
    null_group = [r for r in long if r.grouping_id == 3 and r.original_alt is None]
    assert len(null_group) == 1 and null_group[0].neto == D("2")
    assert sales.parts_sales_by_channel(feed, ["Zona 2"]).count() == 0


def test_branch_scope(spark):
    branches = table(spark, "branches", [
        dict(id=1, id_emp=1, descripcion="A", zona="Zona 1"), dict(id=2, id_emp=1, descripcion="B", zona="Zona 1"),
        dict(id=3, id_emp=2, descripcion="C", zona="Zona 2"),
    ])
    ids = lambda df: sorted(r[0] for r in df.collect())
    assert ids(parties.branch_scope(branches, 1, " 0 ")) == [1, 2]
    assert ids(parties.branch_scope(branches, 1, "1, 3,x,3, 999")) == [1, 3, 999]


def test_roster_codes(spark):
    base = dict(cod_emp=1, u_linea_dist=" t", u_linea_negocio="05", u_departamento=1, cod_pue=1, nom_mf="X",
                desc_fco="colisión / tecnicos internos ", fecha_cierre=dt.datetime(2021, 3, 31))
    rows = [
        {**base, "cod_mf": 1, "sucursal": "007", "zona": "zona 2 ", "u_marca": "Chevrolet"},
        {**base, "cod_mf": 2, "sucursal": "22", "zona": "ZONA 4", "u_marca": "KIA", "cod_emp": 2},
        {**base, "cod_mf": 3, "sucursal": "7", "zona": None, "u_marca": None, "fecha_cierre": dt.datetime(2021, 3, 31, 23, 59)},
        {**base, "cod_mf": 4, "sucursal": "1", "zona": "ZONA 1", "u_marca": "GAC", "u_departamento": None},
        {**base, "cod_mf": 5, "sucursal": "1", "zona": "ZONA 1", "u_marca": "GAC", "u_linea_negocio": "x"},
    ]
    staff_rows = table(spark, "staff_months", rows + rows[:1])
    got = {r.codigo_tecnico: r for r in staff.workshop_roster(staff_rows, dt.date(2021, 3, 31)).collect()}
    assert set(got) == {1, 2}
    assert (got[1].id_bodega_homologado, got[1].id_zona, got[1].id_marca, got[1].id_empresa) == (1222, 2, 1, 1)
    assert (got[2].id_bodega_homologado, got[2].id_zona, got[2].id_marca, got[2].id_empresa) == (None, None, 1, 3)


def test_not_in_list_with_and_without_null(spark):
    headers = table(spark, "doc_headers", [
        dict(id=10, sw=1, fecha=dt.datetime(2021, 1, 1), fecha_modificacion=dt.datetime(2021, 1, 1), id_cot_bodega=1,
             id_cot_cliente=1, id_cot_tipo=1, id_emp=1, numero_cotizacion=1, tipo_descripcion="FACTURA"),
        dict(id=11, sw=-1, fecha=dt.datetime(2021, 1, 2), fecha_modificacion=dt.datetime(2021, 1, 2), id_cot_bodega=1,
             id_cot_cliente=1, id_cot_tipo=2, id_emp=1, numero_cotizacion=2, tipo_descripcion="NC", es_remision=0),
        dict(id=12, sw=1, fecha=dt.datetime(2021, 1, 3), fecha_modificacion=dt.datetime(2021, 1, 3), id_cot_bodega=1,
             id_cot_cliente=1, id_cot_tipo=1, id_emp=1, numero_cotizacion=3, tipo_descripcion="FACTURA"),
    ])
    line = dict(cantidad=D("1"), porcentaje_iva=D("12"), precio_cotizado=D("5"), renglon=1, id_cot_item=1,
                fecha_tran=dt.datetime(2021, 1, 1))
    doc_lines = table(spark, "doc_lines", [
        {**line, "id": 100, "id_cot_cotizacion": 10, "cantidad_und": D("2")},
        {**line, "id": 101, "id_cot_cotizacion": 11, "cantidad_und": D("1")},
        {**line, "id": 102, "id_cot_cotizacion": 12, "cantidad_und": D("3")},
    ])
    listed = spark.createDataFrame([(12, 5)], "id_factura bigint, id_orden bigint")
    got = lines.ordinary_billing_lines(headers, doc_lines, listed).collect()
    assert [(r.id, r.cantidad_signada) for r in got] == [(100, D("2"))]
    with_null = listed.unionByName(spark.createDataFrame([(None, None)], "id_factura bigint, id_orden bigint"))
    assert lines.ordinary_billing_lines(headers, doc_lines, with_null).count() == 0


def test_invoice_price_deviation(spark):
    common = dict(id_emp=1, id_cot_bodega=1, id_cot_cliente=1, id_cot_tipo=1, numero_cotizacion=1,
                  tipo_descripcion="X", fecha=dt.datetime(2021, 1, 1), fecha_modificacion=dt.datetime(2021, 1, 1))
    headers = table(spark, "doc_headers", [
        {**common, "id": 1, "sw": 46}, {**common, "id": 2, "sw": 1}, {**common, "id": 3, "sw": 1, "anulada": 4},
    ])
    base = dict(id_cot_item=1, renglon=1, porcentaje_iva=D("12"), cantidad=D("1"), fecha_tran=dt.datetime(2021, 1, 1))

    def ln(id_, doc, price, qty, comp=None):
        return {**base, "id": id_, "id_cot_cotizacion": doc, "precio_cotizado": D(price), "cantidad_und": D(qty),
                "id_componenteprincipalest": comp}

    doc_lines = table(spark, "doc_lines", [
        ln(10, 1, "100", "2"), ln(11, 1, "50", "3"), ln(12, 1, "20", "1"),
        ln(20, 2, "90", "2", 10),   # price differs
        ln(21, 2, "50", "4", 11),   # quantity above the order's
        ln(22, 2, "20", "1", 12),   # as ordered
        ln(23, 2, "20", "1", 99),   # names no line
        ln(30, 3, "1", "9", 10),    # voided invoice
    ])
    got = sorted((r.id, r.id_linea_orden) for r in lines.invoice_price_deviation(headers, doc_lines).collect())
    assert got == [(20, 10), (21, 11)]


def test_parts_of_an_order_linked_to_itself_count_once(spark):
    day = dt.datetime(2022, 3, 1)
    headers = table(spark, "doc_headers", [
        dict(id=1, sw=46, fecha=day, fecha_modificacion=day, id_cot_cotizacion_sig=1),
        dict(id=2, sw=2, fecha=day, fecha_modificacion=day, id_cot_cotizacion_sig=1),
        dict(id=3, sw=46, fecha=day, fecha_modificacion=day),
    ])

    def part(line, document, quantity, days):
        return dict(id=line, id_cot_cotizacion=document, tipo_operacion="REPUESTOS", cantidad=D(quantity),
                    fecha_tran=day + dt.timedelta(days=days))

    doc_lines = table(spark, "doc_lines", [part(10, 1, "3", 0), part(11, 2, "4", 2), part(12, 2, "5", 3), part(13, 1, "9", -1)])
    got = lines.parts_served(headers, doc_lines, table(spark, "parties", [])).collect()
    assert {r.id_orden: (r.primer_servido, r.servido_actual) for r in got} == {1: (D("7.00"), D("12.00")), 3: (D("0.00"), D("0.00"))}


def test_repeat_visits_keep_their_bounds_to_the_fraction(spark):
    opened, half = dt.datetime(2022, 5, 31, 12), dt.timedelta(milliseconds=500)
    rows = []
    for vehicle, delivered in enumerate([opened, opened + half, opened - dt.timedelta(days=30), opened - dt.timedelta(days=30) - half, None]):
        common = dict(sw=46, id_cot_item_lote=vehicle, fecha_modificacion=opened)
        rows.append(dict(id=10 * vehicle, fecha=dt.datetime(2022, 1, 1), fecha_cambio_status_final=delivered, **common))
        rows.append(dict(id=10 * vehicle + 1, fecha=opened, **common))
    got = documents.repeat_visits(table(spark, "doc_headers", rows)).collect()
    assert {(r.id_vehiculo, r.dias) for r in got} == {(0, 0), (2, 30)}


def _header(id_, sw, fecha, version, **more):
    return dict(id=id_, id_emp=1, id_cot_tipo=1, sw=sw, tipo_descripcion="X", id_cot_bodega=7, id_cot_cliente=1,
                numero_cotizacion=id_, fecha=fecha, fecha_modificacion=version, **more)


def test_restated_billing(spark):
    t = dt.datetime
    january = t(2022, 1, 20)
    cancelled_later = [
        _header(1, 1, january, january, total_total=D(100)),
        _header(1, 1, january, t(2022, 2, 10), total_total=D(100), anulada=4),
    ]
    entered_late = [_header(2, 1, january, t(2022, 2, 5), total_total=D(30))]
    corrected_at_the_close = [
        _header(3, 1, january, january, total_total=D(10)),
        _header(3, 1, january, t(2022, 2, 1), total_total=D(12)),
    ]
    versions = cancelled_later + entered_late + corrected_at_the_close
    rows = documents.billing_restatement(table(spark, "doc_headers", versions + versions[:2])).collect()
    assert [tuple(r) for r in rows] == [(7, dt.date(2022, 1, 1), D(112), D(42), D(-70), 1, 1)]


def test_vehicles_that_come_back(spark):
    t = dt.datetime
    vehicles = table(spark, "vehicles", [dict(id=1, vin="VINA"), dict(id=2, vin=" vina ")])
    visits = [(1, t(2022, 1, 5)), (1, t(2022, 2, 5)), (2, t(2022, 7, 5)), (9, t(2022, 5, 5))]
    headers = table(spark, "doc_headers", [
        _header(i, 46, at, at, id_cot_item_lote=vehicle) for i, (vehicle, at) in enumerate(visits)
    ])
    first, second = dt.date(2022, 1, 1), dt.date(2022, 4, 1)
    assert sorted(map(tuple, documents.vehicle_retention(headers, vehicles).collect())) == [
        (first, 0, 1, 1.0), (first, 1, 0, 0.0), (first, 2, 1, 1.0), (second, 0, 1, 1.0), (second, 1, 0, 0.0),
    ]


def test_work_billed_twice(spark):
    at = dt.datetime(2022, 1, 5)
    headers = table(spark, "doc_headers", [_header(i, sw, at, at) for i, sw in ((1, 46), (2, 1), (3, 1), (4, -1))])

    def line(id_, document, quantity, **links):
        return dict(id=id_, id_cot_cotizacion=document, id_cot_item=5, cantidad=D(quantity), cantidad_und=D(quantity),
                    precio_cotizado=D(10), porcentaje_iva=D(12), renglon=1, fecha_tran=at, **links)

    rows = lines.double_billed_work(headers, table(spark, "doc_lines", [
        line(10, 1, 2), line(20, 2, 2, id_componenteprincipalest=10), line(30, 3, 2, id_componenteprincipalest=10),
        line(40, 4, -2, id_cot_cotizacion_item_dev=20),
        line(11, 1, 1), line(21, 2, 1, id_componenteprincipalest=11), line(31, 3, 1, id_componenteprincipalest=11),
    ])).collect()
    assert [tuple(r) for r in rows] == [(11, 1, 2, D(1), D(2), D(0), D(1), D(10))]


def test_credits_returns_and_hours(spark):
    at = dt.datetime(2022, 1, 5)
    headers = table(spark, "doc_headers", [_header(2, 1, at, at), _header(4, -1, at, at), _header(5, 1, at, at, anulada=4)])

    def line(id_, document, quantity, hours, **more):
        return dict(id=id_, id_cot_cotizacion=document, id_cot_item=5, cantidad=D(quantity), cantidad_und=D(quantity),
                    tiempo=hours, precio_cotizado=D(10), porcentaje_iva=D(12), renglon=1, fecha_tran=at,
                    tipo_operacion="MANO DE OBRA", id_operario=8, **more)

    doc_lines = table(spark, "doc_lines", [
        line(20, 2, 3, D(4)), line(20, 2, 3, D(4)), line(21, 2, 1, None), line(22, 5, 1, D(9)),
        line(40, 4, -1, D(1), id_cot_cotizacion_item_dev=20), line(41, 4, 1, D(1), id_cot_cotizacion_item_dev=21),
        line(42, 4, 1, None), line(43, 4, 1, None, id_cot_cotizacion_item_dev=99),
    ])
    reversed_ = {tuple(r) for r in lines.credit_reversal(headers, doc_lines).collect()}
    assert reversed_ == {(40, 20, D(-4), D(-10)), (41, 21, None, D(-10)), (42, None, None, None), (43, 99, None, None)}
    left = {r.id: (r.devuelta, r.restante) for r in lines.lines_net_of_returns(doc_lines).collect()}
    assert left == {20: (1, 2), 22: (0, 1), 41: (0, 1), 42: (0, 1), 43: (0, 1)}
    hours = [tuple(r) for r in lines.technician_hours(headers, doc_lines).collect()]
    assert hours == [(8, dt.date(2022, 1, 1), D(2), 6)]


def test_milestones_count_boundaries_crossed(spark):
    t = dt.datetime
    opened = t(2022, 3, 1, 10, 59)
    headers = table(spark, "doc_headers", [
        _header(1, 46, opened, opened, fecha_envio_ase=t(2022, 3, 1, 11, 1), fecha_cartera=t(2022, 3, 1, 9, 30),
                fecha_estimada=t(2022, 3, 3, 23, 59), fecha_cambio_status_final=t(2022, 3, 4, 0, 1)),
        _header(2, 46, opened, opened),
        _header(3, 1, t(2022, 3, 6), opened, id_cot_cotizacion_sig=1),
        _header(4, 1, t(2022, 3, 5, 23), opened, id_cot_cotizacion_sig=1),
        _header(5, -1, t(2022, 3, 2), opened, id_cot_cotizacion_sig=1),
    ])
    rows = documents.cycle_times(headers, as_of=t(2022, 3, 2, 0, 30)).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, -2, 1, 62, 3, 2), (2, 0, 0, None, 14, 1, None)]


def test_roots_of_document_chains(spark):
    at = dt.datetime(2022, 1, 5)
    links = {1: None, 2: 1, 3: 2, 4: 99, 5: 6, 6: 5, 7: 7, 8: 5}  # 99 is missing; 5 and 6 name each other
    headers = table(spark, "doc_headers", [_header(i, 46, at, at, id_cot_cotizacion_sig=link) for i, link in links.items()])
    assert {r.id: (r.raiz, r.saltos) for r in documents.document_chain_roots(headers).collect()} == {
        1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (4, 0), 5: (None, None), 6: (None, None), 7: (None, None), 8: (None, None),
    }


def _line(id_, document, quantity=1, price=10, **more):
    return dict(id=id_, id_cot_cotizacion=document, id_cot_item=5, cantidad=D(quantity), cantidad_und=D(quantity), renglon=1,
                precio_cotizado=D(price), porcentaje_iva=D(12), fecha_tran=dt.datetime(2022, 1, 5), **more)


def test_pending_work_of_an_order_and_its_sub_orders(spark):
    at = dt.datetime(2022, 1, 5)
    headers = table(spark, "doc_headers", [
        _header(1, 46, at, at), _header(2, 2, at, at, id_cot_cotizacion_sig=1), _header(3, 2, at, at, id_cot_cotizacion_sig=2),
        _header(4, 1, at, at, id_cot_cotizacion_sig=1), _header(5, 46, at, at),
    ])
    doc_lines = table(spark, "doc_lines", [
        _line(10, 1, 2, facturar_a="C"), _line(10, 1, 2, facturar_a="C"),  # extracted twice
        _line(11, 1, 1, facturar_a="C"),  # billed by line 40
        _line(12, 1, 1),  # for nobody
        _line(20, 2, 3, -10, facturar_a="S"),
        _line(30, 3, 9, facturar_a="C"),  # a sub-order of the sub-order
        _line(40, 4, 1, facturar_a="C", id_componenteprincipalest=11),
    ])
    rows = lines.pending_work_by_order(headers, doc_lines).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {1: (D(20), D("22.4"), D(30), D("-33.6")), 5: (0, 0, 0, 0)}


def test_warranty_lines_are_traced_to_their_orders(spark):
    at = dt.datetime(2022, 1, 5)
    headers = table(spark, "doc_headers", [
        _header(1, 46, at, at), _header(2, 2, at, at, id_cot_cotizacion_sig=1), _header(3, 2, at, at, id_cot_cotizacion_sig=98),
        _header(4, 46, at, at, idv=77), _header(50, 1, at, at, id_cot_cotizacion_sig=1), _header(51, 1, at, at, id_cot_cotizacion_sig=98),
        _header(52, 1, at, at, id_cot_cotizacion_sig=4), _header(53, 1, at, at, id_cot_cotizacion_sig=1),
    ])
    work = dict(tipo_operacion="MANO DE OBRA")
    doc_lines = table(spark, "doc_lines", [
        _line(10, 1, 2, **work), _line(11, 1, 1, **work), _line(12, 1, 1), _line(13, 1, 1, id_cot_tipo_tran=46, **work),
        _line(20, 2, 1, **work), _line(30, 3, 1, **work), _line(40, 4, 1, **work),
        _line(60, 53, -1, id_cot_cotizacion_item_dev=10), _line(61, 53, -1, id_cot_cotizacion_item_dev=11),
        *(_line(500 + i, 50, id_componenteprincipalest=named) for i, named in enumerate([10, 11, 12, 13, 20, 40, None])),
        _line(510, 51, id_componenteprincipalest=30), _line(520, 52, id_componenteprincipalest=40),
        _line(530, 53, id_componenteprincipalest=10),  # not a listed invoice
    ])
    listed = table(spark, "warranty_invoices", [dict(id_factura=i) for i in (50, 50, 51, 52, None)])
    assert sorted(map(tuple, lines.warranty_lineage(listed, headers, doc_lines).collect())) == [
        (50, 500, 10, 1, 1),  # half of it returned
        (50, 504, 20, 1, 1),  # by way of a sub-order
        (51, 510, 30, None, 98),  # the order is missing
        (52, 520, 40, 77, 4),  # names another original order
    ]
