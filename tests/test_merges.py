"""Tables kept current batch by batch, on hand-computed document versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from postventa.plans.baskets import parts_billed_together
from postventa.plans.parties import similar_party_names
from postventa.streaming.feeds import openings_with_cancellation, read_landing
from postventa.streaming.merges import merge_billing, merge_history
from tests.tables import table


def at(day: int, month: int = 5) -> dt.datetime:
    return dt.datetime(2023, month, day)


def version(id: int, day: int, total: int | None, **other) -> dict:
    values = dict(id=id, fecha_modificacion=at(day), fecha=at(1), sw=1, id_cot_bodega=1, total_total=None if total is None else Decimal(total))
    return values | other


def after_each(spark, folder: str, merge, batches: list[list[dict]]) -> list[set[tuple]]:
    """The merged table after each batch, every one in a run of its own."""
    found = []
    for n, rows in enumerate(batches):
        table(spark, "doc_headers", rows).coalesce(1).write.parquet(f"{folder}/landing/{n}")
        stream = read_landing(spark, f"{folder}/landing/*", "doc_headers")
        found.append({tuple(r) for r in merge(stream, f"{folder}/checkpoint", f"{folder}/table").collect()})
    return found


def test_billing_moves_with_its_documents(spark, scratch):
    may, june = dt.date(2023, 5, 1), dt.date(2023, 6, 1)
    credit = version(2, 1, -30, sw=-1)
    found = after_each(spark, scratch, merge_billing, [
        [version(1, 2, 100), credit],
        [version(1, 1, 7), credit],  # an older version and a replay
        [version(1, 3, 80, fecha=at(4, 6)), version(3, 1, None)],
        [version(1, 4, 80, anulada=4), version(4, 1, 5, id_cot_bodega=None)],
    ])
    first = {(1, may, 1, 1, Decimal(70))}
    assert found == [first, first, {(1, may, 1, 1, -30), (1, june, 1, 0, 80)}, {(1, may, 1, 1, -30), (None, may, 1, 0, 5)}]


def test_late_versions_split_and_join_periods(spark, scratch):
    batches = [
        [version(1, 2, 10), version(1, 6, 10), version(1, 6, 10), version(2, 1, None)],
        [version(1, 4, 0)],  # splits the stored period
        [version(1, 8, 0), version(1, 4, 0), version(2, 3, 0)],
        [version(1, 7, None), version(2, 2, 0)],
    ]
    periods = [{(r[0], r[1].day, r[2] and r[2].day, r[5], r[7]) for r in rows} for rows in after_each(spark, scratch, merge_history, batches)]
    second = {(1, 2, 4, 10, 1), (1, 4, 6, 0, 1)}
    assert periods == [
        {(1, 2, None, 10, 2), (2, 1, None, None, 1)},
        second | {(1, 6, None, 10, 1), (2, 1, None, None, 1)},
        second | {(1, 6, 8, 10, 1), (1, 8, None, 0, 1), (2, 1, 3, None, 1), (2, 3, None, 0, 1)},
        second | {(1, 6, 7, 10, 1), (1, 7, 8, None, 1), (1, 8, None, 0, 1), (2, 1, 2, None, 1), (2, 2, None, 0, 2)},
    ]


def test_cancellations_find_their_openings(spark):
    moves = [(1, 1, at(3)), (1, 1, at(3)), (1, -1, at(1)), (2, 1, at(5)), (3, -1, at(5))]
    feed = table(spark, "workshop_feed", [dict(nro_orden=o, sw=sw, fecha=f, zona="QUITO") for o, sw, f in moves])
    found = {r.nro_orden: (r.zona, r.apertura and r.apertura.day, r.dias) for r in openings_with_cancellation(feed).collect()}
    assert found == {1: ("QUITO", 3, -2), 2: ("QUITO", 5, None), 3: (None, None, None)}


def test_similar_names_count_letters(spark):
    names = ["Peña", "PENA ", "péna", "A", "", None, "Ana Ruiz", "Ana  Ruis", "Ana Riusx"]
    parties = table(spark, "parties", [dict(id=i, razon_social=n) for i, n in enumerate(names)])
    found = {(r.id_1, r.id_2): (r.distancia, r.registros) for r in similar_party_names(parties).collect()}
    assert found == {(0, 1): (1, 3), (3, 4): (1, 2), (6, 7): (2, 2)}
    assert similar_party_names(parties.limit(0)).count() == 0


def test_sets_of_parts_within_sets(spark):
    orders = {1: [10, 11, 12], 2: [10, 11, 12, 13], 3: [10, 13], 4: [14]}
    headers = table(spark, "doc_headers", [version(o, 1, 1, id_cot_cotizacion_sig=100 + o) for o in orders] + [version(9, 1, 1)])
    billed = [(o, part) for o, parts in orders.items() for part in parts] + [(3, 10), (9, 14), (9, 13)]
    rows = [dict(id=i, id_cot_cotizacion=o, id_cot_item=part, tipo_operacion="REPUESTOS") for i, (o, part) in enumerate(billed)]
    found = {tuple(r.partes): (r.pedidos, r.soporte) for r in parts_billed_together(headers, table(spark, "doc_lines", rows)).collect()}
    assert found == {s: (2, 0.5) for s in [(10, 11), (10, 12), (11, 12), (10, 11, 12), (10, 13)]}
    assert parts_billed_together(headers, table(spark, "doc_lines", [])).count() == 0
