"""Approximate and open-choice queries, checked against exact values within
their allowed error."""

from __future__ import annotations

import os

from postventa.plans import documents, visits
from tests.compare import duck

H = (
    "h AS (SELECT * FROM doc_headers QUALIFY row_number() OVER "
    "(PARTITION BY id ORDER BY fecha_modificacion DESC) = 1)"
)


def test_distinct_vehicles_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = {(r[0], r[1]): r[2] for r in documents.distinct_vehicles_approx_job(spark, root).collect()}
    exact = duck(root).execute(
        f"WITH {H} SELECT id_cot_bodega, CAST(date_trunc('month', fecha) AS DATE), count(DISTINCT id_cot_item_lote) "
        "FROM h WHERE sw IN (1, -1) AND coalesce(anulada, 0) <> 4 AND es_remision IS NULL AND es_traslado IS NULL "
        "GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for b, m, n in exact:
        assert abs(got[(b, m)] - n) <= 0.05 * n


def test_vehicles_shared_by_branches_within_five_percent(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.1")
    got = {(r[0], r[1]): (r[2], r[3]) for r in visits.vehicles_shared_by_branches_job(spark, root, scratch).collect()}
    rows = duck(root).execute(
        f"WITH {H} SELECT id_cot_bodega, list(DISTINCT id_cot_item_lote) FROM h "
        "WHERE sw = 46 AND coalesce(anulada, 0) <> 4 AND id_cot_item_lote IS NOT NULL GROUP BY 1"
    ).fetchall()
    vehicles = {b: set(v) for b, v in rows}
    assert set(got) == {(a, b) for a in vehicles for b in vehicles if a < b}
    for (a, b), (either, both) in got.items():
        exact = len(vehicles[a] | vehicles[b])
        assert abs(either - exact) <= 0.05 * exact
        assert abs(both - len(vehicles[a] & vehicles[b])) <= 0.05 * exact


def test_stay_quantiles_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in documents.stay_time_quantiles_job(spark, root).collect()}
    stays = duck(root).execute(
        f"WITH {H} SELECT id_cot_bodega, CAST(date_trunc('month', fecha) AS DATE), "
        "list(date_diff('hour', fecha, fecha_cambio_status_final) ORDER BY 1) "
        "FROM h WHERE sw = 46 AND fecha_cambio_status_final IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(stays)
    for b, m, values in stays:
        n, p50, p90 = got[(b, m)]
        assert n == len(values)
        for q, v in ((0.5, p50), (0.9, p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # some rank of v lies within 1% of n of the exact rank q * n
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_credit_note_per_order_is_a_candidate(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = {(r[0], r[1]) for r in documents.credit_note_per_order_job(spark, root).collect()}
    candidates = duck(root).execute(
        f"WITH {H} SELECT id_cot_cotizacion_sig, id FROM h "
        "WHERE id_cot_cotizacion_sig IS NOT NULL AND upper(tipo_descripcion) LIKE 'NC%'"
    ).fetchall()
    orders = {o for o, _ in candidates}
    assert {o for o, _ in got} == orders
    assert got <= set(candidates)
