"""Streams over small files written here (made-up rows): late rows still count,
a restart from the checkpoint neither loses nor repeats a file, and the header
merge gives the same table however the versions are split, ordered, replayed or
compacted."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from postventa.streaming import feeds
from tests.compare import rows_of_spark
from tests.tables import table

T = dt.datetime
D = Decimal


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "landing", name))


def _sale(day, registered, zone, amount):
    return dict(fecha=day, registrado=registered, zona=zone, id_factura=1, canal="TALLER", neto=amount)


def test_daily_parts_stream_counts_late_rows_across_restart(spark, scratch):
    first = [_sale(T(2021, 1, 1, 9), T(2021, 1, 1, 10), "Zona 1", D("10")),
             _sale(T(2021, 3, 1, 9), T(2021, 3, 1, 10), "zona 1 ", D("-4"))]
    late = [_sale(T(2021, 1, 1, 15), T(2022, 6, 1), "ZONA 1", D("5")),  # more than a year late
            _sale(T(2021, 3, 1, 11), T(2022, 6, 2), "Zona 1", None)]
    _land(table(spark, "parts_feed", first), scratch, "a")

    def run():
        stream = feeds.read_landing(spark, os.path.join(scratch, "landing", "*"), "parts_feed", 1)
        out = feeds.daily_parts_sales(stream)
        feeds.start_to_log(out, os.path.join(scratch, "ck"), os.path.join(scratch, "out")).awaitTermination()

    run()
    _land(table(spark, "parts_feed", late), scratch, "b")
    run()
    run()  # nothing new: no batch is applied twice
    got = rows_of_spark(feeds.read_latest(spark, os.path.join(scratch, "out"), ["zona_norm", "dia"]),
                        ["zona_norm", "dia", "lineas", "neto", "devoluciones"])
    assert got == [("ZONA 1", dt.date(2021, 1, 1), 2, D("15"), D("0")),
                   ("ZONA 1", dt.date(2021, 3, 1), 2, D("-4"), D("-4"))]
    batch = feeds.daily_parts_sales(table(spark, "parts_feed", first + late))
    assert rows_of_spark(batch, ["zona_norm", "dia", "lineas", "neto", "devoluciones"]) == got


def _version(id_, modified, sw=1):
    return dict(id=id_, sw=sw, fecha=T(2021, 1, 1), fecha_modificacion=modified, id_emp=1, id_cot_tipo=1,
                id_cot_bodega=1, id_cot_cliente=1, numero_cotizacion=1, tipo_descripcion="FACTURA")


def test_header_merge_order_replay_and_compaction(spark, scratch):
    batches = [
        [_version(1, T(2021, 1, 3), sw=-1), _version(2, T(2021, 1, 1))],
        [_version(1, T(2021, 1, 2)), _version(3, T(2021, 1, 1)), dict(id=None, fecha_modificacion=T(2021, 1, 1))],
        [_version(2, T(2021, 1, 5), sw=46)],
    ]
    order = [2, 0, 1, 0]  # any order, with a replay
    for i, b in enumerate(order):
        _land(table(spark, "doc_headers", batches[b]), scratch, f"f{i}")
        stream = feeds.read_landing(spark, os.path.join(scratch, "landing", "*"), "doc_headers", 1)
        feeds.start_header_merge(stream, os.path.join(scratch, "ck"), os.path.join(scratch, "out")).awaitTermination()
        if i == 1:
            assert feeds.compact_headers(spark, os.path.join(scratch, "out"), os.path.join(scratch, "snap")) == 1
    cols = ["id", "sw", "fecha_modificacion"]
    want = [(1, -1, T(2021, 1, 3)), (2, 46, T(2021, 1, 5)), (3, 1, T(2021, 1, 1))]
    assert rows_of_spark(feeds.current_headers_table(spark, os.path.join(scratch, "out")), cols) == want
    with_snapshot = feeds.current_headers_table(spark, os.path.join(scratch, "out"), os.path.join(scratch, "snap"))
    assert rows_of_spark(with_snapshot, cols) == want
    assert spark.read.parquet(os.path.join(scratch, "out_rechazos")).count() == 1


def test_merged_header_table_holds_one_row_per_id(spark, scratch):
    target = os.path.join(scratch, "merged")

    def run():
        stream = feeds.read_landing(spark, os.path.join(scratch, "landing", "*"), "doc_headers")
        return rows_of_spark(feeds.merge_headers(stream, os.path.join(scratch, "merge_ck"), target), ["id", "sw", "fecha_modificacion"])

    _land(table(spark, "doc_headers", [dict(id=None, fecha_modificacion=T(2021, 1, 1))]), scratch, "m0")
    assert run() == []  # only an unusable row so far
    _land(table(spark, "doc_headers", [_version(1, T(2021, 1, 3)), _version(2, T(2021, 1, 1))]), scratch, "m1")
    assert run() == [(1, 1, T(2021, 1, 3)), (2, 1, T(2021, 1, 1))]
    _land(table(spark, "doc_headers", [_version(1, T(2021, 1, 2), sw=46), _version(2, T(2021, 1, 5), sw=-1)]), scratch, "m2")
    want = [(1, 1, T(2021, 1, 3)), (2, -1, T(2021, 1, 5))]
    assert run() == want
    assert run() == want  # a restart without new files
