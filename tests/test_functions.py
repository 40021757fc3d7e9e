"""Column expressions on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from postventa.functions import (
    days_between,
    fiscal_number,
    hours_between,
    money_text,
    ntz_literal,
    on_days,
    spanish_text,
    text_after_dash,
    to_integer,
    year_from_text,
)
from postventa.sources import typed_stage


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_hours_count_boundaries(spark):
    rows = [
        (dt.datetime(2021, 1, 1, 10, 59), dt.datetime(2021, 1, 1, 11, 1)),
        (dt.datetime(2021, 1, 1, 11, 1), dt.datetime(2021, 1, 1, 10, 59)),
        (dt.datetime(2021, 1, 1, 23, 30), dt.datetime(2021, 1, 2, 0, 10)),
        (dt.datetime(2021, 1, 1, 8, 0), None),
    ]
    got = _one(spark, hours_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", rows)
    assert got == [1, -1, 1, None]


def test_days_count_midnights(spark):
    rows = [(dt.datetime(2021, 2, 28, 23, 59), dt.datetime(2021, 3, 1, 0, 1)), (dt.datetime(2024, 2, 28), dt.datetime(2024, 3, 1))]
    assert _one(spark, days_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", rows) == [1, 2]


def test_fiscal_number(spark):
    rows = [("001", "002", 123), (None, "002", 1), ("00123", "0020", 1234567890), ("001", None, 5)]
    got = _one(spark, fiscal_number("s", "p", "n"), "s string, p string, n bigint", rows)
    assert got == ["001002000000123", "002000000001", "00120020234567890", "001000000005"]


def test_text_after_dash(spark):
    rows = [("REP-TALLER LATONERIA",), ("ACCESORIOS",), ("A-B",)]
    assert _one(spark, text_after_dash("c"), "c string", rows) == ["TALLER", "ACCESO", "B"]


def test_to_integer(spark):
    rows = [("007",), (" 7 ",), ("250",), ("x1",), ("",), (None,), ("2019.5",)]
    assert _one(spark, to_integer("c"), "c string", rows) == [7, 7, 250, None, None, None, None]


def test_money_text(spark):
    rows = [("1234567.125",), ("-0.5",), ("0.004",), (None,)]
    got = _one(spark, money_text(F.col("c").cast("decimal(16,4)")), "c string", rows)
    assert got == ["1,234,567.13", "-0.50", "0.00", None]


def test_spanish_collation_equality(spark):
    rows = [("Ramírez López ",), ("RAMIREZ LOPEZ",), ("PEÑA",), ("PENA",), (" ramirez lopez",)]
    df = spark.createDataFrame(rows, "c string")
    same = [r[0] for r in df.select(spanish_text("c") == F.lit("ramirez lopez")).collect()]
    assert same == [True, True, False, False, False]
    enye = [r[0] for r in df.select(spanish_text("c") == F.lit("peña")).collect()]
    assert enye == [False, False, True, False, False]


def test_year_from_text(spark):
    rows = [("2019.5",), (" 2021 ",), ("0",), ("",), ("abc",), (None,), ("2019.49995",)]
    assert _one(spark, year_from_text("c"), "c string", rows) == [2020, 2021, 0, None, None, None, 2019]


def test_literals_ignore_session_zone(spark):
    rows = [(dt.datetime(2023, 6, 30, 23, 30),), (dt.datetime(2023, 7, 1, 0, 30),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Guayaquil")
        got = [r[0] for r in df.select(on_days("t", dt.date(2023, 6, 1), dt.date(2023, 6, 30))).collect()]
        noon = df.select(ntz_literal(dt.datetime(2023, 6, 30, 12)).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [True, False]
    assert noon == "2023-06-30 12:00:00"


def test_typed_stage_matches_names_and_casts(spark):
    # made-up feed rows as an extract might deliver them: upper-case names, text values
    raw = spark.createDataFrame(
        [("2023-06-01 10:00:00", "Zona 1", "12.5", "TALLER", "x")],
        "FECHA string, ZONA string, NETO string, Canal string, extra string",
    )
    row = typed_stage(raw, "parts_feed").first()
    assert row.fecha == dt.datetime(2023, 6, 1, 10) and row.zona == "Zona 1" and row.canal == "TALLER"
    assert row.neto == Decimal("12.5000") and row.registrado is None and row.marca is None
    assert "extra" not in typed_stage(raw, "parts_feed").columns
