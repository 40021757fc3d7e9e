"""Scalar column expressions.

Date arithmetic follows the operational database's conventions: a difference in hours
counts the hour boundaries crossed (10:59 to 11:01 is one hour) and a difference
in days counts the midnights crossed. Both are computed from calendar fields of
zone-less timestamps, so they do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: str | Column, end: str | Column) -> Column:
    """Midnights crossed from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end`` (negative if earlier), as bigint."""
    days = days_between(start, end).cast("bigint")
    return days * F.lit(24) + F.hour(_col(end)).cast("bigint") - F.hour(_col(start)).cast("bigint")


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def fiscal_number(site: str | Column, point: str | Column, number: str | Column) -> Column:
    """Printed fiscal number: site and emission-point codes (null as '', at most
    4 characters each) followed by the last 9 digits of the running number,
    left-padded with zeros. '001', '002', 123 give '001002000000123'."""
    site_code = F.substring(F.coalesce(_col(site), F.lit("")), 1, 4)
    point_code = F.substring(F.coalesce(_col(point), F.lit("")), 1, 4)
    digits = F.concat(F.lit("000000000"), _col(number).cast("string"))
    return F.concat(site_code, point_code, F.substring(digits, -9, 9))


def text_after_dash(c: str | Column, length: int = 6) -> Column:
    """``length`` characters after the first '-' (from the start if there is none)."""
    col = _col(c)
    return F.substr(col, F.instr(col, "-") + F.lit(1), F.lit(length))


def to_integer(c: str | Column) -> Column:
    """Integer value of a code held as text; blanks and leading zeros are ignored,
    anything that is not an integer gives null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def year_from_text(c: str | Column) -> Column:
    """Whole year from free text: a number rounded half up ('2019.5' gives 2020),
    null for text that is not a number."""
    return F.round(F.trim(_col(c)).try_cast("decimal(38,12)"), 0).try_cast("int")


def normalized_code(c: str | Column) -> Column:
    """Upper case without trailing blanks: how the operational database compares zone and code labels."""
    return F.upper(F.rtrim(_col(c)))


def normalized_vin(c: str | Column) -> Column:
    """VIN in upper case without outer blanks, so that records of one vehicle agree."""
    return F.upper(F.trim(_col(c)))


SPANISH_COLLATION = "es_CI_AI_RTRIM"


def spanish_text(c: str | Column) -> Column:
    """Text under Spark's Spanish collation, ignoring case, accents and trailing
    blanks while keeping ñ apart from n: how the operational database compares names."""
    return F.collate(_col(c), SPANISH_COLLATION)


def compared_text(c: str | Column) -> Column:
    """Plain text that is equal where ``spanish_text`` is, for comparing single letters."""
    return F.translate(F.lower(F.rtrim(_col(c))), "áàâäãéèêëíìîïóòôöõúùûü", "aaaaaeeeeiiiiooooouuuu")


def money_text(c: str | Column) -> Column:
    """Amount as display text: rounded half away from zero to 2 decimals, ',' between
    thousands groups, '.' before the decimals, leading '-' for negatives."""
    rounded = F.round(_col(c).cast("decimal(38,4)"), 2)
    return F.format_number(rounded, 2)


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal with the given wall-clock time, whatever the
    session's or the machine's time zone (built from text, not from a Python
    datetime, which Spark would read as an instant)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def on_days(c: str | Column, start: dt.date | None, end: dt.date | None) -> Column:
    """Timestamp within whole days ``start`` .. ``end`` (23:59 on ``end``
    counts; either bound open when None), written as a half-open range on the
    column itself so the predicate reaches the Parquet scan."""
    col = _col(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= ntz_literal(start))
    if end is not None:
        cond = cond & (col < ntz_literal(end + dt.timedelta(days=1)))
    return cond
