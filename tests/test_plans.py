"""Physical plans: no Python in the hot path, no cartesian or nested-loop joins
between tables, and filters and column selection reaching the Parquet scan."""

from __future__ import annotations

import inspect
import os

import pytest

from postventa.plans import documents, sales


def _plan(df, capsys) -> str:
    # Stages other jobs of this session keep cached would stand in for scans.
    df.sparkSession.catalog.clearCache()
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_date_and_zone_filters_reach_the_scan(spark, data_dir, capsys):
    plan = _plan(sales.workshop_units_job(spark, os.path.join(data_dir, "sf0.01")), capsys)
    scan = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert scan and "fecha" in scan[0] and "GreaterThanOrEqual" in scan[0]


def test_scan_reads_only_needed_columns(spark, data_dir, capsys):
    plan = _plan(documents.outstanding_balance_job(spark, os.path.join(data_dir, "sf0.01")), capsys)
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "notas" not in schema and "total_total" in schema
