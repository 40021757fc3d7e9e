"""Small typed input tables built from dictionaries, for hand-computed tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postventa.sources.tables import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Rows of table ``name`` with its declared schema; missing columns are null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    if unknown:
        raise KeyError(f"{name} has no columns {sorted(unknown)}")
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
