"""Predicates on document headers shared by the billing reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INVOICE = 1
CREDIT_NOTE = -1
SUB_ORDER = 2
WORK_ORDER = 46
VOIDED = 4


def not_voided() -> Column:
    """``anulada`` null or other than the voided status 4."""
    return F.coalesce(F.col("anulada"), F.lit(0)) != VOIDED


def not_remittance_or_transfer() -> Column:
    """Both flags null; a stored 0 still excludes the document."""
    return F.col("es_remision").isNull() & F.col("es_traslado").isNull()


def is_valid_billing() -> Column:
    """Invoices and credit notes that count: not voided, not remittances or transfers."""
    return F.col("sw").isin(INVOICE, CREDIT_NOTE) & not_voided() & not_remittance_or_transfer()


def is_credit_note_type(col: str = "tipo_descripcion") -> Column:
    """Type description starting with 'NC', ignoring case."""
    return F.upper(F.col(col)).startswith("NC")
