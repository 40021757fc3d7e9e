"""Input contracts, readers and writers."""

from postventa.sources.tables import SCHEMAS, read_table, typed_stage

__all__ = ["SCHEMAS", "read_table", "typed_stage"]
