"""Typed table reads, stored row order, lineage cuts and sinks."""

from entrisk.sources.tables import SCHEMAS, Tables, read_table, stored_order

__all__ = ["SCHEMAS", "Tables", "read_table", "stored_order"]
