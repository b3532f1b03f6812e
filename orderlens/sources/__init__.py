"""Typed readers, catalog loads and table sinks."""

from orderlens.sources.tables import (
    DELIVERY_SCHEMAS,
    LOYALTY_SCHEMAS,
    SCHEMAS,
    Tables,
    read_table,
    table_path,
)

__all__ = [
    "DELIVERY_SCHEMAS",
    "LOYALTY_SCHEMAS",
    "SCHEMAS",
    "Tables",
    "read_table",
    "table_path",
]
