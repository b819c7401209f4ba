"""Readers for the landed tables (raw records and load audits)."""

from civicledger.sources.tables import (
    AUDIT_TABLES,
    EXPECTED_RESOURCES,
    RAW_TABLE_BY_RESOURCE,
    RAW_TABLES,
    RawInputs,
    read_table,
)

__all__ = [
    "AUDIT_TABLES",
    "EXPECTED_RESOURCES",
    "RAW_TABLE_BY_RESOURCE",
    "RAW_TABLES",
    "RawInputs",
    "read_table",
]
