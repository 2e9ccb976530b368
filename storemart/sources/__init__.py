"""Schemas, readers, lookups, database connector and sinks."""

from storemart.sources.raw import RawTables, SchemaMismatch, conform, read_raw
from storemart.sources.schemas import RAW_SCHEMAS, RAW_TABLES, SEED_SCHEMAS
from storemart.sources.seeds import order_statuses, payment_methods, read_seed
from storemart.sources.sinks import publish_view, read_table, write_table

__all__ = [
    "RAW_SCHEMAS", "RAW_TABLES", "SEED_SCHEMAS", "RawTables", "SchemaMismatch",
    "conform", "order_statuses", "payment_methods", "publish_view", "read_raw",
    "read_seed", "read_table", "write_table",
]
