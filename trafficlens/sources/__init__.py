"""Reading the web tables and writing results."""

from trafficlens.sources.schemas import (
    ORDERS_SCHEMA,
    PAGEVIEWS_SCHEMA,
    SESSIONS_SCHEMA,
    TABLE_SCHEMAS,
)
from trafficlens.sources.tables import (
    SchemaMismatch,
    WebTables,
    check_schema,
    read_table,
    read_web_tables,
    register_web_tables,
    table_path,
)

__all__ = [
    "ORDERS_SCHEMA",
    "PAGEVIEWS_SCHEMA",
    "SESSIONS_SCHEMA",
    "TABLE_SCHEMAS",
    "SchemaMismatch",
    "WebTables",
    "check_schema",
    "read_table",
    "read_web_tables",
    "register_web_tables",
    "table_path",
]
