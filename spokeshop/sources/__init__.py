"""Reading, writing and naming the shop tables."""

from spokeshop.sources.tables import (
    Tables,
    read_table,
    read_tables,
    register_views,
    write_table,
    write_tables,
)

__all__ = ["Tables", "read_table", "read_tables", "register_views", "write_table", "write_tables"]
