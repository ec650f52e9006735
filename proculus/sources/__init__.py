"""Sources and sinks: declared extract schemas, readers, the layer catalog and table writes."""

from proculus.sources.catalog import (
    LAYERS,
    ensure_layers,
    list_layer_tables,
    register_extract,
    table_row_counts,
    write_table,
)
from proculus.sources.extracts import (
    Extracts,
    list_landing_files,
    read_csv_extract,
    read_csv_records,
    read_extract,
    read_json_entity,
    read_mixed_entities,
)
from proculus.sources.schemas import RAW_SCHEMAS, WAREHOUSE_EXTRACTS

__all__ = [
    "Extracts",
    "LAYERS",
    "RAW_SCHEMAS",
    "WAREHOUSE_EXTRACTS",
    "ensure_layers",
    "list_landing_files",
    "list_layer_tables",
    "read_csv_extract",
    "read_csv_records",
    "read_extract",
    "read_json_entity",
    "read_mixed_entities",
    "register_extract",
    "table_row_counts",
    "write_table",
]
