"""Explicit schemas for the input tables.

Schemas are never inferred, so an area named ``0000002`` stays a string and a missing column reads as null.
"""

MODEL = "area string, model string"
TABLE = f"{MODEL}, table_name string"
RELATIONSHIP_ENDPOINTS = (
    "from_table string, from_column string, to_table string, to_column string"
)
CELLS = "array<struct<field_name: string, raw_value: string>>"
ROUTE_STATE = (
    "route_name string, service_type string, operator_name string, route_status string"
)

INPUT_TABLES = {
    "area_settings": "area string, config_json string",
    "source_files": "area string, rel_path string, file_path string, size_bytes bigint, mtime_ns bigint",
    "model_folders": (
        f"{MODEL}, has_model boolean, has_tables boolean, folder_mtime_ns bigint, version_mtime_ns bigint, "
        "signature_json string"
    ),
    "model_files": f"{MODEL}, rel_path string, content string",
    "dict_tables": f"{TABLE}, table_class string",
    "dict_columns": f"{TABLE}, column_name string, source_type string",
    "dict_measures": f"{TABLE}, measure_name string, dax string",
    "dict_relationships": f"{MODEL}, {RELATIONSHIP_ENDPOINTS}",
    "output_files": "area string, rel_path string, size_bytes bigint, modified_at timestamp_ntz",
    "table_exports": f"row_id bigint, {TABLE}, snapshot_at timestamp_ntz, cells {CELLS}",
    "route_usage": (
        "usage_id bigint, route_id bigint, card_id bigint, used_at timestamp_ntz, passengers int, "
        "amount decimal(18,4), received_at timestamp_ntz"
    ),
    "route_changes": (
        f"change_id bigint, route_id bigint, changed_at timestamp_ntz, {ROUTE_STATE}, note string, "
        "received_at timestamp_ntz"
    ),
}
