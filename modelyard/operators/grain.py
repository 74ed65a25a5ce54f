"""Key columns for each grain. Every key includes ``area`` to prevent accidental aggregation across areas."""

MODEL_KEY = ("area", "model")
TABLE_KEY = (*MODEL_KEY, "table_name")
SNAPSHOT_KEY = (*TABLE_KEY, "snapshot_at")
LINK_ENDPOINTS = ("from_table", "from_column", "to_table", "to_column")

ENTITY_KEY = ("area", "entity")
ATTRIBUTE_KEY = (*ENTITY_KEY, "attribute")
ENTITY_ENDPOINTS = ("from_entity", "from_attribute", "to_entity", "to_attribute")
