"""Validate each area's settings file and resolve its paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from modelyard.functions import strict_json
from modelyard.functions.text import empty_to_null, strip

DEFAULT_BASE_DIR = "/srv/bi"

# Maps each output column to its key in the settings' `paths` object and its default value.
PATH_SETTINGS = {
    "input_path": ("pbix_in", "PBIXs"),
    "unpack_path": ("pbix_descompuestos", "PBIXs_descompuestos"),
    "output_path": ("output", "PBIXs_output"),
    "log_path": ("log_file", "proceso_pbix.log"),
}


def resolve(area_settings: DataFrame, base_dir: str = DEFAULT_BASE_DIR) -> DataFrame:
    """Return one row per area with its config state and paths, resolving relative paths against ``base_dir/<area>``.

    A setting is used only if it is a non-blank string. Invalid settings fall back to the
    defaults; only an area with no settings at all cannot be launched.
    """
    config_json = col("config_json")
    document = col("document")
    paths = col("paths")
    path_keys = [key for key, _ in PATH_SETTINGS.values()]

    def get_setting(parsed: Column, key: str, default: Column) -> Column:
        return coalesce(
            empty_to_null(strip(strict_json.get_string_member(parsed, key))), default
        )

    def to_absolute_path(path: Column) -> Column:
        return when(path.startswith("/"), path).otherwise(
            concat_ws("/", lit(base_dir.rstrip("/")), "area", path)
        )

    return (
        area_settings.withColumn(
            "document", strict_json.parse_members(config_json, ["area_id", "paths"])
        )
        .withColumn("paths", strict_json.get_nested_json(document, "paths"))
        .withColumn("paths", strict_json.parse_members(paths, path_keys))
        .withColumn("area_id", get_setting(document, "area_id", col("area")))
        .withColumns(
            {
                name: get_setting(paths, key, lit(default))
                for name, (key, default) in PATH_SETTINGS.items()
            }
        )
        .select(
            "area",
            when(config_json.isNull(), "missing")
            .when(document.isNull(), "invalid")
            .otherwise("ok")
            .alias("config_state"),
            "area_id",
            (col("area_id") == col("area")).alias("id_matches"),
            *(to_absolute_path(col(name)).alias(name) for name in PATH_SETTINGS),
            config_json.isNotNull().alias("can_launch"),
        )
    )
