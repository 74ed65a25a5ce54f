"""Discover source models, validate their unpacked folders and detect changes."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    left,
    length,
    lower,
    struct,
    upper,
    when,
)

from modelyard.functions import casts, strict_json, tmdl
from modelyard.operators.grain import MODEL_KEY

SOURCE_SUFFIX = ".pbix"

# File metadata columns used to detect changes to a source file.
SIGNATURE = ("file_name", "file_path", "size_bytes", "mtime_ns")


def sources(source_files: DataFrame) -> DataFrame:
    """Return the model files at the top level of each area's input folder."""
    rel_path = col("rel_path")
    return source_files.filter(
        rel_path.endswith(SOURCE_SUFFIX) & ~rel_path.contains("/")
    ).select(
        "area",
        left(rel_path, length(rel_path) - len(SOURCE_SUFFIX)).alias("model"),
        rel_path.alias("file_name"),
        "file_path",
        "size_bytes",
        "mtime_ns",
    )


def read_signatures(folders: DataFrame) -> DataFrame:
    """Parse ``signature_json`` into a ``signature`` struct (null unless valid) and add ``signature_state``."""
    raw_json = col("signature_json")
    record = col("record")
    state = (
        when(raw_json.isNull(), "absent")
        .when(record.isNull(), "corrupt")
        .otherwise("valid")
    )
    parsed, signature = _signature_parse_expressions()
    return (
        folders.withColumn("record", parsed)
        .withColumns({"signature_state": state, "signature": signature})
        .drop("record", "signature_json")
    )


@cache
def _signature_parse_expressions() -> tuple[Column, Column]:
    # JSON keys of the signature record stored in an unpacked folder.
    keys = name_key, path_key, size_key, mtime_key, time_key = (
        "pbix_name",
        "pbix_path",
        "pbix_size",
        "pbix_mtime_ns",
        "extracted_at",
    )
    record = col("record")
    raw_timestamp = strict_json.get_string_member(record, time_key)
    signature = struct(
        strict_json.get_string_member(record, name_key).alias("file_name"),
        strict_json.get_string_member(record, path_key).alias("file_path"),
        strict_json.get_integer_member(record, size_key).alias("size_bytes"),
        strict_json.get_integer_member(record, mtime_key).alias("mtime_ns"),
        when(
            raw_timestamp.like("____-__-__T__:__:__"),
            casts.parse_timestamp(raw_timestamp),
        ).alias("extracted_at"),
    )
    return strict_json.parse_members(col("signature_json"), keys), when(
        record.isNotNull(), signature
    )


def with_stored_signatures(folders: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add ``signature`` from a signature store instead of the folder's JSON record."""
    stored = signatures.select(*MODEL_KEY, struct(*SIGNATURE).alias("signature"))
    return folders.drop("signature_json").join(stored, list(MODEL_KEY), "left")


def signature_matches(signature: Column) -> Column:
    """Check whether a signature matches the row's source file. Only the path is compared case-insensitively."""

    def normalize_case(path: Column | str) -> Column:
        return upper(lower(path))

    return (
        (signature["file_name"] == col("file_name"))
        & (signature["size_bytes"] == col("size_bytes"))
        & (signature["mtime_ns"] == col("mtime_ns"))
        & (normalize_case(signature["file_path"]) == normalize_case("file_path"))
    )


def detect_changes(source_models: DataFrame, signed_folders: DataFrame) -> DataFrame:
    """Add each source's ``state``, whether its folder is ``reusable`` and the ``action`` to take.

    A changed source is extracted only once its folder is at least as recent as the source; otherwise,
    stale content would be recorded under the new signature. ``source_models`` may be a streaming DataFrame.
    """
    signature_missing = isnull("signature")
    is_folder_fresh = coalesce("version_mtime_ns", "folder_mtime_ns") >= col("mtime_ns")
    state = (
        when(isnull("folder_mtime_ns"), "new")
        .when(~col("has_model") | ~col("has_tables"), "incomplete")
        .when(signature_matches(col("signature")), "current")
        .when(signature_missing & is_folder_fresh, "adopted")
        .when(signature_missing, "stale")
        .otherwise("changed")
    )
    action = (
        when(col("state") == "current", "skip")
        .when(col("state").isin("adopted", "changed") & is_folder_fresh, "extract")
        .otherwise("unpack")
    )
    return (
        source_models.join(signed_folders, list(MODEL_KEY), "left")
        .withColumn("state", state)
        .select(
            *source_models.columns,
            "state",
            col("state").isin("current", "adopted").alias("reusable"),
            action.alias("action"),
            (~signature_missing).alias("was_signed"),
        )
    )


def status(source_models: DataFrame, folders: DataFrame, files: DataFrame) -> DataFrame:
    """Validate each source's folder, adding ``ok`` and a failure ``reason``. Failures are reported, not raised."""
    path = col("rel_path")
    join_keys = list(MODEL_KEY)
    is_definition = tmdl.is_table_file(path) | tmdl.is_relationships_file(path)
    # Two narrow scans: the first reads no content, and null-count statistics let the second skip nearly all of it.
    with_relationships = files.filter(tmdl.is_relationships_file(path)).selectExpr(
        *join_keys, "true AS has_relationships"
    )
    unreadable = (
        files.filter(isnull("content") & is_definition)
        .selectExpr(*join_keys, "true AS damaged")
        .distinct()
    )
    reason = (
        when(isnull("has_model"), "not_unpacked")
        .when(~col("has_model"), "no_model_folder")
        .when(~col("has_tables"), "no_tables_folder")
        .when(isnull("has_relationships"), "no_relationships")
        .when(col("damaged"), "unreadable_file")
    )
    return (
        source_models.join(
            folders.select(*join_keys, "has_model", "has_tables"), join_keys, "left"
        )
        .join(with_relationships, join_keys, "left")
        .join(unreadable, join_keys, "left")
        .select(
            *source_models.columns, reason.isNull().alias("ok"), reason.alias("reason")
        )
    )


def build_refresh_plan(
    source_models: DataFrame, signed_folders: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each source's change state and status, with ``refresh`` true for the models to extract now."""
    validated = status(
        detect_changes(source_models, signed_folders), signed_folders, files
    )
    return validated.withColumn("refresh", expr("ok AND action = 'extract'"))
