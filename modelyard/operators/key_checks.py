"""Primary and foreign key checks, both for arbitrary tables and for the inferred keys of exported entities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, explode_outer, expr

from modelyard.functions import cells
from modelyard.operators import exports as export_rows
from modelyard.operators.grain import ENTITY_KEY, MODEL_KEY, SNAPSHOT_KEY
from modelyard.operators.joins import SaltedJoin, lookup
from modelyard.scratch import checkpoint, materialize


def key_report(
    df: DataFrame,
    key_col: str,
    group_cols: Sequence[str] = (),
    compared: Sequence[str] = (),
) -> DataFrame:
    """Report whether ``key_col`` is unique and non-null within each ``group_cols`` group.

    Returns ``n_rows``, ``n_null_keys``, ``n_distinct_keys``, ``n_duplicated_keys``, ``key_holds`` and
    ``n_conflicting_keys``, the number of keys whose rows differ in a ``compared`` column.
    """
    conflict_exprs = [
        f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in compared
    ]
    key_stats = df.groupBy(*group_cols, key_col).agg(
        count("*").alias("n_rows"),
        expr(" OR ".join(conflict_exprs) or "false").alias("conflicting"),
    )
    report = key_stats.groupBy(*group_cols).agg(
        expr("coalesce(sum(n_rows), 0) AS n_rows"),
        expr(
            f"coalesce(sum(n_rows) FILTER (WHERE {key_col} IS NULL), 0) AS n_null_keys"
        ),
        expr(f"count({key_col}) AS n_distinct_keys"),
        expr(f"count({key_col}) FILTER (WHERE n_rows > 1) AS n_duplicated_keys"),
        expr(f"count({key_col}) FILTER (WHERE conflicting) AS n_conflicting_keys"),
    )
    return report.withColumn(
        "key_holds", expr("n_null_keys = 0 AND n_duplicated_keys = 0")
    )


def orphan_keys(
    children: DataFrame, parents: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the non-null keys of ``children`` missing from ``parents``, with each key's row count as ``n_rows``."""
    key_counts = (
        children.dropna(subset=list(on)).groupBy(*on).agg(count("*").alias("n_rows"))
    )
    return key_counts.join(parents.select(*on).distinct(), list(on), "left_anti")


def check_exported_primary_keys(
    exports: DataFrame, primary_keys: DataFrame
) -> DataFrame:
    """Run :func:`key_report` on every snapshot whose entity has an inferred primary key."""
    entity_rows = export_rows.with_entity(exports)
    keyed_rows = export_rows.with_key_value(
        export_rows.build_salted_join(entity_rows, ENTITY_KEY).lookup(
            entity_rows, primary_keys, "inner"
        )
    )
    # Project down to the key value before dropping duplicate deliveries, so deduplication does not shuffle the cells.
    key_values = keyed_rows.select(
        "row_id", *SNAPSHOT_KEY, "pk_attribute", "key_value"
    ).distinct()
    return key_report(key_values, "key_value", [*SNAPSHOT_KEY, "pk_attribute"]).drop(
        "n_conflicting_keys"
    )


def check_exported_foreign_keys(
    exports: DataFrame, foreign_keys: DataFrame
) -> DataFrame:
    """Find orphaned foreign key values in the latest snapshots of each model that exports both entities."""
    source_key = [*MODEL_KEY, "entity"]
    exported_entities = checkpoint(
        export_rows.with_entity(exports).select(*MODEL_KEY, "entity").distinct()
    )
    fk_checks = materialize(
        _applicable_foreign_keys(
            foreign_keys.dropna().drop("fk_confidence"), exported_entities
        )
    )
    key_attributes = fk_checks.selectExpr(
        *MODEL_KEY,
        "stack(2, entity, fk_attribute, ref_entity, ref_pk) AS (entity, attribute)",
    )

    attribute_sets = key_attributes.groupBy(*source_key).agg(
        collect_set("attribute").alias("wanted")
    )
    salted_join = export_rows.build_salted_join(
        export_rows.with_entity(exports), source_key
    )
    key_fields = cells.select_fields(
        cells.deduplicate_fields(cells.canonicalize_cells("cells")), "wanted"
    )
    value_counts = checkpoint(
        salted_join.lookup(
            export_rows.with_entity(export_rows.latest_snapshots(exports)),
            attribute_sets,
            "inner",
        )
        .select(
            *source_key, explode_outer(key_fields).alias("attribute", "orphan_value")
        )
        .filter("orphan_value IS NOT NULL")
        .groupBy(*source_key, "attribute", "orphan_value")
        .agg(count("*").alias("n_rows"))
    )
    children = value_counts.withColumnRenamed("attribute", "fk_attribute")
    parents = value_counts.selectExpr(
        *MODEL_KEY, "entity AS ref_entity", "attribute AS ref_pk", "orphan_value"
    )
    return (
        SaltedJoin.fitted_to(
            children, [*source_key, "fk_attribute"], spread_by="orphan_value"
        )
        .lookup(children, fk_checks, "inner")
        .join(parents, parents.columns, "left_anti")
        .select(
            *MODEL_KEY,
            "entity",
            "fk_attribute",
            "ref_entity",
            "orphan_value",
            "ref_pk",
            "n_rows",
        )
    )


def _applicable_foreign_keys(
    foreign_keys: DataFrame, exported_entities: DataFrame
) -> DataFrame:
    """Return one row per foreign key and model that exports both of its entities.

    Each key is joined first on the entity that appears in fewer models. Starting from a date table
    that every model has would pair every key with every model in the area.
    """
    model_counts = exported_entities.groupBy(*ENTITY_KEY).count()
    for endpoint in ("entity", "ref_entity"):
        endpoint_counts = model_counts.selectExpr(
            "area", f"entity AS {endpoint}", f"count AS {endpoint}_models"
        )
        foreign_keys = lookup(
            foreign_keys, endpoint_counts, ["area", endpoint], "inner"
        )
    with_join_order = foreign_keys.selectExpr(
        "*",
        "if(entity_models <= ref_entity_models, entity, ref_entity) AS rarer",
        "if(entity_models <= ref_entity_models, ref_entity, entity) AS commoner",
    )
    candidates = lookup(
        with_join_order,
        exported_entities.withColumnRenamed("entity", "rarer"),
        ["area", "rarer"],
        "inner",
    )
    applicable = lookup(
        candidates,
        exported_entities.withColumnRenamed("entity", "commoner"),
        [*MODEL_KEY, "commoner"],
        "left_semi",
    )
    return applicable.select(
        *MODEL_KEY, "entity", "fk_attribute", "ref_entity", "ref_pk"
    )
