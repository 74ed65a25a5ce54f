"""Load exported tables into the raw and refined warehouse layers.

Entities share datasets and are sorted within files. Partitioning by entity would produce millions of small
files, because most entities are small and their number grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from modelyard import labels
from modelyard.functions import casts
from modelyard.operators import conforming, landing, snapshots
from modelyard.operators import exports as export_rows
from modelyard.operators.grain import ENTITY_KEY, SNAPSHOT_KEY, TABLE_KEY
from modelyard.operators.joins import lookup
from modelyard.scratch import materialize
from modelyard.sinks.increments import read_existing_ids
from modelyard.sources import schemas
from modelyard.sources.store import StoreLayout, DatasetSpec, VersionedStore

_EXPORT_SCHEMA = schemas.INPUT_TABLES["table_exports"]
_SNAPSHOT_SCHEMA = f"{schemas.TABLE}, snapshot_at timestamp_ntz"
_VALUE_FIELDS = ", ".join(
    f"{name}: {data_type}" for name, data_type in casts.VALUE_FIELDS.items()
)
_TYPED_VALUE_SCHEMA = f"struct<attribute: string, target_type: string, {_VALUE_FIELDS}>"

BRONZE = StoreLayout(
    "bronze",
    {
        "rows": DatasetSpec(
            f"{_EXPORT_SCHEMA}, bronze_object string, lineage_key string, reason string, zone string",
            partition_by=("zone",),
            sort_by=("area", "bronze_object", "snapshot_at"),
        )
    },
    key_schema=_SNAPSHOT_SCHEMA,
    incremental=True,
)

CONFORMED = StoreLayout(
    "conformed",
    {
        "rows": DatasetSpec(
            f"row_id bigint, {_SNAPSHOT_SCHEMA}, entity string, values array<{_TYPED_VALUE_SCHEMA}>, failed_attributes array<string>",
            sort_by=ENTITY_KEY,
        )
    },
)

PARTITIONED = StoreLayout(
    "partitioned",
    {
        "rows": DatasetSpec(
            f"{_EXPORT_SCHEMA}, entity string, partition_column string, layout string, partition_value string",
            partition_by=("layout", "partition_value"),
            sort_by=ENTITY_KEY,
        ),
        "layouts": DatasetSpec(
            "area string, entity string, partition_column string, layout string"
        ),
    },
)

_VALIDITY_SCHEMA = "history_strategy string, key_value string, valid_to timestamp_ntz"
_TABLE_PLANS = DatasetSpec(
    f"{schemas.TABLE}, last_snapshot_at timestamp_ntz, pk_attribute string, history_strategy string, planned boolean"
)

SILVER = StoreLayout(
    "silver",
    {
        "rows": DatasetSpec(f"{_EXPORT_SCHEMA}, {_VALIDITY_SCHEMA}", sort_by=TABLE_KEY),
        "snapshot_log": DatasetSpec(_EXPORT_SCHEMA, sort_by=("snapshot_at",)),
        "tables": _TABLE_PLANS,
        "quarantine": DatasetSpec(f"{_EXPORT_SCHEMA}, pk_attribute string"),
    },
    key_schema=schemas.TABLE,
    incremental=True,
)

REFINED = StoreLayout(
    "refined",
    {
        "rows": DatasetSpec(
            f"{CONFORMED.relations['rows'].schema}, lineage_key string, {_VALIDITY_SCHEMA}",
            sort_by=ENTITY_KEY,
        ),
        "tables": _TABLE_PLANS,
        "quarantine": DatasetSpec(
            f"{_EXPORT_SCHEMA}, pk_attribute string, reason string"
        ),
        "key_counts": DatasetSpec(f"{_SNAPSHOT_SCHEMA}, n_keyed bigint, n_keys bigint"),
    },
    key_schema=schemas.TABLE,
    incremental=True,
)


def land_snapshots(
    store: VersionedStore, exports_df: DataFrame, tables: DataFrame, run_id: str
) -> None:
    """Ingest full snapshots into :data:`BRONZE`, overwriting matching snapshots and leaving others unchanged."""
    store.publish(
        run_id,
        {"rows": landing.validate_exports(exports_df, tables)},
        scope=exports_df.select(*SNAPSHOT_KEY).distinct(),
    )


def land_new_rows(
    store: VersionedStore, batch_df: DataFrame, tables: DataFrame, run_id: str
) -> None:
    """Append a batch to :data:`BRONZE`, deduplicating on ``row_id`` no matter how late duplicates arrive."""
    existing_ids_df = read_existing_ids(store, "rows", batch_df, "row_id")
    with store.new_version(run_id) as pending:
        pending.append(
            rows=landing.validate_exports(batch_df, tables).join(
                existing_ids_df, "row_id", "left_anti"
            )
        )


def load_by_policy(
    store: VersionedStore, batch_df: DataFrame, load_plans_df: DataFrame, run_id: str
) -> None:
    """Merge snapshots into :data:`SILVER`, rewriting only the tables present in the batch.

    The merge is idempotent and accepts out-of-order snapshots. ``tables`` stores each table's load plan, and
    ``quarantine`` stores rows with a null key. SCD Type 2 tables also keep a ``snapshot_log``, because an unchanged
    row creates no version at first, but does if a late-arriving snapshot is inserted before it. The log is only
    read from the batch's earliest snapshot onward, so an in-order batch reads no log rows.
    """
    with store.new_version(
        run_id, scope=batch_df.select(*TABLE_KEY).distinct()
    ) as pending:
        pending.replace(
            tables=_resolve_table_plans(
                pending.stored("tables"), batch_df, load_plans_df
            )
        )
        (min_snapshot_at,) = batch_df.selectExpr("string(min(snapshot_at))").first()
        snapshot_log_df = pending.stored("snapshot_log").filter(
            col("snapshot_at") >= lit(min_snapshot_at).cast("timestamp_ntz")
        )
        incoming_df = snapshots.normalize_cells(batch_df)
        combined_df = (
            pending.stored("rows")
            .select(*batch_df.columns)
            .unionByName(snapshot_log_df)
            .unionByName(incoming_df)
        )
        salted_join = export_rows.build_salted_join(combined_df, TABLE_KEY)
        plans_df = pending.read("tables").filter("planned")
        pending.replace(
            rows=snapshots.apply_history(
                salted_join.lookup(combined_df, plans_df, "inner")
            )
        )

        scd2_plans_df = plans_df.filter(col("history_strategy") == labels.SCD_TYPE_2)
        scd2_rows_df = salted_join.lookup(
            incoming_df, scd2_plans_df, "inner", once=True
        )
        null_key_df = export_rows.with_key_value(
            salted_join.lookup(batch_df, plans_df, "inner")
        ).filter("key_value IS NULL")
        pending.append(
            snapshot_log=scd2_rows_df.join(snapshot_log_df, "row_id", "left_anti"),
            quarantine=export_rows.deduplicate_rows(null_key_df).join(
                pending.stored("quarantine"), "row_id", "left_anti"
            ),
        )


def refine(
    store: VersionedStore,
    bronze_df: DataFrame,
    tables: DataFrame,
    load_plans_df: DataFrame,
    target_types_df: DataFrame,
    run_id: str,
) -> None:
    """Rebuild ``tables`` in :data:`REFINED` from all their bronze rows, applying history strategies and type casts.

    The raw layer retains every snapshot, so late or corrected snapshots need no special handling. Key matching and
    change detection use raw strings, and a failed cast does not reject the row. Rows are joined to their load plans
    once, and the result is reused for the quarantine, ``key_counts`` and history.
    """
    salted_join = export_rows.build_salted_join(bronze_df, TABLE_KEY)
    with store.new_version(run_id, scope=tables) as pending:
        snapshot_keys_df = (
            bronze_df.select(*SNAPSHOT_KEY)
            .distinct()
            .join(tables, list(TABLE_KEY), "left_semi")
        )
        pending.replace(
            tables=_resolve_table_plans(
                pending.stored("tables"), snapshot_keys_df, load_plans_df
            )
        )
        with_plans_df = salted_join.lookup(
            bronze_df, pending.read("tables").filter("planned"), "inner"
        )
        keyed_df = materialize(
            export_rows.with_key_value(with_plans_df).drop(
                "bronze_object", "reason", "zone", "planned"
            )
        )
        null_key_df = keyed_df.filter("key_value IS NULL").withColumn(
            "reason", lit("no_key")
        )
        pending.replace(quarantine=null_key_df, key_counts=landing.count_keys(keyed_df))
        history_df = materialize(
            snapshots.apply_history(keyed_df).drop("pk_attribute", "last_snapshot_at")
        )
        pending.replace(rows=conforming.cast_rows(history_df, target_types_df))


def _resolve_table_plans(
    existing_plans_df: DataFrame, batch_df: DataFrame, load_plans_df: DataFrame
) -> DataFrame:
    """Return the load plan and latest snapshot timestamp for each table in the batch.

    An existing plan takes precedence over an incoming one. Otherwise a later catalog change could rekey
    or drop existing history.
    """
    latest_snapshots_df = batch_df.groupBy(*TABLE_KEY).agg(
        F.max("snapshot_at").alias("last_snapshot_at")
    )
    incoming_plans_df = lookup(
        export_rows.with_entity(latest_snapshots_df), load_plans_df, ENTITY_KEY
    )
    return (
        incoming_plans_df.alias("offered")
        .join(existing_plans_df.alias("stored"), list(TABLE_KEY), "left")
        .selectExpr(
            *TABLE_KEY,
            "greatest(stored.last_snapshot_at, offered.last_snapshot_at) AS last_snapshot_at",
            "if(stored.planned, stored.pk_attribute, offered.pk_attribute) AS pk_attribute",
            "if(stored.planned, stored.history_strategy, offered.history_strategy) AS history_strategy",
        )
        .withColumn("planned", isnotnull("pk_attribute"))
    )
