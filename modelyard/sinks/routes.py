"""Definitions and target tables for the two operational feeds: fare payments and route changes."""

from modelyard.operators.history import ChangeFeed, FactFeed
from modelyard.sources.schemas import INPUT_TABLES, ROUTE_STATE
from modelyard.sources.store import StoreLayout, DatasetSpec

PAYMENTS = FactFeed(
    key="usage_id",
    happened_at="used_at",
    precedence=(
        "received_at",
        "passengers",
        "amount",
        "route_id",
        "card_id",
        "used_at",
    ),
    month="usage_month",
)

ROUTE_CHANGES = ChangeFeed(
    key=("route_id",),
    changed_at="changed_at",
    change_id="change_id",
    tracked=("route_name", "service_type", "operator_name", "route_status"),
)

_ROUTE_KEY_SCHEMA = "route_id bigint"
_CHANGES = DatasetSpec(INPUT_TABLES["route_changes"], sort_by=ROUTE_CHANGES.key)
_QUARANTINE = DatasetSpec(
    f"{INPUT_TABLES['route_changes']}, reason string",
    sort_by=(ROUTE_CHANGES.change_id,),
)
_VERSIONS = DatasetSpec(
    f"{_ROUTE_KEY_SCHEMA}, version_no int, change_id bigint, {ROUTE_STATE}, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)
_PAYMENTS = DatasetSpec(
    f"{INPUT_TABLES['route_usage']}, {PAYMENTS.month} string",
    partition_by=(PAYMENTS.month,),
    sort_by=(PAYMENTS.key,),
)

USAGE = StoreLayout("usage", {"facts": _PAYMENTS}, "usage_id bigint", incremental=True)
ROUTES = StoreLayout(
    "routes",
    {"states": _CHANGES, "quarantine": _QUARANTINE},
    _ROUTE_KEY_SCHEMA,
    incremental=True,
)
ROUTE_HISTORY = StoreLayout(
    "route_history",
    {"versions": _VERSIONS, "changes": _CHANGES, "quarantine": _QUARANTINE},
    _ROUTE_KEY_SCHEMA,
    incremental=True,
)
