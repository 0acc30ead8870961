"""Schemas, keys and partition specs for every table the library reads or writes.

Schemas are always declared, never inferred. Columns that start with an underscore are internal load
metadata and not part of a table's public schema; files written by other tools may lack them.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``partition_by`` maps each partition column to the SQL expression that computes it. Data files
    contain all declared columns, so each partition directory can be read independently.
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...] = ()
    partition_by: Mapping[str, str] = field(default_factory=dict)
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(f"not a usable table name: {self.name!r}")

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(self.columns)

    @property
    def names(self) -> list[str]:
        """All column names, in declared order."""
        return [column.split()[0] for column in self.columns]

    @property
    def types(self) -> dict[str, str]:
        """Each column's declared type, by name."""
        return dict(column.split(maxsplit=1) for column in self.columns)

    def casts(self, names: Iterable[str]) -> list[str]:
        """Return SQL expressions that cast the given columns to their declared types."""
        return [f"CAST({name} AS {self.types[name]}) AS {name}" for name in names]

    @property
    def has_surrogate_id(self) -> bool:
        """Whether ``id`` is a surrogate key generated at load time."""
        return "id" in self.names and "id" not in self.key

    @property
    def public_names(self) -> list[str]:
        """Column names, excluding load metadata."""
        return [name for name in self.names if not name.startswith("_")]

    @property
    def business_names(self) -> list[str]:
        """Column names, excluding load metadata and the surrogate key."""
        return [
            name
            for name in self.public_names
            if name != "id" or not self.has_surrogate_id
        ]


MONTH = ("settlement_year", "settlement_month")
COURIER_MONTH = ("courier_id", *MONTH)
RESTAURANT_DAY = ("restaurant_id", "settlement_date")

# A document's arrival order: run timestamp, then feed row or page, then index within the page.
RECEIVED = "_received struct<run_ts: timestamp_ntz, arrival: bigint, position: int>"
# Optional boolean column in an upsert source. When true, the stored row with this key is deleted.
DELETE = "_delete"

_MONTH_COLUMNS = ("settlement_year int", "settlement_month int")
_BY_SETTLEMENT_MONTH = {"year": "settlement_year", "month": "settlement_month"}
_DELIVERY_COLUMNS = (
    "delivery_id string",
    "order_id string",
    "order_ts timestamp_ntz",
    "courier_ext_id string",
    "address string",
    "delivery_ts timestamp_ntz",
    "rate int",
    "order_sum decimal(14,2)",
    "tip_sum decimal(14,2)",
)


def _partition_by_period(period: str, time_expr: str) -> dict[str, str]:
    """Return a weekly or monthly partition spec whose value is the first day of the period."""
    return {period: f"trunc(date({time_expr}), '{period}')"}


# Raw feeds, as fetched from the source systems.

COURIER_FEED = Table(
    "courier_feed", ("feed_id bigint", "run_ts timestamp_ntz", "payload string")
)
DELIVERY_PAGES = Table(
    "delivery_pages",
    (
        "page_id bigint",
        "fetch_id bigint",
        "run_ts timestamp_ntz",
        "page_offset int",
        "body string",
    ),
)
RESTAURANT_FEED = Table(
    "restaurant_feed",
    (
        "feed_id bigint",
        "run_ts timestamp_ntz",
        "object_id string",
        "object_value string",
        "update_ts timestamp_ntz",
    ),
)
BONUS_RANK_FEED = Table(
    "bonus_rank_feed",
    (
        "feed_id bigint",
        "rank_id bigint",
        "rank_name string",
        "bonus_percent decimal(19,5)",
        "min_payment_threshold decimal(19,5)",
    ),
)
BONUS_USER_FEED = Table(
    "bonus_user_feed", ("feed_id bigint", "user_id bigint", "order_user_id string")
)

# Staging layer: the latest raw record for each key.

STAGED_COURIERS = Table(
    "stg_couriers",
    ("id bigint", "courier_ext_id string", "payload string", RECEIVED),
    key=("courier_ext_id",),
)
STAGED_DELIVERIES = Table(
    "stg_deliveries",
    (
        "id bigint",
        "delivery_id string",
        "payload string",
        RECEIVED,
        # Index columns, extracted so that loads can look up rows without parsing the payload.
        "_order_id string",
        "_courier_ext_id string",
        "_delivery_ts timestamp_ntz",
    ),
    key=("delivery_id",),
    partition_by=_partition_by_period("week", "_delivery_ts"),
)
STAGED_RESTAURANTS = Table(
    "ordersystem_restaurants",
    (
        "id bigint",
        "object_id string",
        "object_value string",
        "update_ts timestamp_ntz",
        RECEIVED,
    ),
    key=("object_id",),
)
STAGED_RANKS = Table(
    "bonussystem_ranks",
    (
        "id bigint",
        "name string",
        "bonus_percent decimal(19,5)",
        "min_payment_threshold decimal(19,5)",
    ),
    key=("id",),
)
STAGED_ACCOUNTS = Table(
    "bonussystem_users",
    ("id bigint", "order_user_id string", "_times_received bigint"),
    key=("id",),
)

# Core layer: typed dimension and fact tables.

COURIERS = Table(
    "dm_couriers",
    ("id bigint", "courier_ext_id string", "courier_name string", RECEIVED),
    key=("courier_ext_id",),
)
DELIVERIES = Table(
    "dm_deliveries",
    (
        "id bigint",
        "order_id string",
        "order_ts timestamp_ntz",
        "delivery_id string",
        "courier_id bigint",
        "address string",
        "delivery_ts timestamp_ntz",
        "rate int",
        "order_sum decimal(14,2)",
        "tip_sum decimal(14,2)",
        RECEIVED,
    ),
    key=("order_id",),
    # The ledger reads whole months, while an update rewrites only its weekly partition.
    partition_by=_partition_by_period("month", "order_ts")
    | _partition_by_period("week", "order_ts"),
)
SALE_LINES = Table(
    "fct_product_sales",
    (
        "order_id bigint",
        "product_id bigint",
        "quantity int",
        "price decimal(14,2)",
        "total_sum decimal(14,2)",
        "bonus_payment decimal(14,2)",
        "bonus_grant decimal(14,2)",
    ),
)
ORDERS = Table(
    "dm_orders",
    (
        "id bigint",
        "order_key string",
        "restaurant_id bigint",
        "timestamp_id bigint",
        "order_user_id string",
        "order_status string",
    ),
    key=("id",),
)
RESTAURANTS = Table(
    "dm_restaurants",
    ("id bigint", "restaurant_ext_id string", "restaurant_name string"),
    key=("id",),
)
PRODUCTS = Table(
    "dm_products",
    (
        "id bigint",
        "restaurant_ext_id string",
        "product_ext_id string",
        "product_name string",
        "category string",
        "price decimal(14,2)",
        "first_listed_ts timestamp_ntz",
        "last_listed_ts timestamp_ntz",
        "on_menu boolean",
    ),
    key=("restaurant_ext_id", "product_ext_id"),
)
TIMESTAMPS = Table(
    "dm_timestamps", ("id bigint", "ts timestamp_ntz", "ts_date date"), key=("id",)
)
COURIER_NAMES = Table(
    "courier_name_history",
    (
        "courier_ext_id string",
        "version int",
        "courier_name string",
        "valid_from timestamp_ntz",
        "valid_to timestamp_ntz",
    ),
    key=("courier_ext_id", "version"),
)
ORDER_KEYS = Table(
    "order_keys",
    ("order_id string", "id bigint", "first_run_ts timestamp_ntz"),
    key=("order_id",),
)

# Data marts.

LEDGER = Table(
    "dm_courier_ledger",
    (
        "id bigint",
        "courier_id bigint",
        "courier_name string",
        *_MONTH_COLUMNS,
        "orders_count int",
        "orders_total_sum decimal(10,2)",
        "rate_avg decimal(3,2)",
        "order_processing_fee decimal(10,2)",
        "courier_order_sum decimal(10,2)",
        "courier_tips_sum decimal(10,2)",
        "courier_reward_sum decimal(10,2)",
    ),
    key=COURIER_MONTH,
    partition_by=_partition_by_period(
        "month", "make_date(settlement_year, settlement_month, 1)"
    ),
)
LEDGER_CORRECTIONS = Table(
    "ledger_corrections",
    (
        "courier_id bigint",
        *_MONTH_COLUMNS,
        "change_type string",
        "reward_before decimal(18,2)",
        "reward_after decimal(18,2)",
        "reward_correction decimal(18,2)",
        "tips_correction decimal(18,2)",
        "_corrects_version bigint",
    ),
)
SETTLEMENT_REPORT = Table(
    "dm_settlement_report",
    (
        "restaurant_id bigint",
        "settlement_date date",
        "restaurant_name string",
        "orders_count int",
        "orders_total_sum decimal(18,2)",
        "orders_bonus_payment_sum decimal(18,2)",
        "orders_bonus_granted_sum decimal(18,2)",
        "order_processing_fee decimal(18,2)",
        "restaurant_reward_sum decimal(18,2)",
    ),
    key=RESTAURANT_DAY,
    partition_by=_partition_by_period("month", "settlement_date"),
)
# The same table partitioned by day. Jobs always use the partition spec a table was created with.
SETTLEMENT_REPORT_BY_DAY = replace(
    SETTLEMENT_REPORT, partition_by={"day": "settlement_date"}
)
SETTLEMENT_CORRECTIONS = Table(
    "settlement_corrections",
    (
        "restaurant_id bigint",
        "settlement_date date",
        "change_type string",
        "reward_before decimal(18,2)",
        "reward_after decimal(18,2)",
        "reward_correction decimal(18,2)",
        "fee_correction decimal(18,2)",
        "_corrects_version bigint",
    ),
)
DAILY_SKETCHES = Table(
    "daily_order_sketches",
    ("settlement_date date", "line_count bigint", "orders binary", "buyers binary"),
    key=("settlement_date",),
)

# Exports for downstream teams and systems.

DELIVERY_EXPORT = Table(
    "delivery_export",
    (
        "order_id string",
        "order_ts timestamp_ntz",
        "delivery_id string",
        "courier_id string",
        "address string",
        "delivery_ts timestamp_ntz",
        "rate int",
        "sum decimal(14,2)",
        "tip_sum decimal(14,2)",
    ),
    key=("order_id",),
    partition_by=_partition_by_period("month", "delivery_ts"),
    format="json",
    options={"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
)
COURIER_STATEMENTS = Table(
    "courier_statements",
    (
        "courier_id bigint",
        "courier_name string",
        *_MONTH_COLUMNS,
        "reward decimal(18,2)",
        "tips decimal(18,2)",
        "orders_ytd bigint",
        "reward_ytd decimal(18,2)",
        "tips_ytd decimal(18,2)",
    ),
    key=COURIER_MONTH,
    partition_by=_BY_SETTLEMENT_MONTH,
    format="csv",
    options={
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)
RESTAURANT_STATEMENTS = Table(
    "restaurant_statements",
    (
        "restaurant_id bigint",
        "restaurant_name string",
        *_MONTH_COLUMNS,
        "days bigint",
        "days_without_reward bigint",
        "orders_count bigint",
        "orders_total_sum decimal(18,2)",
        "fee_sum decimal(18,2)",
        "reward_sum decimal(18,2)",
    ),
    key=("restaurant_id", *MONTH),
    partition_by=_BY_SETTLEMENT_MONTH,
)

# Load state and rejected records. Several jobs share these tables, each in its own partitions.

WORKFLOW_SETTINGS = Table(
    "srv_wf_settings",
    ("id bigint", "workflow_key string", "workflow_settings string"),
    key=("workflow_key",),
    partition_by={"workflow": "workflow_key"},
)
WORKFLOW_RUNS = Table(
    "workflow_runs",
    (
        "run_ts timestamp_ntz",
        "workflow_key string",
        "mark_before timestamp_ntz",
        "mark_after timestamp_ntz",
        "accepted bigint",
        "skipped_late bigint",
        "rejected bigint",
        "workflow_settings string",
    ),
    key=("workflow_key", "run_ts"),
    partition_by={"workflow": "workflow_key"},
)
QUARANTINE = Table(
    "quarantine",
    (
        "step_name string",
        "record_id string",
        "first_run_ts timestamp_ntz",
        "reasons string",
        "rejected boolean",
        "payload string",
        # Deduplication key: identical records share a digest across repeated rejections.
        "_digest string",
    ),
    partition_by={"step": "step_name"} | _partition_by_period("month", "first_run_ts"),
)
ORPHANS = Table(
    "quarantined_orphans",
    (
        "delivery_id string",
        "courier_ext_id string",
        "order_sum decimal(14,2)",
        "skipped_run_ts timestamp_ntz",
        "times_skipped bigint",
        "status string",
        "payload string",
        RECEIVED,
    ),
    key=("delivery_id",),
)

# Tables maintained by streaming jobs.

DELIVERY_VERSIONS = Table(
    "delivery_versions",
    _DELIVERY_COLUMNS,
    partition_by=_partition_by_period("week", "delivery_ts"),
)
HOURLY_DELIVERIES = Table(
    "hourly_deliveries",
    (
        "window_start timestamp_ntz",
        "window_end timestamp_ntz",
        "deliveries bigint",
        "orders_total_sum decimal(18,2)",
        "tips_sum decimal(18,2)",
        "low_ratings bigint",
        "slow bigint",
    ),
    key=("window_start",),
)
COUNTED_ORDERS = Table(
    "counted_orders",
    ("order_id bigint", "settlement_date date"),
    key=("order_id",),
    partition_by={"day": "settlement_date"},
)
COURIER_LISTINGS = Table(
    "courier_first_listings",
    ("courier_ext_id string", "known_from timestamp_ntz"),
    key=("courier_ext_id",),
)
HELD_DELIVERIES = Table(
    "held_deliveries",
    (
        "delivery_id string",
        "courier_ext_id string",
        "first_run_ts timestamp_ntz",
        "released_run_ts timestamp_ntz",
        "status string",
        "order_sum decimal(14,2)",
        "payload string",
        RECEIVED,
    ),
    key=("delivery_id", "courier_ext_id"),
    partition_by=_partition_by_period("week", "first_run_ts"),
)
RELEASED_DELIVERIES = replace(HELD_DELIVERIES, name="released_deliveries")
TIMELY_SIGHTINGS = replace(HELD_DELIVERIES, name="timely_sightings", key=())
MATCH_SIDES = Table(
    "order_match_sides",
    (
        "order_key string",
        "order_day date",
        # Populated for order rows only.
        "dm_order_id bigint",
        "restaurant_id bigint",
        "ordered_ts timestamp_ntz",
        # Populated for delivery rows only.
        "delivery_id string",
        "courier_id bigint",
        "delivery_ts timestamp_ntz",
    ),
    partition_by={"day": "order_day"},
)
ORDER_MATCHES = Table(
    "order_delivery_matches",
    (
        "dm_order_id bigint",
        "delivery_id string",
        "restaurant_id bigint",
        "courier_id bigint",
        "ordered_ts timestamp_ntz",
        "delivery_ts timestamp_ntz",
    ),
    key=("dm_order_id", "delivery_id"),
)


def get_tables_by_name() -> dict[str, Table]:
    """Return this module's tables by name, using the first definition when a name is shared."""
    tables: dict[str, Table] = {}
    for value in globals().values():
        if isinstance(value, Table):
            tables.setdefault(value.name, value)
    return tables
