"""Input table schemas: columns, types and accepted variations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """The expected schema of a table.

    Attributes:
        name: File or directory name, without ``.parquet`` or ``.csv``.
        columns: Mapping of column names to Spark types.
        optional: Columns that may be missing; only the jobs that use them will fail.
        keys: Columns that must be non-null when cast from another type.
        opaque: Integer keys that may also arrive as opaque strings, such as ``U17`` or ``007``, which are not cast.
        aliases: Mapping of alternative header names to canonical column names.
        row_id: Deduplication key. Streams that use it require it to be non-null in every row.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    opaque: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    row_id: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


# Shop database exports.
INTERACTIONS = TableSpec(
    "interactions_export",
    {
        "interaction_id": "bigint",
        "user_id": "bigint",
        "product_id": "bigint",
        "event_type": "string",
        "interaction_timestamp": "timestamp",
    },
    optional=("interaction_id",),
    keys=("product_id",),
    opaque=("user_id",),
    aliases={"action": "event_type"},
    row_id="interaction_id",
)
PRODUCTS = TableSpec(
    "products_export",
    {
        "id": "bigint",
        "title": "string",
        "description": "string",
        "category": "string",
        "price": "double",
        "rating": "double",
        "stock": "bigint",
        "brand": "string",
        "image_link": "string",
    },
    optional=("description", "stock", "image_link"),
    keys=("id",),
)
USERS = TableSpec(
    "users_export",
    {
        "user_id": "bigint",
        "gender": "string",
        "age": "double",
        "registration_date": "string",
        "interests": "string",
        "category": "string",
        "churn": "int",
    },
    optional=("category", "churn"),
    keys=("user_id",),
    opaque=("user_id",),
)
PRODUCT_FEED = TableSpec(
    "product_feed",
    {
        "response_id": "bigint",
        "fetched_at": "timestamp",
        "status_code": "int",
        "body": "string",
    },
    keys=("response_id",),
)

# Shop file dumps, with string keys.
SHOP_EVENTS = TableSpec(
    "shop_events",
    {
        "event_id": "bigint",
        "user_id": "string",
        "product_id": "string",
        "event_type": "string",
        "event_timestamp": "string",
    },
    optional=("event_id",),
    row_id="event_id",
)
SHOP_PRODUCTS = TableSpec(
    "shop_products",
    {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "brand": "string",
        "price": "double",
        "rating": "double",
    },
    optional=("product_name",),
)
SHOP_USERS = TableSpec(
    "shop_users",
    {"user_id": "string", "email": "string", "city": "string", "signup_date": "string"},
    optional=("email",),
)

# Third-party tracking logs.
CLICKSTREAM = TableSpec(
    "clickstream",
    {
        "epoch_ms": "bigint",
        "visitorid": "bigint",
        "event": "string",
        "itemid": "bigint",
        "transactionid": "bigint",
    },
    keys=("epoch_ms", "visitorid", "itemid"),
    aliases={"timestamp": "epoch_ms"},
)
ITEM_PROPERTIES = TableSpec(
    "item_properties",
    {
        "epoch_ms": "bigint",
        "itemid": "bigint",
        "property": "string",
        "property_value": "string",
    },
    keys=("epoch_ms", "itemid"),
    aliases={"timestamp": "epoch_ms", "value": "property_value"},
)

# Order data, limited to the columns the recommender reads.
ORDERS = TableSpec(
    "orders",
    {"o_orderkey": "bigint", "o_custkey": "bigint", "o_orderdate": "timestamp"},
)
ORDER_LINES = TableSpec("lineitem", {"l_orderkey": "bigint", "l_partkey": "bigint"})

# Saved model tables. The accumulators hold optimizer state, which is not needed for scoring.
_ACCUMULATORS = ("bias_acc", "factors_acc")
_PARAMETERS = {
    "bias": "double",
    "factors": "array<float>",
    "bias_acc": "float",
    "factors_acc": "float",
}
USER_FACTORS = TableSpec(
    "user_factors", {"user_id": "bigint", **_PARAMETERS}, optional=_ACCUMULATORS
)
PRODUCT_FACTORS = TableSpec(
    "product_factors", {"product_id": "bigint", **_PARAMETERS}, optional=_ACCUMULATORS
)
TOKEN_FACTORS = TableSpec(
    "token_factors",
    {"side": "string", "token": "string", **_PARAMETERS},
    optional=("side", *_ACCUMULATORS),
)
