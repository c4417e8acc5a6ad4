"""Product catalog table, updated incrementally from the product feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnull, lit, struct, when

from aislerank.operators.splitting import last_per_key
from aislerank.sources.feed import parse_feed_products, unusable_responses
from aislerank.sources.files import Journal
from aislerank.sources.releases import resolve_published_dir
from aislerank.sources.schemas import PRODUCTS
from aislerank.sources.scratch import checkpoint
from aislerank.sources.table_sets import TableSet
from aislerank.sources.tables import read_table

CATALOG = "catalog"
UNUSABLE_RESPONSES = "unusable_responses"
ENTRIES_WITHOUT_ID = "entries_without_id"

# These columns identify a row's source feed entry. They are null for exported rows, so any feed entry takes precedence.
_VERSION_COLUMNS = {
    "fetched_at": "timestamp",
    "response_id": "bigint",
    "entry_no": "int",
}


def _get_latest_products(rows: DataFrame) -> DataFrame:
    return last_per_key(
        rows, ["id"], struct(*_VERSION_COLUMNS), exported=bool_or("exported")
    )


def initialize_catalog(tables: TableSet, products: DataFrame) -> None:
    """Initialize the catalog from a database export, unless it already exists."""
    if CATALOG not in tables:
        columns = {**PRODUCTS.columns, **_VERSION_COLUMNS}
        missing_cols = {
            name: lit(None).cast(dtype)
            for name, dtype in columns.items()
            if name not in products.columns
        }
        with tables.batch():
            tables.replace(
                CATALOG,
                products.withColumns(missing_cols).select(
                    *columns, lit(True).alias("exported")
                ),
            )


def merge_feed(tables: TableSet, responses: DataFrame) -> None:
    """Upsert each product's latest feed entry, and quarantine unusable responses and entries without an ID."""
    entries = checkpoint(parse_feed_products(responses))
    updates = entries.dropna(subset="id").select(
        *PRODUCTS.columns, *_VERSION_COLUMNS, lit(False).alias("exported")
    )
    with tables.batch():
        tables.merge(
            CATALOG, _get_latest_products(updates), ["id"], _get_latest_products
        )
        tables.upsert(
            UNUSABLE_RESPONSES, unusable_responses(responses), ["response_id"]
        )
        tables.upsert(
            ENTRIES_WITHOUT_ID,
            entries.filter(isnull("id")),
            ["response_id", "entry_no"],
        )


def get_current_catalog(tables: TableSet) -> DataFrame:
    """Return the catalog with each product's ``origin``: ``kept`` from the export, ``updated`` or ``inserted``."""
    origin = (
        when(isnull("response_id"), "kept")
        .when(col("exported"), "updated")
        .otherwise("inserted")
    )
    return tables.read(CATALOG).select(*PRODUCTS.columns, origin.alias("origin"))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the merged catalog at ``path``, or the latest entry per product if it holds a feed job's output."""
    if "tables" in (Journal(spark, path).last() or {}):
        return TableSet(spark, path).read(CATALOG).select(*PRODUCTS.columns)
    entries = read_table(spark, resolve_published_dir(spark, path), "products").dropna(
        subset="id"
    )
    return last_per_key(entries, ["id"], struct("response_id", "entry_no")).select(
        *PRODUCTS.columns
    )
