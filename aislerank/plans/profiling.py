"""Data profiling and quality checks for the input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from aislerank.operators import integrity, profiling, pruning, sketches
from aislerank.operators.cleaning import clean_events, standardize_clickstream
from aislerank.operators.combining import union_tables, union_with_label
from aislerank.operators.features import ITEM, USER
from aislerank.operators.profiling import (
    activity_counts,
    unpivot_metrics,
    labelled_metrics,
    null_profile,
    table_shape,
)
from aislerank.plans.inputs import ShopExport
from aislerank.sources.conforming import enforce_schema, normalize_headers
from aislerank.sources.schemas import (
    CLICKSTREAM,
    INTERACTIONS,
    ITEM_PROPERTIES,
    ORDERS,
    PRODUCTS,
    SHOP_EVENTS,
    SHOP_PRODUCTS,
    SHOP_USERS,
    USERS,
)
from aislerank.sources.tables import read_table

log = logging.getLogger(__name__)

CATEGORICAL_COLUMNS = (
    (INTERACTIONS, "event_type"),
    (PRODUCTS, "category"),
    (USERS, "category"),
    (USERS, "gender"),
    (SHOP_PRODUCTS, "brand"),
    (SHOP_USERS, "city"),
)


def _missing_percentages(df: DataFrame) -> DataFrame:
    return labelled_metrics(null_profile(df), "missing_pct", "column_name", "null_pct")


def profile_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the clickstream: event type distribution, visitor and item counts, and time range."""
    return profiling.event_profile(
        standardize_clickstream(read_table(spark, data_dir, CLICKSTREAM))
    )


def profile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the order tables: shapes, missing values, customers, products and dates. Column names are logged."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("orders", "lineitem", "part", "customer")
    }
    for name, df in tables.items():
        log.info("Columns of %s: %s", name, sorted(df.columns))
    orders = enforce_schema(tables["orders"], ORDERS)
    line_items = tables["lineitem"]
    date_range = orders.agg(
        F.min("o_orderdate").alias("first_order"),
        F.max("o_orderdate").alias("last_order"),
    )
    return union_tables(
        *(
            unpivot_metrics(table_shape(df).toDF(f"rows:{name}", f"columns:{name}"))
            for name, df in tables.items()
        ),
        _missing_percentages(tables["part"]),
        _missing_percentages(line_items),
        unpivot_metrics(
            profiling.distinct_counts(orders, unique_customers="o_custkey")
        ),
        unpivot_metrics(
            profiling.distinct_counts(line_items, unique_products="l_partkey")
        ),
        unpivot_metrics(line_items.agg(count("*").alias("total_purchases"))),
        date_range.unpivot([], None, "metric", "moment"),
    )


def profile_churn_table(
    spark: SparkSession, data_dir: str, table: str = USERS.name
) -> DataFrame:
    """Profile any customer table: shape, missing values and churn rate. Column names and types are logged."""
    customers = read_table(spark, data_dir, table)
    log.info("Columns of %s: %s", table, sorted(customers.dtypes))
    report = union_tables(
        unpivot_metrics(table_shape(customers)), _missing_percentages(customers)
    )
    churn = profiling.churn_rate(normalize_headers(customers))
    return report if churn is None else union_tables(report, unpivot_metrics(churn))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, ranked frequency tables of the raw values in the categorical columns."""
    return profiling.value_counts(
        {
            f"{spec.name}.{name}": read_table(spark, data_dir, spec).select(name)
            for spec, name in CATEGORICAL_COLUMNS
        }
    )


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw categories of products and of users' chosen start pages, to detect mismatches."""
    categories = {
        spec.name: profiling.distinct_values(
            read_table(spark, data_dir, spec), "category"
        )
        for spec in (PRODUCTS, USERS)
    }
    source_by_flag = {"has_products": PRODUCTS.name, "chosen_by_users": USERS.name}
    flags = (
        bool_or(col("source") == source).alias(name)
        for name, source in source_by_flag.items()
    )
    return union_with_label("source", categories).groupBy("category").agg(*flags)


def weight_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weight of each event type in a raw dump, to reveal types that fall back to the default."""
    return profiling.weight_by_event_type(
        clean_events(read_table(spark, data_dir, SHOP_EVENTS))
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for prices, ratings, and events per user and per product."""
    products = read_table(spark, data_dir, SHOP_PRODUCTS)
    events = read_table(spark, data_dir, SHOP_EVENTS)
    return profiling.describe_numeric(
        {
            "price": products.select("price"),
            "rating": products.select("rating"),
            "events_per_user": activity_counts(events, "user_id").select("events"),
            "events_per_product": activity_counts(events, "product_id").select(
                "events"
            ),
        }
    )


def activity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each event log who have enough events for training."""
    logs = (
        (INTERACTIONS, "user_id"),
        (SHOP_EVENTS, "user_id"),
        (CLICKSTREAM, "visitorid"),
    )
    reports = {
        spec.name: profiling.activity_thresholds(read_table(spark, data_dir, spec), key)
        for spec, key in logs
    }
    return union_with_label("source", reports)


def referential_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure join key coverage in both directions between each event log and its user and product tables."""
    shop = ShopExport(spark, data_dir)
    events = read_table(spark, data_dir, SHOP_EVENTS)
    joins = (
        (INTERACTIONS, shop.interactions, shop.raw_users, "user_id"),
        (INTERACTIONS, shop.interactions, shop.raw_products, "product_id"),
        (SHOP_EVENTS, events, read_table(spark, data_dir, SHOP_USERS), "user_id"),
        (SHOP_EVENTS, events, read_table(spark, data_dir, SHOP_PRODUCTS), "product_id"),
    )
    return union_with_label(
        "link",
        {
            f"{spec.name}.{key}": integrity.referential_coverage(facts, dim, key)
            for spec, facts, dim, key in joins
        },
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user and product IDs that have interactions but are missing from their dimension table."""
    shop = ShopExport(spark, data_dir)
    orphans = {
        USER: integrity.orphan_keys(shop.interactions, shop.raw_users, "user_id"),
        ITEM: integrity.orphan_keys(shop.interactions, shop.raw_products, "product_id"),
    }
    return union_with_label(
        "side",
        {
            side: df.toDF("entity_id", "events", "last_seen")
            for side, df in orphans.items()
        },
    )


def catalog_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of events retained at each catalog size, to help choose a pruning cutoff."""
    return pruning.catalog_size_curve(read_table(spark, data_dir, SHOP_EVENTS))


def item_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent item properties as candidate features."""
    return profiling.item_property_profile(read_table(spark, data_dir, ITEM_PROPERTIES))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of events per user and per product in the interaction log and the clickstream."""

    def compute_quantiles(events: DataFrame, user_key: str, item_key: str) -> DataFrame:
        keys = {USER: user_key, ITEM: item_key}
        return union_with_label(
            "side",
            {
                side: sketches.activity_quantiles(events, key)
                for side, key in keys.items()
            },
        )

    logs = (
        (INTERACTIONS, "user_id", "product_id"),
        (CLICKSTREAM, "visitorid", "itemid"),
    )
    reports = {
        spec.name: compute_quantiles(read_table(spark, data_dir, spec), *keys)
        for spec, *keys in logs
    }
    return union_with_label("source", reports)


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 200 most frequent clickstream items without counting every item."""
    return sketches.frequent_items(
        read_table(spark, data_dir, CLICKSTREAM), "itemid", pruning.DEFAULT_CATALOG_SIZE
    )
