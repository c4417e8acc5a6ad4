"""Clean raw inputs and store them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from aislerank.operators import cleaning, profiling, pruning
from aislerank.operators.combining import (
    global_aggregate,
    union_tables,
    union_with_label,
)
from aislerank.operators.integrity import referential_coverage
from aislerank.operators.profiling import (
    ACTIVITY_THRESHOLDS,
    activity_counts,
    unpivot_metrics,
    labelled_metrics,
)
from aislerank.plans.preparation import clean_shop_products, clean_shop_users
from aislerank.session import run_concurrently
from aislerank.sources.feed import parse_feed_products, unusable_responses
from aislerank.sources.releases import resolve_published_dir, publishing
from aislerank.sources.schemas import CLICKSTREAM, PRODUCT_FEED, SHOP_EVENTS
from aislerank.sources.scratch import checkpoint
from aislerank.sources.tables import read_table, find_table_path

TOP_VALUES = 10


def _build_event_tables(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    raw = read_table(spark, input_dir, SHOP_EVENTS)
    return {
        "events": cleaning.clean_events(raw).drop("event_id"),
        "rejected_events": cleaning.rejected_events(raw),
    }


def clean_shop_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean a raw event dump. Publishes ``events``, and rows with unparseable timestamps as ``rejected_events``."""
    with publishing(spark, output_dir) as release:
        return release.write_all(**_build_event_tables(spark, input_dir))["events"]


def _count_events(events: DataFrame) -> list[DataFrame]:
    """Count events by user, by product and by pattern, so that all reports share three scans of the events.

    A pattern has the event columns, with every non-null user, product and timestamp replaced by a placeholder.
    """

    def placeholder(name: str, dtype: str) -> Column:
        return when(isnotnull(name), lit(0).cast(dtype)).alias(name)

    unmasked_cols = ("event_type", "interaction_weight")
    group_cols = (
        name if name in unmasked_cols else placeholder(name, dtype)
        for name, dtype in events.dtypes
    )
    time_bounds = array(F.min("event_timestamp"), F.max("event_timestamp")).alias(
        "times"
    )
    by_pattern = events.groupBy(*group_cols).agg(
        count("*").alias("events"), time_bounds
    )
    counts = (
        activity_counts(events, "user_id"),
        activity_counts(events, "product_id"),
        by_pattern,
    )
    return run_concurrently(
        events.sparkSession, *(partial(checkpoint, table) for table in counts)
    )


def _build_summary(
    tables: dict[str, DataFrame],
    by_user: DataFrame,
    by_product: DataFrame,
    by_pattern: DataFrame,
) -> DataFrame:
    """Compute row counts, key match rates, user activity and value frequencies for the prepared tables."""
    products = tables["products"]
    users = tables["users"]

    def compute_match_share(
        counts: DataFrame, dimension: DataFrame, key: str, name: str
    ) -> DataFrame:
        with_nulls = union_tables(
            counts, by_pattern.filter(isnull(key)).select(key, "events")
        )
        return (
            referential_coverage(with_nulls, dimension, key, col("events"))
            .select("match_share")
            .toDF(name)
        )

    activity = by_user.agg(
        count("*").alias("event_users"),
        avg("events").alias("mean_events_per_user"),
        *(
            count_if(col("events") >= minimum).alias(f"users_with_{minimum}")
            for minimum in ACTIVITY_THRESHOLDS
        ),
    )
    event_types = by_pattern.groupBy("event_type").agg(
        F.min("interaction_weight").alias("weight"), F.sum("events").alias("events")
    )
    tables_to_count = {name: df for name, df in tables.items() if name != "events"} | {
        "event_products": by_product
    }
    categorical_cols = (
        (products, ["category", "price_range", "rating_band"]),
        (users, ["tenure_band"]),
    )
    labels = union_tables(
        *(df.unpivot([], names, "field", "label") for df, names in categorical_cols)
    ).dropna()
    return union_tables(
        unpivot_metrics(
            by_pattern.agg(coalesce(F.sum("events"), lit(0)).alias("events"))
        ),
        *(
            unpivot_metrics(df.agg(count("*").alias(name)))
            for name, df in tables_to_count.items()
        ),
        unpivot_metrics(activity),
        unpivot_metrics(
            compute_match_share(by_product, products, "product_id", "product_match")
        ),
        unpivot_metrics(compute_match_share(by_user, users, "user_id", "user_match")),
        labelled_metrics(event_types, "event_type", "event_type", "events"),
        labelled_metrics(event_types, "weight", "event_type", "weight"),
        labels.groupBy(concat_ws(":", "field", "label").alias("metric")).agg(
            count("*").alias("value")
        ),
    )


def prepare_dataset(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean a shop's raw dumps, then write and profile the resulting tables.

    Publishes ``events``, ``products``, ``users`` and ``rejected_events``, and the reports ``summary`` (which is
    returned), ``date_range``, ``top_values``, ``null_counts`` and ``distributions``.
    """
    with publishing(spark, output_dir) as release:
        tables = release.write_all(
            **_build_event_tables(spark, input_dir),
            products=clean_shop_products(spark, input_dir),
            users=clean_shop_users(spark, input_dir),
        )
        products = tables["products"]
        users = tables["users"]
        by_user, by_product, by_pattern = _count_events(tables["events"])
        top_values = {
            name: profiling.most_frequent_keys(df, name, TOP_VALUES).toDF(
                "rank", "value", "rows"
            )
            for name, df in (("brand", products), ("city", users))
        }
        measures = {
            "price": products.select("price"),
            "events_per_user": by_user.select("events"),
        }
        null_counts = {
            "events": profiling.null_profile(by_pattern.drop("times"), copies="events"),
            "products": profiling.null_profile(products),
            "users": profiling.null_profile(users),
        }
        return release.write_all(
            summary=_build_summary(tables, by_user, by_product, by_pattern),
            date_range=profiling.time_range(
                by_pattern.select(explode("times").alias("time")), "time"
            ),
            top_values=union_with_label("column_name", top_values),
            null_counts=union_with_label("table_name", null_counts),
            distributions=profiling.describe_numeric(measures),
        )["summary"]


def _load_prepared_tables(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the events and products published by ``prepare_dataset``. Raw dumps are cleaned first."""
    data_dir = resolve_published_dir(spark, input_dir)
    if find_table_path(spark, data_dir, SHOP_EVENTS.name):
        events = _build_event_tables(spark, data_dir)["events"]
        products = clean_shop_products(spark, data_dir)
        with publishing(spark, None) as release:
            return tuple(release.write_all(events=events, products=products).values())
    return read_table(spark, data_dir, "events"), read_table(
        spark, data_dir, "products"
    )


def prune_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n: int = pruning.DEFAULT_CATALOG_SIZE,
) -> DataFrame:
    """Filter prepared events and products to the top ``n`` products by event count, to reduce sparsity for training.

    Publishes ``events`` and ``products``, and returns the ``coverage`` report: the share of events retained, and
    the share of the pruned catalog that the average user has interacted with.
    """
    events, products = _load_prepared_tables(spark, input_dir)
    top_products = pruning.top_products_by_events(events, n)
    with publishing(spark, output_dir) as release:
        pruned = release.write_all(
            events=pruning.restrict_to_products(events, top_products),
            products=pruning.restrict_to_products(products, top_products),
        )
        per_user = pruning.user_catalog_coverage(pruned["events"], n)
        coverage = pruning.head_coverage(events, top_products).withColumns(
            {
                "product_rows_kept": global_aggregate(pruned["products"], count("*")),
                "per_user": per_user.select(struct(*per_user.columns)).scalar(),
            }
        )
        return release.write(
            "coverage", coverage.select("*", "per_user.*").drop("per_user")
        )


def standardize_clickstream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map a third-party clickstream to the standard schema. Publishes ``interactions`` and ``weight_counts``."""
    clicks = read_table(spark, input_dir, CLICKSTREAM)
    with publishing(spark, output_dir) as release:
        interactions = release.write(
            "interactions", cleaning.standardize_clickstream(clicks)
        )
        release.write(
            "weight_counts", interactions.groupBy("interaction_weight").count()
        )
        return interactions


def ingest_product_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the landed responses of a catalog service.

    Publishes ``products`` as Parquet and as CSV, and ``unusable_responses`` with their status.
    """
    responses = read_table(spark, input_dir, PRODUCT_FEED)
    with publishing(spark, output_dir) as release:
        tables = release.write_all(
            products=parse_feed_products(responses).drop("fetched_at"),
            unusable_responses=unusable_responses(responses),
        )
        release.write_csv("products", tables["products"])
        return tables["products"]
