"""Data quality checks to run on inputs before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode

from aislerank.operators import profiling
from aislerank.operators.combining import union_tables
from aislerank.operators.integrity import flag_events, orphan_keys
from aislerank.operators.ordering import sample_rows
from aislerank.operators.profiling import unpivot_metrics, labelled_metrics
from aislerank.operators.splitting import TIME
from aislerank.sources import schemas
from aislerank.sources.releases import publishing
from aislerank.sources.tables import read_csv_table, read_table

SOURCE_TABLES = (
    schemas.INTERACTIONS,
    schemas.PRODUCTS,
    schemas.USERS,
    schemas.SHOP_EVENTS,
    schemas.SHOP_PRODUCTS,
    schemas.SHOP_USERS,
    schemas.CLICKSTREAM,
)
SAMPLE_ROWS = 15


def check_source_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the shape, column types and missing values of every raw table.

    Publishes the profile as ``columns`` and a small random sample of the interaction log as ``sample_interactions``.
    """
    tables = {
        spec.name: read_table(spark, input_dir, spec.name) for spec in SOURCE_TABLES
    }
    sample = sample_rows(tables[schemas.INTERACTIONS.name], SAMPLE_ROWS)
    with publishing(spark, output_dir) as release:
        return release.write_all(
            columns=profiling.table_profile(tables), sample_interactions=sample
        )["columns"]


def audit_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit a database export: volumes, event type distribution, expected train/test sizes and user completeness.

    Publishes the metrics as ``audit``, and users with interactions but no user record as ``orphan_users``.
    """
    interactions, users = (
        read_table(spark, input_dir, spec)
        for spec in (schemas.INTERACTIONS, schemas.USERS)
    )
    event_counts = labelled_metrics(
        interactions.groupBy("event_type").count(), "event_type", "event_type", "count"
    )
    with publishing(spark, output_dir) as release:
        orphans = release.write(
            "orphan_users", orphan_keys(interactions, users, "user_id")
        )
        metric_dfs = (
            profiling.log_volumes(interactions),
            profiling.distinct_counts(interactions, unique_products="product_id"),
            profiling.user_completeness(users),
            orphans.agg(count("*").alias("orphan_users")),
        )
        return release.write(
            "audit",
            union_tables(
                *(unpivot_metrics(df, "bigint") for df in metric_dfs), event_counts
            ),
        )


def validate_shop_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag raw events with missing or unknown keys, invalid timestamps, unknown event types or duplicates.

    Publishes the flagged rows as ``quarantine``, along with ``problem_counts``. Returns one row per event and problem.
    """
    specs = (schemas.SHOP_EVENTS, schemas.SHOP_PRODUCTS, schemas.SHOP_USERS)
    with publishing(spark, output_dir) as release:
        flagged = release.write(
            "quarantine",
            flag_events(*(read_table(spark, input_dir, spec) for spec in specs)),
        )
        problems = flagged.select(
            "event_id", explode("problems").alias("problem"), "copies"
        )
        release.write("problem_counts", problems.groupBy("problem").count())
        return problems


def load_csv_exports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the interaction and product CSV exports to typed Parquet for faster downstream reads.

    Publishes both tables under their original names, and returns each product with its aggregated interactions.
    """
    tables = {
        spec.name: read_csv_table(
            spark, f"{input_dir}/{spec.name}.csv", spec, multiline=True
        )
        for spec in (schemas.INTERACTIONS, schemas.PRODUCTS)
    }
    with publishing(spark, output_dir) as release:
        interactions, products = release.write_all(**tables).values()
    activity = interactions.groupBy("product_id").agg(
        count("*").alias("events"),
        count_if(col("event_type") == "purchase").alias("purchases"),
        F.max(TIME).alias("last_event"),
    )
    details = products.selectExpr(
        "id AS product_id",
        "title",
        "description",
        "category",
        "brand",
        "price",
        "rating",
    )
    return details.join(activity, "product_id", "left").fillna(
        0, ["events", "purchases"]
    )
