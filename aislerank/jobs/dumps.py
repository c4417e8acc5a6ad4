"""Pipeline for raw shop dumps: prune to the most active products, train a model and recommend to every user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislerank.jobs.preparation import prepare_dataset, prune_catalog
from aislerank.jobs.training import train_and_publish
from aislerank.operators.combining import union_tables
from aislerank.operators.ordering import with_global_rank
from aislerank.operators.popularity import popularity_order
from aislerank.operators.pruning import DEFAULT_CATALOG_SIZE
from aislerank.operators.splitting import TIME, split_by_last_time
from aislerank.plans.inputs import dump_training_set
from aislerank.plans.store import ServingStore
from aislerank.profiles import (
    DUMP_FEATURES,
    DUMP_USER_TOKENS,
    TRAIN_PARAMS,
    RankerParams,
)
from aislerank.sources.releases import resolve_published_dir, publishing
from aislerank.sources.tables import read_table

STAGES = ("prepared", "pruned", "model", "lists")


def _read_published_tables(
    spark: SparkSession, output_dir: str, *names: str
) -> list[DataFrame]:
    published_dir = resolve_published_dir(spark, output_dir)
    return [read_table(spark, published_dir, name) for name in names]


def train_dump_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    prepared_dir: str,
    params: RankerParams = TRAIN_PARAMS,
) -> DataFrame:
    """Train on the events and products from the pruning or preparation stage, and return the learning curve.

    Users are read from ``prepared_dir``. Publishes the best epoch's model with its dictionaries and training pairs, the
    ``training_run`` metadata and the products' ``popularity`` ranking.
    """
    events, products = _read_published_tables(spark, input_dir, "events", "products")
    split = split_by_last_time(events.withColumnRenamed("event_timestamp", TIME))
    training_set = dump_training_set(
        split, *_read_published_tables(spark, prepared_dir, "users"), products
    )
    by_product = events.dropna(subset="product_id").groupBy("product_id")
    scores = by_product.agg(F.sum("interaction_weight").alias("total_score"))
    with publishing(spark, output_dir) as release:
        release.write("popularity", with_global_rank(scores, popularity_order()))
        train_and_publish(
            training_set,
            DUMP_FEATURES,
            params,
            release,
            user_features=list(DUMP_USER_TOKENS.values()),
        )
    return release.read("learning_curve")


def recommend_to_dump_users(
    spark: SparkSession, input_dir: str, output_dir: str, store_dir: str
) -> DataFrame:
    """Publish model ``recommendations`` for every user in the prepared dataset, falling back to popularity."""
    user_ids = union_tables(
        *(
            df.select("user_id")
            for df in _read_published_tables(spark, input_dir, "events", "users")
        )
    ).dropna()
    with publishing(spark, output_dir) as release:
        return release.write(
            "recommendations", ServingStore(spark, store_dir).lists(user_ids)
        )


def train_on_pruned_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: RankerParams = TRAIN_PARAMS,
    n: int = DEFAULT_CATALOG_SIZE,
) -> DataFrame:
    """Prepare raw dumps, train on the ``n`` most active products, and generate recommendations for every user.

    Each stage reads the previous stage's output. The ``prepared``, ``pruned``, ``model`` and ``lists`` directories are
    published as one release, so readers always see all four from the same run, even if a run is interrupted.
    """
    with publishing(spark, output_dir) as release:
        prepared_dir, pruned_dir, model_dir, recommendations_dir = (
            f"{release.folder}/{stage}" for stage in STAGES
        )
        prepare_dataset(spark, input_dir, prepared_dir)
        prune_catalog(spark, prepared_dir, pruned_dir, n)
        train_dump_model(spark, pruned_dir, model_dir, prepared_dir, params)
        return recommend_to_dump_users(
            spark, prepared_dir, recommendations_dir, model_dir
        )
