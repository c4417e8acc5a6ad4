"""Incrementally update recommendations and the underlying model between full training runs."""

from __future__ import annotations

from dataclasses import asdict, replace
from datetime import datetime, timedelta, timezone
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from aislerank.functions.numbers import explode_buckets, hash_bucket
from aislerank.models.blocks import TrainingSet
from aislerank.models.epochs import FEATURE, with_initial_values
from aislerank.models.factors import (
    KEYS,
    HybridModel,
    identity_feature,
    vector_width,
    attach_vectors,
)
from aislerank.models.serving import recommend
from aislerank.models.tiles import TileConfig
from aislerank.models.training import train_parameters
from aislerank.operators import features
from aislerank.operators.cleaning import clean_products, clean_users
from aislerank.operators.combining import PAIR_KEYS, restrict_to_active, union_tables
from aislerank.operators.splitting import TIME, TRAIN, max_weight_per_pair
from aislerank.profiles import TRAIN_FEATURES, TRAIN_PARAMS, FeatureConfig, RankerParams
from aislerank.sources.scratch import checkpoint
from aislerank.sources.table_sets import TableSet
from aislerank.streaming.batches import build_batch_writer

SEEN = "seen"
RECOMMENDATIONS = "recommendations"
PARAMETERS = "parameters"


def stream_recommendations(
    interactions: DataFrame,
    folder: str,
    users: DataFrame,
    products: DataFrame,
    tiling: TileConfig = TileConfig(),
) -> DataStreamWriter:
    """Maintain the ``recommendations`` table with the top ten unseen products for each user in the stream.

    ``users`` and ``products`` are vector tables; users without a vector fall back to the product biases.
    User histories are kept in Spark's state store, in hash buckets of at most one catalog tile each. An event
    updates all of its user's buckets, so a batch emits its users' full histories without reading any others.
    """
    width = vector_width(products)
    # Never decrease the bucket count: history in a bucket that is no longer updated would be lost.
    num_buckets = max(
        ceil(products.count() / tiling.tile_rows),
        TableSet(users.sparkSession, folder).notes.get("pieces", 1),
    )
    product_in_bucket = when(
        hash_bucket(num_buckets, "product_id") == col("piece"), col("product_id")
    )
    histories = (
        interactions.filter(isnotnull("user_id"))
        .withColumn("piece", explode_buckets(num_buckets))
        .groupBy("user_id", "piece")
        .agg(collect_set(product_in_bucket).alias("seen"))
    )

    def refresh_recommendations(tables: TableSet, updated_histories: DataFrame) -> None:
        affected_users = updated_histories.filter(col("piece") == 0).select("user_id")
        seen = updated_histories.select("user_id", explode("seen").alias("product_id"))
        recommendations = recommend(
            attach_vectors(affected_users, users, width), products, seen, tiling=tiling
        )
        tables.upsert(
            RECOMMENDATIONS, recommendations, ["user_id"], stale=affected_users
        )
        tables.notes["pieces"] = num_buckets

    return build_batch_writer(histories, folder, refresh_recommendations)


def _get_latest_event_time(tables: TableSet, events: DataFrame) -> datetime:
    """Update and return the stream's maximum event time, which is the reference time for tenure."""
    batch_max_us = events.agg(unix_micros(F.max(TIME))).first()[0]
    tables.notes["end_us"] = max(tables.notes.get("end_us", 0), batch_max_us or 0)
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(
        microseconds=tables.notes["end_us"]
    )


def _build_training_pairs(tables: TableSet, events: DataFrame) -> DataFrame:
    """Return the batch's pairs, plus its users' earlier pairs with weight 0 to exclude them from negative sampling."""
    batch_pairs = checkpoint(max_weight_per_pair(events))
    tables.append_new(SEEN, batch_pairs.select(*PAIR_KEYS), PAIR_KEYS)
    history = tables.read_keys(SEEN, batch_pairs.select("user_id").distinct())
    return checkpoint(
        history.join(batch_pairs, PAIR_KEYS, "left")
        .fillna({"weight": 0})
        .withColumn("split", lit(TRAIN))
    )


def _build_training_set(
    pairs: DataFrame, users: DataFrame, products: DataFrame, profile: FeatureConfig
) -> TrainingSet:
    """Build a training set from the pairs, with features for their users and for the entire catalog."""
    catalog = clean_products(products, profile)
    active_users = restrict_to_active(users, pairs, "user_id")
    known_interests = (
        None if profile.own_interests else features.category_interests(catalog)
    )
    product_ids = union_tables(catalog.select("product_id"), pairs.select("product_id"))
    return TrainingSet(
        pairs,
        checkpoint(
            features.user_features(
                clean_users(active_users, None, profile), pairs, known_interests
            )
        ),
        checkpoint(
            features.weighted_features(
                product_ids, "product_id", features.product_tokens(catalog)
            )
        ),
    )


def _get_used_features(data: TrainingSet) -> DataFrame:
    """Return the distinct ``side`` and ``feature`` keys of the parameters that a training set uses."""

    def select_keys(side: str, features_df: DataFrame) -> DataFrame:
        identity = when(
            col("feature") == features.IDENTITY, identity_feature(KEYS[side])
        )
        return features_df.select(lit(side), coalesce(identity, "feature")).toDF(
            *FEATURE
        )

    feature_keys = union_tables(
        select_keys(features.USER, data.user_features),
        select_keys(features.ITEM, data.item_features),
    )
    return checkpoint(feature_keys.distinct())


def stream_model_updates(
    interactions: DataFrame,
    folder: str,
    model: HybridModel,
    users: DataFrame,
    products: DataFrame,
    profile: FeatureConfig = TRAIN_FEATURES,
) -> DataStreamWriter:
    """Train a saved model for one more epoch on each batch's pairs; ``load_updated_model`` reads the result.

    ``users`` and ``products`` are the raw exports that supply the features. Parameters are initialised for new users,
    products and tokens as they appear, and only the parameters that a batch uses are rewritten.
    """
    params = replace(model.params or TRAIN_PARAMS, no_components=model.width)

    def train_on_batch(tables: TableSet, events: DataFrame) -> None:
        batch_profile = replace(
            profile, as_of=profile.as_of or _get_latest_event_time(tables, events)
        )
        data = _build_training_set(
            _build_training_pairs(tables, events), users, products, batch_profile
        )
        if PARAMETERS not in tables:
            tables.replace(PARAMETERS, with_initial_values(model.parameters(), params))
        completed_epochs = tables.notes.get("epochs", model.epochs)
        saved_parameters = tables.read_keys(PARAMETERS, _get_used_features(data))
        trained = train_parameters(
            data,
            replace(params, epochs=completed_epochs + 1),
            saved_parameters,
            completed_epochs,
        )
        tables.upsert(PARAMETERS, trained.rows, FEATURE)
        tables.notes.update(
            epochs=completed_epochs + 1, params=asdict(params), key_types=data.key_types
        )
        trained.drop()

    return build_batch_writer(interactions, folder, train_on_batch)


def load_updated_model(tables: TableSet) -> HybridModel:
    """Load the latest model written by ``stream_model_updates``."""
    parameters = tables.read(PARAMETERS)
    metadata = tables.notes
    return HybridModel.from_parameters(
        parameters,
        metadata["key_types"],
        RankerParams(**metadata["params"]),
        metadata["epochs"],
    )
