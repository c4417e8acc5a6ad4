"""Prepare training data from raw tables: cleaning, features, the train/test split and ID indexes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from aislerank.models.factors import KEYS
from aislerank.operators import cleaning, features, splitting
from aislerank.operators.combining import PAIR_KEYS, union_with_label
from aislerank.operators.ordering import sample_rows
from aislerank.operators.splitting import TIME
from aislerank.plans.inputs import ShopExport
from aislerank.profiles import DB_UPDATE_FEATURES, DUMP_FEATURES
from aislerank.session import run_concurrently
from aislerank.sources.schemas import (
    ORDER_LINES,
    ORDERS,
    SHOP_EVENTS,
    SHOP_PRODUCTS,
    SHOP_USERS,
)
from aislerank.sources.tables import read_table

log = logging.getLogger(__name__)

SPOT_CHECK_USERS = 3
_PRODUCT_FIELDS = ("category", "brand", "price", "rating", "price_range", "rating_band")


def clean_shop_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a raw product dump by normalizing category and brand and bucketing price and rating."""
    products = cleaning.clean_products(
        read_table(spark, data_dir, SHOP_PRODUCTS), DUMP_FEATURES
    )
    return products.select("product_id", *_PRODUCT_FIELDS)


def clean_shop_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each user's tenure to a raw user dump, as of the dump's end date."""
    users = read_table(spark, data_dir, SHOP_USERS).select(
        "user_id", "city", "signup_date"
    )
    return cleaning.with_tenure(users, "signup_date", DUMP_FEATURES)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, normalize and bucket the exported catalog the same way as training and serving."""
    return ShopExport(spark, data_dir).products.select(
        "product_id", "title", *_PRODUCT_FIELDS
    )


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported users with tenure as of the latest interaction, age group and parsed interests."""
    users = ShopExport(spark, data_dir).users
    return users.select(
        "user_id",
        "gender",
        "tenure_days",
        "tenure_band",
        "age_group",
        "interests_parsed",
    )


def order_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert orders to weighted purchase interactions, for shops without an event log."""
    return cleaning.order_interactions(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, ORDER_LINES)
    )


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in the model's vocabulary with its product or user count."""
    return ShopExport(spark, data_dir).vocabulary


def interest_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized user interests, showing which ones retraining drops because they match no category."""
    shop = ShopExport(spark, data_dir, profile=DB_UPDATE_FEATURES)
    users = shop.raw_users.withColumn(
        "interests_parsed", cleaning.user_interests(shop.profile)
    )
    return features.interest_vocabulary(users, shop.products)


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product feature matrix in long format."""
    return ShopExport(spark, data_dir).item_features


def dropped_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interests excluded from the user features, with their mention counts."""
    shop = ShopExport(spark, data_dir)
    return features.dropped_interests(shop.users, shop.known_interests)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user feature matrix in long format and log the number of unknown interests dropped."""
    shop = ShopExport(spark, data_dir)
    log.info(
        "%d interests name no category and are dropped",
        features.count_dropped_interests(shop.users, shop.known_interests),
    )
    return shop.user_features


def latest_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each user-product pair."""
    return splitting.latest_interactions(ShopExport(spark, data_dir).interactions)


def last_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a raw event dump, keeping the last event to arrive for each user-product pair."""
    return splitting.last_by_arrival(read_table(spark, data_dir, SHOP_EVENTS))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the deduplicated events chronologically into exactly 80% train and 20% test."""
    split = splitting.numbered_split(
        latest_interactions(spark, data_dir).drop("event_type", "weight")
    )
    return split.select(*PAIR_KEYS, "interaction_id", TIME, "row_no", "split")


def split_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train/test leakage between splits of the ``raw`` log and the deduplicated ``latest`` events."""
    shop = ShopExport(spark, data_dir)
    interactions = shop.interactions
    raw_overlap, latest_overlap = run_concurrently(
        spark,
        lambda: splitting.split_overlap(splitting.split_with_repeats(interactions)),
        lambda: splitting.split_overlap(shop.split),
    )
    return union_with_label("protocol", {"raw": raw_overlap, "latest": latest_overlap})


def id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dense zero-based indexes for users and products, shared by the train and test sets."""
    indexes = splitting.build_id_indexes(ShopExport(spark, data_dir).split)
    return union_with_label(
        "side",
        {side: index.toDF("entity_id", "idx") for side, index in zip(KEYS, indexes)},
    )


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test pairs as sparse matrix entries and log the matrix shape."""
    split = ShopExport(spark, data_dir).split
    user_index, item_index = splitting.build_id_indexes(split)
    log.info(
        "Both matrices have %d users and %d products",
        *run_concurrently(spark, user_index.count, item_index.count),
    )
    return splitting.interaction_matrix(split, user_index, item_index)


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's training products, which serving must exclude, and held-out products."""
    return splitting.user_histories(ShopExport(spark, data_dir).split)


def sample_train_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample three training users, with their profiles, for spot-checking recommendations."""
    shop = ShopExport(spark, data_dir)
    sampled = sample_rows(
        splitting.train_pairs(shop.split), SPOT_CHECK_USERS, "user_id"
    )
    profiles = shop.raw_users.join(sampled, "user_id", "left_semi").select(
        "user_id", "gender", "age", "interests"
    )
    return sampled.join(profiles, "user_id", "left")
