"""Build product and user features from tokens such as ``brand:acme``, which let the ranker generalise.

A feature table has one row per entity and feature. Each entity has an ``identity`` feature in addition to its
tokens, and its weights sum to one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
)

from aislerank.functions.text import feature_token
from aislerank.operators.combining import skew_join, union_tables, union_with_label
from aislerank.operators.ordering import with_global_rank
from aislerank.profiles import PRODUCT_TOKENS, USER_TOKENS

IDENTITY = "identity"
INTEREST = "interest"
USER, ITEM = "user", "item"


def _tokens(fields: Mapping[str, str]) -> Column:
    return explode(
        array(*(feature_token(prefix, source) for prefix, source in fields.items()))
    ).alias("feature")


def product_tokens(
    products: DataFrame, fields: Mapping[str, str] = PRODUCT_TOKENS
) -> DataFrame:
    """Explode cleaned products into one row per product and token."""
    return products.select("product_id", _tokens(fields))


def interest_tokens(users: DataFrame) -> DataFrame:
    """Explode cleaned users into one token row per interest mention."""
    mentions = users.select("user_id", explode("interests_parsed").alias(INTEREST))
    return mentions.select(
        "user_id", feature_token(INTEREST, INTEREST).alias("feature")
    )


def category_interests(products: DataFrame) -> DataFrame:
    """Return the distinct interest tokens for the categories in the cleaned catalog."""
    return products.select(
        feature_token(INTEREST, "category").alias("feature")
    ).distinct()


def restrict_to_vocabulary(
    tokens: DataFrame, vocabulary: DataFrame, strict: bool = False
) -> DataFrame:
    """Drop out-of-vocabulary tokens, or raise ``ValueError`` on them if ``strict`` is set."""
    if strict and (unknown := tokens.select("feature").subtract(vocabulary).first()):
        raise ValueError(f"The vocabulary lacks {unknown.feature!r}")
    return skew_join(tokens, vocabulary, "feature", "left_semi").select(*tokens.columns)


def user_tokens(
    users: DataFrame,
    known_interests: DataFrame | None = None,
    fields: Mapping[str, str] = USER_TOKENS,
) -> DataFrame:
    """Explode cleaned users into token rows, keeping duplicates. Filter interests to ``known_interests`` if given."""
    tokens = users.select("user_id", _tokens(fields))
    if "interests_parsed" not in users.columns:
        return tokens
    interests = interest_tokens(users)
    return union_tables(
        tokens,
        (
            interests
            if known_interests is None
            else restrict_to_vocabulary(interests, known_interests)
        ),
    )


def dropped_interests(users: DataFrame, known_interests: DataFrame) -> DataFrame:
    """Return the out-of-vocabulary interests with their mention counts."""
    mention_counts = (
        interest_tokens(users).groupBy("feature").agg(count("*").alias("mentions"))
    )
    return mention_counts.join(known_interests, "feature", "left_anti")


def count_dropped_interests(users: DataFrame, known_interests: DataFrame | None) -> int:
    """Count all mentions of out-of-vocabulary interests."""
    if known_interests is None:
        return 0
    return (
        dropped_interests(users, known_interests).agg(F.sum("mentions")).first()[0] or 0
    )


def weighted_features(
    interactions: DataFrame, key: str, tokens: DataFrame | None = None
) -> DataFrame:
    """Build the feature table for the entities in ``interactions``, weighting tokens by their frequency per entity."""
    entities = (
        interactions.filter(isnotnull(key))
        .select(key)
        .distinct()
        .withColumn("feature", lit(IDENTITY))
    )
    if tokens is None:
        return entities.withColumn("weight", lit(1.0))
    entity_window = Window.partitionBy(key)
    feature_counts = (
        union_tables(entities, tokens).repartition(key).groupBy(key, "feature").count()
    )
    weighted = feature_counts.withColumns(
        {
            "weight": col("count") / F.sum("count").over(entity_window),
            "is_active": bool_or(col("feature") == IDENTITY).over(entity_window),
        }
    )
    return weighted.filter("is_active").select(key, "feature", "weight")


def item_features(products: DataFrame, interactions: DataFrame) -> DataFrame:
    """Build the feature table for products that identified users have interacted with."""
    return weighted_features(
        interactions.filter(col("user_id").isNotNull()),
        "product_id",
        product_tokens(products),
    )


def user_features(
    users: DataFrame,
    interactions: DataFrame,
    known_interests: DataFrame | None = None,
    fields: Mapping[str, str] = USER_TOKENS,
) -> DataFrame:
    """Build the feature table for users with at least one interaction."""
    return weighted_features(
        interactions, "user_id", user_tokens(users, known_interests, fields)
    )


def feature_vocabulary(
    products: DataFrame, users: DataFrame, known_interests: DataFrame | None = None
) -> DataFrame:
    """Build the vocabulary of the cleaned tables by ``side``, with the number of products or users per token."""
    users_with_distinct_interests = users.withColumn(
        "interests_parsed", array_distinct("interests_parsed")
    )
    tokens_by_side = {
        ITEM: product_tokens(products),
        USER: user_tokens(users_with_distinct_interests, known_interests),
    }
    tokens = union_with_label("side", tokens_by_side).select(
        "side", "feature", lit(1).alias("carriers")
    )
    if known_interests is not None:
        tokens = union_tables(tokens, known_interests.withColumn("side", lit(USER)))
    return tokens.groupBy("side", col("feature").alias("token")).agg(
        count("carriers").alias("carriers")
    )


def feature_index(vocabulary: DataFrame) -> DataFrame:
    """Assign a zero-based ``idx`` to each token of a ``feature_vocabulary``, ordered by side and token."""
    ranked = with_global_rank(vocabulary.select("side", "token"), ["side", "token"])
    return ranked.select("side", "token", (col("rank") - 1).alias("idx"))


def interest_vocabulary(users: DataFrame, products: DataFrame) -> DataFrame:
    """Count mentions and distinct users per interest, and flag interests that match a cleaned catalog category."""
    mentions = users.select("user_id", explode("interests_parsed").alias(INTEREST))
    counts = mentions.groupBy(INTEREST).agg(
        count("*").alias("mentions"), count_distinct("user_id").alias("n_users")
    )
    categories = products.select(
        col("category").alias(INTEREST), lit(True).alias("is_category")
    ).distinct()
    return counts.join(categories, INTEREST, "left").fillna({"is_category": False})
