"""Recommendations and nearest neighbors from a saved model in ``model_dir``, which defaults to ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_list, sort_array, struct

from aislerank.models import segments
from aislerank.models.approximate import recommend_approximately
from aislerank.models.factors import (
    score_pairs,
    mean_token_vectors,
    vector_width,
    attach_vectors,
)
from aislerank.models.least_squares import fold_in_users
from aislerank.models.lookalikes import approx_most_similar
from aislerank.models.serving import (
    DEFAULT_TOP_N,
    top_users_per_product,
    most_similar,
    recommend,
    recommend_with_fallback,
)
from aislerank.models.training import recommend_unseen
from aislerank.operators.behaviour import INACTIVE_DAYS, days_inactive
from aislerank.operators.combining import (
    enrich_ranking,
    restrict_to_inactive,
    user_history,
)
from aislerank.operators.features import product_tokens, user_tokens
from aislerank.operators.ordering import sample_rows
from aislerank.operators.splitting import max_weight_per_pair, train_pairs
from aislerank.plans.inputs import ShopExport
from aislerank.plans.preparation import SPOT_CHECK_USERS
from aislerank.plans.store import ServingStore, parse_user_ids
from aislerank.sources.scratch import checkpoint

AUDIENCE_SIZE = 100


def recommend_not_purchased(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Recommend ten catalog products per user. Only purchases are excluded, so viewed products remain eligible."""
    shop = ShopExport(spark, data_dir, model_dir)
    return recommend(
        shop.user_vectors,
        shop.catalog_vectors,
        user_history(shop.interactions, event_types=["purchase"]),
    )


def hybrid_pair_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every user-product pair in the log using the hybrid model's ID and feature embeddings."""
    shop = ShopExport(spark, data_dir, model_dir)
    users = shop.model.embed_users(shop.user_features)
    products = shop.model.embed_products(shop.item_features)
    return score_pairs(user_history(shop.interactions), users, products)


def hybrid_recommendations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each user's top ten products by hybrid score with catalog details, excluding training pairs."""
    shop = ShopExport(spark, data_dir, model_dir)
    return enrich_ranking(
        recommend_unseen(shop.model, shop.training_set), shop.products
    )


def spot_check_recommendations(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    user_ids: Sequence[int | str] | None = None,
    popularity_dir: str | None = None,
) -> DataFrame:
    """Return recommendations with catalog details for manual review, by default for three sampled users.

    Users with interactions are scored by the hybrid model. All others fall back to popularity.
    """
    shop = ShopExport(spark, data_dir, model_dir, popularity_dir=popularity_dir)
    train = train_pairs(shop.split)
    if user_ids is None:
        target_users = checkpoint(sample_rows(train, SPOT_CHECK_USERS, "user_id"))
    else:
        target_users = parse_user_ids(user_ids, like=train)
    users = shop.model.embed_users(
        shop.user_features.join(target_users, "user_id", "left_semi")
    )
    products = shop.model.embed_products(shop.item_features)
    recs = recommend_with_fallback(
        checkpoint(users), products, train, target_users, shop.product_scores
    )
    return enrich_ranking(recs, shop.products)


def stored_recommendations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    n: int = DEFAULT_TOP_N,
    user_ids: Sequence[int | str | None] | None = None,
) -> DataFrame:
    """Return the top ``n`` products for given or all users from a store or training run, without reading the log.

    ``data_dir`` supplies only the catalog and user profiles. Guests and unknown users fall back to popularity.
    """
    return ServingStore(spark, store_dir).answer(
        ShopExport(spark, data_dir), n, user_ids
    )


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Recommend ten products to each registered user with no interactions, using only profile features."""
    shop = ShopExport(spark, data_dir, model_dir)
    cold_users = restrict_to_inactive(shop.users, shop.interactions, "user_id")
    n_factors = vector_width(shop.token_vectors, shop.product_vectors)
    return recommend(
        mean_token_vectors(user_tokens(cold_users), shop.token_vectors, n_factors),
        shop.catalog_vectors,
    )


def new_product_audiences(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the top 100 users for each product with no interactions, using only its catalog features."""
    shop = ShopExport(spark, data_dir, model_dir)
    cold_products = restrict_to_inactive(shop.products, shop.interactions, "product_id")
    n_factors = vector_width(shop.token_vectors, shop.user_vectors)
    products = mean_token_vectors(
        product_tokens(cold_products), shop.token_vectors, n_factors
    )
    return top_users_per_product(products, shop.user_vectors, AUDIENCE_SIZE)


def winback_recommendations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Recommend ten unseen products to each user who has been inactive for at least 30 days."""
    shop = ShopExport(spark, data_dir, model_dir)
    inactive = days_inactive(shop.interactions).filter(
        col("days_inactive") >= INACTIVE_DAYS
    )
    lapsed_users = checkpoint(inactive.drop("last_event"))
    users = attach_vectors(
        lapsed_users, shop.user_vectors, vector_width(shop.product_vectors)
    )
    recs = recommend(users, shop.catalog_vectors, shop.interactions)
    ranked_product_ids = sort_array(collect_list(struct("rank", "product_id")))[
        "product_id"
    ]
    offers = recs.groupBy("user_id").agg(ranked_product_ids.alias("offers"))
    return lapsed_users.join(offers, "user_id", "left").withColumn(
        "offers", coalesce("offers", array())
    )


def approx_recommendations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Approximate each user's top ten unseen products by scoring a small subset of the catalog."""
    shop = ShopExport(spark, data_dir, model_dir)
    return recommend_approximately(
        shop.user_vectors, shop.product_vectors, shop.interactions
    )


def similar_products(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Find each catalog product's ten nearest neighbors in the model's embedding space."""
    return most_similar(ShopExport(spark, data_dir, model_dir).catalog_vectors)


def approx_lookalike_users(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Find each user's ten approximate nearest neighbors without comparing all pairs."""
    return approx_most_similar(ShopExport(spark, data_dir, model_dir).user_vectors)


def user_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster users into eight segments by embedding similarity."""
    return segments.user_segments(ShopExport(spark, data_dir, model_dir).user_vectors)


def fold_in_new_users(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute vectors for users missing from the model, so they can be served before the next training run."""
    shop = ShopExport(spark, data_dir, model_dir)
    new_pairs = max_weight_per_pair(shop.interactions).join(
        shop.user_vectors, "user_id", "left_anti"
    )
    return fold_in_users(new_pairs, shop.product_vectors)
