"""Compare the approximate queries, run with their default settings, against exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, count

from aislerank.plans import evaluation, profiling, recommendations


def stored(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def vectors(data_dir, table_name, key_col):
    factors_pdf = stored(data_dir, table_name)
    return (
        pd.Index(factors_pdf[key_col]),
        factors_pdf.bias.to_numpy(),
        np.stack(factors_pdf.factors).astype(float),
    )


def test_approx_recommendations_exclude_seen_items_and_meet_recall_threshold(
    spark, shop
):
    users, user_biases, user_factors = vectors(shop, "user_factors", "user_id")
    products, product_biases, product_factors = vectors(
        shop, "product_factors", "product_id"
    )
    scores = user_biases[:, None] + product_biases + user_factors @ product_factors.T
    events_pdf = stored(shop, "interactions_export")
    seen_pdf = events_pdf[
        events_pdf.user_id.isin(users) & events_pdf.product_id.isin(products)
    ]
    scores[
        users.get_indexer(seen_pdf.user_id), products.get_indexer(seen_pdf.product_id)
    ] = -np.inf
    recs_pdf = recommendations.approx_recommendations(spark, shop).toPandas()
    user_indices = users.get_indexer(recs_pdf.user_id)
    assert (
        len(recs_pdf.drop_duplicates(["user_id", "product_id"]))
        == len(recs_pdf)
        == 10 * len(users)
    )
    assert recs_pdf.score.to_numpy() == pytest.approx(
        scores[user_indices, products.get_indexer(recs_pdf.product_id)]
    )
    assert (recs_pdf.score >= np.sort(scores)[user_indices, -10] - 1e-9).mean() >= 0.93


def test_approx_lookalike_users_meet_recall_threshold(spark, shop):
    users, _, user_factors = vectors(shop, "user_factors", "user_id")
    unit_vectors = user_factors / np.maximum(
        np.linalg.norm(user_factors, axis=1, keepdims=True), 1e-30
    )
    top_10_cutoffs = np.sort(
        unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    )[:, -10]
    lookalikes_pdf = recommendations.approx_lookalike_users(spark, shop).toPandas()
    assert len(lookalikes_pdf) == 10 * user_factors.any(axis=1).sum()
    assert (
        lookalikes_pdf.similarity
        >= top_10_cutoffs[users.get_indexer(lookalikes_pdf.user_id)] - 1e-6
    ).mean() >= 0.8


def test_users_are_assigned_to_nearest_segment_centroid(spark, shop):
    users, _, user_factors = vectors(shop, "user_factors", "user_id")
    segments = (
        recommendations.user_segments(spark, shop)
        .toPandas()
        .set_index("user_id")
        .segment[users]
        .to_numpy()
    )
    distances = (
        (
            user_factors[:, None]
            - [
                user_factors[segments == segment_id].mean(axis=0)
                for segment_id in range(8)
            ]
        )
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95


def test_folds_in_only_new_users_with_known_products(spark, shop):
    events_pdf = stored(shop, "interactions_export").dropna(subset="user_id")
    new_user_events_pdf = events_pdf[
        ~events_pdf.user_id.isin(stored(shop, "user_factors").user_id)
    ]
    eligible_pdf = new_user_events_pdf[
        new_user_events_pdf.product_id.isin(stored(shop, "product_factors").product_id)
    ]
    result_pdf = recommendations.fold_in_new_users(spark, shop).toPandas()
    assert (
        dict(zip(result_pdf.user_id, result_pdf.n_products))
        == eligible_pdf.groupby("user_id").product_id.nunique().to_dict()
    )


def test_approx_auc_is_within_tolerance(spark, shop):
    exact = (
        evaluation.ranking_auc(spark, shop)
        .where("split = 'test'")
        .agg(count("*"), avg("auc"))
        .first()
    )
    assert tuple(evaluation.approx_test_auc(spark, shop).first()) == pytest.approx(
        tuple(exact), abs=0.01
    )


def test_approx_top_items_are_within_error_bound(spark, large_shop):
    counts = stored(large_shop, "clickstream").itemid.value_counts()
    top_pdf = profiling.approx_top_items(spark, large_shop).toPandas()
    max_error = np.ceil(counts.sum() / 10_000)
    assert (
        top_pdf.itemid.nunique() == 200
        and (top_pdf.events - top_pdf.itemid.map(counts)).abs().max() <= max_error
    )
    assert (
        counts.drop(top_pdf.itemid).max()
        <= counts[top_pdf.itemid].min() + 2 * max_error
    )


def test_approx_activity_quantiles_are_within_rank_error_bound(spark, shop):
    key_cols = {
        "interactions_export": ("user_id", "product_id"),
        "clickstream": ("visitorid", "itemid"),
    }
    estimates = profiling.approx_activity_quantiles(spark, shop).collect()
    assert len(estimates) == 20
    for source, entity_type, percentile, n, event_count in estimates:
        counts = np.sort(
            stored(shop, source)[key_cols[source][entity_type == "item"]].value_counts()
        )
        assert (
            n == len(counts)
            and abs(
                np.flatnonzero(counts == event_count) + 1 - n * percentile / 100
            ).min()
            <= n / 1000 + 1
        )
