"""Evaluate the ML jobs on held-out data using their production parameters."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, when
from aislerank.models.churn import churn_features, cross_fit_churn
from aislerank.plans import evaluation, profiling, recommendations
from aislerank.plans.inputs import ShopExport
from aislerank.plans.shared_sql import SPLIT
from aislerank.profiles import RankerParams
from tests.comparing import assert_rows_equal, create_duckdb_connection, collect_rows

FAST_PARAMS = RankerParams(no_components=4, epochs=2)


def lift_over_popularity(recommendations_df, data_dir):
    """Return the ratio of test-set hits to those of a popularity baseline ranked by training pair count."""
    with create_duckdb_connection(data_dir) as connection:
        connection.register("lists", recommendations_df.toArrow())
        sql = f"""
        WITH {SPLIT},
        popular AS (
            FROM (SELECT DISTINCT user_id FROM pairs)
            CROSS JOIN (SELECT product_id, count(*) AS pairs FROM train GROUP BY ALL)
            ANTI JOIN train USING (user_id, product_id)
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY pairs DESC, product_id) <= 10
        )
        SELECT count(*) FILTER (split = 'train'),
               count(*) / (SELECT count(*) FROM popular JOIN pairs USING (user_id, product_id))
        FROM lists JOIN pairs USING (user_id, product_id)"""
        [(train_hits, lift)] = connection.sql(sql).fetchall()
    assert train_hits == 0
    return lift


def test_cross_fit_churn_prevents_label_leakage(spark, odd_shop):
    export = ShopExport(spark, odd_shop)
    features = churn_features(export.users, export.interactions)
    is_target_user = col("user_id") == 5
    relabelled = (
        features.withColumn(
            "churn", when(is_target_user, label).otherwise(col("churn"))
        )
        for label in (0, 1)
    )
    risks_if_retained, risks_if_churned = (
        dict(collect_rows(cross_fit_churn(df).risks.select("user_id", "churn_risk")))
        for df in relabelled
    )
    assert risks_if_retained[5] == pytest.approx(
        risks_if_churned[5]
    ) and risks_if_retained != pytest.approx(risks_if_churned)


@pytest.mark.parametrize(("label", "risk"), [(0, 0.0), (1, 1.0), (None, 0.5)])
def test_churn_handles_single_class_or_null_labels(spark, odd_shop, label, risk):
    export = ShopExport(spark, odd_shop)
    features = churn_features(export.users, export.interactions)
    fitted = cross_fit_churn(features.withColumn("churn", lit(label).cast("int")))
    assert_rows_equal(fitted.risks.select("churn_risk").distinct(), [(risk,)])
    assert fitted.held_out_auc() is None


@pytest.mark.parametrize(
    ("query", "rows_if_empty"),
    [
        (recommendations.approx_recommendations, 0),
        (recommendations.approx_lookalike_users, 0),
        (recommendations.user_segments, 0),
        (recommendations.fold_in_new_users, 0),
        (evaluation.approx_test_auc, 1),
        (profiling.approx_top_items, 0),
        (profiling.approx_activity_quantiles, 0),
    ],
)
def test_queries_handle_small_and_empty_inputs(
    spark, odd_shop, empty_shop, query, rows_if_empty
):
    assert len(collect_rows(query(spark, empty_shop))) == rows_if_empty
    assert collect_rows(query(spark, odd_shop))
