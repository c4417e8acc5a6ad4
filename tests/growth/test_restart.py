"""A simulated restart packs its input once, and pair scoring does not shuffle a vector per pair."""

import re

from aislerank.functions.numbers import dot, unrolled_dot
from aislerank.models.factors import score_pairs


def test_small_catalog_avoids_shuffle_by_product_id(spark, like_a_cluster):
    pairs = spark.range(6).selectExpr("id div 2 AS user_id", "id % 2 AS product_id")
    vectors = spark.range(3).selectExpr(
        "id", "0.5D AS bias", "array(double(id), 2D) AS factors"
    )
    scored_df = score_pairs(pairs, vectors, vectors)
    assert not re.search(
        r"hashpartitioning\(product_id",
        scored_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert sorted(row.score for row in scored_df.collect()) == [5, 5, 5, 5, 6, 7]


def test_unrolled_dot_matches_generic_dot(table):
    vectors = [[0.1, 0.7], [0.3], [0.2, None], [0.1, 0.2, 0.3], [], None]
    pairs = table(
        "a array<float>, b array<float>", [(a, b) for a in vectors for b in vectors]
    )
    assert all(
        len(set(row)) == 1
        for row in pairs.select(dot("a", "b"), unrolled_dot("a", "b", 2)).collect()
    )
