"""Evaluate a saved model and a popularity baseline on the most recent 20% of user-product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from aislerank.models import metrics
from aislerank.models.approximate import estimate_test_auc
from aislerank.models.serving import recommend
from aislerank.models.training import evaluate
from aislerank.operators.combining import restrict_to_active
from aislerank.operators.splitting import is_held_out, train_pairs
from aislerank.plans.inputs import ShopExport


def ranking_auc(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    tie_credit: float = 0.0,
) -> DataFrame:
    """Compute per-user train and test AUC against all candidate products."""
    shop = ShopExport(spark, data_dir, model_dir)
    return metrics.auc_with_tie_credit(
        shop.user_vectors, shop.split_vectors, shop.split, tie_credit
    )


def precision_recall_at_10(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute per-user precision@10 and recall@10 on the test set."""
    shop = ShopExport(spark, data_dir, model_dir)
    rank_counts = metrics.rank_counts_by_vectors(
        shop.user_vectors, shop.split_vectors, shop.split
    )
    return metrics.precision_recall_at_k(rank_counts, 10)


def approx_test_auc(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate the mean test AUC to within 0.01, at a cost independent of catalog size."""
    shop = ShopExport(spark, data_dir, model_dir)
    return estimate_test_auc(shop.user_vectors, shop.split_vectors, shop.split)


def evaluate_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the hybrid model's test metrics, overall and by user history length."""
    shop = ShopExport(spark, data_dir, model_dir)
    return metrics.metrics_by_history(evaluate(shop.model, shop.training_set))


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for ranking by training set popularity, the baseline a model must beat."""
    split = ShopExport(spark, data_dir).split
    scores = split.groupBy("product_id").agg(
        F.sum(when(is_held_out(), 0).otherwise(col("weight"))).alias("score")
    )
    return metrics.mean_metrics(
        metrics.user_metrics(metrics.rank_counts_by_product_scores(scores, split))
    )


def recommendation_exposure(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare each product's recommendation count with its popularity to reveal bias and catalog coverage gaps."""
    shop = ShopExport(spark, data_dir, model_dir)
    user_vectors = restrict_to_active(shop.user_vectors, shop.split, "user_id")
    recs = recommend(user_vectors, shop.split_vectors, train_pairs(shop.split))
    return metrics.product_exposure(recs, shop.split).join(
        shop.product_vectors, "product_id", "left_semi"
    )
