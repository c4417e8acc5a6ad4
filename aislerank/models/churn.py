"""Predict each user's churn probability from their profile and recent behaviour."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    log1p,
    size,
    when,
)

from aislerank.functions.numbers import hash_bucket
from aislerank.functions.times import elapsed_days
from aislerank.operators.combining import attach_as_of, union_tables
from aislerank.operators.popularity import COUNTED_TYPES, type_counts
from aislerank.operators.splitting import TIME
from aislerank.session import run_concurrently
from aislerank.sources.scratch import checkpoint

RECENT_DAYS = (30, 90)
PLAUSIBLE_AGES = (10, 100)
# Fallback churn risk when there are no labels to train on.
DEFAULT_RISK = 0.5


def _log_count(count: Column | str) -> Column:
    return log1p(greatest(count, lit(0)))


def churn_features(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Build one row per cleaned user with the label and numeric profile, recency, frequency and event mix features."""
    events = attach_as_of(interactions, interactions).withColumn(
        "days_ago", elapsed_days(TIME, "as_of")
    )
    activity = events.groupBy("user_id").agg(
        F.count("*").alias("events"),
        F.min("days_ago").alias("days_inactive"),
        *(
            count_if(col("days_ago") < days).alias(f"events_{days}d")
            for days in RECENT_DAYS
        ),
        *type_counts(),
    )
    age = when(col("age").between(*PLAUSIBLE_AGES), col("age"))
    features = {
        "age": age,
        "age_unknown": age.isNull(),
        "log_tenure": _log_count("tenure_days"),
        "tenure_unknown": isnull("tenure_days"),
        "log_interests": _log_count(size("interests_parsed")),
        "never_seen": isnull("days_inactive"),
        "days_inactive": col("days_inactive"),
        "log_days_inactive": _log_count("days_inactive"),
        "log_events": _log_count("events"),
        **{
            f"log_events_{days}d": _log_count(f"events_{days}d") for days in RECENT_DAYS
        },
        **{
            f"{event_type}_share": col(f"{event_type}_count") / col("events")
            for event_type in COUNTED_TYPES
        },
    }
    feature_cols = (
        coalesce(value.cast("double"), lit(0.0)).alias(name)
        for name, value in features.items()
    )
    return users.join(activity, "user_id", "left").select(
        "user_id", "churn", *feature_cols
    )


@dataclass(frozen=True)
class ChurnRisks:
    """Each user's out-of-fold ``churn_risk``, and the model for each fold (``None`` if it had no training labels)."""

    risks: DataFrame
    models: list[LogisticRegressionModel | None]
    feature_names: list[str]

    def save_models(self, output_dir: str) -> None:
        """Save each model in MLlib format, in a directory named after its held-out fold."""
        paths = {
            f"{output_dir}/without_fold_{fold}": model
            for fold, model in enumerate(self.models)
            if model is not None
        }
        run_concurrently(
            self.risks.sparkSession,
            *(partial(model.save, path) for path, model in paths.items()),
        )

    def held_out_auc(self) -> float | None:
        """Return the out-of-fold AUC over labelled users, or ``None`` if there are fewer than two classes."""
        labelled = self.risks.dropna(subset="churn").withColumn(
            "label", (col("churn") == 1).cast("double")
        )
        if labelled.select("label").distinct().count() < 2:
            return None
        return BinaryClassificationEvaluator(
            rawPredictionCol="churn_risk", numBins=0
        ).evaluate(labelled)


def cross_fit_churn(
    features: DataFrame, num_folds: int = 5, reg_param: float = 0.02
) -> ChurnRisks:
    """Hash users into folds and score each fold with a logistic regression trained on the other folds."""
    feature_names = [
        name for name in features.columns if name not in ("user_id", "churn")
    ]
    examples = checkpoint(
        VectorAssembler(inputCols=feature_names, outputCol="features")
        .transform(features)
        .select(
            "user_id",
            "churn",
            "features",
            hash_bucket(num_folds, "user_id").alias("fold"),
        )
        .withColumn("label", (col("churn") == 1).cast("double"))
    )

    def fit_fold(fold: int) -> LogisticRegressionModel | None:
        train_df = examples.filter(col("fold") != fold).dropna(subset="label")
        estimator = LogisticRegression(regParam=reg_param, family="binomial", tol=1e-4)
        return None if train_df.isEmpty() else estimator.fit(train_df)

    def score_fold(fold: int, model: LogisticRegressionModel | None) -> DataFrame:
        test_df = examples.filter(col("fold") == fold)
        if model is None:
            return test_df.select(
                "user_id", "churn", lit(DEFAULT_RISK).alias("churn_risk")
            )
        return model.transform(test_df).select(
            "user_id", "churn", vector_to_array("probability")[1].alias("churn_risk")
        )

    models = run_concurrently(
        features.sparkSession, *(partial(fit_fold, fold) for fold in range(num_folds))
    )
    return ChurnRisks(
        checkpoint(union_tables(*(score_fold(*entry) for entry in enumerate(models)))),
        models,
        feature_names,
    )
