"""Column expressions that bin numeric values into labelled buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from aislerank.functions.text import MISSING_LABEL
from aislerank.profiles import (
    PRICE_LABELS,
    RATING_LABELS,
    TENURE_LABELS,
    TRAIN_FEATURES,
    FeatureConfig,
)


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the ``(lower, upper]`` bucket containing the value.

    Null, NaN and out-of-range values map to ``nan``. Spark orders NaN above infinity, so it exceeds
    every upper edge and needs no separate check.
    """
    if len(edges) != len(labels) + 1 or list(edges) != sorted(set(edges)):
        raise ValueError("Bands need rising edges, one more than there are labels")
    bucket_expr = when(value <= edges[0], MISSING_LABEL)
    for upper, label in zip(edges[1:], labels):
        bucket_expr = bucket_expr.when(value <= upper, label)
    return bucket_expr.otherwise(MISSING_LABEL)


def price_range(price: Column, profile: FeatureConfig = TRAIN_FEATURES) -> Column:
    """Bucket prices into ranges from ``budget`` to ``premium``."""
    return bucketize(price, profile.price_edges, PRICE_LABELS)


def rating_band(rating: Column, profile: FeatureConfig = TRAIN_FEATURES) -> Column:
    """Bucket ratings into bands from ``poor`` to ``excellent``."""
    return bucketize(rating, profile.rating_edges, RATING_LABELS)


def tenure_band(days: Column, profile: FeatureConfig = TRAIN_FEATURES) -> Column:
    """Bucket tenure into bands from ``new`` to ``loyal``. Users who registered today get ``nan``."""
    return bucketize(days, profile.tenure_edges, TENURE_LABELS)


def age_group(age: Column, profile: FeatureConfig = TRAIN_FEATURES) -> Column:
    """Bucket ages into groups. Minors fall into the youngest group."""
    return bucketize(age, profile.age_edges, profile.age_labels)
