"""Business constants: event weights, feature bands and the hyperparameters of each training job."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from math import inf
from typing import Literal

# Implicit feedback weights, reflecting purchase intent, for shop events and third-party clickstream events.
EVENT_WEIGHTS = {"view": 1, "wishlist": 2, "cart": 3, "purchase": 5}
CLICK_WEIGHTS = {"view": 1, "addtocart": 2, "transaction": 3}

# Band labels, from the lowest band to the highest.
PRICE_LABELS = ("budget", "low_mid", "mid", "high_mid", "premium")
RATING_LABELS = ("poor", "average", "good", "great", "excellent")
TENURE_LABELS = ("new", "early", "growing", "established", "loyal")

# Default values for null catalog fields.
CATALOG_DEFAULTS = {"category": "other", "brand": "unknown"}

# Map each feature token prefix to the cleaned column that supplies its value.
PRODUCT_TOKENS = {
    "category": "category",
    "brand": "brand",
    "price": "price_range",
    "rating": "rating_band",
}
USER_TOKENS = {"gender": "gender", "tenure": "tenure_band", "age": "age_group"}
DUMP_USER_TOKENS = {"tenure": "tenure_band"}


@dataclass(frozen=True)
class FeatureConfig:
    """Feature engineering settings for products and users.

    Attributes:
        name: Saved with the model so that scoring builds the same features as training.
        fill_catalog: Replace a null category or brand with its default.
        user_text: ``stripped`` trims gender and interests; ``normalized`` leaves gender unchanged, and trims,
            lowercases and de-hyphenates interests.
        own_interests: Use every interest as a feature, not only those that match a product category.
        as_of: Reference timestamp for computing tenure. Defaults to the latest interaction.
    """

    name: str = "train"
    price_edges: tuple[float, ...] = (0, 20, 50, 100, 300, inf)
    rating_edges: tuple[float, ...] = (0, 2.9, 3.3, 4, 4.5, 5)
    tenure_edges: tuple[float, ...] = (0, 15, 30, 90, 270, inf)
    age_edges: tuple[float, ...] = (0, 25, 35, 45, 60, inf)
    age_labels: tuple[str, ...] = ("18_25", "26_35", "36_45", "46_60", "60+")
    fill_catalog: bool = True
    user_text: Literal["as_written", "stripped", "normalized"] = "as_written"
    own_interests: bool = False
    as_of: datetime | None = None


@dataclass(frozen=True)
class RankerParams:
    """Hyperparameters of the hybrid ranker.

    Attributes:
        no_components: Embedding dimension.
        item_alpha: L2 penalty on product features; ``user_alpha`` is the equivalent for user features.
        epochs: Number of passes over the training pairs, or the maximum when early stopping is used.
        patience: Number of epochs without a strictly higher test AUC before training stops early.
        use_weights: Multiply each pair's loss by its event weight.
        validation_share: Fraction of the training pairs, taken from the most recent, to hold out for early stopping.
            If above 0, the test pairs are not used for model selection.
    """

    no_components: int = 64
    learning_rate: float = 0.05
    item_alpha: float = 1e-5
    user_alpha: float = 1e-5
    loss: Literal["warp", "bpr"] = "warp"
    epochs: int = 15
    patience: int = 5
    seed: int = 42
    use_weights: bool = False
    validation_share: float = 0.0

    def __post_init__(self) -> None:
        if self.loss not in ("warp", "bpr"):
            raise ValueError(f"loss must be 'warp' or 'bpr', not {self.loss!r}")
        if min(self.no_components, self.learning_rate, self.epochs, self.patience) <= 0:
            raise ValueError(
                "no_components, learning_rate, epochs and patience must be positive"
            )
        if min(self.item_alpha, self.user_alpha, self.seed) < 0:
            raise ValueError("item_alpha, user_alpha and seed must not be negative")
        if not 0 <= self.validation_share < 1:
            raise ValueError("validation_share must be at least 0 and below 1")


# The main model.
TRAIN_FEATURES = FeatureConfig()
TRAIN_PARAMS = RankerParams()

# Retraining after a new database export.
DB_UPDATE_FEATURES = FeatureConfig("db_update", user_text="normalized")
DB_UPDATE_PARAMS = RankerParams(
    learning_rate=0.1, item_alpha=1e-4, user_alpha=1e-4, epochs=25
)

# The small, strongly regularized model.
COMPACT_FEATURES = FeatureConfig("compact", own_interests=True)
COMPACT_PARAMS = RankerParams(
    no_components=16,
    learning_rate=0.01,
    item_alpha=1e-3,
    user_alpha=1e-3,
    epochs=50,
    patience=10,
)

# Hyperparameter tuning.
TUNING_FEATURES = FeatureConfig(
    "tuning",
    rating_edges=(0, 3, 3.5, 4, 4.5, 5),
    tenure_edges=(0, 30, 90, 180, 365, inf),
    age_labels=("18_25", "26_35", "36_45", "46_60", "60_plus"),
    fill_catalog=False,
    user_text="stripped",
)
TUNING_PARAMS = RankerParams(epochs=30, patience=3)
TUNING_GRID = {
    "no_components": (32, 64, 128),
    "learning_rate": (0.01, 0.05, 0.1),
    "item_alpha": (1e-6, 1e-5, 1e-4),
    "user_alpha": (1e-6, 1e-5, 1e-4),
    "loss": ("warp", "bpr"),
}

# Raw file dumps, which have a fixed cutoff date.
DUMP_FEATURES = FeatureConfig(
    "dump",
    price_edges=(0, 50, 150, 300, 600, inf),
    rating_edges=(0, 2.5, 3.5, 4, 4.5, 5),
    tenure_edges=(0, 30, 90, 180, 365, inf),
    fill_catalog=False,
    as_of=datetime(2025, 11, 14, tzinfo=timezone.utc),
)

FEATURE_CONFIGS = {
    config.name: config
    for config in (
        TRAIN_FEATURES,
        DB_UPDATE_FEATURES,
        COMPACT_FEATURES,
        TUNING_FEATURES,
        DUMP_FEATURES,
    )
}
