"""Shared input tables derived from a shop's database export."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aislerank.functions.times import utc_date
from aislerank.incremental.catalog import read_catalog
from aislerank.models.blocks import TrainingSet
from aislerank.models.factors import HybridModel
from aislerank.operators import cleaning, features, popularity, splitting
from aislerank.operators.combining import restrict_to_active
from aislerank.profiles import (
    DUMP_USER_TOKENS,
    FEATURE_CONFIGS,
    TRAIN_FEATURES,
    FeatureConfig,
)
from aislerank.session import run_concurrently
from aislerank.sources.files import exists, read_json
from aislerank.sources.releases import resolve_published_dir
from aislerank.sources.schemas import (
    INTERACTIONS,
    PRODUCT_FACTORS,
    PRODUCTS,
    TOKEN_FACTORS,
    USER_FACTORS,
    USERS,
    TableSpec,
)
from aislerank.sources.scratch import checkpoint
from aislerank.sources.tables import read_table, find_table_path

PROFILE_RECORD = "feature_profile"


@dataclass
class ShopExport:
    """Access to a shop's exported tables and saved model. ``model_dir`` defaults to ``data_dir``.

    Tables are read or derived lazily on first access. Features are configured by ``profile``, which defaults
    to the profile the model was trained with.

    Attributes:
        catalog_dir: Output directory of a catalog merge or feed job, used instead of the exported products.
        popularity_dir: Output directory with a precomputed ranking, used instead of rescoring the full log.
        before: Exclusive UTC cutoff date. Only interactions with an earlier timestamp are included.
    """

    spark: SparkSession
    data_dir: str
    model_dir: str | None = None
    profile: FeatureConfig | None = None
    catalog_dir: str | None = None
    popularity_dir: str | None = None
    before: date | None = None

    def __post_init__(self) -> None:
        self.model_dir = (
            resolve_published_dir(self.spark, self.model_dir)
            if self.model_dir
            else self.data_dir
        )
        if self.profile is None:
            path = f"{self.model_dir}/{PROFILE_RECORD}.json"
            has_profile = exists(self.spark, path)
            self.profile = (
                FEATURE_CONFIGS[read_json(self.spark, path)["name"]]
                if has_profile
                else TRAIN_FEATURES
            )

    @cached_property
    def interactions(self) -> DataFrame:
        """The interaction log."""
        events = read_table(self.spark, self.data_dir, INTERACTIONS)
        return (
            events.filter(utc_date(splitting.TIME) < self.before)
            if self.before
            else events
        )

    @cached_property
    def product_scores(self) -> DataFrame:
        """Each product's popularity score, in the ``total_score`` column."""
        if self.popularity_dir is None:
            return popularity.product_scores(self.interactions)
        ranking = read_table(
            self.spark,
            resolve_published_dir(self.spark, self.popularity_dir),
            "popularity",
        )
        return ranking.select("product_id", "total_score")

    @cached_property
    def raw_products(self) -> DataFrame:
        """The exported or stored catalog, with its key renamed to ``product_id``."""
        catalog = self.catalog_dir and read_catalog(self.spark, self.catalog_dir)
        return (
            catalog or read_table(self.spark, self.data_dir, PRODUCTS)
        ).withColumnRenamed("id", "product_id")

    @cached_property
    def raw_users(self) -> DataFrame:
        """The registered users as exported."""
        return read_table(self.spark, self.data_dir, USERS)

    @cached_property
    def products(self) -> DataFrame:
        """The cleaned catalog."""
        return cleaning.clean_products(self.raw_products, self.profile)

    @cached_property
    def users(self) -> DataFrame:
        """The cleaned users."""
        return cleaning.clean_users(self.raw_users, self.interactions, self.profile)

    @cached_property
    def split(self) -> DataFrame:
        """The temporal train/test split of the latest event per user-product pair."""
        return splitting.temporal_split(
            splitting.latest_interactions(self.interactions)
        )

    @cached_property
    def known_interests(self) -> DataFrame | None:
        """The interests allowed as features, or None if all are allowed."""
        return (
            None
            if self.profile.own_interests
            else features.category_interests(self.products)
        )

    @cached_property
    def user_features(self) -> DataFrame:
        """The feature table for users with interactions."""
        return features.user_features(
            self.users, self.interactions, self.known_interests
        )

    @cached_property
    def item_features(self) -> DataFrame:
        """The feature table for products with user interactions."""
        return features.item_features(self.products, self.interactions)

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The feature tokens of all products and users."""
        return features.feature_vocabulary(
            self.products, self.users, self.known_interests
        )

    @cached_property
    def training_set(self) -> TrainingSet:
        """The split and feature tables, materialized once and reused for training and scoring."""
        users = self.user_features
        items = self.item_features
        tables = run_concurrently(
            self.spark,
            lambda: self.split,
            lambda: checkpoint(users),
            lambda: checkpoint(items),
        )
        return TrainingSet(*tables, self.vocabulary)

    def _vectors(
        self, vector_table: str, factor_spec: TableSpec, key: str
    ) -> DataFrame:
        """Read the summed ID and feature vectors saved by training jobs, or the ID-only factors of other models."""
        table = (
            vector_table
            if find_table_path(self.spark, self.model_dir, vector_table)
            else factor_spec
        )
        return read_table(self.spark, self.model_dir, table).select(
            key, "bias", "factors"
        )

    @cached_property
    def user_vectors(self) -> DataFrame:
        """The saved user vectors."""
        return self._vectors("user_vectors", USER_FACTORS, "user_id")

    @cached_property
    def product_vectors(self) -> DataFrame:
        """The saved product vectors."""
        return self._vectors("product_vectors", PRODUCT_FACTORS, "product_id")

    @cached_property
    def token_vectors(self) -> DataFrame:
        """The saved token parameters, as a vector table."""
        return read_table(self.spark, self.model_dir, TOKEN_FACTORS).select(
            "token", "bias", "factors"
        )

    @property
    def catalog_vectors(self) -> DataFrame:
        """The saved vectors for products still in the catalog."""
        return self.product_vectors.join(self.raw_products, "product_id", "left_semi")

    @property
    def split_vectors(self) -> DataFrame:
        """The saved vectors for products in the train/test split."""
        return restrict_to_active(self.product_vectors, self.split, "product_id")

    @cached_property
    def model(self) -> HybridModel:
        """The saved model, for scoring with features."""
        return HybridModel.load(self.spark, self.model_dir)


def dump_training_set(
    split: DataFrame, users: DataFrame, products: DataFrame
) -> TrainingSet:
    """Build a training set from a split and cleaned dumps, where tenure is the only available user feature."""
    user_features = features.user_features(
        users.distinct(), split, fields=DUMP_USER_TOKENS
    )
    return TrainingSet(
        split,
        checkpoint(user_features),
        checkpoint(features.item_features(products.distinct(), split)),
    )
