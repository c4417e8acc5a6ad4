"""Serve recommendations from the vectors, training pairs and popularity ranking published by a single job run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislerank.models.serving import DEFAULT_TOP_N, recommend_with_fallback
from aislerank.operators.combining import enrich_ranking
from aislerank.plans.inputs import ShopExport
from aislerank.sources.releases import resolve_published_dir
from aislerank.sources.tables import read_table, records_to_dataframe

PROFILE_DETAILS = ("gender", "age", "interests")


def parse_user_ids(user_ids: Sequence[int | str | None], like: DataFrame) -> DataFrame:
    """Cast IDs to the ``user_id`` type of ``like``. None and uncastable IDs become null, which denotes a guest."""
    records = [
        {"user_id": None if user_id is None else str(user_id)} for user_id in user_ids
    ]
    raw_ids = records_to_dataframe(like.sparkSession, records, "user_id string")
    return raw_ids.select(col("user_id").try_cast(like.schema["user_id"].dataType))


def with_details(recommendations: DataFrame, shop: ShopExport) -> DataFrame:
    """Enrich recommendations with cleaned product details (null for unknown products) and user profiles."""
    enriched = enrich_ranking(recommendations, shop.products)
    with_profiles = enriched.join(
        shop.raw_users.select("user_id", *PROFILE_DETAILS), "user_id", "left"
    )
    return with_profiles.select(*enriched.columns, *PROFILE_DETAILS)


class ServingStore:
    """Serves recommendations from the current release of ``serve_from_store`` or a training job."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = resolve_published_dir(spark, folder)
        tables = ("user_vectors", "product_vectors", "train_pairs", "popularity")
        self._users, self._products, self._seen, self._ranking = (
            read_table(spark, path, name) for name in tables
        )

    def lists(self, audience: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
        """Recommend products for all users in the model, with a popularity fallback for the rest of the audience."""
        return recommend_with_fallback(
            self._users, self._products, self._seen, audience, self._top(n), n
        )

    def lists_of(
        self, user_ids: Sequence[int | str | None], n: int = DEFAULT_TOP_N
    ) -> DataFrame:
        """Recommend products for a few users. Predicate pushdown on their IDs avoids scoring or shuffling others."""
        requested = parse_user_ids(user_ids, like=self._users)
        is_requested = col("user_id").isin(
            [user_id for (user_id,) in requested.dropna().collect()]
        )
        users = self._users.filter(is_requested)
        seen = self._seen.filter(is_requested)
        return recommend_with_fallback(
            users, self._products, seen, requested, self._top(n), n
        )

    def answer(
        self,
        shop: ShopExport,
        n: int,
        user_ids: Sequence[int | str | None] | None = None,
    ) -> DataFrame:
        """Return enriched recommendations for ``user_ids``, or by default for all model users and registered users."""
        return with_details(
            (
                self.lists(shop.raw_users, n)
                if user_ids is None
                else self.lists_of(user_ids, n)
            ),
            shop,
        )

    def _top(self, n: int) -> DataFrame:
        if n < 1:
            raise ValueError("A list needs at least one product")
        return self._ranking.filter(col("rank") <= n)
