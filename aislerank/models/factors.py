"""Hybrid matrix factorization model with a bias and a vector for every user, product and feature token (Kula, 2015).

An entity's bias and vector are the weighted sums of those of its features. The score of a pair is the sum of both
biases and the dot product of the two vectors. A *vector table* has three columns: a key, ``bias`` and ``factors``.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    substr,
    substring_index,
    when,
)

from aislerank.functions.numbers import (
    unrolled_dot,
    vector_mean,
    vector_sum,
    zero_vector,
)
from aislerank.models.tiles import TileConfig
from aislerank.operators.combining import PAIR_KEYS, skew_join, union_tables
from aislerank.operators.features import IDENTITY, ITEM, USER
from aislerank.profiles import PRODUCT_TOKENS, RankerParams
from aislerank.session import run_concurrently
from aislerank.sources.files import exists, read_json, write_json
from aislerank.sources.schemas import PRODUCT_FACTORS, TOKEN_FACTORS, USER_FACTORS
from aislerank.sources.scratch import checkpoint
from aislerank.sources.tables import read_table, write_parquet_table

KEYS = {USER: "user_id", ITEM: "product_id"}
IDENTITY_PREFIX = "id:"


def identity_feature(key: str) -> Column:
    """Build an entity's identity feature name, ``id:<key>``, from its key column."""
    return concat(lit(IDENTITY_PREFIX), col(key).cast("string"))


def vector_width(*tables: DataFrame) -> int:
    """Return the length that all ``factors`` arrays must share. Ignore empty tables, and return 1 if all are empty."""
    lengths = union_tables(
        *(table.select(array_size("factors").alias("length")) for table in tables)
    )
    shortest, longest, null_count = lengths.agg(
        F.min("length"), F.max("length"), count_if(isnull("length"))
    ).first()
    if shortest != longest or null_count:
        raise ValueError(
            f"The model's vectors have {shortest} to {longest} factors, and {null_count} are missing"
        )
    return longest or 1


def zero_filled(df: DataFrame, width: int) -> DataFrame:
    """Fill null ``bias`` and ``factors`` values with zeros."""
    zeros = {"bias": lit(0.0), "factors": zero_vector(width)}
    return df.withColumns({name: coalesce(name, zero) for name, zero in zeros.items()})


def attach_vectors(entities: DataFrame, vectors: DataFrame, width: int) -> DataFrame:
    """Left join already distinct entities to ``vectors``, filling unmatched rows with zeros."""
    key = vectors.columns[0]
    return zero_filled(entities.select(key).join(vectors, key, "left"), width)


def mean_token_vectors(
    tokens: DataFrame, token_vectors: DataFrame, width: int
) -> DataFrame:
    """Build a vector table for cold-start entities by averaging their known tokens, falling back to zeros."""
    key = tokens.columns[0]
    joined = tokens.join(
        token_vectors.withColumnRenamed("token", "feature"), "feature", "left"
    )
    means = joined.groupBy(key).agg(
        avg("bias").alias("bias"),
        when(count("bias") > 0, vector_mean("factors", width)).alias("factors"),
    )
    return zero_filled(means, width)


def score_pairs(pairs: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``user_bias``, ``item_bias`` and ``score`` to the pairs whose user and product have vectors.

    The product table is broadcast if its row count is small, to avoid shuffling a user's vector with each of their pairs.
    """
    products = checkpoint(products.toDF("product_id", "item_bias", "item_factors"))
    product_count, width = products.agg(
        count("*"), F.max(array_size("item_factors"))
    ).first()
    joined = skew_join(
        pairs, users.toDF("user_id", "user_bias", "user_factors"), "user_id"
    )
    if product_count <= TileConfig().tile_rows:
        joined = joined.join(broadcast(products), "product_id")
    else:
        joined = skew_join(joined, products, "product_id")
    score = (
        col("user_bias")
        + col("item_bias")
        + unrolled_dot("user_factors", "item_factors", width or 0)
    )
    return joined.select(*pairs.columns, "user_bias", "item_bias", score.alias("score"))


@dataclass(frozen=True)
class HybridModel:
    """The parameters of a hybrid model, as three tables that each hold a key, ``bias`` and ``factors``.

    A model trained by this package also stores the optimizer's ``bias_acc`` and ``factors_acc`` in these tables,
    and records its ``params`` and completed ``epochs`` so that training can be resumed.

    Attributes:
        users: The identity parameters, keyed by ``user_id``; ``products`` is likewise keyed by ``product_id``.
        tokens: The parameters of all other features, keyed by ``side`` and ``token``.
        width: The length of the vectors.
    """

    users: DataFrame
    products: DataFrame
    tokens: DataFrame
    width: int
    params: RankerParams | None = None
    epochs: int = 0

    @classmethod
    def from_parameters(
        cls,
        parameters: DataFrame,
        key_types: dict[str, str],
        params: RankerParams,
        epochs: int,
    ) -> HybridModel:
        """Build a model from a ``parameters()`` table, casting ``user_id`` and ``product_id`` to ``key_types``."""
        is_identity = col("feature").startswith(IDENTITY_PREFIX)
        entity_id = substr("feature", lit(len(IDENTITY_PREFIX) + 1))
        value_columns = [
            name for name in parameters.columns if name not in ("side", "feature")
        ]
        users, products = (
            parameters.filter(is_identity & (col("side") == side)).select(
                entity_id.try_cast(key_types[key]).alias(key), *value_columns
            )
            for side, key in KEYS.items()
        )
        tokens = parameters.filter(~is_identity).withColumnRenamed("feature", "token")
        return cls(users, products, tokens, params.no_components, params, epochs)

    def parameters(self) -> DataFrame:
        """Return all parameters in one table, keyed by ``side`` and ``feature`` (a token or ``id:<key>``)."""
        identities = (
            table.select(
                lit(side).alias("side"), identity_feature(key).alias("feature"), "*"
            ).drop(key)
            for (side, key), table in zip(KEYS.items(), (self.users, self.products))
        )
        return union_tables(
            *identities, self.tokens.withColumnRenamed("token", "feature")
        )

    def embed_users(self, features: DataFrame) -> DataFrame:
        """Compute the vector table for the users in a feature table."""
        return self._embed(features, USER, self.users)

    def embed_products(self, features: DataFrame) -> DataFrame:
        """Compute the vector table for the products in a feature table."""
        return self._embed(features, ITEM, self.products)

    def _embed(
        self, features: DataFrame, side: str, identities: DataFrame
    ) -> DataFrame:
        """Sum each entity's weighted feature parameters, treating missing parameters as zeros.

        Tokens are joined separately because they form a small set of hot keys.
        """
        key = KEYS[side]
        is_identity = col("feature") == IDENTITY
        tokens = self.tokens.filter(col("side") == side).withColumnRenamed(
            "token", "feature"
        )
        feature_vectors = union_tables(
            features.filter(is_identity).join(identities, key, "left"),
            features.filter(~is_identity).join(tokens, "feature"),
        )
        return (
            zero_filled(feature_vectors, self.width)
            .groupBy(key)
            .agg(
                F.sum(col("bias") * col("weight")).alias("bias"),
                vector_sum("factors", self.width, "weight").alias("factors"),
            )
        )

    def save(self, model_dir: str) -> None:
        """Write the three tables and ``model.json`` to a directory that does not already contain a model."""
        spark = self.users.sparkSession
        tables = {
            USER_FACTORS.name: self.users,
            PRODUCT_FACTORS.name: self.products,
            TOKEN_FACTORS.name: self.tokens,
        }
        run_concurrently(
            spark,
            *(
                partial(write_parquet_table, df, f"{model_dir}/{name}.parquet")
                for name, df in tables.items()
            ),
        )
        key_types = {
            key: dict(table.dtypes)[key]
            for key, table in zip(PAIR_KEYS, (self.users, self.products))
        }
        metadata = {
            "params": self.params and asdict(self.params),
            "epochs": self.epochs,
            "key_types": key_types,
        }
        write_json(spark, f"{model_dir}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> HybridModel:
        """Load a saved model. ``model.json`` is optional; a missing ``side`` column is inferred from token prefixes."""
        metadata = (
            read_json(spark, f"{model_dir}/model.json")
            if exists(spark, f"{model_dir}/model.json")
            else {}
        )
        key_types = metadata.get("key_types", dict.fromkeys(PAIR_KEYS, "bigint"))
        users, products = (
            read_table(
                spark,
                model_dir,
                replace(spec, columns={**spec.columns, key: key_types[key]}),
            )
            for key, spec in zip(PAIR_KEYS, (USER_FACTORS, PRODUCT_FACTORS))
        )
        tokens = read_table(spark, model_dir, TOKEN_FACTORS)
        if "side" not in tokens.columns:
            is_product_token = substring_index("token", ":", 1).isin(*PRODUCT_TOKENS)
            tokens = tokens.withColumn(
                "side", when(is_product_token, ITEM).otherwise(USER)
            )
        params = RankerParams(**metadata["params"]) if metadata.get("params") else None
        return cls(
            users,
            products,
            tokens,
            vector_width(users, products, tokens),
            params,
            metadata.get("epochs", 0),
        )
