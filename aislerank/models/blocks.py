"""Partition a training set into blocks of bounded size, each packed into one row that a task can train on.

Pairs are hash-partitioned by user, so popular products are spread over all blocks. Users with very many pairs, such
as bots, are salted across several blocks. A block holds its pairs and the features of their users and products.

Negative examples come from catalog *samples*, one per block, each packed like a block without pairs. A sample holds
one hash slice of the full catalog, and samples rotate by one block every epoch. Most catalogs fit in a single slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    when,
)

from aislerank.functions.arrays import (
    to_contiguous_array,
    pack_table,
    release_memory,
    sorted_unique,
    to_numpy,
)
from aislerank.functions.numbers import hash_bucket
from aislerank.models.factors import HybridModel, identity_feature
from aislerank.operators.combining import PAIR_KEYS, union_tables, union_with_label
from aislerank.operators.features import IDENTITY, ITEM, USER, weighted_features
from aislerank.operators.splitting import is_held_out
from aislerank.session import (
    configure_worker_allocator,
    create_iterative_session,
    get_parallelism,
    run_concurrently,
)
from aislerank.sources.scratch import WorkTable

_SIDE_COLUMNS = {
    "features": "string",
    "own_weights": "float",
    "starts": "int",
    "tokens": "int",
    "weights": "float",
}
_PAIR_COLUMNS = {
    "users": "int",
    "items": "int",
    "weights": "float",
    "held_out": "boolean",
}
_BLOCK_SCHEMA = "block int, packed binary, " + ", ".join(
    f"{part}_{name} array<{dtype}>"
    for part, columns in (
        (USER, _SIDE_COLUMNS),
        (ITEM, _SIDE_COLUMNS),
        ("pair", _PAIR_COLUMNS),
    )
    for name, dtype in columns.items()
)
# A block's input rows belong to one of three parts. Pair rows store the user in `entity` and the product in `feature`.
_USER_PART, _ITEM_PART, _PAIR_PART = _PARTS = range(3)
_NAME_COLUMNS = ("entity", "feature")
_MAX_BUFFERED_BATCHES = 8


@dataclass(frozen=True)
class TrainingSet:
    """Training data for the ranker.

    Attributes:
        pairs: Distinct ``user_id`` and ``product_id`` pairs, with ``split`` and ``weight``. A training pair with
            weight 0 is not a positive example, but excludes the product from that user's negative samples.
        user_features: A feature table covering the users in ``pairs``.
        item_features: A feature table of all products to be ranked, including those in ``pairs``.
        vocabulary: Tokens, keyed by ``side`` and ``token``, to keep in the model even if no user or product has them.
    """

    pairs: DataFrame
    user_features: DataFrame
    item_features: DataFrame
    vocabulary: DataFrame | None = None

    @classmethod
    def without_features(cls, pairs: DataFrame) -> TrainingSet:
        """Build a training set with identity features only, for plain matrix factorization."""
        return cls(
            pairs,
            weighted_features(pairs, "user_id"),
            weighted_features(pairs, "product_id"),
        )

    @property
    def key_types(self) -> dict[str, str]:
        """The data types of ``user_id`` and ``product_id``."""
        return dict(self.pairs.select(*PAIR_KEYS).dtypes)

    def embedded_by(self, model: HybridModel) -> tuple[DataFrame, DataFrame]:
        """Return the user and product embeddings computed by ``model``."""
        return model.embed_users(self.user_features), model.embed_products(
            self.item_features
        )


@dataclass(frozen=True)
class BlockConfig:
    """Block size limits. The trained model depends on these values and the data, never on the Spark cluster.

    Small datasets are still split into up to ``min_blocks`` blocks, as long as each gets about ``min_pairs`` pairs.
    """

    block_pairs: int = 1_000_000
    slice_products: int = 100_000
    min_blocks: int = 8
    min_pairs: int = 16_000


@dataclass(frozen=True)
class Blocks:
    """A packed training set with ``products`` products in ``slices`` catalog slices.

    Rows are indexed by ``block``: first ``count`` blocks, then ``count`` samples. Each row also serializes its arrays
    into the binary column ``packed``. Epochs read only that value, because Spark copies arrays element by element.
    """

    table: WorkTable
    count: int
    slices: int
    products: int

    def host(self, row_id: Column, epoch: int) -> Column:
        """Return the block whose task processes row ``row_id`` in the given epoch."""
        return when(row_id < self.count, row_id).otherwise(
            (row_id + epoch) % self.count
        )

    def placed(self, epoch: int) -> DataFrame:
        """Return each row's ``number`` and ``packed`` value, with its assigned ``block`` for the given epoch."""
        df = self.table.rows.selectExpr("block AS number", "packed")
        return df.withColumn("block", self.host(col("number"), epoch))

    def most_features(self) -> int:
        """Return an upper bound on the combined feature count of one block and one sample."""
        num_features = F.size(f"{USER}_features") + F.size(f"{ITEM}_features")
        max_sizes = self.table.rows.groupBy(col("block") < self.count).agg(
            F.max(num_features)
        )
        return sum(size for _, size in max_sizes.collect())

    def features(self) -> DataFrame:
        """Return one row per ``side`` and ``feature``, with ``blocks`` listing the blocks and samples that use it."""
        by_side = {
            side: self.table.rows.select(explode(f"{side}_features"), "block")
            for side in (USER, ITEM)
        }
        by_feature = (
            union_with_label("side", by_side)
            .toDF("side", "feature", "block")
            .groupBy("side", "feature")
        )
        return by_feature.agg(sort_array(collect_list("block")).alias("blocks"))


def group_round_robin(df: DataFrame, id_col: str, max_partitions: int) -> GroupedData:
    """Group by a column of small integer IDs, distributing groups round-robin over at most ``max_partitions`` tasks.

    Hash partitioning so few keys would leave tasks idle. Groups vary in cost, so there may be several tasks per core.
    """
    return df.repartitionById(
        min(max_partitions, 4 * get_parallelism(df.sparkSession)), id_col
    ).groupBy(id_col)


def _dictionary_encode(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Array, list[pa.Table]]:
    """Return a block's sorted dictionary of names, and its parts with names replaced by dictionary indices.

    Only a few batches of unencoded strings are held in memory at a time.
    """
    names = pa.array([IDENTITY])
    parts = [[] for _ in _PARTS]
    for buffered_batches in batched(batches, _MAX_BUFFERED_BATCHES):
        rows = pa.Table.from_batches(buffered_batches)
        strings = (
            chunk.cast(pa.string())
            for column in _NAME_COLUMNS
            for chunk in rows[column].chunks
        )
        encoded = pa.concat_arrays([names, *strings]).dictionary_encode("encode")
        codes = dict(
            zip(
                _NAME_COLUMNS,
                to_numpy(encoded.indices)[len(names) :].reshape(
                    len(_NAME_COLUMNS), len(rows)
                ),
            )
        )
        names = encoded.dictionary
        encoded_rows = pa.table(
            {**codes, "weight": rows["weight"], "held_out": rows["held_out"]}
        )
        for part, tables in enumerate(parts):
            tables.append(encoded_rows.filter(pc.equal(rows["part"], part)))
    order = pc.sort_indices(names)
    new_codes = pc.sort_indices(order).cast(pa.int32())
    for tables in parts:
        for index, table in enumerate(tables):
            tables[index] = pa.table(
                [*map(new_codes.take, table.columns[:2]), *table.columns[2:]],
                table.column_names,
            )
    return names.take(order), [pa.concat_tables(tables) for tables in parts]


def _pack_side(rows: pa.Table, names: pa.Array) -> tuple[pa.Array, dict]:
    """Return one side's entities and feature matrix: identity weights, plus token weights in CSR format."""
    rows = rows.sort_by([("entity", "ascending"), ("feature", "ascending")])
    is_identity = to_numpy(rows["feature"]) == names.index(IDENTITY).as_py()
    identity_rows = rows.filter(is_identity)
    token_rows = rows.filter(~is_identity)
    entities = to_contiguous_array(identity_rows["entity"])
    tokens = sorted_unique(token_rows["feature"])
    offsets = np.searchsorted(
        _lookup_positions(token_rows["entity"], entities, names),
        np.arange(len(entities) + 1),
    )
    return entities, {
        "features": names.take(pa.concat_arrays([entities, tokens])),
        "own_weights": to_numpy(identity_rows["weight"]),
        "starts": offsets.astype(np.int32),
        "tokens": _lookup_positions(token_rows["feature"], tokens, names),
        "weights": to_numpy(token_rows["weight"]),
    }


def _lookup_positions(
    codes: pa.ChunkedArray, index: pa.Array, names: pa.Array
) -> np.ndarray:
    """Return the position of each dictionary code in ``index``, raising ``KeyError`` if any is missing."""
    positions = pc.index_in(codes, value_set=index)
    if positions.null_count:
        raise KeyError(f"{names.take(codes.filter(positions.is_null()))[0]} is unknown")
    return to_numpy(positions)


def _pack_pairs(
    pairs: pa.Table, users: pa.Array, items: pa.Array, names: pa.Array
) -> dict:
    """Encode pairs as block-local user and item indices, sorted by user and then item."""
    columns = [
        _lookup_positions(pairs["entity"], users, names),
        _lookup_positions(pairs["feature"], items, names),
    ]
    columns += [to_numpy(pairs["weight"]), to_numpy(pairs["held_out"])]
    del pairs
    release_memory()
    order = np.lexsort((columns[1], columns[0]))
    return {name: columns.pop(0)[order] for name in _PAIR_COLUMNS}


def _build_block_row(batches: Iterator[pa.RecordBatch]) -> dict[str, pa.Array]:
    """Build a block's arrays, locally indexed and sorted so that the result is independent of input order."""
    names, parts = _dictionary_encode(batches)
    (users, user_side), (items, item_side) = (
        _pack_side(parts.pop(0), names) for _ in (USER, ITEM)
    )
    pairs = _pack_pairs(parts.pop(), users, items, names)
    row = {
        f"{part}_{name}": pa.ListArray.from_arrays([0, len(values)], pa.array(values))
        for part, columns in ((USER, user_side), (ITEM, item_side), ("pair", pairs))
        for name, values in columns.items()
    }
    return {"packed": pack_table(pa.table(row)), **row}


def _pack_block(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a block's record batches into a single row."""
    yield pa.record_batch({"block": pa.array(key), **_build_block_row(batches)})
    release_memory()


def _assign_blocks(
    pairs: DataFrame, num_blocks: int, products: int, max_user_pairs: int
) -> DataFrame:
    """Assign each pair a ``block``. Users with more than ``max_user_pairs`` pairs are salted across several blocks."""
    salt = lit(0)
    if products > max_user_pairs:
        salt_counts = pairs.groupBy("user_id").agg(
            F.ceil(F.count("*") / max_user_pairs).alias("pieces")
        )
        # Safe to broadcast: only a few such users fit in a block, so there are at most a few rows per block.
        pairs = pairs.join(
            broadcast(salt_counts.filter(col("pieces") > 1)), "user_id", "left"
        )
        salt = hash_bucket(coalesce("pieces", lit(1)), "product_id")
    return pairs.withColumn(
        "block", (hash_bucket(num_blocks, "user_id") + salt) % num_blocks
    )


def _replicate_to_samples(
    items: DataFrame, num_blocks: int, num_slices: int
) -> DataFrame:
    """Replicate each product's rows to every sample of its catalog slice, with the sample ID in ``block``."""
    first_sample = num_blocks + hash_bucket(num_slices, identity_feature("product_id"))
    # A small catalog fits in one partition. Repartition so that one task does not create the copies for every block.
    repartitioned = items.repartition(
        min(num_blocks, get_parallelism(items.sparkSession)), "product_id"
    )
    return repartitioned.withColumn(
        "block",
        explode(sequence(first_sample, lit(2 * num_blocks - 1), lit(num_slices))),
    )


def _part_rows(
    df: DataFrame, part: int, entity: Column, feature: Column, *extra_cols: Column
) -> DataFrame:
    """Project one part's rows onto the common input schema for block packing."""
    name_cols = entity.alias("entity"), feature.alias("feature")
    return df.select(
        "block",
        lit(part).cast("tinyint").alias("part"),
        *name_cols,
        col("weight").cast("float"),
        *extra_cols,
    )


def build_blocks(data: TrainingSet, config: BlockConfig = BlockConfig()) -> Blocks:
    """Pack a training set into blocks once, for reuse across all epochs and trials."""
    configure_worker_allocator(data.pairs.sparkSession)
    catalog = data.item_features.filter(col("feature") == IDENTITY)
    num_products, num_pairs = run_concurrently(
        data.pairs.sparkSession, catalog.count, data.pairs.count
    )
    num_slices = max(1, ceil(num_products / config.slice_products))
    num_blocks = max(
        num_slices,
        ceil(num_pairs / config.block_pairs),
        min(config.min_blocks, ceil(num_pairs / config.min_pairs)),
    )
    pairs = _assign_blocks(data.pairs, num_blocks, num_products, config.slice_products)
    users = (
        pairs.select("user_id", "block").distinct().join(data.user_features, "user_id")
    )
    observed_items = (
        pairs.select("product_id", "block")
        .distinct()
        .join(data.item_features, "product_id")
    )
    items = observed_items.unionByName(
        _replicate_to_samples(data.item_features, num_blocks, num_slices)
    )

    user = identity_feature("user_id")
    item = identity_feature("product_id")
    by_block = group_round_robin(
        union_tables(
            _part_rows(
                users.dropna(subset="feature"), _USER_PART, user, col("feature")
            ),
            _part_rows(
                items.dropna(subset="feature"), _ITEM_PART, item, col("feature")
            ),
            _part_rows(pairs, _PAIR_PART, user, item, is_held_out().alias("held_out")),
        ),
        "block",
        num_blocks,
    )
    session = create_iterative_session(pairs.sparkSession, adaptive=False)
    return Blocks(
        WorkTable(by_block.applyInArrow(_pack_block, _BLOCK_SCHEMA), reader=session),
        num_blocks,
        num_slices,
        num_products,
    )
