"""Weighted least-squares factorization of implicit feedback (Hu, Koren and Volinsky, 2008).

Dot products are fitted to 1 for observed pairs, with a confidence of one plus the weight, and to 0 for all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from aislerank.functions.arrays import (
    to_contiguous_array,
    flatten,
    from_matrix,
    list_lengths,
    pack_table,
    index_positions,
    concat_ranges,
    to_matrix,
    to_numpy,
    unpack_tables,
)
from aislerank.functions.numbers import hash_bucket, vector_mean
from aislerank.models.blocks import group_round_robin
from aislerank.models.factors import vector_width, zero_filled
from aislerank.models.tiles import TileConfig
from aislerank.operators.combining import PAIR_KEYS, global_aggregate, skew_join
from aislerank.operators.splitting import train_pairs
from aislerank.session import (
    cores,
    configure_worker_allocator,
    create_iterative_session,
    get_parallelism,
)
from aislerank.sources.scratch import WorkTable

CHUNKS_PER_CELL = 10
_ROWS_PER_SLICE = 8192


def fit_implicit_als(
    split: DataFrame,
    width: int = 24,
    confidence: float = 4.0,
    penalty: float = 0.3,
    sweeps: int = 8,
    seed: int = 42,
    tiling: TileConfig = TileConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Fit user and product vector tables to the train pairs of a split using alternating least squares.

    The L2 ``penalty`` is scaled by each user's or product's pair count. Users without train pairs get the mean user
    vector, and products without train pairs get zeros.
    """
    if sweeps < 1:
        raise ValueError("There must be at least one sweep")
    spark = split.sparkSession
    iterative_session = create_iterative_session(split.sparkSession)
    train = train_pairs(split).select(
        *PAIR_KEYS, (col("weight") * confidence).alias("weight")
    )
    configure_worker_allocator(spark)
    cells = _PartitionedPairs(train, tiling.tile_rows, iterative_session)

    def random_factor(position: Column) -> Column:
        return xxhash64(lit(seed), "user_id", position) / (2.0**63 * width**0.5)

    initial_factors = transform(sequence(lit(1), lit(width)), random_factor)
    users, products = (
        cells.users.then(cells.users.rows.withColumn("factors", initial_factors)),
        None,
    )
    for _ in range(sweeps):
        solved = cells.solve("product_id", users.rows, width, penalty)
        products = products.then(solved) if products else WorkTable(solved)
        users = users.then(cells.solve("user_id", products.rows, width, penalty))
    cells.table.drop()

    def build_vector_table(key: str, learned: DataFrame) -> DataFrame:
        return (
            split.select(key)
            .distinct()
            .join(learned, key, "left")
            .select(key, lit(0.0).alias("bias"), "factors")
        )

    users, products = (
        table.then(table.rows, spark).rows for table in (users, products)
    )
    mean_factors = global_aggregate(
        users, when(count("*") > 0, vector_mean("factors", width))
    )
    all_users = build_vector_table("user_id", users).withColumn(
        "factors", coalesce("factors", mean_factors)
    )
    return zero_filled(all_users, width), zero_filled(
        build_vector_table("product_id", products), width
    )


def assign_chunks(pairs: DataFrame, key: str, chunk_rows: int) -> DataFrame:
    """Add a ``piece`` column that splits each ``key`` into chunks of at most roughly ``chunk_rows`` pairs."""
    chunk_counts = (
        pairs.groupBy(key)
        .agg(F.ceil(count("*") / chunk_rows).alias("pieces"))
        .filter(col("pieces") > 1)
    )
    chunk = hash_bucket(coalesce("pieces", lit(1)), *PAIR_KEYS)
    return skew_join(pairs, chunk_counts, key, "left").select(
        *pairs.columns, chunk.alias("piece")
    )


def _gram_matrix(vectors: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of each vector's outer product with itself."""

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for factors in (to_matrix(batch["factors"]) for batch in batches):
            total += factors.T @ factors
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    sums = (
        vectors.select("factors")
        .mapInArrow(partial_sum, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    entries = dict(sums.collect())
    return np.array(
        [entries.get(index, 0.0) for index in range(width * width)]
    ).reshape(width, width)


def _normal_equation_terms(
    factors: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum the normal-equation terms of each row group into a flattened matrix, right-hand side in the last column."""
    weighted = np.column_stack([weights[:, None] * factors, 1 + weights])
    terms = np.empty((len(sizes), factors.shape[1], weighted.shape[1]))
    for term, (start, stop) in zip(terms, pairwise([0, *np.cumsum(sizes).tolist()])):
        np.dot(factors[start:stop].T, weighted[start:stop], out=term)
    return terms.reshape(len(sizes), factors.shape[1] * weighted.shape[1])


def _solve_normal_equations(
    sums: np.ndarray, gram: np.ndarray, penalties: np.ndarray
) -> pa.Array:
    """Solve the regularized normal equations for the factors, given sums from ``_normal_equation_terms``."""
    equations = sums.reshape(-1, len(gram), len(gram) + 1)
    matrices = gram + equations[:, :, :-1]
    diagonal = np.arange(len(gram))
    matrices[:, diagonal, diagonal] += penalties[:, None]
    return from_matrix(np.linalg.solve(matrices, equations[:, :, -1:])[:, :, 0])


def _compute_cell_partials(
    vectors: pa.Table, packed: pa.Table, key: str, gram: np.ndarray, penalty: float
) -> pa.Table:
    """Compute the pair count (``pairs``) and the most compact partial result (``values``) for each ``key`` in a cell.

    If the cell holds all of the key's pairs (``whole``), the values are its solved factors. Otherwise they are its
    summed terms or, when it has fewer pairs than factors, the fixed-side factors and weight of each pair.
    """
    fixed_key = PAIR_KEYS[1 - PAIR_KEYS.index(key)]
    width = len(gram)
    pairs = unpack_tables(packed["packed"])
    factors = to_matrix(vectors["factors"])
    encoded = to_contiguous_array(pairs[key]).dictionary_encode()
    order = np.argsort(to_numpy(encoded.indices), kind="stable")
    sizes = np.bincount(to_numpy(encoded.indices))
    factor_rows = index_positions(pairs[fixed_key], vectors[fixed_key])
    weights = to_numpy(pairs["weight"])
    starts = np.cumsum(sizes) - sizes
    is_complete = to_numpy(pairs["whole_user"])[order[starts]] & (key == "user_id")

    def gather_inputs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = order[concat_ranges(starts[keys], sizes[keys])]
        return factors[factor_rows[rows]], weights[rows]

    def sum_terms(keys: np.ndarray) -> pa.Array:
        return from_matrix(_normal_equation_terms(*gather_inputs(keys), sizes[keys]))

    def solve_factors(keys: np.ndarray) -> pa.Array:
        return _solve_normal_equations(
            _normal_equation_terms(*gather_inputs(keys), sizes[keys]),
            gram,
            penalty * sizes[keys],
        )

    def pack_inputs(keys: np.ndarray) -> pa.Array:
        offsets = np.cumsum(np.append(0, sizes[keys] * (width + 1)), dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.column_stack(gather_inputs(keys)).ravel()
        )

    partials = []
    for compute_values, mask in (
        (solve_factors, is_complete),
        (sum_terms, ~is_complete & (sizes >= width)),
        (pack_inputs, ~is_complete & (sizes < width)),
    ):
        split_points = 1 + np.flatnonzero(
            np.diff(np.cumsum(sizes[mask] + width) // _ROWS_PER_SLICE)
        )
        for keys in filter(len, np.split(np.flatnonzero(mask), split_points)):
            id_columns = {
                key: encoded.dictionary.take(keys),
                "cell": pa.repeat(packed["cell"][0], len(keys)),
            }
            partials.append(
                pa.table(
                    {
                        **id_columns,
                        "pairs": sizes[keys],
                        "whole": is_complete[keys],
                        "values": compute_values(keys),
                    }
                )
            )
    return pa.concat_tables(partials)


def _merge_partials(
    partials: pa.StructArray, gram: np.ndarray, penalty: float
) -> pa.Array:
    """Merge one key's results from ``_compute_cell_partials`` and return its factors as a single-row array."""
    sizes = to_numpy(partials.field("pairs"))
    values = partials.field("values")
    width = len(gram)
    if partials.field("whole")[0].as_py():
        return from_matrix(to_matrix(values))
    rows = to_numpy(values.flatten()).reshape(-1, width + 1)
    is_raw = np.repeat(sizes < width, np.minimum(sizes, width))
    raw = rows[is_raw]
    summed = rows[~is_raw].reshape(-1, width * (width + 1))
    sums = _normal_equation_terms(
        raw[:, :-1], raw[:, -1], np.array([len(raw)])
    ) + summed.sum(axis=0)
    return _solve_normal_equations(sums, gram, penalty * sizes.sum(keepdims=True))


class _PartitionedPairs:
    """Weighted pairs, partitioned by user into cells of bounded size and serialized once.

    Users with very many pairs, such as bots, are split across several cells. Each vector is shuffled once per cell
    that needs it rather than once per pair.

    Attributes:
        table: One row per ``cell``, with its ``packed`` pairs.
        users: One row per user, with the list of their ``cells``.
    """

    def __init__(
        self, pairs: DataFrame, chunk_rows: int, session: SparkSession
    ) -> None:
        self._count = max(
            cores(session), ceil(pairs.count() / (CHUNKS_PER_CELL * chunk_rows))
        )
        chunk_counts = (
            pairs.groupBy("user_id")
            .agg(F.ceil(count("*") / chunk_rows).alias("pieces"))
            .filter("pieces > 1")
        )
        chunk = hash_bucket(coalesce("pieces", lit(1)), "product_id")
        cell = (hash_bucket(self._count, "user_id") + chunk) % self._count
        assigned = skew_join(pairs, chunk_counts, "user_id", "left").select(
            *pairs.columns, isnull("pieces").alias("whole_user"), cell.alias("cell")
        )

        def pack_cell(rows: pa.Table) -> pa.Table:
            ordered = rows.drop_columns("cell").sort_by(
                [(key, "ascending") for key in PAIR_KEYS]
            )
            return pa.table({"cell": rows["cell"][:1], "packed": pack_table(ordered)})

        packed = group_round_robin(assigned, "cell", self._count).applyInArrow(
            pack_cell, "cell int, packed binary"
        )
        self.table = WorkTable(packed, reader=session)
        self.users = WorkTable(
            assigned.groupBy("user_id").agg(collect_set("cell").alias("cells")),
            reader=session,
        )
        self._key_types = dict(pairs.dtypes)
        self._users_are_whole = chunk_counts.isEmpty()

    def solve(
        self, key: str, fixed: DataFrame, width: int, penalty: float
    ) -> DataFrame:
        """Return the ``cells`` and solved ``factors`` of each ``key``, given the same columns for the fixed side."""
        gram = _gram_matrix(fixed, width)

        def compute_partials(vectors: pa.Table, packed: pa.Table) -> pa.Table:
            return _compute_cell_partials(vectors, packed, key, gram, penalty)

        def merge_batch(partial_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _merge_partials(partials.values, gram, penalty)
                    for partials in partial_lists
                ]
            )

        replicated = fixed.select(
            fixed.columns[0], "factors", explode("cells").alias("home")
        )
        by_cell = group_round_robin(replicated, "home", self._count).cogroup(
            group_round_robin(self.table.rows, "cell", self._count)
        )
        schema = f"{key} {self._key_types[key]}, cell int, pairs bigint, whole boolean, values array<double>"
        partials = by_cell.applyInArrow(compute_partials, schema)
        if key == "user_id" and self._users_are_whole:
            return partials.select(
                key, array("cell").alias("cells"), col("values").alias("factors")
            )
        return (
            partials.repartition(get_parallelism(fixed.sparkSession), key)
            .groupBy(key)
            .agg(
                collect_list(struct("cell", "pairs", "whole", "values")).alias("shares")
            )
            .select(
                key, "shares.cell", arrow_udf(merge_batch, "array<double>")("shares")
            )
            .toDF(key, "cells", "factors")
        )


def _terms_from_partner_lists(touched: pa.Array) -> pa.Array:
    """Compute ``_normal_equation_terms`` for each list of (weight, factors) structs."""
    interactions = flatten(touched)[1]
    factors = to_matrix(interactions.field("factors"))
    weights = to_numpy(interactions.field("weight"))
    return from_matrix(_normal_equation_terms(factors, weights, list_lengths(touched)))


def _solve_side(
    pairs: DataFrame, key: str, fixed: DataFrame, width: int, penalty: Column
) -> DataFrame:
    """Return the number of ``pairs`` and the solved ``factors`` of each ``key``, holding the other side fixed.

    Expects pairs from ``assign_chunks``. Observed pairs are summed chunk by chunk, and unobserved pairs contribute
    through a single shared Gram matrix.
    """
    gram = _gram_matrix(fixed, width)

    def solve(terms: pa.Array, penalties: pa.Array) -> pa.Array:
        parent_indices, chunk_terms = flatten(terms)
        sums = np.add.reduceat(
            to_matrix(chunk_terms),
            np.searchsorted(parent_indices, np.arange(len(terms))),
        )
        return _solve_normal_equations(sums, gram, to_numpy(penalties))

    fixed_key = fixed.columns[0]
    return (
        skew_join(pairs, fixed.select(fixed_key, "factors"), fixed_key)
        .repartition(get_parallelism(pairs.sparkSession), key, "piece")
        .groupBy(key, "piece")
        .agg(collect_list(struct("weight", "factors")).alias("touched"))
        .withColumn(
            "terms", arrow_udf(_terms_from_partner_lists, "array<double>")("touched")
        )
        .groupBy(key)
        .agg(
            F.sum(size("touched")).alias("pairs"), collect_list("terms").alias("terms")
        )
        .select(
            key,
            "pairs",
            arrow_udf(solve, "array<double>")("terms", penalty).alias("factors"),
        )
    )


def fold_in_users(
    pairs: DataFrame,
    products: DataFrame,
    penalty: float = 1.0,
    tiling: TileConfig = TileConfig(),
) -> DataFrame:
    """Fit each user's least-squares vector from distinct, weighted pairs, holding the product vectors fixed."""
    chunked_pairs = assign_chunks(pairs, "user_id", tiling.tile_rows)
    solved = _solve_side(
        chunked_pairs, "user_id", products, vector_width(products), lit(penalty)
    )
    return solved.withColumnRenamed("pairs", "n_products")
