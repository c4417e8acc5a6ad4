"""Cluster near-duplicate embeddings using random-projection LSH and a multi-pass sorted neighbourhood search.

Each pass sorts the vectors by a key made of the sign bits of new random projections. Similar vectors tend to share a
key prefix, so each is compared only with a bounded window of neighbours: first by Hamming distance, then by cosine
similarity if that distance is small. A pass therefore sorts short keys and shuffles only the vectors that have a
candidate neighbour. Verified pairs from all passes are merged into connected components.

Vectors that share a key prefix form a bucket. In dense regions a bucket can exceed the window, in which case all of
its pairs not already in the same component are compared in tiles. A pair that shares a bucket in any pass is thus
found regardless of bucket size, and the cost scales with density.

A window cannot hold all neighbours of a vector in a large cluster, so links within each component are then counted
exactly. Vectors within half the threshold angle of the component's first vector are all linked to each other and need
no comparison; the rest are compared in tiles of bounded size. Pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from aislerank.functions.arrays import (
    ArrowColumn,
    list_lengths,
    index_positions,
    sorted_unique,
    to_matrix,
    to_numpy,
)
from aislerank.functions.numbers import explode_buckets, hash_bucket
from aislerank.llm.components import smallest_reachable, union_edges
from aislerank.llm.corpus import limit_arrow_batch_size
from aislerank.llm.words import to_list_array
from aislerank.operators.combining import skew_join, union_tables
from aislerank.operators.ordering import number_rows
from aislerank.session import create_iterative_session, get_parallelism
from aislerank.sources.scratch import WorkTable

# The columns that make up an LSH key, and the number of sign bits in each.
_KEY_COLUMNS = ["high", "low"]
SIGN_BITS = 63
_BUCKET_COLUMNS = ["pos", "length", "prefix"]
# Per-pass fraction of pairs at the similarity threshold that the Hamming distance prefilter retains.
_PREFILTER_RECALL = 0.99
TILE_ROWS = 2048
_STRIP_ROWS = 128
# Prevents rounding errors from marking two vectors as linked without a comparison.
_CORE_MARGIN = 1e-9


def bucket_prefix_bits(num_vectors: int, window: int) -> int:
    """Return the prefix length in bits at which a bucket of uniformly distributed vectors fills at most half a window."""
    return math.ceil(math.log2(max(num_vectors / window, 1))) + 1


def passes_needed(
    num_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Return the number of passes needed to find a pair at the threshold with probability ``recall``.

    This holds for any distribution of the other vectors: a pair that shares a bucket is found by the sliding window
    if the bucket fits in one, and by tiled comparison otherwise.
    """
    recall_per_pass = _PREFILTER_RECALL * (
        1 - math.acos(threshold) / math.pi
    ) ** bucket_prefix_bits(num_vectors, window)
    return math.ceil(math.log1p(-recall) / math.log1p(-recall_per_pass))


def max_hamming_distance(threshold: float) -> int:
    """Return the maximum Hamming distance between candidate keys. Each bit differs with probability angle / pi."""
    num_bits = len(_KEY_COLUMNS) * SIGN_BITS
    flip_prob = math.acos(threshold) / math.pi
    pmf = (
        math.comb(num_bits, k) * flip_prob**k * (1 - flip_prob) ** (num_bits - k)
        for k in range(num_bits)
    )
    return sum(cdf < _PREFILTER_RECALL for cdf in accumulate(pmf))


def _hamming_distance(
    keys: list[np.ndarray], left: slice | np.ndarray, right: slice | np.ndarray
) -> np.ndarray:
    return sum(np.bitwise_count(part[left] ^ part[right]) for part in keys)


def candidate_mask(
    ranks: np.ndarray, keys: list[np.ndarray], window: int, max_distance: int
) -> np.ndarray:
    """Flag rows whose window contains a similar key or extends beyond this batch. Ranks must be ascending."""
    is_candidate = np.ones(len(ranks), bool)
    is_candidate[window:-window] = (
        ranks[2 * window :] - ranks[: -2 * window] > 2 * window
    )
    for offset in range(1, window + 1):
        is_similar = (
            _hamming_distance(keys, slice(offset, None), slice(-offset)) <= max_distance
        )
        is_candidate[offset:] |= is_similar
        is_candidate[:-offset] |= is_similar
    return is_candidate


def _scale_vectors(vectors: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as float64 rows, each scaled by a power of two to avoid overflow, and their norms."""
    matrix = to_matrix(vectors)
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True, initial=0))[1]
    )
    return matrix, np.linalg.norm(matrix, axis=1)


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one row per non-null ``vec_id``, with a ``vector`` that is null unless it is finite and non-zero."""
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_vector = when(is_finite & exists(vector, lambda value: value != 0), vector)
    return (
        embeddings.filter(col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.max(valid_vector).alias("vector"))
    )


def _sort_keys(passes: range, seed: int) -> Column:
    """Compute a vector's LSH sort key for each pass."""

    @arrow_udf("array<struct<high: bigint, low: bigint>>")
    def compute_lsh_keys(vectors: pa.Array) -> pa.Array:
        dims = list_lengths(vectors)
        keys = np.zeros((len(_KEY_COLUMNS), len(vectors), len(passes)), np.int64)
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            matrix, _ = _scale_vectors(vectors.take(rows))
            for i, pass_id in enumerate(passes):
                hyperplanes = np.random.default_rng([seed, pass_id]).standard_normal(
                    (len(_KEY_COLUMNS), dim, SIGN_BITS)
                )
                keys[:, rows, i] = (matrix @ hyperplanes > 0) @ (
                    1 << np.arange(SIGN_BITS)
                )
        key_structs = pa.StructArray.from_arrays(
            [part.ravel() for part in keys], _KEY_COLUMNS
        )
        return to_list_array(np.full(len(vectors), len(passes)), key_structs)

    return compute_lsh_keys("vector")


def _window_links(
    vectors: DataFrame,
    passes: range,
    threshold: float,
    window: int,
    tile_rows: int,
    seed: int,
) -> DataFrame:
    """Return spanning forest edges (``vec_id``, ``anchor``) for the pairs verified in the given passes."""
    max_distance = max_hamming_distance(threshold)

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by("rank")
            ranks, *key_parts = (
                to_numpy(sorted_batch[name]) for name in ("rank", *_KEY_COLUMNS)
            )
            yield sorted_batch.filter(
                candidate_mask(ranks, key_parts, window, max_distance)
            )

    def verify_candidates(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("vec_id")
        order = np.argsort(to_numpy(chunk["rank"]))
        ranks, *key_parts = (
            to_numpy(chunk[name])[order] for name in ("rank", *_KEY_COLUMNS)
        )
        matrix, norms = _scale_vectors(chunk["vector"].take(order))
        roots = np.arange(len(chunk))
        for start in range(0, len(chunk), _STRIP_ROWS):
            rows = slice(start, start + _STRIP_ROWS)
            neighbours = slice(start, start + _STRIP_ROWS + window)
            similarities = (
                matrix[rows]
                @ matrix[neighbours].T
                / np.outer(norms[rows], norms[neighbours])
            )
            left, right = np.argwhere(np.triu(similarities >= threshold, 1)).T + start
            # Apply the prefilter to each pair too, so the result does not depend on batch boundaries.
            is_candidate = (ranks[right] - ranks[left] <= window) & (
                _hamming_distance(key_parts, left, right) <= max_distance
            )
            union_edges(roots, order[left[is_candidate]], order[right[is_candidate]])
        forest = pa.table(
            {"vec_id": chunk["vec_id"], "anchor": chunk["vec_id"].take(roots)}
        )
        return forest.filter(roots != np.arange(len(chunk)))

    per_pass = vectors.select(
        "vec_id", size("vector").alias("length"), posexplode(_sort_keys(passes, seed))
    )
    keys = per_pass.select("vec_id", "length", "pos", "col.*")
    # Break ties differently in each pass. Rows with a hot key are spread across tasks like any other rows.
    tiebreaker = xxhash64(col("pos") + passes.start, "vec_id")
    ranked, _ = number_rows(
        keys, ["pos", "length", *_KEY_COLUMNS, tiebreaker, "vec_id"], "rank"
    )
    candidates = ranked.mapInArrow(filter_candidates, ranked.schema)
    # Replicate the first rows of each chunk to the previous chunk so that no window is truncated.
    chunk_size = max(tile_rows, window)
    chunk_ids = array_distinct(
        array(
            floor(col("rank") / chunk_size), floor((col("rank") - window) / chunk_size)
        )
    )
    chunked_df = candidates.join(vectors.hint("shuffle_hash"), "vec_id").withColumn(
        "run", explode(chunk_ids)
    )
    group_cols = ["pos", "length", "run"]
    id_type = dict(vectors.dtypes)["vec_id"]
    groups = chunked_df.repartition(
        get_parallelism(chunked_df.sparkSession), *group_cols
    ).groupBy(*group_cols)
    return groups.applyInArrow(verify_candidates, f"vec_id {id_type}, anchor {id_type}")


def _oversized_bucket_cells(
    clustered: DataFrame,
    passes: range,
    prefix_bits: int,
    window: int,
    tile_rows: int,
    seed: int,
) -> DataFrame:
    """Partition each bucket larger than the window and assign its ids to cells, one per (``low``, ``high``) partition pair.

    Rows in a bucket's largest component are marked ``settled`` and need no comparison with each other. The remaining
    rows are confined to the first partitions, so a large cluster of duplicates has only linear cost.
    """
    per_pass = clustered.select(
        "*", size("vector").alias("length"), posexplode(_sort_keys(passes, seed))
    )
    prefix = shiftright("col.high", SIGN_BITS - prefix_bits)
    keys = per_pass.withColumn("prefix", prefix).select(
        "vec_id", "component_id", *_BUCKET_COLUMNS
    )
    size_key = when(col("component_id").isNotNull(), struct("count", "component_id"))
    component_counts = (
        keys.groupBy(*_BUCKET_COLUMNS, "component_id").count().groupBy(*_BUCKET_COLUMNS)
    )
    buckets = component_counts.agg(
        F.sum("count").alias("size"), F.max(size_key).alias("largest")
    )
    num_outside_largest = col("size") - coalesce("largest.count", lit(0))
    oversized_buckets = buckets.filter(
        (col("size") > window) & (num_outside_largest > 0)
    ).select(
        *_BUCKET_COLUMNS,
        col("largest.component_id").alias("largest"),
        ceil(col("size") / tile_rows).alias("parts"),
        ceil(num_outside_largest / tile_rows).alias("first_parts"),
    )
    in_largest = coalesce(col("component_id") == col("largest"), lit(False))
    num_parts = col("parts")
    num_first_parts = col("first_parts")
    assignments = (
        skew_join(keys, oversized_buckets, _BUCKET_COLUMNS)
        .withColumn(
            "own",
            hash_bucket(
                when(in_largest, num_parts).otherwise(num_first_parts), "vec_id"
            ),
        )
        .withColumn(
            "other",
            explode_buckets(
                when(col("own") < num_first_parts, num_parts).otherwise(num_first_parts)
            ),
        )
    )
    cell_cols = least("own", "other").alias("low"), greatest("own", "other").alias(
        "high"
    )
    return assignments.select(
        "vec_id",
        *_BUCKET_COLUMNS,
        *cell_cols,
        "own",
        "other",
        in_largest.alias("settled"),
    )


def _oversized_bucket_links(
    clustered: DataFrame, cells: DataFrame, threshold: float
) -> DataFrame:
    """Return spanning forest edges (``vec_id``, ``anchor``) for the components and singletons linked within each cell."""

    def compare_cell(cell: pa.Table) -> pa.Table:
        part, other_part, in_largest = (
            to_numpy(cell[name]) for name in ("own", "other", "settled")
        )
        nodes = sorted_unique(cell["node"])
        node_indices = index_positions(cell["node"], nodes)
        roots = np.arange(len(nodes))
        matrix, norms = _scale_vectors(cell["vector"])
        for is_query, is_target in (
            (part <= other_part, part >= other_part),
            (part > other_part, (part < other_part) & in_largest),
        ):
            query_rows = np.flatnonzero(is_query & ~in_largest)
            target_rows = np.flatnonzero(is_target)
            targets = matrix[target_rows].T
            for start in range(0, len(query_rows), _STRIP_ROWS):
                rows = query_rows[start : start + _STRIP_ROWS]
                left, right = np.nonzero(
                    matrix[rows] @ targets / np.outer(norms[rows], norms[target_rows])
                    >= threshold
                )
                union_edges(
                    roots, node_indices[rows[left]], node_indices[target_rows[right]]
                )
        return pa.table({"vec_id": nodes, "anchor": nodes.take(roots)}).filter(
            roots != np.arange(len(nodes))
        )

    vectors = clustered.select(
        "vec_id", coalesce("component_id", "vec_id").alias("node"), "vector"
    )
    group_cols = [*_BUCKET_COLUMNS, "low", "high"]
    id_type = dict(vectors.dtypes)["vec_id"]
    cell_vectors = cells.join(vectors.hint("shuffle_hash"), "vec_id").drop("vec_id")
    groups = cell_vectors.repartition(
        get_parallelism(cell_vectors.sparkSession), *group_cols
    ).groupBy(*group_cols)
    return groups.applyInArrow(compare_cell, f"vec_id {id_type}, anchor {id_type}")


def _merge_components(forests: list[WorkTable]) -> DataFrame:
    return smallest_reachable(
        union_tables(*(forest.rows for forest in forests)), "vec_id"
    )


def _component_members(
    vectors: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Join linked vectors to their component, flagging those within half the threshold angle of its centre as ``core``."""

    @arrow_udf("double")
    def cosine_similarity(first: pa.Array, second: pa.Array) -> pa.Array:
        dims = list_lengths(first)
        similarities = np.zeros(len(first))
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            (left, left_norms), (right, right_norms) = _scale_vectors(
                first.take(rows)
            ), _scale_vectors(second.take(rows))
            similarities[rows] = np.einsum("ij,ij->i", left, right) / (
                left_norms * right_norms
            )
        return pa.array(similarities)

    members = skew_join(
        components.join(vectors, "vec_id"),
        vectors.toDF("component_id", "centre"),
        "component_id",
    )
    is_core = (
        cosine_similarity("vector", "centre")
        >= math.cos(math.acos(threshold) / 2) + _CORE_MARGIN
    )
    return members.select("vec_id", "component_id", "vector", is_core.alias("core"))


def _count_links(members: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Return partial counts (``vec_id``, ``links``) that sum to each member's degree within its component."""

    def count_cell_links(cell: pa.Table) -> pa.Table:
        is_left = to_numpy(cell["left"])
        non_core = cell.filter(is_left)
        targets = cell.filter(~is_left)
        adjacency = np.zeros((len(non_core), len(targets)), bool)
        if adjacency.size:
            (left, left_norms), (right, right_norms) = _scale_vectors(
                non_core["vector"]
            ), _scale_vectors(targets["vector"])
            adjacency = left @ right.T / np.outer(left_norms, right_norms) >= threshold
            adjacency &= to_numpy(non_core["vec_id"])[:, None] != to_numpy(
                targets["vec_id"]
            )
        link_counts = np.concatenate(
            [adjacency.sum(1), adjacency.sum(0) * to_numpy(targets["core"])]
        )
        return pa.table(
            {
                "vec_id": pa.concat_tables([non_core, targets])["vec_id"],
                "links": link_counts,
            }
        ).filter(link_counts > 0)

    component_sizes = members.groupBy("component_id").agg(
        count_if("core").alias("core_size"),
        ceil(count_if(~col("core")) / tile_rows).alias("rows"),
        ceil(count("*") / tile_rows).alias("columns"),
    )
    members_with_sizes = skew_join(members, component_sizes, "component_id")

    def assign_cells(
        df: DataFrame, is_left: bool, hash_axis: str, explode_axis: str
    ) -> DataFrame:
        cell_cols = hash_bucket(col(hash_axis), "vec_id").alias(
            hash_axis
        ), explode_buckets(col(explode_axis)).alias(explode_axis)
        return df.select(*members.columns, lit(is_left).alias("left"), *cell_cols)

    tiled_df = members_with_sizes.filter(col("rows") > 0)
    cells = union_tables(
        assign_cells(tiled_df.filter(~col("core")), True, "rows", "columns"),
        assign_cells(tiled_df, False, "columns", "rows"),
    )
    group_cols = ["component_id", "rows", "columns"]
    groups = cells.repartition(
        get_parallelism(cells.sparkSession), *group_cols
    ).groupBy(*group_cols)
    partial_counts = groups.applyInArrow(
        count_cell_links, f"vec_id {dict(members.dtypes)['vec_id']}, links bigint"
    )
    return partial_counts.union(
        members_with_sizes.filter("core").select("vec_id", col("core_size") - 1)
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    window: int = 128,
    recall: float = 0.999,
    passes_per_job: int = 8,
    tile_rows: int = TILE_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    The result has one row per ``vec_id``, with ``n_links``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether the row is the component's representative).

    Two rows are linked when the double-precision cosine similarity of their ``embedding`` is at least ``threshold``.
    There are no false positives, and ``passes_needed`` sets the number of passes for the target ``recall``. Each job
    runs ``passes_per_job`` passes, which controls disk usage. In each pass, a vector in an oversized bucket is shuffled
    once per ``tile_rows`` vectors it is compared with, so the cost for a dense region of unlinked vectors is quadratic
    in the bucket size.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never linked; nor are vectors
    of different dimensions. Rows with a null id are dropped, and rows with the same id are deduplicated by keeping the
    greatest valid vector. Empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "The threshold must lie in (0, 1], the recall in (0, 1), and the window above 0"
        )
    spark = embeddings.sparkSession
    limit_arrow_batch_size(spark)
    cleaned = WorkTable(
        _clean_embeddings(embeddings), reader=create_iterative_session(spark)
    )
    vectors = cleaned.rows.filter(col("vector").isNotNull())
    num_vectors = vectors.count()
    passes = range(passes_needed(num_vectors, threshold, window, recall))
    prefix_bits = bucket_prefix_bits(num_vectors, window)
    jobs = [
        passes[start : start + passes_per_job] for start in passes[::passes_per_job]
    ]
    window_forests = [
        WorkTable(_window_links(vectors, job, threshold, window, tile_rows, seed))
        for job in jobs
    ]
    components = _merge_components(window_forests)
    clustered = WorkTable(vectors.join(components, "vec_id", "left"))
    cells_per_job = (
        _oversized_bucket_cells(
            clustered.rows, job, prefix_bits, window, tile_rows, seed
        )
        for job in jobs
    )
    bucket_forests = [
        WorkTable(_oversized_bucket_links(clustered.rows, cells, threshold))
        for cells in cells_per_job
    ]
    clustered.drop()
    if not all(forest.rows.isEmpty() for forest in bucket_forests):
        components = _merge_components(window_forests + bucket_forests)
    members = WorkTable(_component_members(vectors, components, threshold))
    partial_results = union_tables(
        cleaned.rows.select("vec_id", lit(0).alias("links")),
        members.rows.select("vec_id", "component_id"),
        _count_links(members.rows, threshold, tile_rows),
    )
    result = partial_results.groupBy("vec_id").agg(
        F.sum("links").alias("n_links"),
        coalesce(F.min("component_id"), "vec_id").alias("component_id"),
    )
    result_table = WorkTable(
        result.withColumn("kept", col("vec_id") == col("component_id")), reader=spark
    )
    for table in (cleaned, members, *window_forests, *bucket_forests):
        table.drop()
    return result_table.rows
