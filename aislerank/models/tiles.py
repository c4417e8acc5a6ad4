"""Score one vector table against another by matrix multiplication, without materializing a cross join.

The *queries* (usually users) are scored against the *targets* (usually products), one tile of targets at a time.
A kernel reduces each score matrix to a few output rows, such as a top ten. Targets are counted and broadcast if
they fit in one tile; otherwise they are cogrouped with the queries on a grid of bounded-size blocks and tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislerank.functions.arrays import (
    to_contiguous_array,
    flatten,
    index_positions,
    to_matrix,
    to_numpy,
)
from aislerank.functions.numbers import explode_buckets, hash_bucket
from aislerank.session import get_parallelism
from aislerank.sources.scratch import checkpoint

# Bound on the floating-point error caused by summation order, relative to the sum of the terms' absolute values.
TIE_TOLERANCE = 2.0**-44
SCORES_PER_SLICE = 1 << 20
_PAIRS_PER_SLICE = 512
# Larger slices do not speed up the multiplication, and their results overflow the CPU cache and need new allocations.
_QUERIES_PER_SLICE, _CACHED_SCORES = 128, 1 << 18


@dataclass(frozen=True)
class TileConfig:
    """Number of targets and queries a task holds in memory at once. A tile with 64 factors takes about 26 MB."""

    tile_rows: int = 50_000
    block_rows: int = 200_000


def append_ones_column(factors: np.ndarray) -> np.ndarray:
    """Append a column of ones to query factors to multiply the target bias. The query bias does not affect ranking."""
    return np.column_stack([factors, np.ones(len(factors))])


def score_matrix(factors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Score query factors against every target row, which holds factors followed by a bias."""
    return append_ones_column(factors) @ targets.T


def pair_scores(factors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute row-wise scores, equivalent to the diagonal of ``score_matrix``."""
    return np.vecdot(factors, targets[:, :-1]) + targets[:, -1]


def tie_bars(factors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return row-wise tie thresholds: the lowest ``score_matrix`` value that ties with each pair's score."""
    return pair_scores(factors, targets) - TIE_TOLERANCE * pair_scores(
        np.abs(factors), np.abs(targets)
    )


def apply_to_pairs(
    score_fn: Callable,
    factors: np.ndarray,
    targets: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute ``pair_scores`` or ``tie_bars`` for selected score matrix entries, in chunks to limit memory use."""
    chunks = np.array_split(np.arange(len(rows)), 1 + len(rows) // _PAIRS_PER_SLICE)
    return np.concatenate(
        [score_fn(factors[rows[chunk]], targets[columns[chunk]]) for chunk in chunks]
    )


class Tile:
    """Targets sorted by id, stored as a matrix of factors with a trailing bias column."""

    def __init__(self, targets: pa.Table) -> None:
        self.rows = targets.sort_by("target")
        self.ids = to_contiguous_array(self.rows["target"])
        self.matrix = np.column_stack(
            [to_matrix(self.rows["factors"]), to_numpy(self.rows["bias"])]
        )

    def __len__(self) -> int:
        return len(self.ids)

    def marked_cells(self, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the queries' ``marks`` in the score matrix."""
        if "marks" not in queries.column_names:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        rows, marks = flatten(queries["marks"])
        return rows, index_positions(marks.field("target"), self.ids)


Kernel = Callable[[pa.Table, Tile], pa.RecordBatch]


def apply_in_slices(
    kernel: Kernel, queries: pa.Table, tile: Tile, slice_size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Run a kernel on ``slice_size`` queries at a time. The default size keeps the score matrix small."""
    if len(tile):
        preferred_size = max(_QUERIES_PER_SLICE, _CACHED_SCORES // len(tile))
        slice_size = slice_size or max(
            1, min(preferred_size, SCORES_PER_SLICE // len(tile))
        )
        for start in range(0, len(queries), slice_size):
            yield kernel(queries.slice(start, slice_size), tile)


def apply_per_cell(
    queries: DataFrame,
    targets: DataFrame,
    cell_keys: Sequence[str],
    kernel: Kernel,
    schema: str,
    slice_size: int | None = None,
) -> DataFrame:
    """Cogroup queries and targets by ``cell_keys`` and run a kernel per cell. The caller must bound the cell size."""
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def score_cell(cell_queries: pa.Table, cell_targets: pa.Table) -> pa.Table:
        batches = list(
            apply_in_slices(kernel, cell_queries, Tile(cell_targets), slice_size)
        )
        return pa.Table.from_batches(batches) if batches else empty_table

    num_partitions = get_parallelism(queries.sparkSession)
    left, right = (
        df.repartition(num_partitions, *cell_keys).groupBy(*cell_keys)
        for df in (queries, targets)
    )
    return left.cogroup(right).applyInArrow(score_cell, schema)


class Targets:
    """A checkpointed vector table to score against, with its row and tile counts."""

    def __init__(self, vectors: DataFrame, tiling: TileConfig = TileConfig()) -> None:
        self.rows = checkpoint(vectors.toDF("target", "bias", "factors"))
        self.size = self.rows.count()
        self.tiles = max(1, ceil(self.size / tiling.tile_rows))
        self._block_rows = tiling.block_rows

    def restrict(self, pairs: DataFrame) -> DataFrame:
        """Filter ``pairs`` to the rows whose ``target`` is in this table."""
        ids = self.rows.select("target")
        typed_pairs = pairs.withColumn(
            "target", col("target").cast(ids.schema[0].dataType)
        )
        return typed_pairs.join(
            broadcast(ids) if self.tiles == 1 else ids, "target", "left_semi"
        )

    def scan(
        self,
        queries: DataFrame,
        marks: DataFrame | None,
        kernel: Kernel,
        schema: str,
        slice_size: int | None = None,
    ) -> DataFrame:
        """Run a kernel on every query (at least ``query``, ``bias`` and ``factors``) against every tile, in slices.

        ``marks`` holds (``query``, ``target``) pairs that the kernel treats specially, such as exclusions. They are
        collected into one array per query and tile, so the tile size bounds the array length.
        """
        if self.tiles == 1:
            return self._scan_broadcast(queries, marks, kernel, schema, slice_size)
        # Repartition both sides before exploding them, so that no single task replicates all the rows.
        num_partitions = get_parallelism(queries.sparkSession)
        queries = checkpoint(queries.repartition(num_partitions, "query"))
        targets = self.rows.repartition(num_partitions, "target")
        num_blocks = max(
            ceil(queries.count() / self._block_rows), ceil(num_partitions / self.tiles)
        )
        queries = queries.withColumn(
            "block", hash_bucket(num_blocks, "query")
        ).withColumn("tile", explode_buckets(self.tiles))
        targets = targets.withColumn(
            "tile", hash_bucket(self.tiles, "target")
        ).withColumn("block", explode_buckets(num_blocks))
        marked_queries = self._with_marks(queries, marks, ["query", "tile"])
        return apply_per_cell(
            marked_queries, targets, ["block", "tile"], kernel, schema, slice_size
        )

    def _with_marks(
        self, queries: DataFrame, marks: DataFrame | None, join_keys: list[str]
    ) -> DataFrame:
        if marks is None:
            return queries
        mark_struct = struct(*(name for name in marks.columns if name != "query"))
        tiled_marks = self.restrict(marks).withColumn(
            "tile", hash_bucket(self.tiles, "target")
        )
        return queries.join(
            tiled_marks.groupBy(*join_keys).agg(
                collect_set(mark_struct).alias("marks")
            ),
            join_keys,
            "left",
        )

    def _scan_broadcast(
        self,
        queries: DataFrame,
        marks: DataFrame | None,
        kernel: Kernel,
        schema: str,
        slice_size: int | None,
    ) -> DataFrame:
        spark = queries.sparkSession
        targets_bc = spark.sparkContext.broadcast(self.rows.toArrow())

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tile = Tile(targets_bc.value)
            for batch in batches:
                yield from apply_in_slices(kernel, pa.table(batch), tile, slice_size)

        repartitioned = queries.repartition(get_parallelism(spark), "query")
        return self._with_marks(repartitioned, marks, ["query"]).mapInArrow(
            score_partition, schema
        )
