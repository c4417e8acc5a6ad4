"""Run one training epoch as a Spark job, using iterative parameter mixing (McDonald et al., 2010).

The *state table* has one row per feature, with the list of blocks that need it. An epoch replicates each row to those
blocks, trains all blocks in parallel, and merges each feature's replicas in a second shuffle. No parameters are
broadcast or collected. The epoch output has three kinds of rows:

- ``own``: the updated state of a feature local to one block, such as a user's identity;
- ``origin``: the pre-epoch state of a feature shared by several blocks;
- ``copy``: one block's delta for a shared feature, and its convergence estimate (``settled``). Both are additive.

Any number of trials with different hyperparameters can share the job. Trials in the same *bundle* also share state
rows, which hold their concatenated states, and the examples that each block samples.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    floor,
    lit,
    sequence,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from aislerank.functions.arrays import (
    from_bytes,
    from_matrix,
    index_positions,
    release_memory,
    to_bytes,
    to_matrix,
    to_numpy,
    unpack_tables,
)
from aislerank.functions.numbers import hash_bucket, integer_array
from aislerank.models.blocks import Blocks, group_round_robin
from aislerank.models.descent import (
    INITIAL_ACCUMULATOR,
    Block,
    MetricTotals,
    merge_block_updates,
    settled,
    sum_rows,
    train_step,
)
from aislerank.operators.combining import union_tables
from aislerank.operators.features import ITEM, USER
from aislerank.profiles import RankerParams
from aislerank.session import cores
from aislerank.sources.scratch import WorkTable

# Hyperparameters keyed by trial ID, and groups of trials keyed by bundle ID.
Trials = Mapping[int, RankerParams]
Bundles = Mapping[int, Trials]

FEATURE = ["side", "feature"]
ACCUMULATORS = ["factors_acc", "bias_acc"]
BUNDLE_BYTES = 128 << 20
POOLED_BLOCKS = 1024
IDLE_SHARE = 0.1
# Metric totals are summed as integer multiples of this, so task completion order cannot change a metric.
_TALLY_UNIT = 2.0**-40

_STATE = pa.schema(
    {
        "bundle": pa.int32(),
        "side": pa.string(),
        "feature": pa.string(),
        "blocks": pa.list_(pa.int32()),
        "state": pa.binary(),
    }
)
_OUTCOME = pa.schema(
    [*_STATE, ("kind", pa.string()), ("block", pa.int32()), ("settled", pa.binary())]
)


@dataclass(frozen=True)
class Scores:
    """A model's metrics, averaged over users; None if the corresponding split has no users."""

    train_auc: float | None = None
    test_auc: float | None = None
    precision_at_10: float | None = None
    recall_at_10: float | None = None

    @classmethod
    def from_tally(cls, totals: MetricTotals) -> Scores:
        """Compute mean metrics from the totals across all blocks."""
        train_auc = (
            totals.train_auc / totals.train_users if totals.train_users else None
        )
        if not totals.test_users:
            return cls(train_auc)
        return cls(
            train_auc,
            *(
                total / totals.test_users
                for total in (totals.test_auc, totals.precision, totals.recall)
            ),
        )


def bundle_trials(trials: Trials, blocks: Blocks) -> Bundles:
    """Bundle trials with the same vector width and seed, subject to the memory budget and keeping all cores busy.

    Bundling does not affect a trial's result.
    """
    if len(trials) == 1:
        return {0: trials}

    def get_group_key(trial_id: int) -> tuple[int, int]:
        return trials[trial_id].no_components, trials[trial_id].seed

    bundles, max_features = [], blocks.most_features()
    min_bundles = ceil(cores(blocks.table.rows.sparkSession) / blocks.count)
    for (width, _), group in groupby(
        sorted(trials, key=get_group_key, reverse=True), get_group_key
    ):
        trial_ids = list(group)
        bundle_count = min(
            len(trial_ids),
            max(
                min_bundles,
                ceil(len(trial_ids) * max_features * width * 4 / BUNDLE_BYTES),
            ),
        )
        bundles += [
            {trial_id: trials[trial_id] for trial_id in trial_ids[start::bundle_count]}
            for start in range(bundle_count)
        ]
    return dict(enumerate(bundles))


def filter_trials(bundles: Bundles, trial_ids: Collection[int]) -> Bundles:
    """Keep only the given trials, dropping any bundles left empty."""
    filtered = {
        bundle: {
            trial_id: trials[trial_id] for trial_id in trials if trial_id in trial_ids
        }
        for bundle, trials in bundles.items()
    }
    return {bundle: trials for bundle, trials in filtered.items() if trials}


def with_initial_values(features: DataFrame, params: RankerParams) -> DataFrame:
    """Initialize missing or null parameters for each ``side`` and ``feature``.

    Factors are uniform within ``0.5 / no_components`` of zero, and depend only on the feature and the seed.
    """
    width = params.no_components

    def init_factor(index: Column) -> Column:
        return (xxhash64(lit(params.seed), *FEATURE, index) / (2.0**64 * width)).cast(
            "float"
        )

    defaults = {
        "bias": lit(0.0),
        "factors": transform(sequence(lit(1), lit(width)), init_factor),
        **dict.fromkeys(ACCUMULATORS, lit(INITIAL_ACCUMULATOR).cast("float")),
    }
    return features.withColumns(
        {
            name: coalesce(name, value) if name in features.columns else value
            for name, value in defaults.items()
        }
    )


def _encode(values: pa.Array) -> pa.Array:
    return to_bytes(to_matrix(values, np.float32))


def _decode(states: pa.Array) -> pa.Array:
    return from_matrix(from_bytes(states))


def initial_state(
    blocks: Blocks, bundles: Bundles, saved_parameters: DataFrame | None = None
) -> DataFrame:
    """Build the initial state table, using ``saved_parameters`` where available and initializing the other features.

    At this point each row holds a single state, from which all trials in its bundle start.
    """
    features = (
        blocks.features()
        if saved_parameters is None
        else blocks.features().join(saved_parameters, FEATURE, "left")
    )
    bundles_by_init_params: dict[RankerParams, list[int]] = {}
    for bundle, trials in bundles.items():
        params = next(iter(trials.values()))
        bundles_by_init_params.setdefault(
            RankerParams(params.no_components, seed=params.seed), []
        ).append(bundle)
    values = concat("factors", array(col("bias").cast("float"), *ACCUMULATORS))
    return union_tables(
        *(
            with_initial_values(features, params)
            .select(
                *FEATURE, "blocks", arrow_udf(_encode, "binary")(values).alias("state")
            )
            .withColumn("bundle", explode(integer_array(bundle_ids)))
            for params, bundle_ids in bundles_by_init_params.items()
        )
    )


def _rows(schema: pa.Schema, table: pa.Table, **columns: object) -> pa.Table:
    """Conform ``table`` to ``schema``, applying the ``columns`` overrides and filling missing columns with nulls."""

    def build_column(field: pa.Field) -> pa.Array:
        value = columns.get(
            field.name, table[field.name] if field.name in table.column_names else None
        )
        is_column = isinstance(value, (pa.Array, pa.ChunkedArray))
        return (
            value.cast(field.type)
            if is_column
            else pa.repeat(pa.scalar(value, field.type), len(table))
        )

    return pa.table([build_column(field) for field in schema], schema=schema)


def _states_by_trial(matrix: np.ndarray, trials: Trials) -> dict[int, np.ndarray]:
    """Return a read-only state matrix for each trial in a bundle."""
    width = next(iter(trials.values())).no_components + 1 + len(ACCUMULATORS)
    states = np.broadcast_to(
        matrix.reshape(len(matrix), -1, width), (len(matrix), len(trials), width)
    )
    return dict(zip(trials, states.swapaxes(0, 1)))


def _sort_in_block_order(rows: pa.Table, block: Block) -> tuple[pa.Table, np.ndarray]:
    """Sort state rows to match the block's state matrix, returning their metadata and a new matrix of their states."""
    order = []
    for side, matrix in ((USER, block.users), (ITEM, block.items)):
        side_indices = np.flatnonzero(pc.equal(rows["side"], side))
        order.append(
            side_indices[
                index_positions(matrix.features, rows["feature"].take(side_indices))
            ]
        )
    order = np.concatenate(order)
    return rows.drop_columns("state").take(order), from_bytes(rows["state"]).take(
        order, axis=0
    )


def _build_block_output(
    rows: pa.Table,
    before: list[np.ndarray],
    after: list[np.ndarray],
    learning_rates: list[float],
) -> pa.Table:
    """Build a block's output rows from each trial's shared states before the epoch and all its states after it."""
    is_shared = to_numpy(rows["shared"])
    shared_rows = rows.filter(is_shared)
    shared_after = [new[is_shared] for new in after]
    has_block_list = to_numpy(shared_rows["blocks"].is_valid())
    changed = np.any(
        [old[:, -2:] != new[:, -2:] for old, new in zip(before, shared_after)],
        axis=(0, 2),
    )
    deltas = [new[changed] - old[changed] for old, new in zip(before, shared_after)]
    convergence = [
        settled(old[changed, -2:], delta[:, -2:], rate)
        for old, delta, rate in zip(before, deltas, learning_rates)
    ]

    def build_rows(
        kind: str, metadata: pa.Table, states: list[np.ndarray], **overrides: object
    ) -> pa.Table:
        stacked_states = np.hstack(states) if len(states) > 1 else states[0]
        return _rows(
            _OUTCOME, metadata, kind=kind, state=to_bytes(stacked_states), **overrides
        )

    return pa.concat_tables(
        [
            build_rows(
                "own", rows.filter(~is_shared), [new[~is_shared] for new in after]
            ),
            build_rows(
                "origin",
                shared_rows.filter(has_block_list),
                [old[has_block_list] for old in before],
            ),
            build_rows(
                "copy",
                shared_rows.filter(changed),
                deltas,
                blocks=None,
                settled=to_bytes(np.hstack(convergence)),
            ),
        ]
    )


def replicate_state_to_blocks(
    state: DataFrame, blocks: Blocks, epoch: int
) -> DataFrame:
    """Replicate each state row to every ``block`` that needs it in an epoch, and flag whether it is ``shared``.

    Only one replica, chosen by hashing the feature, carries the block list forward. Each of n blocks gets the list with
    probability 1/n, so a block's input size scales with its feature count rather than with the number of blocks.
    """
    hosts = array_distinct(
        transform("blocks", lambda block_id: blocks.host(block_id, epoch))
    )
    routed = state.withColumn("hosts", hosts).selectExpr(
        "*",
        "size(hosts) > 1 AS shared",
        "pmod(xxhash64(side, feature), size(hosts)) AS keeper",
    )
    replicas = routed.selectExpr("*", "posexplode(hosts) AS (place, block)")
    return replicas.selectExpr(
        "bundle",
        *FEATURE,
        "state",
        "block",
        "shared",
        "if(place = keeper, blocks, NULL) AS blocks",
    )


def _group_by_task(
    df: DataFrame, bundles: Bundles, part: Column, parts: int
) -> GroupedData:
    """Group by bundle and by the partition index ``part``, which must be less than ``parts``."""
    bundle_index = array_position(integer_array(bundles), col("bundle")).cast("int") - 1
    return group_round_robin(
        df.withColumn("task", bundle_index * parts + part), "task", len(bundles) * parts
    )


def _underutilizes_cores(task_count: int, core_count: int) -> bool:
    """Return whether idle cores in the last wave of equal-sized tasks cost more than reading every block twice."""
    return -task_count % core_count > IDLE_SHARE * task_count


def run_epoch(
    state: DataFrame,
    blocks: Blocks,
    bundles: Bundles,
    epoch: int,
    train: Collection[int],
    measure: Collection[int] = (),
    folder: str | None = None,
    train_auc: bool = True,
) -> tuple[WorkTable, dict[int, Scores]]:
    """Evaluate the trials in ``measure`` on their pre-epoch state, train those in ``train``, and write the output.

    Sampling is determined by the seed, the epoch and the block, so a retried task produces the same rows. Metrics
    are accumulated in the write stage, where Spark counts each task once regardless of retries. If training would
    leave cores idle, evaluation runs in separate tasks to use them.
    """
    metrics_accumulator = state.sparkSession.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )
    catalog_size = blocks.products

    def run_block(
        rows: pa.Table,
        packed: pa.Table,
        train: Collection[int],
        measure: Collection[int],
    ) -> pa.Table:
        if not len(rows):
            return _OUTCOME.empty_table()
        block = Block(
            unpack_tables(packed.sort_by([("number", "descending")])["packed"])
        )
        trials, (rows, states) = bundles[
            rows["bundle"][0].as_py()
        ], _sort_in_block_order(rows, block)
        before = _states_by_trial(states, trials)
        release_memory()
        for trial_id in trials.keys() & measure:
            block_totals = block.tally(before[trial_id], train_auc)._asdict()
            metrics_accumulator.add(
                Counter(
                    {
                        (trial_id, name): int(value / _TALLY_UNIT)
                        for name, value in block_totals.items()
                    }
                )
            )
        shared_before = {
            trial_id: old[to_numpy(rows["shared"])]
            for trial_id, old in before.items()
            if trial_id in train
        }
        if not shared_before:
            return _OUTCOME.empty_table()
        # Only the shared features need their old state later, so a single trial trains in place.
        after = {
            trial_id: states if len(trials) == 1 else before[trial_id].copy()
            for trial_id in shared_before
        }
        del before, states
        release_memory()
        seed = next(iter(trials.values())).seed
        for batch in block.batches(
            np.random.default_rng([seed, epoch, packed["block"][0].as_py()])
        ):
            for trial_id, matrix in after.items():
                train_step(matrix, batch, trials[trial_id], catalog_size)
        if not all(np.isfinite(matrix).all() for matrix in after.values()):
            raise FloatingPointError(
                f"Training diverged in epoch {epoch}; lower the learning rate or the penalties"
            )
        learning_rates = [trials[trial_id].learning_rate for trial_id in after]
        del block
        release_memory()
        return _build_block_output(
            rows, list(shared_before.values()), list(after.values()), learning_rates
        )

    replicas = replicate_state_to_blocks(state, blocks, epoch)
    packed = blocks.placed(epoch).withColumn("bundle", explode(integer_array(bundles)))
    left, right = (
        _group_by_task(df, bundles, col("block"), blocks.count)
        for df in (replicas, packed.toDF(*packed.columns))
    )

    def apply_to_blocks(*trial_sets: Collection[int]) -> DataFrame:
        schema = from_arrow_schema(_OUTCOME)
        return left.cogroup(right).applyInArrow(
            lambda rows, packed: run_block(rows, packed, *trial_sets), schema
        )

    evaluate_separately = (
        train
        and measure
        and _underutilizes_cores(len(bundles) * blocks.count, cores(state.sparkSession))
    )
    epoch_output = WorkTable(
        (
            apply_to_blocks(train, ()).union(apply_to_blocks((), measure))
            if evaluate_separately
            else apply_to_blocks(train, measure)
        ),
        folder,
    )
    totals = {
        trial_id: MetricTotals(
            *(
                metrics_accumulator.value[trial_id, name]
                for name in MetricTotals._fields
            )
        )
        for trial_id in measure
    }
    return epoch_output, {
        trial_id: Scores.from_tally(total) for trial_id, total in totals.items()
    }


def _feature_names(rows: pa.Table) -> pa.ChunkedArray:
    return pc.binary_join_element_wise(rows["side"], rows["feature"], " ")


def _aggregate_replicas(copies: pa.Table) -> pa.Table:
    """Sum replica updates into one row per feature. Like all sums here, this runs in block order for determinism."""
    copies = copies.sort_by("block")
    names = _feature_names(copies)
    feature_indices = index_positions(names, pc.unique(names))
    first_rows = np.unique(feature_indices, return_index=True)[1]
    deltas, convergence = (
        sum_rows(from_bytes(copies[name]), feature_indices, len(first_rows))
        for name in ("state", "settled")
    )
    return _rows(
        _OUTCOME,
        copies.take(first_rows),
        state=to_bytes(deltas),
        settled=to_bytes(convergence),
    )


def _merge_shared_features(rows: pa.Table, bundles: Bundles) -> pa.Table:
    """Merge replica updates into state rows for a group of shared features from one bundle."""
    trials = bundles[rows["bundle"][0].as_py()]
    base_rows = rows.filter(pc.equal(rows["kind"], "origin"))
    replicas = rows.filter(pc.equal(rows["kind"], "copy")).sort_by("block")
    if not len(replicas):
        return _rows(_STATE, base_rows)
    base_indices = index_positions(_feature_names(replicas), _feature_names(base_rows))
    deltas, convergence = (
        sum_rows(from_bytes(replicas[name]), base_indices, len(base_rows))
        for name in ("state", "settled")
    )
    base_states = _states_by_trial(from_bytes(base_rows["state"]), trials)
    trial_deltas = _states_by_trial(deltas, trials)
    merged = [
        merge_block_updates(
            base_states[trial_id],
            trial_deltas[trial_id],
            convergence_sum,
            params.learning_rate,
        )
        for (trial_id, params), convergence_sum in zip(
            trials.items(), np.hsplit(convergence, len(trials))
        )
    ]
    return _rows(_STATE, base_rows, state=to_bytes(np.hstack(merged)))


def _split_for_merge(
    epoch_output: DataFrame, bundles: Bundles, block_count: int
) -> tuple[DataFrame, GroupedData]:
    """Split the bundles' output into local rows that need no merge and shared rows hashed into ``block_count`` buckets.

    A hot feature has a replica in every block, so replicas are pre-aggregated when there are many blocks.
    """
    rows = epoch_output.where(array_contains(integer_array(bundles), col("bundle")))
    shared_rows = rows.where("kind <> 'own'")
    if block_count > POOLED_BLOCKS:
        salted_bucket = hash_bucket(
            block_count, *FEATURE, floor(col("block") / POOLED_BLOCKS)
        )
        partial_sums = _group_by_task(
            rows.where("kind = 'copy'"), bundles, salted_bucket, block_count
        ).applyInArrow(_aggregate_replicas, rows.schema)
        shared_rows = rows.where("kind = 'origin'").union(partial_sums)
    local_rows = rows.where("kind = 'own'").selectExpr(*_STATE.names)
    return local_rows, _group_by_task(
        shared_rows, bundles, hash_bucket(block_count, *FEATURE), block_count
    )


def merge_epoch_state(
    epoch_output: DataFrame, bundles: Bundles, block_count: int
) -> DataFrame:
    """Merge an epoch's output into the updated state table for the given bundles."""
    local_rows, shared_groups = _split_for_merge(epoch_output, bundles, block_count)
    return local_rows.union(
        shared_groups.applyInArrow(
            lambda group: _merge_shared_features(group, bundles),
            from_arrow_schema(_STATE),
        )
    )


def trial_parameters(
    epoch_output: DataFrame,
    bundle: int,
    place: int,
    params: RankerParams,
    block_count: int,
) -> DataFrame:
    """Extract the trial at index ``place`` of a bundle from an epoch's output, in ``HybridModel.parameters`` format."""
    width = params.no_components
    values = col("values")
    byte_sizes = {
        "state": 4 * (width + 1 + len(ACCUMULATORS)),
        "settled": 4 * len(ACCUMULATORS),
    }
    trial_output = epoch_output.withColumns(
        {
            name: substring(name, 1 + place * size, size)
            for name, size in byte_sizes.items()
        }
    )
    bundles = {bundle: {place: params}}

    # Merge and decode in one UDF, since each chained UDF needs an additional Python worker per task.
    def merge_and_decode(group: pa.Table) -> pa.Table:
        merged = _merge_shared_features(group, bundles)
        return merged.select(FEATURE).append_column("values", _decode(merged["state"]))

    local_rows, shared_groups = _split_for_merge(trial_output, bundles, block_count)
    decoded = local_rows.select(
        *FEATURE, arrow_udf(_decode, "array<float>")("state").alias("values")
    )
    return decoded.union(
        shared_groups.applyInArrow(merge_and_decode, decoded.schema)
    ).select(
        *FEATURE,
        values[width].cast("double").alias("bias"),
        F.slice(values, 1, width).alias("factors"),
        *(
            values[width + offset].alias(name)
            for offset, name in enumerate(ACCUMULATORS, start=1)
        ),
    )
