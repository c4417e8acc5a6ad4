"""Fit the hybrid ranker: for a fixed number of epochs, from a saved model, or with early stopping."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from aislerank.models.blocks import BlockConfig, Blocks, TrainingSet, build_blocks
from aislerank.models.epochs import (
    FEATURE,
    Bundles,
    Scores,
    bundle_trials,
    initial_state,
    filter_trials,
    run_epoch,
    merge_epoch_state,
    trial_parameters,
    with_initial_values,
)
from aislerank.models.factors import HybridModel
from aislerank.models.metrics import rank_counts_by_vectors, user_metrics
from aislerank.models.serving import DEFAULT_TOP_N, recommend
from aislerank.operators.combining import union_tables
from aislerank.operators.splitting import temporal_split, train_pairs
from aislerank.profiles import RankerParams
from aislerank.session import run_concurrently
from aislerank.sources.files import Journal
from aislerank.sources.scratch import WorkTable, new_scratch_path
from aislerank.sources.tables import records_to_dataframe

log = logging.getLogger(__name__)

REPORTED_DIGITS = 4


def evaluate(
    model: HybridModel, data: TrainingSet, train_auc: bool = True
) -> DataFrame:
    """Compute a model's ``user_metrics`` on the train/test split, for test users only if ``train_auc`` is false."""
    return user_metrics(
        rank_counts_by_vectors(
            *data.embedded_by(model), data.pairs, train_auc=train_auc
        )
    )


def mean_scores(
    users: DataFrame, products: DataFrame, split: DataFrame, train_auc: bool = True
) -> Scores:
    """Average the per-user metrics of user and product vectors on a train/test split."""
    per_user = user_metrics(
        rank_counts_by_vectors(users, products, split, train_auc=train_auc)
    )
    return Scores(*per_user.agg(*(avg(name) for name in asdict(Scores()))).first())


def recommend_unseen(
    model: HybridModel, data: TrainingSet, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``n`` products for each user in a training set, excluding their train pairs."""
    return recommend(*data.embedded_by(model), train_pairs(data.pairs), n)


def train_parameters(
    data: TrainingSet,
    params: RankerParams,
    saved_weights: DataFrame | None = None,
    completed_epochs: int = 0,
    blocking: BlockConfig | Blocks = BlockConfig(),
) -> WorkTable:
    """Train from ``completed_epochs`` up to ``params.epochs`` and return the weights of the features in the data.

    Runs on the same data can share a ``build_blocks`` result via ``blocking``; the caller must drop it afterwards.
    """
    if completed_epochs >= params.epochs:
        raise ValueError("There must be at least one epoch to run")
    blocks = blocking if isinstance(blocking, Blocks) else build_blocks(data, blocking)
    bundles = {0: {1: params}}
    state = initial_state(blocks, bundles, saved_weights)
    previous_outcome = None
    for epoch in range(completed_epochs + 1, params.epochs + 1):
        outcome, _ = run_epoch(state, blocks, bundles, epoch, train=[1])
        if previous_outcome:
            previous_outcome.drop()
        state = merge_epoch_state(outcome.rows, bundles, blocks.count)
        previous_outcome = outcome
    if blocks is not blocking:
        blocks.table.drop()
    return outcome.then(
        trial_parameters(outcome.rows, 0, 0, params, blocks.count),
        data.pairs.sparkSession,
    )


def _complete_model(
    trained_weights: DataFrame,
    data: TrainingSet,
    params: RankerParams,
    epochs: int,
    saved_weights: DataFrame | None = None,
) -> HybridModel:
    """Build a model from the trained weights, adding saved or vocabulary features that training did not use.

    The tokens are materialized in a separate table, so the vocabulary is computed once and the optimizer can see that
    it is small enough to broadcast, instead of shuffling all user features by token.
    """

    def add_missing_features(
        weights: DataFrame, features: DataFrame | None
    ) -> DataFrame:
        if features is None:
            return weights
        return union_tables(
            weights,
            with_initial_values(features.join(weights, FEATURE, "left_anti"), params),
        )

    vocab_features = data.vocabulary and data.vocabulary.select("side", "token").toDF(
        *FEATURE
    )
    build_model = partial(
        HybridModel.from_parameters,
        key_types=data.key_types,
        params=params,
        epochs=epochs,
    )
    merged_weights = add_missing_features(trained_weights, saved_weights)
    tokens = WorkTable(
        build_model(add_missing_features(merged_weights, vocab_features)).tokens.hint(
            "rebalance"
        )
    )
    return replace(build_model(merged_weights), tokens=tokens.rows)


def fit(
    data: TrainingSet,
    params: RankerParams = RankerParams(),
    blocking: BlockConfig | Blocks = BlockConfig(),
) -> HybridModel:
    """Train a new model for ``params.epochs`` epochs, using the loss specified in ``params``."""
    trained_weights = train_parameters(data, params, blocking=blocking)
    return _complete_model(trained_weights.rows, data, params, params.epochs)


def continue_fit(
    model: HybridModel,
    data: TrainingSet,
    epochs: int = 1,
    blocking: BlockConfig | Blocks = BlockConfig(),
) -> HybridModel:
    """Resume training for additional epochs, adding any new features.

    On unchanged data the result is identical to that of an uninterrupted run.
    """
    params = replace(
        model.params or RankerParams(),
        no_components=model.width,
        epochs=model.epochs + epochs,
    )
    trained_weights = train_parameters(
        data, params, model.parameters(), model.epochs, blocking
    )
    return _complete_model(
        trained_weights.rows, data, params, params.epochs, model.parameters()
    )


@dataclass
class Trial:
    """One hyperparameter configuration trained with early stopping, and its scores after each epoch."""

    number: int
    params: RankerParams
    history: list[Scores] = field(default_factory=list)

    @property
    def best_epoch(self) -> int:
        """The first epoch with the highest test AUC."""
        aucs = [scores.test_auc or 0 for scores in self.history]
        return aucs.index(max(aucs)) + 1

    @property
    def best(self) -> Scores:
        """The scores of the best epoch."""
        return self.history[self.best_epoch - 1]

    @property
    def stale_epochs(self) -> int:
        """The number of epochs since the test AUC last improved, from a baseline AUC of 0."""
        return len(self.history) - (self.best_epoch if self.best.test_auc else 0)

    @property
    def is_finished(self) -> bool:
        """Whether the trial has reached its epoch limit or exhausted its early stopping patience."""
        return (
            len(self.history) >= self.params.epochs
            or self.stale_epochs >= self.params.patience
        )

    @property
    def standing(self) -> tuple[float, int]:
        """The sort key for trials: best test AUC descending (at reported precision), then trial number."""
        return -round(self.best.test_auc or 0, REPORTED_DIGITS), self.number

    def learning_curve(self, spark: SparkSession) -> DataFrame:
        """Return each epoch's AUCs, running best test AUC, epochs without improvement and best-epoch flag."""
        rows = []
        for epoch, scores in enumerate(self.history, start=1):
            snapshot = replace(self, history=self.history[:epoch])
            progress = {
                "best_so_far": snapshot.best.test_auc,
                "stale_epochs": snapshot.stale_epochs,
            }
            rows.append(
                {
                    "epoch": epoch,
                    **asdict(scores),
                    **progress,
                    "is_best": epoch == self.best_epoch,
                }
            )
        schema = "epoch int, train_auc double, test_auc double, best_so_far double, stale_epochs int, is_best boolean"
        return records_to_dataframe(spark, rows, schema)


@dataclass(frozen=True)
class Search:
    """The result of early stopping: all trials, the best trial, and the model from its best epoch."""

    trials: list[Trial]
    winner: Trial
    model: HybridModel


def _build_checkpoint_metadata(
    outcome: WorkTable,
    bundles: Bundles,
    trial: Trial,
    epoch: int,
    data: TrainingSet,
    blocks: Blocks,
) -> dict:
    """Build the metadata needed to load a trial's model from an epoch's output table."""
    bundle_id = next(
        bundle_id for bundle_id, members in bundles.items() if trial.number in members
    )
    return {
        "table": outcome.name,
        "bundle": bundle_id,
        "place": list(bundles[bundle_id]).index(trial.number),
        "blocks": blocks.count,
        "epoch": epoch,
        "params": asdict(trial.params),
        "key_types": data.key_types,
    }


def _load_checkpoint(
    spark: SparkSession, folder: str, mark: dict
) -> tuple[HybridModel, WorkTable]:
    """Load the model and parameter table described by the checkpoint metadata in ``mark``."""
    params = RankerParams(**mark["params"])
    outcome = spark.read.parquet(f"{folder}/{mark['table']}")
    table = WorkTable(
        trial_parameters(outcome, mark["bundle"], mark["place"], params, mark["blocks"])
    )
    return (
        HybridModel.from_parameters(
            table.rows, mark["key_types"], params, mark["epoch"]
        ),
        table,
    )


def _evaluate_checkpoint(
    folder: str, mark: dict, data: TrainingSet, train_auc: bool
) -> Scores:
    """Compute the same scores as in-block evaluation with a tiled job, since no task can hold a multi-slice catalog."""
    model, table = _load_checkpoint(data.pairs.sparkSession, folder, mark)
    scores = mean_scores(*data.embedded_by(model), data.pairs, train_auc)
    table.drop()
    return scores


def _early_stopping_data(
    data: TrainingSet, trial_params: Iterable[RankerParams]
) -> TrainingSet:
    """Return the data for early stopping, re-splitting the train pairs if a ``validation_share`` is set."""
    validation_share, *other_shares = {
        params.validation_share for params in trial_params
    }
    if other_shares:
        raise ValueError("Trials can only be compared under one validation_share")
    return (
        replace(
            data, pairs=temporal_split(train_pairs(data.pairs), 1 - validation_share)
        )
        if validation_share
        else data
    )


def fit_early_stopping(
    data: TrainingSet,
    params: RankerParams | Sequence[RankerParams] = RankerParams(),
    folder: str | None = None,
    blocking: BlockConfig = BlockConfig(),
    train_auc: bool = True,
) -> Search:
    """Train until the test AUC stops improving and keep the best epoch. Multiple ``params`` train as parallel trials.

    Epochs are checkpointed under ``folder``, where ``load_best_model`` can read the current best at any time. With a
    ``validation_share``, the recorded test scores are computed on the validation pairs.
    Disabling ``train_auc`` saves time and does not affect the other results.
    """
    spark = data.pairs.sparkSession
    folder = folder or new_scratch_path(spark)
    params_by_trial = dict(
        enumerate([params] if isinstance(params, RankerParams) else params, start=1)
    )
    data = _early_stopping_data(data, params_by_trial.values())
    blocks = build_blocks(data, blocking)
    commit_log = Journal(spark, folder)
    trials = active_trials = [Trial(*entry) for entry in params_by_trial.items()]
    bundles, best_outcome = bundle_trials(params_by_trial, blocks), None
    outcome, _ = run_epoch(
        initial_state(blocks, bundles),
        blocks,
        bundles,
        1,
        train=set(params_by_trial),
        folder=folder,
    )

    for epoch in count(1):
        # The next epoch's tasks already receive this epoch's model, so they evaluate it before training continues.
        eval_ids = {trial.number for trial in active_trials if blocks.slices == 1}
        train_ids = {
            trial.number for trial in active_trials if epoch < trial.params.epochs
        }
        state = merge_epoch_state(outcome.rows, bundles, blocks.count)
        next_outcome, scores = run_epoch(
            state, blocks, bundles, epoch + 1, train_ids, eval_ids, folder, train_auc
        )
        build_metadata = partial(
            _build_checkpoint_metadata,
            outcome,
            bundles,
            epoch=epoch,
            data=data,
            blocks=blocks,
        )
        unscored_trials = [
            trial for trial in active_trials if trial.number not in eval_ids
        ]
        jobs = {
            trial.number: partial(
                _evaluate_checkpoint, folder, build_metadata(trial), data, train_auc
            )
            for trial in unscored_trials
        }
        scores.update(zip(jobs, run_concurrently(spark, *jobs.values())))
        for trial in active_trials:
            trial.history.append(scores[trial.number])
        best_trial = min(trials, key=lambda trial: trial.standing)
        log.info(
            "Epoch %d, %d trials: trial %d leads with %s",
            epoch,
            len(active_trials),
            best_trial.number,
            best_trial.best,
        )

        stale_outcome = outcome
        if best_trial.best_epoch == epoch:
            commit_log.append(build_metadata(best_trial))
            stale_outcome = best_outcome
            best_outcome = outcome
        if stale_outcome:
            stale_outcome.drop()
        outcome, active_trials = next_outcome, [
            trial for trial in active_trials if not trial.is_finished
        ]
        if not active_trials:
            break
        active_bundles = filter_trials(
            bundles, {trial.number for trial in active_trials}
        )
        bundles = {
            bundle_id: members
            for bundle_id, members in filter_trials(bundles, train_ids).items()
            if bundle_id in active_bundles
        }

    outcome.drop()
    blocks.table.drop()
    best_weights = _load_checkpoint(spark, folder, commit_log.last())[1].rows
    return Search(
        trials,
        best_trial,
        _complete_model(best_weights, data, best_trial.params, best_trial.best_epoch),
    )


def load_best_model(spark: SparkSession, folder: str) -> HybridModel:
    """Load the best model from the latest ``fit_early_stopping`` run in a folder, even if it was interrupted."""
    metadata = Journal(spark, folder).last()
    if metadata is None:
        raise FileNotFoundError(f"No epoch has been scored in {folder} yet")
    return _load_checkpoint(spark, folder, metadata)[0]
