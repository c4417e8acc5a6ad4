"""Document quality classifier co-trained on two feature views (after Blum and Mitchell, 1998).

The content view covers character classes, word lengths and word repetition. The metadata view covers source, language,
declared size and line layout. In each co-training round, each view scores all unlabelled documents and passes its most
confident predictions to the other view as pseudo-labels. Both classifiers are calibrated on held-out labels and then
combined.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    log,
    log1p,
    pmod,
    split,
    struct,
    tanh,
    transform,
    when,
    xxhash64,
)

from aislerank.functions.arrays import (
    ArrowColumn,
    to_contiguous_array,
    flatten,
    from_matrix,
    to_numpy,
)
from aislerank.llm.corpus import sample_labels, limit_arrow_batch_size, sanitize_text
from aislerank.llm.logistic import fit_dense
from aislerank.llm.words import (
    SPLIT_ON_WHITESPACE,
    Words,
    distinct_per_run,
    run_starts,
    slices,
)
from aislerank.operators.ordering import top_per_group
from aislerank.session import create_iterative_session
from aislerank.sources.scratch import WorkTable

MAX_LABELLED = 20_000
MAX_CATEGORIES = 256
# Hold out one in N labelled documents for calibration.
_CALIBRATION_SHARE = 5

_CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    ".",
    ",;:",
    "!?",
    "\"'()-",
)
_SYMBOL, _NON_ASCII, _LINE_BREAK = range(
    len(_CHARACTER_KINDS), len(_CHARACTER_KINDS) + 3
)
_WORD_MEASURES = 5
# Number of numeric features in each view.
VIEWS = {"content": 2 * (_LINE_BREAK + _WORD_MEASURES), "metadata": 6}


def _build_byte_kind_table() -> bytes:
    kinds = bytearray([_SYMBOL] * 128 + [_NON_ASCII] * 128)
    for kind, characters in [*enumerate(_CHARACTER_KINDS), (_LINE_BREAK, "\r\n")]:
        for character in characters:
            kinds[ord(character)] = kind
    return bytes(kinds)


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    """Compute character-class and word ratios, plus their square roots to better separate small values."""
    kinds = _build_byte_kind_table()
    words = Words(texts, SPLIT_ON_WHITESPACE)
    char_counts = np.zeros((len(texts), _LINE_BREAK))
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        char_counts[row] = np.bincount(
            np.frombuffer(text.translate(kinds), np.uint8), minlength=_LINE_BREAK + 1
        )[:-1]
    rows, hashes = words.rows(), words.hashes()
    repeats_previous = ~(run_starts(hashes) | run_starts(rows))
    masks = (
        repeats_previous,
        words.lengths == 1,
        words.lengths <= 3,
        words.lengths >= 12,
    )
    counts = [np.bincount(rows[mask], minlength=len(texts)) for mask in masks]
    counts.append(words.counts - distinct_per_run(words.counts, hashes)[0])
    ratios = np.column_stack(
        [
            char_counts / np.maximum(char_counts.sum(1, keepdims=True), 1),
            (counts / np.maximum(words.counts, 1)).T,
        ]
    )
    return np.column_stack([ratios, np.sqrt(ratios)]).astype(np.float32)


def document_views(
    docs: DataFrame, categories: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Return ``doc_id`` and both feature views per row, materialised so repeated scoring reads the text only once.

    Each view has numeric ``measures`` and hashed ``categories``. The input must have ``text``, ``n_chars`` and the
    columns named in ``categories``. Null text is treated as empty, a null category is its own category, and a missing
    size sets an indicator feature.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return from_matrix(
            np.concatenate(
                [_extract_content_features(chunk) for chunk in slices(texts)]
            )
        )

    def build_view(features: Column, hashes: Column) -> Column:
        fields = features.cast("array<float>").alias("measures"), hashes.cast(
            "array<bigint>"
        ).alias("categories")
        return struct(*fields)

    size = col("n_chars").try_cast("bigint")
    features_df = docs.select(
        "doc_id",
        extract_features(sanitize_text()).alias("content"),
        array(
            *(xxhash64(lit(name), col(name).cast("string")) for name in categories)
        ).alias("categories"),
        when(size >= 0, size).alias("size"),
        transform(split(sanitize_text(), "\n"), lambda line: F.length(line)).alias(
            "lines"
        ),
    )
    num_lines = F.size("lines")
    total_length = aggregate("lines", lit(0), lambda acc, length: acc + length)
    layout = array(
        isnull("size").cast("double"),
        log1p(coalesce("size", total_length)),
        log(num_lines),
        log1p(total_length / num_lines),
        log1p(array_max("lines")),
        F.size(F.filter("lines", lambda length: length < 30)) / num_lines,
    )
    views = build_view(col("content"), array()).alias("content"), build_view(
        layout, col("categories")
    ).alias("metadata")
    return WorkTable(features_df.select("doc_id", *views)).rows


class _ViewClassifier:
    """Logistic regression on one view's standardised features and most frequent categories, with Platt scaling."""

    def __init__(self, view: str, train: pa.Table, calibration: pa.Table) -> None:
        self._width = VIEWS[view]
        features, _, categories = self._parts(train[view])
        self._mean = features.mean(0) if len(features) else 0.0
        self._spread = features.std(0) + 0.01 if len(features) else 1.0
        top_categories = Counter(np.sort(categories).tolist()).most_common(
            MAX_CATEGORIES
        )
        self._categories = np.array(
            sorted(category for category, _ in top_categories), np.int64
        )
        self._weights = fit_dense(self._design(train[view]), to_numpy(train["label"]))
        slope, bias = fit_dense(
            self.logits(calibration[view])[:, None],
            _smooth_labels(calibration["label"]),
            prior=1.0,
        )
        self._weights = slope * self._weights
        self._weights[-1] += bias

    def _parts(self, view: ArrowColumn) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features, categories = to_contiguous_array(view).flatten()
        rows, hashes = flatten(categories)
        return (
            to_numpy(features.flatten()).astype(np.float64).reshape(-1, self._width),
            rows,
            to_numpy(hashes),
        )

    def _design(self, view: ArrowColumn) -> np.ndarray:
        features, rows, categories = self._parts(view)
        is_known = np.isin(categories, self._categories)
        one_hot = np.zeros((len(features), len(self._categories)))
        one_hot[
            rows[is_known], np.searchsorted(self._categories, categories[is_known])
        ] = 1
        return np.column_stack([(features - self._mean) / self._spread, one_hot])

    def logits(self, view: ArrowColumn) -> np.ndarray:
        """Return the calibrated log odds of good quality."""
        return self._design(view) @ self._weights[:-1] + self._weights[-1]

    def logit_column(self, view: str) -> Column:
        """Return a Spark expression that computes the calibrated log odds from the named view column."""

        @arrow_udf("double")
        def predict_logits(views: pa.Array) -> pa.Array:
            return pa.array(self.logits(views))

        return predict_logits(view)


def _smooth_labels(labels: ArrowColumn) -> np.ndarray:
    """Return Platt's smoothed targets, which prevent overconfident calibration on small or separable samples."""
    positive = to_numpy(labels) == 1
    return np.where(
        positive,
        (positive.sum() + 1) / (positive.sum() + 2),
        1 / ((~positive).sum() + 2),
    )


def _sigmoid(logit: Column) -> Column:
    return 0.5 + 0.5 * tanh(0.5 * logit)


class QualityModel:
    """Two classifiers co-trained on ``document_views`` and labels with ``doc_id`` and ``quality`` (1 is good).

    Training uses at most ``max_labelled`` labelled documents and runs for ``exchanges`` rounds. Each round raises a
    view's pseudo-label limit by ``growth``, split between the classes according to the label distribution. Only
    predictions with a probability of at least ``confidence`` qualify, and ties are broken by the smaller ID.
    ``handed_over`` records the number of pseudo-labels each view produced in each round.

    Null IDs and labels are ignored in training, and a document with conflicting labels counts as good. Without labels,
    every document scores 0.5.
    """

    def __init__(
        self,
        views: DataFrame,
        labels: DataFrame,
        exchanges: int = 3,
        growth: int = 300,
        confidence: float = 0.9,
        max_labelled: int = MAX_LABELLED,
    ) -> None:
        sample_df = views.join(
            broadcast(sample_labels(labels, "quality", max_labelled)), "doc_id"
        )
        deduped_df = sample_df.groupBy("doc_id").agg(
            F.max(struct(*VIEWS, "label")).alias("row")
        )
        is_holdout = pmod(xxhash64("doc_id"), lit(_CALIBRATION_SHARE)) == 0
        labelled = (
            deduped_df.select("doc_id", "row.*", is_holdout.alias("calibrating"))
            .toArrow()
            .sort_by("doc_id")
        )
        is_holdout = to_numpy(labelled["calibrating"])
        calibration = labelled.filter(is_holdout)
        train = labelled.filter(~is_holdout)
        positive_rate = (to_numpy(labelled["label"]).sum() + 1) / (len(labelled) + 2)

        # For rank limits up to this threshold, Spark keeps only each task's top rows before the shuffle.
        session = create_iterative_session(views.sparkSession)
        session.conf.set(
            "spark.sql.optimizer.windowGroupLimitThreshold", exchanges * growth
        )
        labelled_ids = labels.filter(col("quality").isNotNull()).select("doc_id")
        unlabelled = WorkTable(
            views.dropna(subset="doc_id").join(labelled_ids, "doc_id", "left_anti"),
            reader=session,
        )
        self._classifiers = {
            view: _ViewClassifier(view, train, calibration) for view in VIEWS
        }
        self.handed_over: list[dict[str, int]] = []
        for iteration in range(1, exchanges + 1):
            pseudo_labels = self._surest(
                unlabelled.rows, iteration * growth, positive_rate, confidence
            )
            self.handed_over.append({})
            for teacher, student in zip(VIEWS, reversed(VIEWS)):
                selected = pseudo_labels.filter(
                    to_numpy(pseudo_labels["teacher"]) == teacher
                ).select([student, "label"])
                augmented = pa.concat_tables(
                    [train.select([student, "label"]), selected],
                    promote_options="permissive",
                )
                self._classifiers[student] = _ViewClassifier(
                    student, augmented, calibration
                )
                self.handed_over[-1][teacher] = len(selected)
        unlabelled.drop()
        logits = np.column_stack(
            [self._classifiers[view].logits(calibration[view]) for view in VIEWS]
        )
        self._mix = fit_dense(
            logits, _smooth_labels(calibration["label"]), prior=1 / len(VIEWS)
        ).tolist()

    def _with_logits(self, views: DataFrame) -> DataFrame:
        logits = {
            f"{view}_logit": classifier.logit_column(view)
            for view, classifier in self._classifiers.items()
        }
        return views.withColumns(logits)

    def _surest(
        self, unlabelled: DataFrame, count: int, positive_rate: float, confidence: float
    ) -> pa.Table:
        """Select roughly ``count`` of the most confident pseudo-labels for each ``teacher`` view."""
        predictions = (
            struct(lit(view).alias("teacher"), col(f"{view}_logit").alias("logit"))
            for view in VIEWS
        )
        scored_df = self._with_logits(unlabelled).select(
            *unlabelled.columns, inline(array(*predictions))
        )
        confident_df = scored_df.filter(
            _sigmoid(F.abs("logit")) >= confidence
        ).withColumn("label", (col("logit") > 0).cast("int"))
        n_pos = math.ceil(count * positive_rate)
        n_neg = math.ceil(count * (1 - positive_rate))
        ranked_df = top_per_group(
            confident_df,
            ["teacher", "label"],
            [-F.round(F.abs("logit"), 9), "doc_id"],
            max(n_pos, n_neg),
        )
        selected_df = ranked_df.filter(
            col("rank") <= when(col("label") == 1, n_pos).otherwise(n_neg)
        )
        return selected_df.toArrow().sort_by(
            [("label", "ascending"), ("rank", "ascending")]
        )

    def score(self, views: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted`` (1 if score >= threshold) and per-view scores for every row."""
        logits = [col(f"{view}_logit") for view in VIEWS]
        score = _sigmoid(
            sum(weight * logit for weight, logit in zip(self._mix, logits))
            + self._mix[-1]
        )
        return self._with_logits(views).select(
            "doc_id",
            score.alias("score"),
            (score >= threshold).cast("int").alias("predicted"),
            *(
                _sigmoid(logit).alias(f"{view}_score")
                for view, logit in zip(VIEWS, logits)
            ),
        )
