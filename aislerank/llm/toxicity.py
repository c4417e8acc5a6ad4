"""Toxicity classifier trained to mitigate identity-term bias.

The model is a logistic regression on words and word stems. Toxic training text often names the groups it attacks, so a
naive fit learns those names as toxic features. To counter this, each labelled sentence with an identity term is paired
with copies in which the term is swapped, and the squared logit difference is added to the loss (counterfactual logit
pairing, Garg et al., 2019). Word weights are sparse and non-negative, so harmless words cannot offset an insult.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from aislerank.functions.arrays import flatten, from_matrix, to_matrix, to_numpy
from aislerank.llm.components import union_edges
from aislerank.llm.corpus import sample_labels, limit_arrow_batch_size, sanitize_text
from aislerank.llm.logistic import fit_sparse, sigmoid
from aislerank.llm.words import (
    SPLIT_ON_PUNCTUATION,
    Words,
    to_list_array,
    distinct_per_run,
    counts_to_offsets,
    mix64,
    slices,
)
from aislerank.sources.scratch import WorkTable

# Terms for religion, origin, gender, orientation, age and ability. Terms within a tuple are interchangeable.
IDENTITY_TERMS = (
    tuple("""atheist buddhist catholic christian hindu jewish muslim protestant sikh
        african american arab asian black chinese european hispanic indian latino mexican white
        female male nonbinary transgender bisexual gay heterosexual homosexual lesbian queer straight
        elderly young blind deaf disabled""".split()),
    tuple(
        """atheists buddhists catholics christians hindus jews muslims protestants sikhs
        africans americans arabs asians europeans immigrants indians latinos mexicans refugees
        men women boys girls gays lesbians""".split()
    ),
    ("man", "woman", "boy", "girl", "jew", "immigrant", "refugee"),
)

THRESHOLD = 0.3
MAX_LABELLED = 20_000
SWAPS_PER_SENTENCE = 4
_STEM_BYTES = (4, 5, 6, 7)
# Critical value of the likelihood-ratio test at p = 0.01.
_CHI_SQUARE_THRESHOLD = 6.63
# Minimum ratio of a feature's frequency in toxic texts to that in non-toxic texts. This filters out common words.
_MIN_TOXIC_RATIO = 2
_TYPICAL_WORDS = 200
_FILTER_SHIFT = np.uint64(46)
# Near-duplicates must match on at least this fraction of their MinHash values and on one full LSH band.
_NEAR_DUPLICATE_THRESHOLD = 0.5
_SHINGLE_WORDS, _BANDS, _BAND_HASHES = 5, 32, 4

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, feature hashes) for whole words, then for each stem length."""
    rows, prefixes = words.rows(), words.beginnings()
    yield rows, words.hashes()
    for length in _STEM_BYTES:
        long_enough = np.flatnonzero(words.lengths >= length)
        yield rows[long_enough], mix64(
            prefixes[long_enough] & np.uint64((1 << 8 * length) - 1)
        )


class _Vocabulary:
    """Sorted feature hashes, with a prefilter on their leading bits that quickly rejects most unknown hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._hashes = hashes
        self._possible = np.zeros(1 << (64 - int(_FILTER_SHIFT)), bool)
        self._possible[hashes >> _FILTER_SHIFT] = True

    def entries(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format: rows, columns and ``log1p(count)`` values."""
        width = max(len(self._hashes), 1)
        flat_indices = []
        for rows, hashes in _features(words):
            candidates = np.flatnonzero(
                self._possible[(hashes >> _FILTER_SHIFT).view(np.int64)]
            )
            columns = np.searchsorted(self._hashes, hashes[candidates]) % width
            flat_indices.append(
                (rows[candidates] * width + columns)[
                    self._hashes[columns] == hashes[candidates]
                ]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        return flat_indices // width, flat_indices % width, np.log1p(counts)

    def matrix(self, texts: Sequence[str]) -> np.ndarray:
        """Return the dense feature matrix for a small batch of texts."""
        rows, columns, values = self.entries(
            Words(pa.array(texts, pa.string()), SPLIT_ON_PUNCTUATION)
        )
        matrix = np.zeros((len(texts), len(self._hashes)))
        matrix[rows, columns] = values
        return matrix


def _length_feature(word_counts: np.ndarray) -> np.ndarray:
    return np.log1p(word_counts / _TYPICAL_WORDS)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model parameters: sorted feature ``hashes``, their ``weights``, a text length weight and a bias."""

    hashes: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that each full text is toxic. Null or empty text is scored from the bias alone."""

        def score_chunk(texts: pa.Array, vocabulary: _Vocabulary) -> np.ndarray:
            words = Words(texts, SPLIT_ON_PUNCTUATION)
            rows, columns, values = vocabulary.entries(words)
            weighted_sums = np.bincount(
                rows, values * self.weights[columns], len(texts)
            )
            return sigmoid(
                self.bias
                + self.length_weight * _length_feature(words.counts)
                + weighted_sums
            )

        @arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            vocabulary = _Vocabulary(self.hashes)
            return pa.array(
                np.concatenate(
                    [score_chunk(chunk, vocabulary) for chunk in slices(texts)]
                )
            )

        return predict_toxicity(sanitize_text(text_col))


def generate_counterfactuals(
    text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield (original, counterfactual) pairs by swapping the identity terms in each sentence that contains any.

    Replacements are derived from a hash of the sentence, so they are deterministic across task retries.
    """
    term_lookup = {
        term: (group, index)
        for group in groups
        if len(group) > 1
        for index, term in enumerate(group)
    }

    def swap_term(word: str, shift: int) -> str:
        group, index = term_lookup.get(word.lower(), (None, None))
        return (
            group[(index + 1 + shift % (len(group) - 1)) % len(group)]
            if group
            else word
        )

    for sentence in _SENTENCE.findall(text):
        if not term_lookup.keys().isdisjoint(_WORD.findall(sentence.lower())):
            seed = zlib.crc32(sentence.encode())
            for shift in range(seed, seed + SWAPS_PER_SENTENCE):
                yield sentence, _WORD.sub(
                    lambda match: swap_term(match[0], shift), sentence
                )


def _minhash_signatures(texts: pa.Array) -> np.ndarray:
    """Return one MinHash signature per text. The fraction of matching values estimates shingle Jaccard similarity."""
    counts, shingles = Words(texts, SPLIT_ON_PUNCTUATION).shingles(_SHINGLE_WORDS)
    shingles = mix64(shingles)
    nonempty_rows = np.flatnonzero(counts)
    starts = counts_to_offsets(counts)[nonempty_rows]
    multipliers = mix64(np.arange(_BANDS * _BAND_HASHES, dtype=np.uint64)) | np.uint64(
        1
    )
    signatures = np.zeros((len(texts), len(multipliers)), np.uint32)
    for column, multiplier in enumerate(multipliers):
        signatures[nonempty_rows, column] = np.minimum.reduceat(
            shingles * multiplier, starts
        ) >> np.uint64(32)
    return signatures.view(np.int32)


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate the size-limited sample, keeping the smallest key in each cluster of same-label near-duplicates."""

    @arrow_udf("array<int>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return from_matrix(
            np.concatenate([_minhash_signatures(chunk) for chunk in slices(texts)])
        )

    table = (
        sample.select("key", "label", compute_signatures("text").alias("signature"))
        .toArrow()
        .sort_by("key")
    )
    signatures = to_matrix(table["signature"], np.int32)
    labels = to_numpy(table["label"])
    roots = np.arange(len(table))
    for band in np.hsplit(signatures, _BANDS):
        _, first, bucket = np.unique(
            np.column_stack([labels, band]),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        matches = np.flatnonzero(
            (signatures == signatures[first[bucket]]).sum(1)
            >= _NEAR_DUPLICATE_THRESHOLD * len(signatures.T)
        )
        union_edges(roots, matches, first[bucket[matches]])
    duplicates = table.select(["key", "label"]).filter(roots != np.arange(len(table)))
    if not len(duplicates):
        return sample
    return sample.join(
        broadcast(sample.sparkSession.createDataFrame(duplicates)),
        ["key", "label"],
        "left_anti",
    )


def _select_features(sample: DataFrame) -> np.ndarray:
    """Return the sorted hashes of all features significantly associated with the toxic label (G-test)."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                texts = batch["text"].filter(to_numpy(batch["label"]) == label)
                doc_features = [
                    distinct_per_run(np.bincount(rows, minlength=len(chunk)), hashes)[1]
                    for chunk in slices(texts)
                    for rows, hashes in _features(Words(chunk, SPLIT_ON_PUNCTUATION))
                ]
                features, counts = np.unique(
                    np.concatenate(doc_features).view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "feature": features,
                        "toxic": counts * label,
                        "clean": counts * (1 - label),
                    }
                )

    def log_likelihood(n_pos: Column, n_neg: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / (n_pos + n_neg))).otherwise(0.0)
            for count in (n_pos, n_neg)
        )

    label_counts = dict(sample.groupBy("label").count().collect())
    total_toxic = lit(label_counts.get(1, 0))
    total_clean = lit(label_counts.get(0, 0))
    toxic, clean = col("toxic"), col("clean")
    counts = sample.mapInArrow(
        count_documents, "feature bigint, toxic bigint, clean bigint"
    ).groupBy("feature")
    candidates_df = counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    ).filter(
        (toxic > 1) & (toxic * total_clean > _MIN_TOXIC_RATIO * clean * total_toxic)
    )
    alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    scored_df = candidates_df.withColumn(
        "evidence", 2 * (alt_log_likelihood - log_likelihood(total_toxic, total_clean))
    )
    significant_df = scored_df.filter(col("evidence") >= _CHI_SQUARE_THRESHOLD).select(
        "feature"
    )
    return np.sort(to_numpy(significant_df.toArrow()["feature"]).view(np.uint64))


def _build_feature_rows(sample: DataFrame, hashes: np.ndarray) -> pa.Table:
    """Collect the size-limited sample as sparse feature vectors, sorted so row order is independent of partitioning."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(hashes)
        names = ["key", "label", "words", "columns", "values"]
        for batch in batches:
            for texts in slices(batch["text"]):
                words = Words(texts, SPLIT_ON_PUNCTUATION)
                rows, columns, values = vocabulary.entries(words)
                counts = np.bincount(rows, minlength=len(texts))
                features = [
                    words.counts,
                    to_list_array(counts, columns.astype(np.int32)),
                    to_list_array(counts, np.float32(values)),
                ]
                head = batch[: len(texts)]
                batch = batch[len(texts) :]
                yield pa.record_batch([head["key"], head["label"], *features], names)

    schema = (
        "key bigint, label int, words bigint, columns array<int>, values array<float>"
    )
    return (
        sample.mapInArrow(vectorise, schema)
        .toArrow()
        .sort_by([("key", "ascending"), ("label", "ascending")])
    )


def _build_pairing_matrix(
    sample: DataFrame, hashes: np.ndarray, groups: Sequence[Sequence[str]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature columns affected by identity-term swaps and their penalty matrix M.

    Given weights w for those columns, w'Mw is the mean squared logit difference over all swaps in the sample.
    """
    terms = [term for group in groups for term in group]
    # A swap changes only the features of the terms themselves.
    affected = np.flatnonzero(_Vocabulary(hashes).matrix(terms).any(0))
    term_hashes = Words(pa.array(terms, pa.string()), SPLIT_ON_PUNCTUATION).hashes()

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(hashes[affected])
        products = np.zeros((len(affected), len(affected)))
        num_swaps = 0
        for texts in (chunk for batch in batches for chunk in slices(batch["text"])):
            words = Words(texts, SPLIT_ON_PUNCTUATION)
            for text in texts.take(
                np.unique(words.rows()[np.isin(words.hashes(), term_hashes)])
            ):
                features = vocabulary.matrix(
                    [
                        sentence
                        for pair in generate_counterfactuals(text.as_py(), groups)
                        for sentence in pair
                    ]
                )
                deltas = features[::2] - features[1::2]
                products = products + deltas.T @ deltas
                num_swaps = num_swaps + len(deltas)
        cells = np.arange(products.size)
        yield pa.record_batch(
            {
                "cell": cells,
                "product": products.ravel(),
                "swaps": np.full_like(cells, num_swaps),
            }
        )

    matrix = np.zeros((0, 0))
    if len(affected):
        sums = sample.mapInArrow(
            sum_outer_products, "cell bigint, product double, swaps bigint"
        ).groupBy("cell")
        means = sums.agg(
            (F.sum("product") / greatest(F.sum("swaps"), lit(1))).alias("mean")
        ).toArrow()
        matrix = to_numpy(means.sort_by("cell")["mean"]).reshape(len(affected), -1)
    return affected, matrix


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 10.0,
    sparsity: float = 0.02,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_labelled: int = MAX_LABELLED,
) -> ToxicityModel:
    """Train on the ``text`` of at most ``max_labelled`` documents, joined to their ``toxic`` label on ``doc_id``.

    ``pairing`` weights the mean squared logit difference between counterfactuals relative to the mean log loss; 0
    disables the penalty. The L1 penalty is ``sparsity`` times the square root of the sample size, so it scales with
    sampling noise. ``identity_terms`` contains groups of single lower-case words.

    Null IDs and labels are ignored, and a document with conflicting labels counts as toxic. Exact duplicates with the
    same label count once, as do near-duplicates, which share about half or more of their five-word shingles. All
    significant features are included in the fit. Without toxic examples, the model classifies nothing as toxic.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled_df = docs.select("doc_id", "text").join(
        broadcast(sample_labels(labels, "toxic", max_labelled)), "doc_id"
    )
    texts_df = labelled_df.groupBy("doc_id", "label").agg(
        F.max(sanitize_text()).alias("text")
    )
    sample = WorkTable(
        texts_df.select(xxhash64("text").alias("key"), "label", "text").distinct()
    )
    train_df = _drop_near_duplicates(sample.rows)
    hashes = _select_features(train_df)
    table = _build_feature_rows(train_df, hashes)
    paired_cols, pairing_matrix = _build_pairing_matrix(
        train_df, hashes, identity_terms
    )
    sample.drop()

    rows, columns = flatten(table["columns"])
    entries = (
        rows,
        to_numpy(columns),
        to_numpy(flatten(table["values"])[1]).astype(np.float64),
    )
    lengths = _length_feature(to_numpy(table["words"]))
    l1_penalty = sparsity * len(table) ** 0.5
    targets = to_numpy(table["label"])
    pair_penalty = pairing * len(table) * pairing_matrix
    weights, length_coef, bias = fit_sparse(
        entries, len(hashes), -lengths, targets, l1_penalty, paired_cols, pair_penalty
    )
    return ToxicityModel(hashes[weights > 0], weights[weights > 0], -length_coef, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= threshold) for every row, regardless of its ID."""
    limit_arrow_batch_size(docs.sparkSession)
    scored_df = docs.select("doc_id", model.score().alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.score() < threshold)
