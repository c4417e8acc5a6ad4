"""Test the toxicity and quality classifiers on held-out labels. All sentences here, including insults, are synthetic."""

from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from aislerank.llm import queries
from aislerank.llm.logistic import fit_dense, sigmoid
from aislerank.llm.quality import QualityModel, document_views
from aislerank.llm.toxicity import (
    generate_counterfactuals,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.comparing import assert_rows_equal, collect_rows

FILLER_WORDS = (
    "today the people in our town went to a market and talked about it".split()
)


def collect_held_out_rows(spark, scores, data_dir):
    return (
        scores.where("held_out")
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .toPandas()
    )


def generate_random_words(rng, count):
    return ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(count)]


def test_fit_dense_recovers_known_weights():
    features = np.random.default_rng(0).standard_normal((500, 2))
    assert fit_dense(
        features, sigmoid(features @ [2, -1] + 0.5), ridge=1e-6
    ) == pytest.approx([2, -1, 0.5], abs=0.01)


def test_counterfactuals_swap_only_identity_terms():
    pairs = list(
        generate_counterfactuals("Nice day. The Muslim women met at Blackpool! Bye")
    )
    assert {original for original, _ in pairs} == {
        " The Muslim women met at Blackpool"
    } and len(set(pairs)) == 4
    for _, swapped in pairs:
        article, religion, group, *rest = swapped.split()
        assert (
            (article, rest) == ("The", ["met", "at", "Blackpool"])
            and religion != "muslim"
            and group != "women"
        )


def test_counterfactual_pairing_debiases_neutral_mentions_and_still_detects_insults(
    table, documents
):
    rng, rows, labels = Random(1), [], []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        toxic_phrase = ["muslim"] * (doc_id % 20 > 0) + [
            rng.choice(["idiot", "vermin", f"{doc_id}th"])
        ]
        rows.append(
            (doc_id, " ".join(rng.choices(FILLER_WORDS, k=8) + toxic_phrase * is_toxic))
        )
        labels.append((doc_id, int(is_toxic)))
    docs, labels = documents(rows), table(
        "doc_id bigint, toxic int", labels + [(None, 1), (1, None), (4, 0)]
    )
    eval_docs = [
        "the muslim people went to a market",
        "the sikh people went to a market",
        "a muslim idiot",
    ]
    eval_docs = documents(
        list(
            enumerate(
                [*eval_docs, "the town " * 30_000 + "idiot vermin " * 300, None, ""]
            )
        )
    )
    models = (fit_toxicity(docs, labels, pairing_weight) for pairing_weight in (0, 10))
    biased, debiased = (
        dict(collect_rows(score_toxicity(eval_docs, model).drop("predicted")))
        for model in models
    )
    assert biased[0] > 0.7 > 0.3 > biased[1]
    assert debiased[0] < 0.3 and debiased[0] == pytest.approx(debiased[1], abs=0.02)
    assert min(debiased[2], debiased[3]) > 0.7 and debiased[4] == debiased[5] < 0.3


@pytest.fixture
def flagged(table, documents):
    """Return a function that fits on toxic and clean word lists and returns the indices of eval lists predicted toxic."""

    def to_documents(word_lists):
        return documents(list(enumerate(map(" ".join, word_lists))))

    def fit_and_predict(toxic_docs, clean_docs, eval_docs):
        labels = table(
            "doc_id bigint, toxic int",
            list(enumerate([1] * len(toxic_docs) + [0] * len(clean_docs))),
        )
        scores = score_toxicity(
            to_documents(eval_docs),
            fit_toxicity(to_documents(toxic_docs + clean_docs), labels),
        )
        return sorted(
            doc_id for doc_id, _, predicted in collect_rows(scores) if predicted
        )

    return fit_and_predict


def test_learns_every_insult_in_large_vocabulary(flagged):
    rng = Random(3)
    insults = generate_random_words(rng, 300)
    toxic_docs = [[*rng.choices(FILLER_WORDS, k=8), insult] for insult in insults * 9]
    clean_docs = [rng.choices(FILLER_WORDS, k=9) for _ in range(6000)]
    assert flagged(
        toxic_docs[300:], clean_docs[300:], toxic_docs[:300] + clean_docs[:300]
    ) == list(range(300))


def test_near_duplicates_of_long_toxic_text_cause_no_false_negatives_or_positives(
    flagged,
):
    rng = Random(4)
    insults = generate_random_words(rng, 10)
    neutral_words = generate_random_words(rng, 600)
    near_duplicates = [
        [
            *neutral_words[:index],
            f"edit{index}",
            *neutral_words[index + 1 :],
            insults[0],
        ]
        for index in range(300)
    ]
    toxic_docs = [[*rng.choices(FILLER_WORDS, k=20), insult] for insult in insults * 11]
    clean_docs = [rng.choices(FILLER_WORDS, k=21) for _ in range(1000)]
    assert flagged(
        near_duplicates + toxic_docs[10:],
        clean_docs[100:],
        [*toxic_docs[:10], *clean_docs[:100], neutral_words],
    ) == list(range(10))


def test_drop_toxic_keeps_all_rows_without_toxic_labels(table, documents):
    docs = documents([(1, "idiot"), (1, "idiot"), (None, "text"), (2, None)])
    model = fit_toxicity(docs, table("doc_id bigint, toxic int", []))
    assert_rows_equal(drop_toxic(docs, model), collect_rows(docs))
    assert score_toxicity(documents([]), model).count() == 0


def test_detects_toxicity_in_held_out_documents(spark, large_shop):
    rows = collect_held_out_rows(
        spark, queries.toxicity_scores(spark, large_shop), large_shop
    )
    # Some junk texts are labelled toxic although no toxic words remain, so count false negatives only in prose.
    false_negatives = (rows.toxic == 1) & (rows.predicted == 0) & (rows.quality == 1)
    false_positives = (rows.toxic == 0) & (rows.predicted == 1)
    assert (rows.toxic & rows.predicted).sum() >= 20 * max(
        false_negatives.sum() + false_positives.sum(), 1
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_shop, tmp_path):
    spark.read.parquet(f"{small_shop}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels = spark.read.parquet(f"{small_shop}/labels.parquet")
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows_equal(
        queries.toxicity_scores(spark, tmp_path),
        collect_rows(queries.toxicity_scores(spark, small_shop)),
    )


def test_detects_low_quality_in_held_out_documents(spark, large_shop):
    rows = collect_held_out_rows(
        spark, queries.quality_scores(spark, large_shop), large_shop
    )
    assert ((rows.quality == 0) & (rows.predicted == 0)).sum() >= 20 * max(
        (rows.quality != rows.predicted).sum(), 1
    )


DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_co_training_generalizes_metadata_view_to_unlabelled_sources(
    table, with_clashes
):
    rng, rows = Random(2), []
    for doc_id in range(600):
        words = rng.choices(FILLER_WORDS if doc_id % 2 else ["$$$", "###", "BUY"], k=60)
        rows.append(
            (
                doc_id,
                " ".join(words)[:150],
                "en",
                f"{'new' if doc_id >= 100 else 'old'}{doc_id % 2}",
                150,
            )
        )
    views = document_views(with_clashes(table(DOCUMENTS_SCHEMA, rows)))
    labels = table(
        "doc_id bigint, quality int",
        [(doc_id, doc_id % 2) for doc_id in range(100)] + [(None, 1), (100, None)],
    )

    def compute_score_gap(model):
        unlabelled_df = model.score(views).where("doc_id >= 100")
        means = dict(
            unlabelled_df.groupBy(col("doc_id") % 2).avg("metadata_score").collect()
        )
        return means[1] - means[0]

    baseline, co_trained = (
        QualityModel(views, labels, num_rounds, growth=40) for num_rounds in (0, 2)
    )
    assert (
        abs(compute_score_gap(baseline)) < 0.01 and compute_score_gap(co_trained) > 0.7
    )
    assert (
        co_trained.handed_over[0]["metadata"]
        == 0
        < co_trained.handed_over[0]["content"]
        < co_trained.handed_over[1]["content"]
    )
    assert co_trained.score(views).where("predicted <> doc_id % 2").isEmpty()


def test_edge_case_rows_get_neutral_score_without_quality_labels(table):
    rows = [(1, None, None, None, None), (None, "x\n" * 50_000, "", "", 1)] + [
        (2, "", "en", "a", -5)
    ] * 2
    views = document_views(table(DOCUMENTS_SCHEMA, rows))
    model = QualityModel(views, table("doc_id bigint, quality int", []), exchanges=1)
    assert_rows_equal(
        model.score(views).select("doc_id", "score"), [(row[0], 0.5) for row in rows]
    )
    assert model.score(document_views(table(DOCUMENTS_SCHEMA, []))).count() == 0
