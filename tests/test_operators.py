"""Test relational operators against hand-computed results and plain Python references."""

from datetime import date, datetime
from itertools import accumulate
from math import inf, nan
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, when

from aislerank.operators import (
    cleaning,
    combining,
    features,
    ordering,
    popularity,
    profiling,
    sketches,
    splitting,
)
from aislerank.operators.item_state import property_history
from aislerank.operators.timelines import join_as_of, with_previous
from aislerank.profiles import (
    COMPACT_FEATURES,
    DB_UPDATE_FEATURES,
    TRAIN_FEATURES,
    TUNING_FEATURES,
)
from aislerank.sources.conforming import SchemaError
from aislerank.sources.schemas import INTERACTIONS, ITEM_PROPERTIES
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def week(table):
    events = [
        (1, 10, "view"),
        (1, 10, "purchase"),
        (2, 10, "cart"),
        (2, 20, "wishlist"),
        (3, 20, "share"),
    ]
    events += [(3, 99, "purchase"), (1, 10, "view")]
    return table(
        INTERACTIONS.ddl,
        [(day, *event, datetime(2024, 1, day)) for day, event in enumerate(events, 1)],
    )


def test_unknown_products_are_ranked_but_not_served(table, week):
    catalog = table(
        "product_id bigint, title string", [(10, "a"), (20, "b"), (30, "c")]
    )
    totals = popularity.product_popularity(week).select(
        "product_id", "total_score", "unique_users"
    )
    enriched = combining.enrich_with_catalog(totals, catalog, ["title"])
    assert_rows_equal(enriched, [(10, 10, 2, "a"), (99, 5, 1, None), (20, 3, 2, "b")])
    assert_rows_equal(
        combining.enrich_ranking(
            popularity.top_products(totals, 2), catalog, ["title"]
        ),
        [(1, 10, 10, "a")],
    )


def test_deduplication_keeps_later_view_over_purchase_before_split(week):
    latest = splitting.latest_interactions(week)
    assert_rows_equal(splitting.latest_interactions(latest), collect_rows(latest))
    split = splitting.temporal_split(latest).select("interaction_id", "weight", "split")
    assert_rows_equal(
        split,
        [
            (3, 3, "train"),
            (4, 2, "train"),
            (5, 1, "train"),
            (6, 5, "train"),
            (7, 1, "test"),
        ],
    )


@pytest.mark.parametrize("top_k_rows", [0, 1000], ids=["sorted", "top_k"])
@pytest.mark.parametrize("fraction", [0, 0.3, 0.8, 1])
def test_split_is_exact_with_ties_null_timestamps_and_duplicates(
    table, monkeypatch, top_k_rows, fraction
):
    monkeypatch.setattr(ordering, "TOP_K_ROWS", top_k_rows)
    timestamps = (
        [datetime(1969, 12, 31, 23)] * 2 + [datetime(2025, 1, 1)] * 4 + [None] * 4
    )
    interactions = table(
        INTERACTIONS.ddl,
        [(i, i, 1, "view", timestamp) for i, timestamp in enumerate(timestamps)],
    )
    expected = [(i, "train" if i < 10 * fraction - 1e-9 else "test") for i in range(10)]
    for split_fn in (splitting.temporal_split, splitting.numbered_split):
        assert_rows_equal(
            split_fn(interactions, fraction).select("user_id", "split"), expected
        )

    duplicates = table(INTERACTIONS.ddl, [(3, 3, 1, "view", timestamps[3])] * 90)
    train = splitting.split_with_repeats(
        interactions.union(duplicates), fraction
    ).filter("split = 'train'")
    assert (train.agg(F.sum("copies")).first()[0] or 0) == splitting.train_size(
        100, fraction
    )


def test_deduplication_by_arrival_requires_event_id(week):
    with pytest.raises(SchemaError, match="event_id"):
        splitting.last_by_arrival(week)


@given(st.integers(0, 10**18))
def test_train_size_is_exact(rows):
    assert splitting.train_size(rows) == rows * 4 // 5


def test_seen_products_can_be_excluded_by_event_type(table, week):
    scores = table(
        "user_id bigint, product_id bigint, score double",
        [(3, 20, 2.0), (3, 99, 3.0), (3, 5, 2.0)],
    )
    assert_rows_equal(combining.user_history(week, user_ids=[3]), [(3, 20), (3, 99)])
    assert_rows_equal(combining.exclude_seen(scores, week), [(3, 5, 2.0)])
    unpurchased = combining.exclude_seen(scores, week, ["purchase"])
    assert_rows_equal(
        ordering.rank_per_user(unpurchased), [(3, 1, 5, 2.0), (3, 2, 20, 2.0)]
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_ranks_and_running_totals_span_partitions(table, like_a_cluster, partitions):
    rng = Random(partitions)
    rows = [
        (rng.choice([None, 1, 1, 1, 2, 3]), key, rng.randrange(9)) for key in range(300)
    ]
    df = table("a int, b int, n bigint", rows).repartition(partitions)
    order = [desc_nulls_last("a"), "b"]
    rows.sort(key=lambda row: (-(row[0] or 0), row[1]))
    assert_rows_equal(
        ordering.with_global_rank(df, order),
        [(rank, *row) for rank, row in enumerate(rows, 1)],
    )
    totals = accumulate(row[2] for row in rows)
    assert_rows_equal(
        ordering.with_running_totals(df, order, total="n"),
        [(*row, total) for row, total in zip(rows, totals)],
    )


def test_sample_has_exact_size_and_ignores_row_order_and_duplicates(spark):
    ids = spark.range(100)
    sampled_rows = collect_rows(ordering.sample_rows(ids, 3, "id"))
    assert len(set(sampled_rows)) == 3
    assert_rows_equal(
        ordering.sample_rows(ids.union(ids.limit(9)).repartition(5), 3, "id"),
        sampled_rows,
    )
    assert set(collect_rows(ordering.sample_rows(ids, 3, "id", seed=1))) != set(
        sampled_rows
    )


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    facts = spark.range(0, 100_000, 1, 8).withColumn(
        "key", when(col("id") % 10 == 0, col("id")).otherwise(1)
    )
    joined = combining.skew_join(facts, facts.groupBy("key").count(), "key").agg(
        F.sum(col("id") * col("count"))
    )
    joined.collect()
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("profile", "gender", "interests", "brand"),
    [
        (TRAIN_FEATURES, " F", [" Board-Games", "tea"], "unknown"),
        (COMPACT_FEATURES, " F", [" Board-Games", "tea"], "unknown"),
        (DB_UPDATE_FEATURES, " F", ["board games", "tea"], "unknown"),
        (TUNING_FEATURES, "F", ["Board-Games", "tea"], None),
    ],
)
def test_text_normalization_depends_on_feature_profile(
    table, week, profile, gender, interests, brand
):
    schema = "gender string, age double, registration_date string, interests string"
    users = cleaning.clean_users(
        table(schema, [(" F", 30, "2024-01-01", "[' Board-Games', 'tea']")]),
        week,
        profile,
    )
    assert collect_rows(users.select("gender", "interests_parsed", "tenure_days")) == [
        (gender, interests, 6)
    ]
    products = table(
        "category string, brand string, price double, rating double",
        [("Tea", None, 1, 1)],
    )
    assert cleaning.clean_products(products, profile).first().brand == brand


def test_weighted_features_sum_duplicate_tokens_and_exclude_inactive_entities(
    table, week
):
    tokens = table(
        "user_id bigint, feature string",
        [(1, "interest:a"), (1, "interest:a"), (1, "age:b"), (8, "age:b")],
    )
    expected = [(1, "identity", 0.25), (1, "interest:a", 0.5), (1, "age:b", 0.25)]
    expected += [(2, "identity", 1.0), (3, "identity", 1.0)]
    assert_rows_equal(features.weighted_features(week, "user_id", tokens), expected)


def test_out_of_vocabulary_tokens_are_dropped_or_raise_in_strict_mode(table):
    tokens = table("user_id int, feature string", [(1, "a"), (1, "b")])
    vocabulary = table("feature string", [("a",)])
    assert_rows_equal(features.restrict_to_vocabulary(tokens, vocabulary), [(1, "a")])
    with pytest.raises(ValueError, match="lacks 'b'"):
        features.restrict_to_vocabulary(tokens, vocabulary, strict=True)


def test_describe_numeric_handles_small_missing_and_infinite_inputs(table):
    measures = {
        "none": [nan, None],
        "one": [3.0],
        "four": [1.0, 1.0, 2.0, 10.0],
        "unbounded": [inf, inf],
    }
    summary = profiling.describe_numeric(
        {name: table("x double", [(x,) for x in xs]) for name, xs in measures.items()}
    )
    expected = [
        ("none", 0, *[None] * 7),
        ("one", 1, 3.0, None, *[3.0] * 5),
        ("four", 4, 3.5, 19**0.5, 1.0, 1.0, 1.5, 4.0, 10.0),
        ("unbounded", 2, inf, nan, *[inf] * 5),
    ]
    assert_rows_equal(summary, expected)


def test_profiling_reports(table, week):
    by_value = profiling.value_counts({"user": week.select("user_id")}, order="value")
    assert_rows_equal(
        by_value,
        [("user", 1, 1, 3, 3 / 7), ("user", 2, 2, 2, 2 / 7), ("user", 3, 3, 2, 2 / 7)],
    )
    time_ranges = profiling.time_range(week, splitting.TIME, by=["user_id"]).select(
        "user_id", "total_days"
    )
    assert_rows_equal(time_ranges, [(1, 6), (2, 1), (3, 1)])
    df_with_nulls = table(
        "a double, b string", [(nan, ""), (None, "NA"), (1, "NA")]
    ).toDF("a.`x`", "b")
    assert_rows_equal(
        profiling.null_profile(df_with_nulls, only_missing=True),
        [("a.`x`", "double", 3, 2, 2, 66.67)],
    )
    assert_rows_equal(profiling.distinct_values(df_with_nulls, "b"), [("",), ("NA",)])
    with pytest.warns(UserWarning, match="no column 'churn'"):
        assert profiling.churn_rate(df_with_nulls) is None


def test_previous_rows_are_found_across_time_buckets(table, like_a_cluster):
    rng = Random(3)
    keys = rng.choices([1, 1, 1, 2, 3], k=200)
    rows = sorted({(key, rng.randrange(-60, 60), rng.randrange(2)) for key in keys})
    actual = with_previous(
        table("key int, time bigint, item int", rows),
        ["key"],
        ["time", "item"],
        slot_width=7,
    )
    lagged_rows = [(None, None, None), *rows]
    expected = [
        (*row, *(prev[1:] if prev[0] == row[0] else (None, None)))
        for prev, row in zip(lagged_rows, rows)
    ]
    assert_rows_equal(
        actual.select("key", "time", "item", "previous.*").toDF(*"abcde"), expected
    )


def test_as_of_join_forward_fills_across_time_buckets(table, like_a_cluster):
    rng = Random(4)
    events = [(rng.randrange(4), rng.randrange(-50, 50)) for _ in range(200)]
    updates = [
        (rng.randrange(3), rng.randrange(-40, 40), rng.choice([None, *"abc"]))
        for _ in range(60)
    ]

    def get_value_as_of(key, time):
        return max(
            (row[1:] for row in updates if row[0] == key and row[1] <= time and row[2]),
            default=(0, None),
        )[1]

    joined = join_as_of(
        table("k int, t bigint", events),
        table("k int, t bigint, v string", updates),
        ["k"],
        "t",
        6,
    )
    assert_rows_equal(joined, [(*event, get_value_as_of(*event)) for event in events])


def test_property_history_merges_intervals_within_and_across_hours(table):
    values = (
        ["a", "b", "a", "a", None, "b"]
        + ["b"] * 6
        + ["b", None, None, "a", "c", "a"]
        + ["c"]
    )
    updates = table(
        ITEM_PROPERTIES.ddl,
        [(n * 600_000, 1, "p", value) for n, value in enumerate(values)],
    )
    starts = [n for n, value in enumerate(values) if n == 0 or value != values[n - 1]]
    expected = [
        (
            1,
            "p",
            start * 600_000,
            end and end * 600_000,
            values[start],
            (end or len(values)) - start,
        )
        for start, end in zip(starts, [*starts[1:], None])
    ]
    assert_rows_equal(property_history(updates), expected)


def test_monthly_sketches_estimate_unique_users_over_date_range(spark):
    # Each month has 30,000 users, half of whom also appear in the next month.
    events = spark.range(90_000).selectExpr(
        "id - 15000 * (id DIV 30000) AS user_id",
        "7L AS product_id",
        "make_timestamp(2025, 1 + id DIV 30000, 1, 0, 0, 0, 'UTC') AS interaction_timestamp",
    )
    monthly = sketches.monthly_user_sketches(events)
    estimates = dict(
        collect_rows(
            sketches.unique_users_by_period(monthly).select("period", "unique_users")
        )
    )
    expected = {"2025-01": 30_000, "2025-02": 30_000, "2025-03": 30_000, "all": 60_000}
    assert estimates == pytest.approx(expected, rel=0.03)
    two_months = sketches.unique_users_between(
        monthly, (date(2025, 2, 1), date(2025, 3, 1))
    ).first()
    assert two_months.events == 60_000 and two_months.unique_users == pytest.approx(
        45_000, rel=0.03
    )


@pytest.mark.parametrize(
    "item",
    ["bigint(pow(400000, hash(id) / 4294967296 + 0.5))", "id"],
    ids=["skewed", "flat"],
)
def test_frequent_items_stay_within_error_bound(spark, item):
    events = spark.range(0, 400_000, 1, 4).selectExpr(f"{item} AS item")
    counts = np.bincount(events.toArrow()["item"].to_numpy())
    ranks, items, estimates = np.array(
        sorted(collect_rows(sketches.frequent_items(events, "item", 50, error=1e-3)))
    ).T
    assert ranks.tolist() == list(range(1, 51)) and (np.diff(estimates) <= 0).all()
    assert abs(estimates - counts[items]).max() <= 400
    assert np.delete(counts, items).max() <= counts[items].min() + 800


def test_quantile_estimates_stay_within_rank_error_bound(spark):
    events = spark.range(0, 500_000, 1, 6).selectExpr(
        "if(id % 50 = 0, NULL, bigint(sqrt(id * 9))) AS user_id"
    )
    counts = np.sort(
        profiling.activity_counts(events, "user_id").toArrow()["events"].to_numpy()
    )
    estimates = collect_rows(sketches.activity_quantiles(events, "user_id"))
    assert [row[:2] for row in estimates] == [
        (percent, len(counts)) for percent in sketches.PERCENTS
    ]
    for percent, n, value in estimates:
        assert (
            abs(np.flatnonzero(counts == value) + 1 - n * percent / 100).min()
            <= n / 1000 + 1
        )
