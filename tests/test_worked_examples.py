"""Tests for queries on small event logs with hand-computed expected results."""

import logging
from datetime import date, datetime

import pytest

from aislerank.operators.cleaning import clean_events
from aislerank.operators.profiling import null_profile
from aislerank.plans import behaviour, preparation, profiling
from aislerank.sources.schemas import CLICKSTREAM, INTERACTIONS, SHOP_EVENTS, USERS
from tests.comparing import assert_rows_equal, collect_rows


def make_timestamp(month, day, hour=0):
    return datetime(2025, month, day, hour)


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    events = [
        (1, 7, "view", make_timestamp(1, 1)),
        (1, 7, "cart", make_timestamp(1, 2)),
        (1, 7, "purchase", make_timestamp(1, 2, 5)),
        (2, 7, "cart", make_timestamp(1, 3)),
        (2, 7, "view", make_timestamp(1, 4)),
        (2, 8, "view", make_timestamp(3, 1)),
        (None, 7, "view", make_timestamp(3, 2)),
        (2, 8, "cart", make_timestamp(3, 2)),
        (3, 8, "view", None),
    ]
    minute_ms = 60_000
    clicks = [
        (0, 1, "view", 1),
        (30 * minute_ms, 1, "view", 2),
        (61 * minute_ms, 1, "view", 1),
        (0, 2, "addtocart", 3),
    ]
    shop_event_pairs = [
        ("a", "x"),
        ("a", "x"),
        ("b", "x"),
        ("b", "y"),
        (None, "y"),
        ("c", None),
    ]
    tables = [
        (
            INTERACTIONS,
            [(interaction_id, *event) for interaction_id, event in enumerate(events)],
        ),
        (
            USERS,
            [
                (user, None, None, "2025-01-01", None, None, None)
                for user in (1, 2, 3, 4)
            ],
        ),
        (CLICKSTREAM, [(*click, None) for click in clicks]),
        (
            SHOP_EVENTS,
            [
                (event_id, *pair, "view", None)
                for event_id, pair in enumerate(shop_event_pairs)
            ],
        ),
    ]
    path = tmp_path_factory.mktemp("worked")
    for spec, rows in tables:
        table(spec.ddl, rows).write.parquet(f"{path}/{spec.name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (behaviour.conversion_funnel, [(7, 2, 1, 1, 0.5), (8, 1, 1, 0, 0.0)]),
        (
            behaviour.retention_cohorts,
            [(date(2025, 1, 1), 0, 2, 4, 0.5), (date(2025, 1, 1), 2, 1, 4, 0.25)],
        ),
        (
            behaviour.popularity_backtest,
            [(date(2025, 1, 1), 5, 0, 2, 0, 0), (date(2025, 3, 1), 3, 1, 1, 0, 1)],
        ),
        (
            behaviour.user_lapses,
            [
                (1, make_timestamp(1, 2, 5), make_timestamp(2, 1, 5), None),
                (2, make_timestamp(1, 4), make_timestamp(2, 3), make_timestamp(3, 1)),
            ],
        ),
        (
            behaviour.cart_outcomes,
            [
                (1, 1, 7, make_timestamp(1, 2), make_timestamp(1, 2, 5), "bought"),
                (3, 2, 7, make_timestamp(1, 3), None, "abandoned"),
                (7, 2, 8, make_timestamp(3, 2), None, "open"),
            ],
        ),
        (
            profiling.catalog_size_curve,
            [(1, "x", 3, 0.5, 2, 2, 1.0), (2, "y", 2, 5 / 6, 3, 2, 0.75)],
        ),
    ],
)
def test_query_returns_expected_rows(spark, folder, query, expected):
    assert_rows_equal(query(spark, folder), expected)


def test_session_ends_when_inactivity_exceeds_30_minutes(spark, folder):
    start, at_timeout, after_timeout = (
        datetime(1970, 1, 1, *hour_minute) for hour_minute in ((0, 0), (0, 30), (1, 1))
    )
    sessions_df = behaviour.visitor_sessions(spark, folder).select(
        "visitorid", "session_start", "session_end"
    )
    assert_rows_equal(
        sessions_df,
        [(1, start, at_timeout), (1, after_timeout, after_timeout), (2, start, start)],
    )


def test_pagerank_on_single_edge_graph(spark, folder):
    assert_rows_equal(
        behaviour.item_pagerank(spark, folder),
        [(1, 1 / 2.85), (2, 1.85 / 2.85)],
        tolerance=3e-4,
    )


def test_shapes_and_columns_are_logged(spark, folder, odd_shop, caplog):
    with caplog.at_level(logging.INFO, "aislerank"):
        preparation.interaction_matrix(spark, folder)
        profiling.profile_churn_table(spark, folder)
        profiling.profile_orders(spark, odd_shop)
        preparation.user_features(spark, odd_shop)
    dropped_count = sum(
        mentions
        for _, mentions in collect_rows(preparation.dropped_interests(spark, odd_shop))
    )
    assert (
        f"{dropped_count} interests name no category and are dropped" in caplog.messages
    )
    for fragment in ("3 users and 2 products", "('churn', 'int')", "'l_partkey'"):
        assert fragment in " ".join(caplog.messages)


def test_custom_event_weights_and_sorted_null_profile(table):
    events_df = table(
        SHOP_EVENTS.ddl, [(1, None, "x", " View", None), (2, "a", "x", "cart", None)]
    )
    assert collect_rows(
        clean_events(events_df, {"view": 9}).select("interaction_weight")
    ) == [(9,), (1,)]
    null_counts_df = null_profile(events_df, only_missing=True, most_first=True)
    assert collect_rows(null_counts_df.select("column_name", "null_count")) == [
        ("event_timestamp", 2),
        ("user_id", 1),
    ]
