"""Test that incremental merges produce the same tables regardless of batch boundaries, order, replays or failures."""

from collections import defaultdict
from datetime import datetime
from random import Random

import pytest

from aislerank.incremental import catalog, daily_popularity, latest_interactions
from aislerank.profiles import EVENT_WEIGHTS
from aislerank.sources.files import Journal
from aislerank.sources.schemas import INTERACTIONS, PRODUCT_FEED
from aislerank.sources.table_sets import TableSet
from tests.comparing import assert_rows_equal, collect_rows
from tests.odd_shop import generate_edge_case_tables

INTERACTION_ROWS = generate_edge_case_tables()[INTERACTIONS.name][1]


@pytest.fixture
def merged(spark, table, tmp_path, monkeypatch):
    """Return a helper that merges overlapping batches, including an empty batch, a replay and a pre-commit failure."""

    def run_merges(merge_fn, table_name, seed):
        rows = (
            sorted(INTERACTION_ROWS, key=lambda row: row[0])
            if seed is None
            else Random(seed).sample(INTERACTION_ROWS, len(INTERACTION_ROWS))
        )
        batches = rows[:200], rows[150:330], rows[300:], []
        first_df, second_df, third_df, empty_df = (
            table(INTERACTIONS.ddl, batch) for batch in batches
        )
        merge_fn(TableSet(spark, tmp_path), second_df)
        committed_rows = collect_rows(TableSet(spark, tmp_path).read(table_name))
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(Journal, "append", lambda *_: 1 / 0)
            merge_fn(TableSet(spark, tmp_path), third_df)
        assert_rows_equal(TableSet(spark, tmp_path).read(table_name), committed_rows)
        for batch_df in (third_df, empty_df, first_df, second_df):
            merge_fn(TableSet(spark, tmp_path), batch_df)
        return TableSet(spark, tmp_path).read(table_name)

    return run_merges


@pytest.mark.parametrize("seed", [None, 1])
def test_latest_interactions(merged, seed):
    events = defaultdict(list)
    for interaction_id, user, product, event_type, timestamp in INTERACTION_ROWS:
        events[user, product].append((interaction_id, event_type, timestamp))
    expected = [
        (
            *pair,
            *max(rows, key=lambda row: (row[2] or datetime.max, row[0])),
            min((row[2] for row in rows if row[2]), default=None),
        )
        for pair, rows in events.items()
        if pair[0] is not None
    ]
    assert_rows_equal(
        merged(
            latest_interactions.merge_interactions,
            latest_interactions.LATEST_TABLE,
            seed,
        ),
        expected,
    )


@pytest.mark.parametrize("seed", [None, 1])
def test_daily_popularity(merged, seed):
    events = defaultdict(list)
    for _, user, product, event_type, timestamp in set(INTERACTION_ROWS):
        events[timestamp and timestamp.date(), product].append(
            (user, EVENT_WEIGHTS.get(event_type, 1))
        )
    expected = [
        (
            *key,
            sum(weight for _, weight in rows),
            len(rows),
            len({user for user, _ in rows} - {None}),
        )
        for key, rows in events.items()
    ]
    assert_rows_equal(
        merged(daily_popularity.add_interactions, daily_popularity.DAILY, seed),
        expected,
    )


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 0], [3, 1, 2, 2, 0]])
def test_catalog_upsert_keeps_latest_feed_entry(spark, table, tmp_path, order):
    # All response bodies are synthetic, including the truncated one.
    responses = [
        (
            1,
            datetime(2025, 1, 2),
            200,
            '{"products": [{"id": 1, "title": "first"}, {"id": 1, "title": "second"}, {}]}',
        ),
        (
            2,
            datetime(2025, 1, 1),
            200,
            '{"products": [{"id": 1, "title": "late"}, {"id": 3, "price": 3}]}',
        ),
        (
            3,
            datetime(2025, 1, 1),
            200,
            '{"products": [{"id": 3, "title": "new", "price": "ask"}]}',
        ),
        (4, datetime(2025, 1, 9), 200, '{"products": [{"id": 2, "title": "cut off"}'),
    ]
    tables = TableSet(spark, tmp_path)
    for index in order:
        catalog.initialize_catalog(
            tables,
            table(
                "id bigint, title string, price double", [(1, "old", 1), (2, "old", 2)]
            ),
        )
        catalog.merge_feed(tables, table(PRODUCT_FEED.ddl, [responses[index]]))
    expected = [
        (1, "second", None, "updated"),
        (2, "old", 2.0, "kept"),
        (3, "new", None, "inserted"),
    ]
    assert_rows_equal(
        catalog.get_current_catalog(tables).select("id", "title", "price", "origin"),
        expected,
    )
    assert_rows_equal(
        tables.read(catalog.UNUSABLE_RESPONSES).select("response_id", "problem"),
        [(4, "unreadable")],
    )
    assert_rows_equal(
        tables.read(catalog.ENTRIES_WITHOUT_ID).select("response_id", "entry_no"),
        [(1, 3)],
    )
