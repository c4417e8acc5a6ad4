"""Tests that each streaming job matches its batch equivalent despite late data, restarts and replayed micro-batches."""

from collections import Counter
from datetime import datetime, time, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from aislerank.jobs.popularity_sql import REFRESH_POPULARITY
from aislerank.models.factors import attach_vectors
from aislerank.models.serving import recommend
from aislerank.models.tiles import TileConfig
from aislerank.models.training import mean_scores
from aislerank.operators.cleaning import clean_events, rejected_events
from aislerank.operators.popularity import product_popularity
from aislerank.operators.splitting import train_pairs
from aislerank.plans import behaviour_sql
from aislerank.plans.inputs import ShopExport
from aislerank.profiles import EVENT_WEIGHTS
from aislerank.sources.files import Journal
from aislerank.sources.schemas import CLICKSTREAM, INTERACTIONS, SHOP_EVENTS
from aislerank.sources.table_sets import TableSet
from aislerank.sources.tables import read_table
from aislerank.streaming import behaviour, ingestion, popularity, recommendations
from aislerank.streaming.batches import read_landing_stream
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.odd_shop import generate_edge_case_tables


def in_time_order(spec, rows):
    time_idx = list(spec.columns).index(
        "epoch_ms" if spec is CLICKSTREAM else "interaction_timestamp"
    )
    return sorted(rows, key=lambda row: (row[time_idx] is not None, row[time_idx] or 0))


@pytest.fixture
def streamed(spark, table, tmp_path, monkeypatch):
    """Return a function that runs a streaming job on an edge-case table in five micro-batches, one of them empty.

    Failures are injected before one commit and after another, and the job is restarted each time.
    """

    def run_with_failures(job, spec, arrange=lambda spec, rows: rows):
        rows = arrange(spec, generate_edge_case_tables()[spec.name][1])
        commit_counter = count()
        original_append = Journal.append

        def flaky_append(commit_log, entry):
            attempt = next(commit_counter)
            if attempt != 1:
                original_append(commit_log, entry)
            if attempt in (1, 3):
                raise InterruptedError("stopped by the test")

        def run_until_done():
            writer = job(
                read_landing_stream(
                    spark, tmp_path / "landing", spec, files_per_batch=1
                ),
                str(tmp_path / "tables"),
            )
            writer.trigger(availableNow=True).start().awaitTermination()

        third = len(rows) // 3
        for batch_id, batch_rows in enumerate(
            [rows[:3], rows[3:third], rows[third : 2 * third], [], rows[2 * third :]]
        ):
            table(spec.ddl, batch_rows).coalesce(1).write.parquet(
                f"{tmp_path}/landing/{batch_id}"
            )
        monkeypatch.setattr(Journal, "append", flaky_append)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                run_until_done()
        run_until_done()
        return TableSet(spark, tmp_path / "tables")

    return run_with_failures


def test_popularity_matches_batch(spark, odd_shop, streamed):
    tables = streamed(popularity.stream_popularity, INTERACTIONS)
    ranking_df = popularity.get_current_ranking(
        tables, ShopExport(spark, odd_shop).raw_products
    )
    batch_sql = (
        f"SELECT * EXCLUDE (category, brand, price, rating) FROM ({REFRESH_POPULARITY})"
    )
    assert_matches_sql(ranking_df, batch_sql, odd_shop)
    top_products_df = ranking_df.filter("rank <= 20").select(
        "rank", "product_id", "total_score"
    )
    assert_rows_equal(
        tables.read(popularity.TOP_PRODUCTS), collect_rows(top_products_df)
    )


def test_landing_files_allow_column_aliases_and_missing_optional_columns(
    spark, odd_shop, tmp_path
):
    interactions_df = read_table(spark, odd_shop, INTERACTIONS)
    interactions_df.filter("interaction_id % 2 = 0").coalesce(1).write.parquet(
        f"{tmp_path}/landing/0"
    )
    aliased_df = (
        interactions_df.filter("interaction_id % 2 = 1")
        .withColumnRenamed("event_type", "Action")
        .drop("interaction_id")
    )
    aliased_df.coalesce(1).write.parquet(f"{tmp_path}/landing/1")
    writer = popularity.stream_popularity(
        read_landing_stream(spark, tmp_path / "landing", INTERACTIONS),
        f"{tmp_path}/tables",
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert_rows_equal(
        TableSet(spark, tmp_path / "tables").read(popularity.PRODUCT_TOTALS),
        collect_rows(product_popularity(interactions_df)),
    )


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda df: df.drop("event_id"), "lacks the column event_id"),
        (lambda df: df.drop("user_id"), "lacks the column user_id"),
        (
            lambda df: df.withColumn("event_id", lit(None).cast("bigint")),
            "has a row without event_id",
        ),
    ],
)
def test_invalid_file_fails_stream_before_any_commit(
    spark, odd_shop, tmp_path, damage, message
):
    damage(read_table(spark, odd_shop, SHOP_EVENTS)).write.parquet(
        f"{tmp_path}/landing"
    )
    stream_df = read_landing_stream(spark, tmp_path / "landing", SHOP_EVENTS)
    writer = ingestion.stream_ingest_shop_events(stream_df, f"{tmp_path}/out")
    with pytest.raises(StreamingQueryException, match=f"landing/part-.* {message}"):
        writer.trigger(availableNow=True).start().awaitTermination()
    assert ingestion.EVENTS not in TableSet(spark, tmp_path / "out")


def test_trending_products_match_sliding_window_totals(streamed):
    totals = Counter()
    for _, _, product, event_type, event_time in generate_edge_case_tables()[
        INTERACTIONS.name
    ][1]:
        for days in range(7 if event_time else 0):
            totals[
                datetime.combine(event_time - timedelta(days), time()), product
            ] += EVENT_WEIGHTS.get(event_type, 1)
    expected = []
    for window in {start for start, _ in totals}:
        top_products = sorted(
            (-score, product)
            for (start, product), score in totals.items()
            if start == window
        )[:20]
        expected += [
            (window, rank, product, -score)
            for rank, (score, product) in enumerate(top_products, 1)
        ]
    tables = streamed(popularity.stream_trending_products, INTERACTIONS)
    assert_rows_equal(tables.read(popularity.TRENDING), expected)
    assert_rows_equal(
        tables.read(popularity.WINDOW_TOTALS),
        [(*key, score) for key, score in totals.items()],
    )


def test_ingestion_matches_batch(spark, odd_shop, streamed):
    tables = streamed(ingestion.stream_ingest_shop_events, SHOP_EVENTS)
    raw_df = read_table(spark, odd_shop, SHOP_EVENTS)
    expected = [
        (*row[:5], row[4] and row[4].date(), row[5])
        for row in collect_rows(clean_events(raw_df).distinct())
    ]
    assert_rows_equal(tables.read(ingestion.EVENTS), expected)
    assert_rows_equal(
        tables.read(ingestion.REJECTED_EVENTS),
        collect_rows(rejected_events(raw_df).distinct()),
    )


@pytest.mark.parametrize(
    "arrange", [lambda spec, rows: rows, in_time_order], ids=["shuffled", "in_order"]
)
@pytest.mark.parametrize(
    ("job", "spec", "name", "sql"),
    [
        (
            behaviour.stream_visitor_sessions,
            CLICKSTREAM,
            behaviour.SESSIONS,
            behaviour_sql.VISITOR_SESSIONS,
        ),
        (
            behaviour.stream_abandoned_carts,
            INTERACTIONS,
            behaviour.CARTS,
            behaviour_sql.CART_OUTCOMES,
        ),
        (
            behaviour.stream_inactivity_alerts,
            INTERACTIONS,
            behaviour.ALERTS,
            behaviour_sql.USER_LAPSES,
        ),
    ],
    ids=["sessions", "carts", "alerts"],
)
def test_behaviour_streams_match_batch(
    odd_shop, streamed, job, spec, name, sql, arrange
):
    assert_matches_sql(streamed(job, spec, arrange).read(name), sql, odd_shop)


@pytest.mark.parametrize(
    "tiling", [TileConfig(), TileConfig(tile_rows=2)], ids=["broadcast", "grid"]
)
def test_recommendations_are_removed_once_products_are_seen(
    spark, odd_shop, streamed, tiling
):
    export = ShopExport(spark, odd_shop)
    products_df = export.product_vectors.filter("product_id <= 3")
    job = partial(
        recommendations.stream_recommendations,
        users=export.user_vectors,
        products=products_df,
        tiling=tiling,
    )
    active_users_df = export.interactions.select("user_id").dropna().distinct()
    expected_df = recommend(
        attach_vectors(active_users_df, export.user_vectors, 16),
        products_df,
        export.interactions,
    )
    assert (
        0 < expected_df.select("user_id").distinct().count() < active_users_df.count()
    )
    assert_rows_equal(
        streamed(job, INTERACTIONS).read(recommendations.RECOMMENDATIONS),
        collect_rows(expected_df),
    )


def model_updates(export):
    static_inputs = {
        "model": export.model,
        "users": export.raw_users,
        "products": export.raw_products,
    }
    return partial(recommendations.stream_model_updates, **static_inputs)


def test_restarts_do_not_change_the_updated_model(spark, odd_shop, streamed, tmp_path):
    export = ShopExport(spark, odd_shop)
    model = recommendations.load_updated_model(
        streamed(model_updates(export), INTERACTIONS)
    )
    user_interactions_df = export.interactions.dropna(subset="user_id")
    assert user_interactions_df.join(model.users, "user_id", "left_anti").isEmpty()
    assert user_interactions_df.join(
        model.products, "product_id", "left_anti"
    ).isEmpty()
    stream_df = read_landing_stream(
        spark, tmp_path / "landing", INTERACTIONS, files_per_batch=1
    )
    model_updates(export)(stream_df, f"{tmp_path}/unbroken").trigger(
        availableNow=True
    ).start().awaitTermination()
    uninterrupted_model = recommendations.load_updated_model(
        TableSet(spark, tmp_path / "unbroken")
    )
    assert_rows_equal(
        model.parameters(), collect_rows(uninterrupted_model.parameters()), tolerance=0
    )


def test_model_updates_improve_auc_on_held_out_pairs(spark, shop, tmp_path):
    export = ShopExport(spark, shop)
    train_df = train_pairs(export.split).select(*INTERACTIONS.columns)
    train_df.repartitionByRange(3, col("interaction_id")).write.parquet(
        f"{tmp_path}/landing"
    )
    stream_df = read_landing_stream(
        spark, tmp_path / "landing", INTERACTIONS, files_per_batch=1
    )
    model_updates(export)(stream_df, f"{tmp_path}/model").trigger(
        availableNow=True
    ).start().awaitTermination()
    updated_model = recommendations.load_updated_model(
        TableSet(spark, tmp_path / "model")
    )
    before, after = (
        mean_scores(*export.training_set.embedded_by(m), export.split)
        for m in (export.model, updated_model)
    )
    assert after.test_auc > before.test_auc + 0.01
