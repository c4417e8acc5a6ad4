"""Test batch job outputs and the command-line interface."""

import csv
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, nullif

from aislerank import cli
from aislerank.jobs import (
    audits,
    popularity,
    popularity_sql,
    preparation,
    preparation_sql,
)
from aislerank.models.training import fit_early_stopping
from aislerank.operators.profiling import table_profile, time_range
from aislerank.operators.sketches import unique_users_between
from aislerank.plans import preparation as preparation_queries
from aislerank.plans import profiling, recommendations
from aislerank.plans.inputs import ShopExport
from aislerank.profiles import RankerParams
from aislerank.sources.releases import Release, get_current_release
from aislerank.sources.schemas import INTERACTIONS, PRODUCTS, USERS
from aislerank.sources.tables import read_table, write_csv_table
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.odd_shop import INVALID_TIMESTAMPS, generate_edge_case_tables


def list_published_outputs(spark, output_dir):
    return {
        path.name
        for path in Path(get_current_release(spark, output_dir).folder).glob("[!.]*")
    }


def read_csv_rows(csv_dir):
    return [
        row
        for part_file in sorted(Path(csv_dir).glob("*.csv"))
        for row in csv.DictReader(part_file.open(newline=""))
    ]


@pytest.mark.parametrize(
    ("job", "sizes"),
    [
        (
            preparation.standardize_clickstream,
            {"interactions": 337, "weight_counts": 4},
        ),
        (audits.check_source_tables, {"columns": 41, "sample_interactions": 15}),
        (audits.audit_export, {"audit": 18, "orphan_users": 2}),
    ],
)
def test_jobs_publish_auxiliary_tables(spark, odd_shop, tmp_path, job, sizes):
    job(spark, odd_shop, tmp_path)
    assert {
        name: get_current_release(spark, tmp_path).read(name).count() for name in sizes
    } == sizes


def test_events_with_invalid_timestamps_are_rejected_with_raw_values(
    spark, odd_shop, tmp_path
):
    preparation.clean_shop_events(spark, odd_shop, tmp_path)
    invalid_rows = [
        row
        for row in generate_edge_case_tables()["shop_events"][1]
        if row[-1] in INVALID_TIMESTAMPS
    ]
    assert_rows_equal(
        get_current_release(spark, tmp_path).read("rejected_events"), invalid_rows
    )


def test_flagged_events_are_quarantined_and_counted(spark, odd_shop, tmp_path):
    violations = audits.validate_shop_events(spark, odd_shop, tmp_path)
    release = get_current_release(spark, tmp_path)
    assert_rows_equal(
        release.read("quarantine").select("event_id"),
        collect_rows(violations.select("event_id").distinct()),
    )
    counts = dict(collect_rows(release.read("problem_counts")))
    assert len(counts) == 8 and sum(counts.values()) == violations.count()


def test_prune_catalog_reads_prepare_dataset_output(spark, shop, tmp_path):
    preparation.prepare_dataset(spark, shop, tmp_path / "prepared")
    tables = "events products users rejected_events summary date_range top_values null_counts distributions"
    assert list_published_outputs(spark, tmp_path / "prepared") == {
        f"{name}.parquet" for name in tables.split()
    }
    coverage = preparation.prune_catalog(
        spark, tmp_path / "prepared", tmp_path / "pruned"
    )
    assert_matches_sql(coverage, preparation_sql.PRUNE_CATALOG, shop)
    assert (
        get_current_release(spark, tmp_path / "pruned").read("events").count()
        == coverage.first().events_kept
    )


def test_preparation_reports_match_published_events_without_rescanning_them(
    spark, odd_shop, tmp_path, monkeypatch
):
    original_write, input_files = Release.write, {}

    def spy_write(release, name, df):
        input_files[name] = " ".join(df.inputFiles())
        return original_write(release, name, df)

    monkeypatch.setattr(Release, "write", spy_write)
    preparation.prepare_dataset(spark, odd_shop, tmp_path)
    assert len(input_files) == 9 and not [
        name for name, files in input_files.items() if "/events.parquet" in files
    ]
    release = get_current_release(spark, tmp_path)
    published = {name: release.read(name) for name in ("events", "products", "users")}
    assert_rows_equal(
        release.read("null_counts"), collect_rows(table_profile(published))
    )
    assert_rows_equal(
        release.read("date_range"),
        collect_rows(time_range(published["events"], "event_timestamp")),
    )


def test_product_feed_round_trips_through_csv(spark, odd_shop, tmp_path):
    products = preparation.ingest_product_feed(spark, odd_shop, tmp_path)
    release = get_current_release(spark, tmp_path)
    titles = [row["title"] for row in read_csv_rows(f"{release.folder}/products.csv")]
    assert sorted(titles) == sorted(
        title or "" for (title,) in collect_rows(products.select("title"))
    )
    assert {row.problem for row in release.read("unusable_responses").collect()} == {
        "failed",
        "unreadable",
    }


def test_popularity_refresh_is_atomic(
    spark, odd_shop, small_shop, tmp_path, like_a_cluster, monkeypatch
):
    popularity.refresh_popularity(spark, odd_shop, tmp_path)
    initial_release = get_current_release(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Release, "write_record", lambda *_: 1 / 0)
        popularity.refresh_popularity(spark, small_shop, tmp_path)
    assert get_current_release(spark, tmp_path) == initial_release

    ranking = sorted(
        collect_rows(
            popularity.refresh_popularity(spark, small_shop, tmp_path).select(
                "rank", "product_id"
            )
        )
    )
    release = get_current_release(spark, tmp_path)
    csv_rows = read_csv_rows(f"{release.folder}/popularity.csv")
    assert [(int(row["rank"]), int(row["product_id"])) for row in csv_rows] == ranking
    assert collect_rows(release.read("top_products")) == ranking[:20]
    assert release.read_record("popularity_run") == {
        "top_n": 20,
        "weight_map": {"view": 1, "wishlist": 2, "cart": 3, "purchase": 5},
        "total_products": len(ranking),
        "scoring": "weighted sum: view=1, wishlist=2, cart=3, purchase=5",
    }


def test_popularity_rejects_null_product_id(spark, odd_shop, tmp_path):
    interactions = read_table(spark, odd_shop, INTERACTIONS).withColumn(
        "product_id", nullif("product_id", lit(2))
    )
    interactions.write.parquet(f"{tmp_path}/{INTERACTIONS.name}.parquet")
    read_table(spark, odd_shop, PRODUCTS).write.parquet(
        f"{tmp_path}/{PRODUCTS.name}.parquet"
    )
    with pytest.raises(
        Exception, match="product_id needs a bigint but holds a missing value"
    ):
        popularity.refresh_popularity(spark, tmp_path)


def test_unique_user_estimates_match_stored_sketches(spark, odd_shop, tmp_path):
    estimates = popularity.approx_unique_users(spark, odd_shop, tmp_path)
    users = defaultdict(list)
    for _, user, product, _, time in generate_edge_case_tables()[INTERACTIONS.name][1]:
        for period in {"all", time and f"{time:%Y-%m}"} - {None}:
            users[product, period] += [] if user is None else [user]
    assert_rows_equal(
        estimates,
        [(*key, len(ids), len(set(ids))) for key, ids in users.items() if ids],
    )
    sketch_estimates = unique_users_between(
        get_current_release(spark, tmp_path).read("monthly_user_sketches")
    )
    assert_rows_equal(
        sketch_estimates,
        collect_rows(estimates.filter("period = 'all'").drop("period")),
    )


def test_jobs_run_on_raw_and_converted_csv_exports(spark, shop, tmp_path):
    for spec in (INTERACTIONS, PRODUCTS):
        df = read_table(spark, shop, spec).withColumnRenamed("event_type", "action")
        write_csv_table(
            df.toDF(*(f" {name.upper()}" for name in df.columns)),
            f"{tmp_path}/csv/{spec.name}.csv",
        )
    summary = audits.load_csv_exports(spark, tmp_path / "csv", tmp_path / "typed")
    typed_release = get_current_release(spark, tmp_path / "typed")
    assert_rows_equal(
        typed_release.read(INTERACTIONS.name),
        collect_rows(read_table(spark, shop, INTERACTIONS)),
    )
    assert (
        summary.count() == 2000
        and summary.filter(col("brand").isin("", "NA")).isEmpty()
    )
    ranking = popularity.refresh_popularity(spark, tmp_path / "csv")
    assert_matches_sql(ranking, popularity_sql.REFRESH_POPULARITY, typed_release.folder)


def test_validation_split_prevents_test_set_leakage(spark, odd_shop):
    data = ShopExport(spark, odd_shop).training_set
    params = RankerParams(4, epochs=2, validation_share=0.25)
    train_only = replace(data, pairs=data.pairs.filter("split = 'train'"))
    full_history, train_only_history = (
        fit_early_stopping(dataset, params).winner.history
        for dataset in (data, train_only)
    )
    assert (
        full_history == train_only_history
        and train_only_history[0].test_auc is not None
    )


def test_churn_profile_handles_missing_label_column(spark, tmp_path):
    (tmp_path / "customers.csv").write_text("Name,Spend\na,1.5\nb,\n")
    with pytest.warns(UserWarning, match="churn"):
        report = profiling.profile_churn_table(spark, tmp_path, "customers")
    assert_rows_equal(
        report,
        [
            ("rows", 2.0),
            ("columns", 2.0),
            ("missing_pct:Name", 0.0),
            ("missing_pct:Spend", 50.0),
        ],
    )


def test_spot_check_recommendations_match_full_job(spark, odd_shop):
    sampled_ids = [
        row.user_id
        for row in preparation_queries.sample_train_users(spark, odd_shop).collect()
    ]
    all_recs = recommendations.hybrid_recommendations(spark, odd_shop)
    assert len(set(sampled_ids)) == 3
    sampled_recs = recommendations.spot_check_recommendations(spark, odd_shop)
    assert_rows_equal(
        sampled_recs.drop("source"),
        collect_rows(all_recs.filter(col("user_id").isin(sampled_ids))),
    )
    requested_recs = recommendations.spot_check_recommendations(
        spark, odd_shop, user_ids=[3, 12345]
    )
    assert_rows_equal(
        requested_recs.select("user_id", "source").distinct(),
        [(3, "model"), (12345, "popular")],
    )


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        cli.main(list(map(str, args)), spark)
        return capsys.readouterr().out

    return run_cli


@pytest.mark.parametrize("kind", ["job", "query", "merge", "stream"])
def test_cli_help_lists_all_commands(command, capsys, kind):
    with pytest.raises(SystemExit):
        command(kind, "--help")
    names = {
        "job": cli.JOBS,
        "query": cli.QUERIES,
        "merge": cli.MERGES,
        "stream": cli.STREAMS,
    }[kind]
    assert set(names) <= set(capsys.readouterr().out.split())


def test_cli_runs_merges_and_streams(spark, command, odd_shop, tmp_path):
    command("merge", "catalog", odd_shop, tmp_path / "catalog")
    assert "unreadable" in command(
        "--rows", 99, "show", tmp_path / "catalog", "unusable_responses"
    )
    read_table(spark, odd_shop, INTERACTIONS).write.parquet(str(tmp_path / "landing"))
    command(
        "stream",
        "recommendations",
        tmp_path / "landing",
        tmp_path / "lists",
        "--data-dir",
        odd_shop,
    )
    assert "only showing top 20 rows" in command(
        "show", tmp_path / "lists", "recommendations"
    )
