"""Tests for readers, writers, releases and stored tables. The corrupt and malformed input files are synthetic."""

import json
from datetime import datetime
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from aislerank.sources import table_sets
from aislerank.sources.conforming import (
    USER_ID_TYPE_KEY,
    SchemaError,
    cast_keys,
    enforce_schema,
    rename_and_select_columns,
    normalize_headers,
)
from aislerank.sources.feed import (
    parse_feed_products,
    read_product_feed,
    unusable_responses,
)
from aislerank.sources.files import Journal
from aislerank.sources.releases import (
    get_current_release,
    resolve_published_dir,
    publishing,
)
from aislerank.sources.schemas import INTERACTIONS, PRODUCT_FEED, TableSpec
from aislerank.sources.scratch import get_shared_dir
from aislerank.sources.table_sets import TableSet
from aislerank.sources.tables import read_csv_table, read_table, write_csv_table
from tests.comparing import assert_rows_equal, collect_rows

HEADER = " User_ID ,PRODUCT_ID, Action,interaction_timestamp\n"


@pytest.fixture
def interactions_from(spark, tmp_path):
    def read_interactions(content):
        (tmp_path / "interactions_export.csv").write_text(content)
        return collect_rows(read_table(spark, tmp_path, INTERACTIONS))

    return read_interactions


def test_dirty_csv_is_conformed_to_schema(interactions_from):
    rows = interactions_from(
        HEADER + "9007199254740993.0,12.0, view,2025-01-01 10:00:00\nNA,7,n/a,\n"
    )
    assert rows == [
        (9007199254740993, 12, " view", datetime(2025, 1, 1, 10)),
        (None, 7, None, None),
    ]


def test_ignores_unnamed_index_column_and_byte_order_mark(interactions_from):
    assert interactions_from("," + HEADER + "0,1,2,view,\n") == [(1, 2, "view", None)]
    assert interactions_from("\ufeff" + HEADER + "1,2,view,\r\n") == [
        (1, 2, "view", None)
    ]


@pytest.mark.parametrize(
    "ids", [["U17", "007", "7"], ["007", "7", "U17"], ["7", "007"]]
)
def test_user_ids_stay_strings_if_any_is_non_numeric_or_zero_padded(
    interactions_from, ids
):
    assert [
        row[0]
        for row in interactions_from(
            HEADER + "".join(f"{user},1,view,\n" for user in ids)
        )
    ] == ids


def test_user_id_type_is_configurable(interactions_from, settings):
    settings({USER_ID_TYPE_KEY: "string"})
    assert interactions_from(HEADER + "7,1,view,\n")[0][0] == "7"


def test_csv_is_split_across_partitions_unless_multiline(
    spark, tmp_path, interactions_from, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 1000})
    content = HEADER + '1,2,"say ""view""",\n' * 200
    assert len(interactions_from(content)) == 200
    assert (
        read_table(spark, tmp_path, INTERACTIONS)
        .select(spark_partition_id())
        .distinct()
        .count()
        > 3
    )
    assert interactions_from(content + '3,4,"two\nlines",\n')[200:] == [
        (3, 4, "two\nlines", None)
    ]


@pytest.mark.parametrize("product_id", ["", "NULL", "1.5", "abc", "1e30"])
def test_rejects_null_or_non_bigint_product_id(interactions_from, product_id):
    with pytest.raises(Exception, match="product_id needs a bigint"):
        interactions_from(f"{HEADER}1,{product_id},view,\n")


@pytest.mark.parametrize(
    "header",
    ["user_id,USER_ID", "user_id, user_id", "user_id,user_id", "action,event_type"],
)
def test_rejects_colliding_headers(interactions_from, header):
    with pytest.raises(SchemaError, match="collide"):
        interactions_from(f"{header}\n1,2\n")


def test_errors_identify_missing_table_missing_column_and_wrong_type(
    spark, table, tmp_path, interactions_from
):
    with pytest.raises(FileNotFoundError, match="interactions_export.csv"):
        read_table(spark, tmp_path, INTERACTIONS)
    with pytest.raises(SchemaError, match="interaction_timestamp"):
        interactions_from("user_id,product_id,event_type\n")
    with pytest.raises(SchemaError, match="stored as boolean"):
        enforce_schema(table("id boolean", []), TableSpec("things", {"id": "bigint"}))


def test_rejects_csv_files_with_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        collect_rows(
            read_csv_table(
                spark, str(tmp_path), TableSpec("points", {"x": "int", "y": "int"})
            )
        )


def test_csv_round_trip_preserves_strings_and_timestamps(spark, table, tmp_path):
    texts = [
        "a\r\nb",
        "a\rb",
        "\n",
        'say "hi", ok',
        '"',
        '""',
        "\\",
        '\\"',
        " x\t",
        "#1",
        "茶🌿",
        "NA ",
        "x" * 70_000,
    ]
    spec = TableSpec("notes", {"text": "string", "at": "timestamp", "price": "double"})
    rows = [
        (value, datetime(2025, 11, 2, 4, 0, 0, 123456), 0.1 + 0.2)
        for value in [*texts, None]
    ]
    write_csv_table(table(spec.ddl, rows), str(tmp_path / "notes.csv"))
    assert_rows_equal(read_table(spark, tmp_path, spec), rows, tolerance=0)


def test_infers_numeric_types_for_csv_without_schema(spark, tmp_path):
    (tmp_path / "any.csv").write_text("a.b,price,name,blank\n1,1.5,x,\nNA,2,3,\n")
    assert read_table(spark, tmp_path, "any").dtypes == [
        ("a.b", "bigint"),
        ("price", "double"),
        ("name", "string"),
        ("blank", "string"),
    ]


def test_normalizes_headers_casts_keys_and_renames_columns(table):
    df = normalize_headers(
        table("id string, code string", [("12.0", " a\t")]).toDF(" ID", "Code ")
    )
    assert collect_rows(cast_keys(df, {"id": "bigint", "code": "string"})) == [
        (12, "a")
    ]
    assert rename_and_select_columns(
        df, {"id": "product_id", "absent": "x"}, keep=["product_id"]
    ).columns == ["product_id"]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, shop):
    users_df = (
        read_table(spark, shop, INTERACTIONS)
        .filter(col("product_id") == 7)
        .select("user_id")
    )
    plan = users_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "EqualTo(product_id,7)" in plan
        and "struct<user_id:bigint,product_id:bigint>" in plan
    )


def test_feed_parser_accepts_only_fully_valid_responses(table):
    valid_body = '{"products": [{"id": 1, "id": 2.0, "stock": 2.5, "price": 3}]}'
    bodies = [
        valid_body,
        valid_body + "]",
        valid_body + ',"seal":1}',
        valid_body[:-1],
        valid_body.replace('"', "'"),
        '{"Products": []}',
        None,
    ]
    responses = [(n, datetime(2025, 1, 1), 200, body) for n, body in enumerate(bodies)]
    feed_df = table(
        PRODUCT_FEED.ddl, [*responses, (9, datetime(2025, 1, 1), 500, valid_body)]
    )
    assert_rows_equal(
        parse_feed_products(feed_df).select("response_id", "id", "stock", "price"),
        [(0, 2, None, 3.0)],
    )
    expected = [(n, "unreadable") for n in range(1, len(bodies))] + [(9, "failed")]
    assert_rows_equal(
        unusable_responses(feed_df).select("response_id", "problem"), expected
    )


def test_stringified_json_object_is_not_parsed_as_product(table):
    title = 'a {b { c \\u007b {"d"}'
    body = json.dumps(
        {
            "products": [
                '{"id":5}',
                {"id": 6, "title": title},
                '#"id":7}',
                {"id": 8, "title": "# \\#x"},
            ]
        }
    )
    feed_df = table(
        PRODUCT_FEED.ddl, [(1, datetime(2025, 1, 1), 200, body.replace("#", "\\u007b"))]
    )
    expected = [(1, None, None), (2, 6, title), (3, None, None), (4, 8, "{ \\{x")]
    assert_rows_equal(
        parse_feed_products(feed_df).select("entry_no", "id", "title"), expected
    )


def test_reads_product_feed_from_json_files(spark, tmp_path):
    (tmp_path / "page.json").write_text(
        json.dumps({"products": [{"id": 5, "images": ["a", "b"]}]}, indent=2)
    )
    (tmp_path / "empty.json").write_text("{}")
    assert_rows_equal(
        read_product_feed(spark, str(tmp_path)).select("id", "image_link"), [(5, "a")]
    )


def test_release_is_published_atomically(spark, tmp_path):
    assert get_current_release(spark, tmp_path) is None and resolve_published_dir(
        spark, tmp_path
    ) == str(tmp_path)
    with publishing(spark, tmp_path) as first:
        first.write("numbers", spark.range(1))
    with pytest.raises(KeyboardInterrupt), publishing(spark, tmp_path) as interrupted:
        interrupted.write("numbers", spark.range(2))
        raise KeyboardInterrupt
    assert get_current_release(spark, tmp_path).read("numbers").count() == 1
    with publishing(spark, tmp_path) as rerun:
        rerun.write("numbers", spark.range(3))
    assert get_current_release(spark, tmp_path).read("numbers").count() == 3
    assert first.read("numbers").count() == 1 and Journal(
        spark, tmp_path
    ).superseded() == [first.run_id]


def test_commit_log_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Journal(spark, tmp_path)
    second_writer = Journal(spark, tmp_path)
    first_writer.append({"by": "one"})
    with pytest.raises(FileExistsError):
        second_writer.append({"by": "other"})
    assert Journal(spark, tmp_path).last() == {"by": "one"}


def test_compaction_preserves_upserts_and_appends(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(table_sets, "PARTS_PER_GENERATION", 2)
    changes = [
        ([1, 2, None], []),
        ([None], [1]),
        ([3], []),
        ([1], [2]),
        ([], [None]),
        ([2], [3]),
        ([3], []),
    ]
    tables, expected = TableSet(spark, tmp_path), {}
    for step, (upserted, deleted) in enumerate(changes):
        with tables.batch():
            stale_keys_df = table("key int", [(key,) for key in upserted + deleted])
            tables.upsert(
                "keyed",
                table("key int, step int", [(key, step) for key in upserted]),
                ["key"],
                stale_keys_df,
            )
            tables.append("log", table("step int", [(step,)]))
        expected = {
            key: value for key, value in expected.items() if key not in deleted
        } | dict.fromkeys(upserted, step)
        assert_rows_equal(
            TableSet(spark, tmp_path).read("keyed"), list(expected.items())
        )
    assert_rows_equal(tables.read("log"), [(step,) for step in range(7)])
    assert [
        part["generation"]
        for part in Journal(spark, tmp_path).last()["tables"]["log"]["parts"]
    ] == [2, 1, 0]
    assert_rows_equal(
        tables.read_keys("keyed", table("key int", [(1,), (3,), (None,)])),
        [(1, 3), (3, 6)],
    )
    active_files = " ".join(
        tables.read("keyed").inputFiles() + tables.read("log").inputFiles()
    )
    superseded = Journal(spark, tmp_path).superseded()
    assert superseded and not [path for path in superseded if path in active_files]


def count_shuffled_rows(df):
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_records = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_records + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_small_key_lookup_does_not_shuffle_stored_table(
    spark, table, tmp_path, like_a_cluster
):
    tables = TableSet(spark, tmp_path)
    for step in range(3):
        with tables.batch():
            tables.upsert(
                "rows",
                spark.range(0, 50_000, step + 1).withColumn("step", lit(step)),
                ["id"],
            )
    result_df = tables.read_keys("rows", table("id bigint", [(1,), (2,), (49_998,)]))
    assert 0 < count_shuffled_rows(result_df) < 20
    assert_rows_equal(result_df, [(1, 0), (2, 1), (49_998, 2)])


def test_interrupted_batch_is_rolled_back(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    with tables.batch():
        tables.append("a", spark.range(1))
    with pytest.raises(KeyboardInterrupt), tables.batch():
        tables.append("a", spark.range(1))
        tables.append("b", spark.range(1))
        tables.notes["done"] = True
        raise KeyboardInterrupt
    for table_set in (tables, TableSet(spark, tmp_path)):
        assert (
            table_set.read("a").count() == 1
            and "b" not in table_set
            and table_set.notes == {}
        )


def mock_cluster_session(conf):
    return SimpleNamespace(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
