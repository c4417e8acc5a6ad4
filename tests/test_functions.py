"""Tests for column expressions on edge cases where they differ from the closest Spark built-in."""

from datetime import date, datetime
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from aislerank.functions import bands, numbers, text, times
from aislerank.functions.arrays import (
    from_bytes,
    from_matrix,
    index_positions,
    concat_ranges,
    to_bytes,
    to_matrix,
)
from aislerank.profiles import TUNING_FEATURES
from tests.comparing import collect_rows


@pytest.fixture
def check(table):
    """Return a helper that asserts a single-column expression maps each key of ``cases`` to its value."""

    def assert_expression(expr_fn, data_type, cases):
        df = table(f"x {data_type}", [(value,) for value in cases])
        assert [row[0] for row in collect_rows(df.select(expr_fn(col("x"))))] == list(
            cases.values()
        )

    return assert_expression


def test_normalize_text_trims_unicode_whitespace(check):
    cases = {
        "\xa0\t ÉTÉ  d'Or\u3000\n": "été  d'or",
        " ": "",
        None: None,
        f"a{' ' * 200_000}b ": f"a{' ' * 200_000}b",
    }
    check(text.normalize_text, "string", cases)


def test_parse_interests_accepts_only_well_formed_string_lists(check):
    invalid_or_empty = [
        "[]",
        "",
        "junk",
        None,
        "['a',]",
        "['a' 'b']",
        "['a', 1]",
        "('a',)",
        "['a'",
        "['a'] x",
        "[['a']]",
    ]
    cases = {
        "['a', 'b-c']": ["a", "b-c"],
        " [ \"it's\" ,\n' x, y ','' ] ": ["it's", " x, y ", ""],
    }
    check(
        text.parse_interests,
        "string",
        cases | {literal: [] for literal in invalid_or_empty},
    )


def test_parse_interests_does_not_truncate_long_lists(check):
    interests = [f"topic {number}" for number in range(50_000)] + ["x" * 100_000]
    check(text.parse_interests, "string", {repr(interests): interests})


def test_list_helpers(check):
    check(
        text.normalize_interests,
        "array<string>",
        {(" Home-Decor ", "home decor"): ["home decor"] * 2, (): []},
    )
    check(text.first_image, "array<string>", {("a", "b"): "a", (): None, None: None})
    check(
        lambda x: text.feature_token("brand", x),
        "string",
        {"Acme ": "brand:Acme ", None: "brand:nan"},
    )


def test_parse_timestamp_handles_valid_and_invalid_strings(check):
    invalid_timestamps = [
        "2025-02-29",
        "2025-01-01T24:00:00",
        "2025-01-01T10:00:60",
        "2025-01-01Z",
        "2025",
        "10:00:00",
        "now",
    ]
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "\xa02025-03-09 02:30:00\n": datetime(2025, 3, 9, 2, 30),
        "2025-01-01T00:00:00.000001+05:30": datetime(2024, 12, 31, 18, 30, 0, 1),
        "2025-01-01T00:00:00.5Z": datetime(2025, 1, 1, 0, 0, 0, 500_000),
        "2025-01-01T00:00:00.1234567": None,
        None: None,
    }
    check(times.parse_timestamp, "string", cases | dict.fromkeys(invalid_timestamps))
    check(
        times.is_unreadable_time, "string", {"": True, None: False, "2025-01-01": False}
    )


def test_strict_parsing_raises_only_on_invalid_timestamps(check):
    check(
        lambda x: times.parse_timestamp(x, strict=True),
        "string",
        {None: None, "2025-01-01": datetime(2025, 1, 1)},
    )
    with pytest.raises(PySparkException, match="Unreadable time: soon"):
        check(lambda x: times.parse_timestamp(x, strict=True), "string", {"soon": None})


def test_elapsed_days_are_floored_and_dates_use_utc(check):
    hours_to_days = {0: 0, 2: 0, 24: 1, -1: -1, -24: -1, -25: -2}
    start = times.from_epoch_millis(lit(23 * times.HOUR_MS))
    check(
        lambda x: times.elapsed_days(
            start, times.from_epoch_millis((x + 23) * times.HOUR_MS)
        ),
        "bigint",
        hours_to_days,
    )
    check(
        times.utc_date,
        "timestamp",
        {datetime(1969, 12, 31, 23, 59): date(1969, 12, 31), None: None},
    )
    check(times.utc_month, "timestamp", {datetime(2025, 3, 1): date(2025, 3, 1)})


def test_buckets_exclude_lower_bound_and_include_upper_bound(check):
    invalid_cases = dict.fromkeys([-1, 0, nan, None], "nan")
    prices = {
        0.01: "budget",
        20: "budget",
        20.01: "low_mid",
        300: "high_mid",
        301: "premium",
        inf: "premium",
    }
    check(bands.price_range, "double", invalid_cases | prices)
    ratings = {
        2.9: "poor",
        3.3: "average",
        4: "good",
        4.5: "great",
        5: "excellent",
        5.1: "nan",
    }
    check(bands.rating_band, "double", invalid_cases | ratings)
    check(
        bands.tenure_band,
        "bigint",
        {0: "nan", 1: "new", 15: "new", 16: "early", 270: "established", 271: "loyal"},
    )
    check(
        bands.age_group,
        "double",
        invalid_cases | {12: "18_25", 25: "18_25", 26: "26_35", 60: "46_60", 61: "60+"},
    )
    check(lambda x: bands.age_group(x, TUNING_FEATURES), "double", {61: "60_plus"})
    with pytest.raises(ValueError, match="rising edges"):
        bands.bucketize(col("x"), [0, 2, 1], ["low", "high"])


def test_event_weight_requires_exact_event_type_match(check):
    check(
        numbers.event_weight,
        "string",
        {"purchase": 5, "Purchase": 1, "share": 1, None: 1},
    )
    check(
        lambda x: numbers.event_weight(x, {"view": 1}, default=None),
        "string",
        {"view": 1, "cart": None},
    )


def test_rounded_ratio_rounds_half_to_even(check):
    check(
        lambda x: numbers.rounded_ratio(lit(1), x, 2, scale=100),
        "int",
        {800: 0.12, 32: 3.12, 0: None},
    )
    check(
        lambda x: numbers.rounded_ratio(x, lit(4000), 2, scale=100),
        "int",
        {107: 2.68, 105: 2.62},
    )


@given(
    arrays(
        np.float32,
        array_shapes(min_dims=2, max_dims=2, min_side=2),
        elements=st.floats(-9, 9, width=32),
    )
)
def test_matrices_round_trip_through_sliced_arrow_arrays(matrix):
    assert (to_matrix(from_matrix(matrix)[1:]) == matrix[1:]).all()
    assert (from_bytes(to_bytes(matrix)[1:]) == matrix[1:]).all()


@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 5))))
def test_ranges_are_concatenated(spans):
    starts, lengths = np.array(spans, dtype=np.int64).reshape(-1, 2).T
    assert concat_ranges(starts, lengths).tolist() == [
        start + offset for start, length in spans for offset in range(length)
    ]


def test_ragged_vectors_and_unknown_keys_raise_errors():
    with pytest.raises(ValueError, match="differ in length"):
        to_matrix(pa.array([[1.0], [1.0, 2.0]]))
    with pytest.raises(KeyError, match="unknown"):
        index_positions(pa.array(["b"]), pa.array(["a"]))
