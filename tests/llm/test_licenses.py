"""Tests for the filtered containment join against a brute-force comparison of all blocks and templates."""

from random import Random

import pytest

from aislerank.llm import queries
from aislerank.llm.license_notices import PHRASES
from aislerank.llm.licenses import LicenseScan
from tests.comparing import assert_rows_equal
from tests.llm import plain


def pairs(text):
    words = plain.words(text)
    return list(zip(words, words[1:]))


@pytest.mark.parametrize("percent", [50, 80])
def test_filtered_join_matches_brute_force(documents, percent):
    rng = Random(percent)
    templates = [
        ("f", f"t{n}", " ".join(rng.choices("abcde", k=rng.randint(2, 9))))
        for n in range(12)
    ]
    rows = [
        (n, " ".join(rng.choices("aabcdef", k=rng.randrange(50)))) for n in range(60)
    ]
    stride = max(len(plain.words(text)) for *_, text in templates)
    expected = [
        (doc_id, start, label, len(shared) / len(template_bigrams))
        for doc_id, text in rows
        for start in range(0, 50, stride)
        for _, label, template in templates
        for template_bigrams in [set(pairs(template))]
        if 100
        * len(shared := template_bigrams & set(pairs(text)[start : start + 2 * stride]))
        >= percent * len(template_bigrams)
    ]
    matches_df = LicenseScan(documents(rows), templates, [], percent).matches()
    assert len(expected) > 50
    assert_rows_equal(
        matches_df.select("doc_id", "block_start", "label", "containment"), expected
    )


def test_report_handles_notices_phrases_and_edge_cases(documents):
    reworded = "Redistribution and use in source and binary\nforms, with or without change, are permitted provided "
    cases = [
        (1, None, 0, 0, None, None, "", "", 0.0),
        (2, "", 0, 0, None, None, "", "", 0.0),
        (3, "license MIT the under", 4, 0, None, None, "", "", 0.0),
        (
            4,
            "CC-BY-NC; x UNDER the\nMIT License",
            8,
            2,
            0,
            4,
            "cc-by-nc,mit",
            "cc-by-nc,mit",
            1.0,
        ),
        (
            5,
            "under the GNU General Public License, version 3.",
            8,
            0,
            None,
            None,
            "",
            "gpl-3",
            1.0,
        ),
        (
            6,
            "under the GNU General Public License, version 9.",
            8,
            0,
            None,
            None,
            "",
            "gpl-2,gpl-3",
            6 / 7,
        ),
        (
            7,
            reworded + "that the following conditions are met",
            21,
            0,
            None,
            None,
            "",
            "bsd",
            0.9,
        ),
        (
            8,
            "of the " * 30_000 + "cc by nc",
            60_003,
            1,
            60_000,
            60_000,
            "cc-by-nc",
            "cc-by-nc",
            1.0,
        ),
        (8, "écc by nc", 3, 0, None, None, "", "", 0.0),
        (None, "All rights reserved", 3, 0, None, None, "", "all-rights-reserved", 1.0),
    ]
    report_df = LicenseScan(
        documents([case[:2] for case in cases + cases[3:5]])
    ).report()
    assert_rows_equal(
        report_df, [(doc_id, *expected) for doc_id, _, *expected in cases]
    )


def test_empty_table_returns_no_rows_and_single_word_template_raises(documents):
    assert LicenseScan(documents([])).report().count() == 0
    with pytest.raises(Exception, match="two words"):
        LicenseScan(documents([]), [("mit", "mit", "MIT")])


def test_license_labels_query_finds_all_phrases(spark, shop):
    expected = []
    for doc_id, text in plain.read_rows(shop, "documents", "doc_id", "text"):
        words = plain.words(text)
        matches = {
            start: label
            for label, phrase in PHRASES
            for phrase_words in [phrase.split()]
            for start in range(len(words))
            if words[start : start + len(phrase_words)] == phrase_words
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        expected.append(
            (
                doc_id,
                len(words),
                *match_stats,
                ",".join(sorted({*matches.values()})),
                "GNU General" in text,
            )
        )
    report_df = queries.license_labels(spark, shop)
    assert_rows_equal(
        report_df.select(*report_df.columns[:6], report_df.labels.contains("gpl-3")),
        expected,
    )
