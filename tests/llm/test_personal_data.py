"""Tests for PII detection rules, bootstrapping and redaction. All addresses, numbers and identifiers are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from aislerank.llm import queries
from aislerank.llm.personal_data import DISCOVERED_KIND, PersonalData
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import plain

CARD_NUMBER = "4111 1111 1111 1111"


def collect_spans(detector: PersonalData, discovered: bool) -> list[tuple]:
    def filter_spans(spans):
        return [
            (*span.values(),)[:3]
            for span in spans
            if (span["kind"] == DISCOVERED_KIND) == discovered
        ]

    return [
        (doc_id, filter_spans(spans))
        for doc_id, spans in collect_rows(detector.spans())
    ]


def test_rules_match_reference_regexes(documents):
    rng = Random(5)
    fragments = [
        *"a_@.-+ (1😀é",
        "25",
        "256",
        "x@y.z",
        "1.2.3.4",
        CARD_NUMBER,
        "+1 (555) 010-9999",
        "0000000000007",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(600)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "99999999999.1.1.1",
        "1" * 20_000,
        "1 " * 20_000,
    ]
    texts += ["a" * 9000 + "@" + "b." * 9000 + "c", "1.1.1.1, " * 3000]
    rows = [*enumerate(texts), (None, "a@b.c"), (0, "another text, a@b.c")]
    detector = PersonalData(documents(rows + rows[:50]), passes=0)
    assert_rows_equal(
        collect_spans(detector, discovered=False),
        [(doc_id, plain.find_pii_spans(text)) for doc_id, text in rows],
    )


@pytest.fixture(scope="module")
def letters(documents):
    """Return documents that need multiple bootstrapping passes.

    Phone numbers seed the ``call me`` pattern. The badge numbers it matches then seed the ``badge``
    pattern, which is the only one that detects the last badge number.
    """
    texts = [f"Please call me +1 555 010 00{n:02} n{'o' * n}" for n in range(20)]
    texts += [f"Please call me KX-4400{n}." for n in range(4)] + [
        f"My badge KX-4400{n}" for n in range(4)
    ]
    texts += ["My badge ZZ-90001", "It costs 1200000 in all", "Please call me tomorrow"]
    return documents(list(enumerate(texts)))


@pytest.mark.parametrize(
    ("passes", "expected"), [(1, range(20, 28)), (3, range(20, 29))]
)
def test_additional_passes_discover_more_identifiers(letters, passes, expected):
    detector = PersonalData(letters, min_confidence=0.5, passes=passes)
    discovered = {
        doc_id: spans
        for doc_id, spans in collect_spans(detector, discovered=True)
        if spans
    }
    assert sorted(discovered) == list(expected) and discovered[20] == [
        (DISCOVERED_KIND, 15, 23)
    ]
    assert {"call me _", "my badge _"} <= {
        pattern for pattern, *_ in collect_rows(detector.patterns())
    }


def test_bootstrapping_discovers_all_identifiers_in_long_pattern_chain(
    table, documents
):
    cues = "badge locker ticket permit voucher".split()
    texts = [
        f"{cue} KX-4400{index + offset}"
        for index, cue in enumerate(cues)
        for offset in (0, 1)
    ]
    seeds_df = table("value string", [("KX-44000",)])
    detector = PersonalData(
        documents(list(enumerate(texts))), seeds_df, min_confidence=0.001, min_support=1
    )
    assert_rows_equal(
        detector.redacted().select("text"),
        [(f"{cue} [IDENTIFIER]",) for cue in cues * 2],
    )


def test_identifiers_of_any_length_are_redacted(table, documents):
    keys = ["k7" * 100, "x" * 300 + "7", "ab-" * 9000 + "7"]
    cases = [(f"token u{n}@b.co", "token [EMAIL]") for n in range(20)]
    cases += [(f"token {key}", "token [IDENTIFIER]") for key in keys] + [
        ("s3" * 100, "[IDENTIFIER]")
    ]
    cases += [(f"123456a-{keys[1]}", "123456a-[IDENTIFIER]")]
    cases += [(text, text) for text in (f"build {keys[0]}8", "a." * 200_000 + " 1")]
    docs_df = documents([(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    redacted_df = PersonalData(
        docs_df, table("value string", [("s3" * 100,)])
    ).redacted()
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(doc_id, text) for doc_id, (_, text) in enumerate(cases)],
    )


def test_redaction_replaces_only_detected_spans(table, documents):
    cases = [
        (1, "é😀 a@b.co and 10.0.0.1.", "é😀 [EMAIL] and [IP]."),
        (2, "+1.2.3.4 555 0100 x", "[PHONE] x"),
        (3, f"{CARD_NUMBER}", "[CARD]"),
        (3, f"{CARD_NUMBER}", "[CARD]"),
        (3, "member AB-123456 of 7", "member [IDENTIFIER] of 7"),
        (None, "to a@b.co", "to [EMAIL]"),
    ]
    unchanged = [(4, None), (5, ""), (6, "plain"), (7, "version 2.0 of 999.1.1.1")]
    docs_df = documents([case[:2] for case in cases] + unchanged).withColumn(
        "n_chars", lit(-1).cast("bigint")
    )
    redacted_df = PersonalData(
        docs_df, seeds=table("value string", [("AB-123456",), (None,)]), passes=0
    ).redacted()
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(doc_id, text, len(text), "new") for doc_id, _, text in cases] + [
        (*row, -1, "new") for row in unchanged
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text", "n_chars", "new"), expected)


def test_empty_table_returns_no_rows(documents):
    detector = PersonalData(documents([]))
    assert detector.spans().count() == detector.redacted().count() == 0


def test_personal_data_query_matches_reference_regexes(spark, shop):
    texts = dict(plain.read_rows(shop, "documents", "doc_id", "text"))
    rows = collect_rows(queries.personal_data(spark, shop))
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, *counts, digest, serialized_spans in rows:
        spans = plain.find_pii_spans(texts[doc_id])
        assert counts == [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized_rule_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert digest == plain.sha256(
            serialized_rule_spans
        ) and serialized_spans.startswith(serialized_rule_spans)
