"""Test tree-reduction BPE encoding against tiktoken and with encode/decode round trips."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislerank.llm import queries
from aislerank.llm.byte_pairs import BytePairTokenizer, EncodingMonoid, read_ranks
from tests.comparing import assert_rows_equal
from tests.llm import plain

LIBRARY = plain.build_reference_tokenizer()
TOKENS = read_ranks()
ENCODINGS = EncodingMonoid(TOKENS)
TEXT_FRAGMENTS = [
    *" \n\t'slrev1.é中😀 \x1c\x85́",
    "  ",
    "the",
    "'ll",
    "2024",
    "<|endoftext|>",
    "\U000323b0",
    "\U00011de0",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@given(st.lists(TEXT_STRATEGY, max_size=4), st.integers(1, 30))
@settings(deadline=None, max_examples=500)
def test_token_ids_match_tiktoken_for_any_leaf_size(texts, leaf_chars):
    assert list(map(list, ENCODINGS.encode(texts, leaf_chars))) == list(
        map(LIBRARY.encode_ordinary, texts)
    )


@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
@settings(deadline=None)
def test_join_is_associative_and_has_identity(first, second, third):
    (a, b, c, identity), join = (
        map(ENCODINGS.leaf, (first, second, third, "")),
        ENCODINGS.join,
    )
    assert (
        join(join(a, b), c)
        == join(a, join(b, c))
        == ENCODINGS.leaf(first + second + third)
    )
    assert join(a, identity) == join(identity, a) == a


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # After a letter or digit, the contraction is a separate pre-token; other characters absorb the apostrophe.
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}'s {char}1" for char in chars[start : start + 256])
        for start in range(0, len(chars), 256)
    ]
    for text, ids in zip(texts, ENCODINGS.encode(texts)):
        assert list(ids) == LIBRARY.encode_ordinary(
            text
        ), f"From U+{ord(text[0]):04X} on"


def test_long_and_edge_case_rows_round_trip_across_tasks(spark, documents):
    long_text = "It's 中文 and  😀 in 1234 lines.\n\n" * 300
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "short"),
        (4, long_text),
        (4, long_text),
        (4, long_text[1:]),
        (None, long_text),
    ]
    rows += [(5, "a" * 20_000), (6, " " * 3000 + "x")]
    tokenizer = BytePairTokenizer(spark, TOKENS)
    encoded = tokenizer.encode(documents(rows), leaf_chars=50, segment_chars=1000)
    expected = [
        (doc_id, LIBRARY.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(encoded.withColumn("decoded", tokenizer.decode("ids")), expected)
    assert tokenizer.encode(documents([])).count() == 0


def test_invalid_token_ids_decode_to_null(spark, table):
    ids_df = table(
        "n int, ids array<int>",
        list(enumerate([None, [], [64, None], [-1], [len(TOKENS)], [64] * 5000])),
    )
    decoded = ids_df.select("n", BytePairTokenizer(spark, TOKENS).decode("ids"))
    assert_rows_equal(
        decoded, list(enumerate([None, b"", None, None, None, b"a" * 5000]))
    )


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairTokenizer(spark, TOKENS[1:])


def test_token_digests_query_matches_tiktoken(spark, small_shop):
    rows = plain.read_rows(small_shop, "documents", "doc_id", "text")
    encoded = [(doc_id, LIBRARY.encode_ordinary(text), text) for doc_id, text in rows]
    expected = [
        (doc_id, len(ids), *map(plain.sha256, (" ".join(map(str, ids)), text)))
        for doc_id, ids, text in encoded
    ]
    assert_rows_equal(queries.token_digests(spark, small_shop), expected)
