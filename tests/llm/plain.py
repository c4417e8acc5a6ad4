"""Naive reference implementations of the corpus operators."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable
from itertools import combinations

import pyarrow.parquet as pq
import tiktoken

from aislerank.llm.byte_pairs import SPLIT_PATTERN


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(nodes: Iterable, edges: list[tuple]) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def compute_jaccard_groups(
    rows: list[tuple], width: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    shingle_sets = {
        doc_id: {hash(shingle) for shingle in shingles(text, width)}
        for doc_id, text in rows
    }

    def is_similar(a: set, b: set) -> bool:
        intersection_size = len(a & b)
        return (
            intersection_size > 0
            and 100 * intersection_size
            >= threshold_percent * (len(a) + len(b) - intersection_size)
        )

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = find_connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in shingle_sets
    ]


def compute_benchmark_hits(
    rows: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    """Return each document's ID, word count, matched word count, matched item IDs and contamination flag."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            item_ids_by_ngram.setdefault(
                tuple(tokens[start : start + window]), set()
            ).add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for doc_id, text in rows:
        tokens = words(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_items.update(
                        str(item_id) for item_id in item_ids if item_id is not None
                    )
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(matched_items),
                bool(matched_positions) and 20 * len(matched_positions) >= len(tokens),
            )
        )
    return results


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_valid_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def build_reference_tokenizer() -> tiktoken.Encoding:
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb"
    ) as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
