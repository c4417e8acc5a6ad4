"""Extract the main text of web pages as their maximum-scoring subsequence (after Pasternack and Roth, 2009).

Words get positive scores and tags negative scores, using weights learned from labelled pages. One linear scan then
finds the span with the highest sum. Boilerplate identified by the markup, such as an ad between two paragraphs, counts
as a single tag, so that it neither ends up in the text nor splits the article in two.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, length

from aislerank.llm.corpus import limit_arrow_batch_size, sanitize_text
from aislerank.llm.html_tokens import PROSE_TAGS, Page, Token, blocks, plain_text
from aislerank.operators.combining import with_optimizer_barrier
from aislerank.operators.ordering import sample_rows

MAX_LABELLED_PAGES = 2000
# Weight of the prior, as a pseudocount of labelled tokens.
_PRIOR_TOKENS = 10


def max_sum_span(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice, preferring the first and shortest on ties. It is empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, index + 1)
            best_sum = running_sum
    return best_span


def _prior(kind: str) -> float:
    """Return the prior probability that a token of this kind is in the main text."""
    match kind.split():
        case ["word" | "link", "outside", "declared"]:
            return 0.001
        case ["word", "inside", _] | ["link", "inside", "declared"]:
            return 0.95
        case ["word", "outside", _] | ["link", "inside", _]:
            return 0.3
        case ["tag", _, "inside", "declared"]:
            return 0.99
        case ["tag", name, _, _]:
            return 0.95 if name in PROSE_TAGS else 0.5
    return 0.05


@dataclass(frozen=True)
class TokenWeights:
    """Token weights derived from the (main text, total) counts of each token kind in labelled pages."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def of(self, kind: str) -> float:
        """Return the probability of being in the main text for words, or the log of that probability for tags."""
        inside, total = self.counts.get(kind, (0, 0))
        prob = (inside + _PRIOR_TOKENS * _prior(kind)) / (total + _PRIOR_TOKENS)
        return prob if kind.startswith(("word", "link")) else math.log(prob)

    def main_text(self, html: str) -> str:
        """Return the text of the page's highest-scoring span."""
        tokens = Page(html).tokens()
        weights = {kind: self.of(kind) for kind in {token.kind for token in tokens}}
        return plain_text(
            tokens[max_sum_span(weights[kind] * count for kind, count, _ in tokens)]
        )


def _find_labelled_span(tokens: list[Token], main_text: str) -> list[Token]:
    """Return the token span whose blocks best match the lines of the labelled main text, including their tags."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    page_blocks = list(blocks(tokens))
    matched_blocks = page_blocks[
        max_sum_span(
            len(text) if text in lines else -len(text) for _, _, text in page_blocks
        )
    ]
    if not matched_blocks:
        return []

    def is_inner_markup(token: Token) -> bool:
        return "inside" in token.kind and not (token.text and token.count)

    start = matched_blocks[0][0]
    end = matched_blocks[-1][1]
    before, after = (
        takewhile(is_inner_markup, side)
        for side in (reversed(tokens[:start]), tokens[end:])
    )
    return [*before, *tokens[start:end], *after]


def fit_token_weights(labelled: DataFrame) -> TokenWeights:
    """Fit weights by counting the tokens of all pages, given their ``html`` and ``main_text`` (one block per line).

    Each page is parsed both with and without trusting its markup, so that the weights also cover pages that declare no
    article. Pages in which no line of the main text is found are skipped; with no pages, the priors apply. There are
    fewer than 400 token kinds.
    """
    limit_arrow_batch_size(labelled.sparkSession)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, total = Counter(), Counter()
        for row in (row for batch in batches for row in batch.to_pylist()):
            for trust_markup in (True, False):
                tokens = Page(row["html"], trust_markup).tokens()
                if span := _find_labelled_span(tokens, row["main_text"]):
                    for counter, token_list in ((inside, span), (total, tokens)):
                        for kind, count, _ in token_list:
                            counter[kind] += count
        if total:
            rows = [
                {"kind": kind, "inside": inside[kind], "seen": total[kind]}
                for kind in total
            ]
            yield pa.RecordBatch.from_pylist(rows)

    pages = labelled.select(
        sanitize_text("html").alias("html"),
        sanitize_text("main_text").alias("main_text"),
    )
    counts = (
        pages.mapInArrow(count_tokens, "kind string, inside bigint, seen bigint")
        .groupBy("kind")
        .sum()
    )
    return TokenWeights(
        {kind: (inside, total) for kind, inside, total in counts.collect()}
    )


def self_labelled_pages(
    pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES
) -> DataFrame:
    """Sample ``max_pages`` by ``page_id`` and return ``html`` and ``main_text`` for those that declare their article.

    The authors' markup provides the labels, as a substitute when no hand-labelled pages are available.
    """

    @arrow_udf("string")
    def extract_declared_text(htmls: pa.Array) -> pa.Array:
        article_tokens = (
            [
                token
                for token in Page(html.as_py()).tokens()
                if token.kind.endswith("inside declared") or not token.text
            ]
            for html in htmls
        )
        return pa.array(map(plain_text, article_tokens), pa.string())

    sampled_ids = broadcast(sample_rows(pages, max_pages, "page_id"))
    sample = pages.select("page_id", sanitize_text("html").alias("html")).join(
        sampled_ids, "page_id", "left_semi"
    )
    return with_optimizer_barrier(
        sample.select("html", extract_declared_text("html").alias("main_text"))
    ).filter(col("main_text") != "")


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the full ``html`` and its ``n_chars`` for every row.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are trimmed and
    joined with newlines. Null or empty HTML, or a page with only boilerplate, gives an empty text. Ids and URLs pass
    through unchanged, even when null or duplicated.
    """
    limit_arrow_batch_size(pages.sparkSession)

    @arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [weights.main_text(html.as_py()) for html in htmls], pa.string()
        )

    texts = pages.select(
        "page_id", "url", extract_text(sanitize_text("html")).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))
