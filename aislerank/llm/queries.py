"""Queries that run each corpus operator with its default settings on a full table from a data directory.

Large results, such as spans and token IDs, are reported as counts and digests, which are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from aislerank.llm.byte_pairs import BytePairTokenizer, read_ranks
from aislerank.llm.corpus import held_out
from aislerank.llm.decontamination import benchmark_overlap
from aislerank.llm.embedding_dedup import near_duplicate_vectors
from aislerank.llm.jaccard_join import jaccard_join
from aislerank.llm.licenses import LicenseScan
from aislerank.llm.main_text import (
    extract_main_text,
    fit_token_weights,
    self_labelled_pages,
)
from aislerank.llm.personal_data import DISCOVERED_KIND, RULES, PersonalData
from aislerank.llm.quality import QualityModel, document_views
from aislerank.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from aislerank.sources.tables import read_table


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def _with_fold(scores: DataFrame) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts per rule, a digest of those spans, and all spans including discovered ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)
    span_cols = sha2(format_spans(rule_spans), 256).alias("base_sha256"), format_spans(
        col("spans")
    ).alias("spans")
    return (
        PersonalData(read_table(spark, data_dir, "documents"))
        .spans()
        .select("doc_id", *map(count_spans, RULES), *span_cols)
    )


def token_digests(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    tokenizer = BytePairTokenizer(spark, read_ranks(ranks_path))
    return tokenizer.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard threshold 0.8 on five-word shingles)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches (cosine threshold 0.95), its cluster, and whether deduplication keeps it."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's word 13-gram overlap with the benchmark, matched items and contamination flag."""
    overlap = benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase positions and the licenses identified by its phrases and notices."""
    return LicenseScan(read_table(spark, data_dir, "documents")).report()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, from a model trained without the held-out 25% of labels."""
    views = document_views(read_table(spark, data_dir, "documents"))
    return _with_fold(
        QualityModel(views, _read_training_labels(spark, data_dir)).score(views)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using token weights fitted on pages that explicitly mark their article content."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_token_weights(self_labelled_pages(pages)))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the documents in ``data_dir``, excluding the held-out 25% of labels."""
    return fit_toxicity(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is at least 0.3."""
    return _with_fold(
        score_toxicity(
            read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
        )
    )
