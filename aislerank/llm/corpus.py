"""Shared Spark helpers for the corpus operators: text columns, batch sizes, folds and label sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, xxhash64

from aislerank.operators.ordering import sample_rows
from aislerank.session import configure_worker_allocator

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Composite key that distinguishes documents even when doc_id is null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_key"]


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def text_key() -> Column:
    """Hash the sanitized text to form the second part of ``DOCUMENT_KEY``."""
    return xxhash64(sanitize_text())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and the full sanitized ``text``."""
    return docs.select(
        "doc_id", text_key().alias("text_key"), sanitize_text().alias("text")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at ``BATCH_BYTES``, unless the session already sets a limit.

    Word arrays take several times the memory of their text, and Spark's default is sized for short rows. Workers are
    also configured to release that memory after use, so it does not accumulate across the stages of a job.
    """
    configure_worker_allocator(spark)
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def fold(num_folds: int = 4) -> Column:
    """Assign each document to a fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set reserved for evaluation. False if ``doc_id`` is null."""
    return fold().eqNullSafe(2)


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return ``doc_id`` and a 0/1 ``label`` for at most ``max_rows`` documents, sampled by a hash of their ID.

    Rows with a null ID or label are dropped. If a document has multiple labels, the maximum is used.
    """
    valid_labels = labels.select(
        "doc_id", (col(label_col).cast("double") > 0).cast("int").alias("label")
    ).dropna()
    return sample_rows(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), max_rows
    )
