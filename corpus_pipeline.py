"""Convert raw documents to token IDs, dropping toxic, duplicate and benchmark-contaminated ones and redacting PII.

Each stage takes a session, the previous stage's output and the folder of input tables. All stages except the last
preserve their input columns. Null and empty texts pass through every stage and produce no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from aislerank.llm.byte_pairs import BytePairTokenizer, read_ranks
from aislerank.llm.decontamination import decontaminate
from aislerank.llm.jaccard_join import drop_near_duplicates
from aislerank.llm.personal_data import PersonalData
from aislerank.llm.queries import toxicity_model
from aislerank.llm.toxicity import drop_toxic
from aislerank.sources.scratch import WorkTable
from aislerank.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the folder's labelled data. Without labels, keep all rows."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, per group of exact and near duplicates. Keep all rows with a null ID."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words from the folder's benchmark. An empty benchmark drops nothing."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped, and rows without PII are unchanged."""
    return PersonalData(docs).redacted()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``n_tokens``, the token ``ids`` and the decoded ``text``."""
    tokenizer = BytePairTokenizer(spark, read_ranks())
    decoded_text = tokenizer.decode("ids").cast("string").alias("text")
    return tokenizer.encode(docs).select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids", decoded_text
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("byte_pairs", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a folder's ``documents``. Each stage's output is written to the shared folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    work_table = None
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        work_table = work_table.then(result) if work_table else WorkTable(result)
        docs = work_table.rows
    return docs
