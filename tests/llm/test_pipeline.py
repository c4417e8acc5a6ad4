"""End-to-end pipeline tests on documents with injected defects. The insults and email address are synthetic."""

from random import Random

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm import plain

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(table, with_clashes, data_dir, doc_rows, label_rows, benchmark_rows):
    docs_df = table(
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, "test", text and len(text) or None)
            for doc_id, text in doc_rows
        ],
    )
    with_clashes(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    table("doc_id bigint, toxic int", label_rows).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table("item_id bigint, text string", benchmark_rows).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_pipeline_removes_defects_and_preserves_clean_documents(
    spark, table, with_clashes, tmp_path
):
    rng = Random(6)

    def generate_text():
        return " ".join(
            rng.choices(
                "red green blue tall short house river stone cloud field".split(), k=60
            )
        )

    clean_rows = [(doc_id, generate_text()) for doc_id in range(40)] + [
        (40, None),
        (41, ""),
        (None, generate_text()),
    ]
    toxic_rows = [
        (doc_id, f"{generate_text()} idiot idiot") for doc_id in range(50, 70)
    ]
    benchmark_text = generate_text()
    dirty_rows = [
        clean_rows[0],
        (80, clean_rows[1][1]),
        (81, clean_rows[2][1] + " more"),
    ]
    dirty_rows += [(82, f"{generate_text()} {benchmark_text}"), (83, "Ask a@b.example")]
    label_rows = [(doc_id, 0) for doc_id in range(30)] + [
        (doc_id, 1) for doc_id in range(50, 65)
    ]
    write_tables(
        table,
        with_clashes,
        tmp_path,
        clean_rows + toxic_rows + dirty_rows,
        label_rows,
        [(1, benchmark_text)],
    )
    tokenizer = plain.build_reference_tokenizer()
    retained_rows = [(doc_id, text or "") for doc_id, text in clean_rows] + [
        (83, "Ask [EMAIL]")
    ]
    expected = [
        (doc_id, len(ids), ids, text)
        for doc_id, text in retained_rows
        for ids in [tokenizer.encode_ordinary(text)]
    ]
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), expected)


def test_empty_tables_return_no_rows(spark, table, with_clashes, tmp_path):
    write_tables(table, with_clashes, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
