import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.storage.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_words,
)

BENCHMARK_ITEM = generate_text(500, 25)
CLEAN_DOCS = [(n, generate_text(n, 60 + n)) for n in range(40)]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 20 + n).replace(" ", "$$$ ")) for n in range(40, 70)
]
DUPLICATE_DOCS = [
    (100, CLEAN_DOCS[0][1]),
    (101, replace_words(CLEAN_DOCS[39][1], [50])),
]
CONTAMINATED_DOC = (
    102,
    f"{generate_text(102, 40)} {replace_words(BENCHMARK_ITEM, [6, 18])}",
)
# The email address is synthetic test data.
PII_DOC = (103, f"{generate_text(103, 200)} ann@example.com")


def write_input_tables(spark, input_dir, rows):
    docs_df = make_documents_df(spark, rows, extras=True).withColumns(
        {"lang": F.lit("en"), "source": F.lit(None).cast("string")}
    )
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(10, 60)]
    spark.createDataFrame(label_rows, "doc_id bigint, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rows = [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, PII_DOC]
    input_dir = write_input_tables(spark, tmp_path, [*rows, *make_edge_case_rows()])
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    schema, tracked_docs, dropped_ids_by_stage = docs_df.schema, dict(rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.schema == schema
        retained_docs = {
            row.doc_id: row for row in docs_df.collect() if row.doc_id in tracked_docs
        }
        dropped_ids_by_stage.append(tracked_docs.keys() - retained_docs.keys())
        tracked_docs = retained_docs
    assert dropped_ids_by_stage == [
        dict(LOW_QUALITY_DOCS).keys(),
        {100, 101},
        {102},
        set(),
    ]

    masked_text = PII_DOC[1].replace("ann@example.com", "[EMAIL]")
    assert {doc_id: row.text for doc_id, row in tracked_docs.items()} == {
        **dict(CLEAN_DOCS),
        103: masked_text,
    }
    assert tracked_docs[103].n_chars == len(masked_text)
    tokenized_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir).collect()
    assert len(tokenized_rows) == docs_df.count() and all(
        row.n_tokens == len(row.ids) for row in tokenized_rows
    )


@pytest.mark.parametrize("rows", [[], CLEAN_DOCS], ids=["empty", "clean"])
def test_run_returns_one_row_per_clean_document(spark, tmp_path, rows):
    tokenized_df = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, rows))
    assert sorted(row.doc_id for row in tokenized_df.collect()) == [
        doc_id for doc_id, _ in rows
    ]
