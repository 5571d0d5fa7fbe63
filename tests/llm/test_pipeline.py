"""Tests for the corpus pipeline. All documents and credentials are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from rollgap.runtime import materialize
from tests.llm.corpus import (
    row_counts,
    base_quality_counts,
    components,
    replace_words,
    make_df,
    find_known_secrets,
    edge_case_documents,
    random_text,
)
from tests.llm.test_bpe import reference_token_ids

BENCHMARK_ITEM = random_text("item", 20)


def make_documents_df(spark, rows):
    return make_df(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "'web' AS source", "bigint(length(text)) n_chars"
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    spark.range(100, 160).selectExpr(
        "id AS doc_id", "int(id % 2) AS quality"
    ).write.parquet(f"{data_dir}/labels.parquet")
    spark.range(1).selectExpr(
        "id AS item_id", f"'{BENCHMARK_ITEM}' AS text"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, folder, either_join):
    labelled_rows = [
        (n, random_text(n, 50) if n % 2 else random_text(n, 50).upper())
        for n in range(100, 160)
    ]
    original = random_text("original", 200)
    contaminated = f"{random_text(5, 30)} {replace_words(BENCHMARK_ITEM, 9)}"
    dropped_rows = [
        (1, original.upper()),
        (3, original),
        (4, replace_words(original, 90)),
        (5, contaminated),
    ]
    rows = [
        *labelled_rows,
        *dropped_rows,
        (2, original),
        (6, f"{random_text(6, 30)} password=hunter22"),
        (7, "short"),
        (8, None),
    ]
    make_documents_df(spark, rows).write.parquet(
        f"{folder}/documents.parquet", mode="overwrite"
    )

    expected_rows = [
        (2, original),
        (6, f"{random_text(6, 30)} password=<SECRET>"),
        *labelled_rows[1::2],
    ]
    actual = row_counts(
        corpus_pipeline.run(spark, folder), "doc_id", "text", "n_chars", "n_tokens"
    )
    assert actual == Counter(
        (doc_id, text, len(text), len(reference_token_ids(text)))
        for doc_id, text in expected_rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    input_ids = Counter(doc_id for doc_id, _ in edge_case_documents())
    dropped_ids_by_stage = {
        "quality_rules": [9000, 9001, 9002, 9003, 9004, 9006, 9007],
        "near_duplicates": [9020],
    }
    docs_df = materialize(make_documents_df(spark, edge_case_documents()))
    result_df = stage(spark, docs_df, folder)
    assert Counter(
        row.doc_id for row in materialize(result_df).collect()
    ) == input_ids - Counter(dropped_ids_by_stage.get(name, []))
    assert name == "bpe_encoding" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), folder).collect() == []


def test_sample_data_is_deduplicated_filtered_redacted_and_tokenized(spark, test_data):
    data_dir = test_data / ("odd" if (test_data / "odd").exists() else "sf0.01")
    input_texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result_rows = corpus_pipeline.run(spark, str(data_dir)).collect()
    original_rows = [(row.doc_id, input_texts[row.doc_id]) for row in result_rows]
    assert (
        0.6 * len(input_texts)
        < len(result_rows)
        == len({component for *_, component in components(original_rows, 5, 0.8)})
    )
    for row in result_rows:
        assert base_quality_counts(input_texts[row.doc_id])[
            0
        ] >= 20 and not find_known_secrets(row.text)
        assert row.n_tokens == len(reference_token_ids(row.text))
