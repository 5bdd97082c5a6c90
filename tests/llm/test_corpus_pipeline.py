"""Tests for the corpus pipeline, per stage and end to end."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import samples
from tests.llm.samples import documents, replace_words, generate_text


def run(spark, data_dir, rows: list[tuple]) -> list:
    pq.write_table(samples.documents_table(rows), data_dir / "documents.parquet")
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_pipeline_applies_every_stage(spark, tmp_path, library_tokenizer):
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(20)}
    rows = [
        (doc_id, f"{clean_texts[doc_id]}\nAll rights reserved") for doc_id in range(18)
    ]
    rows += [
        (doc_id, f"{generate_text('passage', 60)} {clean_texts[doc_id]}")
        for doc_id in (18, 19)
    ]
    rows += [
        (30, "too short"),
        (31, "again " * 50),
        (32, clean_texts[0]),
        (33, replace_words(clean_texts[1], 0, 1)),
    ]
    result = run(spark, tmp_path, rows)
    assert {
        row.doc_id: library_tokenizer.decode(row.token_ids) for row in result
    } == clean_texts
    assert sorted(Counter(row.doc_id for row in result).values()) == [1] * 10 + [2] * 10
    assert all(
        row.decodes_back and row.n_tokens == len(row.token_ids) for row in result
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_conflicting_columns(spark, name, stage):
    docs_df = documents(spark, samples.edge_case_rows())
    result_df = stage(spark, samples.with_conflicting_columns(docs_df), "")
    assert {6, 7, 9, None} <= {row.doc_id for row in result_df.collect()}
    assert result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]


def test_handles_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, []) == []
