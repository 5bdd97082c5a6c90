"""Tests for the toxicity model trained on document-level labels. All toxic terms are synthetic."""

import math

import pytest

from fraudlens.llm.toxicity import ToxicitySettings, score_toxicity, train_toxicity
from fraudlens.runtime import create_small_df
from tests.llm import samples
from tests.llm.samples import documents, generate_text


def labels(spark, rows):
    return create_small_df(spark, list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    def build_text(doc_id: int) -> str:
        sentences = [generate_text((doc_id, i), 8) for i in range(2 + doc_id % 9)]
        if doc_id % 4 == 0:
            sentences[1] += (
                " blorp" if doc_id % 8 else f" zunk{generate_text(doc_id, 1)}"
            )
        return ". ".join(sentences)

    docs_df = documents(spark, [(doc_id, build_text(doc_id)) for doc_id in range(400)])
    labels_df = labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)])
    return train_toxicity(docs_df, labels_df, ToxicitySettings(max_documents=300))


def test_locates_toxic_sentences_without_sentence_labels(spark, model):
    text = (
        f"Café 😀 first. You «BLORP», you!  {generate_text('new', 9000)}\nSuch zunkness"
    )
    docs_df = documents(spark, [(1, text), (2, generate_text("clean", 500))])
    toxic, clean = sorted(score_toxicity(docs_df, model).collect())
    assert toxic.score > 0.9 and clean.score < 0.1 and clean.offending == []
    assert [span.sentence for span in toxic.offending] == [
        "You «BLORP», you!",
        "Such zunkness",
    ]
    assert all(text[span.start : span.end] == span.sentence for span in toxic.offending)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    docs_df = documents(spark, [(1, "One. Two? 3.5 zun\nFour")])
    (row,) = score_toxicity(docs_df, model, report_from=0).collect()
    assert len(row.offending) == 4
    assert row.score == pytest.approx(
        1 - math.prod(1 - span.score for span in row.offending)
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs_df = samples.with_conflicting_columns(
        documents(spark, samples.edge_case_rows())
    )
    label_rows = [
        (1, 1),
        (2, 0),
        (4, None),
        (5, 7),
        (6, 0),
        (8, 1),
        (8, 0),
        (None, 1),
        (99, 1),
    ]
    model = train_toxicity(
        docs_df, samples.with_conflicting_columns(labels(spark, label_rows))
    )
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == len(samples.edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.score for row in rows if row.doc_id in (1, 2, 3)} == {0}
    samples.assert_extra_columns_preserved(rows, "Score")


def test_handles_empty_inputs(spark):
    model = train_toxicity(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, "Any text")]), model).first().score < 0.01
    )
