"""Tests for source mixing against hand-computed targets and a sort-by-hash reference."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fraudlens.functions.numeric import deterministic_random_bits
from fraudlens.llm.mixing import plan_mix, replicate_rows
from tests.comparing import get_physical_plan
from tests.llm import samples
from tests.llm.samples import documents


def test_redistributes_budget_above_epoch_cap(spark):
    # The budget is 150% of 1,000 words. 'B' hits its cap at 200, then 'b' at 400;
    # 'a' and the null source split the remaining 900 in a 1:3 ratio.
    doc_counts = {"B": 10, "a": 30, "b": 20, None: 40}
    rows = [
        (n, "w " * 10, source)
        for n, source in enumerate(Counter(doc_counts).elements())
    ]
    mix_df = plan_mix(documents(spark, rows), (3, 1, 2), budget_share=1.5, max_epochs=2)
    totals = mix_df.groupBy("source", "source_size", "target").sum("taken").collect()
    assert {row.source: row[1:] for row in totals} == {
        "B": (100, 200, 200),
        "a": (300, 225, 230),
        "b": (200, 400, 400),
        None: (400, 675, 680),
    }
    assert replicate_rows(mix_df).count() == 151
    assert not any(
        keyword in get_physical_plan(mix_df) for keyword in ("Sort", "Python", "Arrow")
    )


def test_refined_thresholds_match_hash_sort_and_yield_nested_samples(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(1 + id % 7)) AS text",
        "if(id < 10, 'x', 'hot') AS source",
    )
    sort_key = deterministic_random_bits(F.xxhash64("doc_id", "text"), 0, 60)
    sampled_ids = []
    for budget_share in (0.3, 0.6):
        mix_pdf = (
            plan_mix(docs_df, {"hot": 1}, budget_share).orderBy(sort_key).toPandas()
        )
        hot_pdf = mix_pdf[mix_pdf.source == "hot"]
        errors = [
            abs(n_words - hot_pdf.target.iloc[0])
            for n_words in accumulate(hot_pdf["size"], initial=0)
        ]
        assert (
            hot_pdf.copies.is_monotonic_decreasing
            and mix_pdf.copies.sum() == hot_pdf.copies.sum()
        )
        assert errors[hot_pdf.copies.sum()] <= min(errors) + 1
        sampled_ids.append(set(hot_pdf.doc_id[hot_pdf.copies > 0]))
    assert sampled_ids[0] < sampled_ids[1]


def test_handles_edge_cases_and_conflicting_columns_without_broadcast(
    spark, no_broadcast
):
    rows = samples.edge_case_rows()
    result = plan_mix(
        samples.with_conflicting_columns(documents(spark, rows)), (3, 1, 2), 1.5, 2
    ).collect()
    expected = Counter(
        (doc_id, source, len(samples.words(text))) for doc_id, text, source in rows
    )
    assert Counter((row.doc_id, row.source, row.size) for row in result) == expected
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in result
    )
    targets = {row.source: row.target for row in result}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in result))
    samples.assert_extra_columns_preserved(result, "size", "copies")


def test_handles_empty_input(spark):
    assert replicate_rows(plan_mix(documents(spark, []), (3, 1, 2))).collect() == []
