"""Tests for the quality rules against hand-computed results."""

from pyspark.sql import functions as F

from fraudlens.llm.line_quality import QualityRules, evaluate_quality
from tests.comparing import get_physical_plan
from tests.llm import samples
from tests.llm.samples import documents, generate_text


def collect_quality_results(spark, rows: list[tuple], **options) -> dict:
    return {
        row.doc_id: row
        for row in evaluate_quality(documents(spark, rows), **options).collect()
    }


def test_computes_quality_metrics(spark):
    passage = generate_text("run", 9)
    text = f"{passage} # a|b\nsame line\n \n \nsame line\nSame line\n{passage}\x0b😀"
    row = collect_quality_results(spark, [(1, text)])[1]
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
        27,
        2,
        1,
        18,
    )
    assert row.word_chars == sum(map(len, samples.words(text)))
    assert row.base_failed and not row.kept


def test_base_rules_at_threshold_boundaries(spark):
    def build_repetitive_text(n_filler: int) -> str:
        return f"{generate_text('run', 15)} {generate_text(n_filler, n_filler)} {generate_text('run', 15)}"

    texts = [
        generate_text(1, 19),
        generate_text(2, 20),
        build_repetitive_text(69),
        build_repetitive_text(70),
    ]
    result = collect_quality_results(spark, list(enumerate(texts)))
    assert [result[doc_id].kept for doc_id in range(4)] == [False, True, False, True]


def test_removes_host_boilerplate_and_rejects_mostly_boilerplate_documents(spark):
    menu = generate_text("menu", 25)
    rows = [
        (n, f"{menu}\n{generate_text(n, 30)}\n\nPAGE  {n * 7} ", "site")
        for n in range(5)
    ]
    rows += [(5, f"{menu.upper()}\n{generate_text(5, 22)}\npage 1", "site")]
    rows += [(n, f"{menu}\n{generate_text(n, 30)}", "only five") for n in range(10, 15)]
    rows += [(n, generate_text("copied", 30), "copies") for n in range(20, 30)]
    result = collect_quality_results(spark, rows)
    assert result[0].text == f"{generate_text(0, 30)}\n"
    assert (result[0].n_boilerplate_lines, result[0].n_boilerplate_words) == (2, 27)
    assert [doc_id for doc_id, row in result.items() if not row.kept] == [5]
    assert all(result[doc_id].text == text for doc_id, text, _ in rows[6:])


def test_boilerplate_must_exceed_max_line_percent_per_host(spark):
    rows = [
        (n, generate_text(n, 30) + "\nfooter" * (n < 6), f"http://site.test/{n}")
        for n in range(12)
    ]
    host = F.parse_url("source", F.lit("HOST"))
    for percent, expected_removed in ((49, 1), (50, 0)):
        result = collect_quality_results(
            spark, rows, rules=QualityRules(max_line_percent=percent), host=host
        )
        assert result[0].n_boilerplate_lines == expected_removed


def test_handles_edge_cases_and_conflicting_columns_without_broadcast(
    spark, no_broadcast
):
    result_df = evaluate_quality(
        samples.with_conflicting_columns(documents(spark, samples.edge_case_rows()))
    )
    assert not any(
        keyword in get_physical_plan(result_df) for keyword in ("Python", "Arrow")
    )
    rows = result_df.collect()
    assert len(rows) == len(samples.edge_case_rows())
    assert all(
        row.kept == (len(samples.words(row.text)) == row.n_words >= 20) for row in rows
    )
    assert [row.text for row in rows if row.doc_id == 1] == [None]
    samples.assert_extra_columns_preserved(rows, "n_words", "kept")


def test_handles_empty_input(spark):
    assert collect_quality_results(spark, []) == {}
