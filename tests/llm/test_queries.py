"""End-to-end tests for the built-in corpus queries against SQL and other independent references."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fraudlens.llm import queries, queries_sql
from tests.comparing import assert_same_rows
from tests.llm import samples


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{table_name}.parquet"))


def in_fold(ids: pd.Series, fold: int, n_folds: int) -> pd.Series:
    return ids.map(lambda id_: zlib.crc32(str(id_).encode()) % n_folds == fold)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    docs_pdf = read(data_dir, "documents")
    with duckdb.connect() as connection:
        connection.register("documents", docs_pdf)
        connection.register(
            "folds",
            docs_pdf[["doc_id"]].assign(held_out=in_fold(docs_pdf.doc_id, 2, 7)),
        )
        return pa.table(connection.sql(sql))


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    rows = [(doc_id, *row[1:]) for doc_id, row in enumerate(samples.edge_case_rows())]
    pq.write_table(samples.documents_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["corpus_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    "name", ["substring_dedup", "jaccard_components", "quality_verdicts"]
)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(getattr(queries_sql, name.upper()), data_dir)
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


def test_bpe_round_trip_digests_match_reference_tokenizer(
    spark, corpus_dir, library_tokenizer
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, token_ids)), library_tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    docs_pdf = read(corpus_dir, "documents")
    result = queries.bpe_round_trip(spark, corpus_dir).collect()
    assert sorted(result) == sorted(
        map(build_expected_row, docs_pdf.doc_id, docs_pdf.text)
    )


def test_language_model_scores(spark, corpus_dir):
    actual = queries.lm_scores(spark, corpus_dir).toArrow()
    expected = run_sql(queries_sql.WORD_COUNT_SCORES, corpus_dir)
    assert_same_rows(actual.select(expected.column_names), expected)

    held_out_pdf = (
        actual.to_pandas().merge(read(corpus_dir, "labels")).query("held_out")
    )
    per_token_scores = (
        (held_out_pdf.score / held_out_pdf.n_tokens)
        .groupby(held_out_pdf.quality)
        .median()
    )
    assert per_token_scores[0] < per_token_scores[1] - 1


def test_source_mix_meets_targets_within_tolerance(spark, corpus_dir):
    by_source = queries.source_mix(spark, corpus_dir).toPandas().groupby("source")
    errors = (by_source.taken.sum() - by_source.target.first()).abs()
    assert (errors <= by_source["size"].max() / 2 + 0.5).all()
    assert by_source.target.first().sum() == pytest.approx(
        1.5 * by_source["size"].sum().sum()
    )


def test_returns_five_neighbours_for_every_fiftieth_embedding(spark, corpus_dir):
    neighbours_pdf = queries.nearest_neighbours(spark, corpus_dir).toPandas()
    vec_ids = read(corpus_dir, "embeddings").vec_id
    ranks = neighbours_pdf.groupby("query_id")["rank"].apply(sorted).to_dict()
    assert ranks == dict.fromkeys(vec_ids[vec_ids % 50 == 0], [1, 2, 3, 4, 5])


def test_sharding_preserves_all_documents(spark, corpus_dir):
    actual = queries.sharded_documents(spark, corpus_dir).toArrow()
    assert set(actual["shard"].to_pylist()) == set(range(64))
    expected = pq.read_table(Path(corpus_dir, "documents.parquet"))
    assert_same_rows(actual.drop_columns("shard"), expected)


def test_toxicity_predictions_on_held_out_documents(spark, corpus_dir):
    scores_pdf = queries.toxicity_scores(spark, corpus_dir).drop("offending").toPandas()
    assert scores_pdf.held_out.equals(in_fold(scores_pdf.doc_id, 1, 3))
    predictions_by_label = (
        scores_pdf.merge(read(corpus_dir, "labels"))
        .query("held_out")
        .groupby("toxic")
        .predicted
    )
    assert (
        predictions_by_label.mean()[1] >= 0.75
        and predictions_by_label.mean()[0] <= 0.03
    )
