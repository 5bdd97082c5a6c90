"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.runtime import create_small_df

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "n_words",
        "Score",
        "size",
        "kept",
        "shard",
        "token_ids",
        "component_id",
        "copies",
        "count",
    ),
    *(
        "node",
        "id",
        "start",
        "line",
        "draw",
        "row_hash",
        "_row_hash",
        "_fields",
        "_repeats",
    ),
    *(
        "_text",
        "_text_key",
        "_row_key",
        "_mark",
        "_plan",
        "_source_key",
        "_slot",
        "_row",
        "a.b",
    ),
    *("_scores", "_measures", "_boilerplate", "_salt", "_pieces"),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate `num_words` random words, reproducible per seed and distinct across seeds."""
    rng = random.Random(str(seed))
    word_chars = (
        rng.choices("abcdefghié", k=rng.randint(2, 11)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, empty/long texts and duplicate IDs/rows."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\x0b\x0c\r", None),
        (4, "one", ""),
        (5, "ONE", "b"),
        (6, generate_text("long", 30_000), "b"),
        (7, "z" * 3000 + "   \x00 😀 " + generate_text("after", 30), "a"),
        (8, generate_text("twice", 50), "a"),
        (8, generate_text("twice", 50), "a"),
        (9, generate_text("same id", 40), None),
        (9, generate_text("other text", 40), "b"),
        (None, generate_text("no id", 45), "a"),
        (None, generate_text("no id either", 45), "a"),
        (None, None, None),
    ]


def documents_table(rows: list[tuple]) -> pa.Table:
    """Build a table with the `DOCUMENTS` schema from (doc_id, text[, source]) tuples."""
    records = [
        (id_, text, None, *(rest or ["a"]), len(text or ""))
        for id_, text, *rest in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in records], DOCUMENTS
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    ddl = "doc_id long, text string, lang string, source string, n_chars long"
    return create_small_df(
        spark, [tuple(r.values()) for r in documents_table(rows).to_pylist()], ddl
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def assert_extra_columns_preserved(rows: list, *overwritten: str) -> None:
    """Assert unique column names and unchanged conflicting columns, except for `overwritten`."""
    assert len({name.lower() for name in rows[0].__fields__}) == len(rows[0])
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    } == {"extra"}
