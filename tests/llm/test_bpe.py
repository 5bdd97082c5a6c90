"""Test BPE encoding and decoding against the tokenizers library."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlens.llm.bpe import decode, encode, load_tokenizer
from fraudlens.llm.merge_tree import MergeRules
from fraudlens.runtime import create_small_df
from tests.comparing import get_physical_plan
from tests.llm import samples

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'S",
    "'ll",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "<|endoftext|>",
    "<|",
    "aa",
    "12",
]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_matches_library_and_round_trips(tokenizer, library_tokenizer, texts):
    ids = tokenizer.encode(pa.array(texts))
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ids.to_pylist() == [encoding.ids for encoding in expected]
    assert tokenizer.decode(ids) == texts


def test_encode_handles_recent_unicode_characters(tokenizer, library_tokenizer):
    text = "".join(
        f"{chr(codepoint)}'s "
        for codepoint in [*range(0xA7C0, 0xA7FF), 0x323B0, 0x11DE0]
    )
    expected = library_tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenizer.encode(pa.array([text])).to_pylist() == [expected]


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    merges = MergeRules(np.array([[1, 2, 5], [0, 0, 3], [0, 1, 4], [3, 0, 6]]))
    merged = merges.apply(
        np.array([0, 3, 6, 6, 11]), np.array([0, 1, 2, 0, 0, 0, *[0] * 5])
    )
    assert merged.to_pylist() == [[0, 5], [6], [], [3, 6]]


def test_encode_handles_edge_cases_and_conflicting_columns(
    spark, tokenizer, library_tokenizer
):
    docs = samples.with_conflicting_columns(
        samples.documents(spark, samples.edge_case_rows())
    )
    result = encode(docs, tokenizer, round_trip=True)
    assert "Exchange" not in get_physical_plan(result)
    rows = result.collect()
    assert len(rows) == len(samples.edge_case_rows())
    for row in rows:
        text = row.text or ""
        assert (
            row.token_ids
            == library_tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert row.decoded == text
    samples.assert_extra_columns_preserved(rows, "token_ids")


def test_decode_handles_invalid_ids_and_partial_characters(
    spark, tokenizer, library_tokenizer
):
    partial_char_ids = library_tokenizer.encode("😀").ids[:1]
    id_lists = [None, [], [64, None, -1, 99_999, 50_256], partial_char_ids]
    df = create_small_df(spark, [(ids,) for ids in id_lists], "token_ids array<int>")
    texts = [row.decoded for row in decode(df, tokenizer).collect()]
    assert texts == [
        "",
        "",
        "a<|endoftext|>",
        library_tokenizer.decode(partial_char_ids),
    ]


def test_encode_and_decode_handle_empty_input(spark, tokenizer):
    assert (
        decode(encode(samples.documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
