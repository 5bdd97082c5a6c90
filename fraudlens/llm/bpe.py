"""Byte-level BPE encoding and decoding of text columns. Neither operation requires a shuffle."""

import json
import os
import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from fraudlens.llm import arrays
from fraudlens.llm.frames import apply_kernel, sanitise_utf8, with_struct_fields
from fraudlens.llm.merge_tree import MergeRules

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Merges run once per distinct pre-token in a slice, so larger slices reduce duplicate work.
ENCODING_SLICE_BYTES = 4 * 2**20

# Byte-level BPE pre-tokens: contractions, letters, numbers, other symbols and whitespace.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def build_alternation_pattern(strings: Iterable[str]) -> str:
    """Build a regex that matches any of `strings`, preferring the longest match."""
    return "|".join(map(regex.escape, sorted(strings, key=len, reverse=True))) or "(?!)"


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer built by `load_tokenizer`. `spellings` maps token ids to bytes."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: MergeRules
    special_ids: Mapping[str, int]
    too_recent: str

    def __len__(self) -> int:
        return len(self.spellings)

    def with_special_tokens(self, tokens: Iterable[str]) -> "Tokenizer":
        """Return a copy of this tokenizer with `tokens` registered as special tokens."""
        new_tokens = [
            token for token in dict.fromkeys(tokens) if token not in self.special_ids
        ]
        new_ids = {
            token: token_id for token_id, token in enumerate(new_tokens, len(self))
        }
        token_bytes = pa.concat_arrays(
            [self.spellings, pa.array(new_tokens, pa.binary())]
        )
        return replace(
            self, spellings=token_bytes, special_ids={**self.special_ids, **new_ids}
        )

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        """Split each text on special tokens, then into pre-tokens, which merges never cross."""
        char_classes = {"L": r"\p{L}", "N": r"\p{N}"}
        if pc.any(pc.match_substring_regex(texts, self.too_recent)).as_py():
            char_classes = {
                name: f"[{chars}--{self.too_recent}]"
                for name, chars in char_classes.items()
            }
        find_pretokens = regex.compile(
            _PRETOKENIZE_PATTERN.format(**char_classes), regex.V1
        ).findall
        split_on_special = regex.compile(
            f"({build_alternation_pattern(self.special_ids)})"
        ).split

        def pretokenize(text: str) -> list[str]:
            pretokens = []
            for i, segment in enumerate(split_on_special(text)):
                pretokens += (
                    [segment] if i % 2 else find_pretokens(segment, concurrent=False)
                )
            return pretokens

        return pa.array(
            list(map(pretokenize, texts.to_pylist())), pa.list_(pa.large_string())
        )

    def merge(self, pretokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each pre-token, without further splitting, and return its token ids."""
        offsets, data = arrays.get_string_buffers(pretokens)
        return self.merges.apply(offsets, self.byte_ids[data])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special token strings map to their special ids."""
        pretokens = self._pieces(texts)
        distinct = pretokens.values.dictionary_encode()
        special_ids = pa.array(
            [[token_id] for token_id in self.special_ids.values()], pa.list_(pa.int32())
        )
        id_lookup = pa.concat_arrays([special_ids, self.merge(distinct.dictionary)])
        special_tokens = pa.array(list(self.special_ids), pa.large_string())
        merged_indices = pa.array(np.arange(len(special_ids), len(id_lookup)))
        lookup_indices = pc.coalesce(
            pc.index_in(distinct.dictionary, special_tokens), merged_indices
        )
        ids = id_lookup.take(lookup_indices.take(distinct.indices))
        return arrays.list_array(
            arrays.list_offsets(ids)[pretokens.offsets], ids.flatten()
        )

    def byte_offsets(self, ids: pa.Array) -> np.ndarray:
        """Return the UTF-8 start offset of each token, followed by the end offset of the last."""
        return arrays.lengths_to_offsets(
            pc.binary_length(self.spellings).take(ids).to_numpy()
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self)))
        token_bytes = self.spellings.take(
            pc.if_else(in_vocab, flat_ids, None)
        ).fill_null(b"")
        texts = pc.binary_join(
            arrays.list_array(arrays.list_offsets(ids), token_bytes), b""
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary file characters to bytes. Non-printable bytes use code points above U+00FF."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | dict(
        zip(map(chr, range(256, 512)), non_printable)
    )


@cache
def _unsupported_unicode_class() -> str:
    """Build a character class of the letters and digits recognised by `regex` but not `tokenizers`."""
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alphanumeric = regex.findall(r"[\p{L}\p{N}]", all_chars)
    unassigned = [char for char in alphanumeric if unicodedata.category(char) == "Cn"]
    pretokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    unsupported = np.zeros(0x110000, bool)
    unsupported[
        [
            0x10FFFF,
            *(ord(char) for char in unassigned if len(pretokenize(f"!{char}")) == 1),
        ]
    ] = True
    return f"[{''.join(f'{chr(a)}-{chr(b - 1)}' for a, b in zip(*arrays.find_true_runs(unsupported)))}]"


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a local `tokenizers` JSON file, by default in `$TOKENIZER_DIR`.

    Only the driver reads the file; the vocabulary is shipped to executors in the task closure.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    spec = json.loads(Path(path).read_bytes())
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, _UNSUPPORTED_OPTIONS),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    vocab = model["vocab"]
    char_to_byte = _unicode_to_bytes()
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    id_to_bytes = {token_id: token.encode() for token, token_id in special_ids.items()}
    id_to_bytes |= {
        i: bytes(map(char_to_byte.get, token))
        for token, i in vocab.items()
        if i not in id_to_bytes
    }
    merge_pairs = [
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    ]
    rules = np.array(
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs], np.int64
    )
    return Tokenizer(
        spellings=pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        ),
        byte_ids=np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        merges=MergeRules(rules.reshape(-1, 3)),
        special_ids=special_ids,
        too_recent=_unsupported_unicode_class(),
    )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    round_trip: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add a `token_ids` column matching the `tokenizers` library, without truncation or padding.

    `round_trip` also adds the `decoded` column in the same pass. Existing columns with these names
    are overwritten. Null text is treated as empty and yields no ids; invalid UTF-8 is treated as
    U+FFFD. Rows are encoded independently, so duplicate rows get identical ids and empty input
    produces empty output.
    """

    def encode_batch(texts: pa.Array) -> dict:
        ids = tokenizer.encode(texts)
        return {"token_ids": ids} | (
            {"decoded": tokenizer.decode(ids)} if round_trip else {}
        )

    schema_ddl = "token_ids array<int>" + (", decoded string" if round_trip else "")
    result = apply_kernel(
        encode_batch, schema_ddl, sanitise_utf8(text_col), size=ENCODING_SLICE_BYTES
    )
    return with_struct_fields(docs, result)


def decode(
    df: DataFrame, tokenizer: Tokenizer, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids, including special tokens, into a `decoded` column.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD.
    """

    def decode_batch(ids: pa.ListArray) -> dict:
        return {"decoded": tokenizer.decode(ids)}

    return with_struct_fields(
        df, apply_kernel(decode_batch, "decoded string", F.col(ids_col))
    )
