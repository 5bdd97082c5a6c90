"""Format conversations for fine-tuning, with a loss mask that is aligned by offsets.

A conversation is rendered whole and encoded once. Binary searches of the turns' spans in the
tokens' offsets then tell which tokens belong to which turn.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudlens.llm import arrays
from fraudlens.llm.bpe import Tokenizer, build_alternation_pattern
from fraudlens.llm.frames import apply_kernel, sanitise_utf8, with_struct_fields

# Control strings of other common templates.
SPECIAL_TOKENS = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>")

_TURN_BATCH_SIZE = 4096


class ChatTemplate:
    """A turn is `turn_start`, the role, `text_start`, the text and `turn_end`; markers are tokens.

    Within roles and texts, backslashes are doubled, and a backslash is put after the first letter
    of each marker, special token and `reserved` string. So no content can pose as structure.
    The loss covers the texts of `learnt_roles`, and with `learn_turn_end` also their end markers.
    The attribute `tokenizer` has the markers added, and decodes the formatted ids.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        *,
        turn_start: str = "<|turn|>",
        text_start: str = "<|text|>",
        turn_end: str = "<|end|>",
        reserved: Sequence[str] = SPECIAL_TOKENS,
        learnt_roles: Sequence[str] = ("assistant",),
        learn_turn_end: bool = False,
    ):
        self.turn_start, self.text_start, self.turn_end = markers = (
            turn_start,
            text_start,
            turn_end,
        )
        self.learnt_roles = learnt_roles
        self.learn_turn_end = learn_turn_end
        self.tokenizer = tokenizer.with_special_tokens(markers)
        controls = [*self.tokenizer.special_ids, *reserved]
        if len(set(markers)) < 3 or any(
            len(each) < 2 or "\\" in each for each in controls
        ):
            raise ValueError(
                "Markers must differ; control strings need 2 letters and no backslash"
            )
        self._to_escape = regex.compile(
            rf"(?s)\\|(?={build_alternation_pattern(controls)})."
        )

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return regex.sub(r"(?s)\\(.)", r"\1", text) if "\\" in text else text

    def parse(self, formatted: str) -> list[dict[str, str]]:
        """The roles and texts that `formatted` was rendered from."""
        turns = [
            turn.removesuffix(self.turn_end)
            for turn in formatted.split(self.turn_start)[1:]
        ]
        parts = [map(self.unescape, turn.split(self.text_start)) for turn in turns]
        return [{"role": role, "text": text} for role, text in parts]


def _format_batch(template: ChatTemplate, conversations: pa.ListArray) -> dict:
    turns = conversations.flatten()
    first_turns = arrays.list_offsets(conversations)
    roles = turns.field("role").to_pylist()
    texts = turns.field("text").to_pylist()
    heads = [
        template.turn_start + template.escape(role) + template.text_start
        for role in roles
    ]
    parts = [
        (head, template.escape(text), template.turn_end)
        for head, text in zip(heads, texts)
    ]
    edges, data = arrays.get_string_buffers(pa.array(chain(*parts), pa.large_string()))
    formatted = arrays.binary_array(edges[3 * first_turns], data).cast(
        pa.large_string()
    )

    ids = template.tokenizer.encode(formatted)
    first_tokens = arrays.list_offsets(ids)
    tokens = np.searchsorted(template.tokenizer.byte_offsets(ids.flatten()), edges)
    start = tokens[1::3]
    end = tokens[2::3]
    after_marker = tokens[3::3]
    learnt = np.array([role in template.learnt_roles for role in roles])
    learnt_end = after_marker if template.learn_turn_end else end
    mask = arrays.spans_to_mask(first_tokens[-1], start[learnt], learnt_end[learnt])

    base = np.repeat(first_tokens[:-1], np.diff(first_turns))
    spans = arrays.struct_array(
        role=turns.field("role"), start=start - base, end=end - base
    )
    return {
        "formatted": formatted,
        "token_ids": ids,
        "loss_mask": arrays.list_array(first_tokens, mask),
        "turn_spans": arrays.list_array(first_turns, spans),
    }


def format_conversations(
    turns: DataFrame, template: ChatTemplate, *, turns_per_part: int = 4096
) -> DataFrame:
    """Render and encode the rows (`conv_id`, `turn`, `role`, `text`) of each conversation.

    Returns `conv_id`, `part`, the `formatted` text, its `token_ids`, their `loss_mask`, and the
    tokens of each turn's text as `turn_spans`. Other columns are ignored. A conversation is one
    row, with part 0, unless its turn numbers reach `turns_per_part`. It then continues in further
    rows, which different tasks make and which joined together equal the whole. Nothing is cut off.

    Null roles and texts count as empty. Rows go by turn, null first, and ties by role and text;
    repeated rows all stay. Rows with a null id form one conversation. No rows give no rows.
    """
    part = F.expr(f"greatest(turn, 0) DIV {turns_per_part:d}").alias("part")
    content = [sanitise_utf8(name).alias(name) for name in ("role", "text")]
    in_order = F.sort_array(F.collect_list(F.struct("turn", *content)))
    conversations = turns.groupBy("conv_id", part).agg(in_order.alias("turns"))
    fields = (
        "formatted string, token_ids array<int>, loss_mask array<boolean>, "
        "turn_spans array<struct<role: string, start: int, end: int>>"
    )
    result = apply_kernel(
        partial(_format_batch, template), fields, F.col("turns"), size=_TURN_BATCH_SIZE
    )
    return with_struct_fields(conversations, result).drop("turns")


def _decode_batch(
    template: ChatTemplate, ids: pa.ListArray, masks: pa.ListArray
) -> dict:
    mask = masks.flatten().to_numpy(zero_copy_only=False)
    offsets = arrays.lengths_to_offsets(mask)[arrays.list_offsets(masks)]
    learnt = template.tokenizer.decode(
        arrays.list_array(offsets, ids.flatten().filter(mask))
    )
    whole = template.tokenizer.decode(ids)
    return {
        "turns": list(map(template.parse, whole)),
        "loss_text": list(map(template.unescape, learnt)),
        "formatted_chars": list(map(len, whole)),
    }


def decode_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add what the ids and the mask alone say: `turns`, `loss_text` and `formatted_chars`."""
    turns = "turns array<struct<role: string, text: string>>"
    fields = f"{turns}, loss_text string, formatted_chars long"
    found = apply_kernel(
        partial(_decode_batch, template), fields, F.col("token_ids"), F.col("loss_mask")
    )
    return with_struct_fields(formatted, found)


def _audit_conversation(conv_id: object, parts: Iterator[dict]) -> dict:
    transcript = hashlib.sha256()
    loss = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        transcript.update(
            "".join(f"{t['role']}\n{t['text']}\n" for t in part["turns"]).encode()
        )
        loss.update(part["loss_text"].encode())
        counts["n_turns"] += len(part["turns"])
        counts["loss_chars"] += len(part["loss_text"])
        counts["formatted_chars"] += part["formatted_chars"]
    digests = {"turns_sha256": transcript.hexdigest(), "loss_sha256": loss.hexdigest()}
    return {"conv_id": conv_id} | counts | digests


def audit_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Counts and digests of each conversation as read back, to hold against its source.

    `turns_sha256` digests each turn's role and text, both followed by a line break, and
    `loss_sha256` the text under the mask. The parts of a conversation are streamed, never gathered.
    """
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string"
    results = StructType.fromDDL(f"{fields}, formatted_chars long")
    struct = StructType([formatted.schema["conv_id"], *results])
    schema = to_arrow_schema(struct)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row.as_py() for batch in batches for row in batch.to_struct_array())
        audits = (
            _audit_conversation(*each) for each in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(audits, _TURN_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    found = decode_conversations(formatted, template)
    parts = found.select("conv_id", "part", "turns", "loss_text", "formatted_chars")
    in_order = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return in_order.mapInArrow(audit, struct)
