"""Conversation formatting for fine-tuning, with a loss mask over the assistant's tokens.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``, and each marker is one token.
Control tokens inside a role or text are escaped with a backslash after their first character, so
content cannot open or close a turn. Already escaped tokens get an additional backslash, which makes
the escaping reversible.
"""

import json
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.llm import byte_bpe, ragged, tasks
from policymart.llm.byte_bpe import ByteBpe
from policymart.llm.columns import null_to_empty
from policymart.operators import skew
from policymart.operators.frames import with_columns_once
from policymart.operators.ordering import Ordering, count_before, total

TURN_START, TEXT_START, TURN_END = MARKERS = (
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>",
)

# Control tokens from other common chat templates, which must also be escaped.
_FOREIGN_CONTROL_TOKENS = ("<s>", "</s>", "[INST]", "[/INST]")
_BACKSLASH = re.escape("\\")
_BLOCK_BYTES = 512 * 1024


class ChatTemplate:
    """Adds turn markers to the byte-level BPE in ``tokenizer_file`` and escapes control tokens."""

    def __init__(self, tokenizer_file: str | None = None) -> None:
        base_definition = byte_bpe.read_definition(tokenizer_file)
        self.definition = byte_bpe.with_special_tokens(base_definition, MARKERS)
        added_tokens = [
            token["content"] for token in json.loads(self.definition)["added_tokens"]
        ]
        self._controls = [
            text for text in (*added_tokens, *_FOREIGN_CONTROL_TOKENS) if len(text) > 1
        ]

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of each control token."""
        first_chars = "".join(sorted({re.escape(token[0]) for token in self._controls}))
        pattern = f"[{first_chars}]" + _control_lookaround(self._controls, passed="")
        return F.regexp_replace(text, pattern, "$0" + _BACKSLASH)

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        pattern = _BACKSLASH + _control_lookaround(self._controls, passed=_BACKSLASH)
        return F.regexp_replace(text, pattern, "")

    def read_turns(self, formatted: Column | str = "formatted") -> Column:
        """Parse a rendered conversation into an array of ``role`` and ``text`` structs."""

        def parse_turn(turn: Column) -> Column:
            role, text = (F.substring_index(turn, TEXT_START, side) for side in (1, -1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
        return F.transform(
            F.regexp_extract_all(formatted, F.lit(pattern), 1), parse_turn
        )

    def read_loss_texts(self) -> Column:
        """Extract the unescaped text of each loss mask span from a `format_conversations` row."""
        mask = F.col("loss_mask")
        formatted = F.col("formatted")

        def find_transitions_to(value: bool) -> Column:
            def offset_if_transition(start: Column, index: Column) -> Column:
                previous = F.coalesce(F.get(mask, index - 1), F.lit(False))
                return F.when((mask[index] == value) & (previous != value), start)

            return F.array_compact(F.transform("token_starts", offset_if_transition))

        def extract_span(start: Column, end: Column) -> Column:
            length = F.coalesce(end, F.length(formatted)) - start
            return self.unescape(F.substring(formatted, start + 1, length))

        return F.zip_with(
            find_transitions_to(True), find_transitions_to(False), extract_span
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    target_role: str = "assistant",
    learn_to_stop: bool = False,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render, tokenize and mask conversations from ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_parts`` and ``formatted``, plus the per-token arrays
    ``token_ids``, ``token_starts`` (in code points) and ``loss_mask``. The mask covers the text of
    ``target_role`` turns, and also their end markers if ``learn_to_stop`` is set.

    Each conversation produces one row unless it has more than ``turns_per_part`` turns. Longer ones
    are split into multiple rows across tasks, whose texts and tokens concatenate in ``part`` order.

    Turns are sorted by number with nulls last, breaking ties by role and text. Duplicate rows are
    kept as repeated turns. A null role or text is treated as empty, rows with a null ``conv_id``
    form one conversation, and other columns are ignored.
    """

    def render_header(turn: Column) -> Column:
        return F.concat(F.lit(TURN_START), turn["role"], F.lit(TEXT_START))

    def render_turn(turn: Column) -> Column:
        return F.concat(render_header(turn), turn["text"], F.lit(TURN_END))

    def compute_lengths(turn: Column) -> Column:
        target_length = F.length(turn["text"]) + (len(TURN_END) if learn_to_stop else 0)
        mask_length = F.when(
            turn["role"] == template.escape(F.lit(target_role)), target_length
        ).otherwise(0)
        return F.array(
            F.length(render_turn(turn)), F.length(render_header(turn)), mask_length
        )

    parts = _split_conversations(turns, template, turns_per_part).select(
        "conv_id",
        "part",
        "n_parts",
        F.array_join(F.transform("turns", render_turn), "").alias("formatted"),
        F.transform("turns", compute_lengths).alias("lengths"),
    )
    broadcast_definition = turns.sparkSession.sparkContext.broadcast(
        template.definition
    )
    encoded = tasks.map_blocks(
        turns,
        F.struct(F.col("formatted").cast("binary").alias("formatted"), "lengths"),
        lambda block: _encode_parts(byte_bpe.load(broadcast_definition.value), block),
        "token_ids array<int>, token_starts array<int>, loss_mask array<boolean>",
        _BLOCK_BYTES,
    )
    return with_columns_once(parts, {"encoded": encoded}).select(
        "conv_id", "part", "n_parts", "formatted", "encoded.*"
    )


def _split_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Split each conversation into arrays of at most ``turns_per_part`` escaped turns."""
    text_cols = ["role", "text"]
    cleaned = turns.select(
        "conv_id",
        "turn",
        *(F.make_valid_utf8(null_to_empty(name)).alias(name) for name in text_cols),
    )
    turn_order = [F.isnull("turn"), "turn"]
    # Range boundaries use only the turn number, which keeps text out of the sample.
    distribution = skew.estimate_key_distribution(
        cleaned, ["conv_id"], turn_order, row_id=["conv_id", "turn"]
    )
    indexed = Ordering(["conv_id"], [*turn_order, *text_cols], distribution).scan(
        cleaned, place=count_before(), n_turns=total(F.lit(1))
    )
    escaped = F.struct(
        "place", *(template.escape(F.col(name)).alias(name) for name in text_cols)
    )
    return indexed.groupBy(
        "conv_id",
        F.floor(F.col("place") / turns_per_part).alias("part"),
        F.ceil(F.col("n_turns") / turns_per_part).alias("n_parts"),
    ).agg(F.sort_array(F.collect_list(escaped)).alias("turns"))


def _control_lookaround(control_tokens: Iterable[str], passed: str) -> str:
    """Build a zero-width regex that matches after a control token's first character and ``passed``.

    Lookarounds are slow, so place this after a literal character that rules out most positions.
    """
    suffixes: dict[str, list[str]] = {}
    for token in control_tokens:
        suffixes.setdefault(re.escape(token[0]), []).append(re.escape(token[1:]))
    patterns = (
        rf"(?<={first}{passed})(?=\\*(?:{'|'.join(rest)}))"
        for first, rest in suffixes.items()
    )
    return f"(?:{'|'.join(patterns)})"


def _encode_parts(bpe: ByteBpe, parts: pa.Array) -> pa.Array:
    """Tokenize and mask a block of parts. Spans are block-relative, so one search masks them all."""
    encoded = [bpe.encode(text) for text in parts.field("formatted").to_pylist()]
    ids = np.concatenate(encoded)
    offsets = ragged.lengths_to_offsets([len(seq) for seq in encoded])
    token_starts, token_ends = bpe.spans(ids)

    turn_lengths, header_lengths, mask_lengths = (
        parts.field("lengths").flatten().flatten().to_numpy().reshape(-1, 3).T
    )
    span_starts = (ragged.lengths_to_offsets(turn_lengths)[:-1] + header_lengths)[
        mask_lengths > 0
    ]
    span_ends = span_starts + mask_lengths[mask_lengths > 0]
    # A token overlaps a span if more spans start before its end than have ended by its start.
    num_started = np.searchsorted(span_starts, token_ends, "left")
    num_ended = np.searchsorted(span_ends, token_starts, "right")

    part_starts = np.repeat(token_starts[offsets[:-1]], np.diff(offsets))
    return ragged.to_struct(
        token_ids=ragged.to_lists(ids.astype(np.int32), offsets),
        token_starts=ragged.to_lists(
            (token_starts - part_starts).astype(np.int32), offsets
        ),
        loss_mask=ragged.to_lists(num_started > num_ended, offsets),
    )
