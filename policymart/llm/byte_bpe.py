"""A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

Encoding uses ``tiktoken``, which produces the same ids several times faster.
"""

import json
import os
from collections.abc import Iterable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from policymart.llm import ragged

DEFAULT_FILE_NAME = "byte_bpe_50k.json"

# Split pattern of the ByteLevel pre-tokenizer. Merges never cross a split boundary.
_PRE_TOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def read_definition(path: str | None = None) -> str:
    """Read a tokenizer JSON file, by default `DEFAULT_FILE_NAME` in the TOKENIZER_DIR directory.

    Only the driver needs the file. Operators broadcast its contents.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds it"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE_NAME)).read_text(
        "utf-8"
    )


def with_special_tokens(definition: str, tokens: Iterable[str]) -> str:
    """Return the tokenizer definition with ``tokens`` added as special tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens(list(tokens))
    return tokenizer.to_str()


@lru_cache(maxsize=2)
def load(definition: str) -> "ByteBpe":
    """Build the tokenizer for a definition, cached per process."""
    return ByteBpe(definition)


class ByteBpe:
    """Byte-level BPE tokenizer. ``pieces`` holds each token's bytes and ``lengths`` their sizes."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _require_plain_byte_level(config)
        self._definition = definition
        byte_decoder = _byte_alphabet()
        self._ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
        }
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_piece = {rank: piece for piece, rank in self._ranks.items()}
        for content, rank in self._specials.items():
            id_to_piece[rank] = content.encode()
            self._ranks.pop(content.encode(), None)
        self.pieces = pa.array(
            [id_to_piece.get(rank, b"") for rank in range(max(id_to_piece) + 1)]
        )
        self.lengths = np.diff(ragged.from_binary(self.pieces)[1])
        self.id_type = np.min_scalar_type(len(self.pieces)).type

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids. Special token strings are encoded as special tokens."""
        try:
            ids = self._encoding.encode_to_numpy(text.decode(), allowed_special="all")
        except ValueError:
            # Fall back to tokenizers: tiktoken's regex engine fails on about a million spaces in a row.
            ids = np.array(
                self._library.encode(text.decode(), add_special_tokens=False).ids
            )
        return ids.astype(self.id_type)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens. Malformed bytes become U+FFFD."""
        content, _ = ragged.from_binary(self.pieces.take(ids))
        return content.tobytes().decode(errors="replace")

    def spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets in the source text, in code points.

        If a character's bytes are split across tokens, each of them spans the whole character.
        """
        char_start_counts, span_lengths = self._characters
        ends = np.cumsum(char_start_counts[ids])
        return ends - span_lengths[ids], ends

    def merging_within(self, pattern: str) -> tiktoken.Encoding:
        """Build an encoder with the same merges, a custom split ``pattern`` and no special tokens."""
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Per token id, the number of characters that start in it and the number it overlaps."""
        content, offsets = ragged.from_binary(self.pieces)
        is_continuation = content & 0xC0 == 0x80
        char_start_counts = ragged.segment_sums(~is_continuation, offsets, np.int64)
        return char_start_counts, char_start_counts + is_continuation[offsets[:-1]]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._specials,
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _byte_alphabet() -> dict[int, int]:
    """Map code points from 256 back to space and non-printable bytes. Others are stored as is."""
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, start=256))


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
        or any(len(token["content"].split()) != 1 for token in config["added_tokens"])
    ):
        raise ValueError(
            "Only byte-level BPE that leaves the text as it is can be used here"
        )
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError("The tokenizer's ids must follow the order of its merges")
