"""Word tokenization that applies the same rule to Spark columns and Arrow blocks inside tasks."""

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.llm import ragged, tasks
from policymart.llm.columns import null_to_empty, pack_columns, unpack_columns, to_utf8
from policymart.operators.frames import with_columns_once
from policymart.scratch import materialize

ROW_NUMBER = "row_number"

_UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
_TO_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True, eq=False)
class Lexicon:
    """A bounded list of distinct, non-empty ``words`` and their counts."""

    words: pa.Array
    counts: np.ndarray


@dataclass(frozen=True)
class TokenizedBlock:
    """A block of dictionary-encoded words: text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    _places: dict[Lexicon, np.ndarray] = field(default_factory=dict, repr=False)

    def places_in(self, lexicon: Lexicon) -> np.ndarray:
        """Return each vocabulary word's lexicon index, or -1 if absent. Cached across features."""
        if lexicon not in self._places:
            # Build the hash table on the block's vocabulary, since it is the smaller side.
            matches = pc.index_in(lexicon.words, self.vocabulary)
            indices = np.full(len(self.vocabulary), -1)
            indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
            self._places[lexicon] = indices
        return self._places[lexicon]


@dataclass(frozen=True)
class WordTokenizer:
    """A tokenizer that splits on the given ASCII ``separators`` and lowercases ASCII letters."""

    separators: bytes

    def column(self, text: Column | str) -> Column:
        """Tokenize a text column into an array of words. Null yields an empty array."""
        lowered = F.translate(
            null_to_empty(text), _UPPER_CASE.decode(), _UPPER_CASE.lower().decode()
        )
        escaped_separators = "".join(f"\\x{byte:02x}" for byte in self.separators)
        return F.regexp_extract_all(lowered, F.lit(f"[^{escaped_separators}]+"), 0)

    def split(self, texts: pa.Array) -> TokenizedBlock:
        """Tokenize UTF-8 texts without allocating a Python object per word."""
        data, offsets = ragged.from_binary(texts)
        content = data.tobytes()
        is_word_byte = bytes(byte not in self.separators for byte in range(256))
        in_word = np.frombuffer(content.translate(is_word_byte), bool)
        is_word_start = in_word.copy()
        is_word_start[1:] &= ~in_word[:-1]
        text_starts = offsets[offsets < len(data)]
        is_word_start[text_starts] = in_word[text_starts]

        word_bytes = np.frombuffer(
            content.translate(_TO_LOWER_CASE, self.separators), np.uint8
        )
        word_offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(word_bytes)
        )
        encoded = ragged.to_binary(word_bytes, word_offsets).dictionary_encode()
        text_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
        return TokenizedBlock(
            encoded.dictionary, encoded.indices.to_numpy(), text_offsets
        )


WHITESPACE_TOKENIZER = WordTokenizer(b"\t\n\v\f\r ")
ALPHANUMERIC_TOKENIZER = WordTokenizer(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class WordFeature:
    """A column ``name`` of type ``returns``, computed by ``kernel`` from a tokenized block."""

    name: str
    returns: str
    kernel: Callable[[TokenizedBlock], pa.Array]


def store_features(
    docs: DataFrame, *features: WordFeature, text: str = "text"
) -> DataFrame:
    """Materialize ``docs`` with the text column replaced by ``features``.

    Each text is tokenized once with `WHITESPACE_TOKENIZER`, and null text has no words. Every row,
    including duplicates, gets a unique `ROW_NUMBER`. The new columns overwrite any existing columns
    with the same names.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        words = WHITESPACE_TOKENIZER.split(texts)
        return ragged.to_struct(
            **{feature.name: feature.kernel(words) for feature in features}
        )

    schema = ", ".join(f"{feature.name} {feature.returns}" for feature in features)
    feature_struct = tasks.map_blocks(
        docs, to_utf8(F.col("row")[text]), extract_features, schema
    )
    features_df = unpack_columns(
        with_columns_once(pack_columns(docs), {"found": feature_struct}),
        **{feature.name: F.col("found")[feature.name] for feature in features},
    )
    numbered = features_df.drop(text).withColumn(
        ROW_NUMBER, F.monotonically_increasing_id()
    )
    return materialize(numbered, "word-features")
