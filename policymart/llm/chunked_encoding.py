"""BPE encoding that deduplicates text chunks, so a chunk shared by documents is encoded once.

Texts are split by content-defined chunking with a rolling hash, so a passage yields the same
chunks in every document, regardless of its offset. Spark finds duplicate chunks, encodes one copy
of each, and joins the token ids back to the documents. A chunk boundary may split a token, so the
text around each boundary is re-encoded until it matches the token ids on both sides.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.llm import byte_bpe, ragged, tasks
from policymart.llm.byte_bpe import ByteBpe
from policymart.llm.columns import (
    TEXT_KEY,
    let,
    pack_columns,
    shift_left,
    text_key,
    unpack_columns,
    to_utf8,
)
from policymart.operators import joins
from policymart.operators.frames import with_columns_once
from policymart.scratch import materialize

# Maximum size, in longs, of the broadcast bitmap that flags texts containing shared chunks.
BITMAP_WORDS = 1 << 21

_BLOCK_BYTES = 1024 * 1024
_WINDOW_BYTES = 16
# A fixed pseudo-random number for each byte value.
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)

# Matches ASCII whitespace not preceded by whitespace. Pre-tokens never span such a position.
_WHITE_SPACE = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]
_WORD_END = re.compile(
    b"".join(b"(?<!%s)" % re.escape(space) for space in _WHITE_SPACE) + rb"\s"
)


@dataclass(frozen=True)
class Chunker:
    """Gear-hash chunker. Chunks are ``min_bytes`` long, plus ``2**mask_bits`` bytes on average."""

    min_bytes: int = 256
    mask_bits: int = 10

    def __post_init__(self) -> None:
        if self.min_bytes < _WINDOW_BYTES or not 0 < self.mask_bits <= 16:
            raise ValueError(
                f"Use at least {_WINDOW_BYTES} bytes and 1 to 16 mask bits"
            )

    def chunks(self, texts: pa.Array) -> pa.Array:
        """Return the ``start``, ``size`` and 128-bit ``digest`` of each UTF-8 text's chunks."""
        data, offsets = ragged.from_binary(texts)
        candidates = self._marks(data)
        lower_bounds = np.searchsorted(candidates, offsets[:-1]).tolist()
        upper_bounds = np.searchsorted(
            candidates, offsets[1:] - self.min_bytes, "right"
        ).tolist()
        chunks_per_text = []
        for start, end, lo, hi in zip(
            offsets.tolist(), offsets[1:].tolist(), lower_bounds, upper_bounds
        ):
            boundaries = [start]
            for candidate in candidates[lo:hi].tolist():
                if candidate - boundaries[-1] >= self.min_bytes:
                    boundaries.append(candidate)
            spans = zip(boundaries, [*boundaries[1:], end]) if start < end else []
            chunks_per_text.append(
                [
                    (a - start, b - a, xxhash.xxh3_128_digest(data[a:b]))
                    for a, b in spans
                ]
            )
        chunk_type = pa.struct(
            {"start": pa.int32(), "size": pa.int32(), "digest": pa.binary()}
        )
        return pa.array(chunks_per_text, pa.list_(chunk_type))

    def _marks(self, data: np.ndarray) -> np.ndarray:
        """Return candidate boundaries: character starts selected by the preceding window's hash."""
        hashes, width = _GEAR_TABLE[data], 1
        while width < _WINDOW_BYTES:
            hashes[width:] += hashes[:-width] << width
            width *= 2
        candidates = np.flatnonzero(hashes[:-1] < 2 ** (16 - self.mask_bits)) + 1
        return candidates[data[candidates] & 0xC0 != 0x80]


def encode(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    with_decoded: bool = False,
    chunker: Chunker = Chunker(),
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``token_ids``, identical to encoding the full text without added tokens or truncation.

    ``with_decoded`` also adds ``decoded``, the text decoded from those ids. Both replace existing
    columns of the same name. A null or empty text has no tokens and decodes to an empty string.
    All rows are preserved, including duplicates and rows with a null id.
    """
    definition = byte_bpe.read_definition(tokenizer_file)
    byte_bpe.load(definition)
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)
    keyed_df = pack_columns(docs, **text_key(id_column, text))
    text_bytes = to_utf8(F.col("row")[text])
    with_chunks_df = _with_cached_chunks(
        keyed_df, _build_chunk_cache(keyed_df, text_bytes, chunker, definition_bc)
    )

    def encode_block(block: pa.Array) -> pa.Array:
        bpe = byte_bpe.load(definition_bc.value)
        ids = [
            _encode_with_cached_chunks(bpe, row["text"], row["reusable"] or [])
            for row in block.to_pylist()
        ]
        offsets = ragged.lengths_to_offsets([len(token_ids) for token_ids in ids])
        return ragged.to_struct(
            token_ids=ragged.to_lists(np.concatenate(ids, dtype=np.int32), offsets),
            decoded=pa.array(
                [bpe.decode(token_ids) if with_decoded else "" for token_ids in ids]
            ),
        )

    encoded = tasks.map_blocks(
        docs,
        F.struct(text_bytes.alias("text"), "reusable"),
        encode_block,
        "token_ids array<int>, decoded string",
        _BLOCK_BYTES,
    )
    output_columns = ["token_ids", "decoded"] if with_decoded else ["token_ids"]
    return unpack_columns(
        with_columns_once(with_chunks_df, {"encoded": encoded}),
        **{name: F.col("encoded")[name] for name in output_columns},
    )


def decode(
    df: DataFrame, tokenizer_file: str | None = None, ids: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from ``ids``, including special tokens.

    A null list is treated as empty. Null and unknown ids are skipped; invalid bytes become U+FFFD.
    """
    definition_bc = df.sparkSession.sparkContext.broadcast(
        byte_bpe.read_definition(tokenizer_file)
    )
    tasks.ship_package(df.sparkSession)

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        bpe = byte_bpe.load(definition_bc.value)
        non_null_ids = (id_list.values.drop_null().to_numpy() for id_list in id_lists)
        valid_ids = (arr[(arr >= 0) & (arr < len(bpe.pieces))] for arr in non_null_ids)
        return pa.array(map(bpe.decode, valid_ids), pa.string())

    return df.withColumn("decoded", decode_ids(F.coalesce(ids, F.array())))


def reencode_boundaries(
    bpe: ByteBpe, text: bytes, ids: np.ndarray, boundaries: Sequence[int]
) -> np.ndarray:
    """Convert per-chunk ids to full-text ids, given chunk boundaries as ascending byte offsets.

    A window around each boundary is expanded by one word per side and re-encoded until its first
    and last tokens match the existing ones. The window is aligned to word ends, and tokenization
    is independent across those, so the ids outside it remain valid.
    """
    token_offsets = ragged.lengths_to_offsets(bpe.lengths[ids])

    def find_next_word_end(token_index: int, limit: int) -> int:
        step = 1 if limit > token_index else -1
        indices = range(token_index + step, limit, step)
        return next(
            (i for i in indices if _WORD_END.match(text, token_offsets[i])), limit
        )

    parts, cursor = [], 0
    for boundary in np.searchsorted(token_offsets, boundaries).tolist():
        if not cursor < boundary < len(ids):
            continue
        start = end = boundary
        while True:
            start = find_next_word_end(start, cursor)
            end = find_next_word_end(end, len(ids))
            reencoded = bpe.encode(text[token_offsets[start] : token_offsets[end]])
            start_matches = start == cursor or reencoded[0] == ids[start]
            end_matches = end == len(ids) or reencoded[-1] == ids[end - 1]
            if start_matches and end_matches:
                break
        parts += [ids[cursor:start], reencoded]
        cursor = end
    return np.concatenate([*parts, ids[cursor:]])


def _encode_with_cached_chunks(
    bpe: ByteBpe, text: bytes, cached_chunks: list[dict]
) -> np.ndarray:
    """Encode the gaps between cached chunks and merge the results with the cached token ids."""
    if not cached_chunks:
        return bpe.encode(text)
    parts, boundaries = [], [0]
    for chunk in cached_chunks:
        if boundaries[-1] < chunk["start"]:
            parts.append(bpe.encode(text[boundaries[-1] : chunk["start"]]))
        parts.append(np.frombuffer(chunk["ids"], bpe.id_type))
        boundaries += [chunk["start"], chunk["start"] + chunk["size"]]
    parts.append(bpe.encode(text[boundaries[-1] :]))
    return reencode_boundaries(bpe, text, np.concatenate(parts), boundaries)


@dataclass(frozen=True)
class _ChunkCache:
    """Occurrences of shared chunks (``uses``) and their token ids by ``digest`` (``encoded``)."""

    uses: DataFrame
    encoded: DataFrame


def _build_chunk_cache(
    keyed_df: DataFrame, text_bytes: Column, chunker: Chunker, definition_bc: Broadcast
) -> _ChunkCache:
    chunks_schema = "array<struct<start:int,size:int,digest:binary>>"
    chunks = tasks.map_blocks(
        keyed_df, text_bytes, chunker.chunks, chunks_schema, _BLOCK_BYTES
    )
    chunks_df = materialize(keyed_df.select(*TEXT_KEY, F.inline(chunks)), "chunks")
    occurrence_key = [*TEXT_KEY, "start", "size"]
    shared_chunks_df = materialize(
        chunks_df.groupBy("digest")
        .agg(
            F.count("*").alias("uses"), F.min(F.struct(*occurrence_key)).alias("first")
        )
        .filter("uses > 1")
        .select("digest", "first.*"),
        "shared-chunks",
    )
    occurrences_df = joins.lookup(
        chunks_df,
        shared_chunks_df.select("digest"),
        ["digest"],
        "semi",
        row_id=occurrence_key,
    )

    chunks_to_extract = F.collect_list(F.struct("digest", "start", "size")).alias(
        "wanted"
    )
    sources_df = materialize(
        shared_chunks_df.groupBy(TEXT_KEY).agg(chunks_to_extract), "lenders"
    )

    def extract_chunk(text: Column, chunk: Column) -> Column:
        chunk_bytes = F.substring(text, chunk["start"] + 1, chunk["size"])
        return F.struct(chunk["digest"].alias("digest"), chunk_bytes.alias("piece"))

    def encode_chunks(block: pa.Array) -> pa.Array:
        bpe = byte_bpe.load(definition_bc.value)
        return pa.array(
            [bpe.encode(chunk).tobytes() for chunk in block.to_pylist()], pa.binary()
        )

    extracted_chunks = let(
        text_bytes,
        lambda text: F.transform("wanted", lambda chunk: extract_chunk(text, chunk)),
    )
    ids = tasks.map_blocks(
        keyed_df, F.col("piece"), encode_chunks, "binary", _BLOCK_BYTES
    )
    encoded_df = (
        joins.lookup(
            keyed_df,
            sources_df,
            TEXT_KEY,
            "inner",
            row_id=TEXT_KEY,
            sample_from=sources_df,
        )
        .select(F.inline(extracted_chunks))
        .select("digest", ids.alias("ids"))
    )
    return _ChunkCache(materialize(occurrences_df, "chunk-uses"), encoded_df)


def _with_cached_chunks(keyed_df: DataFrame, cache: _ChunkCache) -> DataFrame:
    """Add ``reusable``: the start, size and ids of the text's shared chunks in order, or null."""
    # Disable broadcasting: the token ids are about as large as the text they encode.
    cached_chunks_df = joins.lookup(
        cache.uses,
        cache.encoded,
        ["digest"],
        "inner",
        [*TEXT_KEY, "start"],
        broadcast_limit=-1,
    )
    chunks_per_text_df = cached_chunks_df.groupBy(TEXT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "size", "ids"))).alias("reusable")
    )
    candidates_df, unmatched_df = _split_by_cache_usage(keyed_df, cache.uses)
    joined_df = joins.null_safe_join(
        candidates_df, chunks_per_text_df, TEXT_KEY, "left"
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _split_by_cache_usage(
    keyed_df: DataFrame, occurrences_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split texts into those that may contain cached chunks and those that can skip the shuffle.

    A bitmap collision causes a false positive: the text is shuffled needlessly and encoded in full.
    """
    word_index = F.pmod(F.shiftright("text_hash", 6), F.lit(BITMAP_WORDS))
    bit_mask = shift_left(
        F.lit(1).cast("long"), F.col("text_hash").bitwiseAND(63).cast("int")
    )
    bitmap_df = occurrences_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    joined_df = keyed_df.join(
        F.broadcast(materialize(bitmap_df, "bitmap")),
        word_index == F.col("word"),
        "left",
    )
    is_candidate = F.zeroifnull("bits").bitwiseAND(bit_mask) != 0
    return tuple(
        joined_df.filter(condition).select(keyed_df.columns)
        for condition in (is_candidate, ~is_candidate)
    )
