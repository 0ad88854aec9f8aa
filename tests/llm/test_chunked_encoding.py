"""Tests comparing chunked BPE encoding with full-text encoding by the ``tokenizers`` library."""

import json
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from policymart.llm import byte_bpe, chunked_encoding
from policymart.llm.chunked_encoding import Chunker, reencode_boundaries
from tests.comparing import rows
from tests.llm import made_up
from tests.settings import splitting_everything

SMALL_CHUNKS = Chunker(min_bytes=16, mask_bits=5)
FRAGMENTS = [
    *" \n\t\xa0\N{EM SPACE}\x1c\x85'sl1.é日🙂",
    "  ",
    "the",
    "ing",
    "<|endof",
    "text|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(byte_bpe.read_definition())


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.load(byte_bpe.read_definition())


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_reencoded_boundaries_match_full_text_encoding(bpe, library, text_chunks):
    byte_chunks = [text.encode() for text in text_chunks]
    ids = np.concatenate([bpe.encode(chunk) for chunk in byte_chunks])
    reencoded_ids = reencode_boundaries(
        bpe, b"".join(byte_chunks), ids, list(accumulate(map(len, byte_chunks)))
    )
    assert reencoded_ids.tolist() == library.encode("".join(text_chunks)).ids
    assert bpe.decode(reencoded_ids) == "".join(text_chunks)


def test_long_whitespace_run_round_trips(bpe):
    text = " " * 1_100_000 + "a"
    assert bpe.decode(bpe.encode(text.encode())) == text


def test_chunking_is_independent_of_passage_offset():
    passage = made_up.generate_text(1, 5000, "cc").encode()
    texts = [passage, b"", b"another start " + passage + b" and another end"]
    standalone, empty, embedded = Chunker().chunks(pa.array(texts)).to_pylist()
    assert (
        empty == []
        and sum(chunk["size"] for chunk in standalone) == len(passage)
        and len(standalone) > 20
    )
    assert (
        len(
            {chunk["digest"] for chunk in standalone}
            - {chunk["digest"] for chunk in embedded}
        )
        <= 3
    )


def test_shared_chunks_and_edge_cases_match_tokenizers_library(
    spark, library, monkeypatch
):
    passage = made_up.generate_text(1, 200, "bb") + "<|endoftext|>  it's\n\n 12345 "
    passage += "日本語" * 99 + "a" * 999
    overlapping_rows = [
        (10 + n, made_up.generate_text(n, n) + passage[n:] + "!" * n) for n in range(40)
    ]
    docs = made_up.documents(
        spark, made_up.edge_case_rows() + overlapping_rows + [(None, passage * 3)]
    )
    expected = [
        (doc_id, text, library.encode(text or "").ids, text or "")
        for doc_id, text in rows(docs, "doc_id", "text")
    ]

    def assert_encoding_matches():
        encoded = chunked_encoding.encode(
            made_up.with_colliding_columns(docs), None, True, SMALL_CHUNKS
        )
        assert rows(encoded, "doc_id", "text", "token_ids", "decoded") == expected
        made_up.assert_colliding_columns_preserved(encoded)

    assert_encoding_matches()
    with splitting_everything():
        assert_encoding_matches()
    monkeypatch.setattr(chunked_encoding, "BITMAP_WORDS", 1)
    assert_encoding_matches()


def test_only_texts_with_shared_chunks_use_cache_lookup(spark):
    hashed_texts = spark.range(2000).select("id", F.xxhash64("id").alias("text_hash"))
    cache_usage = hashed_texts.filter("id % 4 = 0")
    with_cache, without_cache = chunked_encoding._split_by_cache_usage(
        hashed_texts, cache_usage.union(cache_usage)
    )
    assert rows(with_cache) == rows(cache_usage) and rows(without_cache) == rows(
        hashed_texts.subtract(cache_usage)
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, library):
    emoji_ids = library.encode("a🙂").ids
    id_lists = [
        emoji_ids,
        emoji_ids[:-1],
        [50256],
        [None, -1, 10**6, emoji_ids[0]],
        [],
        None,
    ]
    token_ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, token_ids array<int>"
    )
    texts = [
        text for _, text in rows(chunked_encoding.decode(token_ids_df), "n", "decoded")
    ]
    assert texts == [
        "a🙂",
        library.decode(emoji_ids[:-1]),
        "<|endoftext|>",
        "a",
        "",
        "",
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(chunked_encoding.encode(made_up.documents(spark, []))) == []


def test_rejects_tokenizer_with_normalizer():
    definition = json.loads(byte_bpe.read_definition()) | {
        "normalizer": {"type": "NFC"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        byte_bpe.load(json.dumps(definition))
