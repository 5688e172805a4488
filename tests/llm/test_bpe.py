"""Tests for byte-level BPE: tiktoken parity and encode/decode round trips."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_texts,
    with_conflicting_columns,
)
from tidemart.llm.bpe import SPLIT_PATTERN, ByteTokenizer
from tidemart.llm.queries import RANK_FILE, bpe_round_trip

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_ranks(name: str) -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    encoding_kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("", **encoding_kwargs).encode_ordinary


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, tiny_batches, name):
    rng, ranks = random.Random(1), load_ranks(name)
    fragments = [
        *"aest' \n\t\r09.,=é漢🙂▁\x00\x1c\xa0Ġ�",
        "'ll",
        "<unk>",
        "<|endoftext|>",
        "  ",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=60)) for _ in range(300)
    ]
    tokenizer = ByteTokenizer(ranks)
    encode = make_tiktoken_encoder(ranks)
    rows = collect_by_id(
        tokenizer.decode(tokenizer.encode(make_documents_df(spark, texts)))
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].token_ids == encode(text or "")
        assert rows[doc_id].decoded == (text or "").encode()


def test_pre_tokenization_matches_tiktoken_for_every_code_point(spark):
    # These tokens form only when a character shares a pre-token with the preceding letter or digit.
    merged_tokens = [
        prefix + bytes([byte]) for prefix in (b"a", b"1") for byte in range(256)
    ]
    ranks = SINGLE_BYTE_RANKS | {
        token: rank for rank, token in enumerate(merged_tokens, 256)
    }
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    chunks = (chars[start : start + 1000] for start in range(0, len(chars), 1000))
    texts = ["".join(f"a{char} 1{char} " for char in chunk) for chunk in chunks]
    ids = collect_by_id(
        ByteTokenizer(ranks).encode(make_documents_df(spark, texts), packed=True),
        "token_ids",
    )
    for doc_id, expected in enumerate(map(make_tiktoken_encoder(ranks), texts)):
        assert ids[doc_id] == struct.pack(f"<{len(expected)}I", *expected), doc_id


def test_ties_merge_leftmost_and_in_vocabulary_pre_tokens_skip_merging(spark):
    tokenizer = ByteTokenizer(SINGLE_BYTE_RANKS | {b"aa": 256, b"xyz": 257})
    ids = collect_by_id(
        tokenizer.encode(make_documents_df(spark, ["aaa", "xyz", "xyzz"])), "token_ids"
    )
    assert ids == {0: [256, 97], 1: [257], 2: list(b"xyzz")}


def test_handles_duplicates_conflicting_columns_null_ids_and_empty_input(spark):
    tokenizer = ByteTokenizer(SINGLE_BYTE_RANKS)
    docs = with_conflicting_columns(
        make_documents_df(spark, ["a", "a"], [None, None]), "token_ids", "decoded"
    )
    rows = tokenizer.decode(tokenizer.encode(docs, packed=True)).collect()
    assert [tuple(row) for row in rows] == [(None, "a", b"a\0\0\0", b"a", "clash")] * 2
    assert tokenizer.round_trip(docs, packed=True).collect() == rows
    assert tokenizer.encode(make_documents_df(spark, [])).count() == 0
    null_tokens_df = spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids")
    assert tokenizer.decode(null_tokens_df).first().decoded == b""


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTE_RANKS | {b"aa": 300}])
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError):
        ByteTokenizer(ranks)


def test_query_digests_match_reference(spark, sample_data):
    encode = make_tiktoken_encoder(load_ranks(RANK_FILE))
    rows = collect_by_id(bpe_round_trip(spark, sample_data))
    for doc_id, text in read_texts(sample_data).items():
        ids = encode(text)
        contents = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        assert tuple(rows[doc_id]) == (doc_id, len(ids), *digests)
