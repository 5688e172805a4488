"""Byte-level BPE using a SentencePiece model built directly from token ranks.

SentencePiece merges characters by highest score, while a rank file merges bytes by lowest rank. To
match, each byte is mapped to a unique character, each token becomes a piece scored by its negated
rank, and normalization is disabled. No training is involved.
"""

import base64
import codecs
import struct
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType
from sentencepiece import SentencePieceProcessor

from tidemart.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    flatten_list_array,
)
from tidemart.llm.batches import whole_text, with_arrow_column

# Pre-tokenization pattern of the public 50k byte-level vocabularies; tokens never span pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The tiktoken library splits them like punctuation,
# while recent releases of the regex package would treat them as part of a word.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_AFTER_UNICODE_16_PATTERN = "[{}]".format(
    regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16)
)

# Byte-to-character table: visible ASCII maps to itself, other bytes to code points above Latin-1.
_BYTE_TO_SYMBOL = "".join(
    chr(byte if 0x21 <= byte <= 0x7E else 0x100 + byte) for byte in range(256)
)
_SYMBOL_TO_BYTE = {ord(symbol): byte for byte, symbol in enumerate(_BYTE_TO_SYMBOL)}

_ID_BYTES = 4
_ID_TYPES = {False: "array<int>", True: "binary"}

# Limits for the per-task cache that reuses the token IDs of pre-tokens across batches.
_PRE_TOKEN_CACHE_SIZE = 300_000
_MAX_CACHED_PRE_TOKEN_LENGTH = 32


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a SentencePiece `ModelProto` whose piece IDs equal the token ranks."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must count from 0 without gaps or repeats")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    # Field numbers and enum values come from sentencepiece_model.proto.
    pieces = [
        _encode_proto_message({1: _to_piece(token).encode(), 2: -float(ranks[token])})
        for token in sorted(ranks, key=ranks.get)
    ]
    unknown_piece = _encode_proto_message(
        {1: "\N{REPLACEMENT CHARACTER}".encode(), 3: 2}
    )
    trainer_spec = _encode_proto_message({3: 2})
    normalizer_spec = _encode_proto_message(
        {1: b"identity", 3: False, 4: False, 5: False}
    )
    vocabulary = b"".join(
        _encode_proto_message({1: piece}) for piece in [*pieces, unknown_piece]
    )
    return vocabulary + _encode_proto_message({2: trainer_spec, 3: normalizer_spec})


class ByteTokenizer:
    """Byte-level BPE tokenizer that encodes and decodes DataFrame columns without a shuffle."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self._model = SentencePieceProcessor(model_proto=serialize_model(ranks))
        self._split = regex.compile(split_pattern)

    @classmethod
    def from_file(
        cls, path: str | Path, split_pattern: str = SPLIT_PATTERN
    ) -> "ByteTokenizer":
        """Load a tokenizer from a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        return cls(ranks, split_pattern)

    def encode(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Tokenize the full `text` into `token_ids`, replacing any existing column of that name.

        IDs are an array or, if `packed`, little-endian 32-bit integers as in a training shard.
        Null and empty texts produce no tokens, special tokens are treated as plain text, and no
        rows are dropped.
        """
        encode = self._encoder(packed)
        return with_arrow_column(
            docs, "token_ids", _ID_TYPES[packed], encode, whole_text("text")
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `token_ids` into a binary `decoded` column, replacing it if it exists.

        Accepts packed or unpacked IDs. Null decodes to empty bytes; an unknown ID raises an error.
        """
        decode = self._decoder(packed=df.schema["token_ids"].dataType == BinaryType())
        return with_arrow_column(df, "decoded", "binary", decode, col("token_ids"))

    def round_trip(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Encode and decode in a single UDF, using one Python worker per task instead of two."""
        encode = self._encoder(packed)
        decode = self._decoder(packed)

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "bytes"])

        data_type = f"struct<ids: {_ID_TYPES[packed]}, bytes: binary>"
        return with_arrow_column(
            docs, "token_ids", data_type, round_trip_batch, whole_text("text")
        ).withColumns(
            {"token_ids": col("token_ids.ids"), "decoded": col("token_ids.bytes")}
        )

    def _encoder(self, packed: bool) -> Callable[[pa.Array], pa.Array]:
        cache: dict[str, bytes] = {}

        def encode_batch(texts: pa.Array) -> pa.Array:
            pre_tokens = list(self._pre_tokens(texts))
            if len(cache) > _PRE_TOKEN_CACHE_SIZE:
                cache.clear()
            cache_misses = list(set().union(*pre_tokens).difference(cache))
            cache.update(zip(cache_misses, self._encode_each(cache_misses)))
            ids = pa.array(
                [b"".join(map(cache.__getitem__, doc)) for doc in pre_tokens]
            )
            for pre_token in cache_misses:
                if len(pre_token) > _MAX_CACHED_PRE_TOKEN_LENGTH:
                    del cache[pre_token]
            return ids if packed else to_list_array(*_unpack_token_ids(ids))

        return encode_batch

    def _pre_tokens(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield each text's pre-tokens, applying the split pattern with Unicode 16 classes."""
        has_new_chars = pc.match_substring_regex(
            texts, _AFTER_UNICODE_16_PATTERN
        ).to_pylist()
        for text, needs_placeholders in zip(texts.to_pylist(), has_new_chars):
            if needs_placeholders:
                matches = self._split.finditer(
                    regex.sub(_AFTER_UNICODE_16_PATTERN, "\uffff", text)
                )
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield self._split.findall(text)

    def _decoder(self, packed: bool) -> Callable[[pa.Array], pa.Array]:
        pieces = self._model.id_to_piece(list(range(self._model.unk_id())))
        tokens = pa.array(
            [piece.translate(_SYMBOL_TO_BYTE).encode("latin-1") for piece in pieces]
        )

        def decode_batch(token_ids: pa.Array) -> pa.Array:
            ids, offsets = (
                _unpack_token_ids(token_ids)
                if packed
                else flatten_list_array(token_ids)
            )
            data, token_offsets = flatten_binary_array(tokens.take(ids))
            return to_binary_array(data, token_offsets[offsets])

        return decode_batch

    def _encode_each(self, pre_tokens: list[str]) -> Iterator[bytes]:
        """Yield the packed token IDs of each pre-token.

        A pre-token found in the vocabulary encodes to a single ID, even if no merges produce it.
        """
        pieces = [_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        encodings = self._model.encode(pieces, num_threads=1)
        unk_id = self._model.unk_id()
        for piece_id, bpe_ids in zip(self._model.piece_to_id(pieces), encodings):
            ids = bpe_ids if piece_id == unk_id else [piece_id]
            yield struct.pack(f"<{len(ids)}I", *ids)


def _to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_SYMBOL)[0]


def _unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary_array(packed.fill_null(b""))
    return np.frombuffer(data, "<i4"), offsets // _ID_BYTES


def _encode_proto_message(fields: Mapping[int, bytes | float | int]) -> bytes:
    """Encode values keyed by field number in the protobuf wire format."""
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
