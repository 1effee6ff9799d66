"""Byte-level BPE encoding and decoding, using a SentencePiece model built from a rank file.

Byte-level BPE repeatedly merges the adjacent pair with the lowest rank, while SentencePiece merges
the pair with the highest score. Mapping each byte to a character, using the negated rank as the
score and disabling normalization therefore makes both produce the same ids.

The split pattern uses the Unicode 16 letter and digit classes, matching tiktoken.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size
from sentencepiece import SentencePieceProcessor

from reachgraph.llm.characters import decoded
from reachgraph.llm.documents import text_as_bytes, pack_rows, unpack_rows
from reachgraph.llm.tasks import batch_udf

# Pre-tokenization pattern for GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The code points that have become letters or digits since Unicode 16.
NEWER_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CLASS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_CHARACTERS
)
# Check the enclosing range first, so that most characters are rejected with a single test.
_NEWER_PATTERN = re.compile(
    f"[{_NEWER_CLASS[0]}-{_NEWER_CLASS[-1]}](?<=[{_NEWER_CLASS}])"
)
_NONCHARACTER = "\uffff"

# Visible ASCII maps to itself. Other bytes map to a range that SentencePiece leaves unchanged.
_TO_PIECE = np.array(
    [byte if 0x21 <= byte <= 0x7E else 0x100 + byte for byte in range(256)], "<u2"
)
_FROM_PIECE = {character: byte for byte, character in enumerate(_TO_PIECE.tolist())}
# SentencePiece requires an unknown piece. No byte maps to this one, so it is never emitted.
_UNKNOWN_PIECE = "⁇"


def read_vocabulary(path: str) -> list[bytes]:
    """Read the tokens from a local ``.tiktoken`` rank file, in rank order."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("The ranks must run from 0 without gaps.")
    return [tokens[rank] for rank in range(len(tokens))]


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _tokens_to_pieces(tokens: Sequence[bytes]) -> list[str]:
    """Map each token's bytes to characters. No byte maps to a space, so it is a safe delimiter."""
    characters = _TO_PIECE.take(np.frombuffer(b"".join(tokens), np.uint8))
    end_offsets = np.fromiter(map(len, tokens), np.intp).cumsum()
    return (
        np.insert(characters, end_offsets, ord(" "))
        .tobytes()
        .decode("utf-16-le")
        .split(" ")[:-1]
    )


def serialize_model(vocabulary: Sequence[bytes]) -> bytes:
    """Serialize the vocabulary in SentencePiece ``.model`` format, using ranks as token ids."""
    if len({token for token in vocabulary if len(token) == 1}) < 256:
        raise ValueError("A byte-level vocabulary needs a token for each byte.")
    # Field numbers come from sentencepiece_model.proto.
    pieces = [
        _encode_protobuf_field(1, piece.encode())
        + _encode_protobuf_field(2, -float(rank))  # piece, score
        for rank, piece in enumerate(_tokens_to_pieces(vocabulary))
    ]
    pieces.append(
        _encode_protobuf_field(1, _UNKNOWN_PIECE.encode())
        + _encode_protobuf_field(3, 2)
    )  # piece, type=UNKNOWN
    trainer = _encode_protobuf_field(3, 2) + _encode_protobuf_field(
        4, len(pieces)
    )  # model_type=BPE, vocab_size
    # Set name, and disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    specs = _encode_protobuf_field(2, trainer) + _encode_protobuf_field(3, normalizer)
    return b"".join(_encode_protobuf_field(1, piece) for piece in pieces) + specs


def _pre_tokenize(text: str, splitter: regex.Pattern) -> list[str]:
    """Split text into pre-tokens, treating ``NEWER_CHARACTERS`` as unassigned code points."""
    masked, n_masked = _NEWER_PATTERN.subn(_NONCHARACTER, text)
    if not n_masked:
        return splitter.findall(text, concurrent=False)
    return [text[match.start() : match.end()] for match in splitter.finditer(masked)]


def encode_batch(
    texts: list[bytes], model: SentencePieceProcessor, pattern: str
) -> pa.ListArray:
    """Encode each UTF-8 text as token ids. Each distinct pre-token is encoded only once."""
    splitter = regex.compile(pattern)
    # Build one Arrow array per text to limit the number of Python strings in memory.
    chunks = [
        pa.array(_pre_tokenize(text, splitter), pa.binary()) for text in decoded(texts)
    ]
    pre_tokens = (
        pa.chunked_array(chunks, pa.binary()).combine_chunks().dictionary_encode()
    )
    distinct_pieces = _tokens_to_pieces(
        pre_tokens.dictionary.to_numpy(zero_copy_only=False)
    )
    encoded = pa.array(
        model.encode(distinct_pieces, num_threads=1), pa.list_(pa.int32())
    )
    ids = encoded.take(pre_tokens.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.cumsum([0, *map(len, chunks)])), ids.values
    )


def encode_texts(
    docs: DataFrame, model: bytes, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each ``text`` without truncation, adding ``token_ids`` and ``n_tokens``.

    Each match of ``pattern`` is encoded separately, with no special tokens. Null or empty text has
    no tokens. Rows are encoded independently, without a shuffle. Other columns pass through unless
    an output column has the same name. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        SentencePieceProcessor(model_proto=model)
    )

    def encode(texts: pa.Array) -> pa.Array:
        return encode_batch(texts.to_pylist(), broadcast_model.value, pattern)

    encoded_df = pack_rows(docs).withColumn(
        "token_ids", batch_udf(encode, "array<int>")(text_as_bytes())
    )
    return unpack_rows(
        encoded_df, "token_ids", n_tokens=size("token_ids").cast("bigint")
    )


def decode_tokens(df: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column.

    The result is binary, since a truncated list of ids may end mid-character. It is null when the
    list is null or contains a null or unknown id. Other columns pass through unless they are named
    ``decoded``. Empty input produces empty output.
    """
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    tokens = [piece.translate(_FROM_PIECE).encode("latin-1") for piece in pieces]
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        pa.array([*tokens, None], pa.binary())
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        unknown_id = len(broadcast_vocab.value) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = broadcast_vocab.value.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0))).astype(
            np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )

    ids = col("row.token_ids").cast("array<int>")
    return unpack_rows(pack_rows(df), decoded=batch_udf(decode, "binary")(ids))
