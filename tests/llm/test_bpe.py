import random
import sys
from itertools import product

import pytest
import regex
from sentencepiece import SentencePieceProcessor

from reachgraph.llm.bpe import (
    SPLIT_PATTERN,
    decode_tokens,
    encode_batch,
    encode_texts,
    serialize_model,
)
from tests.llm.brute_force import build_encoder, load_vocabulary
from tests.llm.corpus import collect_and_validate_rows, documents_from_texts

ADDED_COLUMNS = "token_ids", "n_tokens", "decoded"
BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, odd_docs, name):
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x250)), *"▁⁇Ġ 　﻿�中文😀٣", *" \n'e" * 40]
    texts = ["".join(rng.choices(alphabet, k=80)) for _ in range(300)]
    texts += [
        "<|endoftext|> <unk> <s>",
        "It's  we'LL \r\n\r\n x ",
        " " * 999,
        "=" * 20_000,
    ]
    docs_df = odd_docs.union(documents_from_texts(spark, texts))
    model = serialize_model(load_vocabulary(name))
    reference_encoder = build_encoder(name)
    for row in collect_and_validate_rows(
        decode_tokens(encode_texts(docs_df, model), model), docs_df, *ADDED_COLUMNS
    ):
        assert row.token_ids == reference_encoder.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )


def test_short_whitespace_and_letter_combinations_match_tiktoken():
    name = "byte_bpe_50k.tiktoken"
    model = SentencePieceProcessor(model_proto=serialize_model(load_vocabulary(name)))
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" \n\xa0sé'1", repeat=length)
    ]
    actual = encode_batch(
        [text.encode() for text in texts], model, SPLIT_PATTERN
    ).to_pylist()
    assert actual == [*map(build_encoder(name).encode_ordinary, texts)]
    for batch in ([], [b""], [b" "], [b"", b"a "]):
        assert len(encode_batch(batch, model, SPLIT_PATTERN).to_pylist()) == len(batch)


def test_unicode_letter_and_digit_splitting_matches_tiktoken():
    name = "byte_bpe_50k.tiktoken"
    model = SentencePieceProcessor(model_proto=serialize_model(load_vocabulary(name)))
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # An apostrophe is grouped with the preceding character only if that is not a letter or digit.
    texts = [f"{character}'s" for character in characters]
    actual = encode_batch(
        [text.encode() for text in texts], model, SPLIT_PATTERN
    ).to_pylist()
    encode = build_encoder(name).encode_ordinary
    assert (
        sum(ids != encode(text) for text, ids in zip(texts, actual, strict=True)) == 0
    )


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[104, 105], None, [], [0xC3], [104, None], [256], [-1], [10**6]]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [
        row.decoded
        for row in decode_tokens(tokens_df, serialize_model(BYTE_TOKENS)).collect()
    ]
    assert decoded == [b"hi", None, b"", b"\xc3", None, None, None, None]


def test_empty_input_returns_no_rows(no_docs):
    model = serialize_model(BYTE_TOKENS)
    assert (
        collect_and_validate_rows(
            decode_tokens(encode_texts(no_docs, model), model), no_docs, *ADDED_COLUMNS
        )
        == []
    )


def test_rejects_vocabulary_with_missing_byte():
    with pytest.raises(ValueError, match="each byte"):
        serialize_model(BYTE_TOKENS[1:])
