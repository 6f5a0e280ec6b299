"""Tests for the range coder and token file round trips, checked against the reference tokenizer."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_edge_case_documents
from tests.support import nulls_first, rows
from wardmetrics.llm.queries import token_stream
from wardmetrics.llm.range_coder import (
    MAX_ID,
    CorruptFrameError,
    Header,
    decode_blocks,
    decode_frame,
    encode_frame,
)
from wardmetrics.llm.token_files import (
    DEFAULT_TOKENIZER,
    TextEncoder,
    read_token_files,
    write_token_files,
)


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def encode_with_reference_tokenizer(
    texts: list[str | None], name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def packed(ids: list[int]) -> bytes:
    return np.array([*ids, 1], "<u4").tobytes()


def bits_per_id(ids: np.ndarray) -> float:
    header, blocks = encode_frame(ids)
    assert np.array_equal(decode_frame(header, blocks), ids)
    return 8 * sum(map(len, blocks)) / len(ids)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, MAX_ID), min_size=1), st.integers(1, 40)
)
def test_arbitrary_ids_round_trip(ids, block_size):
    assert list(decode_frame(*encode_frame(np.array(ids), block_size))) == ids


def test_each_context_order_improves_compression_of_predictable_ids():
    rng = np.random.default_rng(0)
    assert bits_per_id(rng.permutation(MAX_ID + 1)) < 19.6
    assert bits_per_id(rng.geometric(0.5, 40_000)) < 2.3
    assert bits_per_id(np.full(9000, 7)) < 0.3
    # Each ID determines the next; an order-0 model alone would need six bits per ID.
    assert bits_per_id(np.tile(rng.permutation(64), 600)) < 1.2
    # Predicting the next ID takes two IDs of context; orders 0 and 1 would need three bits per ID.
    assert (
        bits_per_id(np.tile(np.insert(np.arange(1, 65), np.arange(64), 0), 300)) < 1.6
    )


def test_blocks_decode_independently_and_corruption_is_detected():
    ids = np.random.default_rng(1).zipf(1.5, 5000) % 1000
    header, blocks = encode_frame(ids, block_ids=1000)

    def flip_bit(content: bytes) -> bytes:
        return content[:20] + bytes([content[20] ^ 1]) + content[21:]

    def recompute_checksum(content: bytes) -> bytes:
        return content[:-4] + zlib.crc32(content[:-4]).to_bytes(4, "little")

    assert np.array_equal(
        decode_blocks(Header.from_bytes(header), [blocks[3]])[0], ids[3000:4000]
    )
    for message, frame in {
        "Block 4 does not match": (header, [*blocks[:4], flip_bit(blocks[4])]),
        "Block 4 does not decode": (
            header,
            [*blocks[:4], recompute_checksum(flip_bit(blocks[4]))],
        ),
        "The header": (flip_bit(header), blocks),
        "announces": (header, blocks[1:]),
    }.items():
        with pytest.raises(CorruptFrameError, match=message):
            decode_frame(*frame)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_text_encoder_matches_reference_tokenizer(name):
    encoder = TextEncoder(tokenizer_path(name).read_bytes())
    special_char_texts = ["a ́b 's\x0bIT'S\x85x", "  　 a<|endoftext|>b \x1c"]
    special_char_texts += [
        "Élan, ÉLAN!!) J\u030c. <|ENDOFTEXT|> end.\" it's. x1. a_b, İ; ß$%"
    ]
    for texts in (special_char_texts, [text for _, text in EDGE_CASE_ROWS]):
        actual = encoder.encode(pa.array(texts))
        assert [
            list(actual[i]) for i in range(len(texts))
        ] == encode_with_reference_tokenizer(texts, name)


def test_sample_documents_read_back_in_order(spark, sample_dir):
    docs = rows(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    expected, offset = [], 0
    for (doc_id, _), ids in zip(
        docs, encode_with_reference_tokenizer([text for _, text in docs]), strict=True
    ):
        expected.append((doc_id, offset, len(ids) + 1, zlib.crc32(packed(ids))))
        offset += len(ids) + 1
    assert rows(token_stream(spark, sample_dir)) == expected


def test_edge_case_rows_form_contiguous_stream_across_frames(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    write_token_files(
        create_edge_case_documents(session),
        f"{tmp_path}/t",
        1,
        frame_ids=50,
        block_ids=300,
    )
    actual = rows(
        read_token_files(spark, f"{tmp_path}/t"), "start", "n_tokens", "doc_id", "ids"
    )
    offsets, lengths, doc_ids, packed_ids = zip(*actual, strict=True)
    assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
    assert doc_ids == (-5, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9, 9, None, None)
    expected_doc_ids, texts = zip(*EDGE_CASE_ROWS, strict=True)
    expected = zip(
        expected_doc_ids,
        map(packed, encode_with_reference_tokenizer(texts)),
        strict=True,
    )
    assert sorted(zip(doc_ids, packed_ids), key=nulls_first) == sorted(
        expected, key=nulls_first
    )


def test_empty_table(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/t", end_id=1)
    assert read_token_files(spark, f"{tmp_path}/t").isEmpty()
