"""Write a corpus as compressed token ids and read it back.

The token ids of all documents form one stream in ascending ``doc_id`` order. The stream is split at
document boundaries into ``range_coder`` frames. Each frame is stored as one Parquet row along with
its documents' ids and lengths, so Spark's commit protocol makes the write safe against executor
loss. File names follow the order of the stream.
"""

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from wardmetrics.llm.common.batches import Columns, iter_chunks, map_partitions
from wardmetrics.llm.common.memo import WordCache
from wardmetrics.llm.common.ragged import Ragged, lengths_to_offsets
from wardmetrics.llm.common.vocabularies import read_vocabulary
from wardmetrics.llm.common.words import Words, from_utf8, utf8_bytes
from wardmetrics.llm.range_coder import (
    BLOCK_IDS,
    CorruptFrameError,
    decode_frame,
    encode_frame,
)
from wardmetrics.operators.skew import get_shuffle_partitions

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Flush a frame once it has this many token ids: enough blocks for efficient vectorised processing.
FRAME_IDS = 2**23

# ``offset`` is the number of token ids before a frame within its ``part`` (one file per part).
_FRAME_SCHEMA = (
    "offset long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "header binary, blocks array<binary>"
)
# Rows are megabytes long and already compressed.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_LATIN_LETTERS, _CLOSING = "A-Za-zÀ-ÖØ-öø-ÿ", '.,;:!?)"#$%&*'
# Used to detect how a tokenizer handles whitespace, case and each trailing punctuation character.
_PROBE_TEXT = " It's  12 o'clock,\tNaïve\r\nREADER?!\n\n(See §4.) " + " Then".join(
    ["", *_CLOSING]
)


class TextEncoder:
    """Encodes arrays of texts with a tokenizer from the ``tokenizers`` library.

    If the tokenizer discards whitespace, texts are encoded word by word, and each distinct word is
    tokenized only once. If it also lowercases and splits punctuation from letters, "Word," and
    "word" share the cached result.
    """

    def __init__(self, definition: bytes):
        self._definition = definition

    def encode(self, texts: pa.Array) -> Ragged:
        return (
            _encode_by_word(self._memo, texts) if self._memo else self._of_texts(texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _dtype(self) -> type:
        return np.uint16 if self._tokenizer.get_vocab_size() < 2**16 else np.uint32

    @cached_property
    def _memo(self) -> WordCache | None:
        """Return the most efficient word cache the tokenizer supports, or None if there is none."""
        words = _PROBE_TEXT.split()
        expected_ids, *ids_by_word = self._ids([_PROBE_TEXT, *words])
        if expected_ids != [token_id for ids in ids_by_word for token_id in ids]:
            return None
        stems = " ".join(_normalise_words(pa.array(words)).to_pylist())
        word_ids, stem_word_ids = (
            self._tokenizer.encode(text).word_ids for text in (_PROBE_TEXT, stems)
        )
        if (
            word_ids != stem_word_ids
            or expected_ids != self._of_stems(pa.array(stems.split())).values.tolist()
        ):
            return WordCache(lambda words: [self._of_texts(words)])
        stem_cache = WordCache(lambda stems: [self._of_stems(stems)])
        return WordCache(
            lambda words: [_encode_by_word(stem_cache, _normalise_words(words))]
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            e.ids
            for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _of_texts(self, texts: pa.Array) -> Ragged:
        return Ragged.from_lists(
            self._ids(texts.fill_null("").to_pylist()), self._dtype
        )

    def _of_stems(self, stems: pa.Array) -> Ragged:
        """Encode stems. Those with only a-z skip normalisation and pre-tokenization."""
        stems, tokenize = (
            stems.to_numpy(zero_copy_only=False),
            self._tokenizer.model.tokenize,
        )
        fallback_stems = [
            stem for stem in stems if not (stem.isascii() and stem.isalpha())
        ]
        fallback_ids = dict(zip(fallback_stems, self._ids(fallback_stems), strict=True))
        ids = [
            (
                fallback_ids[s]
                if s in fallback_ids
                else [token.id for token in tokenize(s)]
            )
            for s in stems
        ]
        return Ragged.from_lists(ids, self._dtype)


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    frame_ids: int = FRAME_IDS,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize every text, append ``end_id`` to it, and write the stream to a new directory.

    A null or empty text is encoded as just ``end_id``. Rows with a null id are written last. Rows
    with duplicate ids are all written, ordered by text hash.
    """
    spark = docs.sparkSession
    definition = read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER)
    encoder = spark.sparkContext.broadcast(TextEncoder(definition))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending, offset, size = [], 0, 0
        for chunk in iter_chunks(batches):
            ids = encoder.value.encode(chunk["text"]).append_to_rows(end_id)
            pending.append((pa.concat_arrays([chunk["doc_id"]]), ids))
            size += len(ids.values)
            if size >= frame_ids:
                yield _build_frame(pending, offset, block_ids)
                pending, offset, size = [], offset + size, 0
        if pending:
            yield _build_frame(pending, offset, block_ids)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    rows = docs.select(col("doc_id").cast("long"), "text")
    rows = rows.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    frames = map_partitions(rows, encode_partition, _FRAME_SCHEMA)
    frames.withColumn("part", spark_partition_id()).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the stream, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    frames = spark.read.schema(f"{_FRAME_SCHEMA}, part int").parquet(path)
    sizes = dict(frames.groupBy("part").sum("n_ids").collect())
    part_offsets = lengths_to_offsets(
        [sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)]
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in range(len(batch)):
                frame = {name: batch[name][row] for name in batch.schema.names}
                yield _decode_documents(frame, part_offsets[frame["part"].as_py()])

    return map_partitions(
        frames, decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_by_word(cache: WordCache, texts: pa.Array) -> Ragged:
    words = Words.split(texts)
    return cache.lookup(words)[0].merge_rows(words.offsets)


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z and split off trailing punctuation, only in words made of Latin letters."""
    is_latin_word = pc.match_substring_regex(
        words, f"^[{_LATIN_LETTERS}]+[{_CLOSING}]*$"
    )
    content = utf8_bytes(pc.if_else(is_latin_word, pc.ascii_lower(words), words))
    stem_lengths = pc.binary_length(
        pc.if_else(is_latin_word, pc.ascii_rtrim(words, _CLOSING), words)
    )
    spaced = np.insert(
        content.values, content.offsets[:-1] + stem_lengths.to_numpy(), ord(" ")
    )
    return from_utf8(Ragged.from_lengths(spaced, content.lengths + 1))


def _build_frame(
    documents: list[tuple[pa.Array, Ragged]], offset: int, block_ids: int
) -> Columns:
    doc_ids, token_chunks = zip(*documents, strict=True)
    ids = np.concatenate([chunk.values for chunk in token_chunks])
    header, blocks = encode_frame(ids, block_ids)
    return {
        "offset": [offset],
        "n_ids": [len(ids)],
        "doc_ids": [pa.concat_arrays(doc_ids).to_pylist()],
        "lengths": [np.concatenate([chunk.lengths for chunk in token_chunks])],
        "header": [header],
        "blocks": [blocks],
    }


def _decode_documents(frame: dict[str, pa.Scalar], part_offset: int) -> Columns:
    ids = decode_frame(frame["header"].as_py(), frame["blocks"].as_py())
    lengths = frame["lengths"].values.to_numpy()
    offsets = lengths_to_offsets(lengths)
    if offsets[-1] != len(ids):
        raise CorruptFrameError(
            "The lengths of the frame's documents do not add up to its ids"
        )
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    return {
        "doc_id": frame["doc_ids"].values,
        "start": part_offset + frame["offset"].as_py() + offsets[:-1],
        "n_tokens": lengths,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
    }
