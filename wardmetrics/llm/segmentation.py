"""N-best SentencePiece segmentation of whole texts, and decoding of token ids back to text.

No piece crosses from a word into the following space, so a text's lattice is the concatenation of
its word lattices. Its best path joins the words' best paths, computed once per distinct word. The
next ``n - 1`` paths can differ from it only in the ``n - 1`` words with the smallest margin between
their best and second-best paths, so the backward A* search runs over just those words. Long words,
as in scripts without spaces, are split further at boundaries that no piece spans.

A BPE model has a merge order but no probabilities. Its piece probabilities are estimated from how
often the ``sentencepiece`` library emits each piece across all of the input texts.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    col,
    concat,
    posexplode,
    reverse,
    size,
    struct,
)
from sentencepiece import SentencePieceProcessor

from wardmetrics.llm.common.batches import (
    Columns,
    iter_chunks,
    map_chunks,
    map_partitions,
    make_text_udf,
)
from wardmetrics.llm.common.memo import WordCache
from wardmetrics.llm.common.ragged import Ragged
from wardmetrics.llm.common.vocabularies import read_vocabulary
from wardmetrics.llm.common.words import Words, code_points, from_utf8, utf8_bytes
from wardmetrics.llm.lattice import Arc, Lattice, PieceTrie

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"
_SPACE = ord(" ")
# Log probabilities are stored as integer multiples of this, so that sums and ties are exact.
_RESOLUTION = 2.0**-16
# As in sentencepiece, an unknown character scores this far below the least likely piece.
_UNKNOWN_PENALTY = 10.0
# Pseudocount added to every piece's count (additive smoothing).
_SMOOTHING = 0.01
# Words of more bytes than this are split between characters that are not adjacent in any piece.
_LONG_WORD_BYTES = 64
# Each entry holds a word's ids and two scores, so it takes more memory than in most word caches.
_MAX_CACHED_WORDS = 2**20

_EDIT_SCHEMA = "struct<at: int, removed: int, ids: array<int>>"
_SCHEMA = (
    "doc_id long, n_tokens long, score double, ids array<int>, "
    f"alternatives array<struct<score: double, edits: array<{_EDIT_SCHEMA}>>>, round_trip boolean"
)


def encode_n_best(
    docs: DataFrame, n: int = 4, model: "PieceModel | None" = None
) -> DataFrame:
    """Return each row's ``doc_id`` and up to ``n`` best segmentations of its text.

    The best has ``ids``, ``n_tokens`` and its log probability as ``score``; ``round_trip`` is true
    if those ids decode to the text. The others are ranked in ``alternatives``, each as a ``score``
    and ``edits`` to the best: from index ``at``, replace ``removed`` ids with ``ids``.
    Ties are broken deterministically. A null or empty text has one segmentation, with no ids.
    Runtime is linear in text length, with or without spaces. ``model`` defaults to the published
    model, fitted to ``docs``.
    """
    if n < 1:
        raise ValueError("Ask for at least one segmentation")
    model_bc = docs.sparkSession.sparkContext.broadcast(model or PieceModel.fit(docs))

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        return {"doc_id": chunk["doc_id"], **model_bc.value.encode(chunk["text"], n)}

    return map_chunks(docs.select("doc_id", "text"), encode_chunk, _SCHEMA)


def encode_by_merges(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` from the ``sentencepiece`` library.

    Use this for models trained on the library's tokenization. A null or empty text has no ids.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "ids": model_bc.value.merged_ids(chunk["text"]).to_arrow(),
        }

    return map_chunks(
        docs.select("doc_id", "text"), encode_chunk, "doc_id long, ids array<int>"
    )


def expand_alternatives(encoded_df: DataFrame) -> DataFrame:
    """Explode ``encode_n_best`` output to one ``(doc_id, rank, score, ids)`` row per segmentation."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["at"] + edit["removed"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["at"]), edit["ids"], suffix)

    best = struct("score", array().cast(f"array<{_EDIT_SCHEMA}>").alias("edits"))
    ranked = posexplode(array_prepend("alternatives", best)).alias("rank", "path")
    ids = aggregate(reverse("path.edits"), "ids", apply_edit).alias("ids")
    rank = (col("rank") + 1).alias("rank")
    return encoded_df.select("doc_id", "ids", ranked).select(
        "doc_id", rank, "path.score", ids
    )


def decode_ids(ids: Column | str, model_path: str | None = None) -> Column:
    """Decode an array of ids to text, skipping control ids, nulls and out-of-vocabulary ids."""
    return make_text_udf(PieceModel.load(model_path).decode_to_text, "string")(
        array_compact(ids)
    )


class PieceModel:
    """The pieces and scores of a SentencePiece model.

    A unigram model's scores are log probabilities. For a BPE model they are estimated from
    ``counts``, or uniform if omitted; its best path may differ from the result of BPE merging.
    Text is not normalised, so with byte fallback every text round-trips exactly.
    """

    def __init__(self, model_file: bytes, counts: np.ndarray | None = None):
        sp = SentencePieceProcessor(model_proto=model_file)
        pieces = sp.id_to_piece(list(range(len(sp))))
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        vocab = {
            piece.replace(_SPACE_MARK, " "): piece_id
            for piece_id, piece in enumerate(pieces)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if any(" " in piece.lstrip(" ") for piece in vocab):
            raise ValueError("Models whose pieces span several words are not supported")

        piece_ids = list(vocab.values())
        log_probs = np.array(sp.get_score(piece_ids))
        self.needs_counts = (log_probs == np.round(log_probs)).all()
        if self.needs_counts:
            smoothed = (np.zeros(len(pieces)) if counts is None else counts)[
                piece_ids
            ] + _SMOOTHING
            log_probs = np.log(smoothed / smoothed.sum())
        scores = np.zeros(len(pieces), np.int64)
        scores[piece_ids] = np.rint(log_probs / _RESOLUTION)
        self.trie = PieceTrie(
            vocab, scores, scores.min() - int(_UNKNOWN_PENALTY / _RESOLUTION)
        )
        self._opens_with_space = sp.normalize("a") != "a"
        self._byte_ids = np.array(
            sp.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )

        self._model_file = model_file
        self._joined = np.unique(
            [ord(a) << 21 | ord(b) for p in vocab for a, b in pairwise(p)]
        )

        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        for byte, piece_id in enumerate(self._byte_ids.tolist()):
            id_to_bytes[piece_id] = bytes([byte]) if sp.is_byte(piece_id) else b""
        piece_bytes = [
            id_to_bytes.get(piece_id, b"") for piece_id in range(len(pieces) + 1)
        ]
        self._spelling = Ragged.from_lists(piece_bytes, np.uint8)

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        return cls(read_vocabulary(path, DEFAULT_MODEL))

    @classmethod
    def fit(cls, docs: DataFrame, path: str | None = None) -> "PieceModel":
        """Load the model at ``path``, counting piece frequencies over all of ``docs`` if needed."""
        model = cls.load(path)
        if not model.needs_counts:
            return model
        model_bc = docs.sparkSession.sparkContext.broadcast(model)

        def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            totals = np.zeros(model_bc.value.trie.unknown, np.int64)
            for chunk in iter_chunks(batches):
                totals += np.bincount(
                    model_bc.value.merged_ids(chunk["text"]).values, None, len(totals)
                )
            yield {"id": np.flatnonzero(totals), "count": totals[totals > 0]}

        partition_counts = map_partitions(
            docs.select("text"), count_pieces, "id long, count long"
        )
        ids, counts = partition_counts.groupBy("id").sum("count").toArrow().columns
        return cls(
            model._model_file,
            np.bincount(ids.to_numpy(), counts.to_numpy(), model.trie.unknown),
        )

    def merged_ids(self, texts: pa.Array) -> Ragged:
        """Tokenize each text with ``sentencepiece``, encoding each distinct word only once."""
        words = self._words(utf8_bytes(texts))
        return self._library_memo.lookup(words)[0].merge_rows(words.offsets)

    def encode(self, texts: pa.Array, n: int) -> Columns:
        """Compute the ``encode_n_best`` output columns for an array of texts."""
        text_bytes = utf8_bytes(texts)
        words = self._shortened(self._words(text_bytes))
        word_ids, scores, margins = self._memo.lookup(words)
        ids = word_ids.merge_rows(words.offsets)
        total_scores = words.by_text(scores).sums()

        candidates = _smallest_k_indices(words.by_text(margins), n - 1)
        candidate_chars = code_points(words.strings(candidates.values))
        lattice = Lattice(
            self.trie, candidate_chars.merge_rows(candidates.offsets), candidate_chars
        )
        pos_to_word = candidate_chars.with_values(
            candidates.values[candidate_chars.owners]
        )
        pos_to_word = (
            pos_to_word.merge_rows(candidates.offsets)
            .append_to_rows(-1)
            .values.tolist()
        )

        def group_by_word(arcs: list[Arc]) -> dict[int, list[Arc]]:
            return {
                w: list(group)
                for w, group in groupby(arcs, lambda a: pos_to_word[a.end - 1])
            }

        def build_edit(text_idx: int, word_idx: int, arcs: list[Arc]) -> dict:
            start, end = (
                word_ids.offsets[word_idx : word_idx + 2] - ids.offsets[text_idx]
            )
            return {
                "at": start,
                "removed": end - start,
                "ids": self._ids_of(arcs, lattice),
            }

        def find_alternatives(text_idx: int) -> list[dict]:
            paths = lattice.paths(text_idx, n)
            (best_score, best), *others = [
                (score, group_by_word(arcs)) for score, arcs in paths
            ]
            return [
                {
                    "score": (total_scores[text_idx] + score - best_score)
                    * _RESOLUTION,
                    "edits": [
                        build_edit(text_idx, w, arcs)
                        for w, arcs in path.items()
                        if arcs != best[w]
                    ],
                }
                for score, path in others
            ]

        decoded = self.decode(ids)
        return {
            "n_tokens": ids.lengths,
            "score": total_scores * _RESOLUTION,
            "ids": ids.to_arrow(),
            "alternatives": [
                find_alternatives(text_idx) for text_idx in range(len(texts))
            ],
            "round_trip": pc.equal(from_utf8(decoded), from_utf8(text_bytes)),
        }

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of ids to UTF-8 bytes."""
        texts = self._spelling.take(ids.values).merge_rows(ids.offsets)
        starts = texts.offsets[:-1][texts.lengths > 0]
        prefix_positions = starts[
            (texts.values[starts] == _SPACE) & self._opens_with_space
        ]
        offsets = texts.offsets - np.searchsorted(prefix_positions, texts.offsets)
        return Ragged(np.delete(texts.values, prefix_positions), offsets)

    def decode_to_text(self, id_lists: pa.Array) -> list[str]:
        """Decode to strings, skipping out-of-range ids and replacing invalid UTF-8 with U+FFFD."""
        ids = Ragged.from_arrow(id_lists)
        texts = self.decode(
            ids.where((ids.values >= 0) & (ids.values < len(self._spelling)))
        )
        return [
            texts[row].tobytes().decode(errors="replace") for row in range(len(texts))
        ]

    def _words(self, texts: Ragged) -> Words:
        """Add the model's prefix space, if it uses one, then split before every run of spaces."""
        if self._opens_with_space:
            starts = texts.offsets[:-1][texts.lengths > 0]
            offsets = texts.offsets + np.searchsorted(starts, texts.offsets)
            texts = Ragged(np.insert(texts.values, starts, _SPACE), offsets)
        is_space = texts.values == _SPACE
        is_boundary = np.zeros(len(is_space) + 1, bool)
        is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words(texts, boundaries[:-1], boundaries[1:])

    def _shortened(self, words: Words) -> Words:
        long_idx = np.flatnonzero(words.ends - words.starts > _LONG_WORD_BYTES)
        if not len(long_idx):
            return words
        offsets = Ragged.ranges(
            words.starts[long_idx], words.ends[long_idx] - words.starts[long_idx]
        ).values
        offsets = offsets[words.texts.values[offsets] & 0xC0 != 0x80]
        chars = code_points(words.strings(long_idx)).values.astype(np.int64)
        split_offsets = offsets[1:][
            ~np.isin(chars[:-1] << 21 | chars[1:], self._joined)
        ]
        boundaries = np.union1d(np.append(words.starts, words.ends[-1]), split_offsets)
        return Words(words.texts, boundaries[:-1], boundaries[1:])

    @cached_property
    def _library_memo(self) -> WordCache:
        sp = SentencePieceProcessor(model_proto=self._model_file, num_threads=1)
        prefix_len = int(self._opens_with_space)

        def encode_words(words: pa.Array) -> list[Ragged]:
            stripped = (
                pc.utf8_slice_codeunits(words, prefix_len)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            return [Ragged.from_lists(sp.encode(stripped), np.min_scalar_type(len(sp)))]

        return WordCache(encode_words, _MAX_CACHED_WORDS)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._segment_words, _MAX_CACHED_WORDS)

    def _segment_words(self, words: pa.Array) -> list[Ragged | np.ndarray]:
        """Return each word's best-path ids, score, and margin over the second-best path."""
        lattice = Lattice(self.trie, code_points(words))
        pieces, ends = lattice.best_paths()
        is_unknown = pieces.values == self.trie.unknown
        unknown_chars = [
            chr(cp).encode() for cp in lattice.points[ends[is_unknown] - 1].tolist()
        ]
        fallback = Ragged.from_lists(unknown_chars, np.uint8)
        lengths = np.ones(len(is_unknown), np.int64)
        lengths[is_unknown] = fallback.lengths
        ids = np.repeat(pieces.values, lengths)
        ids[np.repeat(is_unknown, lengths)] = self._byte_ids[fallback.values]
        ids_by_word = Ragged.from_lengths(ids, lengths).merge_rows(pieces.offsets)
        return [ids_by_word, lattice.best_scores, lattice.margins]

    def _ids_of(self, arcs: list[Arc], lattice: Lattice) -> list[int]:
        ids = []
        for end, piece_id in arcs:
            if piece_id == self.trie.unknown:
                ids += self._byte_ids[
                    list(chr(lattice.points[end - 1]).encode())
                ].tolist()
            else:
                ids.append(piece_id)
        return ids


def _smallest_k_indices(rows: Ragged, k: int) -> Ragged:
    """Return the sorted flat indices of each row's ``k`` smallest values, breaking ties by index."""
    remaining = rows.values.copy()
    sentinel = np.iinfo(rows.values.dtype).max
    starts = rows.offsets[:-1][rows.lengths > 0]
    lengths = rows.lengths[rows.lengths > 0]
    for _ in range(min(k, lengths.max(initial=0))):
        min_idx = np.flatnonzero(
            remaining == np.repeat(np.minimum.reduceat(remaining, starts), lengths)
        )
        remaining[min_idx[np.searchsorted(min_idx, starts)]] = sentinel
    return rows.with_values(np.arange(len(remaining))).where(remaining == sentinel)
