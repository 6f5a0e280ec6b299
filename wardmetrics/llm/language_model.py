"""Score documents with a causal self-attention model trained on the corpus itself.

Training uses no sampling. Spark counts the words in all training texts, which gives both the
subword counts used to build the network and a word-unigram baseline for comparison. The network is
then trained for one epoch.

Texts are hash-partitioned into *shards* of roughly equal size. A replica of the network is trained
on each shard, and Spark averages their weights (Zinkevich et al., 2010). Training runs in phases:
the first has one shard, and each later phase starts from the previous average and has four times as
many. A replica's training data and its order depend only on the texts, so the model is independent
of the input partitioning and the number of tasks.
"""

import base64
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from wardmetrics.llm.attention import Network, ModelConfig, Windows
from wardmetrics.llm.common.batches import Columns, map_chunks, map_partitions
from wardmetrics.llm.common.memo import WordCache
from wardmetrics.llm.common.ragged import Ragged, lengths_to_offsets
from wardmetrics.llm.common.training import Adam, Weights
from wardmetrics.llm.common.vocabularies import read_vocabulary
from wardmetrics.llm.common.words import Words, wrap_texts, utf8_bytes
from wardmetrics.llm.unigrams import PARTIAL_SCHEMA, Unigrams
from wardmetrics.operators.skew import get_shuffle_partitions

DEFAULT_TOKENIZER = "byte_bpe_multi_50k.tiktoken"
# Approximate number of tokens each replica is trained on.
TOKENS_PER_SHARD = 2**21

# Split text into runs of letters, digits and other symbols before applying BPE merges.
_PRETOKENIZE_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+| "
# BPE merging is quadratic in the length of a run, so longer words are encoded in chunks.
_MAX_PRETOKEN_LENGTH = 256

# The shard count and the batch size both grow by this factor in each phase.
_GROWTH_FACTOR = 4
# Each shard is read in this many parts, and windows are shuffled within each part.
_PARTS_PER_SHARD = 8
_PIECE_BYTES = 2**22
_FIRST_WINDOWS_PER_STEP = 512
_MOST_WINDOWS_PER_STEP = 8192
# Inverse time decay: the learning rate is halved after this many tokens and keeps decreasing.
_RATE, _IDS_TO_HALF_RATE = 0.04, 2**20
# Weights are summed in fixed point at this resolution, so the sum is order-independent.
_RESOLUTION = 2.0**-16


class SubwordTokenizer:
    """BPE tokenizer built from a ``tiktoken`` rank file. The end-of-text id follows the ranks."""

    def __init__(self, rank_file: bytes):
        self._rank_file = rank_file
        self.end_id = len(rank_file.splitlines())

    def of_texts(self, words: Words) -> Ragged:
        """Encode each text's words as token ids and append the end-of-text id."""
        (ids,) = self._memo.lookup(words)
        return ids.merge_rows(words.offsets).append_to_rows(self.end_id)

    def of_words(self, words: pa.Array) -> Ragged:
        """Encode each word, with a leading space, as token ids."""
        prefixed = utf8_bytes(wrap_texts(" ", words, ""))
        long_words = np.flatnonzero(prefixed.lengths > _MAX_PRETOKEN_LENGTH)
        split_points = prefixed.offsets[
            np.column_stack([long_words, long_words + 1]).ravel()
        ]
        chunks = []
        for index, segment in enumerate(np.split(prefixed.values, split_points)):
            text = segment.tobytes().decode()
            size = _MAX_PRETOKEN_LENGTH if index % 2 else len(text) + 1
            chunks += [
                text[start : start + size] for start in range(0, len(text) + 1, size)
            ]
        ids = np.concatenate(
            [self._encoding.encode_to_numpy(chunk) for chunk in chunks]
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._byte_lengths[ids]), prefixed.offsets
        )
        return Ragged(ids.astype(np.min_scalar_type(self.end_id)), offsets)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self._rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _byte_lengths(self) -> np.ndarray:
        return np.array(
            [len(t) for t in self._encoding.decode_tokens_bytes(range(self.end_id))]
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(lambda words: [self.of_words(words)])


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the word counts of its training texts. Both lowercase ASCII letters."""

    subwords: Broadcast
    network: Broadcast
    weights: Weights
    unigrams: Unigrams

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        tokenizer_path: str | None = None,
        config: ModelConfig = ModelConfig(),
        lot_ids: int = TOKENS_PER_SHARD,
    ) -> "LanguageModel":
        """Fit the model on all rows of ``docs``. Empty input gives a uniform distribution."""
        sc = docs.sparkSession.sparkContext
        tokenizer = sc.broadcast(
            SubwordTokenizer(read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER))
        )
        unigrams = Unigrams.count(docs)
        counts = _count_subwords(unigrams.counts, tokenizer)
        network = sc.broadcast(Network(counts, config))

        phase_bounds = [math.ceil(counts.sum() / lot_ids)]
        while phase_bounds[0]:
            phase_bounds.insert(
                0, max(phase_bounds[0] // _GROWTH_FACTOR, phase_bounds[0] > 1)
            )
        hashed = docs.select("text", xxhash64("doc_id", "text").alias("draw"))
        hashed = hashed.withColumn(
            "part", pmod("draw", lit(phase_bounds[-1] * _PARTS_PER_SHARD))
        )
        shard_id = floor(col("part") / _PARTS_PER_SHARD).cast("int")

        weights = network.value.initial_weights()
        for phase, (start, end) in enumerate(pairwise(map(int, phase_bounds))):
            num_partitions = min(end - start, get_shuffle_partitions(docs.sparkSession))
            shards = hashed.where(shard_id.between(start, end - 1)).repartitionById(
                num_partitions, shard_id
            )
            training_phase = _TrainingPhase(
                tokenizer, network, weights, phase, phase * lot_ids
            )
            weights = training_phase.run(shards.sortWithinPartitions("part", "draw"))
        return cls(tokenizer, network, weights, unigrams)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each full text plus its end-of-text token, the only token of a null or empty text.

        Returns ``doc_id``, the network's log10 probability ``score`` over ``n_subwords`` tokens,
        and the baseline's ``n_tokens``, ``n_known`` and ``base_score`` (see ``Unigrams``).
        """
        tokenizer = self.subwords
        network = self.network
        weights = self.weights
        frequent_words = self.unigrams.frequent

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            words = Words.split(chunk["text"], fold_case=True)
            ids = tokenizer.value.of_texts(words)
            return {
                "doc_id": chunk["doc_id"],
                "n_subwords": ids.lengths,
                "score": network.value.log_probabilities(weights, ids).sums()
                / np.log(10),
                **frequent_words.value.partial_scores(words),
            }

        schema = f"doc_id long, n_subwords long, score double, {PARTIAL_SCHEMA}"
        partial_scores = map_chunks(docs.select("doc_id", "text"), score_chunk, schema)
        return self.unigrams.complete(partial_scores)


def _count_subwords(word_counts: DataFrame, tokenizer: Broadcast) -> np.ndarray:
    """Compute token counts from word counts. The empty word represents the end of a text."""
    end_id = tokenizer.value.end_id

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(end_id + 1, np.int64)
        for batch in batches:
            ids = tokenizer.value.of_words(batch["word"])
            is_end = (utf8_bytes(batch["word"]).lengths == 0)[ids.owners]
            counts = batch["count"].to_numpy()[ids.owners]
            np.add.at(totals, np.where(is_end, end_id, ids.values), counts)
        yield {"id": np.flatnonzero(totals), "count": totals[totals > 0]}

    partial_counts = map_partitions(word_counts, count_tokens, "id long, count long")
    ids, counts = partial_counts.groupBy("id").sum("count").toArrow().columns
    return np.bincount(ids.to_numpy(), counts.to_numpy(), end_id + 1)


@dataclass(frozen=True)
class _TrainingPhase:
    """A training phase. Replicas begin from ``start``, weights trained on ``ids_before`` tokens."""

    subwords: Broadcast
    network: Broadcast
    start: Weights
    number: int
    ids_before: int

    def run(self, shards: DataFrame) -> Weights:
        """Train one replica per shard and return their mean weights.

        Each shard must be in a single partition, sorted by ``part``.
        """
        deltas = map_partitions(shards, self._summed_changes, "place int, value long")
        indices, values = deltas.groupBy("place").sum("value").toArrow().columns
        sizes = [weights.size for weights in self.start.values()]
        sums = np.bincount(indices.to_numpy(), values.to_numpy(), sum(sizes) + 1)
        mean_deltas = np.split(sums / max(sums[-1], 1), np.cumsum(sizes))
        return {
            name: weights + delta.reshape(weights.shape).astype(weights.dtype)
            for (name, weights), delta in zip(
                self.start.items(), mean_deltas, strict=False
            )
        }

    def _summed_changes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Sum the weight deltas of a partition's replicas. The last element counts the replicas."""
        total = np.zeros(1, np.int64)
        for _, parts in groupby(
            _group_texts_by_part(batches), lambda part: part[0] // _PARTS_PER_SHARD
        ):
            replica = self._trained_copy(map(itemgetter(1), parts))
            deltas = [
                (replica[name] - weights).ravel()
                for name, weights in self.start.items()
            ]
            total = total + np.rint(
                np.concatenate([*deltas, [1]]) / _RESOLUTION
            ).astype(np.int64)
        yield {"place": np.flatnonzero(total), "value": total[total != 0]}

    def _trained_copy(self, parts: Iterable[pa.Array]) -> Weights:
        network = self.network.value
        tokens_seen = self.ids_before
        weights = {name: values.copy() for name, values in self.start.items()}
        optimiser = Adam(weights)
        rng = np.random.default_rng(0)
        batch_size = _FIRST_WINDOWS_PER_STEP * _GROWTH_FACTOR**self.number
        for texts in parts:
            ids = self.subwords.value.of_texts(Words.split(texts, fold_case=True))
            windows = Windows.over(ids, network.shape.window, network.shape.window)
            order = rng.permutation(len(windows.own))
            num_steps = max(
                round(len(order) / min(batch_size, _MOST_WINDOWS_PER_STEP)), 1
            )
            for batch_indices in np.array_split(order, num_steps):
                batch = Windows(*(field[batch_indices] for field in windows))
                learning_rate = _RATE / (1 + tokens_seen / _IDS_TO_HALF_RATE)
                optimiser.step(network.gradients(weights, batch), learning_rate)
                tokens_seen += batch.own.size
        return weights


def _group_texts_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    """Group texts by ``part`` across batch boundaries, splitting oversized parts into chunks."""

    def iter_slices() -> Iterator[tuple[tuple[int, int], pa.Array]]:
        last_part, bytes_read = None, 0
        for batch in batches:
            parts = batch["part"].to_numpy()
            sizes = utf8_bytes(batch["text"]).lengths + 1
            for first, end in pairwise(
                np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
            ):
                offsets = lengths_to_offsets(sizes[first:end]) + bytes_read * (
                    parts[first] == last_part
                )
                last_part = parts[first]
                bytes_read = offsets[-1]
                chunk_ids = offsets[:-1] // _PIECE_BYTES
                for start, stop in pairwise(
                    np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
                ):
                    yield (last_part, chunk_ids[start]), batch["text"][
                        first + start : first + stop
                    ]

    for (part, _), group in groupby(iter_slices(), itemgetter(0)):
        yield part, pa.concat_arrays([texts for _, texts in group])
