"""A quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages, labelled only at the bag level. Each passage is encoded, the
encodings are pooled with gated attention, and the pooled vector is scored. The attention weights
show which passages drove the score.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardmetrics.llm.common.batches import iter_chunks, to_struct_array, make_text_udf
from wardmetrics.llm.common.hashing import mix64, window_hashes
from wardmetrics.llm.common.ragged import Ragged
from wardmetrics.llm.common.training import (
    Adam,
    Weights,
    sample_cost,
    sample_texts,
    sigmoid,
)
from wardmetrics.llm.common.words import Words, window_starts

# Maximum total size of the labelled documents used for training.
MAX_TRAINING_BYTES = 12 * 2**20
PASSAGE_WORDS = 48
THRESHOLD = 0.5

# Each ASCII character has its own bin; the remaining byte values share sixteen bins.
_BYTE_BINS = np.concatenate([np.arange(128), 128 + np.arange(128) // 8])
# Byte classes: lowercase, uppercase, digits, whitespace, other ASCII, and non-ASCII as a fallback.
_BYTE_CLASS_PREDICATES = (
    bytes.islower,
    bytes.isupper,
    bytes.isdigit,
    bytes.isspace,
    bytes.isascii,
)
_LENGTH_BINS, _WORD_BINS = 16, 64

_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_STEPS = 500
_BAGS_PER_STEP = 64
_RATE = 0.01
_DECAY = 0.3


class _ForwardResult(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted weights, and the mean passage features used to centre the model's inputs."""

    weights: Weights
    centre: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_bytes: int = MAX_TRAINING_BYTES,
    ) -> "QualityClassifier":
        """Train on a sample of the documents whose ``quality`` in ``labels`` is 0 or 1.

        Null labels and ids are ignored, and conflicting labels resolve to the minimum. With no
        examples, every score is 0.5. Very long texts are trained on in part but scored in full.
        """
        valid_labels = labels.where(col("quality").isin(0, 1)).groupBy("doc_id")
        valid_labels = valid_labels.agg(F.min("quality").cast("int").alias("label"))
        examples = docs.select("doc_id", "text", sample_cost()).join(
            valid_labels, "doc_id"
        )
        sample = sample_texts(examples, max_training_bytes)

        empty_features = extract_passage_features(pa.array([""])).values[0]
        if not len(sample):
            return cls(initial_weights(len(empty_features)), empty_features)
        parts = [
            extract_passage_features(chunk["text"]) for chunk in iter_chunks([sample])
        ]
        features = np.concatenate([part.values for part in parts])
        feature_means = features.mean(axis=0)
        features -= feature_means
        bags = Ragged.from_lengths(
            features, np.concatenate([part.lengths for part in parts])
        )
        return cls(_train(bags, sample["label"].to_numpy()), feature_means)

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (the probability of label 1) and per-passage ``attention``.

        A text that is null or has no words is treated as a single empty passage.
        """
        return make_text_udf(
            self._assess, "struct<score: double, attention: array<float>>"
        )(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score``, ``predicted`` label and ``attention``."""
        scored = docs.select("doc_id", self.assess("text").alias("found"))
        predicted = (col("found.score") >= THRESHOLD).cast("int").alias("predicted")
        return scored.select("doc_id", "found.score", predicted, "found.attention")

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows with a predicted label of 1, preserving all columns."""
        return docs.where(self.assess("text")["score"] >= THRESHOLD)

    def _assess(self, texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts)
        result = forward(self.weights, bags.with_values(bags.values - self.centre))
        return to_struct_array(
            score=result.scores, attention=bags.nest(pa.array(result.attention))
        )


def extract_passage_features(texts: pa.Array) -> Ragged:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words and featurize them.

    Features are square roots of the relative frequencies of characters, word lengths, hashed words
    and three kinds of repeat: the previous word, a word in the passage, or a trigram in the text.
    """
    words = Words.split(texts)
    lengths = np.diff(words.offsets)
    passages = Ragged.ranges(
        np.zeros_like(lengths), np.maximum(-(-lengths // PASSAGE_WORDS), 1)
    )
    rows = passages.owners
    n_passages = len(passages.values)
    first_word = (
        words.offsets[rows] + passages.values * lengths[rows] // passages.lengths[rows]
    )
    first_byte = words.texts.offsets[rows]
    first_byte[passages.values > 0] = words.starts[first_word[passages.values > 0]]
    n_words = np.diff(first_word, append=len(words))
    n_bytes = np.diff(first_byte, append=len(words.texts.values))

    def histogram(bins: np.ndarray, sizes: np.ndarray, n_bins: int) -> np.ndarray:
        flat_idx = np.repeat(np.arange(n_passages) * n_bins, sizes)
        flat_idx += bins
        counts = np.bincount(flat_idx, minlength=n_passages * n_bins).reshape(
            n_passages, n_bins
        )
        return np.divide(counts, np.maximum(sizes, 1)[:, None], dtype=np.float32)

    trigrams = window_starts(words.offsets, 3)
    repeats = np.zeros((3, len(words)), np.int8)
    repeats[0, 1:] = words.hashes[1:] == words.hashes[:-1]
    repeats[0, words.offsets[:-1][lengths > 0]] = 0
    repeats[1] = _is_duplicate_hash(
        words.hashes ^ np.repeat(mix64(np.arange(n_passages)), n_words)
    )
    text_salt = np.repeat(mix64(np.arange(len(texts))), trigrams.lengths)
    repeats[2, trigrams.values] = _is_duplicate_hash(
        window_hashes(words.hashes, 3)[trigrams.values] ^ text_salt
    )
    features = [
        histogram(words.texts.values, n_bytes, 256) @ _BYTE_INDICATORS,
        histogram(
            np.minimum(words.ends - words.starts, _LENGTH_BINS) - 1,
            n_words,
            _LENGTH_BINS,
        ),
        histogram((words.hashes % _WORD_BINS).view(np.int64), n_words, _WORD_BINS),
        *(histogram(is_repeat, n_words, 2)[:, 1:] for is_repeat in repeats),
        n_words[:, None] / PASSAGE_WORDS,
    ]
    return passages.with_values(np.sqrt(np.hstack(features, dtype=np.float32)))


def initial_weights(n_features: int) -> Weights:
    rng = np.random.default_rng(0)

    def init_normal(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims)).astype(np.float32)

    return {
        "encoder": init_normal(n_features, _ENCODING_SIZE),
        "encoder_bias": np.zeros(_ENCODING_SIZE, np.float32),
        "content": init_normal(_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_normal(_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": init_normal(_ATTENTION_SIZE),
        "output": np.zeros(_ENCODING_SIZE, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(weights: Weights, bags: Ragged) -> _ForwardResult:
    """Score non-empty bags of passages, keeping the activations needed for backpropagation."""
    encoded = np.tanh(bags.values @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        logits - np.maximum.reduceat(logits, bags.offsets[:-1])[bags.owners]
    )
    attention /= bags.with_values(attention).sums()[bags.owners]
    pooled = bags.with_values(encoded * attention[:, None]).sums()
    scores = sigmoid(
        (pooled @ weights["output"] + weights["output_bias"]).astype(np.float64)
    )
    return _ForwardResult(encoded, content, gate, attention, pooled, scores)


def gradients(weights: Weights, bags: Ragged, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean log loss over the bags."""
    encoded, content, gate, attention, pooled, scores = forward(weights, bags)
    errors = ((scores - labels) / len(bags)).astype(encoded.dtype)
    weighted_errors = errors[bags.owners] * attention
    d_logits = weighted_errors * ((encoded - pooled[bags.owners]) @ weights["output"])
    d_gated = np.outer(d_logits, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_preactivation = (d_encoded + np.outer(weighted_errors, weights["output"])) * (
        1 - encoded**2
    )
    return {
        "encoder": bags.values.T @ d_preactivation,
        "encoder_bias": d_preactivation.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": d_logits @ (content * gate),
        "output": errors @ pooled,
        "output_bias": errors.sum(keepdims=True),
    }


def _train(bags: Ragged, labels: np.ndarray) -> Weights:
    weights = initial_weights(bags.values.shape[1])
    optimiser = Adam(weights, _DECAY)
    rng = np.random.default_rng(0)
    for step in range(_STEPS):
        batch = rng.choice(len(bags), min(len(bags), _BAGS_PER_STEP), replace=False)
        learning_rate = _RATE * (1 - step / _STEPS)
        optimiser.step(
            gradients(weights, bags.take(batch), labels[batch]), learning_rate
        )
    return weights


def _is_duplicate_hash(hashes: np.ndarray) -> np.ndarray:
    """Flag each hash that duplicates an earlier one, comparing only the high bits."""
    bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    )
    duplicates = sorted_keys[1:][(sorted_keys[1:] ^ sorted_keys[:-1]) >> bits == 0]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[duplicates & (2**bits - 1)] = True
    return is_duplicate


def _build_byte_indicators() -> np.ndarray:
    """One-hot encode the bin and the class of each byte value."""
    matches = np.array(
        [
            [check(bytes([b])) for check in (*_BYTE_CLASS_PREDICATES, bool)]
            for b in range(256)
        ]
    )
    columns = [
        np.eye(codes.max() + 1)[codes] for codes in (_BYTE_BINS, matches.argmax(axis=1))
    ]
    return np.hstack(columns, dtype=np.float32)


_BYTE_INDICATORS = _build_byte_indicators()
