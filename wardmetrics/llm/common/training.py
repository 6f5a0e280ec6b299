"""Utilities for training small models: size-limited sampling and an optimiser."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

type Weights = dict[str, np.ndarray]

# Per-row overhead added to the text size, so the byte budget also limits the row count.
_ROW_BYTES = 256
# Bucket sizes halve over this many buckets, so some fit the budget at any corpus size.
_BUCKETS_PER_HALVING = 32
_PASSAGES_PER_BUDGET = 8


def sample_cost() -> Column:
    """Return the ``cost`` column for ``sample_texts``. Add it before joins to prune ``text``."""
    return (coalesce(octet_length("text"), lit(0)) + _ROW_BYTES).alias("cost")


def sample_texts(
    examples: DataFrame, max_bytes: int, balanced: bool = False
) -> pa.RecordBatch:
    """Collect a sample of ``text`` and integer ``label`` with total cost at most ``max_bytes``.

    Rows are bucketed by a hash of ``doc_id``, and whole buckets that fit the budget are selected,
    so the sample does not depend on partitioning. If ``balanced``, each label gets an equal budget.
    A text longer than an eighth of its budget is cropped to that size at a pseudorandom offset, so
    labels that have only long texts are not dropped.
    """
    num_strata = examples.select("label").distinct().count() if balanced else 1
    max_passage_bytes = max(max_bytes // (_PASSAGES_PER_BUDGET * max(num_strata, 1)), 1)
    uniform_hash = (shiftrightunsigned(xxhash64("doc_id"), 11) + 1) / 2.0**53
    bucket = floor(log2(uniform_hash) * _BUCKETS_PER_HALVING)
    stratum = col("label") if balanced else lit(0)
    cost = least("cost", lit(max_passage_bytes + _ROW_BYTES))
    bucketed = examples.select(
        stratum.alias("stratum"), bucket.alias("lot"), cost.alias("cost")
    )
    bucket_costs = sorted(bucketed.groupBy("stratum", "lot").sum("cost").collect())

    selected_buckets = {stratum_id: [] for stratum_id, _, _ in bucket_costs}
    used_bytes = Counter()
    for stratum_id, bucket_id, cost in bucket_costs:
        if used_bytes[stratum_id] + cost <= max_bytes / len(selected_buckets):
            used_bytes[stratum_id] += cost
            selected_buckets[stratum_id].append(bucket_id)
    in_sample = lit(False)
    for stratum_id, ids in selected_buckets.items():
        if ids:
            in_sample |= (stratum == stratum_id) & array_contains(
                lit(np.array(ids)), bucket
            )
    num_starts = greatest(octet_length("text") - max_passage_bytes, lit(0)) + 1
    start = pmod(F.hash("doc_id"), num_starts) + 1
    passage = substring(col("text").cast("binary"), start, max_passage_bytes).alias(
        "text"
    )
    sample = examples.where(in_sample).select(passage, "label").toArrow()
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    # A passage may begin or end in the middle of a multi-byte UTF-8 character.
    texts = [
        (text or b"").decode(errors="ignore") for text in sample["text"].to_pylist()
    ]
    labels = sample["label"].combine_chunks()
    return pa.record_batch({"text": pa.array(texts, pa.string()), "label": labels})


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015) with weight decay. It updates weights in place."""

    _MEAN_KEPT, _SQUARE_KEPT, _EPSILON = 0.9, 0.99, 1e-12

    def __init__(self, weights: Weights, weight_decay: float = 0.0):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        # Both moments are stored as exponentially decayed sums, so normalise by their total weight.
        m_norm = (1 - self._MEAN_KEPT**self._steps) / (1 - self._MEAN_KEPT)
        v_norm = (1 - self._SQUARE_KEPT**self._steps) / (1 - self._SQUARE_KEPT)
        for name, gradient in gradients.items():
            weights = self._weights[name]
            m = self._means[name]
            v = self._squares[name]
            m *= self._MEAN_KEPT
            m += gradient
            v *= self._SQUARE_KEPT
            v += gradient * gradient
            if self._decay:
                weights *= 1 - learning_rate * self._decay
            weights -= (
                learning_rate * v_norm**0.5 / m_norm * m / np.sqrt(v + self._EPSILON)
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
