"""Tests for the multiple-instance quality classifier."""

import math
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import rows, table
from wardmetrics.llm import quality_classifier
from wardmetrics.llm.common.ragged import Ragged
from wardmetrics.llm.common.words import Words
from wardmetrics.llm.quality_classifier import (
    PASSAGE_WORDS,
    QualityClassifier,
    extract_passage_features,
)
from wardmetrics.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id long, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 1])
    bags = Ragged.from_lengths(rng.normal(size=(8, 5)), np.array([1, 4, 3]))
    initial_weights = quality_classifier.initial_weights(5)
    weights = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in initial_weights.items()
    }

    def compute_loss(overrides):
        scores = quality_classifier.forward(weights | overrides, bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in quality_classifier.gradients(weights, bags, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert 2 * (gradient * step).sum() == pytest.approx(loss_delta, rel=1e-4)


def reference_passage_features(text: str) -> list[list[float]]:
    """Compute each passage's features with plain loops over its words and bytes."""
    text_bytes = text.encode() + b" "
    matches = list(re.finditer(rb"[^ \t-\r]+", text_bytes))
    words = [match[0] for match in matches]
    num_passages = max(math.ceil(len(matches) / PASSAGE_WORDS), 1)
    word_offsets = [i * len(words) // num_passages for i in range(num_passages + 1)]
    byte_offsets = [
        0,
        *(matches[offset].start() for offset in word_offsets[1:-1]),
        len(text_bytes),
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    hashes = Words.split(pa.array([text])).hashes
    byte_predicates = [
        bytes.islower,
        bytes.isupper,
        bytes.isdigit,
        bytes.isspace,
        bytes.isascii,
        bool,
    ]

    def get_frequencies(values: list, bins: range) -> list[float]:
        return [values.count(value) / max(len(values), 1) for value in bins]

    passage_features = []
    for (word_start, word_end), (byte_start, byte_end) in zip(
        pairwise(word_offsets), pairwise(byte_offsets), strict=True
    ):
        word_indices, passage_bytes = (
            range(word_start, word_end),
            text_bytes[byte_start:byte_end],
        )
        features = get_frequencies(
            [b if b < 128 else 112 + b // 8 for b in passage_bytes], range(144)
        )
        features += get_frequencies(
            [
                [predicate(bytes([b])) for predicate in byte_predicates].index(True)
                for b in passage_bytes
            ],
            range(6),
        )
        features += get_frequencies(
            [min(len(words[i]), 16) for i in word_indices], range(1, 17)
        )
        features += get_frequencies(
            [int(hashes[i]) % 64 for i in word_indices], range(64)
        )
        features += get_frequencies(
            [i > 0 and words[i] == words[i - 1] for i in word_indices], range(1, 2)
        )
        features += get_frequencies(
            [words[i] in words[word_start:i] for i in word_indices], range(1, 2)
        )
        features += get_frequencies(
            [tuple(words[i : i + 3]) in trigrams[:i] for i in word_indices], range(1, 2)
        )
        passage_features.append(
            list(map(math.sqrt, [*features, len(word_indices) / PASSAGE_WORDS]))
        )
    return passage_features


def test_scores_and_attention_match_reference_implementation(spark):
    texts = ["", "Solo", "naïve 42! " * 40, generate_text(1, 130), generate_text(2, 49)]
    rng = np.random.default_rng(1)
    num_features = len(reference_passage_features("")[0])
    initial_weights = quality_classifier.initial_weights(num_features)
    weights = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in initial_weights.items()
    }
    model = QualityClassifier(weights, rng.normal(0, 0.1, num_features))

    for text, (_, score, _, attention) in zip(
        texts, rows(model.score(documents(spark, texts)))
    ):
        encodings, raw_attention = [], []
        for features in reference_passage_features(text):
            encoded = np.tanh(
                (features - model.centre) @ weights["encoder"] + weights["encoder_bias"]
            )
            gated = np.tanh(encoded @ weights["content"]) / (
                1 + np.exp(-encoded @ weights["gate"])
            )
            encodings.append(encoded)
            raw_attention.append(math.exp(gated @ weights["attention"]))
        logit = (
            np.average(encodings, 0, raw_attention) @ weights["output"]
            + weights["output_bias"][0]
        )
        assert score == pytest.approx(1 / (1 + math.exp(-logit)), 1e-5)
        assert attention == pytest.approx(
            [weight / sum(raw_attention) for weight in raw_attention], 1e-5
        )


def test_passage_features_are_independent_of_batching():
    texts = [text for _, text in EDGE_CASE_ROWS] + ["solo", "solo"]
    batch_features = extract_passage_features(pa.array(texts))
    assert list(batch_features.lengths[:8]) == [1, 1, 1, 1, 1, 625, 1, 2]
    for i, text in enumerate(texts):
        single_features = extract_passage_features(pa.array([text], pa.string())).values
        np.testing.assert_allclose(batch_features[i], single_features, atol=1e-6)


def test_attention_locates_corrupted_passage_from_document_labels(spark):
    def make_text(seed: int, corrupted_index: int | None, num_passages: int = 6) -> str:
        passages = [
            generate_text((seed, i), PASSAGE_WORDS) for i in range(num_passages)
        ]
        # Deliberately corrupt the selected passage.
        return " ".join(
            p.replace("o", "0") if i == corrupted_index else p
            for i, p in enumerate(passages)
        )

    train_df = documents(
        spark, [make_text(seed, None if seed % 2 else seed % 5) for seed in range(200)]
    )
    model = QualityClassifier.fit(
        train_df, table(spark, [(i, i % 2) for i in range(200)], LABELS_SCHEMA)
    )
    test_df = documents(
        spark,
        [make_text(500, None), make_text(501, 5), make_text(502, 19, num_passages=20)],
    )
    clean, corrupted, long_corrupted = rows(
        model.score(test_df), "doc_id", "predicted", "attention"
    )
    assert (clean[1], corrupted[1], long_corrupted[1]) == (1, 0, 0)
    assert (np.argmax(corrupted[2]), np.argmax(long_corrupted[2])) == (5, 19)


def test_predicts_held_out_sample_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = (
        quality_scores(spark, sample_dir).where("held_out").join(labels_df, "doc_id")
    )
    acceptance_rates = dict(rows(held_out_df.groupBy("quality").agg(avg("predicted"))))
    assert acceptance_rates[0] < 0.1 and acceptance_rates[1] > 0.98


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = create_edge_case_documents(spark)
    labels_df = table(
        spark,
        [(6, 1), (8, 1), (8, 1), (7, 0), (7, 1), (4, None), (None, 0)],
        LABELS_SCHEMA,
    )
    model = QualityClassifier.fit(docs_df, labels_df)
    scores = rows(model.score(docs_df), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == pytest.approx(dict(scores)[2])
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df.where("doc_id IN (6, 7, 8)"), "doc_id") == [
        (6,),
        (8,),
        (8,),
    ]


def test_empty_tables(spark):
    model = QualityClassifier.fit(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert model.score(documents(spark, [])).isEmpty()
    assert rows(model.score(documents(spark, ["any"]))) == [(0, 0.5, 1, [1.0])]
