"""Tests for the attention language model and its unigram baseline."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_sql_definition,
    documents,
    fold_case,
    create_edge_case_documents,
    words_of,
)
from tests.support import assert_same_table, nulls_first, rows
from wardmetrics.llm.attention import Network, ModelConfig, Windows
from wardmetrics.llm.common.batches import map_chunks
from wardmetrics.llm.common.ragged import Ragged
from wardmetrics.llm.common.training import Adam
from wardmetrics.llm.common.vocabularies import read_vocabulary
from wardmetrics.llm.common.words import Words
from wardmetrics.llm.language_model import (
    DEFAULT_TOKENIZER,
    LanguageModel,
    SubwordTokenizer,
)
from wardmetrics.llm.queries import language_model_scores
from wardmetrics.llm.unigrams import PARTIAL_SCHEMA, Unigrams

END_TOKEN_ID = 9


@pytest.fixture
def network():
    return Network(
        np.arange(END_TOKEN_ID + 1) ** 2, ModelConfig(width=4, window=6, stride=4)
    )


@pytest.fixture
def weights(network):
    rng = np.random.default_rng(1)
    return {
        name: rng.normal(0, 0.5, w.shape)
        for name, w in network.initial_weights().items()
    }


def log_probabilities(network, weights, sequences):
    return network.log_probabilities(
        weights, Ragged.from_lists(sequences).append_to_rows(END_TOKEN_ID)
    )


def test_overlapping_windows_score_each_token_once_with_enough_context():
    sequences = Ragged.from_lists(
        [range(10, 10 + size) for size in range(16)]
    ).append_to_rows(END_TOKEN_ID)
    windows = Windows.over(sequences, size=6, stride=4)
    assert list(windows.targets[windows.own]) == list(sequences.values)
    assert list(windows.inputs[windows.own]) == list(np.roll(sequences.values, 1))
    assert not windows.own[windows.inputs[:, 0] != END_TOKEN_ID, :2].any()


@pytest.mark.parametrize("length", [0, 3, 6, 13])
def test_next_token_probabilities_sum_to_one_and_are_causal(network, weights, length):
    prefix = [pos % END_TOKEN_ID for pos in range(length)]
    log_probs = log_probabilities(
        network,
        weights,
        [[*prefix, i, 8 - i % END_TOKEN_ID] for i in range(END_TOKEN_ID + 1)],
    )
    assert sum(
        math.exp(log_probs[i][length]) for i in range(END_TOKEN_ID + 1)
    ) == pytest.approx(1)
    assert log_probs[2][:length] == pytest.approx(log_probs[7][:length])


def test_scores_match_naive_per_token_forward_pass(network, weights):
    token_ids = [
        *np.random.default_rng(3).integers(END_TOKEN_ID, size=20),
        END_TOKEN_ID,
    ]
    expected = []
    for pos, target in enumerate(token_ids):
        window_start = 0 if pos < 6 else (pos - 2) // 4 * 4
        context_rows = network._input_rows[
            [END_TOKEN_ID, *token_ids][window_start : pos + 1]
        ]
        inputs = (
            weights["ids"][context_rows] + weights["positions"][: len(context_rows)]
        )
        attention = np.exp([inputs[-1] @ weights["queries"] @ key for key in inputs])
        hidden_state = inputs[-1] + np.average(inputs, 0, attention) @ weights["values"]
        path = slice(*network._paths.offsets[target : target + 2])
        logits = weights["choices"][network._paths[target]] @ hidden_state
        expected.append(
            -np.log1p(
                np.exp(-network._turns[path] * logits - network._biases[path])
            ).sum()
        )
    assert log_probabilities(
        network, weights, [token_ids[:-1]]
    ).values == pytest.approx(expected)


def test_observed_tokens_and_their_ancestor_nodes_have_distinct_vectors():
    counts = np.arange(9000) * (np.arange(9000) % 3 > 0)
    network = Network(counts, ModelConfig())
    assert len(set(network._input_rows[counts > 0]) - {0}) == 6000
    internal_nodes = network._paths.take(np.flatnonzero(counts)).values
    assert (
        internal_nodes.min() == 1
        and len(set(internal_nodes)) == internal_nodes.max() >= 5999
    )


def test_gradients_match_finite_differences(network, weights):
    rng, network.shape = np.random.default_rng(2), ModelConfig(
        width=4, window=6, stride=6
    )
    sequences = [rng.integers(END_TOKEN_ID, size=size) for size in (15, 0, 2000)]
    windows = Windows.over(
        Ragged.from_lists(sequences).append_to_rows(END_TOKEN_ID), 6, 6
    )
    for name, gradient in network.gradients(weights, windows).items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        score_plus, score_minus = (
            log_probabilities(
                network, weights | {name: weights[name] + step}, sequences
            ).values.sum()
            for step in (perturbation, -perturbation)
        )
        assert (gradient * perturbation).sum() == pytest.approx(
            (score_minus - score_plus) / 2, 1e-4
        )


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(0)
    network = Network(np.ones(END_TOKEN_ID + 1), ModelConfig())
    weights = network.initial_weights()
    optimiser = Adam(weights)
    for _ in range(500):
        sequences = np.tile(rng.integers(END_TOKEN_ID, size=(128, 2)), 8)[:, :15]
        windows = Windows.over(
            Ragged.from_lists(sequences).append_to_rows(END_TOKEN_ID), 16, 16
        )
        optimiser.step(network.gradients(weights, windows), 0.01)
    assert (
        np.exp(log_probabilities(network, weights, [[3, 5] * 7 + [3]])[0][4:]).min()
        > 0.9
    )


def test_batched_tokenization_matches_single_word_tokenization():
    tokenizer = SubwordTokenizer(read_vocabulary(None, DEFAULT_TOKENIZER))
    words = ["héllo,", "x" * 700, "日本語" * 200, "<|endoftext|>", "  ", "it's"]
    batched_ids = tokenizer.of_words(pa.array(words))
    for i, word in enumerate(words):
        assert (
            list(batched_ids[i])
            == list(tokenizer.of_words(pa.array([word])).values)
            != []
        )


def test_sample_baseline_matches_sql_definition_and_network_beats_unigrams(
    spark, sample_dir
):
    scores = language_model_scores(spark, sample_dir)
    baseline = scores.drop("score", "n_subwords").toArrow()
    assert_same_table(baseline, run_sql_definition("unigram_scores", sample_dir))
    totals = scores.where("held_out").agg(F.sum("score"), F.sum("n_subwords")).first()
    # A unigram model over subwords has a cross-entropy above 8 bits per subword.
    assert -totals[0] / math.log10(2) / totals[1] < 6.7


def test_training_is_independent_of_partitioning_and_arrow_batch_size(
    spark, sample_dir
):
    def fit_weights(session, n_partitions: int) -> dict:
        docs = session.read.parquet(f"{sample_dir}/documents.parquet").repartition(
            n_partitions
        )
        return LanguageModel.fit(docs, lot_ids=2**16).weights

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    np.testing.assert_equal(fit_weights(spark, 1), fit_weights(other_session, 23))


def expected_baseline():
    tokens = [[*words_of(fold_case(text)), ""] for _, text in EDGE_CASE_ROWS]
    counts = Counter(
        t for (i, _), row in zip(EDGE_CASE_ROWS, tokens) for t in row if i and i < 9
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected_rows = [
        (
            doc_id,
            len(row),
            sum(token in counts for token in row),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in row),
        )
        for (doc_id, _), row in zip(EDGE_CASE_ROWS, tokens)
    ]
    return [pytest.approx(row) for row in sorted(expected_rows, key=nulls_first)]


def test_edge_case_rows_have_finite_scores(spark):
    docs = create_edge_case_documents(spark)
    scores = LanguageModel.fit(docs.where("doc_id < 9")).score(docs)
    assert (
        rows(scores, "doc_id", "n_tokens", "n_known", "base_score")
        == expected_baseline()
    )
    doc_scores = rows(scores, "doc_id", "score")
    assert all(-math.inf < score < 0 for _, score in doc_scores)
    assert dict(doc_scores)[1] == pytest.approx(dict(doc_scores)[3])


def test_rare_words_are_scored_via_join(spark):
    docs = create_edge_case_documents(spark).select("doc_id", "text")
    unigrams = Unigrams.count(docs.where("doc_id < 9"), max_frequent=60)
    frequent_words = unigrams.frequent

    def score_chunk(chunk):
        words = Words.split(chunk["text"], fold_case=True)
        return {"doc_id": chunk["doc_id"], **frequent_words.value.partial_scores(words)}

    partial_scores = map_chunks(docs, score_chunk, f"doc_id long, {PARTIAL_SCHEMA}")
    assert rows(unigrams.complete(partial_scores)) == expected_baseline()


def test_empty_table(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    (null_text_row,) = model.score(documents(spark, [None])).collect()
    assert (null_text_row.base_score, null_text_row.score) == pytest.approx(
        (0, -math.log10(50_257)), 1e-5
    )
