"""Tests for the conditional random field (CRF) and CRF-based language identification."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import documents, create_edge_case_documents, generate_text
from tests.support import rows, table
from wardmetrics.llm.common.ragged import Ragged
from wardmetrics.llm.crf import Posterior
from wardmetrics.llm.language_id import LanguageIdentifier
from wardmetrics.llm.queries import document_languages

# Two synthetic languages that share one syllable.
LANGUAGES = {
    "north": ["sk", "ør", "vik", "hol", "ma"],
    "south": ["ll", "ío", "que", "za", "ma"],
}


@pytest.fixture(scope="module")
def model(spark):
    labels = list(LANGUAGES) * 30
    train_rows = [
        (i, generate_text(i, 80, LANGUAGES[lang]), lang)
        for i, lang in enumerate(labels)
    ]
    return LanguageIdentifier.fit(
        table(spark, train_rows, "doc_id long, text string, lang string")
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    scores = Ragged.from_lengths(rng.normal(0, 2, (lengths.sum(), 3)), lengths)
    transitions = rng.normal(0, 1, (3, 3))
    marginals = np.zeros_like(scores.values)
    transition_counts = np.zeros((3, 3))
    for start, length in zip(scores.offsets, lengths):
        positions, paths = range(start, start + length), list(
            product(range(3), repeat=length)
        )
        log_scores = [
            sum(scores.values[step] for step in zip(positions, path))
            + sum(transitions[transition] for transition in pairwise(path))
            for path in paths
        ]
        for path, probability in zip(
            paths, np.exp(log_scores) / np.exp(log_scores).sum()
        ):
            for step in zip(positions, path):
                marginals[step] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    posterior = Posterior(scores, transitions)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_detects_language_switch_and_labels_shared_words_from_context(spark, model):
    north = "Skør ma ma vikhol ørsk, holvik"
    south = "llío ma 42 queza zaío"
    (prediction,) = model.predict(documents(spark, [f"{north} - {south}"])).collect()
    assert prediction.spans == [(0, 30, "north"), (33, 54, "south")]
    assert (prediction.lang_pred, prediction.score) == (
        "north",
        pytest.approx(0.6, abs=0.05),
    )
    assert (np.diag(model.transitions) > np.diag(model.transitions[::-1]) + 1).all()


def test_learns_language_present_only_in_long_texts(spark):
    train_rows = [
        (i, generate_text(i, 80, LANGUAGES["north"]), "north") for i in range(30)
    ]
    train_rows += [
        (i, generate_text(i, 20_000, LANGUAGES["south"]), "south") for i in (30, 31)
    ]
    train_df = table(spark, train_rows, "doc_id long, text string, lang string")
    test_df = documents(
        spark,
        [generate_text("unseen", 50, syllables) for syllables in LANGUAGES.values()],
    )
    predictions = LanguageIdentifier.fit(train_df, max_training_bytes=50_000).predict(
        test_df
    )
    assert rows(predictions, "doc_id", "lang_pred") == list(enumerate(LANGUAGES))


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions = (
        document_languages(spark, sample_dir)
        .where("held_out")
        .join(labelled_df, "doc_id")
    )
    assert (
        predictions.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.99
    )


def test_edge_case_rows_without_letters_are_undetermined(spark):
    docs = create_edge_case_documents(spark)
    predictions = rows(
        LanguageIdentifier.fit(docs).predict(docs), "lang_pred", "score", "doc_id"
    )
    assert [row[2] for row in predictions if row[:2] == ("und", 0)] == [
        None,
        -5,
        1,
        2,
        3,
    ]
    assert [row[2] for row in predictions if row[:2] == ("xx", 1)] == [
        None,
        4,
        5,
        6,
        7,
        8,
        8,
        9,
        9,
    ]


def test_empty_table(spark):
    model = LanguageIdentifier.fit(create_edge_case_documents(spark).limit(0))
    assert model.predict(documents(spark, [])).isEmpty()
    assert rows(model.predict(documents(spark, ["word"]))) == [(0, "und", 0, [])]
