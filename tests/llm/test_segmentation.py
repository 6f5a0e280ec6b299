"""Tests for n-best segmentation, checked against exhaustive enumeration."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_edge_case_documents
from tests.support import rows, table
from wardmetrics.llm.common.words import code_points
from wardmetrics.llm.lattice import Lattice, PieceTrie
from wardmetrics.llm.queries import piece_segmentations
from wardmetrics.llm.segmentation import (
    DEFAULT_MODEL,
    PieceModel,
    decode_ids,
    encode_by_merges,
    encode_n_best,
    expand_alternatives,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    return PieceModel.fit(spark.read.parquet(f"{sample_dir}/documents.parquet"))


def enumerate_segmentations(text: str, vocab: dict[str, int]) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = [text[:size] for size in range(1, len(text) + 1) if text[:size] in vocab]
    return [
        [vocab[p], *rest]
        for p in prefixes
        for rest in enumerate_segmentations(text[len(p) :], vocab)
    ]


@pytest.mark.parametrize("seed", range(10))
def test_lattice_returns_all_paths_in_score_order_with_ties(seed):
    rng = random.Random(seed)
    vocab = {
        piece: i for i, piece in enumerate(["a", "b", "aa", "ab", "ba", "aba", "bbab"])
    }
    scores = np.array([-rng.randint(1, 3) for _ in vocab])
    texts = ["".join(rng.choices("ab", k=size)) for size in (9, 0, 1, 6) * (1 + seed)]
    lattice = Lattice(PieceTrie(vocab, scores, -99), code_points(pa.array(texts)))
    for i, text in enumerate(texts):
        paths = [
            (score, [arc.piece for arc in arcs]) for score, arcs in lattice.paths(i)
        ]
        assert sorted(paths) == sorted(
            (scores[ids].sum(), ids) for ids in enumerate_segmentations(text, vocab)
        )
        assert [score for score, _ in paths] == sorted(
            (score for score, _ in paths), reverse=True
        )
        assert paths[0] == (lattice.best_scores[i], list(lattice.best_paths()[0][i]))
        assert [score for score, _ in lattice.paths(i, 3)] == [
            score for score, _ in paths[:3]
        ]
        assert len(paths) == 1 or lattice.margins[i] == paths[0][0] - paths[1][0]


@pytest.mark.parametrize("n", [1, 3, 12])
def test_full_text_n_best_matches_brute_force(spark, library, fitted, n):
    texts = [
        "in the end of it",
        "a  cat so",
        " hello",
        "é",
        "no no no",
        "日本the日本" * 5,
    ]
    scores = fitted.trie.scores
    vocab = {library.id_to_piece(i).replace("▁", " "): i for i in range(len(library))}
    ranked = rows(
        expand_alternatives(encode_n_best(documents(spark, texts), n, fitted))
    )
    for i, text in enumerate(texts):
        segmentation_scores = {
            tuple(ids): scores[ids].sum() / 2**16
            for ids in enumerate_segmentations(f" {text}", vocab)
        }
        actual = {tuple(ids): score for doc_id, _, score, ids in ranked if doc_id == i}
        assert (
            list(actual.values())
            == sorted(segmentation_scores.values(), reverse=True)[:n]
        )
        assert actual.items() <= segmentation_scores.items()


def test_bpe_matches_sentencepiece_and_fitted_model_agrees_on_most_words(
    spark, sample_dir, library, fitted
):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].combine_chunks()
    bpe_rows = rows(encode_by_merges(documents(spark, [None, *texts.to_pylist()])))
    assert bpe_rows == list(enumerate(library.encode(["", *texts.to_pylist()])))
    words = " ".join(texts.to_pylist()).split()[::20]
    best_ids = fitted.encode(pa.array(words), 1)["ids"].to_pylist()
    assert (
        np.mean(
            [ids == bpe_ids for ids, bpe_ids in zip(best_ids, library.encode(words))]
        )
        > 0.8
    )


@pytest.mark.parametrize("alphabet", ["etaoinshr", "日本語の文字"])
def test_long_text_without_spaces_is_encoded_in_few_vectorized_steps(
    fitted, monkeypatch, alphabet
):
    calls, original_advance = [], Lattice._advance
    monkeypatch.setattr(
        Lattice, "_advance", lambda *args: calls.append(original_advance(*args))
    )
    encoded = fitted.encode(
        pa.array(["".join(random.Random(0).choices(alphabet, k=200_000))]), 4
    )
    assert encoded["round_trip"].to_pylist() == [True] and len(calls) < 100


def test_sentencepiece_decodes_all_sample_segmentations(spark, sample_dir, library):
    encoded_df = piece_segmentations(spark, sample_dir)
    texts_by_id = dict(
        rows(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    )
    actual = expand_alternatives(encoded_df.where("round_trip")).toArrow().to_pydict()
    assert set(actual["doc_id"]) == texts_by_id.keys()
    assert library.decode(actual["ids"]) == [
        texts_by_id[doc_id] for doc_id in actual["doc_id"]
    ]


def test_all_segmentations_of_edge_case_rows_round_trip(spark):
    encoded_df = encode_n_best(create_edge_case_documents(spark))
    assert rows(encoded_df, "round_trip") == [(True,)] * len(EDGE_CASE_ROWS)
    decoded_df = expand_alternatives(encoded_df).select("doc_id", decode_ids("ids"))
    assert set(rows(decoded_df)) == {
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    }


def test_invalid_ids_decode_without_error(spark, library):
    malformed_ids = [
        1,
        *library.encode("so"),
        None,
        -4,
        10**6,
        library.piece_to_id("<0xFF>"),
        2,
    ]
    ids_df = table(spark, [(malformed_ids,), (None,)], "ids array<int>")
    assert rows(ids_df.select(decode_ids("ids"))) == [("",), ("so�",)]


def test_empty_table(spark):
    assert encode_n_best(documents(spark, [])).isEmpty()
