"""Tests for repeated passage removal, checked against a brute-force sliding-window search."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import rows, table
from wardmetrics.llm.queries import repeated_passages
from wardmetrics.llm.suffix_array import remove_repeated_passages


def reference_deduplicate_words(texts: list[str], window_size: int) -> list[list[str]]:
    seen_windows, result = set(), []
    for words in map(words_of, texts):
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        duplicate_starts = [
            start for start, window in enumerate(windows) if window in seen_windows
        ]
        removed_positions = {
            i for start in duplicate_starts for i in range(start, start + window_size)
        }
        result.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
        seen_windows.update(windows)
    return result


def test_removes_only_repeats_of_at_least_50_words_from_later_documents(spark):
    passage = [f"w{i}" for i in range(50)]
    texts = [
        f"first {' '.join(passage)} again {' '.join(passage)}",
        f"déjà {'\n'.join(passage)}  vu",
        f"nearly {' '.join(passage[1:])} end",
        " ".join(passage),
    ]
    passage_length = len(texts[3])
    assert rows(remove_repeated_passages(documents(spark, texts))) == [
        (0, texts[0], 0, []),
        (1, "déjà vu", 50, [(5, 5 + passage_length + 2)]),
        (2, texts[2], 0, []),
        (3, "", 50, [(0, passage_length)]),
    ]


@pytest.mark.parametrize("head_words, run_piece", [(2, 1000), (7, 3)])
def test_overlapping_repeats_match_brute_force_even_when_runs_are_split(
    spark, head_words, run_piece
):
    # With a two-word vocabulary, most prefixes recur in many different contexts.
    rng = random.Random(head_words)
    texts = [" ".join(rng.choices(["é", "b"], k=rng.randrange(70))) for _ in range(120)]
    periodic_sequences = [
        rng.choices("xyz", k=rng.randint(1, 4)) * rng.randint(3, 14) for _ in range(60)
    ]
    texts += [" ".join(left + right) for left, right in pairwise(periodic_sequences)]
    result_df = remove_repeated_passages(
        documents(spark, texts), 12, head_words, run_piece
    )
    assert [
        words_of(text) for _, text, *_ in rows(result_df)
    ] == reference_deduplicate_words(texts, 12)


def test_sample_documents_match_brute_force(spark, sample_dir):
    originals = rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    actual = rows(
        repeated_passages(spark, sample_dir), "doc_id", "text", "removed_words"
    )
    assert [words_of(row[1]) for row in actual] == reference_deduplicate_words(
        [t for _, t in originals], 50
    )
    assert sum(row[2] for row in actual) > 0


def test_handles_texts_with_single_repeated_word(spark):
    result_df = remove_repeated_passages(
        documents(spark, ["a " * 25_000, "b " + "a " * 25_000, "a " * 49])
    )
    assert rows(result_df, "doc_id", "removed_words") == [(0, 0), (1, 25_000), (2, 0)]


def test_preserves_edge_case_rows_and_columns(spark):
    docs_df = create_edge_case_documents(spark).withColumn("removed_words", lit("mine"))
    result_df = remove_repeated_passages(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_spans"]
    assert rows(result_df.drop("removed_words", "removed_spans")) == rows(
        docs_df.drop("removed_words")
    )
    assert rows(result_df, "removed_words") == [(0,)] * len(EDGE_CASE_ROWS)


def test_duplicate_rows_get_same_result_and_null_doc_id_sorts_last(spark):
    text = generate_text(1, 60)
    docs_df = table(
        spark,
        [(doc_id, text) for doc_id in (None, 3, 3, 4, 4)],
        "doc_id int, text string",
    )
    actual = rows(remove_repeated_passages(docs_df), "doc_id", "removed_words")
    assert actual == [(None, 60), (3, 0), (3, 0), (4, 60), (4, 60)]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
