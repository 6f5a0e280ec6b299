"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    run_sql_definition,
    documents,
    fold_case,
    create_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_same_table, rows, table
from wardmetrics.llm.minhash import PostingIndex, Similarity
from wardmetrics.llm.near_duplicates import (
    _PostingListJoin,
    drop_near_duplicates,
    near_duplicate_groups,
)
from wardmetrics.llm.queries import near_duplicates

FOUR_WORD_SIMILARITY = Similarity(shingle_words=4)


def brute_force_groups(texts: list[str | None]) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + 4])
            for start in range(max(len(words) - 3, bool(words)))
        }
        for words in (words_of(fold_case(text)) for text in texts)
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged = {labels[a], labels[b]}
            labels = [min(merged) if label in merged else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def make_numbered_text(prefix: str, start: int, num_shingles: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, start + num_shingles + 3))


def test_grouping_handles_threshold_transitive_matches_case_and_short_texts(spark):
    texts = [
        make_numbered_text(prefix, 0, size)
        for prefix, size in zip("aabb", [100, 80, 100, 79])
    ]
    texts += [make_numbered_text("c", start, 100) for start in (0, 30, 10, 20)]
    texts += ["Two\tWords", "two words ", "two words more", "É", "é", "", "", None]
    actual = rows(near_duplicate_groups(documents(spark, texts), FOUR_WORD_SIMILARITY))
    assert [row[2] for row in actual] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        4,
        8,
        8,
        10,
        11,
        12,
        13,
        14,
        15,
    ]
    assert actual == brute_force_groups(texts)


@pytest.mark.parametrize(
    "cell_shingles", [10**6, 500], ids=["whole homes", "many cells"]
)
def test_many_texts_near_threshold_match_brute_force(spark, cell_shingles):
    rng = random.Random(3)
    base_words = generate_text("base", 90).split()
    footer = generate_text("footer", 50)
    texts = [
        f"{generate_text(seed, rng.randrange(3, 16))} {footer}" for seed in range(60)
    ]
    for variant in range(150):
        edited_positions = rng.sample(range(len(base_words)), rng.randint(1, 3))
        texts.append(
            " ".join(
                f"x{variant % 3}" if i in edited_positions else w
                for i, w in enumerate(base_words)
            )
        )
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        documents(spark, texts), FOUR_WORD_SIMILARITY, cell_shingles
    )
    assert rows(groups_df) == brute_force_groups(texts)


def test_templated_texts_are_grouped_without_all_pairs_comparison(spark, monkeypatch):
    template = make_numbered_text("t", 0, 80)
    texts = [
        f"{template} {make_numbered_text(f'own{n}_', 0, 8 + n % 12)}"
        for n in range(400)
    ]
    texts += [f"{texts[n]} and more" for n in (11, 23)] + [texts[35].rpartition(" ")[0]]
    texts += [f"{template} one two three four five six"]
    later_visit_counts = []
    original_links = _PostingListJoin._links

    def spy_links(join, members, visits, first_cell_only):
        later_visit_counts.extend([] if first_cell_only else [visits.count()])
        return original_links(join, members, visits, first_cell_only)

    monkeypatch.setattr(_PostingListJoin, "_links", spy_links)
    groups_df = near_duplicate_groups(
        documents(spark, texts), FOUR_WORD_SIMILARITY, cell_shingles=2000
    )
    assert rows(groups_df) == brute_force_groups(texts)
    assert 0 < later_visit_counts[0] < 30


def test_sample_documents_match_sql_definition(spark, sample_dir):
    actual = near_duplicates(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql_definition("near_duplicates", sample_dir))


def test_minhash_collisions_at_threshold_are_binomial():
    pairs = [
        make_numbered_text(f"p{pair}_", 0, size)
        for pair in range(2000)
        for size in (50, 40)
    ]
    signatures = FOUR_WORD_SIMILARITY.signatures(
        FOUR_WORD_SIMILARITY.shingles(pa.array(pairs))
    )
    collisions = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.8, abs=0.3)
    assert collisions.var() == pytest.approx(64 * 0.8 * 0.2, rel=0.15)
    assert collisions.min() >= FOUR_WORD_SIMILARITY.least_collisions


def test_posting_list_skip_merge_matches_brute_force_count():
    nonzero_prob = np.linspace(0, 0.6, 300)[:, None]
    rng = np.random.default_rng(0)
    signatures = (rng.random((300, 64)) < nonzero_prob) * rng.integers(1, 4, (300, 64))
    signatures += 10 * np.arange(64)
    index = PostingIndex(signatures[::2], FOUR_WORD_SIMILARITY)
    for signature in signatures:
        meets_threshold = (signatures[::2] == signature).sum(
            axis=1
        ) >= FOUR_WORD_SIMILARITY.least_collisions
        assert sorted(index.matches(signature)) == list(np.flatnonzero(meets_threshold))


def test_edge_case_rows_form_separate_groups_and_only_exact_duplicate_is_dropped(spark):
    docs_df = create_edge_case_documents(spark)
    actual = rows(near_duplicate_groups(docs_df), "doc_id", "component_id", "kept")
    assert actual == [(doc_id, doc_id, True) for (doc_id,) in rows(docs_df, "doc_id")]
    assert rows(drop_near_duplicates(docs_df)) == rows(docs_df.distinct())


def test_deduplication_prefers_non_null_doc_id(spark):
    docs_df = table(
        spark,
        [(doc_id, "the same") for doc_id in (None, 7, 9, 9)],
        "doc_id int, text string",
    )
    assert rows(drop_near_duplicates(docs_df)) == [(7, "the same")]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
