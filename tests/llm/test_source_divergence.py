"""Tests for the source divergence audit, checked against dense counts keyed by term text."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import (
    SYLLABLES,
    run_sql_definition,
    fold_case,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_table, rows, table
from wardmetrics.llm import queries, source_divergence, term_counts
from wardmetrics.llm.source_divergence import AuditConfig, audit_sources

DOCUMENTS_SCHEMA = "lang string, source string, text string"


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", fold_case(text))


def reference_audit(docs: list[tuple], config: AuditConfig) -> list[tuple]:
    doc_freqs = defaultdict(Counter)
    counts_by_lang = defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in docs:
        doc_freqs[lang or ""].update(set(extract_terms(text)))
        counts_by_lang[lang or ""][source or ""].update(extract_terms(text))

    def compute_smoothed_shares(lang: str, counts: Counter) -> dict:
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= config.least_documents
        ]
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def compute_divergences(p: dict, q: dict) -> dict:
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    report = []
    for lang, counts_by_source in counts_by_lang.items():
        q = compute_smoothed_shares(lang, sum(counts_by_source.values(), Counter()))
        distributions = {
            source: compute_smoothed_shares(lang, counts)
            for source, counts in counts_by_source.items()
        }
        for source, p in distributions.items():
            pair_scores = {
                other: sum(compute_divergences(p, distributions[other]).values())
                for other in distributions
                if other != source
            }
            term_scores = {
                t: score
                for t, score in compute_divergences(p, q).items()
                if counts_by_source[source][t] and p[t] > q[t]
            }
            for section, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, config.top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                report += [
                    (lang, source, section, *item, rank)
                    for rank, item in enumerate(ranked, start=1)
                ]
    return sorted(report)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aZz@[`{\x7f\x80É1 _😀"), min_size=1))
def test_split_terms_matches_reference_regex(texts):
    terms, doc_indices = term_counts.split_terms(pa.array(texts, pa.string()))
    expected = [
        (i, term) for i, text in enumerate(texts) for term in extract_terms(text)
    ]
    assert list(zip(doc_indices, terms.to_pylist(), strict=True)) == expected


@pytest.mark.parametrize(
    "audit",
    [
        AuditConfig(4, 5),
        AuditConfig(4, 5, block_sources=3, slice_terms=40, digest_bits=11),
    ],
)
def test_audit_is_exact_regardless_of_hash_collisions_and_tile_size(spark, audit):
    rng = random.Random(8)
    docs = [("quiet", "a", "once"), ("quiet", "b", None), ("alone", "a", "word")]
    docs += [("tied", "a", "z y X \uffff 😀 é w v")] * 4 + [
        ("tied", "b", "other " * 9)
    ] * 4
    for seed in range(300):
        source = rng.choice([None, "", *["hot"] * 5, *map(str, range(9))])
        docs.append(
            (
                rng.choice([None, "", "xx"]),
                source,
                generate_text(seed, 30, SYLLABLES[seed % 5 :]),
            )
        )
    docs.append(("xx", "without terms", "12 ..."))
    report_df = audit_sources(
        table(spark, docs, DOCUMENTS_SCHEMA).repartition(3), audit
    )
    assert rows(report_df) == reference_audit(docs, audit)


def test_frequent_flushes_preserve_partition_term_counts(monkeypatch):
    monkeypatch.setattr(term_counts, "_HELD_COUNTS", 150)
    texts = [generate_text(seed, 40, SYLLABLES[:3]) for seed in range(60)]
    columns = {"language": [0, 7] * 30, "group": [0, 7, 1, 8] * 15, "text": texts}
    count_batches = list(
        term_counts._count_partition_terms(pa.table(columns).to_batches(2))
    )
    actual = Counter()
    for row in (row for batch in count_batches for row in pa.table(batch).to_pylist()):
        actual.update(
            {(entry["group"], row["term"]): entry["count"] for entry in row["uses"]}
        )
    assert actual == Counter(
        (g, t) for g, text in zip(columns["group"], texts) for t in extract_terms(text)
    )
    assert len(count_batches) > 3


def test_smoothed_share_is_exact_when_scaled_count_exceeds_int64(spark):
    counts_df = table(
        spark, [(10**13 + 1, 7 * 10**13, 10**9)], "count long, total long, terms long"
    )
    expected = 1 + 10**9 * (10**13 + 3) // (7 * 10**13 + 2 * 10**9)
    assert rows(
        counts_df.select(source_divergence._smoothed_share(col("count"), "total"))
    ) == [(expected,)]


def test_handles_edge_case_rows_column_name_collisions_and_empty_table(spark):
    docs_df = create_edge_case_documents(spark)
    config = AuditConfig(least_documents=1)
    assert rows(audit_sources(docs_df, config)) == reference_audit(
        rows(docs_df, "lang", "source", "text"), config
    )
    assert audit_sources(docs_df.limit(0)).isEmpty()


def test_sample_audit_matches_sql_definition(spark, sample_dir):
    actual = queries.source_divergence(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql_definition("source_divergence", sample_dir))
