"""Tests for detecting re-parameterised benchmark items. All questions are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_max, col, zeroifnull

from tests.llm.corpus import documents, create_edge_case_documents, generate_text
from tests.support import rows, table
from wardmetrics.llm import alignment
from wardmetrics.llm.decontamination import drop_contaminated, flag_contaminated
from wardmetrics.llm.queries import benchmark_leaks
from wardmetrics.llm.templates import Canonicaliser, WordKind

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} buys {4} {6} of flour and gives {5} {7} of it to {1}. "
    "How much flour does {2} keep once {3} has left the shop?"
)
ORIGINAL = QUESTION_TEMPLATE.format("Anna", "Ben", "Anna", "Ben", 12, 5, "kg", "kg")
SHORT = "Name the tallest living tree species."
SUM = "17 + 25 + 31 + 48 + 52 + 66 = ?"
ALL_SLOTS_CHANGED = QUESTION_TEMPLATE.format("Al", "Li", "Bo", "Ed", 9, 1, "g", "g")
LONG_ITEM_WORDS = [
    str(number) if number > 30 and number % 5 == 0 else f"w{number}"
    for number in range(100)
]
SERIES_TEMPLATE = "Then sort {} {} {} {} {} {} {} {} and {} downwards"

CASES = {
    "verbatim": (f"Déjà vu: {ORIGINAL} the end", [1]),
    "other case and spacing": (
        ORIGINAL.upper().replace(" ", " \n ").replace(".", " ."),
        [1],
    ),
    "other parameters": (
        QUESTION_TEMPLATE.format(*["Zoé", "Li"] * 2, "3.5", "two", "cups", "cups"),
        [1],
    ),
    "a name of two words": (
        QUESTION_TEMPLATE.format("Al", "Mary Ann", "Al", "Ann", 9, 1, "g", "g"),
        [1],
    ),
    "strangers": (ALL_SLOTS_CHANGED, []),
    "one name for two": (
        QUESTION_TEMPLATE.format("Al", "Al", "Al", "Al", 9, 1, "g", "g"),
        [],
    ),
    "mixed units": (
        QUESTION_TEMPLATE.format("Al", "Li", "Al", "Li", 9, 1, "g", "miles"),
        [],
    ),
    "thirteen words": (" ".join(ORIGINAL.split()[:13]), [1]),
    "twelve words": (" ".join(ORIGINAL.split()[:12]), []),
    "two items far down": (f"{generate_text(1, 5000)} {SHORT} {ORIGINAL}", [1, 2]),
    "the same sum": (f"so {SUM}", [3]),
    "any six numbers": ("1 2 3 4 5 6", []),
    "an item of four words": ("Well, define an abelian group!", [7]),
    "only the last name changed": (ORIGINAL.replace("once Ben", "once Ed"), [1]),
    "strangers and one more word": (ALL_SLOTS_CHANGED.replace("How", "So how"), []),
    "thirty words of a hundred": (" ".join(LONG_ITEM_WORDS[:30]), [8]),
    "those and more, renumbered": (
        " ".join(LONG_ITEM_WORDS[:45]).replace(" 35 ", " 7 "),
        [8],
    ),
    "a third of a long item, renumbered": (
        re.sub(r" \d+", " 9", " ".join(LONG_ITEM_WORDS[30:63])),
        [8],
    ),
    "scraps far apart": (
        " ".join(
            [*LONG_ITEM_WORDS[:8], generate_text(2, 5000), *LONG_ITEM_WORDS[8:16]]
        ),
        [],
    ),
    "scraps out of order": (
        " ".join([*LONG_ITEM_WORDS[8:16], "and", *LONG_ITEM_WORDS[:8]]),
        [],
    ),
    "scraps in order": (
        " ".join([*LONG_ITEM_WORDS[:8], "and", *LONG_ITEM_WORDS[8:16]]),
        [8],
    ),
    "mostly numbers": (SERIES_TEMPLATE.format(*range(50, 59)), [9]),
    "first half of an item": ("name the tallest", []),
    "its second half": ("living tree species", []),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [ORIGINAL, SHORT, SUM, "Say yes.", None, "", "Define an abelian group."]
    items += [" ".join(LONG_ITEM_WORDS), SERIES_TEMPLATE.format(*range(9))]
    return table(spark, [*enumerate(items, start=1), (1, ORIGINAL)], BENCHMARK_SCHEMA)


@pytest.fixture(scope="module")
def flagged(spark, benchmark):
    docs = documents(spark, [text for text, _ in CASES.values()])
    flagged_df = flag_contaminated(docs.coalesce(1), benchmark)
    return dict(zip(CASES, flagged_df.orderBy("doc_id").collect(), strict=True))


def test_canonicaliser_classifies_word_kinds():
    text = "The Émile's $1,200.50 twenty-one 3rd (Miles) 5km - NASA cats"
    template = Canonicaliser()(pa.array([text]))
    expected_kinds = "LITERAL NAME NUMBER NUMBER NUMBER UNIT QUANTITY LITERAL LITERAL"
    assert [WordKind(kind).name for kind in template.kinds] == expected_kinds.split()


@pytest.mark.parametrize("case", CASES)
def test_flags_expected_benchmark_items(flagged, case):
    assert [match.item_id for match in flagged[case].matches] == CASES[case][1]
    assert flagged[case].contaminated == bool(CASES[case][1])


def test_match_reports_offsets_and_changed_slots(flagged):
    assert flagged["verbatim"].matches == [(1, 9, 9 + len(ORIGINAL), 26, 0)]
    assert flagged["other parameters"].matches[0].changed_slots == 8


def test_very_short_item_is_reported_without_dropping_document(spark, benchmark):
    docs = documents(spark, ["They all say yes, and say yes again."])
    assert rows(flag_contaminated(docs, benchmark)) == [(0, False, [(4, 9, 17, 2, 0)])]
    assert drop_contaminated(docs, benchmark).count() == 1


def test_prefix_shared_by_many_items_is_reported_once(spark):
    items = [
        (item_id, " ".join([*LONG_ITEM_WORDS[:14], f"own{item_id}"]))
        for item_id in range(500)
    ]
    texts = [
        " ".join([generate_text(seed, 9), *LONG_ITEM_WORDS[:14], f"own{seed * 400}"])
        for seed in range(1, 3000)
    ]
    flagged_df = flag_contaminated(
        documents(spark, texts), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert rows(flagged_df.groupBy("matches.item_id").count()) == [
        ([0], 2998),
        ([0, 400], 1),
    ]


def brute_force_longest_match(item: list[tuple], text: list[tuple]) -> int:
    """Return the longest match length by comparing every text window with every item window.

    Each word is a (value, kind) tuple.
    """
    window_size, longest = min(len(item), 8), 0
    exact_key = lambda word: word[0]
    template_key = lambda word: word[1] or word[0]
    for key_fns in ([exact_key], [exact_key, template_key]):
        hits = {
            (text_pos, item_pos)
            for text_pos, item_pos in product(
                range(len(text) - window_size + 1), range(len(item) - window_size + 1)
            )
            for key_fn in key_fns
            if all(
                key_fn(text[text_pos + k]) == key_fn(item[item_pos + k])
                for k in range(window_size)
            )
        }
        runs = []
        for text_pos, item_pos in sorted(hits - {(a + 1, b + 1) for a, b in hits}):
            n_windows = next(
                k
                for k in range(len(item) + 1)
                if (text_pos + k, item_pos + k) not in hits
            )
            runs.append(
                [
                    (text_pos + k, item_pos + k)
                    for k in range(n_windows + window_size - 1)
                ]
            )
        aligned = {}
        for run in sorted(runs, key=len, reverse=True):
            unaligned = [pair for pair in run if pair[0] not in aligned]
            aligned.update(unaligned if 2 * len(unaligned) >= window_size else [])

        chains, previous = [], (-99, 0)
        for text_pos, item_pos in sorted(aligned.items()):
            if (
                text_pos - previous[0] > 17
                or not 1 - window_size < item_pos - previous[1] <= 17
            ):
                chains.append([])
            chains[-1].append(previous := (text_pos, item_pos))
        for chain in chains:
            match_counts = Counter(item_pos for _, item_pos in chain)
            slot_positions = sorted(
                (j, i) for i, j in chain if item[j][1] and match_counts[j] == 1
            )
            slots = [(*item[j], text[i][0]) for j, i in slot_positions]
            name_pairs = [
                (old, new) for old, kind, new in slots if kind == WordKind.NAME
            ]
            n_conflicts = sum(
                new != next(n for o, _, n in slots if o == old)
                or (
                    kind == WordKind.NAME
                    and old != next(o for o, n in name_pairs if n == new)
                )
                for old, kind, new in slots
            )
            is_variant = len(match_counts) >= min(
                len(item) / 2, 26
            ) and 10 * n_conflicts <= len(slots)
            is_variant &= sum(not item[j][1] for j in match_counts) >= 3
            if len(match_counts) >= min(len(item), 13) and (
                is_variant or template_key not in key_fns
            ):
                longest = max(longest, len(match_counts))
    return longest


def test_matches_agree_with_brute_force_on_randomly_edited_items(spark, monkeypatch):
    rng = random.Random(9)
    canonicalise = Canonicaliser()
    pools = [
        ["Al", "Bo", "Cy", "Di"],
        ["1", "2", "3", "4"],
        ["kg", "km"],
        *[["so", "we", "go"]] * 3,
    ]
    items = [
        [rng.choice(rng.choice(pools)) for _ in range(size)]
        for size in (6, 11, 20, 30, 60)
    ]
    items.append(items[2][:10] * 3)
    texts = []
    for item in items * 25:
        substitutions = {
            w: rng.choice(pool) for pool in pools[: rng.randrange(4)] for w in pool
        }
        words = [
            substitutions.get(word, word) for word in item[rng.choice([0, 0, 3, 9]) :]
        ]
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            n_inserted = rng.choice([0, 1, 1, 16, 17])
            words[pos : pos + rng.randrange(2)] = rng.choices(
                rng.choice(pools), k=n_inserted
            )
        texts.append(" ".join(words))

    templates = [
        canonicalise(pa.array([text])) for text in [*map(" ".join, items), *texts]
    ]
    words = [
        list(zip(template.values.tolist(), template.kinds.tolist()))
        for template in templates
    ]
    expected = [
        max(brute_force_longest_match(i, text) for i in words[: len(items)])
        for text in words[len(items) :]
    ]
    benchmark = table(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    flagged_df = flag_contaminated(documents(spark, texts), benchmark)
    longest_match_df = flagged_df.select(
        "doc_id", zeroifnull(array_max("matches.matched_words"))
    )
    assert (
        rows(longest_match_df) == list(enumerate(expected))
        and 40 < expected.count(0) < 110
    )

    monkeypatch.setattr(alignment, "_PAIRS_AT_ONCE", 50)
    for text, expected_length in zip(templates[len(items) :], expected, strict=True):
        matches = [
            alignment.find_best_match(i, text, alignment.OverlapThresholds())
            for i in templates[: len(items)]
        ]
        assert (
            max(match.matched_words if match else 0 for match in matches)
            == expected_length
        )


def test_flags_sample_documents_containing_benchmark_text(spark, sample_dir):
    items = [
        item.text
        for item in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    ngrams = {
        " ".join(i.split()[n : n + 8]) for i in items for n in range(len(i.split()) - 7)
    }
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    results = rows(
        benchmark_leaks(spark, sample_dir).join(docs, "doc_id"), "contaminated", "text"
    )
    assert any(is_contaminated for is_contaminated, _ in results)
    for is_contaminated, text in results:
        if is_contaminated:
            assert any(ngram in " ".join(text.split()) for ngram in ngrams)
        else:
            assert not any(item in text for item in items)


def test_keeps_edge_case_rows_unless_their_own_text_is_contaminated(spark):
    docs = create_edge_case_documents(spark)
    leaked_texts = [
        generate_text("twice", 80),
        generate_text("same id", 70),
        generate_text("no id", 60),
    ]
    benchmark_df = table(spark, zip([1, None, None], leaked_texts), BENCHMARK_SCHEMA)
    expected_df = docs.where(col("text").isNull() | ~col("text").isin(leaked_texts))
    assert rows(drop_contaminated(docs, benchmark_df)) == rows(expected_df)


def test_empty_tables(spark, benchmark):
    assert flag_contaminated(documents(spark, []), benchmark).isEmpty()
    flagged_df = flag_contaminated(documents(spark, [ORIGINAL]), benchmark.limit(0))
    assert rows(flagged_df) == [(0, False, [])]
