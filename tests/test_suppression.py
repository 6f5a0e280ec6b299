"""Cell suppression tests, verified with linear algebra independently of the graph algorithm."""

import random
from collections import defaultdict
from functools import cache
from itertools import combinations_with_replacement, product

import numpy as np
import pytest
from pyspark.sql.functions import isnull

from tests.builders import Tables
from tests.support import rows, query_rows, table
from wardmetrics.definitions import get_sql_definition
from wardmetrics.jobs import publication
from wardmetrics.operators.suppression import SheetLayout

TWO_PART_SHEETS = SheetLayout(["sheet"], "line", ["a", "b"])
# One representative line for each combination of zero, small and large cells.
COUNT_PATTERNS = [
    (6, 0),
    (0, 6),
    (30, 0),
    (0, 30),
    (2, 2),
    (6, 6),
    (2, 30),
    (30, 2),
    (30, 30),
]


@cache
def determined(hidden: frozenset) -> set:
    """Return the suppressed cells that the row and column sum equations uniquely determine."""
    cells = list(hidden)
    lines = {line for line, _ in cells}
    measures = {measure for _, measure in cells}
    equations = [
        [(row == line) * (-1) ** (m == "total") for row, m in cells] for line in lines
    ]
    equations += [
        [(m == measure) * (-1) ** (row is None) for row, m in cells]
        for measure in measures
    ]
    matrix = np.array(equations, float).reshape(len(equations), len(cells))
    in_row_space = np.isclose(np.diag(np.linalg.pinv(matrix, 1e-9) @ matrix), 1)
    return {
        cell
        for cell, is_determined in zip(cells, in_row_space, strict=True)
        if is_determined
    }


def positive_cells(lines: dict, parts: list[str]) -> dict:
    lines = lines | {None: list(map(sum, zip(*lines.values(), strict=True)))}
    return {
        (line, measure): count
        for line, counts in lines.items()
        for measure, count in zip(
            [*parts, "total"], [*counts, sum(counts)], strict=True
        )
        if count
    }


def assert_no_disclosure(
    sheets: dict, parts: list[str], published: list[tuple], excess: int = 3
) -> None:
    actual = defaultdict(dict)
    for *sheet, line, measure, small, value in published:
        actual[tuple(sheet)][line, measure] = (small, value)
    assert actual.keys() == sheets.keys() and sum(map(len, actual.values())) == len(
        published
    )
    for sheet, lines in sheets.items():
        counts = positive_cells(lines, parts)
        hidden = frozenset(
            cell for cell, (_, value) in actual[sheet].items() if value is None
        )
        small = frozenset(cell for cell, count in counts.items() if count <= 10)
        expected = {
            cell: (cell in small, None if cell in hidden else n)
            for cell, n in counts.items()
        }
        assert actual[sheet] == expected
        assert small <= hidden and not determined(hidden), lines
        assert len(hidden - small) <= excess * len(determined(small)), lines


def create_sheets_df(spark, sheets: dict, parts: list[str]):
    data = [
        (*key, line, *n) for key, lines in sheets.items() for line, n in lines.items()
    ]
    return table(
        spark, data, "sheet int, line int, " + ", ".join(f"{p} long" for p in parts)
    )


@pytest.fixture(scope="module")
def every_small_sheet() -> dict:
    combos = [
        combo
        for size in range(1, 6)
        for combo in combinations_with_replacement(COUNT_PATTERNS, size)
    ]
    return {(i or None,): dict(enumerate(combo)) for i, combo in enumerate(combos)}


def test_sheets_up_to_five_lines_are_safe_with_bounded_suppression(
    spark, every_small_sheet
):
    counts_df = create_sheets_df(spark, every_small_sheet, TWO_PART_SHEETS.parts)
    assert_no_disclosure(
        every_small_sheet,
        TWO_PART_SHEETS.parts,
        rows(TWO_PART_SHEETS.suppress(counts_df, 10)),
    )


def test_exposed_cells_match_uniquely_determined_cells(spark, every_small_sheet):
    rng, cells, expected = random.Random(1), [], set()
    for (sheet,), lines in every_small_sheet.items():
        counts = positive_cells(lines, TWO_PART_SHEETS.parts)
        hidden = frozenset(cell for cell in counts if rng.random() < 0.6)
        cells += [
            (sheet, *cell, None if cell in hidden else n) for cell, n in counts.items()
        ]
        expected |= {(sheet, *cell) for cell in determined(hidden)}
    published_df = table(
        spark, cells, "sheet int, line int, measure string, published long"
    )
    assert set(rows(TWO_PART_SHEETS.exposed(published_df))) == expected


def test_no_disclosure_with_four_parts_and_skewed_sheet(splitting_spark):
    rng = random.Random(2)
    layout = SheetLayout(["sheet"], "line", ["a", "b", "c", "d"])
    sheets = {
        (sheet,): {
            line: rng.choices([0, 4, 20, 50], [3, 1, 3, 3], k=4)
            for line in range(rng.randint(2, 5) if sheet else 300)
        }
        for sheet in range(150)
    }
    published = rows(
        layout.suppress(create_sheets_df(splitting_spark, sheets, layout.parts), 10)
    )
    assert_no_disclosure(sheets, layout.parts, published, excess=6)


def test_secondary_suppression_uses_smallest_line_and_keeps_totals(spark):
    counts_df = create_sheets_df(
        spark, {(0,): {1: (3, 40), 2: (90, 80), 3: (20, 15), 4: (0, 12)}}, ["a", "b"]
    )
    suppressed_df = TWO_PART_SHEETS.suppress(counts_df, 10).where(isnull("published"))
    assert rows(suppressed_df, "line", "measure") == [
        (1, "a"),
        (1, "b"),
        (3, "a"),
        (3, "b"),
    ]


def test_published_volumes_are_safe_and_independent_of_row_order(
    spark, sample_dir, shuffled_dir, tmp_path
):
    sheets = defaultdict(dict)
    volumes = query_rows(sample_dir, get_sql_definition("surgery_volume_tables"))
    for year, grain, facility, act, total, same_day in volumes:
        if grain != "act":
            sheets[year, act][facility] = (same_day, total - same_day)
    cells_df = publication.surgery_volumes_publication(spark, sample_dir, tmp_path)
    assert_no_disclosure(sheets, ["same_day", "other"], rows(cells_df))
    assert rows(spark.read.parquet(f"{tmp_path}/public_volumes")) == rows(
        cells_df.drop("small")
    )
    assert rows(publication.surgery_volumes_publication(spark, shuffled_dir)) == rows(
        cells_df
    )


def test_writes_nothing_if_suppressed_count_is_recoverable(
    spark, tmp_path, monkeypatch
):
    tables = Tables()
    original_repairs = SheetLayout._repairs
    for facility, same_day, overnight in [("small", 1, 11), ("large", 11, 11)]:
        for discharge_date in ["2020-05-01"] * same_day + ["2020-05-02"] * overnight:
            tables.stay(
                "p", "2020-05-01", discharge_date, ghm="08C481", facility_id=facility
            )
    monkeypatch.setattr(
        SheetLayout, "_repairs", lambda *args: original_repairs(*args).limit(0)
    )
    with pytest.raises(publication.DisclosureError, match="worked out"):
        publication.surgery_volumes_publication(
            spark, tables.write(tmp_path), tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()


def enumerate_feasible_values(
    lines: dict, parts: list[str], hidden: set, max_count: int
) -> dict:
    """Brute-force each suppressed cell's feasible values, capping inner cells at ``max_count``."""
    true_counts = positive_cells(lines, parts)
    unknowns = [
        (line, part) for line, part in hidden if line is not None and part in parts
    ]
    assignments = np.array(list(product(range(1, max_count + 1), repeat=len(unknowns))))
    values = {
        cell: np.full(len(assignments), count) for cell, count in true_counts.items()
    }
    for (line, part), candidates in zip(unknowns, assignments.T, strict=True):
        for cell in product([line, None], [part, "total"]):
            values[cell] += candidates - true_counts[line, part]
    is_feasible = np.ones(len(assignments), bool)
    for cell in true_counts.keys() - hidden:
        is_feasible &= values[cell] == true_counts[cell]
    return {cell: set(values[cell][is_feasible].tolist()) for cell in hidden}


@pytest.mark.parametrize("parts", [["a", "b"], ["a", "b", "c"]])
def test_ranges_match_brute_force_enumeration(spark, parts):
    rng = random.Random(3)
    sheets = {}
    cells = []
    expected = set()
    while len(sheets) < 200:
        lines = {
            n: rng.choices(range(4), k=len(parts)) for n in range(rng.randint(1, 3))
        }
        counts = positive_cells(lines, parts)
        hidden = {cell for cell in counts if rng.random() < 0.7}
        if sum(line is not None and part in parts for line, part in hidden) > 4:
            continue
        sheet = len(sheets) or None
        sheets[sheet,] = lines
        cells += [
            (sheet, *cell, None if cell in hidden else n) for cell, n in counts.items()
        ]
        # Four counts of up to 3 have a total slack of at most 8, so only unbounded ones exceed 9.
        feasible, relaxed = (
            enumerate_feasible_values(lines, parts, hidden, max_count)
            for max_count in (9, 10)
        )
        for cell, values in feasible.items():
            assert values == set(range(min(values), max(values) + 1))
            high = max(values) if relaxed[cell] == values else None
            expected.add((sheet, *cell, min(values), high))

    published_df = table(
        spark, cells, "sheet int, line int, measure string, published long"
    )
    ranges_df = SheetLayout(["sheet"], "line", parts).ranges(
        create_sheets_df(spark, sheets, parts), published_df
    )
    assert set(rows(ranges_df)) == expected
    assert {high and min(high - low, 2) for *_, low, high in expected} == {
        None,
        0,
        1,
        2,
    }


def test_counts_of_one_are_disclosed_unless_totals_are_suppressed(spark):
    sheets = {
        (0,): {1: (1, 0), 2: (1, 0), 3: (40, 40)},
        (1,): {1: (3, 0), 2: (3, 0), 3: (40, 40)},
    }
    counts_df = create_sheets_df(spark, sheets, TWO_PART_SHEETS.parts)
    cells_df = TWO_PART_SHEETS.suppress(counts_df, 10)
    assert TWO_PART_SHEETS.exposed(cells_df).isEmpty()
    ranges = rows(TWO_PART_SHEETS.ranges(counts_df, cells_df), "sheet", "low", "high")
    assert ranges == [(0, 1, 1)] * 4 + [(1, 1, 5)] * 4

    widened_df = TWO_PART_SHEETS.ranges(
        counts_df, TWO_PART_SHEETS.widen(counts_df, cells_df, least_values=5)
    )
    assert rows(widened_df.where("measure != 'total'")) == [
        (0, None, "a", 42, None),
        (0, 1, "a", 1, None),
        (0, 2, "a", 1, None),
        (1, 1, "a", 1, 5),
        (1, 2, "a", 1, 5),
    ]


def test_widening_suppresses_only_totals_and_meets_min_range_size(spark, sample_dir):
    def get_range_sizes(**kwargs) -> dict:
        ranges = rows(publication.surgery_volumes_audit(spark, sample_dir, **kwargs))
        return {
            tuple(cell): high - low + 1 if high else np.inf
            for *cell, low, high in ranges
        }

    baseline = get_range_sizes()
    widened = get_range_sizes(least_values=10)
    assert min(baseline.values()) < 10 <= min(widened.values())
    expected_totals = {
        (year, act, None) for (year, act, *_), size in baseline.items() if size < 10
    }
    assert baseline.keys() <= widened.keys()
    assert {cell[:3] for cell in widened.keys() - baseline.keys()} == expected_totals


def test_writes_nothing_if_min_range_size_cannot_be_met(spark, tmp_path):
    tables = Tables()
    for discharge_date in ["2020-05-01"] + ["2020-05-02"] * 11:
        tables.stay("p", "2020-05-01", discharge_date, ghm="08C481")
    data_dir = tables.write(tmp_path)
    output_dir = tmp_path / "out"
    with pytest.raises(publication.DisclosureError, match="fewer than 12"):
        publication.surgery_volumes_publication(
            spark, data_dir, output_dir, least_values=12
        )
    assert not output_dir.exists()
