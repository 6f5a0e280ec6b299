"""Tests for DataFrame operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import list_data_files, nulls_first, rows, table
from wardmetrics import HospitalData
from wardmetrics.operators import code_list, histories, intervals, skew
from wardmetrics.operators.as_of import join_as_of
from wardmetrics.operators.code_list import CodeList
from wardmetrics.operators.histories import Histories
from wardmetrics.operators.itemsets import find_frequent_itemsets
from wardmetrics.operators.ranking import get_latest_rows, number_rows, rank_bucket
from wardmetrics.operators.sampling import stratified_sample
from wardmetrics.operators.skew import HotKeys, can_broadcast, salted_join
from wardmetrics.sources.schemas import STAY_KEY


@pytest.fixture(params=["whole groups", "split groups"])
def session(request, spark, splitting_spark):
    return spark if request.param == "whole groups" else splitting_spark


def make_skewed_rows(count=600):
    """Return (key, time, value) rows with unique times.

    One third of the rows share a hot key and another third have a null key.
    """
    rng = random.Random(2)
    keys = ["hot", None] * (count // 3) + [
        f"k{rng.randrange(60)}" for _ in range(count // 3)
    ]
    times = rng.sample(range(10 * count), count)
    values = rng.choices([None, None, None, -3, 1, 4, 9], k=count)
    return list(zip(keys, times, values, strict=True))


SKEWED_SCHEMA = "key string, time int, value int"


def max_partition_rows(df) -> int:
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def test_only_keys_above_skew_threshold_are_hot(spark, splitting_spark):
    assert not HotKeys.find(table(spark, make_skewed_rows(), SKEWED_SCHEMA), "key")
    skewed_df = table(splitting_spark, make_skewed_rows(), SKEWED_SCHEMA)
    hot_keys = HotKeys.find(skewed_df, "key")
    assert rows(skewed_df.where(hot_keys.matches).select("key").distinct()) == [
        (None,),
        ("hot",),
    ]


def test_hot_key_in_highly_compressed_file_is_detected_and_cached(spark, tmp_path):
    duplicates_df = spark.range(3_000_000).select(lit("one stay").alias("key"))
    duplicates_df.write.parquet(path := f"{tmp_path}/copies")
    assert sum(file.stat().st_size for file in list_data_files(path)) < 100_000

    job_ids = {}
    for attempt in ("first", "second"):
        spark.sparkContext.setJobGroup(f"{attempt} look", "")
        hot_keys = HotKeys.find(
            spark.read.schema(duplicates_df.schema).parquet(path), "key"
        )
        job_ids[attempt] = spark.sparkContext.statusTracker().getJobIdsForGroup(
            f"{attempt} look"
        )
        assert len(hot_keys.hashes) == 1 and hot_keys.pieces >= 8
    assert job_ids["first"] and not job_ids["second"]


@pytest.mark.parametrize("files", [2, 40])
def test_small_files_are_broadcast_only_if_row_count_is_low(spark, tmp_path, files):
    for count in (1000, 2_000_000):
        spark.range(0, count, 1, files).select(lit(1)).write.parquet(
            f"{tmp_path}/{count}"
        )
        assert can_broadcast(spark.read.parquet(f"{tmp_path}/{count}")) == (
            count == 1000
        )


def test_edge_case_tables_contain_hot_keys(splitting_spark, awkward_dir):
    data = HospitalData(splitting_spark, awkward_dir)
    assert HotKeys.find(data.usable(data.stay_links), "patient_id")
    assert HotKeys.find(data.beneficiaries, "person_id")
    assert HotKeys.find(data.unit_segments, *STAY_KEY)


def test_scans_match_brute_force(session):
    expected = []
    for _, group in groupby(
        sorted(make_skewed_rows(), key=nulls_first), key=lambda row: row[0]
    ):
        group = list(group)
        values = [value for *_, value in group]
        for index, row in enumerate(group):
            prior = [value for value in values[:index] if value is not None]
            padded = [None, *values, None]
            scanned = (
                index + 1,
                padded[index],
                padded[index + 2],
                sum(prior),
                prior.count(4),
            )
            aggregates = (
                max(prior, default=None),
                ([None] + prior)[-1],
                values.count(9),
            )
            expected.append((*row, *scanned, *aggregates))

    scanned = Histories.of(
        table(session, make_skewed_rows(), SKEWED_SCHEMA), ["key"], ["time"]
    ).scan(
        position=histories.position(),
        previous=histories.previous("value"),
        following=histories.following("value"),
        total=histories.sum_before("value"),
        fours=histories.count_before(col("value") == 4),
        greatest=histories.max_before("value"),
        last=histories.last_known("value"),
        nines=histories.count_in_group(col("value") == 9),
    )
    assert rows(scanned.rows) == expected


def test_scan_after_filter_skips_empty_slices(session):
    filtered = (
        Histories.of(
            table(session, make_skewed_rows(), SKEWED_SCHEMA), ["key"], ["time"]
        )
        .scan(seq=histories.position())
        .where(col("seq").isin(1, 100, 200))
        .with_columns(double=2 * col("seq"))
        .scan(ahead=histories.following("double"))
    )
    hot_df = filtered.rows.where("key = 'hot'")
    assert rows(hot_df, "seq", "ahead") == [(1, 200), (100, 400), (200, None)]


def test_duplicate_rows_are_distributed_across_partitions(splitting_spark):
    duplicates_df = table(splitting_spark, [("hot", 1, 1)] * 800, SKEWED_SCHEMA)
    numbered_df = (
        Histories.of(duplicates_df, ["key"], ["time"])
        .scan(seq=histories.position())
        .rows
    )
    assert rows(numbered_df, "seq") == [(seq,) for seq in range(1, 801)]
    assert max_partition_rows(numbered_df.where("seq > 0")) <= 100


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(splitting_spark, how):
    left = table(splitting_spark, make_skewed_rows(), SKEWED_SCHEMA)
    keys = ["hot", "hot", None, "k1", "absent"]
    right = table(splitting_spark, list(enumerate(keys)), "number int, key string")
    assert rows(salted_join(left, right, ["key"], how)) == rows(
        left.join(right, "key", how)
    )


def test_joins_with_hot_keys_on_both_sides_or_a_large_lookup(
    splitting_spark, monkeypatch
):
    left = table(splitting_spark, make_skewed_rows(), SKEWED_SCHEMA)
    keys = ["k1"] * 40 + ["hot", "k2", None]
    right = table(splitting_spark, list(enumerate(keys)), "number int, key string")
    expected = rows(left.join(right, "key"))
    assert (
        rows(skew.many_to_many_join(left, right, HotKeys.find(right, "key")))
        == expected
    )
    monkeypatch.setattr(skew, "MAX_LOOKUP_BYTES", 0)
    assert rows(skew.lookup_join(left, right, ["key"], "inner")) == expected


def test_as_of_join_returns_latest_version_at_or_before_event(session):
    versions = [row for row in make_skewed_rows() if row[2] is not None]
    events = [
        (key, time + offset)
        for key, time, _ in make_skewed_rows()
        for offset in (-1, 0)
    ]

    def get_as_of(key, time):
        earlier = [
            version[1:]
            for version in versions
            if version[0] == key and version[1] <= time
        ]
        return max(earlier, default=(None, None))[1]

    df = table(session, events, "key string, time int")
    result_df = join_as_of(
        df, table(session, versions, SKEWED_SCHEMA), ["key"], "time", "value"
    )
    assert rows(result_df) == sorted(
        [(*row, get_as_of(*row)) for row in events], key=nulls_first
    )


def test_latest_rows_keeps_ties_and_drops_undated_groups(session):
    records = [("hot", time // 2, time) for time in range(100)] + [
        ("a", None, 0),
        ("b", 1, 0),
    ]
    result_df = get_latest_rows(table(session, records, SKEWED_SCHEMA), ["key"], "time")
    assert rows(result_df) == [("b", 1, 0), ("hot", 49, 98), ("hot", 49, 99)]


def test_daily_counts_match_brute_force(spark):
    rng = random.Random(3)
    days = [date(2020, 1, 1) + timedelta(n) for n in range(40)]
    spans = [
        (rng.choice(["a", None]), rng.randrange(15), *rng.choices([None, *days], k=2))
        for _ in range(120)
    ]
    stay_days = {
        (unit, day, stay)
        for unit, stay, start, end in spans
        for day in days[5:31]
        if start and end and start <= day <= end
    }
    expected = [
        (*key, count) for key, count in Counter(row[:2] for row in stay_days).items()
    ]

    spans = table(spark, spans, "unit string, stay int, start_date date, end_date date")
    clipped_df = intervals.clip(spans, lit(days[5]), lit(days[30]))
    disjoint_df = intervals.remove_overlaps(clipped_df, ["unit", "stay"])
    counts_df = intervals.count_per_day(disjoint_df, ["unit"], "day", "stays")
    assert rows(counts_df) == sorted(expected, key=nulls_first)


def test_tied_values_share_a_bucket(spark):
    df = table(
        spark, [(1, value) for value in (10, 20, 20, 40, None)], "year int, value int"
    )
    buckets = [
        rank_bucket(col("value"), ["year"], descending=desc) for desc in (False, True)
    ]
    assert rows(df.select("value", *buckets)) == [
        (None, None, None),
        (10, 20, 80),
        (20, 50, 50),
        (20, 50, 50),
        (40, 80, 20),
    ]


@pytest.mark.parametrize("count", [0, 3, 600])
def test_rows_are_numbered_without_gaps(spark, count):
    unordered_df = table(spark, make_skewed_rows(count), SKEWED_SCHEMA)
    numbered_df, total = number_rows(unordered_df, ["key", "time"], "number")
    assert total == count
    assert [row[-1] for row in rows(numbered_df)] == list(range(1, count + 1))


@pytest.mark.parametrize(
    "limit", [1000, 2], ids=["short list", "list too long to broadcast"]
)
def test_code_list_matching(spark, monkeypatch, limit):
    monkeypatch.setattr(code_list, "MAX_LITERAL_ENTRIES", limit)
    monkeypatch.setattr(code_list, "MAX_BROADCAST_ENTRIES", limit)
    entries = [(1, "I2"), (1, "I21"), (2, "I21"), (3, "I210"), (None, "K7"), (33, "K7")]
    lookup = CodeList(table(spark, entries, "category int, code string"))
    df = table(spark, [(None,), ("I",), ("I21",), ("I2109",), ("K7",)], "dx string")
    dx = col("dx")

    assert [mask for _, mask in rows(lookup.classify(df, dx))] == [
        0,
        0,
        0b011,
        0b111,
        0,
    ]
    assert [mask for _, mask in rows(lookup.classify(df, dx, exact=True))] == [
        0,
        0,
        0b011,
        0,
        0,
    ]
    assert rows(lookup.exclude(df, "dx")) == [(None,), ("I",), ("I2109",)]
    matches = rows(lookup.match_prefixes(df, dx, "entry"), "dx", "entry")
    assert Counter(code for code, _ in matches) == {"I21": 2, "I2109": 3, "K7": 1}


def test_itemsets_match_brute_force(spark):
    rng = random.Random(4)
    baskets = [rng.sample("ABCDEFé", rng.randrange(7)) for _ in range(300)]
    counts = Counter(
        itemset
        for basket in [*baskets, list("ABCDEFé")]
        for size in range(2, 8)
        for itemset in combinations(sorted(basket), size)
    )
    large_basket = [*"ABCDEFé", *map(str, range(20_000))]
    df = table(
        spark, [(basket,) for basket in [*baskets, large_basket]], "items array<string>"
    )
    result = {
        tuple(items): count for items, count in rows(find_frequent_itemsets(df, 22))
    }
    assert result == {
        itemset: count for itemset, count in counts.items() if count >= 22
    }
    assert max(map(len, result)) >= 4


def test_sample_has_exact_sizes_and_ignores_row_order(spark):
    members = [(size, size * 10_000 + n) for size in (1, 7, 3000) for n in range(size)]

    def draw_sample(records, seed=0):
        df = table(spark, records, "stratum int, id int")
        return rows(
            stratified_sample(df, ["stratum"], ["id"], lambda n: lit(300), seed)
        )

    sample = draw_sample(members)
    assert Counter((row[0], *row[2:]) for row in sample) == {
        (1, 1, 1.0): 1,
        (7, 7, 1.0): 7,
        (3000, 3000, 10.0): 300,
    }
    first_half_count = sum(row[0] == 3000 and row[1] % 10_000 < 1500 for row in sample)
    assert 110 < first_half_count < 190
    assert draw_sample(members[::-1]) == sample != draw_sample(members, seed=1)
