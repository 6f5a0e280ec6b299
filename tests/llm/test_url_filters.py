"""Tests for URL filtering against a brute-force reference. All URLs are synthetic."""

import random
import re
from urllib.parse import urljoin, urlsplit

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, run_sql_definition, fold_case
from tests.support import assert_same_table, rows, table
from wardmetrics.llm import queries
from wardmetrics.llm.url_filters import UrlFilter, extract_host_and_path
from wardmetrics.operators import skew

RULES_SCHEMA = "rule string, verdict string"
PAGES_SCHEMA = "page_id long, url string"


def brute_force_match_url(url: str | None, rules: list[tuple[str, str]]) -> tuple:
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host = fold_case(host)
    path = slash + rest
    matches = [(0, "allow", 0, None)]
    for rule, verdict in rules:
        rule_host, slash, rest = rule.partition("/")
        rule_host = fold_case(rule_host)
        rule_path = slash + rest
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path):
            matches.append((len(rule), verdict, len(rule_host), rule_host + rule_path))
    _, verdict, _, rule = max(matches)
    return host, path, rule, verdict


@pytest.mark.parametrize(
    "prefix_bytes, lookup_rows", [(4, skew.MAX_LOOKUP_ROWS), (1, 0)]
)
def test_verdicts_match_brute_force_with_prefix_collisions_and_no_broadcast(
    splitting_spark, monkeypatch, prefix_bytes, lookup_rows
):
    rng = random.Random(7)

    def random_host_path(max_labels: int, max_chars: int) -> str:
        host = ".".join(
            rng.choices(["a", "B", "ab", "É", "é"], k=rng.randint(2, max_labels))
        )
        return host + "".join(
            ["/", *rng.choices("xX😀//", k=max_chars)][: rng.randint(0, max_chars)]
        )

    rules = [
        (random_host_path(4, 5), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = [
        f"http://{random_host_path(5, 8)}{rng.choice(['', '?/x', '#?'])}"
        for _ in range(2000)
    ]
    urls += ["http://a.b/x"] * 1000
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", lookup_rows)
    url_filter = UrlFilter.of(table(splitting_spark, rules, RULES_SCHEMA), prefix_bytes)
    actual = rows(
        url_filter.judge(table(splitting_spark, enumerate(urls), PAGES_SCHEMA)).drop(
            "url"
        )
    )
    assert actual == [
        (page_id, *brute_force_match_url(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert len({row[3] for row in actual}) > 100


@pytest.fixture(scope="module")
def standard(spark):
    invalid_rules = [
        (None, "block"),
        ("", "block"),
        ("/", "block"),
        ("com/", None),
        ("com/", "deny"),
    ]
    return UrlFilter.of(
        table(spark, [*queries.URL_RULES * 2, *invalid_rules], RULES_SCHEMA)
    )


def test_url_edge_cases(spark, standard):
    long_host = "a." * 100_000 + "net"
    long_path = "/en" * 100_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "HTTP://É.Example.NET/en/#x": (
            "É.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "?\n://a\n.org/fr/http://b.net/": (
            "a\n.org",
            "/fr/http://b.net/",
            "org/fr/",
            "allow",
        ),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/", "block"),
    }
    verdicts_df = standard.judge(table(spark, enumerate(expected), PAGES_SCHEMA))
    assert [row[2:] for row in rows(verdicts_df)] == list(expected.values())


def test_host_canonicalisation_prevents_rule_bypass(spark, standard):
    hosts = [
        "a.net",
        "a.net:8080/",
        "a.net../",
        "example.org@a.net.:/",
        "a.net@example.org/",
    ]
    pages_df = table(spark, enumerate(f"http://{host}" for host in hosts), PAGES_SCHEMA)
    assert rows(standard.keep_allowed(pages_df, canonical=True), "page_id") == [(4,)]
    assert standard.keep_allowed(pages_df).count() == 5
    assert standard.keep_allowed(pages_df, default="block").isEmpty()


def test_canonical_paths_match_urllib(spark):
    def decode_unreserved(escape: re.Match) -> str:
        char = chr(int(escape[1], 16))
        return char if re.fullmatch(r"[A-Za-z0-9._~-]", char) else escape[0]

    def resolve_path(path: str) -> str:
        normalised = re.sub(
            "/+", "/", re.sub("%([0-9A-Fa-f]{2})", decode_unreserved, path)
        )
        return urlsplit(urljoin("http://a.example/", normalised)).path

    rng = random.Random(1)
    tokens = [*"////..a+%é", "..", "%2e", "%2F", "%25", "%C3", "41"]
    paths = [
        "/" + "".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(3000)
    ]
    paths += ["", "/en" * 100_000 + "/..", *(f"/%{code:02x}" for code in range(256))]
    pages_df = table(
        spark, enumerate(f"http://a.example{path}" for path in paths), PAGES_SCHEMA
    )
    _, path = extract_host_and_path(col("url"), canonical=True)
    assert rows(pages_df.select("page_id", path.alias("path"))) == [
        *enumerate(map(resolve_path, paths))
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_inputs(spark, standard):
    pages_df = table(
        spark, [(None, "http://a.org/fr/"), (1, "http://a.net/")] * 2, PAGES_SCHEMA
    )
    extra_columns = [
        *CONFLICTING_COLUMN_NAMES,
        "seen_host",
        "digest",
        "prefix",
        "dotted.name",
    ]
    pages_df = pages_df.withColumns(
        dict.fromkeys([*extra_columns, "Host", "verdict"], lit("mine"))
    )
    verdicts_df = standard.judge(pages_df)
    assert verdicts_df.columns == [
        "page_id",
        "url",
        *extra_columns,
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert (
        rows(verdicts_df, "page_id", "verdict")
        == [(None, "allow")] * 2 + [(1, "block")] * 2
    )
    assert rows(standard.keep_allowed(pages_df)) == rows(pages_df)[:2]
    assert standard.judge(pages_df.limit(0)).isEmpty()
    assert rows(
        UrlFilter.of(table(spark, [], RULES_SCHEMA)).keep_allowed(pages_df)
    ) == rows(pages_df)


def test_sample_verdicts_match_sql_definition_and_prune_html_column(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_same_table(
        verdicts_df.toArrow(), run_sql_definition("url_verdicts", sample_dir)
    )
    assert "html" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
