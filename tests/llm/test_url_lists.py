"""Tests for parsing and applying URL blocklists and allowlists. All URLs are synthetic."""

import pytest

from tests.support import rows, table
from wardmetrics.catalog import get_module_commands
from wardmetrics.cli import main
from wardmetrics.llm import url_lists
from wardmetrics.llm.url_lists import filter_pages, parse_rules


def test_parses_each_line_format_into_canonical_rules(spark):
    expected = {
        None: [],
        " \t": [],
        "\ufeff# a title": [],
        "127.0.0.1 localhost": [],
        "0.0.0.0\tads.example  Pop.Example # two names": [
            "ads.example/",
            "pop.example/",
        ],
        "  *.spam.example. ": ["spam.example/"],
        ".invalid": ["invalid/"],
        "HTTPS://é.example/%7Eann//Old/": ["é.example/~ann/Old/"],
        "192.0.2.7/files": ["192.0.2.7/files"],
    }
    rules_df = parse_rules(table(spark, zip(expected), "value string"), "block")
    assert rows(rules_df) == sorted(
        (rule, "block") for rules in expected.values() for rule in rules
    )


def test_unsupported_lines_are_rejected_or_skipped_not_truncated(spark):
    unsupported = [
        "a.example/?p=1",
        "a.example:81",
        "||a.example^",
        "a.*.example",
        "a.example##.ad",
    ]
    lines_df = table(
        spark, zip([*unsupported, "/path", "two words", "b.example"]), "value string"
    )
    with pytest.raises(ValueError, match="no host or path prefix"):
        parse_rules(lines_df, "block")
    assert rows(parse_rules(lines_df, "block", skip_unknown=True)) == [
        ("b.example/", "block")
    ]


def test_cli_filters_pages_using_list_files(spark, tmp_path):
    host_paths = [
        "a.example",
        "A.example:80/ok/../x",
        "www.a.example/%6Fk/1",
        "b.example/",
    ]
    urls = [*(f"http://{host_path}" for host_path in host_paths), None]
    pages_df = table(spark, enumerate(urls), "page_id long, url string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    (tmp_path / "hosts").write_text("0.0.0.0 a.example\r\n")
    (tmp_path / "exceptions").write_text("a.example/ok/\n")

    io_args = ["--input", str(tmp_path), "--output", f"{tmp_path}/out"]
    list_args = [
        "--block-lists",
        f"{tmp_path}/hosts",
        "--allow-lists",
        f"{tmp_path}/exceptions",
    ]
    main(["filter_pages", *io_args, *list_args], spark, get_module_commands(url_lists))
    assert (
        rows(spark.read.parquet(f"{tmp_path}/out/filter_pages")) == rows(pages_df)[2:]
    )
    assert filter_pages(spark, tmp_path, keep_unlisted=False).isEmpty()
