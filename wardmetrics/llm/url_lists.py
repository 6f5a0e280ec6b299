"""Filter pages using allowlists and blocklists in their published text formats.

Each line is either a host with an optional path, such as ``example.net``, ``*.example.net`` or
``https://example.net/en/``, or a hosts file entry: a sinkhole address followed by hostnames. A ``#``
at the start of a line or after whitespace begins a comment.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    regexp_replace,
    split,
    when,
)

from wardmetrics.llm.common.documents import read_table
from wardmetrics.llm.url_filters import ALLOW, BLOCK, UrlFilter, extract_host_and_path
from wardmetrics.operators.small_tables import from_rows
from wardmetrics.sources.schemas import TEXT, schema

_COMMENT_AND_WHITESPACE_PATTERN = r"^\ufeff?\s*+(#.*)?|(?<!\s)\s++(#.*)?$"
_SINKHOLE_ADDRESS_PATTERN = r"^(0\.0\.0\.0|127\.0\.0\.1|::1?)\s+"
_SCHEME_AND_WILDCARD_PATTERN = r"^([A-Za-z]+://)?(\*?\.)?"
_VALID_RULE_PATTERN = r"^[\p{L}\p{N}_-][\p{L}\p{N}_.-]*+(/[^\s?#*^|$]*+)?\z"


def filter_pages(
    spark: SparkSession,
    data_dir: str,
    block_lists: Sequence[str] = (),
    allow_lists: Sequence[str] = (),
    keep_unlisted: bool = True,
    skip_unknown: bool = False,
) -> DataFrame:
    """Return the pages whose canonical URLs are allowed by the host and path lists.

    The longest matching rule takes precedence. Pages with no matching rule or a null URL are
    treated as unlisted. An unsupported list entry fails the job unless ``skip_unknown`` is set.
    """
    rules = from_rows(spark, [], schema(rule=TEXT, verdict=TEXT))
    for verdict, paths in {BLOCK: block_lists, ALLOW: allow_lists}.items():
        if paths:
            lines = spark.read.text(list(map(str, paths)))
            rules = rules.union(parse_rules(lines, verdict, skip_unknown))
    pages = read_table(spark, data_dir, "pages")
    default_verdict = ALLOW if keep_unlisted else BLOCK
    return UrlFilter.of(rules).keep_allowed(
        pages, default=default_verdict, canonical=True
    )


def parse_rules(
    lines: DataFrame, verdict: str, skip_unknown: bool = False
) -> DataFrame:
    """Parse the ``value`` column into one canonical ``rule`` and ``verdict`` per list entry.

    Null and blank lines are ignored. Rules cannot express patterns, ports or query strings, and
    truncating them would match unintended pages, so such entries raise ``ValueError`` or are
    skipped if ``skip_unknown`` is set.
    """
    stripped_line = regexp_replace("value", _COMMENT_AND_WHITESPACE_PATTERN, "")
    hostnames = split(regexp_replace("line", _SINKHOLE_ADDRESS_PATTERN, ""), r"\s+")
    # In a hosts file, a name without a dot is a machine such as localhost, not a top-level domain.
    hostnames = F.filter(hostnames, lambda hostname: hostname.contains("."))
    url_entry = regexp_replace("line", _SCHEME_AND_WILDCARD_PATTERN, "")
    line_entries = when(
        col("line").rlike(_SINKHOLE_ADDRESS_PATTERN), hostnames
    ).otherwise(array(url_entry))
    non_empty_lines = lines.select(stripped_line.alias("line")).where(col("line") != "")
    entries = non_empty_lines.withColumn("place", explode(line_entries))
    is_valid = col("place").rlike(_VALID_RULE_PATTERN)
    if not skip_unknown and (invalid_row := entries.where(~is_valid).first()):
        raise ValueError(
            f"This line is no host or path prefix: {invalid_row.line[:200]!r}"
        )
    host, path = extract_host_and_path(concat(lit("://"), "place"), canonical=True)
    rule = concat(host, path).alias("rule")
    return entries.where(is_valid).select(rule, lit(verdict).alias("verdict"))
