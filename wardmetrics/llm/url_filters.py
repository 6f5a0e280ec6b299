"""Filter URLs against allowlists and blocklists of any size.

A rule is a host followed by a path prefix, such as ``example.net/en/``. It matches URLs on that
host or any subdomain whose path starts with the prefix. Each URL is expanded into candidate
*expressions*, each combining a host suffix with a path prefix. These are equi-joined with the rules
on a SHA-256 digest prefix, which keeps the lookup table small enough to broadcast even for long
lists. The few remaining candidates are verified against the full digest, and the longest matching
rule takes precedence.

Expressions are generated only for shapes that occur in the rules. URLs are truncated to the parts
that any rule can match and deduplicated before evaluation, so even a host with a third of all pages
does not become a hot key.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    url_decode,
    when,
)

from wardmetrics.operators.skew import lookup_join
from wardmetrics.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Maximum number of distinct host depth and path length combinations in a rule list.
MAX_SHAPES = 50_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Matches credentials before a host, and trailing dots and a port after it.
_HOST_STRIP_PATTERN = r"(?s)^.*@|(?<!\.)\.*+(:[0-9]*+)?\z"
# Matches a percent sign unless it encodes a letter, a digit or one of -._~ (RFC 3986, section 2.3).
_PRESERVED_PERCENT_PATTERN = "(?i)%(?!2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def extract_host_and_path(
    url: Column, canonical: bool = False
) -> tuple[Column, Column]:
    """Return the host, with A-Z lowercased, and the path.

    Both are empty if the URL is null or has no ``://``.

    If ``canonical`` is set, credentials, the port and trailing dots are stripped from the host. In
    the path, unreserved characters are decoded, repeated slashes are collapsed, and ``.`` and ``..``
    are resolved; an empty path becomes ``/``. This prevents such URL variants from bypassing a rule
    written in canonical form.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    if canonical:
        host = regexp_replace(host, _HOST_STRIP_PATTERN, "")
        path = _resolve_dot_segments(_decode_unreserved(path))
    return _lowercase_host(host), path


@dataclass(frozen=True)
class UrlFilter:
    """A materialised rule set that can be applied to multiple DataFrames.

    Attributes:
        shapes: The distinct (host label count, path length, trailing slash) tuples in the rules.
    """

    rules: DataFrame
    shapes: list[tuple[int, int, bool]]
    prefix_bytes: int

    @classmethod
    def of(cls, rules: DataFrame, prefix_bytes: int = 4) -> "UrlFilter":
        """Build a filter from a DataFrame with ``rule`` and ``verdict`` columns.

        Paths are case-sensitive; hosts are not. Rows with no host, or with a verdict other than
        ``allow`` or ``block``, are dropped. Rules are deduplicated, and ``block`` takes precedence
        if a rule is listed with both verdicts.
        """
        if not 1 <= prefix_bytes <= 7:
            raise ValueError("A hash prefix must have from 1 to 7 bytes")
        host = substring_index("rule", "/", 1)
        path = substr("rule", length(host) + 1)
        valid_rules = rules.where((host != "") & col("verdict").isin(ALLOW, BLOCK))
        parsed_rules = valid_rules.select(
            _lowercase_host(host).alias("host"), path.alias("path"), "verdict"
        )
        digest = sha2(concat("host", "path"), 256)
        hashed_rules = materialize(
            parsed_rules.groupBy("host", "path")
            .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
            .withColumns(
                {
                    "digest": unhex(digest),
                    "prefix": _digest_prefix(digest, prefix_bytes),
                }
            )
        )
        shape_cols = (
            size(split("host", r"\.")),
            length("path"),
            col("path").endswith("/"),
        )
        shapes = sorted(
            map(tuple, hashed_rules.select(*shape_cols).distinct().take(MAX_SHAPES + 1))
        )
        if len(shapes) > MAX_SHAPES:
            raise ValueError(f"The rules have more than {MAX_SHAPES} shapes")
        return cls(hashed_rules, shapes, prefix_bytes)

    def judge(
        self,
        pages: DataFrame,
        url_col: str = "url",
        default: str = ALLOW,
        canonical: bool = False,
    ) -> DataFrame:
        """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

        The host and path come from ``extract_host_and_path``. Existing columns with these names are
        replaced, and duplicate rows are preserved. Ties between rules of equal length are broken in
        favour of block rules, then the longer host. If no rule matches, as for a null URL, ``rule``
        is null and the verdict is ``default``.
        """
        classified = self._judged(pages, url_col, default, canonical)
        added_cols = ["host", "path", "rule", "verdict"]
        passthrough_cols = [
            col("row")[name].alias(name)
            for name in pages.columns
            if name.lower() not in added_cols
        ]
        return classified.select(*passthrough_cols, *added_cols)

    def keep_allowed(
        self,
        pages: DataFrame,
        url_col: str = "url",
        default: str = ALLOW,
        canonical: bool = False,
    ) -> DataFrame:
        """Return the rows that ``judge`` allows, with their original columns unchanged."""
        classified = self._judged(pages, url_col, default, canonical)
        return classified.where(col("verdict") == ALLOW).select("row.*")

    def _judged(
        self, pages: DataFrame, url_col: str, default: str, canonical: bool
    ) -> DataFrame:
        host, path = extract_host_and_path(col(url_col), canonical)
        max_labels, max_path_length = (
            max((shape[n] for shape in self.shapes), default=0) for n in (0, 1)
        )
        join_keys = {
            "seen_host": substring_index("host", ".", -max_labels),
            "seen_path": substring("path", 1, max_path_length),
        }
        parsed_pages = pages.select(
            struct("*").alias("row"), host.alias("host"), path.alias("path")
        )
        parsed_pages = parsed_pages.withColumns(join_keys)
        verdicts = materialize(self._decide(parsed_pages.select(*join_keys).distinct()))
        return lookup_join(parsed_pages, verdicts, list(join_keys), "left").fillna(
            default, ["verdict"]
        )

    def _decide(self, url_keys: DataFrame) -> DataFrame:
        """Return the best ``rule`` and its ``verdict`` for each distinct URL key with a match."""
        digest = col("digest")
        expressions = (
            url_keys.withColumn("expression", explode(self._expressions()))
            .select(*url_keys.columns, sha2("expression", 256).alias("digest"))
            .withColumns(
                {
                    "prefix": _digest_prefix(digest, self.prefix_bytes),
                    "digest": unhex(digest),
                }
            )
        )
        prefixes = materialize(self.rules.select("prefix").distinct())
        candidates = lookup_join(expressions, prefixes, ["prefix"], "left_semi")
        matches = lookup_join(candidates, self.rules, ["prefix", "digest"], "inner")

        rule = concat("host", "path")
        precedence = struct(length(rule), "blocks", length("host"), rule.alias("rule"))
        best_matches = matches.groupBy(*url_keys.columns).agg(
            F.max(precedence).alias("best")
        )
        verdict = when(col("best.blocks"), BLOCK).otherwise(ALLOW)
        return best_matches.select(
            *url_keys.columns, "best.rule", verdict.alias("verdict")
        )

    def _expressions(self) -> Column:
        """Build a URL key's host suffix and path prefix combinations for all rule shapes."""
        host = col("seen_host")
        path = col("seen_path")

        def matches_shape(shape: Column) -> Column:
            has_trailing_slash = left(path, shape["length"]).endswith("/")
            return (shape["length"] <= length(path)) & (
                has_trailing_slash == shape["closes_folder"]
            )

        def build_expression(shape: Column) -> Column:
            suffix = call_function("substring_index", host, lit("."), -shape["labels"])
            return concat(suffix, left(path, shape["length"]))

        shape_arrays = np.array(self.shapes, np.int32).reshape(-1, 3).T
        shapes_schema = "array<struct<labels int, length int, closes_folder boolean>>"
        shapes = arrays_zip(*map(lit, shape_arrays)).cast(shapes_schema)
        return array_distinct(
            transform(F.filter(shapes, matches_shape), build_expression)
        )


def _decode_unreserved(path: Column) -> Column:
    """Decode unreserved characters, double-encoding other escapes first to preserve them."""
    escaped = regexp_replace(path, _PRESERVED_PERCENT_PATTERN, "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def _resolve_dot_segments(path: Column) -> Column:
    def append_to_parent(directory: Column, suffix: Column) -> Column:
        last_segment = substring_index(directory, "/", -1)
        return concat(
            left(directory, length(directory) - length(last_segment) - 1), suffix
        )

    terminated_path = regexp_replace(path, r"(^|/\.\.?)\z", "$1/")
    subpaths = split(regexp_replace(terminated_path, r"/\.?(?=/)", ""), r"/\.\.(?=/)")
    return aggregate(subpaths, lit(""), append_to_parent)


def _lowercase_host(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _digest_prefix(hex_digest: Column, num_bytes: int) -> Column:
    return conv(substring(hex_digest, 1, 2 * num_bytes), 16, 10).cast("long")
