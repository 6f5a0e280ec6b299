"""Quality rules: fixed thresholds, then robust outlier detection per language and source.

Only built-in Spark functions are used, so no text leaves the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    flatten,
    get,
    length,
    lit,
    log,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wardmetrics.llm.robust_covariance import chi_square_quantile, add_robust_distances
from wardmetrics.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_WHITESPACE = " \t\n\v\f\r"


def apply_quality_rules(
    docs: DataFrame,
    false_alarm_rate: float = 1e-6,
    support: float = 0.75,
    min_group: int = 30,
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, text statistics and quality flags.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones.
    The rest get the squared Mahalanobis ``distance`` of their transformed statistics from the most
    concentrated ``support`` fraction of their language and source. They are ``kept`` unless it is
    above the cutoff that normally distributed statistics would exceed at ``false_alarm_rate``.

    A null language or source forms its own group. A group with fewer than ``min_group`` texts
    is compared with the whole corpus. Duplicate rows are each counted.
    """
    statistics = materialize(
        text_statistics(docs.select("doc_id", "lang", "source", "text"))
    )
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    statistics = statistics.withColumn("base_failed", failed)

    features, variances = zip(*_features_with_variances(), strict=True)
    group_key = struct("lang", "source")
    passed = statistics.where(~failed)
    scored = add_robust_distances(
        passed, group_key, features, variances, support, min_group
    )
    threshold = chi_square_quantile(1 - false_alarm_rate, len(features))
    all_rows = scored.unionByName(statistics.where(failed), allowMissingColumns=True)
    return all_rows.withColumn("kept", ~failed & (col("distance") <= threshold))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with count columns, which are all zero for a null text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line)
    and ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).
    """
    text = coalesce("text", lit(""))
    parts = struct(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    words = col("parts.words")
    lines = col("parts.lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(text) - _count_characters(text, _WHITESPACE),
        "n_symbols": _count_characters(text, _SYMBOLS),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _repeated_words(words),
    }
    row = col("row")
    for name, count in counts.items():
        row = row.withField(name, count.cast("long"))
    tokenized = docs.select(struct("*").alias("row"), "text", parts.alias("parts"))
    return tokenized.select(row.dropFields("text").alias("row")).select("row.*")


def _count_characters(text: Column, ascii_characters: str) -> Column:
    stripped = regexp_replace(text, f"[{ascii_characters}]+", "")
    return octet_length(text) - octet_length(stripped)


def _repeated_words(words: Column) -> Column:
    """Count the words in duplicate trigrams, found by sorting hashes and comparing neighbours."""
    n_trigrams = size(words) - 2
    shifted = [F.slice(words, start, n_trigrams) for start in (1, 2, 3)]
    trigrams = transform(
        arrays_zip(*shifted),
        lambda trigram, pos: struct(
            xxhash64(trigram).alias("hash"), pos.alias("place")
        ),
    )

    def count_covered(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, idx: Column) -> Column:
            previous = get(sorted_trigrams, idx - 1)
            following = get(sorted_trigrams, idx + 1)
            return (trigram["hash"] == previous["hash"]) | (
                trigram["hash"] == following["hash"]
            )

        starts = F.filter(sorted_trigrams, is_duplicate)["place"]
        word_positions = flatten(transform(starts, lambda pos: sequence(pos, pos + 2)))
        return size(array_distinct(word_positions))

    # Pass the sorted trigrams as a lambda argument so they are evaluated only once per text.
    return when(
        n_trigrams > 1, transform(array(sort_array(trigrams)), count_covered)[0]
    ).otherwise(0)


def _features_with_variances() -> list[tuple[Column, Column]]:
    """Return statistics transformed to be roughly normal, each with its sampling variance.

    The variance is that of a Poisson count in a text of the same length. Most clean texts have
    no symbols or duplicate lines at all, so without this term a single occurrence would give an
    infinite distance.
    """

    def log_rate(count: str) -> tuple[Column, Column]:
        return log(try_divide(count, "n_words")), try_divide(lit(1), count)

    def sqrt_ratio(
        count: str, total: str, event_size: int = 1
    ) -> tuple[Column, Column]:
        return sqrt(try_divide(count, total)), try_divide(lit(event_size / 4), total)

    return [
        log_rate("word_chars"),
        log_rate("n_lines"),
        sqrt_ratio("n_symbols", "word_chars"),
        sqrt_ratio("n_capitals", "word_chars"),
        sqrt_ratio("n_dup_lines", "n_lines"),
        # A single repeat flags two trigrams, or six words.
        sqrt_ratio("n_repeat_words", "n_words", event_size=6),
    ]
