"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes a SparkSession, the output of the previous stage, and the input directory, which
contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last
preserves its input columns, regardless of their names. All stages accept empty input and process
texts of any length without truncation.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardmetrics.llm.common.documents import read_table
from wardmetrics.llm.decontamination import drop_contaminated
from wardmetrics.llm.near_duplicates import drop_near_duplicates
from wardmetrics.llm.quality_classifier import QualityClassifier
from wardmetrics.llm.segmentation import encode_n_best
from wardmetrics.llm.suffix_array import deduplicate_passages
from wardmetrics.storage.scratch import materialize_and_clean_up, release


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop the documents it rejects.

    Null text is treated as empty, and duplicate rows get the same prediction. If there are no
    labels, all rows are kept. A very long text contributes one passage to training but is scored
    on all its passages.
    """
    return QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Identical rows are reduced to one, and null ids sort last. Rows with no words are always kept.
    Long texts are compared on all their shingles.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that occur in a document with a lower id, and update ``n_chars``.

    A document is dropped if all its words are removed. Null and empty texts are left unchanged,
    and long texts are searched in full.
    """
    return deduplicate_passages(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows with a benchmark item anywhere in their text. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as piece ids, returning the best segmentation and its n-best alternatives.

    Null or empty text yields no ids. Runtime is linear in text length, even without whitespace.
    """
    return encode_n_best(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    A stage's input and intermediate tables are cleaned up once its output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
        release(stage_input)
    return docs
