"""Run each corpus operator with its production settings on the tables in an input directory.

The directory holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``), ``benchmark`` (``item_id``, ``text``), ``pages`` (``page_id``, ``url``)
and ``embeddings`` (``vec_id``, ``embedding``, ``label``). Models train on a deterministic split of
the ids and flag the rest as ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, struct, try_sum

from wardmetrics.llm.common.documents import read_table
from wardmetrics.llm.decontamination import flag_contaminated
from wardmetrics.llm.language_id import LanguageIdentifier
from wardmetrics.llm.language_model import LanguageModel
from wardmetrics.llm.minhash import Similarity
from wardmetrics.llm.near_duplicates import near_duplicate_groups
from wardmetrics.llm.quality_classifier import QualityClassifier
from wardmetrics.llm.quality_rules import apply_quality_rules
from wardmetrics.llm.segmentation import encode_n_best
from wardmetrics.llm.sharding import assign_shards
from wardmetrics.llm.source_divergence import AuditConfig, audit_sources
from wardmetrics.llm.suffix_array import remove_repeated_passages
from wardmetrics.llm.token_files import read_token_files, write_token_files
from wardmetrics.llm.url_filters import ALLOW, BLOCK, UrlFilter
from wardmetrics.llm.vector_codes import QuantisationConfig, fit_codes
from wardmetrics.operators.skew import lookup_join
from wardmetrics.operators.small_tables import from_rows
from wardmetrics.sources.schemas import TEXT, schema
from wardmetrics.storage import files
from wardmetrics.storage.scratch import materialize, create_scratch_folder

# Default URL filter rules, used when no rules table is provided.
URL_RULES = [
    ("net/", BLOCK),
    ("example.net/en/", ALLOW),
    ("example.com/de/", BLOCK),
    ("org/fr/", ALLOW),
]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with attention and unigram models trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=5)
    model = LanguageModel.fit(docs.where(~held_out))
    train_tokens = lit(model.unigrams.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are short, repetitive, or outliers for their language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    flagged = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return flagged.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, training on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=3)
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).predict(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "spans")


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Pack the documents into shards of nearly equal byte size, co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null, as adding a shard forces a repack.
    """
    sharded = assign_shards(read_table(spark, data_dir, "documents"), shards=shards)
    metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", metric, "shard", "slot", grown_shard
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark item, as it is or with other parameters."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_table(spark, data_dir, "documents"), benchmark)


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as its four best subword segmentations, and decode the best one."""
    return encode_n_best(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=3)
    model = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out, "score", "predicted", "attention"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 80%."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, Similarity(shingle_words=4))


def token_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each document as range-coded token ids ending in id 1, then read back an index."""
    path = files.join(output_dir or create_scratch_folder(spark), "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path, end_id=1)
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def vector_codes(
    spark: SparkSession,
    data_dir: str,
    quantisation: QuantisationConfig = QuantisationConfig(),
) -> DataFrame:
    """Quantise each embedding to one byte per subvector, and report the error per row and label.

    Rows with a null label form one group. ``label_error`` is null if it overflows 64 bits.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks, encoded = fit_codes(vectors, quantisation)
    encoded = encoded.withColumn("label", struct("label"))
    errors = materialize(
        encoded.groupBy("label").agg(try_sum("error").alias("label_error"))
    )
    return lookup_join(encoded, errors, ["label"], "inner").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: DataFrame | None = None,
    canonical: bool = False,
) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Unmatched pages are allowed.

    ``rules`` has the columns ``rule`` and ``verdict``.
    """
    if rules is None:
        rules = from_rows(spark, URL_RULES, schema(rule=TEXT, verdict=TEXT))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return UrlFilter.of(rules).judge(pages, canonical=canonical).drop("url")


def source_divergence(
    spark: SparkSession, data_dir: str, audit: AuditConfig = AuditConfig()
) -> DataFrame:
    """For each language and source, rank its distinctive terms, and other sources by divergence."""
    return audit_sources(read_table(spark, data_dir, "documents"), audit)


def _is_held_out(folds: int) -> Column:
    """Flag rows whose id hashes to the held-out fold. Rows with a null id are never held out."""
    fold = crc32(col("doc_id").cast("string")) % folds
    return fold.eqNullSafe(1).alias("held_out")
