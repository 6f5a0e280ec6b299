"""Per-stage and end-to-end tests for the corpus pipeline."""

from functools import partial

import pytest
from pyspark.sql.functions import length

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import rows, table
from wardmetrics.llm.segmentation import decode_ids

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 30)
CLEAN_TEXTS = [generate_text(seed, 150) for seed in range(40)]
# Deliberately corrupted texts; the last one is unlabelled.
LOW_QUALITY_TEXTS = [
    generate_text(("junk", seed), 150).upper().replace(" ", "!! ") for seed in range(10)
]
INJECTED_TEXTS = {
    50: CLEAN_TEXTS[0],
    51: f"{CLEAN_TEXTS[1]} badoki",
    52: f"{generate_text(52, 100)} {PASSAGE}",
    53: f"{PASSAGE} {generate_text(53, 100)}",
    54: PASSAGE,
    55: f"{generate_text(55, 100)} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark, [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *INJECTED_TEXTS.values()]
    )
    labels = [(doc_id, int(doc_id < len(CLEAN_TEXTS))) for doc_id in range(10, 49)]
    tables = {
        "documents": docs_df.withColumn("n_chars", length("text").cast("long")),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(spark, [(0, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_handles_injected_cases_and_keeps_one_stage_output_on_disk(
    spark, folder, monkeypatch, tmp_path
):
    def spy_stage(stage, *args):
        scratch_table_counts.append(len(list(tmp_path.glob("*/rows"))))
        return stage(*args)

    scratch_table_counts = []
    monkeypatch.setattr(
        "wardmetrics.storage.scratch.shared_folder", lambda _: str(tmp_path)
    )
    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [(n, partial(spy_stage, s)) for n, s in STAGES]
    )
    expected = [
        *enumerate(CLEAN_TEXTS),
        (52, INJECTED_TEXTS[52]),
        (53, generate_text(53, 100)),
    ]
    assert rows(run(spark, folder).select("doc_id", decode_ids("ids"))) == expected
    assert (
        scratch_table_counts == [0, 1, 1, 1, 1]
        and len(list(tmp_path.glob("*/rows"))) == 1
    )


def test_n_chars_is_updated_after_passage_removal(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").where(
        "doc_id IN (52, 53)"
    )
    deduplicated_df = dict(STAGES)["suffix_array_dedup"](spark, docs_df, folder)
    assert rows(deduplicated_df, "doc_id", "n_chars") == [
        (52, len(INJECTED_TEXTS[52])),
        (53, len(generate_text(53, 100))),
    ]


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_case_rows_and_empty_table(spark, folder, name, stage):
    docs_df = create_edge_case_documents(spark)
    result_df = stage(spark, docs_df, folder)
    if name == "sentencepiece":
        assert result_df.count() == len(EDGE_CASE_ROWS)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert rows(result_df) == rows(
            docs_df.distinct() if name == "near_dedup" else docs_df
        )
    assert stage(spark, docs_df.limit(0), folder).isEmpty()
