"""Small synthetic corpora for tests."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from tests.support import table
from wardmetrics.definitions import get_sql_definition

SYLLABLES = ["ba", "do", "ki", "lu", "me", "no", "ra", "si", "tu", "ve", "zo", "pé"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    id version row node group score kept label cost size head spans cut words parts first shard slot
    matches key home distance rank ids start end count word part found own x0 _salt
""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold_case(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: object, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate seeded random words separated by spaces and occasional line breaks."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(word + rng.choice(" " * 24 + "\n") for word in words).rstrip()


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts), "doc_id long, text string")


# Covers null and blank texts, a very long text and word, duplicate rows, and duplicate or null ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "solo"),
    (5, "naïve café   日本語 😀 é \x00 \x01 ▁ <|endoftext|> ΣΑΣ"),
    (6, generate_text("long", 30_000)),
    (7, "x" * 20_000),
    (8, generate_text("twice", 80)),
    (8, generate_text("twice", 80)),
    (9, generate_text("same id", 70)),
    (9, generate_text("other text", 70)),
    (None, generate_text("no id", 60)),
    (None, None),
    (-5, "12 34 ... !!"),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create ``EDGE_CASE_ROWS`` as a DataFrame, adding nullable and name-conflicting columns."""
    docs = table(spark, EDGE_CASE_ROWS, "doc_id long, text string")
    return docs.withColumns(
        {
            "lang": when(col("doc_id") % 2 == 0, "xx"),
            "source": when(col("doc_id") > 6, "web"),
            "n_chars": length("text").cast("long"),
            "dotted.name": lit(1),
        }
        | {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def run_sql_definition(name: str, input_dir: str | Path) -> pa.Table:
    """Run a SQL definition in DuckDB against the documents and pages tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for view in ("documents", "pages"):
            connection.read_parquet(
                str(Path(input_dir, f"{view}.parquet"))
            ).create_view(view)
        return connection.sql(get_sql_definition(name)).to_arrow_table()
