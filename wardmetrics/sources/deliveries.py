"""Readers for delimited text inputs: code lists and yearly unit files."""

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace
from pyspark.sql.types import StructField, StructType

from wardmetrics.functions.stays import UNIT_ORDER_RENAMED_IN
from wardmetrics.functions.text import trim_to_null
from wardmetrics.sources.schemas import INT, SCHEMAS, STAY_KEY, TEXT, schema
from wardmetrics.sources.tables import InputError
from wardmetrics.storage import files

CODE_LIST_SEPARATOR = "£"
CODE_LIST_SCHEMA = schema(category=INT, code=TEXT)

UNIT_FILE_SEPARATOR = ";"
UNIT_TABLE_SCHEMA = schema(
    file_year=INT,
    facility_id=TEXT,
    stay_id=TEXT,
    unit_order=INT,
    unit_type=TEXT,
    unit_days=INT,
    site_id=TEXT,
    principal_dx=TEXT,
    related_dx=TEXT,
)

# Matches the year in names such as "file_year=2019" or "units_2019.csv".
_YEAR_PATTERN = re.compile(r"(?<=year=)-?\d+|(?<!\d)\d{4}(?!\d)")


def read_code_list(
    spark: SparkSession,
    path: str,
    separator: str = CODE_LIST_SEPARATOR,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read ``category`` and ``code`` rows and add ``code_length``, which excludes spaces."""
    raw_df = spark.read.csv(
        path,
        CODE_LIST_SCHEMA,
        sep=separator,
        encoding=encoding,
        escape='"',
        mode="FAILFAST",
    )
    code = trim_to_null("code")
    length = F.length(replace(code, lit(" ")))
    return raw_df.select("category", code.alias("code"), length.alias("code_length"))


def find_deliveries(spark: SparkSession, directory: str) -> dict[int, str]:
    """Map each year to its delivery path: a file or directory with the year in its name."""
    if not files.exists(spark, directory):
        raise InputError(f"{directory} does not exist")
    paths_by_year: dict[int, str] = {}
    for name in files.list_names(spark, directory):
        if name.startswith((".", "_")):
            continue
        match = _YEAR_PATTERN.search(name)
        if not match:
            raise InputError(f"{name} in {directory} has no year in its name")
        if int(match[0]) in paths_by_year:
            raise InputError(f"{directory} holds more than one delivery for {match[0]}")
        paths_by_year[int(match[0])] = files.join(directory, name)
    return paths_by_year


def get_unit_file_schema(year: int) -> StructType:
    """Return the required schema of the unit file for ``year``."""
    excluded = (
        "file_year",
        "um_order" if year >= UNIT_ORDER_RENAMED_IN else "rum_order",
    )
    return StructType(
        [field for field in SCHEMAS["unit_segments"] if field.name not in excluded]
    )


def read_unit_files(
    spark: SparkSession,
    deliveries: Mapping[int, str],
    separator: str = UNIT_FILE_SEPARATOR,
    multiline: bool = False,
) -> DataFrame:
    """Read yearly unit files of either layout into one DataFrame with ``UNIT_TABLE_SCHEMA``.

    Columns are matched by header name, ignoring order and case, and extra columns are dropped. A
    missing column raises immediately; a value of the wrong type fails at read time. Set
    ``multiline`` if quoted values may contain line breaks, at the cost of only one task per file.
    """

    def build_reader() -> DataFrameReader:
        # Use a custom null marker so that a quoted empty id stays an empty string.
        return spark.read.options(
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
            sep=separator,
            escape='"',
            nullValue="\0",
            multiLine=multiline,
        )

    yearly_dfs = []
    for year, path in deliveries.items():
        types = {field.name: field.dataType for field in get_unit_file_schema(year)}
        header = [name.lower() for name in build_reader().csv(path).columns]
        if missing := [name for name in types if name not in header]:
            raise InputError(f"{path} lacks the columns {', '.join(missing)}")
        file_schema = StructType(
            [StructField(name, types.get(name, TEXT)) for name in header]
        )
        df = (
            build_reader()
            .schema(file_schema)
            .csv(path)
            .select(lit(year).alias("file_year"), *types)
        )
        yearly_dfs.append(
            df.withColumnsRenamed({"um_order": "unit_order", "rum_order": "unit_order"})
        )

    code_columns = [
        f.name
        for f in UNIT_TABLE_SCHEMA
        if f.dataType == TEXT and f.name not in STAY_KEY
    ]
    combined_df = reduce(DataFrame.unionByName, yearly_dfs).select(
        *UNIT_TABLE_SCHEMA.names
    )
    return combined_df.withColumns({name: trim_to_null(name) for name in code_columns})
