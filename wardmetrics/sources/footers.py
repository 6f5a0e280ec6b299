"""Validate every file of a Parquet table against its declared schema.

Spark reads a column missing from a file as nulls, so one invalid file among thousands would
silently change a result. Footers are checked on the executors, using Spark's own reader:

- Schema merging gives every column's type, and fails if two files have conflicting types.
- The table is then read with a *sentinel* as each column's default value, and filtered for
  sentinels. Predicate pushdown skips files that have all the columns based on footer statistics,
  while a file missing any column yields rows. Only timestamps cannot be skipped and are scanned.
"""

from collections.abc import Iterator
from datetime import date, datetime
from functools import reduce
from itertools import islice
from operator import or_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

# Validation stops after finding this many invalid files.
MAX_REPORTED_FILES = 5

# A yearly file stores the unit order under one of these names; the other may be missing.
_COLUMN_ALIASES = {"um_order": "rum_order", "rum_order": "um_order"}
# Maps a declared type to the other stored types that Spark converts to it losslessly on read.
_COMPATIBLE_TYPES = {"int": ("tinyint", "smallint"), "timestamp_ntz": ("timestamp",)}
# Per-type values outside the range of real data. A false positive only causes an extra file check.
_SENTINELS = {
    "int": 2_147_483_629,
    "string": "\U0010fffd absent",
    "date": date(9987, 6, 5),
    "timestamp_ntz": datetime(9987, 6, 5),
}


def layout_faults(spark: SparkSession, path: str, schema: StructType) -> list[str]:
    """Return the errors that prevent reading ``path`` as ``schema``. Extra columns are allowed."""
    input_files = spark.read.schema(schema).parquet(path).inputFiles()
    if not input_files:
        return []
    try:
        mismatches = _find_schema_mismatches(
            spark.read.parquet(path, mergeSchema=True), schema
        )
    except Py4JJavaError as error:
        if not (
            conflict := _get_error_parameters(
                error, "CANNOT_MERGE_INCOMPATIBLE_DATA_TYPE"
            )
        ):
            raise
        conflict_message = (
            f"* is {conflict['left']} in some files and {conflict['right']} in others"
        )
        return _collect_file_schema_errors(spark, path, schema, input_files[0]) or [
            conflict_message
        ]
    if mismatches or len(input_files) == 1:
        return mismatches
    return _collect_file_schema_errors(spark, path, schema, input_files[0])


def _find_schema_mismatches(df: DataFrame, schema: StructType) -> list[str]:
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    return [
        f"{column} should be {dtype} but is {actual}"
        for column, dtype in expected_types.items()
        if (
            actual := actual_types.get(column)
            or actual_types.get(_COLUMN_ALIASES.get(column), "missing")
        )
        not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
    ]


def _collect_file_schema_errors(
    spark: SparkSession, path: str, schema: StructType, sample_file: str
) -> list[str]:
    def validate_file(file: str) -> list[str]:
        file_df = spark.read.option("basePath", path).parquet(file)
        return [
            f"{error} in {file}" for error in _find_schema_mismatches(file_df, schema)
        ]

    relative_path = unquote(sample_file).rpartition(path.rpartition("/")[2] + "/")[2]
    data_schema = StructType(
        [field for field in schema if f"/{field.name}=" not in f"/{relative_path}"]
    )
    file_errors = filter(
        None,
        map(validate_file, map(unquote, _find_suspect_files(spark, path, data_schema))),
    )
    return [
        error for errors in islice(file_errors, MAX_REPORTED_FILES) for error in errors
    ]


def _find_suspect_files(
    spark: SparkSession, path: str, schema: StructType
) -> Iterator[str]:
    """Yield the files that return a sentinel, or the first file that fails with a type mismatch."""
    suspect_files = find_sentinel_rows(spark, path, schema).distinct()
    try:
        # Safe to collect: at most one path per file, and the driver already holds the file listing.
        yield from sorted(file for (file,) in suspect_files.collect())
    except Py4JJavaError as error:
        if not (
            mismatch := _get_error_parameters(
                error, "PARQUET_COLUMN_DATA_TYPE_MISMATCH"
            )
        ):
            raise
        yield mismatch["path"]


def find_sentinel_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return the ``file_path`` of each row that contains a sentinel value."""
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    sentinels = {
        name: f"CAST('{_SENTINELS[dtype]}' AS {dtype})"
        for name, dtype in dtypes.items()
    }
    fields = [
        StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": sentinels[f.name]})
        for f in schema
    ]
    df = spark.read.schema(StructType(fields)).parquet(path)

    def is_missing(name: str) -> Column:
        aliases = {name, _COLUMN_ALIASES.get(name, name)}
        return expr(
            " AND ".join(
                f"{column} = {sentinels[column]}" for column in sorted(aliases)
            )
        )

    # Scan timestamps separately: a predicate that statistics cannot rule out would force all the
    # other columns to be read too.
    timestamp_columns = [
        name for name, dtype in dtypes.items() if dtype == "timestamp_ntz"
    ]
    other_columns = [name for name in dtypes if name not in timestamp_columns]
    scans = [
        df.where(reduce(or_, map(is_missing, names)))
        for names in (other_columns, timestamp_columns)
        if names
    ]
    return reduce(
        DataFrame.union, [scan.select("_metadata.file_path") for scan in scans]
    )


def _get_error_parameters(
    error: Py4JJavaError, condition: str
) -> dict[str, str] | None:
    """Return the message parameters of Spark error ``condition``, if it is in the cause chain."""
    cause, parameters = error.java_exception, None
    while cause is not None:
        is_spark_error = cause.getClass().getName() == "org.apache.spark.SparkException"
        if is_spark_error and (cause.getCondition() or "").endswith(condition):
            parameters = dict(cause.getMessageParameters())
        cause = cause.getCause()
    return parameters
