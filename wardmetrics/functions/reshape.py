"""Column expressions for expanding one row into multiple rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, stack


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Generate one row per mapping of column names to columns or literals.

    Unlike a union of selects, this evaluates the input only once.
    """
    column_names = list(rows[0])
    values = [lit(row[name]) for row in rows for name in column_names]
    return stack(lit(len(rows)), *values).alias(*column_names)
