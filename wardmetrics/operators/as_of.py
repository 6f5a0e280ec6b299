"""As-of join: look up the value in effect at each row's point in time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardmetrics.operators.histories import Histories, last_known
from wardmetrics.operators.skew import HotKeys

_IS_ROW = "_is_row"


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    moment: str,
    value: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add to each row the ``value`` of its key's latest version at or before its ``moment``.

    Both sides need the join key and a non-null ``moment``. Versions with the same key and moment
    must have the same value. The sides are unioned and forward-filled in one pass, which avoids
    joining each row to every version of its key.
    """
    unioned = df.withColumn(_IS_ROW, lit(True)).unionByName(
        versions.select(*key, moment, value, lit(False).alias(_IS_ROW)),
        allowMissingColumns=True,
    )
    filled = Histories.of(unioned, key, [moment, _IS_ROW], hot).scan(
        **{value: last_known(value)}
    )
    return filled.rows.where(_IS_ROW).drop(_IS_ROW)
