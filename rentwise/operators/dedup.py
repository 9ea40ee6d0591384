"""Newest (or first) row per key.

Spark plans ``row_number() ... = 1`` as a window group limit: a partial top-1 inside each map
task before the shuffle and a final top-1 after it, so a hot key never ships more than one row
per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (for example ``desc_nulls_first(ts)``).

    ``order`` should end with tie-breakers when tied rows can differ and a repeatable choice is
    wanted.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank_in_key", F.row_number().over(w)).where(F.col("_rank_in_key") == 1).drop("_rank_in_key")


def newest_first(ts: str, nulls_first: bool = True) -> Column:
    """Descending order on a timestamp; ``nulls_first`` makes a missing time count as newest."""
    return F.desc_nulls_first(ts) if nulls_first else F.desc_nulls_last(ts)


def tie_breakers(columns: Sequence[str]) -> list[Column]:
    """Ascending, NULLs-last order on the remaining columns, for a repeatable pick among ties."""
    return [F.asc_nulls_last(c) for c in columns]


def first_touch(df: DataFrame, key: str, ts: str, attrs: Sequence[str], tiebreak: Sequence[str] = ()) -> DataFrame:
    """Attributes of the earliest row per non-NULL key; NULL times rank last."""
    ranked = keep_latest(
        df.where(F.col(key).isNotNull()),
        [key],
        [F.asc_nulls_last(ts), *tie_breakers(tiebreak)],
    )
    return ranked.select(key, ts, *attrs)
