"""Slowly changing history (type 2) from record versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def change_history(versions: DataFrame, key: str, effective: str, tracked: Sequence[str]) -> DataFrame:
    """Keep the first version per key and every version whose tracked values differ from the
    previous one (NULLs compare equal), with ``valid_from``/``valid_to`` and ``is_current``."""
    order = [F.asc_nulls_last(effective), *[F.asc_nulls_last(c) for c in tracked]]
    w = Window.partitionBy(key).orderBy(*order)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    emitted = versions.withColumn("_emit", first | changed).where("_emit").drop("_emit")
    w_next = Window.partitionBy(key).orderBy(*order)
    return (
        emitted.withColumn("valid_from", F.col(effective))
        .withColumn("valid_to", F.lead(effective).over(w_next))
        .withColumn("is_current", F.col("valid_to").isNull())
    )
