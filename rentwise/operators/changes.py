"""Which rows differ between two states of a keyed table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def changed_rows(old: DataFrame, new: DataFrame, key: str, tolerance: float = 1e-9) -> DataFrame:
    """``key`` and ``change`` ('inserted', 'deleted' or 'updated') of each row that differs; ``key`` is unique in both.

    Columns are those of ``new``; NULLs are equal. Doubles may differ by ``tolerance`` of the larger one, since sums depend on their order.
    """

    def same(field: T.StructField) -> Column:
        a, b = F.col("_old")[field.name], F.col("_new")[field.name]
        if isinstance(field.dataType, T.DoubleType):
            return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        return a.eqNullSafe(b)

    whole = lambda df, name: df.select(key, F.struct(*new.columns).alias(name))
    both = whole(old, "_old").join(whole(new, "_new"), key, "full")
    equal = reduce(lambda x, y: x & y, [same(f) for f in new.schema])
    change = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted").when(~equal, "updated")
    return both.select(key, change.alias("change")).where("change IS NOT NULL")
