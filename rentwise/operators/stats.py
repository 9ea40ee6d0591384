"""Global statistics attached to every row, and z-score outlier flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_global_stats(df: DataFrame, column: str, mean_col: str = "avg_rate", std_col: str = "std_rate") -> DataFrame:
    """Attach the mean and population deviation of ``column`` over all rows to every row.

    Both are uncorrelated scalar subqueries over one merged aggregation, so rows never move and
    no join is planned.
    """
    stats = df.agg(F.avg(column).alias(mean_col), F.stddev_pop(column).alias(std_col))
    return df.select("*", stats.select(mean_col).scalar().alias(mean_col), stats.select(std_col).scalar().alias(std_col))


def zscore(value: str, mean: str, std: str):
    """(value - mean) / std, NULL when the deviation is zero or NULL."""
    return F.try_divide(F.col(value) - F.col(mean), F.when(F.col(std) != 0, F.col(std)))


def zscore_outliers(df: DataFrame, column: str, threshold: float = 2.0, mean_col: str = "avg_rate", std_col: str = "std_rate") -> DataFrame:
    """Global mean, population deviation, z-score and a two-sided outlier flag (1 when the
    absolute score exceeds ``threshold``; a NULL score gives 0)."""
    out = with_global_stats(df, column, mean_col, std_col)
    out = out.withColumn("z_score", zscore(column, mean_col, std_col))
    return out.withColumn("is_outlier_flag", F.when(F.abs("z_score") > threshold, 1).otherwise(0))
