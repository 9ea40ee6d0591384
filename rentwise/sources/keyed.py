"""Keyed upsert into a partitioned Parquet table.

Plain Parquet has no MERGE. A batch of rows (and optionally keys to delete) replaces the rows
with the same keys: only the partitions holding the batch rows or the old versions of its keys
are read and rewritten, with dynamic partition overwrite. A partition that loses its last row is
overwritten by an empty file, since dynamic overwrite would leave its old ones. Keys compare NULL-safely.

Spark removes the old files of a partition before it moves the new ones in, so a stop between the two would lose rows.
New content is therefore stored whole beside the table first. The next writer finds a swap that was not finished and
does it again, which changes nothing if it had been finished after all.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.operators.lookup import rows_with_keys
from rentwise.sources.io import checkpointed, cluster_for_write, delete_folder, distinct_values, location_exists, subfolders

BUCKET = "_key_bucket"
#: Folder value of rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def key_bucket(columns: Sequence[str], buckets: int) -> Column:
    """Stable hash bucket of the given columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


class KeyedParquetTable:
    """A Parquet table with unique ``keys``.

    It is partitioned by ``partition_col`` when given; otherwise by a hash bucket of the keys.
    """

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str], partition_col: str | None = None,
                 buckets: int = 64):
        self.spark = spark
        self.location = location
        self.keys = list(keys)
        self.partition_col = partition_col or BUCKET
        self.buckets = buckets

    @property
    def bucketed(self) -> bool:
        return self.partition_col == BUCKET

    def _prepare(self, rows: DataFrame) -> DataFrame:
        if self.bucketed and BUCKET not in rows.columns:
            rows = rows.withColumn(BUCKET, key_bucket(self.keys, self.buckets))
        return rows

    def read(self) -> DataFrame | None:
        """The stored table, or None before the first row was written."""
        if not location_exists(self.spark, self.location):
            return None
        try:
            return self.spark.read.parquet(self.location)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def _in(self, values: list) -> Column:
        col = F.col(self.partition_col)
        cond = col.isin([v for v in values if v is not None])
        cond = (cond | col.isNull()) if None in values else cond
        return F.coalesce(cond, F.lit(False))

    def upsert(self, rows: DataFrame, delete_keys: DataFrame | None = None) -> None:
        """Replace stored rows that share a key with ``rows`` or ``delete_keys``; keep the rest."""
        self.finish_swaps()
        rows = self._prepare(rows)
        current = self.read()
        if current is None:
            cluster_for_write(rows, [self.partition_col]).write.mode("overwrite").partitionBy(self.partition_col).parquet(
                self.location)
            return
        changed = rows.select(*self.keys)
        if delete_keys is not None:
            changed = changed.unionByName(delete_keys.select(*self.keys))
        changed = checkpointed(self.spark, changed.distinct())
        if self.bucketed:
            parts = rows.select(self.partition_col)
            if delete_keys is not None:
                parts = parts.unionByName(self._prepare(delete_keys).select(self.partition_col))
            touched = distinct_values(parts, self.partition_col)
        else:
            old_parts = rows_with_keys(current, changed, self.keys).select(self.partition_col)
            touched = distinct_values(old_parts.unionByName(rows.select(self.partition_col)), self.partition_col)
        if not touched:
            return
        in_touched = self._in(touched)
        kept = rows_with_keys(current.where(in_touched), changed, self.keys, keep=False)
        swap = f"{self.swaps}/{time.time_ns():020d}"
        kept.unionByName(rows.select(*current.columns)).write.parquet(f"{swap}/rows")
        self.spark.createDataFrame([(v,) for v in touched], T.StructType([current.schema[self.partition_col]])).write.parquet(f"{swap}/partitions")
        self._swap_in(swap)
        delete_folder(self.spark, swap)

    @property
    def swaps(self) -> str:
        return f"{self.location}_swaps"

    def finish_swaps(self) -> None:
        """Do again what a writer that was stopped may have left half done. Swaps with all their rows stored are marked as done."""
        for swap in subfolders(self.spark, self.swaps):
            if location_exists(self.spark, f"{swap}/partitions/_SUCCESS") and not location_exists(self.spark, f"{swap}/done"):
                self._swap_in(swap)
                self.spark.range(0).write.mode("overwrite").parquet(f"{swap}/done")

    def _swap_in(self, swap: str) -> None:
        """Replace whole partitions of the table by the rows stored under ``swap``."""
        fresh = self.spark.read.parquet(f"{swap}/rows")
        touched = distinct_values(self.spark.read.parquet(f"{swap}/partitions"), self.partition_col)
        (
            cluster_for_write(fresh, [self.partition_col]).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_col)
            .parquet(self.location)
        )
        plain = T.StructType([f for f in fresh.schema if f.name != self.partition_col])
        for value in set(touched) - set(distinct_values(fresh, self.partition_col)):
            folder = f"{self.partition_col}={NULL_PARTITION if value is None else value}"
            self.spark.createDataFrame([], plain).write.mode("overwrite").parquet(f"{self.location}/{folder}")
