"""Readers and sinks: raw sources, the rate lookup, published tables and CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.session import checkpoint_dir, report_path, table_path
from rentwise.sources.schemas import RAW_TABLES


def source_location(source_dir: str, name: str) -> str:
    """Raw tables are stored as ``<source_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, location: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table with its declared schema; Parquet by default, CSV with a header otherwise."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(location)
    return reader.format(fmt).load(location)


def location_exists(spark: SparkSession, location: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def subfolders(spark: SparkSession, location: str) -> list[str]:
    """The folders in ``location``, by name; none if it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().toString() for s in fs.listStatus(path) if s.isDirectory()) if fs.exists(path) else []


def delete_folder(spark: SparkSession, location: str) -> None:
    """Remove a folder that the caller has just made."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw table; the rate lookup may also come as ``exchange_rates.csv`` with a header."""
    lookup = f"{source_dir.rstrip('/')}/{name}.csv"
    if name == "exchange_rates" and location_exists(spark, lookup):
        return read_seed(spark, lookup, RAW_TABLES[name])
    return read_source(spark, source_location(source_dir, name), RAW_TABLES[name])


def read_seed(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Load a lookup with its declared schema: a CSV file with a header, or Parquet."""
    fmt = "csv" if location.lower().endswith(".csv") else "parquet"
    return read_source(spark, location, schema, fmt)


def read_raw_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a file stream.

    The stream watches ``source_dir`` and takes the files named ``<name>.parquet`` (or the part
    files inside such a folder); new files arriving later are picked up by later batches.
    """
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = source_location(source_dir, name)
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isDirectory():
        return reader.parquet(location)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def writers_per_partition(spark: SparkSession) -> int:
    """How many tasks write each table partition: one per 64 shuffle partitions of the session,
    so a large partition (a busy day) is split over several writers on a big cluster."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 64)


def cluster_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Shuffle rows by the partition columns plus a small salt, so that each task writes whole
    files of few partitions instead of every task writing a file into every partition."""
    salts = writers_per_partition(df.sparkSession)
    keys = [F.col(c) for c in partition_by]
    if salts > 1:
        keys.append(F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts)))
    return df.repartition(*keys)


def write_table(df: DataFrame, location: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Replace (or append to) a Parquet table, optionally partitioned."""
    if partition_by:
        df.transform(lambda d: cluster_for_write(d, partition_by)).write.mode(mode).partitionBy(*partition_by).parquet(location)
    else:
        df.write.mode(mode).parquet(location)


def publish_table(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the named table under the output folder, replacing the previous one, and
    return the published table as read back (its columns in the order of ``df``)."""
    location = table_path(spark, name)
    write_table(df, location, partition_by)
    return spark.read.schema(df.schema).parquet(location).select(*df.columns)


def save_report_csv(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Compute a report once, save it as CSV with a header, and return the stored result.

    The result is checkpointed into the session's reliable checkpoint folder first, so the CSV
    and the returned DataFrame come from one computation. Part files keep the report's order;
    a report that grows with the data is not funnelled through one writer.
    """
    checkpoint_dir(spark)
    stored = df.checkpoint(eager=True)
    stored.write.mode("overwrite").option("header", True).csv(report_path(spark, name))
    return stored


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Cut lineage through the reliable checkpoint folder."""
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def distinct_values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column: one per partition, as the driver lists them anyway."""
    return [row[0] for row in df.select(column).distinct().collect()]
