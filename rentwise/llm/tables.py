"""Tables that the operators of this package keep between their steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rentwise.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back.

    Later steps read the stored rows, so a lost executor costs no recomputation of earlier
    steps, and the stored size lets Spark choose its joins. The folder is new for each call and
    Spark's file system removes it when the session's JVM ends.
    """
    spark = df.sparkSession
    location = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use yet, whatever case its columns are written in."""
    taken = {c.lower() for c in df.columns}
    name, n = stem, 0
    while name.lower() in taken:
        n += 1
        name = f"{stem}_{n}"
    return name
