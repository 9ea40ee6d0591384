"""Shared fixtures: one local Spark session and helpers to compare jobs with DuckDB queries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

RAW_VIEWS = ["raw_sessions", "raw_searches", "raw_bookings", "raw_cancellations", "raw_partners", "exchange_rates", "events"]


PSEUDONYM_SALT = "salt of the tests"


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rentwise-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("rentwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .config("spark.rentwise.pseudonym.salt", PSEUDONYM_SALT)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_VIEWS:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object:
            sample = s.dropna()
            if len(sample) and isinstance(sample.iloc[0], dt.date):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
                continue
            if len(sample) and not isinstance(sample.iloc[0], str | bool):
                try:
                    out[c] = pd.to_numeric(s)
                    continue
                except (TypeError, ValueError):
                    pass
            if len(sample) and isinstance(sample.iloc[0], bool):
                out[c] = s.astype("boolean")
        elif str(s.dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif str(s.dtype) in ("Int64", "Int32", "int32", "int64", "Float64"):
            out[c] = s.astype("float64")
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None, rtol: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = normalise(actual), normalise(expected)
    order = keys or list(a.columns)
    a = a.sort_values(order, na_position="last", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(order, na_position="last", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        left, right = a[c], e[c]
        if pd.api.types.is_numeric_dtype(left) and pd.api.types.is_numeric_dtype(right) and not pd.api.types.is_bool_dtype(left):
            l, r = left.astype("float64"), right.astype("float64")
            both_nan = l.isna() & r.isna()
            close = (l - r).abs() <= (rtol * r.abs().clip(lower=1.0))
            bad = ~(both_nan | close)
            assert not bad.any(), f"column {c}: {a.loc[bad, order].head(5).to_dict('records')} {l[bad].head(5).tolist()} vs {r[bad].head(5).tolist()}"
        else:
            l = left.astype(object).where(left.notna(), None)
            r = right.astype(object).where(right.notna(), None)
            bad = [i for i, (x, y) in enumerate(zip(l, r)) if not (x == y or (x is None and y is None))]
            assert not bad, f"column {c}: rows {bad[:5]}: {[l[i] for i in bad[:5]]} vs {[r[i] for i in bad[:5]]}"


def compare_with_sql(spark_df, sql: str, source_dir: str, keys: list[str] | None = None, rtol: float = 1e-9):
    actual = spark_df.toPandas()
    expected = duck_for(source_dir).execute(sql).df()
    assert_frames_match(actual, expected, keys, rtol)
    return actual
