"""Column expressions shared by the jobs. All are native Spark expressions (no Python UDF)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A maximal run of letters and digits, or a maximal run of anything else.
_WORD_OR_GAP = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of every run of letters and digits and lower-case the rest.

    Any other character (blank, hyphen, apostrophe, a combining accent) ends a run, so
    ``embu-guaçu`` becomes ``Embu-Guaçu``. Nothing is trimmed or normalised; NULL stays NULL.
    Spark's ``initcap`` only starts words after blanks, hence the composition.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(_WORD_OR_GAP), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substr(r, F.lit(1), F.lit(1))), F.lower(F.substr(r, F.lit(2)))))
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def flag(predicate: Column) -> Column:
    """A predicate as a non-NULL boolean: unknown becomes false."""
    return F.coalesce(predicate, F.lit(False))


def int_flag(predicate: Column) -> Column:
    """A predicate as 1 or 0; unknown becomes 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def safe_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Double division that gives NULL for a zero or NULL divisor."""
    return F.try_divide(_col(numerator).cast(T.DoubleType()), _col(denominator).cast(T.DoubleType()))


def round_half_up(numerator: Column | str, denominator: Column | str, digits: int) -> Column:
    """``numerator / denominator`` for non-negative integers, rounded to ``digits`` decimals with
    exact halves going up, as ``decimal(10, digits)``; NULL when the divisor is zero.

    Integer arithmetic keeps the rounding exact: floor((2 * n * 10^d + m) / (2 * m)) / 10^d.
    """
    n, m = _col(numerator).cast(T.LongType()), _col(denominator).cast(T.LongType())
    scale = 10**digits
    scaled = F.floor((n * F.lit(2 * scale) + m) / (m * F.lit(2)))
    value = scaled.cast(T.DecimalType(18, 0)) / F.lit(scale).cast(T.DecimalType(18, 0))
    return F.when(m != 0, value.cast(T.DecimalType(10, digits)))


def to_ntz(c: Column) -> Column:
    """Cast a timestamp (for example from ``date_trunc``) back to TIMESTAMP_NTZ."""
    return c.cast(T.TimestampNTZType())


def md5_key(c: Column | str, null_marker: str = "_null_") -> Column:
    """32-character hex MD5 of the UTF-8 text, or of ``null_marker`` when NULL."""
    return F.md5(F.coalesce(_col(c).cast(T.StringType()), F.lit(null_marker)))


def salted_sha256(c: Column | str, salt: str) -> Column:
    """Lower-case hex SHA-256 of ``salt`` followed by the value; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.sha2(F.concat(F.lit(salt), c), 256))


def row_digest(columns: Sequence[str]) -> Column:
    """128 bits that stand for a whole row, for comparing rows without shuffling them. NULLs are equal only to NULLs."""
    cells = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*cells), F.xxhash64(F.lit(1), *reversed(cells)))
