"""Column expressions built from Spark's native functions."""

from rentwise.functions.columns import (
    flag,
    int_flag,
    md5_key,
    round_half_up,
    row_digest,
    safe_div,
    salted_sha256,
    title_case,
    to_ntz,
)

__all__ = ["flag", "int_flag", "md5_key", "round_half_up", "row_digest", "safe_div", "salted_sha256", "title_case", "to_ntz"]
