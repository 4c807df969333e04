"""Text helpers for change files: checksums and blankness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(c: Column | str) -> Column:
    """SHA-256 hex digest of the UTF-8 bytes of a string column."""
    text = F.col(c) if isinstance(c, str) else c
    return F.sha2(text, 256)


def is_blank(c: Column | str) -> Column:
    """Empty or only white space, newlines and tabs included.

    Spark's `trim` removes spaces only, so a regular expression is used; (?U)
    makes it know the white space of all scripts.
    """
    text = F.col(c) if isinstance(c, str) else c
    return text.rlike(r"(?U)^\s*\z")
