"""Text normalization for matching people and codes.

Unicode NFC has no Spark built-in, so ``nfc`` is a vectorized pandas UDF:
values cross into Python in Arrow batches, never one row at a time. Every
other step (trim, white-space collapse, lower-casing) is a JVM expression.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC composition of each value; NULL stays NULL."""
    return values.str.normalize("NFC")


def normalize_name(col: Column) -> Column:
    """NFC, trimmed, inner white space collapsed to one space, lower-cased; diacritics kept."""
    return F.lower(F.trim(F.regexp_replace(nfc(col), r"\s+", " ")))


def normalize_email(col: Column) -> Column:
    """Trimmed and lower-cased."""
    return F.lower(F.trim(col))


def normalize_code(col: Column) -> Column:
    """Trimmed and lower-cased, for status and language codes."""
    return F.lower(F.trim(col))


@F.pandas_udf(T.StringType())
def nfd(values: pd.Series) -> pd.Series:
    """Unicode canonical decomposition of each value; NULL stays NULL."""
    return values.str.normalize("NFD")


def search_words(col: Column) -> Column:
    """The words of a text for searching: runs of letters and decimal digits, without case or combining marks."""
    bare = F.regexp_replace(nfd(F.lower(col)), r"\p{M}+", "")
    return F.regexp_extract_all(bare, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
