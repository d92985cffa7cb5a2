"""Text helpers for telling cosmetic edits from real ones.

Spark has no Unicode normalisation function, so the one check that needs it
runs as an Arrow-batched pandas UDF over the (few) pairs being examined. The
UDF is built inside a function so that it is shipped to the Python workers by
value and does not need this package installed there.
"""


from pyspark.sql import Column
from pyspark.sql import functions as F


def _build_cosmetic_equal():
    import unicodedata

    import pandas as pd

    def fold(s):
        return unicodedata.normalize("NFC", s).strip().lower()

    def equal(a: pd.Series, b: pd.Series) -> pd.Series:
        out = [isinstance(x, str) and isinstance(y, str) and fold(x) == fold(y) for x, y in zip(a, b)]
        return pd.Series(out, dtype="boolean")

    return F.pandas_udf(equal, "boolean")


_cosmetic_equal = None


def cosmetic_equal(a: Column, b: Column) -> Column:
    """True when two non-NULL strings match after NFC normalisation, trimming
    white space at both ends and lower-casing."""
    global _cosmetic_equal
    if _cosmetic_equal is None:
        _cosmetic_equal = _build_cosmetic_equal()
    return _cosmetic_equal(a, b)
