"""Updates that only reformat text, so data owners can fix an extract instead of churning rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.compare import quote
from tablesync.functions.text import cosmetic_equal
from tablesync.operators.diff import NEW, OLD, OP, UPDATE, changed_columns
from tablesync.operators.schema import Alignment


def cosmetic_updates(cmp: DataFrame, alignment: Alignment) -> DataFrame:
    """Update keys of a keyed comparison whose every difference is cosmetic.

    A difference is cosmetic when the column is a top-level string and both
    values match after NFC normalisation, trimming white space at both ends and
    lower-casing. Output: the keys and ``changed_columns`` (ascending).
    """
    types = alignment.destination_types
    ok = F.lit(True)
    for c in sorted(alignment.payload):
        new, old = F.col(NEW).getField(c), F.col(OLD).getField(c)
        differs = ~new.eqNullSafe(old)
        if isinstance(types[c], T.StringType):
            ok = ok & (~differs | F.coalesce(cosmetic_equal(new, old), F.lit(False)))
        else:
            ok = ok & ~differs
    return cmp.where((F.col(OP) == UPDATE) & ok).select(
        *[F.col(quote(k)) for k in alignment.keys], changed_columns(cmp, alignment).alias("changed_columns"))
