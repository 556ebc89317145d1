"""Null-aware column helpers.

The filter rules are decision trees in which a missing input makes the
decision itself missing, while set membership is never missing. SQL's
``CASE WHEN NULL`` silently takes the ELSE branch and ``x IN (..)`` can be
NULL, so every rule is written with these helpers instead of bare ``when``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_text() -> Column:
    """A typed NULL string, for rule outcomes that are undecided."""
    return F.lit(None).cast("string")


def r_ifelse(test: Column, yes, no) -> Column:
    """``test ? yes : no`` where a NULL test gives NULL (not the ELSE branch)."""
    return F.when(test.isNull(), F.lit(None)).when(test, yes).otherwise(no)


def is_member(col: Column, values: Iterable) -> Column:
    """Membership in a constant set that is false, never NULL, for NULL input."""
    return F.coalesce(col.isin(list(values)), F.lit(False))


def num(col: Column) -> Column:
    """Read a number from text; unreadable text and NaN become NULL."""
    return F.nanvl(col.try_cast("double"), F.lit(None).cast("double"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def paste_key(*cols: Column, sep: str = ";") -> Column:
    """Join parts with ``sep``, writing a missing part as the text ``NA``."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("NA")) for c in cols])


def str_c_key(*cols: Column, sep: str = ":") -> Column:
    """Join parts with ``sep``; NULL when any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(c.cast("string"))
    return F.concat(*parts)
