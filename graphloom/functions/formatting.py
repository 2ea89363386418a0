"""Column expressions that render results as text.

All are built-in Spark expressions, so they run inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain-decimal pattern: no exponent, at most 28 fraction digits, no
# trailing zeros (java.text.DecimalFormat syntax, as used by format_number).
PLAIN_DECIMAL = "#.############################"


def plain_decimal(c: Column) -> Column:
    """A number as plain decimal text: ``0.00001`` (never ``1.0E-5``),
    ``0.7`` rather than ``0.70``, and ``0`` for zero."""
    formatted = F.call_function("format_number", c, F.lit(PLAIN_DECIMAL))
    # format_number writes "-0" for negative zero; both zeros print as 0.
    return F.when(formatted == "-0", F.lit("0")).otherwise(formatted)


def or_null_text(c: Column) -> Column:
    """The value as text, or the word ``null`` when it is null."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def bracket_list(items: Column) -> Column:
    """An array as ``[a, b, c]``; null elements are written ``null``."""
    return F.concat(F.lit("["), F.array_join(items, ", ", "null"), F.lit("]"))
