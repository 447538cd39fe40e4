"""Parsing of the provider's number texts, as JVM-side Column expressions.

The provider carries every statistic as text. A text counts as a whole number
when it is an optional sign and ASCII digits within the signed 32-bit range,
and as a rate when it follows the decimal grammar of a 32-bit float (Java's
``Float.parseFloat``). Spark's own casts accept more (surrounding spaces for
integers, ``inf`` and ``nan`` for floats), so each cast sits behind a pattern
that admits exactly the valid texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number text: optional sign, ASCII digits, nothing else (\z: no trailing newline).
INT_TEXT = r"\A[+-]?[0-9]+\z"

# Characters that float parsing ignores around the text: U+0000 to U+0020.
FLOAT_PADDING = "".join(chr(code) for code in range(0x21))

# Decimal float text between any padding: sign, then NaN, Infinity,
# a decimal with optional fraction and exponent, or a hexadecimal float, the
# last two optionally followed by one f, F, d or D.
FLOAT_TEXT = (
    r"\A[\x00-\x20]*+[+-]?(?:NaN|Infinity|"
    r"(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)[\x00-\x20]*+\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_value(text: Column | str) -> Column:
    """32-bit integer of a whole number text, else null."""
    t = _col(text)
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def float_core(text: Column | str) -> Column:
    """The text without the padding that float parsing ignores."""
    return F.trim(_col(text), F.lit(FLOAT_PADDING))


def float_value(text: Column | str) -> Column:
    """Nearest 32-bit float of a decimal text, else null. The cast ignores the padding by itself."""
    t = _col(text)
    return F.when(t.rlike(FLOAT_TEXT), t.try_cast("float"))


def parsed_value(text: Column | str, kind: str) -> Column:
    return int_value(text) if kind == "int" else float_value(text)


def best_first_key(text: Column | str, kind: str, order: Column | str) -> Column:
    """Ascending key whose minimum is the first row holding the greatest value.

    Rows whose text does not parse get a null key, which ``min_by`` and ``min``
    skip. Floats rank as ``Float.compareTo`` does: NaN above every number and
    0.0 above -0.0; equal values fall back to the row order.
    """
    t = _col(text)
    v = parsed_value(t, kind)
    if kind == "int":
        key = F.struct(
            (-v.cast("long")).alias("neg_value"),
            _col(order).alias("ord"),
        )
    else:
        negative_zero = (v == F.lit(0.0)) & float_core(t).startswith("-")
        key = F.struct(
            F.when(F.isnan(v), F.lit(0)).otherwise(F.lit(1)).alias("not_nan"),
            (-v).alias("neg_value"),
            F.when(negative_zero, F.lit(1)).otherwise(F.lit(0)).alias("neg_zero"),
            _col(order).alias("ord"),
        )
    return F.when(v.isNotNull(), key)


def text_rank(text: Column | str, kind: str) -> Column:
    """Ascending rank of a text's value, equal for texts of equal value, else null.

    Counts and rates have ranks of one type. Floats rank as in ``best_first_key``.
    """
    t = _col(text)
    v = parsed_value(t, kind).cast("double")
    negative_zero = (v == F.lit(0.0)) & float_core(t).startswith("-") if kind == "float" else F.lit(False)
    return F.when(v.isNotNull(), F.struct(v.alias("value"), (~negative_zero).alias("not_neg_zero")))


def table_number(text: Column | str, kind: str) -> Column:
    """Numeric form stored in the table: bigint for counts, double for rates.

    A 32-bit float is widened through its shortest decimal text, so 7.24 is
    stored as the double 7.24 rather than 7.239999771118164.
    """
    v = parsed_value(text, kind)
    if kind == "int":
        return v.cast("long")
    return v.cast("string").cast("double")
