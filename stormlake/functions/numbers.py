"""Number text parsed and printed the way Python's ``float()``/``int()``/``repr()`` do.

Spark's own cast is looser than Python (it takes ``1d``, ``1f`` and hex floats)
and stricter in places (it refuses ``1_0``), so text is first gated by Python's
ASCII number grammar, then underscores are dropped and the clean text is cast.
Everything here is a JVM expression; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import py_strip

# Python's ASCII float grammar: optional sign, then digits with single
# underscores between digits, an optional fraction and exponent, or
# inf / infinity / nan in any case. Possessive quantifiers keep the matcher
# iterative, so very long digit runs cannot exhaust the thread stack.
_DIGITS = "[0-9]++(?:_[0-9]++)*+"
FLOAT_GRAMMAR = (
    "^[+-]?(?:"
    f"(?:{_DIGITS}(?:\\.(?:{_DIGITS})?)?|\\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    "|(?i:inf|infinity|nan)"
    ")$"
)
# Python's int() grammar for base 10: optional sign, digits, underscores between digits.
INT_GRAMMAR = f"^[+-]?{_DIGITS}$"


def py_float(text: Column, stripped: bool = False) -> Column:
    """The double Python's float() gives for the text, or null if it refuses it.

    Surrounding Unicode white space is allowed; ``nan`` stays NaN and
    ``inf``/``infinity`` keep their sign. Null text gives null. Pass
    ``stripped=True`` when the white space is already removed.
    """
    s = text if stripped else py_strip(text)
    number = F.replace(s, F.lit("_"), F.lit("")).try_cast("double")
    # The cast knows inf, infinity and nan, but no nan with a sign.
    signed_nan = F.when(F.lower(s).isin("+nan", "-nan"), F.lit(float("nan")))
    return F.when(s.rlike(FLOAT_GRAMMAR), F.coalesce(number, signed_nan))


def py_int64(text: Column, stripped: bool = False) -> Column:
    """The integer Python's int() gives for the text when it fits in 64 bits, else null."""
    s = text if stripped else py_strip(text)
    return F.when(s.rlike(INT_GRAMMAR), F.replace(s, F.lit("_"), F.lit("")).try_cast("bigint"))


def py_float_repr(value: Column) -> Column:
    """Print a double as Python's repr() does: ``999.0``, ``35.500001``, ``nan``, ``inf``.

    Spark prints the same shortest digits as Python, but switches to
    scientific notation outside [1e-3, 1e7) where Python stays positional
    up to 1e16 and down to 1e-4. In that band the value is printed through
    its exact decimal form instead. Beyond it (1e16 and above, or below
    1e-4 and not zero) the exponent is written Python's way (``1e+16``,
    ``1.5e-05``); the digits there may differ in rare cases.
    """
    text = value.cast("string")
    plain = F.regexp_replace(value.try_cast("decimal(38,22)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    sci = F.regexp_replace(text, "\\.0E", "E")
    sci = F.regexp_replace(sci, "E(-?)([0-9])$", "E$10$2")
    sci = F.regexp_replace(F.regexp_replace(sci, "E-", "e-"), "E", "e+")
    magnitude = F.abs(value)
    positional_band = (magnitude >= 1e-4) & (magnitude < 1e16)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(value), F.lit("nan"))
        .when(value == float("inf"), F.lit("inf"))
        .when(value == float("-inf"), F.lit("-inf"))
        .when(text.contains("E") & positional_band, plain)
        .when(text.contains("E"), sci)
        .otherwise(text)
    )


def round_to_scale(value: Column, precision: int, scale: int) -> Column:
    """Round a double half away from zero to a fixed decimal type; null when it does not fit.

    The double is converted through its shortest decimal text, as a database
    does when a client sends a float literal into a numeric column, so
    ``49.99995`` becomes ``50.0000`` at four places.
    """
    return value.try_cast(f"decimal({precision},{scale})")
