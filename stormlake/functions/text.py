"""Text helpers that mirror Python's ``str.strip()`` on the JVM side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes by default (Unicode white space):
# tab, line feed, vertical tab, form feed, carriage return, the four ASCII
# information separators, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
PY_WHITESPACE = (
    "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def py_strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(col, F.lit(PY_WHITESPACE))


def empty_if_null(col: Column) -> Column:
    """Treat a missing field as empty text."""
    return F.coalesce(col, F.lit(""))
