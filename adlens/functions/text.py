"""String and number parsing expressions with the exchange log's lenient rules.

Everything here returns a pyspark ``Column`` built from built-in functions, so the
work stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is blank when it is NULL, empty or made only of Java white space
# (space, tab, line breaks, U+3000 and the other Unicode space separators).
_NON_SPACE = r"\P{javaWhitespace}"

# Java's Integer.parseInt: optional sign, ASCII digits, nothing else (no spaces).
_JAVA_INT = r"\A[+-]?[0-9]+\z"

# Java's Double.parseDouble: surrounding control characters and spaces are
# trimmed; decimal or exponent notation with an optional f/d suffix, or the
# words NaN and Infinity exactly as Java spells them.
_JAVA_DOUBLE = (
    r"\A[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*\z"
)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or all-white-space text; never NULL itself."""
    c = col(c)
    return c.isNull() | ~c.rlike(_NON_SPACE)


def not_blank(c: Column | str) -> Column:
    c = col(c)
    return c.isNotNull() & c.rlike(_NON_SPACE)


def java_int(c: Column | str, default: int | None = 0) -> Column:
    """Parse text as a 32-bit int the way Java does; anything else gives ``default``."""
    c = col(c)
    parsed = F.when(c.rlike(_JAVA_INT), c.try_cast("int"))
    return parsed if default is None else F.coalesce(parsed, F.lit(default))


def java_double(c: Column | str, default: float | None = 0.0) -> Column:
    """Parse text as a double the way Java does; anything else gives ``default``."""
    c = col(c)
    parsed = F.when(c.rlike(_JAVA_DOUBLE), c.try_cast("double"))
    return parsed if default is None else F.coalesce(parsed, F.lit(float(default)))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, as Java counts it (a surrogate pair is 2)."""
    return F.octet_length(F.encode(col(c), "UTF-16BE")) / 2


def split_dropping_trailing(c: Column | str, sep_regex: str, sep_class: str) -> Column:
    """Split like Java's ``String.split``: trailing empty tokens are removed.

    ``sep_class`` is a regex matching one separator, used to strip a run of
    trailing separators first. An input that is empty after stripping yields an
    empty array (Java yields one empty token for an empty input, which no caller
    here can tell apart from none).
    """
    c = col(c)
    stripped = F.regexp_replace(c, f"({sep_class})+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, sep_regex))
