"""Text-to-number parsing for payload and cache fields that arrive as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*\z"
_INTEGER_BLANKS = r"^\s*([+-]?[0-9]+)\s*\z"
_INTEGER_STRICT = r"^([+-]?[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(text: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Optional sign, digits, optional fraction, blanks ignored; rounded half up; else null."""
    t = _col(text)
    number = F.regexp_extract(t, _DECIMAL, 1)
    return F.when(t.rlike(_DECIMAL), number.try_cast(f"decimal({precision},{scale})"))


def integer_text(text: str | Column, dtype: str = "int", blanks: bool = True) -> Column:
    """Optional sign and digits (surrounding blanks allowed when ``blanks``); else null."""
    t = _col(text)
    pattern = _INTEGER_BLANKS if blanks else _INTEGER_STRICT
    return F.when(t.rlike(pattern), F.regexp_extract(t, pattern, 1).try_cast(dtype))


def cache_integer(text: str | Column, dtype: str = "int", default: int = 0) -> Column:
    """A cache field read as a strict integer (sign and digits only), else ``default``."""
    return F.coalesce(integer_text(text, dtype, blanks=False), F.lit(default).cast(dtype))


def cache_flag(text: str | Column) -> Column:
    """True only when the lower-cased field equals ``true``."""
    return F.coalesce(F.lower(_col(text)) == F.lit("true"), F.lit(False))
