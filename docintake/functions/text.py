"""Text validation and normalisation as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space stripped from both ends of a text, as Python's str.strip()
# does: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.  Spark's trim() removes only U+0020.
WS = "".join(
    chr(c)
    for c in [
        *range(0x0009, 0x000E),
        *range(0x001C, 0x0021),
        0x0085,
        0x00A0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    ]
)

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_ERROR = "error"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(text: Column | str) -> Column:
    """Remove :data:`WS` characters from both ends; inner white space stays."""
    return F.btrim(_col(text), F.lit(WS))


def normalize_text(text: Column | str) -> Column:
    """Strip both ends, then upper-case by full Unicode rules (``ß`` becomes ``SS``).

    NULL stays NULL and a blank text gives the empty string.
    """
    return F.upper(strip_ws(text))


def blank_status(text: Column | str) -> Column:
    """``error`` for NULL, ``empty`` for empty or white-space-only text, else ``ok``."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(STATUS_ERROR))
        .when(strip_ws(t) == F.lit(""), F.lit(STATUS_EMPTY))
        .otherwise(F.lit(STATUS_OK))
    )


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only :data:`WS`; NULL for NULL."""
    return strip_ws(text) == F.lit("")


def count_occurrences(text: Column | str, term: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of ``term`` in ``text``."""
    t = _col(text)
    return ((F.length(t) - F.length(F.replace(t, F.lit(term), F.lit("")))) / F.lit(len(term))).cast("int")
