"""Text normalisation and matching that behaves like Python's ``str``.

Java regular expressions get ``(?U)`` so that ``\\s``, ``\\w`` and ``\\b``
follow Unicode classes (letters, digits and underscore are word characters;
non-breaking spaces are white space), and ``(?s)`` so that ``.`` matches any
character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNICODE = "(?U)"
DOTALL = "(?s)"


# White space as Python's str.strip sees it: Unicode White_Space plus the
# four ASCII information separators.
_SPACE = r"[\s\x1c-\x1f]"


def strip(col: Column) -> Column:
    """Remove surrounding Unicode white space (``trim`` keeps tabs and NBSP)."""
    return F.regexp_replace(col, "(?U)^" + _SPACE + "+|" + _SPACE + "+$", "")


def normalise(col: Column) -> Column:
    """Stripped and lower-cased text, as the assistants read a message."""
    return F.lower(strip(col))


def is_blank(col: Column) -> Column:
    return col.isNull() | (strip(col) == "")


def rx(pattern: str) -> str:
    """A Python-style pattern as a Java pattern with Unicode classes."""
    return UNICODE + DOTALL + pattern


def like_escape(col: Column) -> Column:
    """Keep ``%`` and ``_`` as wildcards but make backslashes literal."""
    return F.regexp_replace(col, r"\\", r"\\\\")


def contains_like(haystack: Column, term: Column) -> Column:
    """``term`` occurs in ``haystack`` ignoring case, ``%``/``_`` as wildcards.

    A null haystack matches nothing.
    """
    pattern = F.concat(F.lit("%"), like_escape(F.lower(term)), F.lit("%"))
    return F.coalesce(F.like(F.lower(haystack), pattern), F.lit(False))
