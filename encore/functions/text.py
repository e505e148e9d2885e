"""Text expressions: name folding and session-code cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end: spaces, tabs, line breaks and the other Java \s characters.
_EDGE_SPACE = r"^\s+|\s+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_name(c: Column | str) -> Column:
    """Case- and trailing-space-insensitive form of a name, used to match and sort names.

    Only trailing spaces are ignored; leading spaces and inner text are kept.
    """
    return F.lower(F.rtrim(col_(c)))


def strip_space(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL or empty text, else the text."""
    c = col_(c)
    return F.when(c != "", c)


def code_key(c: Column | str) -> Column:
    """How route parameters match stored codes: upper-cased, trailing spaces ignored.

    Leading white space is kept, so a code typed with a leading space matches nothing.
    """
    return F.upper(F.rtrim(col_(c)))


def normalize_code(c: Column | str) -> Column:
    """Code as the join and create forms normalise it: stripped at both ends, then upper-cased."""
    return F.upper(strip_space(c))


def sanitize_code(c: Column | str) -> Column:
    """Code as the join box cleans it: upper-cased, non-letters removed, first five characters kept."""
    return F.substring(F.regexp_replace(F.upper(col_(c)), "[^A-Z]", ""), 1, 5)


def is_code(c: Column | str) -> Column:
    """True when the text is exactly five ASCII capitals."""
    return col_(c).rlike(r"\A[A-Z]{5}\z")
