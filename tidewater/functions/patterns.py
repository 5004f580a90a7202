"""LIKE patterns built from user search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that a backslash in a search term makes literal.
_ESCAPABLE = "%_\\"


def like_term(term: str) -> str:
    """Normalise a search term for Spark's LIKE, whose escape character is ``\\``.

    ``%`` and ``_`` stay wildcards. A backslash before ``%``, ``_`` or another
    backslash makes that character literal; a backslash before any other
    character is dropped (Spark would reject it); a trailing backslash is a
    literal backslash.
    """
    out: list[str] = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch != "\\":
            out.append(ch)
            i += 1
            continue
        if i + 1 == len(term):
            out.append("\\\\")
            i += 1
        elif term[i + 1] in _ESCAPABLE:
            out.append("\\" + term[i + 1])
            i += 2
        else:
            out.append(term[i + 1])
            i += 2
    return "".join(out)


def contains_pattern(term: str) -> str:
    """The ``%term%`` pattern for a search term."""
    return f"%{like_term(term)}%"


def any_like(columns: list[str], term: str, ignore_case: bool = False) -> Column:
    """True when any of ``columns`` contains ``term``; NULL fields never match."""
    pattern = contains_pattern(term)
    if ignore_case:
        pattern = pattern.lower()
    matches = [
        F.coalesce((F.lower(F.col(c)) if ignore_case else F.col(c)).like(pattern), F.lit(False))
        for c in columns
    ]
    cond = matches[0]
    for m in matches[1:]:
        cond = cond | m
    return cond
