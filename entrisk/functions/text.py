"""Text expressions: lengths, item counts, prefixes, crosses, keywords."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that stands in for a missing text before its length is taken.
MISSING_TEXT = "暂无"

# Business-scope item separator (ideographic enumeration comma, U+3001).
SCOPE_SEPARATOR = "、"

# Fixed legal phrase that closes most business-scope texts.
SCOPE_BOILERPLATE = "（依法须经批准的项目，经相关部门批准后方可开展经营活动）"

# Finance keywords in priority order: investment, consulting, financing.
FINANCE_KEYWORDS = ("投资", "咨询", "融资")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_length(c: Column | str, fill: str | None = None) -> Column:
    """Length in Unicode characters; with ``fill`` a NULL is replaced first."""
    c = _col(c)
    if fill is not None:
        c = F.coalesce(c, F.lit(fill))
    return F.length(c)


def item_count(c: Column | str, sep: str = SCOPE_SEPARATOR) -> Column:
    """Pieces after splitting on ``sep``, empty pieces included; NULL stays NULL."""
    c = _col(c)
    removed = F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit("")))
    return (removed / F.lit(len(sep))).cast("int") + 1


def code_text(c: Column | str, missing: str | None = None) -> Column:
    """A code as text: integers as plain decimals, doubles as Spark prints them."""
    c = _col(c).cast("string")
    return c if missing is None else F.coalesce(c, F.lit(missing))


def prefix(c: Column | str, n: int = 6) -> Column:
    """First ``n`` characters of a value as text, NULL read as ''."""
    return F.substring(F.coalesce(_col(c).cast("string"), F.lit("")), 1, n)


def prefix_match(a: Column | str, b: Column | str, n: int = 6) -> Column:
    """1 when the ``n``-character prefixes agree (two NULLs agree), else 0."""
    return (prefix(a, n) == prefix(b, n)).cast("int")


def cross(c: Column | str, anchor: Column | str, sep: str = "", missing: str = "nan") -> Column:
    """``c`` and ``anchor`` printed as text and joined; NULL prints as ``missing``."""
    return F.concat(code_text(c, missing), F.lit(sep), code_text(anchor, missing))


def keyword_rank(c: Column | str, keywords: Sequence[str] = FINANCE_KEYWORDS) -> Column:
    """1-based rank of the first listed keyword the text contains, else len+1."""
    c = _col(c)
    expr = None
    for rank, word in enumerate(keywords, start=1):
        cond = c.contains(word)
        expr = F.when(cond, rank) if expr is None else expr.when(cond, rank)
    return F.coalesce(expr.otherwise(len(keywords) + 1), F.lit(len(keywords) + 1))


def before_marker(c: Column | str, marker: str = SCOPE_BOILERPLATE) -> Column:
    """Text before the first ``marker``; the whole text when it is absent."""
    return F.substring_index(_col(c), marker, 1)
