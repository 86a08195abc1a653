"""Text rules: code-point lengths, cuts, trims, slugs and LIKE patterns.

Spark strings count Unicode code points, so ``length`` and ``substring``
already treat an emoji as one character.  White space follows Unicode
(``(?U)\\s``), which also covers the no-break space, and end anchors use
``\\z`` so a trailing newline is not forgiven.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters folded by the shop's slug rule, and their plain letters.
SLUG_ACCENTS = "áàâãäéèêëíìîïóòôõöúùûüç"
SLUG_PLAIN = "aaaaaeeeeiiiiooooouuuuc"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

UNICODE_SPACE = r"(?U:\s)"

# Characters with a meaning in Java regular expressions.
REGEX_SPECIAL = set("\\.[]{}()*+?^$|&-")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col) -> Column:
    """Null or the empty string (white space counts as content)."""
    c = _c(col)
    return c.isNull() | (c == "")


def empty_to_null(col) -> Column:
    c = _c(col)
    return F.when(c != "", c)


def cut_text(col, limit: int, suffix: str = "...") -> Column:
    """Null for null or empty text; the text when it has at most ``limit``
    code points; else its first ``limit`` code points plus ``suffix``."""
    c = _c(col)
    return (F.when(is_blank(c), F.lit(None).cast("string"))
            .when(F.length(c) <= limit, c)
            .otherwise(F.concat(F.substring(c, 1, limit), F.lit(suffix))))


def unicode_trim(col) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.regexp_replace(_c(col), rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+\z", "")


def ascii_lower(col) -> Column:
    """Lower-case ASCII letters only, leaving accented capitals as they are."""
    return F.translate(_c(col), ASCII_UPPER, ASCII_LOWER)


def slugify(col, collapse: bool = False) -> Column:
    """The shop's slug rule.

    Lower-case, fold the accents listed in ``SLUG_ACCENTS``, delete anything
    but a-z, 0-9, white space and '-', and turn each white-space run into one
    '-'.  Nothing is trimmed, so edge dashes stay.  ``collapse`` also merges
    runs of '-'.
    """
    s = F.translate(F.lower(_c(col)), SLUG_ACCENTS, SLUG_PLAIN)
    s = F.regexp_replace(s, r"(?U)[^a-z0-9\s\-]", "")
    s = F.regexp_replace(s, r"(?U)\s+", "-")
    if collapse:
        s = F.regexp_replace(s, "-+", "-")
    return s


def like_contains_regex(q: str) -> str:
    """Java regex equivalent to SQL ``LIKE '%' || q || '%'``.

    '%' matches any run of characters, '_' exactly one, and every other
    character (backslash included) is literal.  The regex is unanchored, so
    ``rlike`` finds it anywhere in the text.
    """
    parts = []
    for ch in q:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        else:
            parts.append("\\" + ch if ch in REGEX_SPECIAL else ch)
    return "(?s)" + "".join(parts)
