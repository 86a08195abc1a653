"""Contact rules: names, e-mail addresses, phone and postal-code (CEP) masks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_MIN, NAME_MAX = 2, 50

# Registration e-mail shape: a local part of letters, digits and . _ % + -
# (no leading, trailing or doubled dot), '@', then dot-separated labels of
# letters, digits and '-', the last one of two or more letters.
EMAIL_PATTERN = r"^[A-Za-z0-9_%+\-]+(\.[A-Za-z0-9_%+\-]+)*@([A-Za-z0-9\-]+\.)+[A-Za-z]{2,}\z"

# Stored phone shape: "(11) 91234-5678" or "(11) 3333-4444".
PHONE_PATTERN = r"^\([0-9]{2}\)(?U:\s)[0-9]{4,5}-[0-9]{4}\z"

# Mail providers whose addresses ignore dots and '+tags' in the local part.
GMAIL_DOMAINS = ("gmail.com", "googlemail.com")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def name_valid(col) -> Column:
    """2 to 50 code points before trimming; null fails."""
    c = _c(col)
    return F.coalesce(F.length(c).between(NAME_MIN, NAME_MAX), F.lit(False))


def email_valid(col) -> Column:
    c = _c(col)
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def phone_valid(col) -> Column:
    """Null, empty, or the masked shape with nothing after it."""
    c = _c(col)
    return c.isNull() | (c == "") | F.coalesce(c.rlike(PHONE_PATTERN), F.lit(False))


def normalize_email(col) -> Column:
    """Lower-case; for Gmail, drop local dots and any '+' suffix."""
    e = F.lower(_c(col))
    local = F.regexp_extract(e, r"^(.*)@([^@]*)\z", 1)
    domain = F.regexp_extract(e, r"^(.*)@([^@]*)\z", 2)
    gmail_local = F.regexp_replace(F.substring_index(local, "+", 1), r"\.", "")
    return (F.when(F.instr(e, "@") == 0, e)
            .when(domain.isin(*GMAIL_DOMAINS), F.concat(gmail_local, F.lit("@gmail.com")))
            .otherwise(e))


def digits_only(col) -> Column:
    return F.regexp_replace(_c(col), "[^0-9]", "")


def mask_phone(col) -> Column:
    """10 digits: (dd) dddd-dddd; 11 or more: (dd) ddddd-dddd; fewer: bare digits."""
    d = digits_only(col)
    n = F.length(d)
    return (F.when(n == 10, F.concat(F.lit("("), F.substring(d, 1, 2), F.lit(") "),
                                     F.substring(d, 3, 4), F.lit("-"), F.substring(d, 7, 4)))
            .when(n >= 11, F.concat(F.lit("("), F.substring(d, 1, 2), F.lit(") "),
                                    F.substring(d, 3, 5), F.lit("-"), F.substring(d, 8, 4)))
            .otherwise(d))


def mask_cep(col) -> Column:
    """5 or more digits: first five, '-', then up to three more; fewer: bare digits."""
    d = digits_only(col)
    return F.when(F.length(d) >= 5,
                  F.concat(F.substring(d, 1, 5), F.lit("-"), F.substring(d, 6, 3))).otherwise(d)
