"""Text cleaning expressions: white-space stripping and code decoding.

Every function here returns a :class:`pyspark.sql.Column` built from Spark's
native expressions, so cleaning runs inside whole-stage code generation and
never calls Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Unicode (and Python's ``str.isspace``) treats as white
# space, in code point order: tab, line feed, vertical tab, form feed, carriage
# return, the four information separators, space, next line, no-break space,
# ogham space mark, the eleven spaces U+2000..U+200A, line separator, paragraph
# separator, narrow no-break space, medium mathematical space and ideographic
# space. Spark's ``trim`` removes only the ASCII space, so names padded with
# tabs or no-break spaces would survive it.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN = "n/a"

# Code tables of the source systems: the code after stripping and upper-casing,
# and the label it stands for. Anything else decodes to ``n/a``.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"M": "Male", "F": "Female"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Country spellings that map to a standard name; matching is case-sensitive,
# other values pass through as typed.
COUNTRY_NAMES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (all of :data:`WHITESPACE`)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or only white space; NULL for NULL."""
    return strip(c) == F.lit("")


def decode(c: Column | str, codes: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Decode a code via a table after stripping and upper-casing it.

    Case and padding never matter; unknown codes, empty text and NULL give
    ``default``. The table is expanded into a ``CASE`` expression, so it stays
    a native expression however many rows flow through it.
    """
    key = F.upper(strip(c))
    expr = None
    for code, label in codes.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def decode_marital_status(c: Column | str) -> Column:
    """``S`` gives Single, ``M`` Married, anything else ``n/a``."""
    return decode(c, MARITAL_STATUS_CODES)


def decode_crm_gender(c: Column | str) -> Column:
    """``M`` gives Male, ``F`` Female; full words are not codes and give ``n/a``."""
    return decode(c, CRM_GENDER_CODES)


def decode_erp_gender(c: Column | str) -> Column:
    """``F``/``FEMALE`` give Female and ``M``/``MALE`` give Male, else ``n/a``."""
    return decode(c, ERP_GENDER_CODES)


def decode_product_line(c: Column | str) -> Column:
    """``M`` Mountain, ``R`` Road, ``S`` Other Sales, ``T`` Touring, else ``n/a``."""
    return decode(c, PRODUCT_LINE_CODES)


def standardize_country(c: Column | str, names: Mapping[str, str] = COUNTRY_NAMES) -> Column:
    """Map country codes to names and blanks to ``n/a``.

    The value is stripped first; NULL or empty gives ``n/a``; a code in
    ``names`` (case-sensitive) gives its name; anything else is returned
    stripped but otherwise as typed.
    """
    s = strip(c)
    expr = F.when(s.isNull() | (s == F.lit("")), F.lit(UNKNOWN))
    for code, name in names.items():
        expr = expr.when(s == F.lit(code), F.lit(name))
    return expr.otherwise(s)


def prefer(primary: Column | str, fallback: Column | str, unknown: str = UNKNOWN) -> Column:
    """Master-source precedence: ``primary`` unless it is unknown, then ``fallback``.

    Used for gender, where the CRM value wins and the ERP value fills in; when
    both are missing the result is ``unknown``.
    """
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), _col(fallback), F.lit(unknown))
