"""Business-key edits that make ids from different source systems comparable.

The CRM and ERP systems spell the same customer or product differently: the
ERP prefixes some customer numbers with ``NAS`` or puts a dash after ``AW``,
and product keys carry a category prefix. These expressions undo that, by
position and exact text only: keys are never trimmed or case-folded, so a
key that differs in case or padding stays unmatched on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest substring length Spark accepts; used for "to the end of the text".
_TO_END = 2147483647

# Marker some ERP customer numbers carry in front of the CRM customer number.
ERP_CUSTOMER_PREFIX = "NAS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_key_prefix(c: Column | str, prefix: str = ERP_CUSTOMER_PREFIX) -> Column:
    """Remove one leading ``prefix`` (case-sensitive); other values unchanged."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, _TO_END)).otherwise(c)


def remove_key_separators(c: Column | str, separator: str = "-") -> Column:
    """Remove every occurrence of ``separator``; NULL stays NULL."""
    return F.replace(_col(c), F.lit(separator), F.lit(""))


def category_id_from_key(c: Column | str) -> Column:
    """First five characters of a product key with dashes turned to underscores."""
    return F.translate(F.substring(_col(c), 1, 5), "-", "_")


def product_number_from_key(c: Column | str) -> Column:
    """A product key from its seventh character on; '' for shorter keys."""
    return F.substring(_col(c), 7, _TO_END)
