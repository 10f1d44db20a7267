"""Sales amount and unit price repair.

Both repairs read the original values of the same row, never each other's
output, and every comparison is exact on decimals. A missing quantity or
price makes the recomputed amount NULL, and an amount compared with NULL
counts as inconsistent, so a correct amount with a missing price is replaced
by NULL: that is the source rule, kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_cost(c: Column | str) -> Column:
    """Missing cost becomes 0; zero and negative costs pass unchanged."""
    return F.coalesce(_col(c), F.lit(0))


def recomputed_sales(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times the absolute unit price; NULL when either is NULL."""
    return _col(quantity).cast("decimal(10,0)") * F.abs(_col(price))


def invalid_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """True when the amount is NULL, not positive, or differs from quantity x |price|.

    The comparison counts as "differs" whenever quantity or price is NULL, so
    the result is never NULL.
    """
    sales = _col(sales)
    differs = F.coalesce(sales != recomputed_sales(quantity, price), F.lit(True))
    return sales.isNull() | (sales <= 0) | differs


def invalid_price(price: Column | str) -> Column:
    """True when the unit price is NULL or not positive; never NULL."""
    price = _col(price)
    return price.isNull() | (price <= 0)


def repair_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """The amount, replaced by quantity x |original price| where it is invalid (unrounded)."""
    return F.when(invalid_sales(sales, quantity, price), recomputed_sales(quantity, price)).otherwise(
        _col(sales)
    )


def repair_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """The unit price, or original amount / quantity where the price is not positive.

    NULL when quantity is 0 or NULL or the amount is NULL. The division is
    exact decimal division (scale 15 or more), so rounding to cents afterwards
    is not affected by an intermediate rounding step.
    """
    price = _col(price)
    derived = F.try_divide(_col(sales), _col(quantity).cast("decimal(10,0)"))
    return F.when(price > 0, price).otherwise(derived)


def round_money(c: Column | str, scale: int = 2) -> Column:
    """Round half up (away from zero) to ``scale`` places, keeping a decimal type."""
    return F.round(_col(c), scale)
