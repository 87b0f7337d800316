"""Monetary measures for order lines. Results are exact decimals, and null if any input is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull


def net_revenue() -> Column:
    """Return an order line's price after discount."""
    return col("l_extendedprice") * (1 - col("l_discount"))


def charge() -> Column:
    """Return an order line's price after discount and tax."""
    return net_revenue() * (1 + col("l_tax"))


def total(amount: Column | str, scale: int = 4) -> Column:
    """Sum an amount as a maximum-precision decimal. Returns null if there are no non-null values."""
    return F.sum(amount).cast(f"decimal(38,{scale})")


def sum_or_zero(amount: Column | str, scale: int = 4) -> Column:
    """Like ``total``, but return 0 instead of null."""
    return zeroifnull(total(amount, scale))
