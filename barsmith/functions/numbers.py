"""Numeric expressions: price checks, exact orderings and exact decimal output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = 4503599627370496.0  # 2**52, the width of a double's fraction field


def positive_finite(col: Column) -> Column:
    """True when a double is a usable price: finite and above zero.

    Spark orders NaN above +Infinity, so the upper comparison also rules out NaN.
    """
    return (col > F.lit(0.0)) & (col < F.lit(float("inf")))


def double_order_bits(col: Column) -> Column:
    """The IEEE-754 bit pattern of a positive double, as a BIGINT.

    For positive doubles the bit pattern grows strictly with the value, so it
    can be packed into an aggregation key without losing ties.  Computed
    exactly with power-of-two arithmetic (no rounding happens anywhere).
    """
    x = col.cast("double")
    rough = F.floor(F.log2(x))
    exponent = F.greatest(
        F.when(F.pow(F.lit(2.0), rough) > x, rough - 1)
        .when(F.pow(F.lit(2.0), rough + 1) <= x, rough + 1)
        .otherwise(rough),
        F.lit(-1022),
    )
    scaled = x / F.pow(F.lit(2.0), exponent)
    is_normal = scaled >= F.lit(1.0)
    fraction = ((scaled - F.lit(1.0)) * F.lit(_TWO_52)).try_cast("bigint")
    normal = (exponent + F.lit(1023)).cast("bigint") * F.lit(4503599627370496) + fraction
    subnormal = (scaled * F.lit(_TWO_52)).try_cast("bigint")
    return F.when(is_normal, normal).otherwise(subnormal)


def format_price(col: Column) -> Column:
    """A double as text that reads back as the same double (e.g. ``1.09249``, ``6.49E-5``)."""
    return col.cast("double").cast("string")


def to_exact_decimal(col: Column, precision: int = 38, scale: int = 20) -> Column:
    """A price as the decimal of its printed digits.

    Casting the double straight to a decimal would keep its binary expansion
    (1.1 would become 1.100000000000000088...); going through its shortest
    printed form gives 1.10000000000000000000.
    """
    return col.cast("double").cast("string").try_cast(f"decimal({precision},{scale})")


def format_tick_line(ticker: Column, minute_ts: Column, bid: Column, ask: Column) -> Column:
    """The tick store's headerless CSV line: ``TICKER,yyyy-MM-dd HH:mm,bid,ask`` (UTC minute)."""
    return F.concat_ws(
        ",", ticker, F.date_format(minute_ts, "yyyy-MM-dd HH:mm"), format_price(bid), format_price(ask)
    )

