"""Pricing rules shared by the mapping, cleaning and report jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import _col

# Price bands of the sales-volume histogram, in band order: (label, upper bound).
# The first bound is exclusive (price < 100000), the middle ones inclusive; the last band is open.
PRICE_BANDS = [
    ("<100k", 100_000),
    ("100k-300k", 300_000),
    ("300k-500k", 500_000),
    ("500k-1M", 1_000_000),
    (">1M", None),
]

# Discount bands of the discount report: (label, inclusive upper bound in percent).
DISCOUNT_BANDS = [
    ("00-10%", 10),
    ("11-20%", 20),
    ("21-30%", 30),
    ("31-50%", 50),
    ("tren-50%", None),
]


def offer_discount(market, price) -> Column:
    """Whole discount percent of an offer.

    Null if either price is null or 0; 0 if price >= market; null if either is
    negative; else 100 * (market - price) / market rounded half to even.
    """
    m, p = _col(market), _col(price)
    pct = F.bround(F.lit(100.0) * (m - p).cast("double") / m.cast("double"), 0)
    return (
        F.when(m.isNull() | p.isNull() | (m == 0) | (p == 0), F.lit(None))
        .when(p >= m, F.lit(0))
        .when((m < 0) | (p < 0), F.lit(None))
        .otherwise(pct)
        .cast("int")
    )


def has_voucher(market, price) -> Column:
    """market > price > 0; null when either is null."""
    m, p = _col(market), _col(price)
    return F.when(m.isNull() | p.isNull(), F.lit(None).cast("boolean")).otherwise((m > p) & (p > 0))


def price_band(price) -> Column:
    """Label of the price band a price falls in (null price gives null)."""
    p = _col(price)
    expr = F.when(p < PRICE_BANDS[0][1], F.lit(PRICE_BANDS[0][0]))
    for label, upper in PRICE_BANDS[1:-1]:
        expr = expr.when(p <= upper, F.lit(label))
    return expr.when(p.isNotNull(), F.lit(PRICE_BANDS[-1][0]))


def price_band_index(price) -> Column:
    """1-based position of the price band, for ordering."""
    p = _col(price)
    expr = F.when(p < PRICE_BANDS[0][1], F.lit(1))
    for i, (_, upper) in enumerate(PRICE_BANDS[1:-1], start=2):
        expr = expr.when(p <= upper, F.lit(i))
    return expr.when(p.isNotNull(), F.lit(len(PRICE_BANDS)))


def discount_band(pct) -> Column:
    """Label of the discount band; a null percent gives a null band."""
    d = _col(pct)
    expr = F.when(d.isNull(), F.lit(None).cast("string"))
    for label, upper in DISCOUNT_BANDS[:-1]:
        expr = expr.when(d <= upper, F.lit(label))
    return expr.otherwise(F.lit(DISCOUNT_BANDS[-1][0]))
