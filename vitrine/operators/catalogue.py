"""Queries over the consolidated catalogue (one row per shop and product id).

The catalogue is the landed product rows after feed consolidation, before
cleaning; number text is read leniently.  These are the quick looks a
catalogue owner takes after every crawl: per-shop summaries, top brands,
best sellers and deep discounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.numbers import lenient_number
from vitrine.operators.dedupe import consolidate_feeds, scraped_time
from vitrine.operators.payloads import distinct_reviews

CATALOGUE_COLUMNS = [
    "shop",
    "product_id",
    "page_row_id",
    "feed",
    "name",
    "brand",
    "price",
    "discount_percent",
    "stock_quantity",
    "sold_count",
    "rating_average",
]


def catalogue(pages: DataFrame) -> DataFrame:
    """Consolidated catalogue with numbers read leniently (only the columns these queries use)."""
    return consolidate_feeds(pages, CATALOGUE_COLUMNS).select(
        "shop",
        "product_id",
        "page_row_id",
        "feed",
        "name",
        "brand",
        lenient_number("price").alias("price"),
        lenient_number("discount_percent").alias("discount_percent"),
        lenient_number("stock_quantity").alias("stock_quantity"),
        lenient_number("sold_count").alias("sold_count"),
        "rating_average",
    )


def source_summary(cat: DataFrame) -> DataFrame:
    """Per shop: products, mean price (truncated), mean discount, mean rating; 0 when no value."""
    return cat.groupBy("shop").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.avg("price").cast("bigint"), F.lit(0).cast("bigint")).alias("avg_price"),
        F.coalesce(F.avg("discount_percent"), F.lit(0.0)).alias("avg_discount"),
        F.coalesce(F.avg("rating_average"), F.lit(0.0)).alias("avg_rating"),
    )


def top_brands(cat: DataFrame, k: int = 5) -> DataFrame:
    """The k brands (as stored, null and '' excluded) with the most products; ties by brand."""
    return (
        cat.where(F.col("brand").isNotNull() & (F.col("brand") != ""))
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("products"))
        .orderBy(F.desc("products"), "brand")
        .limit(k)
    )


def source_totals(cat: DataFrame) -> DataFrame:
    """Per shop: total stock and total units sold, summed as read; 0 when none."""
    return cat.groupBy("shop").agg(
        F.coalesce(F.sum("stock_quantity"), F.lit(0)).cast("bigint").alias("total_stock"),
        F.coalesce(F.sum("sold_count"), F.lit(0)).cast("bigint").alias("total_sold"),
    )


def top_sellers(cat: DataFrame, shop: str = "shop_a", k: int = 3) -> DataFrame:
    """The k best sellers of one shop (unknown sales last; ties by product id)."""
    return (
        cat.where(F.col("shop") == shop)
        .orderBy(F.desc_nulls_last("sold_count"), "product_id")
        .limit(k)
        .select("product_id", "name", "sold_count")
    )


def brand_summary(cat: DataFrame) -> DataFrame:
    """Per brand as stored (null is a group): products and mean price, most products first."""
    return (
        cat.groupBy("brand")
        .agg(F.count(F.lit(1)).alias("products"), F.avg("price").alias("avg_price"))
        .orderBy(F.desc("products"), F.asc_nulls_first("brand"))
    )


def deep_discounts(cat: DataFrame, min_percent: int = 50) -> DataFrame:
    """Products discounted by at least `min_percent`, best sellers first."""
    return (
        cat.where(F.col("discount_percent") >= min_percent)
        .orderBy(F.desc_nulls_last("sold_count"), "shop", "product_id")
        .select("shop", "product_id", "name", "price", "discount_percent", "sold_count")
    )


def price_history(pages: DataFrame) -> DataFrame:
    """Per shop and product across all crawls: crawls, first and last price, range and distinct prices.

    Crawl order is the crawl time when it carries an offset, else the landing
    time, then the landing sequence.  Prices are read leniently; crawls without
    a readable price count in `crawls` only.  Every column is an aggregate, so
    a product crawled very often is reduced on the map side.
    """
    rows = pages.select(
        "shop",
        "product_id",
        lenient_number("price").alias("price"),
        F.struct(
            F.coalesce(scraped_time("scraped_at"), F.col("fetched_at")).alias("t"), F.col("page_row_id")
        ).alias("_order"),
    )
    priced = F.col("price").isNotNull()
    return rows.groupBy("shop", "product_id").agg(
        F.count(F.lit(1)).alias("crawls"),
        F.count("price").alias("priced_crawls"),
        F.min_by("price", F.when(priced, F.col("_order"))).alias("first_price"),
        F.max_by("price", F.when(priced, F.col("_order"))).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_distinct("price").alias("distinct_prices"),
    )


def review_star_trend(reviews: DataFrame) -> DataFrame:
    """Per product and calendar month (UTC) of review time: distinct reviews, mean star, reviews with images.

    Repeated fetches of a review count once; stars outside 1-5 are left out of
    the mean but counted as reviews.
    """
    unique = distinct_reviews(reviews)
    utc_day = F.date_from_unix_date(F.floor(F.col("created_at") / F.lit(86400)).cast("int"))
    month = F.date_format(utc_day, "yyyy-MM")
    star = F.when(F.col("star").between(1, 5), F.col("star"))
    return unique.groupBy("product_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(star).alias("avg_star"),
        F.count_if(F.col("has_image")).alias("with_image"),
    )


def _merged_periods(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Successive rows of one key with equal state as one row, with the first valid_from and all crawls."""
    in_order = Window.partitionBy(*keys).orderBy("valid_from")
    before = F.lag("state").over(in_order)
    numbered = rows.withColumn("changed", (~before.eqNullSafe(F.col("state"))).cast("int"))
    numbered = numbered.withColumn("period", F.sum("changed").over(in_order))
    return numbered.groupBy(*keys, "period").agg(
        F.min("valid_from").alias("valid_from"), F.any_value("state").alias("state"), F.sum("crawls").alias("crawls")
    )


def product_history(pages: DataFrame) -> DataFrame:
    """One row per period in which a product's price, list price and stock state stayed the same.

    Rows are ordered by crawl time (landing time where it has no offset); of
    rows with equal time the last landed counts.  Periods are first formed
    within each day, so a product crawled very often is spread over tasks and
    only its changes are ordered as a whole.
    """
    stock = lenient_number("stock_quantity")
    state = F.struct(lenient_number("price").alias("price"), lenient_number("market_price").alias("market_price"), (stock > 0).alias("in_stock"))
    crawls = (
        pages.select("shop", "product_id", F.coalesce(scraped_time("scraped_at"), F.col("fetched_at")).alias("valid_from"), "page_row_id", state.alias("state"))
        .groupBy("shop", "product_id", "valid_from")
        .agg(F.max_by("state", "page_row_id").alias("state"), F.lit(1).cast("bigint").alias("crawls"))
        .withColumn("day", F.to_date("valid_from"))
    )
    days = _merged_periods(crawls, ["shop", "product_id", "day"])
    periods = _merged_periods(days.drop("day", "period"), ["shop", "product_id"])
    following = F.lead("valid_from").over(Window.partitionBy("shop", "product_id").orderBy("valid_from"))
    return periods.select("shop", "product_id", "valid_from", following.alias("valid_to"), "state.*", "crawls")
