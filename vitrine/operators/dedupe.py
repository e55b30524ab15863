"""Deduplication, feed consolidation and incremental loads of landed product rows.

Products are crawled many times and under several categories, and one product
can hold a large share of all rows.  Every "pick one row per key" here is an
aggregate (`min_by` / `max_by` over an explicit ordering key) rather than a
window: aggregates combine on the map side, so a hot key is reduced to one
row per input partition before the shuffle instead of landing whole in one
task.  Input order is never relied upon; `page_row_id` (the landing sequence)
breaks every tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.numbers import lenient_number
from vitrine.functions.text import cleaner_text

# Feeds in consolidation priority: shop A deep crawl, shop A listing crawl, shop B storefront.
FEED_PRIORITY = ["a_deep", "a_listing", "b_store"]
KEY = ["shop", "product_id"]


def feed_rank(feed="feed", priority=FEED_PRIORITY) -> Column:
    """Position of a feed in the priority list; unknown feeds rank last."""
    c = F.col(feed) if isinstance(feed, str) else feed
    expr = F.when(c == priority[0], F.lit(0))
    for i, name in enumerate(priority[1:], start=1):
        expr = expr.when(c == name, F.lit(i))
    return expr.otherwise(F.lit(len(priority)))


def pick_per_key(df: DataFrame, keys: list[str], order: Column, columns: list[str] | None = None, largest=False) -> DataFrame:
    """One row per key: the row with the smallest (or largest) `order` value.

    Only `columns` (default: all) travel through the shuffle, and they travel
    once per key and map partition thanks to partial aggregation.
    """
    cols = [c for c in (columns or df.columns) if c not in keys]
    pick = F.max_by if largest else F.min_by
    picked = df.groupBy(*keys).agg(pick(F.struct(*cols), order).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def consolidate_feeds(pages: DataFrame, columns: list[str] | None = None, priority=FEED_PRIORITY) -> DataFrame:
    """One row per (shop, product_id): best feed first, then the earliest landed row."""
    order = F.struct(feed_rank("feed", priority), F.col("page_row_id"))
    return pick_per_key(pages, KEY, order, columns)


def scraped_time(col="scraped_at") -> Column:
    """Crawl time as a timestamp when the text is ISO-8601 with 'Z' or a numeric offset, else null."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(F.trim(c), " ", "T")
    iso = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$")
    full = F.regexp_replace(text, r"(:\d{2}(?:\.\d+)?[+-]\d{2})$", "$1:00")
    return F.when(iso, full.try_cast("timestamp"))


def dedupe_latest(pages: DataFrame) -> DataFrame:
    """One row per (shop, cleaned name) among rows with a readable price.

    Kept row: newest crawl time (unreadable or offset-less times are older than
    any), then lower price, higher stock, higher sold count, then earliest landed.
    Returns shop, name, the kept page_row_id and the number of rows sharing the key.
    """
    price = lenient_number("price")
    ts = F.unix_micros(scraped_time("scraped_at"))
    rows = pages.where(price.isNotNull()).select(
        "shop",
        cleaner_text("name").alias("name"),
        "page_row_id",
        F.struct(
            ts.isNull().alias("no_time"),
            (-F.coalesce(ts, F.lit(0))).alias("newest"),
            price.alias("price"),
            (-F.coalesce(lenient_number("stock_quantity"), F.lit(0))).alias("stock"),
            (-F.coalesce(lenient_number("sold_count"), F.lit(0))).alias("sold"),
            F.col("page_row_id"),
        ).alias("_order"),
    )
    return rows.groupBy("shop", "name").agg(
        F.min_by("page_row_id", "_order").alias("page_row_id"),
        F.count(F.lit(1)).alias("rows"),
    )


def dedupe_with_categories(pages: DataFrame) -> DataFrame:
    """First landed row per (shop, product_id) with every crawl category it was seen under.

    Categories (name, else key) are ordered by where each first appears.  The
    first aggregate reduces to one row per (product, category), so the list per
    product is bounded by the number of categories, not by how often it was crawled.
    """
    category = F.coalesce(F.col("crawl_category_name"), F.col("crawl_category_key"))
    firsts = pages.groupBy("shop", "product_id", category.alias("category")).agg(
        F.min("page_row_id").alias("first_seen")
    )
    grouped = firsts.groupBy("shop", "product_id").agg(
        F.min("first_seen").alias("page_row_id"),
        F.array_sort(F.collect_list(F.struct("first_seen", "category"))).alias("_seen"),
    )
    return grouped.select(
        "shop",
        "product_id",
        "page_row_id",
        F.transform(F.filter("_seen", lambda s: s["category"].isNotNull()), lambda s: s["category"]).alias(
            "categories"
        ),
    )


#: Characters by which a later record may be shorter than the longest and still replace it.
MARKEDLY = 50


def dedupe_richest(records: DataFrame, keys: list[str] = KEY, seq: str = "page_row_id") -> DataFrame:
    """Per key, the latest landed record that is not markedly shorter than the longest one.

    Length is that of the JSON form; MARKEDLY characters less count as markedly
    shorter.  The outcome does not depend on arrival order.  Of records of one
    length only the latest can win, so each task sends at most one record per
    key and length, however many a product has.
    """
    cols = [c for c in records.columns if c not in keys]
    size = F.length(F.to_json(F.struct(*cols)))
    sized = records.withColumn("json_length", size)
    latest = sized.groupBy(*keys, "json_length").agg(F.max_by(F.struct(*cols), seq).alias("_row"))
    longest = F.max("json_length").over(Window.partitionBy(*keys))
    rich = latest.withColumn("_longest", longest).where(F.col("json_length") > F.col("_longest") - MARKEDLY)
    last = F.col("_row")[seq]
    picked = rich.groupBy(*keys).agg(F.max_by("_row", last).alias("_row"), F.max_by("json_length", last).alias("json_length"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols], "json_length")


def unseen_first_rows(batch: DataFrame, stored_keys: DataFrame | None, keys: list[str] = KEY, seq: str = "page_row_id") -> DataFrame:
    """Rows of a batch to append: the first row of each key the store does not hold yet.

    Keys are compared exactly ('' is a key like any other).  Appending the
    result and running again over the same batch appends nothing.
    """
    firsts = pick_per_key(batch, keys, F.col(seq))
    firsts = firsts.select(*batch.columns)
    if stored_keys is None:
        return firsts
    return firsts.join(stored_keys.select(*keys).distinct(), on=keys, how="left_anti").select(*batch.columns)
