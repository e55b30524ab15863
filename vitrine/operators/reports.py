"""Aggregate reports over the flat product table.

The flat product table is the star's fact joined with its source, category
and brand names (17 columns).  Every report here is one scan, a partial
(map-side) aggregate, one exchange on a small key and a final aggregate, so
a hot category or brand never lands whole in one task.  Only the small
aggregated results are sorted or windowed.

Shop names, bands and thresholds are parameters; the defaults are those of
the catalogue comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.numbers import round_half_up
from vitrine.functions.pricing import discount_band, price_band, price_band_index
from vitrine.functions.text import slug, strip_ws

DEFAULT_SHOPS = ("shop_a", "shop_b")
NO_BRAND = "no brand"
OOS_ALERT_PERCENT = 20.0


def _exact_shops(flat: DataFrame, shops) -> DataFrame:
    return flat.where(F.col("source_name").isin(list(shops)))


def oos_rate(flat: DataFrame) -> DataFrame:
    """Out-of-stock rate per category (name as stored).

    Rows with unknown stock are left out of both counts; out of stock means
    exactly 0 (negative stock is not).  Rate in percent, half up to 2 decimals.
    """
    return (
        flat.where(F.col("stock_quantity").isNotNull())
        .groupBy("category_name")
        .agg(
            F.count(F.lit(1)).alias("total_products"),
            F.count_if(F.col("stock_quantity") == 0).alias("total_oos"),
        )
        .select(
            "category_name",
            "total_products",
            "total_oos",
            round_half_up(F.lit(100.0) * F.col("total_oos") / F.col("total_products"), 2).alias(
                "oos_rate_percent"
            ),
        )
    )


def price_elasticity(flat: DataFrame) -> DataFrame:
    """Units sold per fixed price band, in band order (a histogram of demand by price)."""
    return (
        flat.where(F.col("price").isNotNull() & F.col("sold_count").isNotNull())
        .groupBy(
            price_band_index("price").alias("band"),
            price_band("price").alias("price_bucket"),
        )
        .agg(F.sum("sold_count").cast("bigint").alias("total_sold_volume"))
        .orderBy("band")
        .select("price_bucket", "total_sold_volume")
    )


def category_count(flat: DataFrame) -> DataFrame:
    """Products per category; names trimmed, blank names dropped."""
    return (
        flat.select(strip_ws("category_name").alias("category_name"))
        .where(F.col("category_name") != "")
        .groupBy("category_name")
        .agg(F.count(F.lit(1)).alias("total_products"))
    )


def category_price(flat: DataFrame) -> DataFrame:
    """Mean selling and list price per trimmed category, over rows carrying both prices."""
    return (
        flat.where(F.col("price").isNotNull() & F.col("market_price").isNotNull())
        .groupBy(strip_ws("category_name").alias("category_name"))
        .agg(F.avg("price").alias("p"), F.avg("market_price").alias("m"))
        .select(
            "category_name",
            round_half_up("p", 2).alias("avg_price"),
            round_half_up("m", 2).alias("avg_market_price"),
        )
    )


def brand_price_compare(flat: DataFrame, shops=DEFAULT_SHOPS, no_brand: str = NO_BRAND) -> DataFrame:
    """Brands sold by both shops: each shop's mean price and the units sold over both.

    Shops are matched on the trimmed, lower-cased source name.  Blank brands and
    the no-brand placeholder (any case) are left out, as are rows without a
    price or a sold count.
    """
    shop_a, shop_b = shops
    src = F.lower(strip_ws("source_name"))
    brand = strip_ws("brand_name")
    rows = flat.select(
        src.alias("shop"), brand.alias("brand_name"), "price", "sold_count"
    ).where(
        F.col("shop").isin(shop_a, shop_b)
        & (F.col("brand_name") != "")
        & (F.lower("brand_name") != no_brand)
        & F.col("price").isNotNull()
        & F.col("sold_count").isNotNull()
    )
    in_a = F.col("shop") == shop_a
    in_b = F.col("shop") == shop_b
    return (
        rows.groupBy("brand_name")
        .agg(
            F.count_if(in_a).alias("n_a"),
            F.count_if(in_b).alias("n_b"),
            F.avg(F.when(in_a, F.col("price"))).alias("p_a"),
            F.avg(F.when(in_b, F.col("price"))).alias("p_b"),
            F.sum("sold_count").cast("bigint").alias("total_sold"),
        )
        .where((F.col("n_a") > 0) & (F.col("n_b") > 0))
        .select(
            "brand_name",
            round_half_up("p_a", 2).alias(f"avg_price_{shop_a}"),
            round_half_up("p_b", 2).alias(f"avg_price_{shop_b}"),
            "total_sold",
        )
    )


def price_gap(flat: DataFrame, shops=DEFAULT_SHOPS) -> DataFrame:
    """Mean (list price - selling price) per shop and category, rounded half up to a whole number."""
    gap = F.when(
        F.col("price").isNotNull() & F.col("market_price").isNotNull(),
        F.col("market_price") - F.col("price"),
    )
    return (
        _exact_shops(flat, shops)
        .groupBy("source_name", "category_name")
        .agg(round_half_up(F.avg(gap), 0).alias("avg_price_gap"))
        .orderBy("source_name", F.desc("avg_price_gap"), "category_name")
    )


def discount_bucket(flat: DataFrame, shops=DEFAULT_SHOPS) -> DataFrame:
    """Products and mean units sold per shop and discount band; a null discount is its own band."""
    return (
        _exact_shops(flat, shops)
        .groupBy("source_name", discount_band("discount_percent").alias("discount_bucket"))
        .agg(
            round_half_up(F.avg("sold_count"), 0).alias("avg_sold_count"),
            F.count(F.lit(1)).alias("num_products"),
        )
        .orderBy("source_name", "discount_bucket")
    )


def category_scale(flat: DataFrame, shops=DEFAULT_SHOPS) -> DataFrame:
    """Products and units sold per shop and category, largest sales first."""
    return (
        _exact_shops(flat, shops)
        .groupBy("source_name", "category_name")
        .agg(
            F.count(F.lit(1)).alias("total_products"),
            F.sum("sold_count").cast("bigint").alias("total_sold"),
        )
        .orderBy("source_name", F.desc("total_sold"), "category_name")
    )


def price_range(flat: DataFrame, shops=DEFAULT_SHOPS) -> DataFrame:
    """Lowest, highest (truncated) and mean (half up) positive price per shop and category."""
    return (
        _exact_shops(flat, shops)
        .where(F.col("price") > 0)
        .groupBy("source_name", "category_name")
        .agg(
            F.min("price").cast("bigint").alias("min_price"),
            F.max("price").cast("bigint").alias("max_price"),
            round_half_up(F.avg("price"), 0).alias("avg_price"),
        )
        .orderBy("source_name", F.desc("max_price"), "category_name")
    )


def category_winner(flat: DataFrame) -> DataFrame:
    """Per category, the brand with the most units sold (ties: smaller brand name).

    Two aggregates: units per (category, brand), then the best brand per
    category with `min_by` over (-units, brand), which also pre-aggregates.
    """
    per_brand = flat.groupBy("category_name", "brand_name").agg(
        F.coalesce(F.sum("sold_count"), F.lit(0)).cast("bigint").alias("total")
    )
    return per_brand.groupBy(F.col("category_name").alias("category")).agg(
        F.min_by("brand_name", F.struct(-F.col("total"), F.col("brand_name"))).alias("winning_brand"),
        F.max("total").alias("max_sold"),
    )


def image_impact(flat: DataFrame) -> DataFrame:
    """Mean units sold per price band and number of images."""
    return (
        flat.where(F.col("price").isNotNull() & F.col("sold_count").isNotNull())
        .groupBy(price_band("price").alias("price_tier"), "num_images")
        .agg(F.avg("sold_count").alias("avg_sold_count"))
    )


def bcg_matrix(flat: DataFrame) -> DataFrame:
    """Quadrant of units sold against discount for each product, relative to the catalogue means.

    star: sells at least the mean with less than the mean discount; cash_cow:
    sells at least the mean at the mean discount or more; question_mark:
    sells less with less discount; dog: the rest.  The two means come from one
    global aggregate used as a scalar subquery, so no row is shuffled for them.
    """
    rows = flat.where(F.col("sold_count").isNotNull() & F.col("discount_percent").isNotNull())
    means = rows.agg(F.struct(F.avg("sold_count").alias("s"), F.avg("discount_percent").alias("d")).alias("m"))
    rows = rows.withColumn("_means", means.scalar())
    high_sold = F.col("sold_count") >= F.col("_means.s")
    low_disc = F.col("discount_percent") < F.col("_means.d")
    group = (
        F.when(high_sold & low_disc, "star")
        .when(high_sold, "cash_cow")
        .when(low_disc, "question_mark")
        .otherwise("dog")
    )
    return rows.select(
        "id",
        group.alias("bcg_group"),
        F.col("brand_name").alias("brand"),
        F.col("name").alias("product_name"),
        "sold_count",
        "discount_percent",
    )


def top_out_of_stock(flat: DataFrame, k: int = 10) -> DataFrame:
    """The k best sellers with stock exactly 0 (ties: smaller id); a top-k, not a full sort."""
    return (
        flat.where((F.col("stock_quantity") == 0) & F.col("sold_count").isNotNull())
        .orderBy(F.desc("sold_count"), "id")
        .limit(k)
        .select(
            "id",
            F.col("category_name").alias("category"),
            F.col("brand_name").alias("brand"),
            F.col("name").alias("product_name"),
            "sold_count",
        )
    )


def inventory_capital(flat: DataFrame) -> DataFrame:
    """Units in stock and capital in stock (price x stock) per category and brand."""
    capital = F.col("price") * F.col("stock_quantity")
    return flat.groupBy(
        F.col("category_name").alias("category"), F.col("brand_name").alias("brand")
    ).agg(
        F.coalesce(F.sum("stock_quantity"), F.lit(0)).cast("bigint").alias("total_stock"),
        F.coalesce(F.sum(capital), F.lit(0.0)).cast("double").alias("total_capital"),
    )


def brand_revenue(flat: DataFrame) -> DataFrame:
    """Revenue (price x units sold) and mean discount per brand."""
    revenue = F.col("price") * F.col("sold_count")
    return flat.groupBy(F.col("brand_name").alias("brand")).agg(
        F.coalesce(F.sum(revenue), F.lit(0.0)).cast("double").alias("total_revenue"),
        F.avg("discount_percent").alias("avg_discount_percent"),
    )


def oos_alerts(flat: DataFrame, threshold: float = OOS_ALERT_PERCENT) -> DataFrame:
    """Out-of-stock rate per category flagged when strictly above the threshold."""
    return oos_rate(flat).select(
        "category_name",
        "oos_rate_percent",
        (F.col("oos_rate_percent") > threshold).alias("alert"),
    )


def category_share(flat: DataFrame) -> DataFrame:
    """Each category's percent of all products, half up to 1 decimal.

    The total is a window over the already aggregated per-category rows, which
    are few, not over the products.
    """
    counts = category_count(flat)
    total = F.sum("total_products").over(Window.partitionBy())
    return counts.select(
        "category_name",
        "total_products",
        round_half_up(F.lit(100.0) * F.col("total_products") / total, 1).alias("share_percent"),
    )


def top_shared_brands(flat: DataFrame, shops=DEFAULT_SHOPS, k: int = 15) -> DataFrame:
    """The k brands of brand_price_compare with most units sold (ties: smaller name)."""
    return brand_price_compare(flat, shops).orderBy(F.desc("total_sold"), "brand_name").limit(k)


def cross_shop_category_compare(flat: DataFrame, shops=DEFAULT_SHOPS) -> DataFrame:
    """Both shops side by side per category: product counts, mean prices, out-of-stock rates."""
    shop_a, shop_b = shops
    cols = []
    aggs = []
    for shop in (shop_a, shop_b):
        mine = F.col("source_name") == shop
        known = mine & F.col("stock_quantity").isNotNull()
        aggs += [
            F.count_if(mine).alias(f"products_{shop}"),
            F.avg(F.when(mine, F.col("price"))).alias(f"p_{shop}"),
            F.count_if(known).alias(f"k_{shop}"),
            F.count_if(known & (F.col("stock_quantity") == 0)).alias(f"o_{shop}"),
        ]
    for shop in (shop_a, shop_b):
        cols.append(F.col(f"products_{shop}"))
    for shop in (shop_a, shop_b):
        cols.append(round_half_up(f"p_{shop}", 2).alias(f"avg_price_{shop}"))
    for shop in (shop_a, shop_b):
        rate = F.when(
            F.col(f"k_{shop}") > 0, F.lit(100.0) * F.col(f"o_{shop}") / F.col(f"k_{shop}")
        )
        cols.append(round_half_up(rate, 2).alias(f"oos_rate_{shop}"))
    return _exact_shops(flat, shops).groupBy("category_name").agg(*aggs).select("category_name", *cols)


def approx_price_quantiles(flat: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile price per category with the exact count.

    `percentile_approx` keeps a mergeable quantile summary per group, so it
    aggregates partially on each executor; its rank error is 1/accuracy.
    """
    return (
        flat.where(F.col("price").isNotNull())
        .groupBy("category_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("price", 0.5, accuracy).cast("double").alias("p50"),
            F.percentile_approx("price", 0.9, accuracy).cast("double").alias("p90"),
        )
    )


def shop_price_index(flat: DataFrame, shop: str = "shop_a", base: str = "shop_b") -> DataFrame:
    """Per category, the price level of `shop` against `base` (100: alike) over products both sell.

    Products are matched by category and name slug and weighted by the units
    sold in both shops; a product's price in a shop is the mean of its rows
    there.  Without units sold the index is null.
    """
    in_shop = F.col("source_name") == shop
    price = F.col("price").cast("double")
    products = (
        flat.where(F.col("source_name").isin(shop, base) & (F.col("price") > 0))
        .withColumn("key", slug("name"))
        .where("key != ''")
        .groupBy("category_name", "key")
        .agg(
            F.avg(F.when(in_shop, price)).alias("own"),
            F.avg(F.when(~in_shop, price)).alias("other"),
            F.sum(F.greatest(F.coalesce("sold_count", F.lit(0)), F.lit(0))).cast("bigint").alias("units"),
        )
        .where("own is not null and other is not null")
    )
    level = 100 * F.sum(F.col("units") * F.col("own")) / F.nullif(F.sum(F.col("units") * F.col("other")), F.lit(0.0))
    return products.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("matched_products"), F.sum("units").alias("units_sold"), level.alias("price_index")
    )
