"""The unified 43-field product record, assembled from each shop's landed responses.

Shop A: listing rows, plus for deep-crawl rows the newest detail response, the
review summary and the latest comments of the product.  Shop B: storefront
rows with their variants rolled up.  Each shop's record is one projection
over its landed rows plus a left join to per-product (or per-row) aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numbers import digits_number
from vitrine.functions.pricing import has_voucher, offer_discount
from vitrine.functions.text import scraper_text, split_tags
from vitrine.functions.urls import absolute_url, absolute_urls, image_list
from vitrine.operators import payloads as P
from vitrine.session import stored

UNIFIED_FIELDS = [
    "source", "scraped_at", "crawl_category_id", "crawl_category_key", "crawl_category_name", "name",
    "english_name", "product_id", "sku", "url", "handle", "brand", "brand_id", "image", "images", "price",
    "market_price", "discount_percent", "has_voucher", "voucher_text", "price_min", "price_max",
    "rating_average", "sold_count", "sold_count_30d", "comment_count", "comment_with_image_count",
    "review_count", "star_breakdown", "category_path", "category_breadcrumb", "product_type", "tags",
    "comments", "reviews", "stock_quantity", "variants", "promotion_text", "deal", "announce_number",
    "description_html", "available", "data_availability",
]

# Columns of the flat export, and the nested fields it keeps as JSON text.
EXPORT_COLUMNS = [
    "source", "product_id", "sku", "name", "english_name", "brand", "brand_id", "url", "handle", "image",
    "num_images", "market_price", "price", "discount_percent", "has_voucher", "voucher_text", "price_min",
    "price_max", "rating_average", "sold_count", "sold_count_30d", "comment_count", "comment_with_image_count",
    "review_count", "category_path", "product_type", "tags", "stock_quantity", "num_variants", "promotion_text",
    "announce_number", "available", "crawl_category_key", "crawl_category_name", "scraped_at",
]
EXPORT_JSON = ["star_breakdown", "images", "variants", "reviews", "comments", "category_breadcrumb", "data_availability"]

VARIANT_FIELDS = (
    "struct<variant_id:bigint,sku:string,barcode:string,title:string,option1:string,option2:string,"
    "option3:string,price:bigint,compare_at_price:bigint,discount_percent:int,has_voucher:boolean,"
    "inventory_quantity:bigint,available:boolean,weight_grams:double>"
)
COMMENT_FIELDS = "struct<content:string,user:string,created_at:bigint,like_count:bigint,replies:array<string>>"
REVIEW_FIELDS = (
    "struct<content:string,star:int,user:string,created_at:bigint,has_image:boolean,is_bought:boolean,"
    "images:array<string>,reply:string>"
)


def _clean(c: str) -> F.Column:
    return scraper_text(c, max_len=None)


def _finish(records: DataFrame) -> DataFrame:
    with_flags = records.withColumn("data_availability", P.availability_map(records))
    return with_flags.select("page_row_id", "feed", *UNIFIED_FIELDS)


def shop_a_records(
    pages: DataFrame, details: DataFrame, reviews: DataFrame, comments: DataFrame, deep_feed: str = "a_deep"
) -> DataFrame:
    """Unified records of shop A, one per landed row; deep-crawl rows carry detail, reviews and comments.

    Only deep-crawl rows take part in the join.  What it adds is stored first as
    one row per product, so Spark can split the rows of a product crawled very often.
    """
    rows = pages.where(F.col("shop") == P.SHOP_A)
    is_deep = F.col("feed") == deep_feed
    d = P.latest_details(details).select(
        F.col("product_id").alias("pid"),
        F.col("gallery").alias("d_gallery"),
        F.col("comment_total").alias("d_comments"),
        F.col("rating_average").alias("d_rating"),
        F.col("rating_total").alias("d_reviews"),
        F.col("final_price").alias("d_price"),
        F.col("quantity").alias("d_quantity"),
        F.col("breadcrumb").alias("d_breadcrumb"),
        F.col("coupons").alias("d_coupons"),
        F.col("announce_number").alias("d_announce"),
    )
    r = P.enrich_reviews(reviews).select(
        F.col("product_id").alias("pid"),
        F.col("review_count").alias("r_count"),
        F.col("with_image").alias("r_with_image"),
        F.create_map(*[x for s in range(1, 6) for x in (F.lit(str(s)), F.col(f"star_{s}"))]).alias("r_stars"),
        F.transform(
            F.coalesce("latest", F.array()),
            lambda v: F.struct(
                v["content"].alias("content"), v["star"].alias("star"), v["user"].alias("user"),
                v["created_at"].alias("created_at"), v["has_image"].alias("has_image"),
                v["is_bought"].alias("is_bought"), v["images"].alias("images"), v["reply"].alias("reply"),
            ),
        ).alias("r_latest"),
    )
    c = P.enrich_comments(comments).select(
        F.col("product_id").alias("pid"),
        F.col("comments_total").alias("c_total"),
        F.transform(
            F.coalesce("latest", F.array()),
            lambda v: F.struct(
                v["content"].alias("content"), v["user"].alias("user"), v["created_at"].alias("created_at"),
                v["like_count"].alias("like_count"), v["replies"].alias("replies"),
            ),
        ).alias("c_latest"),
    )
    extras = stored(d.join(r, "pid", "full").join(c, "pid", "full"), "product-extras")
    deep = rows.where(is_deep).join(extras, F.col("product_id") == F.col("pid"), "left")
    joined = deep.unionByName(rows.where(~F.coalesce(is_deep, F.lit(False))), allowMissingColumns=True)
    listed = digits_number("price")
    price = F.coalesce(listed, F.col("d_price"))
    market = digits_number("market_price")
    own_pct = digits_number("discount_percent").try_cast("int")
    listing_images = image_list("image")
    crumbs = F.when(
        F.size(F.coalesce("d_breadcrumb", F.array())) > 0,
        F.array_join(F.transform("d_breadcrumb", lambda b: b["name"]), " / "),
    )
    stock = F.coalesce(digits_number("stock_quantity"), F.col("d_quantity"))
    record = joined.select(
        "page_row_id",
        "feed",
        F.col("shop").alias("source"),
        "scraped_at", "crawl_category_id", "crawl_category_key", "crawl_category_name",
        _clean("name").alias("name"),
        _clean("english_name").alias("english_name"),
        "product_id", "sku",
        absolute_url("url").alias("url"),
        F.lit(None).cast("string").alias("handle"),
        _clean("brand").alias("brand"),
        "brand_id",
        absolute_url("image").alias("image"),
        F.when(F.size(F.coalesce("d_gallery", F.array())) > 0, F.col("d_gallery")).otherwise(listing_images).alias("images"),
        price.alias("price"),
        market.alias("market_price"),
        F.coalesce(own_pct, offer_discount(market, listed)).alias("discount_percent"),
        has_voucher(market, listed).alias("has_voucher"),
        F.when(F.size(F.coalesce("d_coupons", F.array())) > 0, F.array_join("d_coupons", "; ")).alias("voucher_text"),
        listed.alias("price_min"),
        market.alias("price_max"),
        F.coalesce("d_rating", "rating_average").alias("rating_average"),
        digits_number("sold_count").alias("sold_count"),
        "sold_count_30d",
        F.coalesce("c_total", "d_comments").alias("comment_count"),
        F.col("r_with_image").alias("comment_with_image_count"),
        F.coalesce("r_count", "d_reviews", "rating_total").alias("review_count"),
        F.col("r_stars").alias("star_breakdown"),
        F.coalesce(_clean("category_path"), crumbs).alias("category_path"),
        F.col("d_breadcrumb").alias("category_breadcrumb"),
        F.lit(None).cast("string").alias("product_type"),
        F.array().cast("array<string>").alias("tags"),
        F.col("c_latest").cast(f"array<{COMMENT_FIELDS}>").alias("comments"),
        F.col("r_latest").cast(f"array<{REVIEW_FIELDS}>").alias("reviews"),
        stock.alias("stock_quantity"),
        F.array(
            F.struct(
                F.lit(None).cast("bigint").alias("variant_id"), F.col("sku"), F.lit(None).cast("string").alias("barcode"),
                _clean("name").alias("title"), F.lit(None).cast("string").alias("option1"),
                F.lit(None).cast("string").alias("option2"), F.lit(None).cast("string").alias("option3"),
                price.alias("price"), market.alias("compare_at_price"),
                F.coalesce(own_pct, offer_discount(market, price)).alias("discount_percent"),
                has_voucher(market, price).alias("has_voucher"), stock.alias("inventory_quantity"),
                F.col("available"), F.lit(None).cast("double").alias("weight_grams"),
            )
        ).cast(f"array<{VARIANT_FIELDS}>").alias("variants"),
        "promotion_text", "deal",
        F.col("d_announce").alias("announce_number"),
        F.lit(None).cast("string").alias("description_html"),
        "available",
    )
    return _finish(record)


def variant_lists(variants: DataFrame) -> DataFrame:
    """Per landed row: its distinct variants as unified variant structs, in listing order."""
    v = P.variant_prices(variants)
    item = F.struct(
        F.col("position").alias("_position"),
        F.col("variant_id"), F.col("sku"), F.col("barcode"), F.col("title"),
        F.col("option1"), F.col("option2"), F.col("option3"),
        F.col("v_price").alias("price"), F.col("v_compare").alias("compare_at_price"),
        F.col("v_discount").cast("int").alias("discount_percent"),
        has_voucher("v_compare", "v_price").alias("has_voucher"),
        F.col("inventory_quantity"), F.col("available"), F.col("grams").alias("weight_grams"),
    )
    unique = v.groupBy("page_row_id", "variant_id").agg(F.min_by(item, "position").alias("item"))
    lists = unique.groupBy("page_row_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return lists.select(
        "page_row_id", F.transform("items", lambda x: x.dropFields("_position")).cast(f"array<{VARIANT_FIELDS}>").alias("variants")
    )


def shop_b_records(pages: DataFrame, variants: DataFrame) -> DataFrame:
    """Unified records of shop B, one per landed row, priced from its variants."""
    rows = pages.where(F.col("shop") == P.SHOP_B)
    rollup = P.variant_rollup(variants).select(
        "page_row_id",
        F.col("price").alias("v_price"),
        F.col("market_price").alias("v_market"),
        F.col("discount_percent").alias("v_discount"),
        F.col("price_min").alias("v_min"),
        F.col("price_max").alias("v_max"),
        F.col("stock_quantity").alias("v_stock"),
    )
    joined = rows.join(rollup, "page_row_id", "left").join(variant_lists(variants), "page_row_id", "left")
    record = joined.select(
        "page_row_id",
        "feed",
        F.col("shop").alias("source"),
        "scraped_at", "crawl_category_id", "crawl_category_key", "crawl_category_name",
        _clean("name").alias("name"),
        _clean("english_name").alias("english_name"),
        "product_id", "sku",
        absolute_url("url").alias("url"),
        F.nullif(F.regexp_extract(F.coalesce("url", F.lit("")), r"/products/([^/?#]+)", 1), F.lit("")).alias("handle"),
        _clean("brand").alias("brand"),
        "brand_id",
        absolute_url(F.coalesce(F.col("image"), F.try_element_at("images", F.lit(1)))).alias("image"),
        F.coalesce(absolute_urls("images"), F.array().cast("array<string>")).alias("images"),
        F.col("v_price").alias("price"),
        F.col("v_market").alias("market_price"),
        F.col("v_discount").alias("discount_percent"),
        has_voucher("v_market", "v_price").alias("has_voucher"),
        F.lit(None).cast("string").alias("voucher_text"),
        F.col("v_min").alias("price_min"),
        F.col("v_max").alias("price_max"),
        F.lit(None).cast("double").alias("rating_average"),
        digits_number("sold_count").alias("sold_count"),
        "sold_count_30d",
        F.lit(None).cast("bigint").alias("comment_count"),
        F.lit(None).cast("bigint").alias("comment_with_image_count"),
        F.lit(None).cast("bigint").alias("review_count"),
        F.lit(None).cast("map<string,bigint>").alias("star_breakdown"),
        "category_path",
        F.lit(None).cast("array<struct<id:bigint,name:string,level:int,url:string>>").alias("category_breadcrumb"),
        "product_type",
        split_tags("tags").alias("tags"),
        F.lit(None).cast(f"array<{COMMENT_FIELDS}>").alias("comments"),
        F.lit(None).cast(f"array<{REVIEW_FIELDS}>").alias("reviews"),
        F.coalesce("v_stock", F.lit(0)).cast("bigint").alias("stock_quantity"),
        F.coalesce("variants", F.array().cast(f"array<{VARIANT_FIELDS}>")).alias("variants"),
        "promotion_text", "deal",
        F.lit(None).cast("string").alias("announce_number"),
        "description_html",
        "available",
    )
    return _finish(record)


def export_layout(records: DataFrame) -> DataFrame:
    """Unified records as flat columns plus their nested fields as JSON text (`<field>_json`, null when empty)."""
    flat = {
        "num_images": F.coalesce(F.size("images"), F.lit(0)),
        "num_variants": F.coalesce(F.size("variants"), F.lit(0)),
        "tags": F.when(F.size("tags") > 0, F.array_join("tags", "|")),
        "has_voucher": F.col("has_voucher").cast("int"),
        "available": F.col("available").cast("int"),
    }
    return records.select(
        *(flat.get(c, F.col(c)).alias(c) for c in EXPORT_COLUMNS),
        *(F.when(F.size(c) > 0, F.to_json(c)).alias(f"{c}_json") for c in EXPORT_JSON),
    )
