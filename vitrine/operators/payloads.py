"""Mapping of landed shop responses into the unified product record.

Shop A lands listing rows plus per-product detail, review and comment
responses; shop B lands storefront rows with their variants.  Each mapping
below is a projection, a join on the product id or a per-product aggregate,
so the whole landing runs as one distributed plan.  Per-product "latest n"
lists are a top-k that Spark cuts down per input partition before the
shuffle, so a product with a huge review history never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from vitrine.functions.numbers import digits_number, whole_number
from vitrine.functions.pricing import has_voucher, offer_discount
from vitrine.functions.text import scraper_text, split_tags, strip_ws
from vitrine.functions.urls import absolute_url, image_list
from vitrine.operators.dedupe import pick_per_key
from vitrine.session import stored

SHOP_A = "shop_a"
SHOP_B = "shop_b"
LATEST_N = 5
REVIEW_TEXT_MAX = 500
REPLY_TEXT_MAX = 300

# The fourteen product fields a complete record should carry, in report order.
REQUIRED_FIELDS = [
    "name",
    "image",
    "product_id",
    "market_price",
    "price",
    "discount_percent",
    "rating_average",
    "sold_count",
    "comment_count",
    "comment_with_image_count",
    "star_breakdown",
    "category_path",
    "comments",
    "stock_quantity",
]

# Shop B collections that are storefront plumbing, not product categories.
TECHNICAL_COLLECTIONS = ["test", "test-nhom-qua-tang", "frontpage", "all"]


def _cut(text: Column, n: int) -> Column:
    return F.substring(scraper_text(text, max_len=None), 1, n)


def top_k_per_key(df: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """The first k rows per key under `order`, ranked in a column `_rank` (1-based).

    Spark plans `row_number() <= k` with a partial group limit before the
    exchange, so each input partition sends at most k rows per key: a product
    with a huge history is cut down on the map side, not in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)


def listing_columns() -> dict[str, Column]:
    """Unified fields of a shop A listing row, as column expressions over the landed row."""
    price = digits_number("price")
    market = digits_number("market_price")
    scraped_pct = digits_number("discount_percent").try_cast("int")
    return {
        "name": scraper_text("name", max_len=None),
        "brand": scraper_text("brand", max_len=None),
        "price": price,
        "market_price": market,
        "discount_percent": F.coalesce(scraped_pct, offer_discount(market, price)),
        "has_voucher": has_voucher(market, price),
        "price_min": price,
        "price_max": market,
        "sold_count": digits_number("sold_count"),
        "stock_quantity": digits_number("stock_quantity"),
        "images": image_list("image"),
    }


def map_listing(pages: DataFrame, shop: str = SHOP_A) -> DataFrame:
    """Shop A listing rows as unified product fields (one row per landed row)."""
    cols = listing_columns()
    return pages.where(F.col("shop") == shop).select(
        "page_row_id", "product_id", *[expr.alias(name) for name, expr in cols.items()]
    )


def latest_details(details: DataFrame) -> DataFrame:
    """The newest detail response per product (one row per product_id)."""
    return pick_per_key(details, ["product_id"], F.col("fetched_at"), largest=True)


def enrich_detail(pages: DataFrame, details: DataFrame, feed: str = "a_deep") -> DataFrame:
    """Deep-crawl rows enriched with the product's newest detail response.

    A non-empty gallery replaces the images; comment, rating and review totals
    override when present; price, stock and category path only fill gaps.
    """
    listing = listing_columns()
    rows = pages.where((F.col("feed") == feed) & (F.col("shop") == SHOP_A)).select(
        "page_row_id",
        "product_id",
        "rating_average",
        "rating_total",
        scraper_text("category_path", max_len=None).alias("category_path"),
        *[listing[c].alias(c) for c in ("images", "price", "stock_quantity")],
    )
    # Stored, so the join has exchanges of its own and Spark can split a hot product's rows.
    d = stored(latest_details(details), "latest-details").select(
        "product_id",
        F.col("gallery").alias("d_gallery"),
        F.col("comment_total").alias("d_comments"),
        F.col("rating_average").alias("d_rating"),
        F.col("rating_total").alias("d_reviews"),
        F.col("final_price").alias("d_price"),
        F.col("quantity").alias("d_quantity"),
        F.col("breadcrumb").alias("d_breadcrumb"),
        "announce_number",
    )
    crumbs = F.when(
        F.size(F.coalesce("d_breadcrumb", F.array())) > 0,
        F.array_join(F.transform("d_breadcrumb", lambda b: b["name"]), " / "),
    )
    return rows.join(d, "product_id", "left").select(
        "page_row_id",
        F.when(F.size(F.coalesce("d_gallery", F.array())) > 0, F.col("d_gallery"))
        .otherwise(F.col("images"))
        .alias("images"),
        F.col("d_comments").alias("comment_count"),
        F.coalesce("d_rating", "rating_average").alias("rating_average"),
        F.coalesce("d_reviews", "rating_total").alias("review_count"),
        F.coalesce("price", "d_price").alias("price"),
        F.coalesce("stock_quantity", "d_quantity").alias("stock_quantity"),
        F.coalesce("category_path", crumbs).alias("category_path"),
        "announce_number",
    )


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per (product_id, review_id): repeated fetches of a review page count once.

    A review has an image when any of its copies says so.  All else comes from
    the copies with the earliest time, the largest value if these differ; copies
    without a time count only if none has one.
    """
    keys = ["product_id", "review_id"]
    cols = [c for c in reviews.columns if c not in (*keys, "has_image", "created_at")]
    earliest = F.negative("created_at").alias("earliest")
    merged = reviews.groupBy(*keys).agg(
        F.min("created_at").alias("created_at"),
        F.max("has_image").alias("has_image"),
        *[F.max(F.struct(earliest, F.col(c))).alias(c) for c in cols],
    )
    return merged.select(*keys, "created_at", "has_image", *[F.col(c)[c].alias(c) for c in cols]).select(*reviews.columns)


def enrich_reviews(reviews: DataFrame, n: int = LATEST_N) -> DataFrame:
    """Per product: star histogram, review and with-image counts and the n newest reviews."""
    unique = distinct_reviews(reviews)
    counts = unique.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        *[F.count_if(F.col("star") == s).alias(f"star_{s}") for s in range(1, 6)],
        F.count_if(F.col("has_image")).alias("with_image"),
    )
    latest = latest_reviews(unique, n).select(
        "product_id",
        F.transform("latest", lambda r: r["review_id"]).alias("latest_review_ids"),
        F.transform("latest", lambda r: r["content"]).alias("latest_texts"),
        "latest",
    )
    return counts.join(latest, "product_id", "left")


def latest_reviews(unique: DataFrame, n: int = LATEST_N) -> DataFrame:
    """The n newest reviews per product (newest first, then smaller review id) as a list of structs."""
    top = top_k_per_key(
        unique, ["product_id"], [F.desc("created_at"), F.asc("review_id")], n
    )
    item = F.struct(
        F.col("_rank").alias("rank"),
        F.col("review_id"),
        _cut(F.col("content"), REVIEW_TEXT_MAX).alias("content"),
        F.col("star"),
        F.col("user_name").alias("user"),
        F.col("created_at"),
        F.col("has_image"),
        F.col("is_bought"),
        F.col("images"),
        _cut(F.col("reply"), REPLY_TEXT_MAX).alias("reply"),
    )
    return top.groupBy("product_id").agg(F.array_sort(F.collect_list(item)).alias("latest"))


def enrich_comments(comments: DataFrame, n: int = LATEST_N) -> DataFrame:
    """Per product: comment count, the n newest threads and their non-empty replies."""
    counts = comments.groupBy("product_id").agg(F.count(F.lit(1)).alias("comments_total"))
    top = top_k_per_key(
        comments, ["product_id"], [F.desc("created_at"), F.asc("comment_id")], n
    )
    replies = F.filter(F.coalesce(F.col("replies"), F.array().cast("array<string>")), lambda r: strip_ws(r) != "")
    item = F.struct(
        F.col("_rank").alias("rank"),
        F.col("comment_id"),
        _cut(F.col("content"), REVIEW_TEXT_MAX).alias("content"),
        F.col("user_name").alias("user"),
        F.col("created_at"),
        F.col("like_count"),
        F.transform(replies, lambda r: _cut(r, REPLY_TEXT_MAX)).alias("replies"),
    )
    latest = top.groupBy("product_id").agg(F.array_sort(F.collect_list(item)).alias("latest"))
    return counts.join(latest, "product_id", "left").select(
        "product_id",
        "comments_total",
        F.transform("latest", lambda c: c["comment_id"]).alias("latest_comment_ids"),
        F.transform("latest", lambda c: c["content"]).alias("latest_texts"),
        F.aggregate("latest", F.lit(0).cast("bigint"), lambda acc, c: acc + F.size(c["replies"])).alias(
            "reply_count"
        ),
        "latest",
    )


def map_storefront(pages: DataFrame, shop: str = SHOP_B) -> DataFrame:
    """Shop B storefront rows as unified product fields; review fields are null."""
    return pages.where(F.col("shop") == shop).select(
        "page_row_id",
        "product_id",
        scraper_text("name", max_len=None).alias("name"),
        scraper_text("brand", max_len=None).alias("brand"),
        absolute_url(F.coalesce(F.col("image"), F.try_element_at("images", F.lit(1)))).alias("image"),
        split_tags("tags").alias("tags"),
        digits_number("sold_count").alias("sold_count"),
        "category_path",
        F.lit(None).cast("double").alias("rating_average"),
        F.lit(None).cast("bigint").alias("review_count"),
    )


def variant_prices(variants: DataFrame) -> DataFrame:
    """Per variant: whole-VND price and list price (0 means none) and the offer discount."""
    price = whole_number("price")
    compare = whole_number("compare_at_price")
    compare = F.when(compare == 0, F.lit(None)).otherwise(compare)
    return variants.select(
        "*",
        price.alias("v_price"),
        compare.alias("v_compare"),
    ).withColumn(
        "v_discount",
        F.when(F.col("v_compare").isNull(), F.lit(0)).otherwise(offer_discount("v_compare", "v_price")),
    )


def variant_rollup(variants: DataFrame) -> DataFrame:
    """Roll variants up to one price line per landed row.

    Stock sums the non-zero quantities (negatives included).  The cheapest
    variant with a real price (lowest position on ties; else position 1)
    gives price, list price and discount; min and max over real prices.
    Variants of one landed row are few, so one exchange on page_row_id serves
    both the copy removal and the rollup.
    """
    v = variant_prices(variants.repartition("page_row_id"))
    unique = v.groupBy("page_row_id", "variant_id").agg(
        F.min_by(F.struct("position", "v_price", "v_compare", "v_discount", "inventory_quantity"), "position").alias("v")
    ).select("page_row_id", "v.*")
    real = F.col("v_price").isNotNull() & (F.col("v_price") != 0)
    offer = F.struct("v_price", "v_compare", "v_discount")
    rolled = unique.groupBy("page_row_id").agg(
        F.min_by(offer, F.when(real, F.struct("v_price", "position"))).alias("cheapest"),
        F.min_by(offer, F.when(F.col("position") == 1, F.col("position"))).alias("first"),
        F.min(F.when(real, F.col("v_price"))).alias("price_min"),
        F.max(F.when(real, F.col("v_price"))).alias("price_max"),
        F.coalesce(
            F.sum(F.when(F.col("inventory_quantity") != 0, F.col("inventory_quantity"))), F.lit(0)
        ).cast("bigint").alias("stock_quantity"),
    )
    rep = F.coalesce(F.col("cheapest"), F.col("first"))
    return rolled.select(
        "page_row_id",
        rep["v_price"].alias("price"),
        rep["v_compare"].alias("market_price"),
        rep["v_discount"].cast("int").alias("discount_percent"),
        "price_min",
        "price_max",
        "stock_quantity",
    )


def category_dim(tree: DataFrame, shop: str = SHOP_A) -> DataFrame:
    """Shop A category dimension: one row per key with its numeric id and best name."""
    name = F.when(strip_ws("name") != "", strip_ws("name"))
    key_id = F.regexp_extract("node_key", r"-c([0-9]+)$", 1)
    return (
        tree.where(F.col("shop") == shop)
        .groupBy("node_key")
        .agg(
            F.min(name).alias("name"),
            F.min_by(
                F.struct("level", "parent_key"),
                F.struct(F.col("level"), F.col("parent_key").isNull(), F.col("parent_key")),
            ).alias("_top"),
        )
        .select(
            "node_key",
            F.when(key_id != "", key_id.try_cast("bigint")).alias("id"),
            "name",
            F.col("_top.level").alias("level"),
            F.col("_top.parent_key").alias("parent_key"),
        )
    )


def collection_dim(tree: DataFrame, shop: str = SHOP_B, technical=TECHNICAL_COLLECTIONS) -> DataFrame:
    """Shop B collection dimension: distinct handles minus technical ones; name defaults to the handle."""
    name = F.when(strip_ws("name") != "", strip_ws("name"))
    return (
        tree.where((F.col("shop") == shop) & ~F.col("node_key").isin(list(technical)))
        .groupBy("node_key")
        .agg(F.min("node_id").alias("node_id"), F.min(name).alias("_name"))
        .select("node_key", "node_id", F.coalesce("_name", "node_key").alias("name"))
    )


def page_manifest(
    tree: DataFrame, page_size: int = 40, max_pages: int | None = None, shop: str = SHOP_A, max_products: int | None = None
) -> DataFrame:
    """Listing pages to fetch per leaf category: max(1, ceil(total / page_size)).

    `max_pages` limits the pages of a category; with `max_products` they stop at
    the page on which that many products are reached.
    """
    leaves = (
        tree.where((F.col("shop") == shop) & (F.col("level") == 2))
        .groupBy("node_key")
        .agg(F.max("product_total").alias("total"))
    )
    total = F.coalesce("total", F.lit(0))
    if max_products is not None:
        total = F.least(total, F.lit(max_products))
    pages = F.greatest(F.lit(1), F.ceil(total / F.lit(page_size)).cast("int"))
    if max_pages is not None:
        pages = F.least(pages, F.lit(max_pages))
    return leaves.select("node_key", F.explode(F.sequence(F.lit(1), pages)).alias("page"))


def presence_flags(df: DataFrame, fields=REQUIRED_FIELDS) -> list[tuple[str, Column]]:
    """For each required field, a boolean column: does the row carry data there?

    Scalars count when not null ('' and 0 count); lists and maps when non-empty;
    a field the row set does not have is absent.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    flags = []
    for name in fields:
        t = types.get(name)
        if t is None:
            flags.append((name, F.lit(False)))
        elif isinstance(t, (ArrayType, MapType)):
            flags.append((name, F.coalesce(F.size(F.col(name)) > 0, F.lit(False))))
        else:
            flags.append((name, F.col(name).isNotNull()))
    return flags


def availability_flags(df: DataFrame, fields=REQUIRED_FIELDS, key: str = "page_row_id") -> DataFrame:
    """Per row: how many required fields carry data and which are missing, in field order."""
    flags = presence_flags(df, fields)
    present = sum((F.when(c, 1).otherwise(0) for _, c in flags), F.lit(0))
    missing = F.filter(F.array(*[F.when(~c, F.lit(n)) for n, c in flags]), lambda x: x.isNotNull())
    return df.select(key, present.cast("int").alias("present_count"), missing.alias("missing"))


def availability_map(df: DataFrame, fields=REQUIRED_FIELDS) -> Column:
    """The same flags as a map from field name to presence, for the unified record."""
    flags = presence_flags(df, fields)
    return F.create_map(*[x for n, c in flags for x in (F.lit(n), c)])


def flatten_catalog(
    pages: DataFrame, variants: DataFrame, with_json: bool = False, keep: list[str] | None = None
) -> DataFrame:
    """Landed rows in the export layout: list counts, pipe-joined tags, 0/1 flags.

    Shop B rows count their variants; a shop A listing row is its own single
    variant.  With `with_json`, nested values are added as JSON text (null when
    empty); `keep` names input columns carried along unchanged.
    """
    per_row = variants.groupBy("page_row_id").agg(F.count(F.lit(1)).alias("_variants"))
    tags = split_tags("tags")
    images_n = F.when(F.col("images").isNull(), F.lit(0)).otherwise(F.size("images"))
    out = pages.join(per_row, "page_row_id", "left")
    cols = [
        "page_row_id",
        images_n.cast("int").alias("num_images"),
        F.when(F.col("shop") == SHOP_B, F.coalesce("_variants", F.lit(0)))
        .otherwise(F.lit(1))
        .cast("int")
        .alias("num_variants"),
        F.when(F.size(tags) > 0, F.array_join(tags, "|")).alias("tags"),
        F.col("available").cast("int").alias("available"),
        F.when(F.col("deal").isNotNull(), 1).otherwise(0).cast("int").alias("has_deal"),
    ]
    if with_json:
        cols += [
            F.when(F.size(F.coalesce("images", F.array())) > 0, F.to_json("images")).alias("images_json"),
            F.when(F.col("deal").isNotNull(), F.to_json("deal")).alias("deal_json"),
        ]
    taken = {"page_row_id", "num_images", "num_variants", "tags", "available", "has_deal"}
    cols += [c for c in (keep or []) if c not in taken]
    return out.select(*cols)
