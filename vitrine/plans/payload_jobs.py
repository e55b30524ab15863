"""Jobs that map, normalise and clean landed product rows column by column.

Each job takes a Spark session and the folder of landed tables and returns one
row per landed row (or per product, for the enrichments).  `*_SQL` constants
state each fixed result in SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.numbers import digits_number, lenient_number
from vitrine.functions.pricing import has_voucher, offer_discount
from vitrine.functions.text import cleaner_text, fold, scraper_text, slug
from vitrine.functions.urls import absolute_url, absolute_urls
from vitrine.operators import cleaning as C
from vitrine.operators import payloads as P
from vitrine.plans.sql_text import UNIQUE_REVIEWS, folded, cleaner, digits, lenient, scraper, strip
from vitrine.session import read_table, stored


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_pages")


def _sql_offer(m: str, p: str) -> str:
    return (
        f"(CASE WHEN {m} IS NULL OR {p} IS NULL OR {m} = 0 OR {p} = 0 THEN NULL WHEN {p} >= {m} THEN 0 "
        f"WHEN {m} < 0 OR {p} < 0 THEN NULL "
        f"ELSE CAST(round_even(100.0::DOUBLE * ({m} - {p}) / {m}, 0) AS INTEGER) END)"
    )


def _sql_voucher(m: str, p: str) -> str:
    return f"(CASE WHEN {m} IS NULL OR {p} IS NULL THEN NULL ELSE {m} > {p} AND {p} > 0 END)"


def _sql_url(x: str) -> str:
    t = strip(x)
    return f"nullif(CASE WHEN starts_with({t}, '//') THEN 'https:' || {t} ELSE {t} END, '')"


def _sql_tags(x: str) -> str:
    return f"list_filter(list_transform(string_split(coalesce({x}, ''), ','), lambda t: {strip('t')}), lambda t: t <> '')"


# ---------------------------------------------------------------- normalisation


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names in the scraper form (capped with an ellipsis, '' to null) and the cleaner form."""
    return _pages(spark, tables_dir).select(
        "page_row_id",
        scraper_text("name").alias("name_scraper"),
        cleaner_text("name").alias("name_cleaner"),
    )


NORMALIZE_TEXT_SQL = f"""
SELECT page_row_id, {scraper('name')} AS name_scraper, {cleaner('name')} AS name_cleaner FROM product_pages
"""


def normalize_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and stock text read in digits mode and in lenient mode."""
    return _pages(spark, tables_dir).select(
        "page_row_id",
        digits_number("price").alias("price_digits"),
        lenient_number("price").alias("price_lenient"),
        digits_number("stock_quantity").alias("stock_digits"),
        lenient_number("stock_quantity").alias("stock_lenient"),
    )


NORMALIZE_NUMBERS_SQL = f"""
SELECT page_row_id, {digits('price')} AS price_digits, {lenient('price')} AS price_lenient,
       {digits('stock_quantity')} AS stock_digits, {lenient('stock_quantity')} AS stock_lenient
FROM product_pages
"""


def normalize_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image URLs made absolute, entry by entry for the image list."""
    return _pages(spark, tables_dir).select(
        "page_row_id", absolute_url("image").alias("image"), absolute_urls("images").alias("images")
    )


NORMALIZE_URLS_SQL = f"""
SELECT page_row_id, {_sql_url('image')} AS image, list_transform(images, lambda u: {_sql_url('u')}) AS images
FROM product_pages
"""


def offer_discount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount percent and voucher flag from the digits-read list and selling prices."""
    rows = _pages(spark, tables_dir).select(
        "page_row_id",
        digits_number("market_price").alias("market_price"),
        digits_number("price").alias("price"),
    )
    return rows.select(
        "page_row_id",
        "market_price",
        "price",
        offer_discount("market_price", "price").alias("discount_percent"),
        has_voucher("market_price", "price").alias("has_voucher"),
    )


OFFER_DISCOUNT_SQL = f"""
WITH r AS (SELECT page_row_id, {digits('market_price')} AS market_price, {digits('price')} AS price
           FROM product_pages)
SELECT page_row_id, market_price, price, {_sql_offer('market_price', 'price')} AS discount_percent,
       {_sql_voucher('market_price', 'price')} AS has_voucher
FROM r
"""


def search_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accent-free lower-case search key and URL slug of each product name."""
    return _pages(spark, tables_dir).select("page_row_id", fold("name").alias("folded"), slug("name").alias("slug"))


SEARCH_KEYS_SQL = f"""
SELECT page_row_id, {folded('name')} AS folded,
       regexp_replace(regexp_replace({folded('name')}, '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS slug
FROM product_pages
"""

# ---------------------------------------------------------------- payload mapping


def map_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop A listing rows as unified product fields."""
    return P.map_listing(_pages(spark, tables_dir))


MAP_LISTING_SQL = f"""
WITH r AS (
  SELECT page_row_id, product_id, {scraper('name', 10**9)} AS name, {scraper('brand', 10**9)} AS brand,
         {digits('price')} AS price, {digits('market_price')} AS market_price,
         CAST({digits('discount_percent')} AS INTEGER) AS pct, {digits('sold_count')} AS sold_count,
         {digits('stock_quantity')} AS stock_quantity, image
  FROM product_pages WHERE shop = 'shop_a')
SELECT page_row_id, product_id, name, brand, price, market_price,
       coalesce(pct, {_sql_offer('market_price', 'price')}) AS discount_percent,
       {_sql_voucher('market_price', 'price')} AS has_voucher,
       price AS price_min, market_price AS price_max, sold_count, stock_quantity,
       CASE WHEN {_sql_url('image')} IS NULL THEN []::VARCHAR[] ELSE [{_sql_url('image')}] END AS images
FROM r
"""


def enrich_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop A deep-crawl rows enriched with each product's newest detail response."""
    return P.enrich_detail(_pages(spark, tables_dir), read_table(spark, tables_dir, "product_details"))


ENRICH_DETAIL_SQL = f"""
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC) AS rn
                 FROM product_details) WHERE rn = 1),
r AS (
  SELECT page_row_id, product_id, rating_average, rating_total,
         {scraper('category_path', 10**9)} AS category_path,
         {digits('price')} AS price, {digits('stock_quantity')} AS stock_quantity,
         CASE WHEN {_sql_url('image')} IS NULL THEN []::VARCHAR[] ELSE [{_sql_url('image')}] END AS images
  FROM product_pages WHERE feed = 'a_deep' AND shop = 'shop_a')
SELECT r.page_row_id,
       CASE WHEN len(coalesce(d.gallery, [])) > 0 THEN d.gallery ELSE r.images END AS images,
       d.comment_total AS comment_count,
       coalesce(d.rating_average, r.rating_average) AS rating_average,
       coalesce(d.rating_total, r.rating_total) AS review_count,
       coalesce(r.price, d.final_price) AS price,
       coalesce(r.stock_quantity, d.quantity) AS stock_quantity,
       coalesce(r.category_path,
                CASE WHEN len(coalesce(d.breadcrumb, [])) > 0
                     THEN array_to_string(list_transform(d.breadcrumb, lambda b: b.name), ' / ') END) AS category_path,
       d.announce_number
FROM r LEFT JOIN d ON r.product_id = d.product_id
"""


def enrich_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop A product: star histogram, counts and the five newest reviews."""
    return P.enrich_reviews(read_table(spark, tables_dir, "product_reviews")).drop("latest")


ENRICH_REVIEWS_SQL = f"""
WITH {UNIQUE_REVIEWS},
t AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, review_id) AS k FROM u)
SELECT product_id, count(*) AS review_count,
       count(*) FILTER (WHERE star = 1) AS star_1, count(*) FILTER (WHERE star = 2) AS star_2,
       count(*) FILTER (WHERE star = 3) AS star_3, count(*) FILTER (WHERE star = 4) AS star_4,
       count(*) FILTER (WHERE star = 5) AS star_5, count(*) FILTER (WHERE has_image) AS with_image,
       list(review_id ORDER BY k) FILTER (WHERE k <= 5) AS latest_review_ids,
       list(substr({scraper('content', 10**9)}, 1, 500) ORDER BY k) FILTER (WHERE k <= 5) AS latest_texts
FROM t GROUP BY product_id
"""


def enrich_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop A product: comment count, the five newest threads and their non-empty replies."""
    return P.enrich_comments(read_table(spark, tables_dir, "product_comments")).drop("latest")


ENRICH_COMMENTS_SQL = f"""
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, comment_id) AS k
  FROM product_comments)
SELECT product_id, count(*) AS comments_total,
       list(comment_id ORDER BY k) FILTER (WHERE k <= 5) AS latest_comment_ids,
       list(substr({scraper('content', 10**9)}, 1, 500) ORDER BY k) FILTER (WHERE k <= 5) AS latest_texts,
       CAST(coalesce(sum(len(list_filter(coalesce(replies, []), lambda x: {strip('x')} <> ''))) FILTER (WHERE k <= 5), 0)
            AS BIGINT) AS reply_count
FROM t GROUP BY product_id
"""


def map_storefront(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop B storefront rows as unified product fields."""
    return P.map_storefront(_pages(spark, tables_dir))


MAP_STOREFRONT_SQL = f"""
SELECT page_row_id, product_id, {scraper('name', 10**9)} AS name, {scraper('brand', 10**9)} AS brand,
       {_sql_url('coalesce(image, images[1])')} AS image, {_sql_tags('tags')} AS tags,
       {digits('sold_count')} AS sold_count, category_path,
       NULL::DOUBLE AS rating_average, NULL::BIGINT AS review_count
FROM product_pages WHERE shop = 'shop_b'
"""


def variant_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop B variants rolled up to one price line per landed row."""
    return P.variant_rollup(read_table(spark, tables_dir, "product_variants"))


VARIANT_ROLLUP_SQL = f"""
WITH v0 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_row_id, variant_id ORDER BY position) AS rn
                 FROM product_variants) WHERE rn = 1),
v AS (
  SELECT page_row_id, position, inventory_quantity, CAST(round_even(price, 0) AS BIGINT) AS p,
         nullif(CAST(round_even(compare_at_price, 0) AS BIGINT), 0) AS c
  FROM v0),
w AS (SELECT *, CASE WHEN c IS NULL THEN 0 ELSE {_sql_offer('c', 'p')} END AS d FROM v),
best AS (
  SELECT page_row_id, p, c, d,
         row_number() OVER (PARTITION BY page_row_id
                            ORDER BY (p IS NOT NULL AND p <> 0) DESC,
                                     CASE WHEN p IS NOT NULL AND p <> 0 THEN p END,
                                     CASE WHEN p IS NOT NULL AND p <> 0 THEN position ELSE -(position = 1)::INT END,
                                     position) AS rk
  FROM w),
agg AS (
  SELECT page_row_id, min(p) FILTER (WHERE p <> 0) AS price_min, max(p) FILTER (WHERE p <> 0) AS price_max,
         CAST(coalesce(sum(inventory_quantity) FILTER (WHERE inventory_quantity <> 0), 0) AS BIGINT) AS stock_quantity,
         bool_or(p IS NOT NULL AND p <> 0) AS any_real, bool_or(position = 1) AS has_first
  FROM w GROUP BY page_row_id)
SELECT a.page_row_id,
       CASE WHEN a.any_real OR a.has_first THEN b.p END AS price,
       CASE WHEN a.any_real OR a.has_first THEN b.c END AS market_price,
       CASE WHEN a.any_real OR a.has_first THEN b.d END AS discount_percent,
       a.price_min, a.price_max, a.stock_quantity
FROM agg a JOIN best b ON a.page_row_id = b.page_row_id AND b.rk = 1
"""


def category_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop A category dimension from the landed tree."""
    return P.category_dim(read_table(spark, tables_dir, "category_tree"))


CATEGORY_DIM_SQL = f"""
WITH r AS (SELECT * FROM category_tree WHERE shop = 'shop_a')
SELECT node_key,
       TRY_CAST(nullif(regexp_extract(node_key, '-c([0-9]+)$', 1), '') AS BIGINT) AS id,
       min(nullif({strip('name')}, '')) AS name,
       arg_min(level, (level, parent_key IS NULL, parent_key)) AS level,
       arg_min(parent_key, (level, parent_key IS NULL, parent_key)) AS parent_key
FROM r GROUP BY node_key
"""


def collection_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop B collection dimension without the storefront's technical collections."""
    return P.collection_dim(read_table(spark, tables_dir, "category_tree"))


COLLECTION_DIM_SQL = f"""
SELECT node_key, min(node_id) AS node_id, coalesce(min(nullif({strip('name')}, '')), node_key) AS name
FROM category_tree
WHERE shop = 'shop_b' AND node_key NOT IN ('test', 'test-nhom-qua-tang', 'frontpage', 'all')
GROUP BY node_key
"""


def page_manifest(spark: SparkSession, tables_dir: str, max_pages: int | None = None) -> DataFrame:
    """Listing pages to fetch per shop A leaf category."""
    return P.page_manifest(read_table(spark, tables_dir, "category_tree"), max_pages=max_pages)


PAGE_MANIFEST_SQL = """
WITH l AS (
  SELECT node_key, greatest(1, CAST(ceil(coalesce(max(product_total), 0) / 40) AS INTEGER)) AS pages
  FROM category_tree WHERE shop = 'shop_a' AND level = 2 GROUP BY node_key)
SELECT node_key, CAST(unnest(range(1, pages + 1)) AS INTEGER) AS page FROM l
"""


def availability_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which required product fields each landed row carries."""
    return P.availability_flags(_pages(spark, tables_dir))


def _availability_sql() -> str:
    scalars = {"name", "image", "product_id", "market_price", "price", "discount_percent", "rating_average",
               "sold_count", "category_path", "stock_quantity"}
    flags = [(f, f"({f} IS NOT NULL)" if f in scalars else "false") for f in P.REQUIRED_FIELDS]
    count = " + ".join(f"CAST({c} AS INTEGER)" for _, c in flags)
    missing = ", ".join(f"CASE WHEN NOT {c} THEN '{f}' END" for f, c in flags)
    return (
        f"SELECT page_row_id, CAST({count} AS INTEGER) AS present_count, "
        f"list_filter([{missing}], lambda x: x IS NOT NULL) AS missing FROM product_pages"
    )


AVAILABILITY_FLAGS_SQL = _availability_sql()


def flatten_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows in the flat export layout; the written export also holds the nested values as JSON text."""
    variants = read_table(spark, tables_dir, "product_variants")
    flat = stored(P.flatten_catalog(_pages(spark, tables_dir), variants, with_json=True), "flat-catalogue")
    return flat.drop("images_json", "deal_json")


FLATTEN_CATALOG_SQL = f"""
WITH v AS (SELECT page_row_id, count(*) AS n FROM product_variants GROUP BY page_row_id)
SELECT p.page_row_id, CAST(coalesce(len(p.images), 0) AS INTEGER) AS num_images,
       CAST(CASE WHEN p.shop = 'shop_b' THEN coalesce(v.n, 0) ELSE 1 END AS INTEGER) AS num_variants,
       CASE WHEN len({_sql_tags('p.tags')}) > 0 THEN array_to_string({_sql_tags('p.tags')}, '|') END AS tags,
       CAST(p.available AS INTEGER) AS available,
       CASE WHEN p.deal IS NOT NULL THEN 1 ELSE 0 END AS has_deal
FROM product_pages p LEFT JOIN v ON p.page_row_id = v.page_row_id
"""

# ---------------------------------------------------------------- cleaning steps


def classify_product_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product group of each landed row by the ordered keyword rules."""
    return C.classify_product_type(_pages(spark, tables_dir))


def harmonize_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared category of each landed row across shops."""
    return C.harmonize_category(_pages(spark, tables_dir))


def price_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First price rule each landed row breaks, with the list price after imputation."""
    return C.price_filter(_pages(spark, tables_dir))


PRICE_FILTER_SQL = f"""
WITH r AS (SELECT page_row_id, {lenient('price')} AS price, {lenient('market_price')} AS m FROM product_pages)
SELECT page_row_id, price, coalesce(m, price) AS market_price_out,
       CASE WHEN price IS NULL THEN 'missing_price' WHEN price = 0 THEN 'price_zero'
            WHEN price = 1 THEN 'price_one' WHEN m IS NOT NULL AND price > m THEN 'price_above_market' END
         AS reject_reason
FROM r
"""


def service_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that are not clinic or spa services."""
    return C.service_filter(_pages(spark, tables_dir))


SERVICE_FILTER_SQL = f"""
SELECT page_row_id, crawl_category_name FROM product_pages
WHERE crawl_category_name IS NULL
   OR {strip('crawl_category_name')} NOT IN ('Dịch Vụ Phòng Khám', 'Triệt Lông Diode Laser', 'Thư Giãn & Chăm Sóc')
"""


def repair_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand, stock, sold count and image count repaired as the cleaner does."""
    return C.repair_values(_pages(spark, tables_dir))


REPAIR_VALUES_SQL = f"""
WITH r AS (SELECT page_row_id, {cleaner('brand')} AS b, coalesce({lenient('stock_quantity')}, 0) AS s,
                  coalesce({lenient('sold_count')}, 0) AS d, images FROM product_pages)
SELECT page_row_id, CASE WHEN b = '' OR b = 'Unknown' THEN 'Không rõ' ELSE b END AS brand,
       CAST(CASE WHEN s < 0 OR s >= 99999999 THEN 0 ELSE s END AS BIGINT) AS stock_quantity,
       CAST(CASE WHEN d < 0 THEN 0 ELSE d END AS BIGINT) AS sold_count,
       CAST(coalesce(len(images), 0) AS BIGINT) AS num_images
FROM r
"""


def derive_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount amount, percent and flag from the prices."""
    return C.derive_discount(_pages(spark, tables_dir))


# The prices the discount is derived from; the percent itself is checked against
# Python's correctly rounded round(), which SQL engines do not offer for doubles.
DERIVE_DISCOUNT_PRICES_SQL = f"""
WITH r AS (SELECT page_row_id, {lenient('price')} AS price, {lenient('market_price')} AS m FROM product_pages)
SELECT page_row_id, price, coalesce(m, price) AS market_price FROM r WHERE price IS NOT NULL
"""


def staging_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat product rows with the staging defaults applied."""
    staged = C.staging_defaults(read_table(spark, tables_dir, "warehouse_products"))
    return staged.select(
        "id", "name", "source_name", "category_name", "brand_name", "price", "market_price",
        "discount_percent", "sold_count", "stock_quantity",
    )


STAGING_DEFAULTS_SQL = f"""
WITH r AS (
  SELECT id, {strip("coalesce(name, 'Unknown')")} AS name,
         {strip("coalesce(source_name, 'Unknown')")} AS source_name,
         {strip("coalesce(category_name, 'Unknown')")} AS category_name,
         {strip("coalesce(brand_name, 'Unknown')")} AS brand_name,
         coalesce(price, 0) AS price, coalesce(market_price, 0) AS market_price,
         coalesce(discount_percent, 0) AS discount_percent, coalesce(sold_count, 0) AS sold_count,
         coalesce(stock_quantity, 0) AS stock_quantity
  FROM warehouse_products)
SELECT * FROM r WHERE source_name <> '' AND category_name <> '' AND brand_name <> ''
"""


def select_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat product rows of the two compared shops, with an exact-name flag."""
    return C.select_shops(read_table(spark, tables_dir, "warehouse_products"))


SELECT_SHOPS_SQL = f"""
SELECT id, source_name, lower({strip('source_name')}) AS shop, source_name = lower({strip('source_name')}) AS exact
FROM warehouse_products WHERE lower({strip('source_name')}) IN ('shop_a', 'shop_b')
"""

