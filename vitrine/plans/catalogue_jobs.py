"""Jobs over the landed product rows: consolidation, exports, catalogue queries, dedupe, cleaning, ingest.

Each job takes a Spark session and the folder holding the landed tables
(`product_pages.parquet`, ...).  `*_SQL` constants state the result of the
jobs whose output is fixed, in SQL over views named like the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vitrine.operators import catalogue as Q
from vitrine.operators import cleaning as C
from vitrine.operators import dedupe as D
from vitrine.operators.payloads import REQUIRED_FIELDS, flatten_catalog, presence_flags
from vitrine.plans.sql_text import CATALOGUE, CONSOLIDATED, UNIQUE_REVIEWS, cleaner, lenient
from vitrine.session import materialize, read_table, run_dir
from vitrine.sources import lake
from vitrine.sources.jdbc import export_table
from vitrine.sources.jdbc import read_table as read_db_table
from vitrine.sources.product_store import append_unseen, stored_rows
from vitrine.sources.text_files import read_csv, write_csv, write_jsonl

PAGES = "product_pages"
KEYED_COPY_CONF = "spark.vitrine.keyedCopy"

# Columns of the consolidated flat export handed to the cleaner.
EXPORT_COLUMNS = [
    "shop", "product_id", "page_row_id", "feed", "name", "brand", "category_path", "product_type",
    "crawl_category_name", "price", "market_price", "discount_percent", "stock_quantity", "sold_count",
    "rating_average", "images", "tags", "available", "deal", "scraped_at",
]


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAGES)


def consolidated_export(pages: DataFrame, variants: DataFrame | None = None) -> DataFrame:
    """Consolidated catalogue in the flat export layout (scalar columns plus list counts)."""
    cons = D.consolidate_feeds(pages, EXPORT_COLUMNS)
    if variants is None:
        return cons.withColumn("num_images", C.image_count("images"))
    return flatten_catalog(cons, variants, with_json=True, keep=EXPORT_COLUMNS).withColumn(
        "num_images", F.col("num_images").cast("bigint")
    )


def consolidate_feeds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the three feeds into one catalogue row per shop and product id.

    Writes the consolidated flat export as CSV, upserts a keyed Parquet copy on
    (shop, product_id) (merging into the copy named by `spark.vitrine.keyedCopy`
    when set) and prints per-shop counts.  Returns the kept key, row and feed.
    """
    out = out_dir or run_dir(spark, "consolidate_feeds")
    pages = _pages(spark, tables_dir)
    variants = read_table(spark, tables_dir, "product_variants")
    export = materialize(consolidated_export(pages, variants).drop("images", "deal"))
    write_csv(export, f"{out}/export_csv")
    current_path = spark.conf.get(KEYED_COPY_CONF, None)
    current = spark.read.parquet(current_path) if current_path else None
    lake.upsert_keyed(current, export, D.KEY, f"{out}/keyed_copy")
    for row in export.groupBy("shop").agg(F.count(F.lit(1)).alias("n")).orderBy("shop").collect():
        print(f"consolidated {row['shop']}: {row['n']} products")
    return export.select("shop", "product_id", "page_row_id", "feed")


CONSOLIDATE_FEEDS_SQL = f"SELECT shop, product_id, page_row_id, feed FROM ({CONSOLIDATED})"

EXPORT_RECORD_SCHEMA = StructType(
    [
        StructField("shop", StringType()),
        StructField("product_id", StringType()),
        StructField("name", StringType()),
        StructField("brand", StringType()),
        StructField("price", StringType()),
        StructField("num_images", LongType()),
    ]
)


def catalog_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the consolidated catalogue as JSON lines and as CSV with a header; returns the CSV read back."""
    out = out_dir or run_dir(spark, "catalog_export")
    cons = D.consolidate_feeds(_pages(spark, tables_dir), ["shop", "product_id", "page_row_id", "name", "brand", "price", "images"])
    records = materialize(
        cons.select("shop", "product_id", "name", "brand", "price", C.image_count("images").alias("num_images"))
    )
    write_jsonl(records, f"{out}/jsonl")
    write_csv(records, f"{out}/csv")
    return read_csv(spark, f"{out}/csv", EXPORT_RECORD_SCHEMA)


CATALOG_EXPORT_SQL = f"""
SELECT shop, product_id, name, brand, price, CAST(coalesce(len(images), 0) AS BIGINT) AS num_images
FROM ({CONSOLIDATED})
"""


def _catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.catalogue(_pages(spark, tables_dir))


def source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop: products, mean price, discount and rating over the consolidated catalogue."""
    return Q.source_summary(_catalogue(spark, tables_dir))


SOURCE_SUMMARY_SQL = f"""
SELECT shop, count(*) AS products,
       CAST(coalesce(trunc(avg(price)), 0) AS BIGINT) AS avg_price,
       coalesce(avg(discount_percent), 0)::DOUBLE AS avg_discount,
       coalesce(avg(rating_average), 0)::DOUBLE AS avg_rating
FROM ({CATALOGUE}) GROUP BY shop
"""


def top_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five brands with the most catalogue products."""
    return Q.top_brands(_catalogue(spark, tables_dir))


TOP_BRANDS_SQL = f"""
SELECT brand, count(*) AS products FROM ({CATALOGUE})
WHERE brand IS NOT NULL AND brand <> ''
GROUP BY brand ORDER BY products DESC, brand LIMIT 5
"""


def source_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop: total stock and total units sold."""
    return Q.source_totals(_catalogue(spark, tables_dir))


SOURCE_TOTALS_SQL = f"""
SELECT shop, CAST(coalesce(sum(stock_quantity), 0) AS BIGINT) AS total_stock,
       CAST(coalesce(sum(sold_count), 0) AS BIGINT) AS total_sold
FROM ({CATALOGUE}) GROUP BY shop
"""


def top_sellers(spark: SparkSession, tables_dir: str, shop: str = "shop_a") -> DataFrame:
    """The three best sellers of one shop."""
    return Q.top_sellers(_catalogue(spark, tables_dir), shop)


TOP_SELLERS_SQL = f"""
SELECT product_id, name, sold_count FROM ({CATALOGUE})
WHERE shop = 'shop_a' ORDER BY sold_count DESC NULLS LAST, product_id LIMIT 3
"""


def brand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand: products and mean price, most products first."""
    return Q.brand_summary(_catalogue(spark, tables_dir))


BRAND_SUMMARY_SQL = f"""
SELECT brand, count(*) AS products, avg(price)::DOUBLE AS avg_price FROM ({CATALOGUE})
GROUP BY brand ORDER BY products DESC, brand NULLS FIRST
"""


def deep_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products discounted by at least half, best sellers first."""
    return Q.deep_discounts(_catalogue(spark, tables_dir))


DEEP_DISCOUNTS_SQL = f"""
SELECT shop, product_id, name, price, discount_percent, sold_count FROM ({CATALOGUE})
WHERE discount_percent >= 50 ORDER BY sold_count DESC NULLS LAST, shop, product_id
"""


def dedupe_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per shop and cleaned name: the newest crawl wins."""
    return D.dedupe_latest(_pages(spark, tables_dir))


_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"

DEDUPE_LATEST_SQL = f"""
WITH r AS (
  SELECT shop, {cleaner('name')} AS name, page_row_id, {lenient('price')} AS price,
         coalesce({lenient('stock_quantity')}, 0) AS stock, coalesce({lenient('sold_count')}, 0) AS sold,
         CASE WHEN regexp_matches(replace(trim(scraped_at), ' ', 'T'), '{_ISO}')
              THEN epoch_us(TRY_CAST(replace(trim(scraped_at), ' ', 'T') AS TIMESTAMPTZ)) END AS ts
  FROM product_pages),
k AS (
  SELECT *, count(*) OVER (PARTITION BY shop, name) AS rows,
         row_number() OVER (PARTITION BY shop, name
                            ORDER BY ts DESC NULLS LAST, price, stock DESC, sold DESC, page_row_id) AS rn
  FROM r WHERE price IS NOT NULL)
SELECT shop, name, page_row_id, rows FROM k WHERE rn = 1
"""


def dedupe_with_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First landed row per shop and product id, with its crawl categories in first-seen order."""
    return D.dedupe_with_categories(_pages(spark, tables_dir))


DEDUPE_WITH_CATEGORIES_SQL = """
WITH c AS (
  SELECT shop, product_id, coalesce(crawl_category_name, crawl_category_key) AS category,
         min(page_row_id) AS first_seen
  FROM product_pages GROUP BY 1, 2, 3)
SELECT shop, product_id, min(first_seen) AS page_row_id,
       coalesce(list(category ORDER BY first_seen, category) FILTER (WHERE category IS NOT NULL), [])
         AS categories
FROM c GROUP BY shop, product_id
"""


def dedupe_richest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and product id the latest landed record that is not markedly shorter than the longest."""
    return D.dedupe_richest(_pages(spark, tables_dir))


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13-column clean catalogue from the consolidated export."""
    return C.clean_catalog(consolidated_export(_pages(spark, tables_dir)))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in and out of cleaning, drops per reason, repairs per kind and duplicates removed."""
    return C.cleaning_audit(consolidated_export(_pages(spark, tables_dir)))


def validate_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-cleaning checks over the flat product table."""
    return C.validate_clean(read_table(spark, tables_dir, "warehouse_products"))


VALIDATE_CLEAN_SQL = """
SELECT 'rows' AS metric, count(*)::BIGINT AS value FROM warehouse_products
UNION ALL SELECT 'negative_stock', count(*) FILTER (WHERE stock_quantity < 0) FROM warehouse_products
UNION ALL SELECT 'price_le_1', count(*) FILTER (WHERE price <= 1) FROM warehouse_products
UNION ALL SELECT 'services', count(*) FILTER (WHERE category_name IN
  ('Dịch Vụ Phòng Khám', 'Triệt Lông Diode Laser', 'Thư Giãn & Chăm Sóc')) FROM warehouse_products
UNION ALL SELECT 'price_above_market', count(*) FILTER (WHERE price > market_price) FROM warehouse_products
UNION ALL SELECT 'max_stock', coalesce(max(stock_quantity), 0) FROM warehouse_products
UNION ALL SELECT 'max_sold', coalesce(max(sold_count), 0) FROM warehouse_products
UNION ALL SELECT 'duplicate_keys', count(*) FROM
  (SELECT 1 FROM warehouse_products GROUP BY source_name, name HAVING count(*) > 1)
UNION ALL SELECT 'category:' || category_name, count(*) FROM warehouse_products GROUP BY category_name
"""


def field_coverage(pages: DataFrame) -> DataFrame:
    """Per feed and required field: rows, distinct ids, rows carrying the field and the floored percent."""
    flags = presence_flags(pages, REQUIRED_FIELDS)
    per_feed = pages.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product_id").alias("distinct_ids"),
        *[F.count_if(c).alias(n) for n, c in flags],
    )
    long = per_feed.unpivot(["feed", "rows", "distinct_ids"], [n for n, _ in flags], "field", "n")
    return long.select(
        "feed", "field", "rows", "distinct_ids", F.col("n").cast("bigint").alias("n"),
        F.floor(F.lit(100) * F.col("n") / F.col("rows")).cast("bigint").alias("pct"),
    )


def field_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of the fourteen required fields per feed."""
    return field_coverage(_pages(spark, tables_dir))


def _coverage_sql() -> str:
    scalars = {"name", "image", "product_id", "market_price", "price", "discount_percent", "rating_average",
               "sold_count", "category_path", "stock_quantity"}
    parts = []
    for f in REQUIRED_FIELDS:
        cond = f"count(*) FILTER (WHERE {f} IS NOT NULL)" if f in scalars else "0"
        parts.append(
            f"SELECT feed, '{f}' AS field, count(*) AS rows, count(DISTINCT product_id) AS distinct_ids, "
            f"CAST({cond} AS BIGINT) AS n, CAST(floor(100 * {cond} / count(*)) AS BIGINT) AS pct "
            f"FROM product_pages GROUP BY feed"
        )
    return "\nUNION ALL ".join(parts)


FIELD_COVERAGE_SQL = _coverage_sql()

LANDED_TABLES = [
    "product_pages", "product_variants", "product_details", "product_reviews", "product_comments",
    "api_captures", "warehouse_products", "category_tree",
]


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each landed table."""
    return lake.table_counts({t: read_table(spark, tables_dir, t) for t in LANDED_TABLES})


TABLE_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS total_rows FROM {t}" for t in LANDED_TABLES
)


def ingest(batch: DataFrame, store_path: str) -> int:
    """Append to the landed store the first row of each (shop, product_id) it does not hold yet.

    Returns the number of rows appended; a rerun over the same batch appends none.
    """
    return append_unseen(batch, store_path, f"batch-{uuid.uuid4().hex}")


INGEST_COLUMNS = ["page_row_id", "shop", "product_id", "feed", "fetched_at"]


def incremental_ingest(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Append the landed rows of unseen (shop, product_id) keys to the store and return its content."""
    store = store_path or run_dir(spark, "incremental_ingest") + "/store"
    batch = _pages(spark, tables_dir).select(*INGEST_COLUMNS)
    ingest(batch, store)
    return stored_rows(spark, store, batch.schema)


INCREMENTAL_INGEST_SQL = """
SELECT page_row_id, shop, product_id, feed, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY shop, product_id ORDER BY page_row_id) AS rn FROM product_pages)
WHERE rn = 1
"""


def jdbc_export(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Replace a database table with the consolidated catalogue, keyed on (shop, product_id); return it read back.

    Without a `url`, the table goes to a fresh in-memory embedded database that
    only this process sees.
    """
    target = url or f"jdbc:derby:memory:vitrine{uuid.uuid4().hex};create=true"
    cons = D.consolidate_feeds(_pages(spark, tables_dir), ["shop", "product_id", "page_row_id", "name"])
    export_table(cons, target, "CATALOGUE", D.KEY)
    return read_db_table(spark, target, "CATALOGUE", "page_row_id").select("shop", "product_id", "page_row_id", "name")


JDBC_EXPORT_SQL = f"SELECT shop, product_id, page_row_id, name FROM ({CONSOLIDATED})"


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and product: how its price moved across all crawls."""
    return Q.price_history(_pages(spark, tables_dir))


PRICE_HISTORY_SQL = f"""
WITH r AS (
  SELECT shop, product_id, page_row_id, {lenient('price')} AS price,
         coalesce(CASE WHEN regexp_matches(replace(trim(scraped_at), ' ', 'T'), '{_ISO}')
                       THEN TRY_CAST(replace(trim(scraped_at), ' ', 'T') AS TIMESTAMPTZ) END, fetched_at) AS t
  FROM product_pages)
SELECT shop, product_id, count(*) AS crawls, count(price) AS priced_crawls,
       arg_min(price, (t, page_row_id)) FILTER (WHERE price IS NOT NULL) AS first_price,
       arg_max(price, (t, page_row_id)) FILTER (WHERE price IS NOT NULL) AS last_price,
       min(price) AS min_price, max(price) AS max_price, count(DISTINCT price) AS distinct_prices
FROM r GROUP BY shop, product_id
"""


def review_star_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and month: reviews, mean star and reviews with images."""
    return Q.review_star_trend(read_table(spark, tables_dir, "product_reviews"))


REVIEW_STAR_TREND_SQL = f"""
WITH {UNIQUE_REVIEWS}
SELECT product_id, strftime(to_timestamp(created_at) AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS reviews,
       avg(CASE WHEN star BETWEEN 1 AND 5 THEN star END) AS avg_star,
       count(*) FILTER (WHERE has_image) AS with_image
FROM u GROUP BY 1, 2
"""


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of unchanged price, list price and stock state per shop and product."""
    return Q.product_history(_pages(spark, tables_dir))


PRODUCT_HISTORY_SQL = f"""
WITH r AS (
  SELECT shop, product_id, page_row_id, {lenient('price')} AS price, {lenient('market_price')} AS market_price,
         {lenient('stock_quantity')} > 0 AS in_stock,
         coalesce(CASE WHEN regexp_matches(replace(trim(scraped_at), ' ', 'T'), '{_ISO}')
                       THEN TRY_CAST(replace(trim(scraped_at), ' ', 'T') AS TIMESTAMPTZ) END, fetched_at) AS t
  FROM product_pages),
u AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY shop, product_id, t ORDER BY page_row_id DESC) = 1),
c AS (SELECT *, row_number() OVER w = 1 OR (price, market_price, in_stock) IS DISTINCT FROM
                (lag(price) OVER w, lag(market_price) OVER w, lag(in_stock) OVER w) AS changed
      FROM u WINDOW w AS (PARTITION BY shop, product_id ORDER BY t)),
p AS (SELECT *, sum(changed::INT) OVER (PARTITION BY shop, product_id ORDER BY t) AS period FROM c)
SELECT shop, product_id, min(t) AS valid_from,
       lead(min(t)) OVER (PARTITION BY shop, product_id ORDER BY min(t)) AS valid_to,
       any_value(price) AS price, any_value(market_price) AS market_price, any_value(in_stock) AS in_stock,
       count(*) AS crawls
FROM p GROUP BY shop, product_id, period
"""
