"""Report jobs over the flat product table, each with the SQL that states its result.

Each job reads `warehouse_products` (the flat product table) from a tables
folder, computes one report, writes it where the report's readers expect it
and returns the report.  The result is checkpointed once so the write and the
returned DataFrame share one computation.

The `*_SQL` constants state the same results in plain SQL over a view named
`warehouse_products`; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import reports as R
from vitrine.plans.sql_text import strip as _strip
from vitrine.session import materialize, read_table, run_dir
from vitrine.sources.text_files import write_report

FLAT_TABLE = "warehouse_products"


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLAT_TABLE)


def _publish(
    spark: SparkSession,
    name: str,
    report: DataFrame,
    out_dir: str | None,
    header: bool,
    sep: str = ",",
    partition_by: str | None = None,
) -> DataFrame:
    result = materialize(report)
    write_report(result, out_dir or run_dir(spark, name), header=header, sep=sep, partition_by=partition_by)
    return result


def oos_rate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Out-of-stock rate per category, written as comma text with a header."""
    return _publish(spark, "oos_rate", R.oos_rate(_flat(spark, tables_dir)), out_dir, header=True)


OOS_RATE_SQL = """
SELECT category_name,
       count(*) AS total_products,
       count(*) FILTER (WHERE stock_quantity = 0) AS total_oos,
       floor(100.0::DOUBLE * count(*) FILTER (WHERE stock_quantity = 0) / count(*) * 100 + 0.5) / 100
         AS oos_rate_percent
FROM warehouse_products
WHERE stock_quantity IS NOT NULL
GROUP BY category_name
"""


def price_elasticity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Units sold per price band in band order, written as comma text with a header."""
    return _publish(
        spark, "price_elasticity", R.price_elasticity(_flat(spark, tables_dir)), out_dir, header=True
    )


PRICE_ELASTICITY_SQL = """
WITH b AS (
  SELECT CASE WHEN price < 100000 THEN 1 WHEN price <= 300000 THEN 2 WHEN price <= 500000 THEN 3
              WHEN price <= 1000000 THEN 4 ELSE 5 END AS band, sold_count
  FROM warehouse_products WHERE price IS NOT NULL AND sold_count IS NOT NULL)
SELECT ['<100k', '100k-300k', '300k-500k', '500k-1M', '>1M'][band] AS price_bucket,
       CAST(sum(sold_count) AS BIGINT) AS total_sold_volume
FROM b GROUP BY band ORDER BY band
"""


def category_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Products per trimmed category name, written as comma text."""
    return _publish(spark, "category_count", R.category_count(_flat(spark, tables_dir)), out_dir, header=False)


CATEGORY_COUNT_SQL = f"""
SELECT {_strip('category_name')} AS category_name, count(*) AS total_products
FROM warehouse_products
WHERE {_strip('category_name')} <> ''
GROUP BY 1
"""


def category_price(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean selling and list price per category, written as comma text."""
    return _publish(spark, "category_price", R.category_price(_flat(spark, tables_dir)), out_dir, header=False)


CATEGORY_PRICE_SQL = f"""
SELECT {_strip('category_name')} AS category_name,
       floor(avg(price) * 100 + 0.5) / 100 AS avg_price,
       floor(avg(market_price) * 100 + 0.5) / 100 AS avg_market_price
FROM warehouse_products
WHERE price IS NOT NULL AND market_price IS NOT NULL
GROUP BY 1
"""


def brand_price_compare(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Brands sold by both shops with each shop's mean price, written as comma text."""
    return _publish(
        spark, "brand_price_compare", R.brand_price_compare(_flat(spark, tables_dir)), out_dir, header=False
    )


BRAND_PRICE_COMPARE_SQL = f"""
WITH r AS (
  SELECT lower({_strip('source_name')}) AS shop, {_strip('brand_name')} AS brand_name, price, sold_count
  FROM warehouse_products)
SELECT brand_name,
       floor(avg(price) FILTER (WHERE shop = 'shop_a') * 100 + 0.5) / 100 AS avg_price_shop_a,
       floor(avg(price) FILTER (WHERE shop = 'shop_b') * 100 + 0.5) / 100 AS avg_price_shop_b,
       CAST(sum(sold_count) AS BIGINT) AS total_sold
FROM r
WHERE shop IN ('shop_a', 'shop_b') AND brand_name <> '' AND lower(brand_name) <> 'no brand'
  AND price IS NOT NULL AND sold_count IS NOT NULL
GROUP BY brand_name
HAVING count(*) FILTER (WHERE shop = 'shop_a') > 0 AND count(*) FILTER (WHERE shop = 'shop_b') > 0
"""


def price_gap(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean list-minus-selling price per shop and category, written as comma text without header."""
    return _publish(spark, "price_gap", R.price_gap(_flat(spark, tables_dir)), out_dir, header=False)


PRICE_GAP_SQL = """
SELECT source_name, category_name,
       CAST(floor(avg(CASE WHEN price IS NOT NULL AND market_price IS NOT NULL
                           THEN market_price - price END) + 0.5) AS BIGINT) AS avg_price_gap
FROM warehouse_products
WHERE source_name IN ('shop_a', 'shop_b')
GROUP BY source_name, category_name
ORDER BY source_name, avg_price_gap DESC NULLS LAST, category_name
"""


def discount_bucket(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Products and mean units sold per shop and discount band, comma text without header."""
    return _publish(spark, "discount_bucket", R.discount_bucket(_flat(spark, tables_dir)), out_dir, header=False)


DISCOUNT_BUCKET_SQL = """
SELECT source_name,
       CASE WHEN discount_percent IS NULL THEN NULL
            WHEN discount_percent <= 10 THEN '00-10%' WHEN discount_percent <= 20 THEN '11-20%'
            WHEN discount_percent <= 30 THEN '21-30%' WHEN discount_percent <= 50 THEN '31-50%'
            ELSE 'tren-50%' END AS discount_bucket,
       CAST(floor(avg(sold_count) + 0.5) AS BIGINT) AS avg_sold_count,
       count(*) AS num_products
FROM warehouse_products
WHERE source_name IN ('shop_a', 'shop_b')
GROUP BY 1, 2
ORDER BY 1, 2 NULLS FIRST
"""


def category_scale(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Products and units sold per shop and category, comma text without header."""
    return _publish(spark, "category_scale", R.category_scale(_flat(spark, tables_dir)), out_dir, header=False)


CATEGORY_SCALE_SQL = """
SELECT source_name, category_name, count(*) AS total_products, CAST(sum(sold_count) AS BIGINT) AS total_sold
FROM warehouse_products
WHERE source_name IN ('shop_a', 'shop_b')
GROUP BY 1, 2
ORDER BY 1, total_sold DESC NULLS LAST, 2
"""


def price_range(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lowest, highest and mean positive price per shop and category, comma text without header."""
    return _publish(spark, "price_range", R.price_range(_flat(spark, tables_dir)), out_dir, header=False)


PRICE_RANGE_SQL = """
SELECT source_name, category_name,
       CAST(trunc(min(price)) AS BIGINT) AS min_price,
       CAST(trunc(max(price)) AS BIGINT) AS max_price,
       CAST(floor(avg(price) + 0.5) AS BIGINT) AS avg_price
FROM warehouse_products
WHERE source_name IN ('shop_a', 'shop_b') AND price > 0
GROUP BY 1, 2
ORDER BY 1, max_price DESC, 2
"""


def category_winner(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Best-selling brand per category, written as tab text."""
    return _publish(
        spark, "category_winner", R.category_winner(_flat(spark, tables_dir)), out_dir, header=False, sep="\t"
    )


CATEGORY_WINNER_SQL = """
WITH t AS (
  SELECT category_name, brand_name, CAST(coalesce(sum(sold_count), 0) AS BIGINT) AS total
  FROM warehouse_products GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY total DESC, brand_name COLLATE "binary") AS rn
  FROM t)
SELECT category_name AS category, brand_name AS winning_brand, total AS max_sold FROM r WHERE rn = 1
"""


def image_impact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean units sold per price band and image count, written as tab text."""
    return _publish(
        spark, "image_impact", R.image_impact(_flat(spark, tables_dir)), out_dir, header=False, sep="\t"
    )


IMAGE_IMPACT_SQL = """
SELECT CASE WHEN price < 100000 THEN '<100k' WHEN price <= 300000 THEN '100k-300k'
            WHEN price <= 500000 THEN '300k-500k' WHEN price <= 1000000 THEN '500k-1M' ELSE '>1M' END AS price_tier,
       num_images, avg(sold_count) AS avg_sold_count
FROM warehouse_products
WHERE price IS NOT NULL AND sold_count IS NOT NULL
GROUP BY 1, 2
"""


def bcg_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sold-versus-discount quadrant per product, tab text in one folder per quadrant."""
    return _publish(
        spark,
        "bcg_matrix",
        R.bcg_matrix(_flat(spark, tables_dir)),
        out_dir,
        header=False,
        sep="\t",
        partition_by="bcg_group",
    )


BCG_MATRIX_SQL = """
WITH r AS (SELECT * FROM warehouse_products WHERE sold_count IS NOT NULL AND discount_percent IS NOT NULL),
m AS (SELECT avg(sold_count) AS s, avg(discount_percent) AS d FROM r)
SELECT id,
       CASE WHEN sold_count >= m.s AND discount_percent < m.d THEN 'star'
            WHEN sold_count >= m.s THEN 'cash_cow'
            WHEN discount_percent < m.d THEN 'question_mark'
            ELSE 'dog' END AS bcg_group,
       brand_name AS brand, name AS product_name, sold_count, discount_percent
FROM r, m
"""


def top_out_of_stock(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten best sellers that are out of stock, written as tab text."""
    return _publish(
        spark, "top_out_of_stock", R.top_out_of_stock(_flat(spark, tables_dir)), out_dir, header=False, sep="\t"
    )


TOP_OUT_OF_STOCK_SQL = """
SELECT id, category_name AS category, brand_name AS brand, name AS product_name, sold_count
FROM warehouse_products
WHERE stock_quantity = 0 AND sold_count IS NOT NULL
ORDER BY sold_count DESC, id
LIMIT 10
"""


def inventory_capital(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stock units and capital per category and brand, written as tab text."""
    return _publish(
        spark, "inventory_capital", R.inventory_capital(_flat(spark, tables_dir)), out_dir, header=False, sep="\t"
    )


INVENTORY_CAPITAL_SQL = """
SELECT category_name AS category, brand_name AS brand,
       CAST(coalesce(sum(stock_quantity), 0) AS BIGINT) AS total_stock,
       coalesce(sum(price * stock_quantity), 0.0)::DOUBLE AS total_capital
FROM warehouse_products
GROUP BY 1, 2
"""


def brand_revenue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Revenue and mean discount per brand, written as tab text."""
    return _publish(
        spark, "brand_revenue", R.brand_revenue(_flat(spark, tables_dir)), out_dir, header=False, sep="\t"
    )


BRAND_REVENUE_SQL = """
SELECT brand_name AS brand,
       coalesce(sum(price * sold_count), 0.0)::DOUBLE AS total_revenue,
       avg(discount_percent) AS avg_discount_percent
FROM warehouse_products
GROUP BY 1
"""


def oos_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-stock rate per category with the dashboard's alert flag."""
    return R.oos_alerts(_flat(spark, tables_dir))


OOS_ALERTS_SQL = f"""
WITH o AS ({OOS_RATE_SQL})
SELECT category_name, oos_rate_percent, oos_rate_percent > 20 AS alert FROM o
"""


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of all products, for the dashboard's pie chart."""
    return R.category_share(_flat(spark, tables_dir))


CATEGORY_SHARE_SQL = f"""
WITH c AS ({CATEGORY_COUNT_SQL})
SELECT category_name, total_products,
       floor(100.0::DOUBLE * total_products / sum(total_products) OVER () * 10 + 0.5) / 10 AS share_percent
FROM c
"""


def top_shared_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen shared brands with most units sold."""
    return R.top_shared_brands(_flat(spark, tables_dir))


TOP_SHARED_BRANDS_SQL = f"""
WITH b AS ({BRAND_PRICE_COMPARE_SQL})
SELECT * FROM b ORDER BY total_sold DESC, brand_name LIMIT 15
"""


def cross_shop_category_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both shops side by side per category."""
    return R.cross_shop_category_compare(_flat(spark, tables_dir))


CROSS_SHOP_CATEGORY_COMPARE_SQL = """
SELECT category_name,
  count(*) FILTER (WHERE source_name = 'shop_a') AS products_shop_a,
  count(*) FILTER (WHERE source_name = 'shop_b') AS products_shop_b,
  floor(avg(price) FILTER (WHERE source_name = 'shop_a') * 100 + 0.5) / 100 AS avg_price_shop_a,
  floor(avg(price) FILTER (WHERE source_name = 'shop_b') * 100 + 0.5) / 100 AS avg_price_shop_b,
  floor(100.0::DOUBLE * count(*) FILTER (WHERE source_name = 'shop_a' AND stock_quantity = 0)
        / nullif(count(*) FILTER (WHERE source_name = 'shop_a' AND stock_quantity IS NOT NULL), 0) * 100 + 0.5)
        / 100 AS oos_rate_shop_a,
  floor(100.0::DOUBLE * count(*) FILTER (WHERE source_name = 'shop_b' AND stock_quantity = 0)
        / nullif(count(*) FILTER (WHERE source_name = 'shop_b' AND stock_quantity IS NOT NULL), 0) * 100 + 0.5)
        / 100 AS oos_rate_shop_b
FROM warehouse_products
WHERE source_name IN ('shop_a', 'shop_b')
GROUP BY category_name
"""


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile price per category."""
    return R.approx_price_quantiles(_flat(spark, tables_dir))


def shop_price_index(spark: SparkSession, tables_dir: str, shop: str = "shop_a", base: str = "shop_b") -> DataFrame:
    """Price level of one shop against the other per shared category, weighted by units sold."""
    return R.shop_price_index(_flat(spark, tables_dir), shop, base)
