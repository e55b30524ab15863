"""Cleaning of the consolidated catalogue into the 13-column clean product table.

Steps, each a column expression or filter on the whole table:
harmonised category, price filter (missing, 0, 1, above list price; missing
list price imputed), service filter, repairs (brand, stock, sold), derived
discount, then one row per (shop, name).  `tag_rows` keeps every row with the
reason it would be dropped, so the audit counts the same rows the cleaner drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.categories import (
    SERVICE_CATEGORIES,
    UNKNOWN_BRAND,
    classify_folded,
    folded_text,
    with_category,
)
from vitrine.functions.numbers import lenient_number, round_binary_half_even
from vitrine.functions.text import cleaner_text, strip_ws
from vitrine.operators.dedupe import scraped_time

STOCK_SENTINEL = 99_999_999
UNKNOWN_TEXT = "Unknown"

CLEAN_COLUMNS = [
    "source",
    "name",
    "brand",
    "category",
    "num_images",
    "price",
    "market_price",
    "discount_amount",
    "discount_percent",
    "has_discount",
    "sold_count",
    "stock_quantity",
    "scraped_at",
]


def classify_product_type(pages: DataFrame) -> DataFrame:
    """Product group per landed row from its product type, else from its name."""
    rows = pages.select(
        "page_row_id",
        "shop",
        "product_type",
        "name",
        folded_text("product_type").alias("_type"),
        folded_text("name").alias("_name"),
    )
    group = F.coalesce(classify_folded("_type"), classify_folded("_name"))
    return rows.select("page_row_id", "shop", "product_type", "name", group.alias("product_group"))


def harmonize_category(pages: DataFrame, mapped_shop: str = "shop_a") -> DataFrame:
    """Shared category per landed row (see `with_category`)."""
    rows = pages.select("page_row_id", "shop", "category_path", "product_type", "crawl_category_name")
    return with_category(rows, mapped_shop=mapped_shop)


def price_reason(price, market):
    """First price rule a row breaks, or null."""
    p, m = F.col(price), F.col(market)
    return (
        F.when(p.isNull(), F.lit("missing_price"))
        .when(p == 0, F.lit("price_zero"))
        .when(p == 1, F.lit("price_one"))
        .when(m.isNotNull() & (p > m), F.lit("price_above_market"))
    )


def price_filter(pages: DataFrame) -> DataFrame:
    """Per landed row: lenient prices, the list price after imputation and the first broken rule."""
    rows = pages.select(
        "page_row_id",
        lenient_number("price").alias("price"),
        lenient_number("market_price").alias("market_price"),
    )
    return rows.select(
        "page_row_id",
        "price",
        F.coalesce("market_price", "price").alias("market_price_out"),
        price_reason("price", "market_price").alias("reject_reason"),
    )


def service_filter(pages: DataFrame, services=SERVICE_CATEGORIES) -> DataFrame:
    """Rows whose crawled category (trimmed) is not a clinic or spa service; null is kept."""
    name = strip_ws("crawl_category_name")
    return pages.where(name.isNull() | ~name.isin(list(services))).select("page_row_id", "crawl_category_name")


def repaired_brand(brand) -> F.Column:
    b = cleaner_text(brand)
    return F.when((b == "") | (b == UNKNOWN_TEXT), F.lit(UNKNOWN_BRAND)).otherwise(b)


def repaired_stock(stock) -> F.Column:
    s = F.coalesce(stock, F.lit(0))
    return F.when((s < 0) | (s >= STOCK_SENTINEL), F.lit(0)).otherwise(s).cast("bigint")


def repaired_sold(sold) -> F.Column:
    s = F.coalesce(sold, F.lit(0))
    return F.when(s < 0, F.lit(0)).otherwise(s).cast("bigint")


def image_count(images) -> F.Column:
    return F.when(F.col(images).isNull(), F.lit(0)).otherwise(F.size(images)).cast("bigint")


def repair_values(pages: DataFrame) -> DataFrame:
    """Brand, stock, sold count and image count as the cleaner repairs them."""
    return pages.select(
        "page_row_id",
        repaired_brand("brand").alias("brand"),
        repaired_stock(lenient_number("stock_quantity")).alias("stock_quantity"),
        repaired_sold(lenient_number("sold_count")).alias("sold_count"),
        image_count("images").alias("num_images"),
    )


def discount_columns(price: str = "price", market: str = "market_price") -> list[F.Column]:
    """Amount max(market - price, 0), percent of market to 2 decimals (0 when market is 0), 0/1 flag."""
    p, m = F.col(price), F.col(market)
    amount = F.greatest(m - p, F.lit(0)).cast("bigint")
    pct = F.when(m == 0, F.lit(0.0)).otherwise(
        round_binary_half_even(amount.cast("double") / m.cast("double") * 100, 2)
    )
    return [
        amount.alias("discount_amount"),
        pct.alias("discount_percent"),
        F.when(amount > 0, 1).otherwise(0).cast("int").alias("has_discount"),
    ]


def derive_discount(pages: DataFrame) -> DataFrame:
    """Discount amount, percent and flag from the lenient prices (rows with a price)."""
    rows = pages.select(
        "page_row_id",
        lenient_number("price").alias("price"),
        lenient_number("market_price").alias("m"),
    ).where(F.col("price").isNotNull())
    rows = rows.select("page_row_id", "price", F.coalesce("m", "price").alias("market_price"))
    return rows.select("page_row_id", "price", "market_price", *discount_columns())


def tag_rows(export: DataFrame, mapped_shop: str = "shop_a", services=SERVICE_CATEGORIES) -> DataFrame:
    """Every export row with its cleaned values and the reason it is dropped (null when kept).

    Input columns: shop, name, brand, category_path, product_type,
    crawl_category_name, price, market_price, stock_quantity, sold_count,
    num_images, scraped_at, page_row_id.
    """
    base = with_category(export, mapped_shop=mapped_shop).select(
        "page_row_id",
        cleaner_text("shop").alias("source"),
        cleaner_text("name").alias("name"),
        F.col("brand").alias("raw_brand"),
        "category",
        lenient_number("price").alias("price"),
        lenient_number("market_price").alias("raw_market"),
        lenient_number("stock_quantity").alias("raw_stock"),
        lenient_number("sold_count").alias("raw_sold"),
        F.col("num_images").alias("raw_images"),
        cleaner_text("scraped_at").alias("scraped_at"),
    )
    reason = F.coalesce(
        price_reason("price", "raw_market"),
        F.when(F.col("category").isin(list(services)), F.lit("service_spa")),
    )
    return base.select(
        "*",
        reason.alias("drop_reason"),
        F.coalesce("raw_market", "price").alias("market_price"),
        repaired_brand("raw_brand").alias("brand"),
        repaired_stock(F.col("raw_stock")).alias("stock_quantity"),
        repaired_sold(F.col("raw_sold")).alias("sold_count"),
        F.coalesce(F.col("raw_images").cast("bigint"), F.lit(0)).cast("bigint").alias("num_images"),
    )


def newest_first_order():
    """Ordering key of the dedupe: newest offset-aware crawl time, lower price, more stock, more sold, earliest row."""
    ts = F.unix_micros(scraped_time("scraped_at"))
    return F.struct(
        ts.isNull().alias("no_time"),
        (-F.coalesce(ts, F.lit(0))).alias("newest"),
        F.col("price"),
        (-F.col("stock_quantity")).alias("stock"),
        (-F.col("sold_count")).alias("sold"),
        F.col("page_row_id"),
    )


def clean_catalog(export: DataFrame, mapped_shop: str = "shop_a") -> DataFrame:
    """The 13-column clean catalogue: kept rows, repaired, one per (shop, name), sorted."""
    kept = tag_rows(export, mapped_shop).where(F.col("drop_reason").isNull())
    rows = kept.select(
        "source", "name", "brand", "category", "num_images", "price", "market_price",
        *discount_columns(), "sold_count", "stock_quantity", "scraped_at", "page_row_id",
    )
    best = rows.groupBy("source", "name").agg(
        F.min_by(F.struct(*[c for c in CLEAN_COLUMNS if c not in ("source", "name")]), newest_first_order()).alias(
            "_row"
        )
    )
    return best.select("source", "name", "_row.*").select(*CLEAN_COLUMNS).orderBy("source", "category", "name")


def cleaning_audit(export: DataFrame, mapped_shop: str = "shop_a") -> DataFrame:
    """(action, n): rows in and out, drops per reason, repairs per kind, duplicates removed.

    Repairs are counted on rows that survive the filters (before the dedupe),
    the list-price imputation on rows that pass the price checks.  One pass:
    every count is first taken per (shop, name) key, which also gives the
    duplicates, then summed; the per-key step pre-aggregates on the map side.
    """
    tagged = tag_rows(export, mapped_shop)
    kept = F.col("drop_reason").isNull()
    passes_price = F.col("price").isNotNull() & ~F.col("price").isin(0, 1)
    cleaned_brand = cleaner_text("raw_brand")
    stock = F.coalesce("raw_stock", F.lit(0))
    per_row = {
        **{
            f"dropped_{r}": F.col("drop_reason") == r
            for r in ("missing_price", "price_zero", "price_one", "price_above_market", "service_spa")
        },
        "market_price_imputed_from_price": passes_price & F.col("raw_market").isNull(),
        "brand_unknown_to_khong_ro": kept & ((cleaned_brand == "") | (cleaned_brand == UNKNOWN_TEXT)),
        "stock_negative_to_zero": kept & (stock < 0),
        "stock_sentinel_to_zero": kept & (stock >= STOCK_SENTINEL),
        "sold_count_negative_to_zero": kept & (F.coalesce("raw_sold", F.lit(0)) < 0),
    }
    per_key = tagged.groupBy("source", "name").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(kept).alias("_kept"),
        *[F.count_if(cond).alias(name) for name, cond in per_row.items()],
    )
    totals = per_key.agg(
        F.sum("input_rows").alias("input_rows"),
        *[F.sum(name).alias(name) for name in per_row],
        F.count_if(F.col("_kept") > 1).alias("duplicate_keys_resolved"),
        F.sum(F.greatest(F.col("_kept") - 1, F.lit(0))).alias("duplicate_rows_removed"),
        F.count_if(F.col("_kept") > 0).alias("output_rows"),
    )
    return _long_form(totals.na.fill(0), "action", "n")


def _long_form(one_row: DataFrame, name: str, value: str) -> DataFrame:
    """A one-row aggregate as (name, value) rows."""
    cols = one_row.columns
    typed = one_row.select(*[F.col(c).cast("bigint").alias(c) for c in cols])
    return typed.unpivot([], cols, name, value)


def validate_clean(clean: DataFrame, services=SERVICE_CATEGORIES) -> DataFrame:
    """(metric, value) post-conditions of a clean catalogue, plus a row count per category."""
    metrics = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("stock_quantity") < 0).alias("negative_stock"),
        F.count_if(F.col("price") <= 1).alias("price_le_1"),
        F.count_if(F.col("category_name").isin(list(services))).alias("services"),
        F.count_if(F.col("price") > F.col("market_price")).alias("price_above_market"),
        F.coalesce(F.max("stock_quantity"), F.lit(0)).cast("bigint").alias("max_stock"),
        F.coalesce(F.max("sold_count"), F.lit(0)).cast("bigint").alias("max_sold"),
    )
    base = _long_form(metrics, "metric", "value")
    dup = (
        clean.groupBy("source_name", "name")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).cast("bigint").alias("value"))
        .select(F.lit("duplicate_keys").alias("metric"), "value")
    )
    cats = clean.groupBy("category_name").agg(F.count(F.lit(1)).alias("value")).select(
        F.concat(F.lit("category:"), F.col("category_name")).alias("metric"), "value"
    )
    return base.unionByName(dup).unionByName(cats)


def staging_defaults(flat: DataFrame) -> DataFrame:
    """Staging defaults before the warehouse load.

    Null text becomes 'Unknown', then all text is trimmed; null numbers become
    0; rows left without a source, category or brand are dropped.
    """
    text = ["name", "source_name", "category_name", "brand_name", "scraped_at"]
    numbers = [
        "num_images", "price", "market_price", "discount_amount", "discount_percent",
        "has_discount", "sold_count", "stock_quantity",
    ]
    cols = [F.col("id")] if "id" in flat.columns else []
    for c in flat.columns:
        if c in text:
            cols.append(strip_ws(F.coalesce(F.col(c), F.lit(UNKNOWN_TEXT))).alias(c))
        elif c in numbers:
            cols.append(F.coalesce(F.col(c), F.lit(0).cast(flat.schema[c].dataType)).alias(c))
    staged = flat.select(*cols)
    return staged.where(
        (F.col("source_name") != "") & (F.col("category_name") != "") & (F.col("brand_name") != "")
    )


def select_shops(flat: DataFrame, shops=("shop_a", "shop_b")) -> DataFrame:
    """Rows of the compared shops, matched on the trimmed lower-cased name, with an exact-match flag."""
    matched = F.lower(strip_ws("source_name"))
    return flat.where(matched.isin(list(shops))).select(
        "id",
        "source_name",
        matched.alias("shop"),
        (F.col("source_name") == matched).alias("exact"),
    )
