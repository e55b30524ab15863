"""SQL fragments that state the project's column rules in plain SQL (DuckDB dialect).

They are used to write the statements that check the jobs; the jobs
themselves use the DataFrame functions in `vitrine.functions`.
"""

from __future__ import annotations

# Unicode white-space characters, as a character class for SQL engines whose \s is ASCII only.
WS = r"[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip(expr: str) -> str:
    """Remove surrounding white space."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def collapse(expr: str) -> str:
    """Collapse white-space runs to one space and trim."""
    return f"trim(regexp_replace({expr}, '{WS}+', ' ', 'g'))"


def cleaner(expr: str) -> str:
    return collapse(f"coalesce({expr}, '')")


def scraper(expr: str, max_len: int = 120) -> str:
    t = collapse(expr)
    cut = f"CASE WHEN length({t}) > {max_len} THEN rtrim(substr({t}, 1, {max_len}), ' ') || '…' ELSE {t} END"
    return f"nullif({cut}, '')"


def digits(expr: str) -> str:
    kept = f"regexp_replace({expr}, '[^0-9]', '', 'g')"
    return f"TRY_CAST(nullif({kept}, '') AS BIGINT)"


def lenient(expr: str) -> str:
    t = collapse(expr)
    nc = f"replace({t}, ',', '')"
    return (
        f"(CASE WHEN {expr} IS NULL OR lower({t}) IN ('', 'nan', 'none') THEN NULL "
        f"WHEN regexp_full_match({nc}, '{DECIMAL}') THEN TRY_CAST(trunc(TRY_CAST({nc} AS DOUBLE)) AS BIGINT) "
        f"ELSE TRY_CAST(regexp_replace({t}, '[^0-9-]', '', 'g') AS BIGINT) END)"
    )


def folded(expr: str) -> str:
    """Lower case without accents."""
    return f"replace(strip_accents(lower(coalesce({expr}, ''))), 'đ', 'd')"


def feed_rank(expr: str = "feed") -> str:
    return f"(CASE {expr} WHEN 'a_deep' THEN 0 WHEN 'a_listing' THEN 1 WHEN 'b_store' THEN 2 ELSE 3 END)"


CONSOLIDATED = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY shop, product_id ORDER BY {feed_rank()}, page_row_id) AS _rn
  FROM product_pages) WHERE _rn = 1
"""

CATALOGUE = f"""
SELECT shop, product_id, page_row_id, feed, name, brand,
       {lenient('price')} AS price, {lenient('discount_percent')} AS discount_percent,
       {lenient('stock_quantity')} AS stock_quantity, {lenient('sold_count')} AS sold_count, rating_average
FROM ({CONSOLIDATED})
"""


#: One row per review: u has the merged copies of repeated fetches.
UNIQUE_REVIEWS = """f AS (
  SELECT *, created_at IS NOT DISTINCT FROM min(created_at) OVER (PARTITION BY product_id, review_id) AS earliest
  FROM product_reviews),
u AS (
  SELECT product_id, review_id, min(created_at) AS created_at, max(star) FILTER (WHERE earliest) AS star,
         max(content) FILTER (WHERE earliest) AS content, bool_or(has_image) AS has_image
  FROM f GROUP BY ALL)"""

_OFFSET_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"
#: When a row was crawled: its own time if that has an offset, else the landing time.
CRAWL_TIME = f"""coalesce(CASE WHEN regexp_matches(replace(trim(scraped_at), ' ', 'T'), '{_OFFSET_TIME}')
                              THEN TRY_CAST(replace(trim(scraped_at), ' ', 'T') AS TIMESTAMPTZ) END, fetched_at)"""
