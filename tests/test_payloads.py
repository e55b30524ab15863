"""Payload mapping, normalisation and cleaning-step jobs, checked against SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from vitrine.plans import payload_jobs as J

CASES = [
    ("normalize_text", J.normalize_text, J.NORMALIZE_TEXT_SQL),
    ("normalize_numbers", J.normalize_numbers, J.NORMALIZE_NUMBERS_SQL),
    ("normalize_urls", J.normalize_urls, J.NORMALIZE_URLS_SQL),
    ("offer_discount", J.offer_discount_job, J.OFFER_DISCOUNT_SQL),
    ("search_keys", J.search_keys, J.SEARCH_KEYS_SQL),
    ("map_listing", J.map_listing, J.MAP_LISTING_SQL),
    ("enrich_detail", J.enrich_detail, J.ENRICH_DETAIL_SQL),
    ("enrich_reviews", J.enrich_reviews, J.ENRICH_REVIEWS_SQL),
    ("enrich_comments", J.enrich_comments, J.ENRICH_COMMENTS_SQL),
    ("map_storefront", J.map_storefront, J.MAP_STOREFRONT_SQL),
    ("variant_rollup", J.variant_rollup, J.VARIANT_ROLLUP_SQL),
    ("category_dim", J.category_dim, J.CATEGORY_DIM_SQL),
    ("collection_dim", J.collection_dim, J.COLLECTION_DIM_SQL),
    ("page_manifest", J.page_manifest, J.PAGE_MANIFEST_SQL),
    ("availability_flags", J.availability_flags, J.AVAILABILITY_FLAGS_SQL),
    ("flatten_catalog", J.flatten_catalog, J.FLATTEN_CATALOG_SQL),
    ("price_filter", J.price_filter, J.PRICE_FILTER_SQL),
    ("service_filter", J.service_filter, J.SERVICE_FILTER_SQL),
    ("repair_values", J.repair_values, J.REPAIR_VALUES_SQL),
    ("staging_defaults", J.staging_defaults, J.STAGING_DEFAULTS_SQL),
    ("select_shops", J.select_shops, J.SELECT_SHOPS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES)
def test_job_matches_sql(spark, scale, name, job, sql):
    tables = f"{data_root()}/{scale}"
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_derive_discount_matches_python_rounding(spark, scale):
    from tests.oracle import duck

    tables = f"{data_root()}/{scale}"
    want = {}
    for _, r in duck(tables, J.DERIVE_DISCOUNT_PRICES_SQL).iterrows():
        p, m = int(r["price"]), int(r["market_price"])
        amount = max(m - p, 0)
        pct = round(amount / m * 100, 2) if m else 0.0
        want[int(r["page_row_id"])] = (p, m, amount, pct, 1 if amount > 0 else 0)
    got = {r[0]: tuple(r)[1:] for r in J.derive_discount(spark, tables).collect()}
    assert got == want


def test_differing_copies_of_a_review_are_merged(spark):
    from vitrine.operators.payloads import distinct_reviews

    # Copies made up for the test: the undated one and the later one lose, ties take the largest value.
    rows = [
        ("p", 1, None, 5, "zz", None), ("p", 1, 20, 5, "z", True), ("p", 1, 10, 2, "b", None), ("p", 1, 10, 3, "a", False),
        ("p", 1, 10, None, None, None), ("p", 2, None, 4, "only", None),
    ]
    reviews = spark.createDataFrame(rows, "product_id string, review_id long, created_at long, star int, content string, has_image boolean")
    got = [tuple(r) for r in distinct_reviews(reviews).orderBy("review_id").collect()]
    assert got == [("p", 1, 10, 3, "b", True), ("p", 2, None, 4, "only", None)]


def test_keys_do_not_depend_on_the_form_of_hangul(spark):
    import unicodedata

    from vitrine.functions.text import fold, slug

    names = ["Kem 한국 각 Ấm", "라네즈 LIP"]
    rows = spark.createDataFrame([(n,) for n in names] + [(unicodedata.normalize("NFD", n),) for n in names], "name string")
    got = [tuple(r) for r in rows.select(fold("name"), slug("name")).collect()]
    assert got[:2] == got[2:]
    assert got[1][0] == unicodedata.normalize("NFD", "라네즈 lip")


def test_listing_pages_stop_at_the_product_cap(spark):
    from vitrine.operators.payloads import page_manifest

    tree = spark.createDataFrame([("shop_a", "c1", 2, 500), ("shop_a", "c2", 2, 30), ("shop_a", "c3", 2, None)], "shop string, node_key string, level int, product_total long")
    got = page_manifest(tree, max_products=81).groupBy("node_key").count().collect()
    assert {r.node_key: r["count"] for r in got} == {"c1": 3, "c2": 1, "c3": 1}
