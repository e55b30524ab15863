"""What the next crawl still has to fetch: less has landed than the shop reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.payloads import SHOP_A


def crawl_gaps(
    tree: DataFrame, pages: DataFrame, details: DataFrame, reviews: DataFrame, comments: DataFrame, shop: str = SHOP_A
) -> DataFrame:
    """(kind, key, expected, landed, missing) for everything that is incomplete.

    Kinds: 'listing' (products of a leaf category), 'detail' (products without
    one), 'reviews' and 'comments' (against the totals of the newest detail).
    Fetching the same thing again changes nothing.
    """
    rows = pages.where((F.col("shop") == shop) & (F.col("product_id") != ""))
    leaves = tree.where((F.col("shop") == shop) & (F.col("level") == 2)).groupBy(F.col("node_key").alias("key"))
    listed = rows.groupBy(F.col("crawl_category_key").alias("key")).agg(F.count_distinct("product_id").alias("landed"))
    listing = leaves.agg(F.max("product_total").alias("expected")).join(listed, "key", "left").withColumn("kind", F.lit("listing"))

    newest = F.max(F.struct("fetched_at", F.col("rating_total").alias("total")))["total"]
    # Of details fetched at the same time the largest total of each kind counts.
    talked = F.max(F.struct("fetched_at", F.col("comment_total").alias("total")))["total"]
    totals = details.groupBy(F.col("product_id").alias("key")).agg(newest.alias("reviews"), talked.alias("comments"), F.lit(1).alias("detail"))

    def counted(landed: DataFrame, id_column: str, name: str) -> DataFrame:
        return landed.groupBy(F.col("product_id").alias("key")).agg(F.count_distinct(id_column).alias(name))

    products = (
        rows.select(F.col("product_id").alias("key"))
        .distinct()
        .join(totals, "key", "left")
        .join(counted(reviews, "review_id", "n_reviews"), "key", "left")
        .join(counted(comments, "comment_id", "n_comments"), "key", "left")
    )

    def kind(name: str, expected: Column, landed: str) -> Column:
        return F.struct(F.lit(name).alias("kind"), expected.cast("long").alias("expected"), F.col(landed).cast("long").alias("landed"))

    kinds = F.array(
        kind("detail", F.lit(1), "detail"), kind("reviews", F.col("reviews"), "n_reviews"), kind("comments", F.col("comments"), "n_comments")
    )
    per_product = products.select("key", F.inline(kinds))
    landed = F.coalesce("landed", F.lit(0)).cast("long")
    found = listing.unionByName(per_product).select("kind", "key", F.col("expected").cast("long").alias("expected"), landed.alias("landed"))
    return found.where("landed < expected").withColumn("missing", F.col("expected") - F.col("landed"))
