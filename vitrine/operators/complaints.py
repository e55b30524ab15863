"""Words that mark the bad reviews of each brand."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from vitrine.functions.text import fold, scraper_text
from vitrine.operators.dedupe import consolidate_feeds
from vitrine.operators.payloads import SHOP_A, distinct_reviews
from vitrine.session import stored


def review_words(content: str | None) -> list[str]:
    """Distinct runs of letters, combining marks and digits, in lower case and composed form."""
    composed = unicodedata.normalize("NFC", (content or "").lower())
    kept = "".join(ch if ch.isalpha() or ch.isdecimal() or unicodedata.category(ch)[0] == "M" else " " for ch in composed)
    return sorted(set(kept.split()))


@F.pandas_udf(ArrayType(StringType()))
def _words(content: pd.Series) -> pd.Series:
    return content.map(review_words)


def complaint_words(reviews: DataFrame, pages: DataFrame, worst_star: int = 2) -> DataFrame:
    """Per brand and word of its bad reviews (up to `worst_star` stars): how much oftener bad reviews have it.

    lift is the share of bad reviews among those with the word over the share among
    all of the brand's reviews; a word in every review has lift 1.  Brands are
    compared without case and accents, '' stands for none.
    """
    kept = consolidate_feeds(pages.where(F.col("shop") == SHOP_A), ["shop", "product_id", "page_row_id", "brand"])
    brands = kept.select("product_id", F.coalesce(fold(scraper_text("brand", max_len=None)), F.lit("")).alias("brand"))
    # Stored, so the join has exchanges of its own and Spark can split a hot product's reviews.
    unique = stored(distinct_reviews(reviews).where(F.col("star").between(1, 5)).select("product_id", "star", "content"), "merged-reviews")
    judged = unique.join(brands, "product_id", "left").select(
        F.coalesce("brand", F.lit("")).alias("brand"), (F.col("star") <= worst_star).cast("long").alias("bad"), "content"
    )
    judged = stored(judged, "judged-reviews")
    totals = judged.groupBy("brand").agg(F.sum("bad").alias("all_bad"), F.count(F.lit(1)).alias("all"))
    words = judged.select("brand", "bad", F.explode(_words("content")).alias("word"))
    counts = words.groupBy("brand", "word").agg(F.sum("bad").alias("bad_reviews"), F.count(F.lit(1)).alias("reviews"))
    lift = (F.col("bad_reviews") / F.col("all_bad")) / (F.col("reviews") / F.col("all"))
    return counts.where("bad_reviews > 0").join(totals, "brand").select("brand", "word", "bad_reviews", "reviews", lift.alias("lift"))
