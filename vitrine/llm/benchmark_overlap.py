"""Benchmark items contained in documents, in DataFrame operations only.

A short item in a long document has next to no Jaccard similarity with it, so
the search is by containment: items are partitioned by size, and each keeps as
many of its smallest shingle hashes as its partition needs for any document that
holds the wanted share of the item to hold one of them.  Documents with such a
hash are candidates; their full shingle sets decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.rows import row_keys, without_rows
from vitrine.session import stored


def with_word_hashes(rows: DataFrame) -> DataFrame:
    """The rows with `_hashed` in place of text: a 64-bit hash of each word.

    Letters, digits and marks make words, case does not count.
    """
    found = F.filter(F.split(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), r"[^\p{L}\p{N}\p{M}]+"), lambda w: w != "")
    return rows.withColumn("_hashed", F.transform(found, lambda w: F.xxhash64(w))).drop("text")


def with_shingles(rows: DataFrame, *sizes: int) -> DataFrame:
    """The rows with `hashes` in place of text: distinct 64-bit hashes of all runs of as many words as one of the sizes."""

    def runs(words: int) -> Column:
        run = F.transform("_hashed", lambda h, i: F.xxhash64(h, *(F.get("_hashed", i + k) for k in range(1, words))))
        return F.slice(run, F.lit(1), F.greatest(F.size("_hashed") - (words - 1), F.lit(0)))

    # Word hashes are a column of their own, because every shingle reads several of its entries.
    return with_word_hashes(rows).withColumn("hashes", F.array_distinct(F.concat(*map(runs, sizes)))).drop("_hashed")


def item_minima(items: DataFrame, share: float) -> DataFrame:
    """(hash, item_id, n_item) of the smallest hashes of every item of (item_id, hashes).

    Sizes are partitioned at powers of two.  A document may lack the part
    1 - share of an item, so one more hash than the largest item of a partition
    may lack is sure to meet every document that has to be found.
    """
    n = F.size("hashes")
    largest = F.pow(F.lit(2), F.ceil(F.log2(n)))
    kept = (F.floor(largest * (1 - share) + 1e-9) + 1).cast("int")
    return items.where(n > 0).select(
        F.explode(F.slice(F.array_sort("hashes"), F.lit(1), kept)).alias("hash"), "item_id", n.alias("n_item")
    )


def _exploded(rows: DataFrame, *sizes: int) -> DataFrame:
    """One row per distinct shingle of a text.

    The outer form, because Spark derives a filter on the array's size from the
    plain one, pushes it below the projections and computes the array again.
    """
    return with_shingles(rows, *sizes).select("doc_id", "_id", "_text_hash", F.explode_outer("hashes").alias("hash"))


def _matches(docs: DataFrame, benchmark: DataFrame, words: int, share: float) -> DataFrame:
    items = stored(with_shingles(benchmark.select(F.col("item_id").cast("long"), "text"), words).distinct(), "items")
    rows = docs.select(*row_keys(docs), "doc_id", F.col("text").cast("string"))
    probes = _exploded(rows, words)
    candidates = stored(
        probes.join(item_minima(items, share), "hash").select("_id", "_text_hash").distinct(), "overlap-candidates"
    )
    whole = items.select("item_id", F.size("hashes").alias("n_item"), F.explode("hashes").alias("hash"))
    whole_texts = rows.join(candidates, ["_id", "_text_hash"], "left_semi").dropDuplicates(["_id", "_text_hash"])
    full = _exploded(whole_texts, words)
    return (
        full.join(whole, "hash")
        .groupBy("_id", "_text_hash", "doc_id", "item_id", "n_item")
        .agg(F.count(F.lit(1)).alias("n_found"))
        .where(F.col("n_found") >= share * F.col("n_item"))
    )


def _short_matches(docs: DataFrame, benchmark: DataFrame, words: int) -> DataFrame | None:
    """Matches of items of fewer than `words` words, each a single shingle of its own length; None without such items."""
    n = F.size("_hashed")
    items = with_word_hashes(benchmark.select(F.col("item_id").cast("long"), "text")).where((n > 0) & (n < words))
    # The hash passes over the nulls behind the last word.
    whole = F.xxhash64(*(F.get("_hashed", F.lit(k)) for k in range(words - 1)))
    items = stored(items.select("item_id", n.alias("n_words"), whole.alias("hash")).distinct(), "short-items")
    sizes = sorted(r.n_words for r in items.select("n_words").distinct().collect())
    if not sizes:
        return None
    rows = docs.select(*row_keys(docs), "doc_id", F.col("text").cast("string"))
    found = _exploded(rows, *sizes).join(items, "hash").select("_id", "_text_hash", "doc_id", "item_id").distinct()
    return found.withColumns({"n_item": F.lit(1), "n_found": F.lit(1).cast("long")})


def contained_items(docs: DataFrame, benchmark: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, n_item, n_found, containment) where a document holds at least `share` of an item.

    `docs` has doc_id and text, `benchmark` item_id and text; other columns are
    ignored.  Containment is the part of the item's distinct `words`-word
    shingles found in the document; an item of fewer words is one shingle.  Null
    and empty texts match nothing; repeated rows count once; documents without a
    doc_id are reported with null.
    """
    found, short = _matches(docs, benchmark, words, share), _short_matches(docs, benchmark, words)
    return (found.unionByName(short) if short else found).select(
        "doc_id", "item_id", "n_item", "n_found", (F.col("n_found") / F.col("n_item")).alias("containment")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """The documents that hold less than `share` of every benchmark item, with their columns as they are.

    Items of fewer than `words` words reject no document, because ordinary text holds them too.
    """
    return without_rows(docs, _matches(docs, benchmark, words, share))
