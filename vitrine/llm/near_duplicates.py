"""Near-duplicate documents by b-bit MinHash.

Every distinct shingle set gets a MinHash signature.  Bands of full minima find
candidates; only the low bits of the minima are kept, packed into words, and
their bit counts estimate the similarity of a candidate pair before its full
shingle sets are compared.  Exact copies are one node from the start, and only
small buckets are ever compared member by member:

1. In each band bucket every member is compared with one pivot, the member that
   shares the most buckets with others (an original rather than a remote copy).
2. Members of a bucket that still holds different groups are dealt anew, by the
   shingles in which they differ from the pivot.  What the whole bucket shares,
   such as common boilerplate, no longer brings them together.  Small new
   buckets are compared directly, large ones get a pivot again; what counts as
   small grows with each pass, so the search ends.  Where the new buckets would
   bring the same members together more often than the old one, as with remote
   copies of one text, the old one is compared once and done.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.llm.rows import NO_ID, ROW_KEYS, marked, row_keys
from vitrine.llm.words import shingle_hashes, slices
from vitrine.operators.graph import connected_components
from vitrine.session import stored

BANDS, ROWS = 32, 5
LOW_BITS = 2
HASHES = BANDS * ROWS
PLANE_WORDS = (HASHES + 63) // 64
#: Standard deviations by which an estimate may fall short of the threshold.
MARGIN = 4.5
#: Members compared with one copy of a pivot's text.
PER_SALT = 100
#: A new bucket is compared directly if that makes no more pairs than so many members do; four times as many after each further pivot.
DIRECT = 128

_PARTS = np.random.default_rng(20_011)
_FACTORS = _PARTS.integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _PARTS.integers(0, 2**32, HASHES, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each of the hash functions over a non-empty array of 64-bit shingle hashes."""
    low = np.full(HASHES, 2**32 - 1, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(folded), 2048):
        part = folded[None, start : start + 2048] * _FACTORS[:, None]
        part += _TERMS[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    return low


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, from all bits of its minima and the band's number."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in minima.reshape(BANDS, ROWS).astype(np.uint64).T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def packed_bits(minima: np.ndarray) -> np.ndarray:
    """The low bits of the minima: for each bit a plane of PLANE_WORDS 64-bit words."""
    planes = np.zeros((LOW_BITS, PLANE_WORDS * 64), np.uint8)
    for bit in range(LOW_BITS):
        planes[bit, :HASHES] = (minima >> np.uint32(bit)) & np.uint32(1)
    return np.packbits(planes, axis=1, bitorder="little").reshape(-1).view(np.int64)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from the packed low bits of two signatures, corrected for chance agreement."""
    unequal = F.lit(0)
    for word in range(PLANE_WORDS):
        differ = None
        for bit in range(LOW_BITS):
            k = bit * PLANE_WORDS + word
            one = a.getItem(k).bitwiseXOR(b.getItem(k))
            differ = one if differ is None else differ.bitwiseOR(one)
        unequal = unequal + F.bit_count(differ)
    chance = 0.5**LOW_BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def least_estimate(similarity: float) -> float:
    """The estimate that a pair of at least this similarity all but never falls below."""
    chance = 0.5**LOW_BITS
    agree = similarity + (1 - similarity) * chance
    return similarity - MARGIN * (agree * (1 - agree) / HASHES) ** 0.5 / (1 - chance)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: number of distinct shingles, a 128-bit hash of the set, band keys, packed low bits."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, starts = shingle_hashes(part.column("text"), words)
                rows = []
                for a, b in zip(starts[:-1], starts[1:], strict=True):
                    if a == b:
                        rows.append((0, None, None, None))
                        continue
                    distinct = np.unique(hashes[a:b])
                    minima = signature(distinct)
                    rows.append((len(distinct), xxhash.xxh3_128_digest(distinct.tobytes()), band_keys(minima), packed_bits(minima)))
                sizes, sets, keys, bits = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(sets, pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                        pa.array(bits, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_hash", "keys", "bits"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_hash binary, keys array<long>, bits array<long>"
    )


def beside_pivots(
    texts: DataFrame, pairs: DataFrame, words: int, measure: Callable[[np.ndarray, np.ndarray], tuple], columns: str
) -> DataFrame:
    """(a, b) and what `measure` gives for the shingles of a and b, for every pair of document ids.

    The text of `b` is sent once for each PER_SALT of its partners, so the
    partners of one document are spread over many tasks, and each task holds
    one set at a time.  `columns` names the measured columns with their types.
    """
    salts = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / PER_SALT).cast("int").alias("salts"))
    partners = pairs.join(salts, "b").select(
        F.col("a").alias("id"), "b", F.pmod(F.xxhash64("a"), "salts").cast("int").alias("salt"), F.lit(1).alias("role")
    )
    pivots = salts.select(
        F.col("b").alias("id"), "b", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"), F.lit(0).alias("role")
    )
    placed = texts.join(partners.unionByName(pivots), "id").repartition("b", "salt").sortWithinPartitions("b", "salt", "role")
    schema = StructType.fromDDL(f"a long, b long, {columns}")
    arrow = to_arrow_schema(schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, starts = shingle_hashes(part.column("text"), words)
                ids, bs, salted, roles = (part.column(c).to_pylist() for c in ("id", "b", "salt", "role"))
                out = []
                for k, (own, b, salt, role) in enumerate(zip(ids, bs, salted, roles, strict=True)):
                    distinct = np.unique(hashes[starts[k] : starts[k + 1]])
                    if at != (b, salt):
                        at, held = (b, salt), []
                    if role == 0:
                        held.append(distinct)
                    else:
                        out += [(own, b, *measure(distinct, other)) for other in held]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), arrow, strict=True)], schema=arrow)

    return placed.select("id", "b", "salt", "role", "text").mapInArrow(compare, schema)


def near_pairs(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the (a, b) pairs whose full shingle sets are alike enough."""

    def overlap(own: np.ndarray, other: np.ndarray) -> tuple[int, int]:
        return len(own) + len(other), int(np.isin(own, other, assume_unique=True).sum())

    measured = beside_pivots(texts, pairs, words, overlap, "both long, shared long")
    return measured.where(F.col("shared") * (100 + percent) >= percent * F.col("both")).select("a", "b")


def leading_shingles(own: np.ndarray, pivot: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set, those that the pivot lacks before those it has.

    They are so many that two sets alike by `percent` have one of them in
    common: such sets share at least that part of either, and both are put in
    the same order.
    """
    known = np.isin(own, pivot, assume_unique=True)
    ordered = np.concatenate([own[~known], own[known]])
    return ordered[: len(own) - -(-percent * len(own) // 100) + 1].view(np.int64)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text).

    Two documents are linked when 100 * common shingles >= percent * shingles of
    either; component_id is the smallest doc_id that links lead to, itself
    included.  ASCII capitals count as lower case, words end at white space.  A
    text with fewer than `words` words is one shingle; a null text, or one
    without words, has none and is linked with nothing.  A null doc_id is in no
    group (null component_id).  Rows that repeat a doc_id count as one document
    that has each of their texts.  Other columns are ignored.
    """
    made = stored(sketches(docs, words), "sketches")
    known = made.where(F.col("doc_id").isNotNull() & F.col("set_hash").isNotNull())
    sets = stored(
        known.groupBy("set_hash").agg(F.min("doc_id").alias("id"), F.any_value("keys").alias("keys"), F.any_value("bits").alias("bits")),
        "distinct-sets",
    )
    in_buckets = sets.select("id", F.explode("keys").alias("key"))
    shared = in_buckets.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(in_buckets.join(shared, "key"), "bucket-members")
    ranks = members.groupBy("id").agg(F.sum("size").alias("ties")).join(sets.select("id", "bits"), "id")
    ranks = stored(ranks, "ranks")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    texts = stored(
        # Not a semi join, which Spark would move before the marks and deal out all texts for.
        marked(texts, ranks, ["id"]).where("marked").drop("marked").join(ranks.select("id"), "id"),
        "candidate-texts",
    )
    least = least_estimate(percent / 100)
    to_pivot = stored(_beside_pivot(members.withColumn("component", F.col("id")), ranks), "pivots")
    pairs = _likely_pairs(to_pivot, least)
    links, direct = None, DIRECT
    while True:
        near = stored(near_pairs(texts, pairs, words, percent), "links")
        if links is None or near.limit(1).count():
            links = near if links is None else links.unionByName(near)
            found = stored(connected_components(links), "components")
        if to_pivot is None:
            break
        buckets = stored(_new_buckets(texts, to_pivot, found, words, percent), "new-buckets")
        if not buckets.limit(1).count():
            break
        texts = stored(texts.join(buckets.select("id").distinct(), "id", "left_semi"), "texts-left")
        small = F.col("whole") | (F.col("pairs") <= direct**2)
        beside = _beside_others(buckets.where(small), ranks)
        large, to_pivot = buckets.where(~small), None
        if large.limit(1).count():
            to_pivot = stored(_beside_pivot(large, ranks), "pivots")
            beside = beside.unionByName(to_pivot)
        pairs = stored(_likely_pairs(beside, least), "further-pairs")
        direct *= 4

    by_set = sets.select("set_hash", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
    by_set = by_set.select("set_hash", F.coalesce("component", "id").alias("component"))
    return made.join(by_set, "set_hash", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def distinct_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near copies, that with the smallest doc_id, with its columns as they are.

    Rows are told apart by id and text: unrelated texts under one doc_id, or
    without any, all stay.  A row without a doc_id is kept only where no near
    copy has one; rows that repeat both id and text count once.
    """
    rows = docs.select(F.struct("*").alias("row"), *row_keys(docs))
    node = F.xxhash64(*ROW_KEYS)
    groups = near_duplicate_groups(rows.select(node.alias("doc_id"), F.col("row.text").alias("text")), words, percent)
    named = rows.groupBy(*ROW_KEYS).agg(F.count(F.lit(1)).alias("n")).withColumn("doc_id", node)
    named = stored(named.join(groups.select("doc_id", "component_id").distinct(), "doc_id"), "document-groups")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("_id") == NO_ID, *ROW_KEYS)).alias("first"))
    first = first.select("first._id", "first._text_hash", F.lit(True).alias("first"))
    named = named.join(first, ROW_KEYS, "left").withColumn("copy", F.col("first").isNull())
    # All other rows are the only ones of their group and stay where they are.
    several = stored(named.where("copy or n > 1").select(*ROW_KEYS, "copy"), "copies")
    rows = marked(rows, several, ROW_KEYS)
    kept = rows.where("marked").join(several, ROW_KEYS, "left").where("copy is null or not copy").dropDuplicates(ROW_KEYS)
    return rows.where("not marked").select("row").union(kept.select("row")).select("row.*")


def _beside_pivot(members: DataFrame, ranks: DataFrame) -> DataFrame:
    """Every other member of a bucket as `a` beside its pivot `b`, the one with the most ties.

    Columns are key, a, b, the packed bits of both and whether they are still in
    different groups (`apart`).
    """
    ranked = members.select("key", "id", "component").join(ranks, "id")
    pivots = ranked.groupBy("key").agg(F.max(F.struct("ties", F.negative("id").alias("order"), "bits", "component")).alias("p"))
    pivots = pivots.select("key", F.negative("p.order").alias("b"), F.col("p.bits").alias("b_bits"), F.col("p.component").alias("head"))
    return ranked.join(pivots, "key").where("id != b").select(
        "key", F.col("id").alias("a"), "b", F.col("bits").alias("a_bits"), "b_bits", F.expr("component != head").alias("apart")
    )


def _beside_others(members: DataFrame, ranks: DataFrame) -> DataFrame:
    """The same columns for members outside a bucket's largest group, beside those of its other groups."""
    ranked = members.join(ranks.select("id", "bits"), "id")
    apart, others = ranked.where("component != largest").alias("x"), ranked.alias("y")
    once = F.expr("(y.component = y.largest or x.id < y.id) and (x.free or y.free)")
    return apart.join(others, F.expr("x.key = y.key and x.component != y.component") & once).select(
        "x.key", F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.bits").alias("a_bits"), F.col("y.bits").alias("b_bits"),
        F.lit(True).alias("apart"),
    )


def _likely_pairs(beside: DataFrame, least: float) -> DataFrame:
    """The distinct pairs of different groups that their packed bits leave possible."""
    return beside.where(F.col("apart") & (estimated_similarity(F.col("a_bits"), F.col("b_bits")) >= least)).select("a", "b").distinct()


def _new_buckets(texts: DataFrame, to_pivot: DataFrame, found: DataFrame, words: int, percent: int) -> DataFrame:
    """(key, id, component, free, size, largest, pairs, whole) of members that may yet be near another group of their bucket.

    Members are dealt by pivot and leading shingle, and only buckets that hold
    several groups are kept.  All members beside a pivot stay one bucket
    (`whole`) where that makes fewer pairs.  A pivot is in none of its new buckets, so the next
    pivots rank below it.

    Two members of different groups, of which one at least is not near the
    pivot, can only be alike without a shingle that the pivot lacks if the other
    is smaller than the pivot.  So in buckets of the pivot's own shingles only
    pairs with such a member (`free`) count, and larger ones of the pivot's
    group are in none.
    """
    heads = found.select(F.col("node").alias("b"), F.col("component").alias("head"))
    labels = found.select(F.col("node").alias("a"), "component")
    placed = to_pivot.select("key", "a", "b").join(labels, "a", "left").join(heads, "b", "left")
    placed = placed.withColumn("component", F.coalesce("component", "a"))
    placed = stored(placed.withColumn("apart", F.col("component") != F.coalesce("head", "b")), "bucket-groups")
    mixed = placed.where("apart").select("key").distinct()
    pairs = stored(placed.join(mixed, "key", "left_semi").select("a", "b", "component", "apart").distinct(), "mixed-buckets")

    def leading(own: np.ndarray, pivot: np.ndarray) -> tuple[np.ndarray, int, bool]:
        lacking = len(own) - int(np.isin(own, pivot, assume_unique=True).sum())
        return leading_shingles(own, pivot, percent), lacking, len(own) < len(pivot)

    dealt = beside_pivots(texts, pairs.select("a", "b"), words, leading, "leading array<long>, lacking int, smaller boolean")
    dealt = dealt.join(pairs, ["a", "b"])
    places = F.when(F.col("smaller") | F.col("apart"), F.col("leading")).otherwise(F.slice("leading", F.lit(1), F.col("lacking")))
    dealt = dealt.select("a", "b", "component", "lacking", "smaller", F.posexplode(places).alias("place", "shingle"))
    dealt = stored(
        dealt.select(
            F.xxhash64("b", "shingle").alias("key"), "b", F.col("a").alias("id"), "component",
            (F.col("smaller") | (F.col("place") < F.col("lacking"))).alias("free"),
        ),
        "leading-shingles",
    )
    undealt = pairs.select(F.xxhash64("b").alias("key"), "b", F.col("a").alias("id"), "component", F.lit(True).alias("free"))
    several = stored(_several_groups(dealt), "shared-shingles")
    total = several.groupBy("b").agg(F.sum("pairs").alias("total"))
    whole = stored(_several_groups(undealt).join(total, "b").where("pairs <= total").drop("total"), "whole-buckets")
    several = several.join(whole, "b", "left_anti")
    buckets = dealt.drop("b").join(several, "key").withColumn("whole", F.lit(False))
    return buckets.unionByName(undealt.drop("b").join(whole, "key").withColumn("whole", F.lit(True))).drop("b")


def _several_groups(members: DataFrame) -> DataFrame:
    """(key, b, size, largest, pairs) of the buckets that hold several groups, with the pairs that comparing them makes."""
    one = F.count(F.lit(1))
    groups = members.groupBy("key", "component").agg(one.alias("n"), F.count_if("free").alias("free"), F.any_value("b").alias("b"))
    several = groups.groupBy("key").agg(
        F.any_value("b").alias("b"), F.sum("n").alias("size"), F.sum("free").alias("free"),
        F.max(F.struct("n", "component")).alias("most"), one.alias("groups"),
    )
    pairs = F.least(F.col("size") - F.col("most.n"), "free") * F.col("size")
    return several.where("groups > 1 and free > 0").select("key", "b", "size", F.col("most.component").alias("largest"), pairs.alias("pairs"))
