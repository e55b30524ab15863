"""Star-schema modelling of the clean catalogue and row-level changes to it.

The star is a product fact with three name dimensions (sources, categories,
brands).  Dimension joins broadcast a dimension only after counting it
against a row limit; a larger dimension falls back to a shuffle join.
Surrogate ids are assigned without a single-partition window: rows are range
partitioned, each partition's size is counted (one number per partition) and
ids are the partition's offset plus the row's position in it.  Changes never
update in place: they produce a new snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import fold
from vitrine.session import materialize

DIMENSIONS = {
    "sources": ("source_id", "source_name"),
    "categories": ("category_id", "category_name"),
    "brands": ("brand_id", "brand_name"),
}
FACT_COLUMNS = [
    "id", "source_id", "category_id", "brand_id", "name", "num_images", "price", "market_price",
    "discount_amount", "discount_percent", "has_discount", "sold_count", "stock_quantity", "scraped_at",
]
FLAT_17 = [
    "id", "name", "source_id", "brand_id", "source_name", "category_name", "brand_name", "num_images",
    "price", "market_price", "discount_amount", "discount_percent", "has_discount", "sold_count",
    "stock_quantity", "scraped_at", "category_id",
]
FLAT_11 = [
    "id", "name", "source_name", "category_name", "brand_name", "price", "discount_percent", "sold_count",
    "category_id", "source_id", "brand_id",
]
FLAT_8 = ["id", "name", "source_name", "category_name", "brand_name", "price", "discount_percent", "sold_count"]
LAYOUTS = {17: FLAT_17, 11: FLAT_11, 8: FLAT_8}


def with_sequence_ids(
    df: DataFrame, order: list[str] | None, id_col: str = "id", start: int = 1, partitions: int | None = None
) -> DataFrame:
    """Add consecutive ids start, start+1, ... following `order`, computed in parallel.

    With `order` None the id order is open and rows are laid out by their scan
    position, which is unique, so even many identical rows spread evenly over
    the partitions.

    The rows are range partitioned on `order` (as many partitions as the
    session's shuffle partitions, which a cluster sizes to its data) and
    checkpointed, so the layout used for counting is the one the ids are taken
    from; only one count per partition comes back to the driver.
    """
    spark = df.sparkSession
    n = partitions or max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    )
    if order is None:
        df = df.withColumn("_scan_pos", F.monotonically_increasing_id())
        order = ["_scan_pos"]
    laid = materialize(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_pos", F.monotonically_increasing_id())
    )
    laid = laid.withColumn("_part", F.shiftright("_pos", 33))
    counts = sorted((r["_part"], r["n"]) for r in laid.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], start
    for part, count in counts:
        offsets.append((part, total))
        total += count
    offset_df = spark.createDataFrame(offsets or [(0, start)], "_part bigint, _offset bigint")
    within = F.col("_pos") - F.shiftleft(F.col("_part"), 33)
    return (
        laid.join(F.broadcast(offset_df), "_part")
        .withColumn(id_col, (F.col("_offset") + within).cast("bigint"))
        .drop("_pos", "_part", "_offset", "_scan_pos")
    )


def split_star(flat: DataFrame) -> dict[str, DataFrame]:
    """Split a flat product table into its fact and the three (id, name) dimensions."""
    star = {"products": flat.select(*[c for c in FACT_COLUMNS if c in flat.columns])}
    for table, (id_col, name_col) in DIMENSIONS.items():
        star[table] = flat.select(F.col(id_col).alias("id"), F.col(name_col).alias(name_col)).distinct()
    return star


def build_dimensions(staged: DataFrame) -> dict[str, DataFrame]:
    """Distinct names of each dimension with fresh surrogate ids (a full refresh)."""
    dims = {}
    for table, (_, name_col) in DIMENSIONS.items():
        names = staged.select(name_col).distinct()
        dims[table] = with_sequence_ids(names, [name_col]).select("id", name_col)
    return dims


def build_fact(staged: DataFrame, dims: dict[str, DataFrame], keep: list[str] | None = None) -> DataFrame:
    """Fact rows: staged rows joined on exact names to each dimension; rows without a match are lost.

    Each fact row gets a new id; `keep` names staged columns to carry along.
    """
    rows = staged
    for table, (id_col, name_col) in DIMENSIONS.items():
        dim = dims[table].select(F.col("id").alias(id_col), name_col)
        rows = rows.join(dim, name_col, "inner")
    carried = [c for c in (keep or []) if c in rows.columns]
    return with_sequence_ids(rows, None, id_col="id").select(
        "id", *[c for c in FACT_COLUMNS if c != "id" and c in rows.columns], *carried
    )


def flatten_star(products: DataFrame, dims: dict[str, DataFrame], layout: int = 17, how: str = "inner") -> DataFrame:
    """The fact with its dimension names attached, in the 17-, 11- or 8-column layout.

    Inner joins drop fact rows whose ids are missing from a dimension; `how='left'`
    keeps them with null names.
    """
    rows = products
    for table, (id_col, name_col) in DIMENSIONS.items():
        dim = dims[table].select(F.col("id").alias(id_col), name_col)
        rows = rows.join(dim, id_col, how)
    cols = LAYOUTS[layout]
    # Ids stay BIGINT even when read back from folders partitioned by them.
    casts = {
        "price": "double", "market_price": "double", "discount_amount": "double",
        "source_id": "bigint", "brand_id": "bigint", "category_id": "bigint",
    }
    return rows.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in cols])


def product_listing(products: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Products with dimension names for the management screen, newest id first; orphans kept."""
    rows = products
    for table, (id_col, name_col) in DIMENSIONS.items():
        dim = dims[table].select(F.col("id").alias(id_col), name_col)
        rows = rows.join(dim, id_col, "left")
    return rows.select(
        "id", "name", "source_name", "category_name", "brand_name",
        F.col("price").cast("double").alias("price"), "stock_quantity", "sold_count",
    ).orderBy(F.desc("id"))


def search_table(df: DataFrame, column: str, term: str) -> DataFrame:
    """Rows whose column, as lower-cased text, contains the lower-cased term; a blank term keeps all."""
    if term is None or term.strip() == "":
        return df
    return df.where(F.lower(F.col(column).cast("string")).contains(term.lower()))


def insert_rows(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """New rows with ids above every existing id; columns the batch lacks are null.

    Returns only the inserted rows, in the existing table's columns plus the
    batch's extra columns (such as an origin id).
    """
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    order = [c for c in ("origin_id",) if c in batch.columns] or batch.columns[:1]
    numbered = with_sequence_ids(batch.drop("id") if "id" in batch.columns else batch, order, "id", start=top + 1)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in existing.schema.fields if f.name not in numbered.columns]
    return numbered.select("*", *missing)


def update_rows(table: DataFrame, changes: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """The table after setting `columns` from `changes` by key; unknown keys change nothing.

    No other column is recomputed.  Changes hold one row per key.
    """
    renamed = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    joined = table.join(renamed, key, "left")
    out = [
        F.when(F.col("_hit"), F.col(f"_new_{c}").cast(table.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in columns
        else F.col(c)
        for c in table.columns
    ]
    return joined.select(*out)


def delete_rows(
    products: DataFrame, brands: DataFrame, product_ids: DataFrame, brand_ids: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete products by id, and brands by id unless a remaining product references them.

    Returns (remaining products, remaining brands, outcome per requested id) with
    outcomes 'deleted', 'refused' or 'absent'.
    """
    wanted_p = product_ids.select(F.col("id").cast("bigint").alias("id")).distinct()
    wanted_b = brand_ids.select(F.col("id").cast("bigint").alias("id")).distinct()
    remaining_p = products.join(wanted_p, "id", "left_anti")
    referenced = remaining_p.where(F.col("brand_id").isNotNull()).select(F.col("brand_id").alias("id")).distinct()
    blocked = wanted_b.join(referenced, "id", "left_semi").withColumn("_blocked", F.lit(True))
    exists_b = brands.select("id").distinct().withColumn("_exists", F.lit(True))
    b_out = wanted_b.join(exists_b, "id", "left").join(blocked, "id", "left").select(
        F.lit("brands").alias("target"),
        "id",
        F.when(F.col("_exists").isNull(), "absent").when(F.col("_blocked"), "refused").otherwise("deleted").alias("outcome"),
    )
    exists_p = products.select("id").distinct().withColumn("_exists", F.lit(True))
    p_out = wanted_p.join(exists_p, "id", "left").select(
        F.lit("products").alias("target"),
        "id",
        F.when(F.col("_exists").isNull(), "absent").otherwise("deleted").alias("outcome"),
    )
    deleted_b = b_out.where(F.col("outcome") == "deleted").select("id")
    remaining_b = brands.join(deleted_b, "id", "left_anti")
    return remaining_p, remaining_b, p_out.unionByName(b_out)


def integrity_violations(products: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Primary, unique and foreign key violations of a star, one row per violation.

    kind 'duplicate_id': an id held by several rows of a table; 'duplicate_name':
    a dimension name held by several ids; 'missing_fk': a product whose non-null
    foreign key is absent from its dimension (value = the product id, n = 1).
    Each table is grouped once for all its keys.
    """
    parts = []
    named = products
    for table, (id_col, name_col) in DIMENSIONS.items():
        held = F.explode(
            F.array(
                F.struct(F.lit("duplicate_id").alias("kind"), F.col("id").cast("string").alias("value")),
                F.struct(F.lit("duplicate_name").alias("kind"), F.col(name_col).alias("value")),
            )
        )
        counted = dims[table].select("id", held.alias("held")).groupBy("held").agg(
            F.count(F.lit(1)).alias("n"), (F.min("id") < F.max("id")).alias("ids")
        )
        repeated = F.when(F.col("held.kind") == "duplicate_id", F.col("n") > 1).otherwise(F.col("ids"))
        parts.append(counted.where(repeated).select(F.lit(table).alias("table_name"), "held.kind", "held.value", "n"))
        keys = dims[table].select(F.col("id").alias(id_col), F.lit(True).alias(f"has_{id_col}")).distinct()
        named = named.join(keys, id_col, "left")
    missing = [F.col(c).isNotNull() & F.col(f"has_{c}").isNull() for c, _ in DIMENSIONS.values()]
    per_id = named.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max(reduce(Column.__or__, missing)).alias("missing"))
    found = F.array(
        F.when(F.col("n") > 1, F.struct(F.lit("duplicate_id").alias("kind"), F.col("n"))),
        F.when(F.col("missing"), F.struct(F.lit("missing_fk").alias("kind"), F.lit(1).cast("long").alias("n"))),
    )
    facts = per_id.select(F.col("id").cast("string").alias("value"), F.explode(F.array_compact(found)).alias("found"))
    parts.append(facts.select(F.lit("products").alias("table_name"), "found.kind", "value", "found.n"))
    return reduce(DataFrame.unionByName, parts)


def merged_names(staged: DataFrame) -> dict[str, DataFrame]:
    """For each dimension every exact spelling with the one name and id that stand for it.

    Spellings that differ only in case or accents are one name: the spelling
    that most rows have, the smallest of several.  Columns: id, the dimension's
    name column with the exact spelling, name, spellings (how many were merged).
    Only distinct spellings are folded and sorted.
    """
    out = {}
    for table, (_, name_col) in DIMENSIONS.items():
        counted = staged.groupBy(name_col).agg(F.count(F.lit(1)).alias("rows")).withColumn("folded", fold(name_col))
        merged = counted.groupBy("folded").agg(
            F.min(F.struct(F.negative("rows"), F.col(name_col).alias("name")))["name"].alias("name"),
            F.count(F.lit(1)).alias("spellings"),
        )
        spelled = counted.select("folded", name_col).join(with_sequence_ids(merged, ["name"]), "folded")
        out[table] = spelled.select("id", name_col, "name", "spellings")
    return out
