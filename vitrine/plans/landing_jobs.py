"""Landing of unified product records and the end-to-end catalogue refresh."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.categories import path_root, with_category
from vitrine.operators import cleaning as C
from vitrine.operators import dedupe as D
from vitrine.operators import reports as R
from vitrine.operators import unified as U
from vitrine.operators import warehouse as W
from vitrine.plans.catalogue_jobs import INGEST_COLUMNS, consolidated_export, ingest
from vitrine.session import committed_batches, materialize, read_table, run_dir, stored, write_once
from vitrine.sources import lake
from vitrine.sources.text_files import write_csv, write_flat_tsv, write_jsonl, write_report

#: Catalog database of the star built from full records.
FULL_RECORDS = "vitrine_full_records"


def land_records(spark: SparkSession, records: DataFrame, store: str) -> int:
    """Append unified records to a JSON-lines store, skipping landed rows already there.

    The landed row ids are kept beside the records as a small Parquet key
    index, so a resumed landing checks keys without re-reading the JSON.
    Each landing writes one batch folder of records and one of keys.
    Returns the number of records appended.
    """
    keys_path = f"{store}/keys"
    new = records
    if done := committed_batches(spark, keys_path):
        landed = spark.read.parquet(*done.values())
        new = records.join(landed, "page_row_id", "left_anti")
    new = stored(new, "new-records")
    stats = new.agg(F.count(F.lit(1)).alias("n"), F.min("page_row_id").alias("lo"), F.max("page_row_id").alias("hi")).first()
    if stats["n"]:
        # The batch folders are named by their content: a run interrupted between the two
        # writes finds the committed records folder, keeps it, and only adds the keys.
        batch = f"batch={stats['lo']}-{stats['hi']}-{stats['n']}"
        write_once(spark, f"{store}/records", batch, new.write.option("compression", "gzip").json)
        write_once(spark, keys_path, batch, new.select("page_row_id").write.parquet)
    return stats["n"]


def read_landed(spark: SparkSession, store: str, schema) -> DataFrame:
    """All records landed in a store, across its batch folders."""
    folders = list(committed_batches(spark, f"{store}/records").values())
    return spark.read.schema(schema).json(folders) if folders else spark.createDataFrame([], schema)


def land_shop_a_catalog(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Map shop A's landed listing, detail, review and comment responses to unified records and land them."""
    records = U.shop_a_records(
        read_table(spark, tables_dir, "product_pages"),
        read_table(spark, tables_dir, "product_details"),
        read_table(spark, tables_dir, "product_reviews"),
        read_table(spark, tables_dir, "product_comments"),
    )
    target = store or run_dir(spark, "land_shop_a_catalog")
    land_records(spark, records, target)
    return read_landed(spark, target, records.schema)


def land_shop_b_catalog(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Map shop B's storefront rows and variants to unified records and land them."""
    records = U.shop_b_records(
        read_table(spark, tables_dir, "product_pages"), read_table(spark, tables_dir, "product_variants")
    )
    target = store or run_dir(spark, "land_shop_b_catalog")
    land_records(spark, records, target)
    return read_landed(spark, target, records.schema)


def enriched_catalogue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One full record per shop and product id, with its details, reviews, comments and variants.

    The feeds are consolidated first, so only kept rows are enriched.  Writes the
    records as JSON lines, their flat columns as CSV, and a Parquet copy keyed
    on shop and product id that also holds the nested fields as JSON text.
    """
    out = out_dir or run_dir(spark, "enriched_catalogue")
    kept = stored(D.consolidate_feeds(read_table(spark, tables_dir, "product_pages")), "kept-pages")
    shop_a = U.shop_a_records(
        kept,
        read_table(spark, tables_dir, "product_details"),
        read_table(spark, tables_dir, "product_reviews"),
        read_table(spark, tables_dir, "product_comments"),
    )
    shop_b = U.shop_b_records(kept, read_table(spark, tables_dir, "product_variants"))
    records = stored(shop_a.unionByName(shop_b), "enriched-records")
    write_jsonl(records, f"{out}/records", compression="gzip")
    export = U.export_layout(records)
    write_csv(export.select(*U.EXPORT_COLUMNS), f"{out}/export_csv", compression="gzip")
    lake.upsert_keyed(None, export, ["source", "product_id"], f"{out}/keyed_copy")
    return records.select(
        F.col("source").alias("shop"), "product_id", "page_row_id", "name", "price", "market_price", "discount_percent",
        "price_min", "price_max", "stock_quantity", "sold_count", "rating_average", "review_count", "comment_count",
        "comment_with_image_count", "category_path", F.size("variants").cast("bigint").alias("num_variants"),
    )


def clean_to_staged(clean: DataFrame) -> DataFrame:
    """The clean catalogue in the staging shape of the warehouse load."""
    return C.staging_defaults(
        clean.withColumnRenamed("source", "source_name")
        .withColumnRenamed("category", "category_name")
        .withColumnRenamed("brand", "brand_name")
    )


REPORT_THREADS = 4
REPORTS = {
    "oos_rate": (R.oos_rate, True, ","),
    "price_elasticity": (R.price_elasticity, True, ","),
    "category_count": (R.category_count, False, ","),
    "category_price": (R.category_price, False, ","),
    "brand_price_compare": (R.brand_price_compare, False, ","),
    "price_gap": (R.price_gap, False, ","),
    "discount_bucket": (R.discount_bucket, False, ","),
    "category_scale": (R.category_scale, False, ","),
    "price_range": (R.price_range, False, ","),
    "category_winner": (R.category_winner, False, "\t"),
    "image_impact": (R.image_impact, False, "\t"),
    "top_out_of_stock": (R.top_out_of_stock, False, "\t"),
    "inventory_capital": (R.inventory_capital, False, "\t"),
    "brand_revenue": (R.brand_revenue, False, "\t"),
}


def catalogue_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole refresh: ingest, land, consolidate, clean, load the star, export the lake, run every report.

    Returns one row per produced table or report with its row count.
    """
    out = out_dir or run_dir(spark, "catalogue_refresh")
    pages = read_table(spark, tables_dir, "product_pages")
    shop_a = U.shop_a_records(
        pages,
        read_table(spark, tables_dir, "product_details"),
        read_table(spark, tables_dir, "product_reviews"),
        read_table(spark, tables_dir, "product_comments"),
    )
    shop_b = U.shop_b_records(pages, read_table(spark, tables_dir, "product_variants"))
    counts = {}
    # Ingest and landing do not feed the warehouse chain below, so they run alongside it.
    with ThreadPoolExecutor(max_workers=3) as pool:
        landing = {
            "ingested": pool.submit(ingest, pages.select(*INGEST_COLUMNS), f"{out}/ingest_store"),
            "landed_shop_a": pool.submit(land_records, spark, shop_a, f"{out}/landed_shop_a"),
            "landed_shop_b": pool.submit(land_records, spark, shop_b, f"{out}/landed_shop_b"),
        }
        _warehouse_and_reports(spark, pages, out, counts)
        counts.update({name: job.result() for name, job in landing.items()})
    rows = [(k, int(v)) for k, v in counts.items()]
    return spark.createDataFrame(rows, "output string, rows bigint").withColumn("folder", F.lit(out))


def full_record_catalog(records: DataFrame, kept: DataFrame) -> DataFrame:
    """The clean catalogue of enriched records: the columns of `clean_catalog`, from the records' own values.

    `kept` has the landed rows of the records, for what records don't carry.
    Dropped are records without a price above 1, priced above their list price,
    or of a service category; of equal shop and name the newest stays.
    """
    landed = kept.select("page_row_id", "brand", "product_type", "crawl_category_name", "scraped_at", C.image_count("images").alias("num_images"))
    rows = with_category(records.join(landed, "page_row_id"))
    own_root = F.when(F.col("shop") == "shop_a", path_root("category_path")).otherwise(F.col("category"))
    services = list(C.SERVICE_CATEGORIES)
    sold = rows.where(C.price_reason("price", "market_price").isNull() & ~own_root.isin(services) & ~F.col("category").isin(services))
    values = sold.select(
        F.col("shop").alias("source"),
        F.coalesce("name", F.lit(C.UNKNOWN_TEXT)).alias("name"),
        C.repaired_brand("brand").alias("brand"),
        "category",
        "num_images",
        "price",
        F.coalesce("market_price", "price").alias("market_price"),
        C.repaired_sold(F.col("sold_count")).alias("sold_count"),
        C.repaired_stock(F.col("stock_quantity")).alias("stock_quantity"),
        "scraped_at",
        "page_row_id",
    )
    best = D.pick_per_key(values, ["source", "name"], C.newest_first_order())
    return best.select("*", *C.discount_columns()).select(*C.CLEAN_COLUMNS)


def refresh_full_records(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, database: str = FULL_RECORDS
) -> DataFrame:
    """Run the refresh on enriched records and return the exported flat table.

    Cleans what `enriched_catalogue` builds and writes it as CSV, replaces the
    star in `database`, exports the flat table and publishes every report.
    """
    out = out_dir or run_dir(spark, "refresh_full_records")
    records = stored(enriched_catalogue(spark, tables_dir, f"{out}/records"), "full-records")
    kept = read_table(spark, tables_dir, "product_pages").join(records.select("page_row_id"), "page_row_id", "left_semi")
    clean = stored(full_record_catalog(records, kept), "clean-records")
    write_csv(clean, f"{out}/clean_catalog", compression="gzip")
    counts = {"clean_catalog": clean.count()}
    staged = clean_to_staged(clean)
    dims = {table: stored(names, f"new-{table}") for table, names in W.build_dimensions(staged).items()}
    star = {**dims, "products": W.build_fact(staged, dims)}
    star = lake.replace_tables(spark, database, star, f"{out}/star", {"products": "category_id"})
    flat = stored(W.flatten_star(star["products"], star), "flat-products")
    _export_and_report(flat, out, counts)
    for table, rows in {**counts, **{name: df.count() for name, df in star.items()}}.items():
        print(f"{table}: {rows} rows")
    doubles = ("price", "market_price", "discount_amount", "discount_percent")
    return flat.select(
        "source_name", "name", "brand_name", "category_name", *[F.col(c).cast("double").alias(c) for c in doubles],
        "has_discount", "sold_count", "stock_quantity", "scraped_at",
    )


def _warehouse_and_reports(spark: SparkSession, pages: DataFrame, out: str, counts: dict) -> None:
    """Clean, load the star, export the flat table and run every report, recording row counts."""
    clean = stored(C.clean_catalog(consolidated_export(pages)), "clean-catalog")
    write_jsonl(clean, f"{out}/clean_catalog", compression="gzip")
    counts["clean_catalog"] = clean.count()
    staged = clean_to_staged(clean)
    dims = W.build_dimensions(staged)
    star = {**dims, "products": W.build_fact(staged, dims)}
    for table, df in star.items():
        lake.write_parquet(df, f"{out}/star/{table}", partition_by="category_id" if table == "products" else None)
        star[table] = spark.read.schema(df.schema).parquet(f"{out}/star/{table}")
        counts[table] = star[table].count()
    _export_and_report(stored(W.flatten_star(star["products"], star), "flat-products"), out, counts)


def _export_and_report(flat: DataFrame, out: str, counts: dict) -> None:
    """Write the flat table by category and as tab text, and all reports over it, recording row counts."""
    lake.write_parquet(flat, f"{out}/flat_products", partition_by="category_id")
    write_flat_tsv(flat, f"{out}/flat_products_tsv")
    counts["flat_products"] = flat.count()

    def publish(name: str) -> tuple[str, int]:
        report, header, sep = REPORTS[name]
        result = materialize(report(flat))
        write_report(result, f"{out}/reports/{name}", header=header, sep=sep)
        return name, result.count()

    # The reports only read the stored flat table; submitting them together keeps
    # the cluster busy instead of running one small aggregate after another.
    with ThreadPoolExecutor(max_workers=REPORT_THREADS) as pool:
        counts.update(dict(pool.map(publish, REPORTS)))
    bcg = materialize(R.bcg_matrix(flat))
    write_report(bcg, f"{out}/reports/bcg_matrix", header=False, sep="\t", partition_by="bcg_group")
    counts["bcg_matrix"] = bcg.count()
