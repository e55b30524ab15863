"""Iterative graph jobs: product matching across shops and category tree paths.

Both iterate joins until nothing changes.  Each round's state is checkpointed
into the session's checkpoint folder, so lineage stays one round deep and a
lost executor only replays the current round.  The driver only sees one count
per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import collapse_ws, slug, strip_ws
from vitrine.session import materialize


def match_keys(nodes: DataFrame) -> DataFrame:
    """(node, key) links: the trimmed SKU and the name slug, each when non-empty."""
    sku = strip_ws("sku")
    by_sku = nodes.where(sku != "").select("node", F.concat(F.lit("sku:"), sku).alias("key"))
    name_slug = slug("name")
    by_slug = nodes.where(name_slug != "").select("node", F.concat(F.lit("slug:"), name_slug).alias("key"))
    return by_sku.unionByName(by_slug).distinct()


def _state(links: DataFrame):
    """Count and hash of the links, to see whether a round changed any."""
    return links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected graph; component is its smallest node.

    `links` has two columns, the ends of each link, of one orderable type; rows
    with a null end and self-links are ignored, so nodes without a link to
    another node are absent from the result.

    Alternates the large-star and small-star steps until the links no longer
    change: every node then points straight at the smallest node it can reach.
    The number of rounds grows with the logarithm of the longest chain, and
    each step is a minimum per node plus a join on it, so a hub is reduced on
    the map side and its links can be split between tasks.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    )
    before, now = None, _state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.min("to").alias("low"))
        larger = (
            both.join(lowest, "node")
            .where(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), F.least("node", "low").alias("to"))
            .distinct()
        )
        parent = larger.groupBy("node").agg(F.min("to").alias("low"))
        moved = larger.join(parent, "node").where(F.col("to") != F.col("low")).select(F.col("to").alias("node"), F.col("low").alias("to"))
        links = materialize(moved.unionByName(parent.withColumnRenamed("low", "to")).distinct())
        before, now = now, _state(links)
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).unionByName(roots)


def product_match_components(cons: DataFrame) -> DataFrame:
    """Products of both shops linked by a shared SKU or name slug, grouped transitively.

    Input: one row per (shop, product_id) with sku and name.  Output: shop,
    product_id, component (smallest 'shop:product_id' in it) and its size.
    Products are linked through their keys, never in pairs.
    """
    nodes = materialize(cons.select("shop", "product_id", "sku", "name", F.concat_ws(":", "shop", "product_id").alias("node")))
    found = connected_components(match_keys(nodes))
    grouped = nodes.select("shop", "product_id", "node").join(found, "node", "left")
    grouped = materialize(grouped.withColumn("component", F.coalesce("component", "node")))
    sizes = grouped.groupBy("component").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("size"))
    return grouped.join(sizes, "component").select("shop", "product_id", F.col("first").alias("component"), "size")


def category_tree_paths(tree: DataFrame) -> DataFrame:
    """Root, depth and name path of every category node, following parent links.

    A walk stops at a node without a parent, at a parent key not in the tree, or
    before a key it already visited, so every walk ends and the rounds are as
    many as the tree is deep.  Names are trimmed; a node without a name shows
    its key.
    """
    name = F.when(strip_ws("name") != "", strip_ws("name"))
    nodes = materialize(
        tree.groupBy("shop", "node_key").agg(
            F.min("parent_key").alias("parent"),
            F.coalesce(F.min(name), F.col("node_key")).alias("label"),
        )
    )
    parents = nodes.select(
        "shop", F.col("node_key").alias("cur"), F.col("parent").alias("next")
    ).join(
        nodes.select("shop", F.col("node_key").alias("next"), F.col("label").alias("next_label")), ["shop", "next"]
    )
    walk = materialize(
        nodes.select(
            "shop", "node_key", F.col("node_key").alias("cur"), F.lit(0).alias("depth"),
            F.array("node_key").alias("keys"), F.array("label").alias("labels"), F.lit(True).alias("active"),
        )
    )
    while walk.where("active").limit(1).count():
        stepped = walk.join(parents, ["shop", "cur"], "left")
        moves = F.col("active") & F.col("next").isNotNull() & ~F.array_contains("keys", F.col("next"))
        walk = materialize(
            stepped.select(
                "shop",
                "node_key",
                F.when(moves, F.col("next")).otherwise(F.col("cur")).alias("cur"),
                F.when(moves, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
                F.when(moves, F.concat("keys", F.array("next"))).otherwise(F.col("keys")).alias("keys"),
                F.when(moves, F.concat("labels", F.array("next_label"))).otherwise(F.col("labels")).alias("labels"),
                moves.alias("active"),
            )
        )
    return walk.select(
        "shop",
        "node_key",
        F.col("cur").alias("root_key"),
        F.col("depth").cast("int").alias("depth"),
        F.array_join(F.reverse("labels"), " / ").alias("path"),
    )


def cross_shop_price_match(cons: DataFrame, shops=("shop_a", "shop_b")) -> DataFrame:
    """Matched product groups present in both shops, with each shop's lowest price and the cheaper shop.

    Input: one consolidated row per (shop, product_id) with sku, name and a
    numeric price.  Groups come from `product_match_components`; only groups
    holding products of both shops are returned.
    """
    shop_a, shop_b = shops
    groups = product_match_components(cons).join(cons.select("shop", "product_id", "price"), ["shop", "product_id"])
    in_a, in_b = F.col("shop") == shop_a, F.col("shop") == shop_b
    per_group = groups.groupBy("component").agg(
        F.max("size").alias("size"),
        F.count_if(in_a).alias(f"products_{shop_a}"),
        F.count_if(in_b).alias(f"products_{shop_b}"),
        F.min(F.when(in_a, F.col("price"))).alias(f"min_price_{shop_a}"),
        F.min(F.when(in_b, F.col("price"))).alias(f"min_price_{shop_b}"),
    ).where((F.col(f"products_{shop_a}") > 0) & (F.col(f"products_{shop_b}") > 0))
    pa, pb = F.col(f"min_price_{shop_a}"), F.col(f"min_price_{shop_b}")
    cheaper = F.when(pa.isNull() | pb.isNull(), F.lit(None).cast("string")).when(pa < pb, shop_a).when(pb < pa, shop_b).otherwise("same")
    return per_group.select("*", cheaper.alias("cheaper_shop"), F.abs(pa - pb).alias("price_gap"))


def brand_assortment_overlap(cons: DataFrame, shops=("shop_a", "shop_b")) -> DataFrame:
    """Per brand: matched product groups carried by one shop only or by both.

    Input: one consolidated row per (shop, product_id) with sku, name and
    brand.  Brands are compared on their white-space-cleaned, lower-cased name;
    rows without a brand are left out.  A product group counts for a brand when
    one of the brand's products is in it.
    """
    shop_a, shop_b = shops
    groups = product_match_components(cons).join(cons.select("shop", "product_id", "brand"), ["shop", "product_id"])
    brand_key = F.lower(collapse_ws("brand"))
    per_group = (
        groups.where(brand_key != "")
        .groupBy(brand_key.alias("brand_key"), "component")
        .agg(F.max(F.col("shop") == shop_a).alias("in_a"), F.max(F.col("shop") == shop_b).alias("in_b"))
    )
    return per_group.groupBy("brand_key").agg(
        F.count_if(F.col("in_a") & ~F.col("in_b")).alias(f"only_{shop_a}"),
        F.count_if(F.col("in_b") & ~F.col("in_a")).alias(f"only_{shop_b}"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("both"),
    )
