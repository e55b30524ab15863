"""Analysis jobs checked against plain-Python versions, exact counts and held-out accuracy."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd

import pytest

SCALES = ["sf0.01", "odd"]
WS = re.compile(r"^[\s\u0085 ]+|[\s\u0085 ]+$")


def _slug(text):
    folded = "".join(c for c in unicodedata.normalize("NFD", (text or "").lower()) if not unicodedata.combining(c))
    return re.sub(r"[^a-z0-9]+", "-", folded.replace("đ", "d")).strip("-")


def test_components_on_a_chain(spark):
    from vitrine.operators.graph import product_match_components

    # Made-up products for the test: a chain linked alternately by SKU and by name.
    rows = [
        ("shop_a", "1", "S1", "Alpha"),
        ("shop_b", "2", "S1", "Beta"),
        ("shop_a", "3", " ", "Beta"),
        ("shop_b", "4", "S4", "Gamma"),
        ("shop_a", "5", "S4", None),
        ("shop_b", "6", "", ""),
    ]
    cons = spark.createDataFrame(rows, "shop string, product_id string, sku string, name string")
    got = {r["product_id"]: (r["component"], r["size"]) for r in product_match_components(cons).collect()}
    assert got["1"] == got["2"] == got["3"] == ("shop_a:1", 3)
    assert got["4"] == got["5"] == ("shop_a:5", 2)
    assert got["6"] == ("shop_b:6", 1)


def test_tree_paths_stop_on_cycles(spark):
    from vitrine.operators.graph import category_tree_paths

    # Made-up tree for the test: a two-node cycle, a dangling parent and a chain.
    rows = [
        ("s", "a", "b", "A"), ("s", "b", "a", "B"), ("s", "c", "zz", " C "), ("s", "d", "c", None),
    ]
    tree = spark.createDataFrame(rows, "shop string, node_key string, parent_key string, name string")
    got = {r["node_key"]: (r["root_key"], r["depth"], r["path"]) for r in category_tree_paths(tree).collect()}
    assert got == {"a": ("b", 1, "B / A"), "b": ("a", 1, "A / B"), "c": ("c", 0, "C"), "d": ("c", 1, "C / d")}
