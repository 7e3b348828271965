"""Distributed algorithms checked against brute force on small made-up inputs."""

import hashlib
import random

from pyspark.sql import functions as F

from productmaster.operators.clusters import connected_components
from productmaster.plans.audit import hashed_top_k


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for k, n in edges:
        find(n)
        by_key.setdefault(k, []).append(n)
    for nodes in by_key.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in list(parent):
        comps.setdefault(find(n), []).append(n)
    return {n: min(ns) for ns in comps.values() for n in ns}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"P{i:03d}" for i in range(120)]
    edges = [(f"k{rng.randrange(60)}", rng.choice(nodes)) for _ in range(150)]
    # A long chain, the worst case for label propagation.
    edges += [(f"chain{i}", nodes[i]) for i in range(40)] + [(f"chain{i}", nodes[i + 1]) for i in range(40)]
    df = spark.createDataFrame(edges, "key string, node string")
    got = {r["node"]: r["label"] for r in connected_components(df, "key", "node").collect()}
    assert got == _union_find(edges)


def test_hashed_top_k_equals_full_sort(spark):
    rows = [("DE" if i % 3 else "US", f"item{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "feed string, item string").withColumn("h", F.md5("item"))
    k = spark.createDataFrame([("DE", 37), ("US", 0)], "feed string, k long")
    got = sorted((r["feed"], r["item"]) for r in hashed_top_k(df, ["feed"], k, "h", "item").collect())
    de = sorted((hashlib.md5(it.encode()).hexdigest(), it) for f, it in rows if f == "DE")[:37]
    assert got == sorted(("DE", it) for _, it in de)


def test_hashed_top_k_cuts_within_a_bucket_and_takes_small_groups_whole(spark):
    # Three buckets of hashes that share their first digits, with a tie in the second one.
    hashes = ["0000a", "0000b", "1111a", "1111a", "1111c", "2222a"]
    rows = [(feed, f"{feed}{n}", h) for feed in ("DE", "FR", "US") for n, h in enumerate(hashes)]
    df = spark.createDataFrame(rows, "feed string, item string, h string")
    k = spark.createDataFrame([("DE", 3), ("FR", 2), ("US", 9)], "feed string, k long")
    got = sorted(r["item"] for r in hashed_top_k(df, ["feed"], k, "h", "item").collect())
    assert got == ["DE0", "DE1", "DE2", "FR0", "FR1", *(f"US{n}" for n in range(6))]
