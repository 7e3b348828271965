import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from productmaster.llm.links import chunk_pairs, spanning_links
from productmaster.llm.near_documents import keep_one_of_each, near_groups, near_in_tiles, near_links, text_fingerprint


def components(nodes, links):
    label = {n: n for n in nodes}

    def find(n):
        while label[n] != n:
            n = label[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        label[b] = a
    return {n: find(n) for n in nodes}


def near(a, b):
    return bin((a ^ b) & (2**64 - 1)).count("1") <= 3


def test_fingerprint_counts_every_shingle():
    words = ("One TWO three\x0bfour\n two three four É" * 3).encode()
    folded = words.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(folded[i : i + 3]), 42) for i in range(len(folded) - 2)]
    want = sum(1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes))
    assert text_fingerprint(words) & (2**64 - 1) == want
    assert text_fingerprint(b"A b") & (2**64 - 1) == xxhash.xxh64_intdigest(b"a b", 42)
    assert text_fingerprint(None) == text_fingerprint(b" \n") == 0
    assert text_fingerprint(b"a b c " * 50000) == text_fingerprint(b"a b c " * 50000 + b"a")


def test_links_join_what_brute_force_joins(spark, monkeypatch):
    rng = random.Random(11)
    values = []
    for _ in range(60):
        v = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            values.append(v - 2**64 if v >= 2**63 else v)
            for bit in rng.sample(range(64), rng.randrange(5)):
                v ^= 1 << bit
    values = sorted(set(values))
    want = components(values, [(a, b) for a in values for b in values if a < b and near(a, b)])
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for tile, chunk in ((1024, 16384), (8, 5)):
        monkeypatch.setattr("productmaster.llm.near_documents.CHUNK_ROWS", chunk)
        got = near_links(frame, tile=tile).collect()
        assert components(values, [(r["a"], r["b"]) for r in got]) == want


def test_tiles_skip_no_near_pair(monkeypatch):
    monkeypatch.setattr("productmaster.llm.near_documents.TILE", 16)
    rng = np.random.default_rng(2)
    values = np.unique(rng.integers(0, 2**9, 300, dtype=np.uint64))
    a, b = near_in_tiles(values, None, 3)
    want = {(int(x), int(y)) for x in values for y in values if x < y and near(int(x), int(y))}
    assert {tuple(sorted((int(x), int(y)))) for x, y in zip(a, b)} == want and len(a) == len(want)


def test_spanning_links_keep_components():
    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 400, 300), rng.integers(0, 400, 300)
    node, smallest = spanning_links(a, b)
    assert len(set(node)) == len(node)
    every = sorted({*a.tolist(), *b.tolist()})
    assert components(every, zip(node.tolist(), smallest.tolist())) == components(every, zip(a.tolist(), b.tolist()))


def test_one_row_of_each_group_stays(spark):
    base = [f"word{i}" for i in range(400)]
    near_copy = [*base[:200], "changed", *base[201:]]
    rows = [
        (5, " ".join(base), "a"), (3, " ".join(near_copy), "b"), (3, " ".join(near_copy), "b"), (9, "something else entirely here", None),
        (None, " ".join(base), "c"), (None, "only without a key", "d"), (11, None, "e"), (12, "", "f"), (4, "x" * 200000, "g"),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    groups = {r["document"]["id"]: r["component_id"] for r in near_groups(frame).collect()}
    assert groups[5] == groups[3] == 3 and groups[12] == 11
    kept = keep_one_of_each(frame)
    assert kept.columns == frame.columns
    assert sorted(r["fingerprint"] or "" for r in kept.collect()) == ["", "b", "d", "e", "g"]
    assert keep_one_of_each(frame.limit(0)).count() == 0


def test_pairs_of_one_large_group_lie_in_many_partitions(spark, monkeypatch):
    monkeypatch.setattr("productmaster.llm.links.MOST_LARGE_GROUPS", 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1000).select(F.lit(7).alias("key"), "id").union(spark.range(1000, 1010).select("id", "id"))
        dealt = chunk_pairs(rows, "key", "id", 100).groupBy("key", "low", "high", F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    pairs = {(r["low"], r["high"]): r["task"] for r in dealt if r["key"] == 7}
    assert len(pairs) == 55 and len(set(pairs.values())) == 8
    assert sum(r["count"] for r in dealt if r["key"] != 7) == 10
