"""Clusters, estimates and classifiers checked against exact computations on the tables."""

import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from productmaster.plans import clustering, reports
from productmaster.plans.master import build_master
from productmaster.schemas import NULL_TOKENS


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


def _clean(v):
    return None if v in NULL_TOKENS else v


def test_duplicate_clusters_match_union_find(spark, root):
    rows = pq.read_table(f"{root}/catalog_feed.parquet", columns=["partnum", "ptitle", "pagelink"]).to_pylist()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        p = _clean(r["partnum"])
        if p is None:
            continue
        find(p)
        title = _clean(r["ptitle"])
        keys = []
        if title is not None:
            norm = re.sub(r"\s+", " ", title).strip().upper().lower()
            if norm:
                keys.append("t:" + norm)
        page = _clean(r["pagelink"])
        if page is not None:
            keys.append("p:" + page)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(p)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = p
    comps = {}
    for n in list(parent):
        comps.setdefault(find(n), []).append(n)
    want = {n: (min(ns), len(ns)) for ns in comps.values() if len(ns) >= 2 for n in ns}
    got = {r["partnum"]: (r["cluster_id"], r["cluster_size"]) for r in clustering.duplicate_product_clusters(spark, root).collect()}
    assert got == want


def test_distinct_products_within_five_percent(spark, root):
    est = {(r["market"], r["feed_month"]): r["approx_products"] for r in reports.approx_products_per_feed(spark, root).collect()}
    rows = pq.read_table(f"{root}/catalog_feed.parquet", columns=["market", "feed_month", "partnum"]).to_pylist()
    exact = {}
    for r in rows:
        p = _clean(r["partnum"])
        if p is not None:
            exact.setdefault((r["market"], r["feed_month"]), set()).add(p)
    assert set(est) >= set(exact)
    for k, s in exact.items():
        assert abs(est[k] - len(s)) <= 0.05 * len(s), k


def test_quantiles_within_rank_error(spark, root):
    master = build_master(spark, root)
    est = reports.approx_price_quantiles(spark, root).collect()
    from productmaster.plans.master import master_from_tables
    from productmaster.sources.tables import Tables

    wide = master_from_tables(Tables(spark, root)).where(F.col("price") > 0)
    groups = {}
    for r in wide.select("market", "feed_month", "level2", "price").collect():
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    assert len(est) == len(groups) and master.count() > 0
    for r in est:
        values = sorted(groups[(r["market"], r["feed_month"], r["level2"])])
        n = len(values)
        assert r["products"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_subcategories(spark, root):
    top = reports.approx_top_level3(spark, root).collect()
    counts = {r["level3"]: r["count"] for r in build_master(spark, root).where("level3 is not null").groupBy("level3").count().collect()}
    n = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    twentieth = ranked[min(19, len(ranked) - 1)]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) <= 20
    for r in top:
        assert abs(r["approx_products"] - counts[r["level3"]]) <= 0.005 * n
    names = {r["level3"] for r in top}
    assert all(k in names for k, c in counts.items() if c > twentieth + 0.01 * n)


@pytest.mark.parametrize(
    "query,label,pred,threshold",
    [("category_classifier", "level2", "predicted_level2", 0.85), ("unspsc_classifier", "unspsccode", "predicted_unspsc", 0.70)],
)
def test_classifier_holdout_accuracy(spark, data_dir, query, label, pred, threshold):
    from productmaster.plans.products import _products

    root = str(data_dir / "sf0.01")
    got = getattr(clustering, query)(spark, root)
    _, products = _products(spark, root)
    j = got.join(products.select("market", "feed_month", "item_id", label), ["market", "feed_month", "item_id"])
    stats = j.agg(
        F.count_if("is_holdout").alias("h"),
        F.count_if(F.col("is_holdout") & (F.col(pred) == F.col(label))).alias("ok"),
        F.count_if(F.col(pred).isNull()).alias("missing"),
    ).first()
    assert stats["h"] > 0 and stats["ok"] / stats["h"] >= threshold and stats["missing"] == 0
    unlabelled = products.where(F.col(label).isNull()).count()
    assert got.where(~F.col("is_holdout")).count() == unlabelled


def test_master_completeness_counts(spark, root):
    from productmaster.plans.reports import COMPLETENESS_COLUMNS, master_completeness

    rows = build_master(spark, root).collect()
    want = {}
    for r in rows:
        feed = (r["market"], r["feed_month"])
        for c in COMPLETENESS_COLUMNS:
            v = r[c]
            filled = v is not None and v != ""
            n_filled, n = want.get((feed, c), (0, 0))
            want[(feed, c)] = (n_filled + int(filled), n + 1)
    got = {((r["market"], r["feed_month"]), r["column_name"]): (r["filled"], r["products"]) for r in master_completeness(spark, root).collect()}
    assert got == want
