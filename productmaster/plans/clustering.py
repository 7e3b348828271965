"""Duplicate detection and category learning over the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productmaster.operators.base import clean_catalog
from productmaster.operators.classify import fit_predict, holdout_flag
from productmaster.operators.clusters import connected_components
from productmaster.plans.products import KEY, _products
from productmaster.sources.tables import Tables


def normalised_title(title):
    """White-space runs as one space, trimmed and case-folded; empty becomes null."""
    t = F.lower(F.upper(F.trim(F.regexp_replace(title, r"(?U)\s+", " "))))
    return F.when(t != "", t)


def duplicate_product_clusters(spark, root: str) -> DataFrame:
    """Part numbers linked transitively through identical normalised titles or page links."""
    clean = clean_catalog(Tables(spark, root).raw_catalog()).where(F.col("partnum").isNotNull())
    by_title = clean.select(F.concat(F.lit("t:"), normalised_title(F.col("ptitle"))).alias("key"), F.col("partnum").alias("node"))
    by_page = clean.select(F.concat(F.lit("p:"), F.col("pagelink")).alias("key"), F.col("partnum").alias("node"))
    nodes = clean.select(F.col("partnum").alias("node")).distinct()
    edges = by_title.unionByName(by_page).where(F.col("key").isNotNull()).distinct()
    labels = connected_components(edges, "key", "node")
    # Cluster sizes by a partial aggregate joined back, not a window: one giant
    # component must not land in a single task.
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size")).where(F.col("cluster_size") >= 2)
    out = nodes.join(labels, "node", "inner").join(sizes, "label", "inner")
    return out.select(F.col("node").alias("partnum"), F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint"))


def _title_head(title):
    return F.nullif(F.trim(F.split(title, ",").getItem(0)), F.lit(""))


def _title_noun(title):
    return F.nullif(F.lower(F.regexp_extract(_title_head(title), r"(?U)(\w+)\s*$", 1)), F.lit(""))


def category_classifier(spark, root: str) -> DataFrame:
    """Predict each product's category (level2) where it is missing, with a holdout check."""
    _, products = _products(spark, root, cols=["ptitle", "level3", "unspsccode"])
    p = products.withColumn("is_holdout", F.col("level2").isNotNull() & holdout_flag(F.col("item_id")))
    train = p.where(F.col("level2").isNotNull() & ~F.col("is_holdout"))
    score = p.where(F.col("level2").isNull() | F.col("is_holdout"))
    features = [
        ("f_head", _title_head(F.col("ptitle"))),
        ("f_level3", F.col("level3")),
        ("f_unspsc", F.col("unspsccode")),
        ("f_noun", _title_noun(F.col("ptitle"))),
    ]
    pred = fit_predict(train, score, "level2", features, "predicted_level2")
    return pred.select(*KEY, "predicted_level2", "is_holdout")


def unspsc_classifier(spark, root: str) -> DataFrame:
    """Suggest UNSPSC codes for products without one, with a holdout check."""
    _, products = _products(spark, root, cols=["ptitle", "level3", "level4", "unspsccode"])
    p = products.withColumn("is_holdout", F.col("unspsccode").isNotNull() & holdout_flag(F.col("item_id")))
    train = p.where(F.col("unspsccode").isNotNull() & ~F.col("is_holdout"))
    score = p.where(F.col("unspsccode").isNull() | F.col("is_holdout"))
    features = [
        ("f_l2l3", F.when(F.col("level3").isNotNull(), F.concat_ws("|", F.coalesce("level2", F.lit("")), "level3"))),
        ("f_level3", F.col("level3")),
        ("f_head", _title_head(F.col("ptitle"))),
        ("f_level4", F.col("level4")),
        ("f_noun", _title_noun(F.col("ptitle"))),
        ("f_level2", F.col("level2")),
    ]
    pred = fit_predict(train, score, "unspsccode", features, "predicted_unspsc")
    return pred.select(*KEY, "predicted_unspsc", "is_holdout")
