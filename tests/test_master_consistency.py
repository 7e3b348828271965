"""The master agrees with the step queries that define its columns, and the title
rules agree with a plain Python reading of the rules on every real title."""

import re

import pytest
from pyspark.sql import functions as F

from productmaster.plans import products
from productmaster.plans.master import build_master, build_master_as_written
from productmaster.profiles import AS_WRITTEN_PACK_UNIT_PATTERN, AS_WRITTEN_PAIR_UNIT_PATTERN, AS_WRITTEN_QUANTITY_RULES, MARKUP_FRAGMENTS

KEY = ["market", "feed_month", "item_id"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


@pytest.fixture(scope="module")
def master(spark, root):
    return build_master(spark, root).collect()


def _by_key(rows):
    return {(r["market"], r["feed_month"], r["item_id"]): r for r in rows}


@pytest.mark.parametrize(
    "query,columns",
    [
        ("base_tier_products", ["price", "order_unit", "group_id"]),
        ("category_gap_fill", ["level3", "unspsc"]),
        ("pack_size_inference", ["content_unit", "pack_qty"]),
        ("clean_descriptions", ["short_desc", "long_desc"]),
        ("product_keywords", ["keyword"]),
        ("media_links", ["image_small", "image_large", "image_large_url", "page_url"]),
        ("trade_code_imputation", ["eccn", "commodity", "eccn_imputed", "commodity_imputed"]),
        ("eclass_translation", ["eclass5_1", "eclass6_0", "eclass6_2", "eclass7_0", "eclass7_1", "eclass10_0_1", "eclass10_1"]),
    ],
)
def test_master_columns_equal_step_queries(spark, root, master, query, columns):
    step = _by_key(getattr(products, query)(spark, root).collect())
    m = _by_key(master)
    assert set(step) == set(m)
    for k, row in m.items():
        assert [row[c] for c in columns] == [step[k][c] for c in columns], (k, query)


def test_master_customer_unit_is_standard_dialect(spark, root, master):
    names = products.customer_unit_names(spark, root).where(F.col("dialect") == "standard").collect()
    step = _by_key(names)
    for k, row in _by_key(master).items():
        assert row["customer_unit"] == step[k]["customer_unit"]


def _titles(spark, root):
    _, base = products._products(spark, root)
    return [(r["item_id"], r["market"], r["feed_month"], r["ptitle"], r["order_unit"]) for r in base.collect()]


def _corrected(title, unit):
    if title is None:
        return 1, unit
    m = re.search(r"\bpack(?:age)?\s+of\s+(\d+)", title, re.I) or re.search(r"\b(\d+)[\s-]*pack(?:s|ets?|ages?)?\b", title, re.I)
    qty = int(m.group(1)) if m and int(m.group(1)) < 2**31 else 1
    if re.search(r"\bpair\b", title, re.I):
        return qty, "PR"
    return qty, "PK" if m else unit


def _as_written(title, unit):
    if title is None:
        return 1, unit
    qty = 1
    for q, pattern in AS_WRITTEN_QUANTITY_RULES:
        if re.search(pattern, title):
            qty = q
    if re.search(AS_WRITTEN_PAIR_UNIT_PATTERN, title):
        unit = "PR"
    elif re.search(AS_WRITTEN_PACK_UNIT_PATTERN, title):
        unit = "PK"
    return qty, unit


def _descriptions(title):
    if title is None:
        return None, None
    for frag in MARKUP_FRAGMENTS:
        title = title.replace(frag, " ")
    text = re.sub(r"\s+", " ", title).strip(" ")
    return text[:80], text


def test_title_rules_match_python_reading(spark, root):
    titles = _titles(spark, root)
    got = _by_key(products.pack_size_inference(spark, root).collect())
    got_aw = _by_key(products.pack_size_as_written(spark, root).collect())
    desc = _by_key(products.clean_descriptions(spark, root).collect())
    for item, market, month, title, unit in titles:
        k = (market, month, item)
        assert (got[k]["pack_qty"], got[k]["content_unit"]) == _corrected(title, unit), title
        assert (got_aw[k]["pack_qty"], got_aw[k]["content_unit"]) == _as_written(title, unit), title
        assert (desc[k]["short_desc"], desc[k]["long_desc"]) == _descriptions(title), title


def test_as_written_master_keeps_raw_titles(spark, root):
    aw = _by_key(build_master_as_written(spark, root).collect())
    for item, market, month, title, _ in _titles(spark, root):
        r = aw[(market, month, item)]
        assert r["long_desc"] == title and r["short_desc"] == (title[:80] if title is not None else None)
