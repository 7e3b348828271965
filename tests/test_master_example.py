"""The eight-row worked example through the whole master, under both profiles."""

import pytest

from productmaster.plans.master import build_master, build_master_as_written
from tests.fixtures import eight_row_example, write_delivery


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    catalog, trade = eight_row_example()
    return write_delivery(spark, str(tmp_path_factory.mktemp("example")), catalog, trade)


def _rows(df):
    return {r["item_id"]: r.asDict() for r in df.collect()}


def test_corrected(spark, delivery):
    m = _rows(build_master(spark, delivery))
    assert sorted(m) == ["A", "C", "D", "E", "F"]
    expect = {
        "A": (10.12, 202, "EAR99", "111", "Optics, Lens"),
        "C": (1.01, 202, "6A005", "111", "Optics, Lens"),
        "D": (None, 202, "6A005", "333", "Optics, Mirror"),
        "E": (5.0, 204, "EAR99", "222", "Lens"),
        "F": (7.0, 205, "EAR99", "111", "Mounts, Post"),
    }
    for item, (price, group, eccn, unspsc, keyword) in expect.items():
        r = m[item]
        assert (r["price"], r["group_id"], r["eccn"], r["unspsc"], r["keyword"]) == (price, group, eccn, unspsc, keyword), item
    assert m["D"]["eccn_imputed"] and not m["A"]["eccn_imputed"]
    assert m["A"]["customer_unit"] == "PCE" and m["A"]["order_unit"] == "C62"


def test_as_written(spark, delivery):
    m = _rows(build_master_as_written(spark, delivery))
    expect = {
        "A": ("111", "Sale, Kits"),
        "C": ("111", "Optics, Lens"),
        "D": ("333", "Optics, Mirror"),
        "E": (None, "nan, nan"),
        "F": ("111", "Mounts, Post"),
    }
    for item, (unspsc, keyword) in expect.items():
        assert (m[item]["unspsc"], m[item]["keyword"]) == (unspsc, keyword), item
