"""Scalar rules evaluated by Spark on literal inputs."""

import pytest
from pyspark.sql import functions as F

from productmaster import functions as PF

# Title, as_written (unit, qty), corrected (unit, qty); the order unit is C62.
TITLES = [
    ("Post", "C62", 1, "C62", 1),
    ("Post, Pack of 5", "C62", 5, "PK", 5),
    ("Post, Pack of 50", "C62", 5, "PK", 50),
    ("Post, Pack of 100", "C62", 1, "PK", 100),
    ("Post, Pack of 200", "C62", 20, "PK", 200),
    ("Post, Pack of 10", "C62", 1, "PK", 10),
    ("Post, Pack of 10 Clear", "PK", 10, "PK", 10),
    ("Post, Pack of 1000 Clear", "PK", 1000, "PK", 1000),
    ("Post, Pack of 2 Clear", "PK", 1, "PK", 2),
    ("Post, 2 Pack Blue", "C62", 2, "PK", 2),
    ("Post, 25 Pack Blue", "C62", 1, "PK", 25),
    ("Post, 25 Pack  Blue", "C62", 5, "PK", 25),
    ("Post, Package of 12", "PK", 1, "PK", 12),
    ("Wipes, 10 Packets", "C62", 10, "PK", 10),
    ("Lens Pair", "C62", 1, "PR", 1),
    ("Lens Pair Mounted", "PR", 1, "PR", 1),
    ("Lens Pair Set, Pack of 4 Clear", "PR", 4, "PR", 4),
    ("Repair Kit", "C62", 1, "C62", 1),
]


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_title_rules_both_profiles(spark):
    titles = [t[0] for t in TITLES]
    unit = F.lit("C62")
    assert _eval(spark, titles, lambda c: PF.content_unit_as_written(c, unit)) == [t[1] for t in TITLES]
    assert _eval(spark, titles, PF.pack_quantity_as_written) == [t[2] for t in TITLES]
    assert _eval(spark, titles, lambda c: PF.content_unit(c, unit)) == [t[3] for t in TITLES]
    assert _eval(spark, titles, PF.pack_quantity) == [t[4] for t in TITLES]


def test_title_rules_edge_cases(spark):
    titles = [None, "Pack of 6", "PACK OF 3", "Pack of 99999999999", "2-pack", "Pair"]
    assert _eval(spark, titles, PF.pack_quantity) == [1, 6, 3, 1, 2, 1]
    assert _eval(spark, titles, lambda c: PF.content_unit(c, F.lit("C62"))) == ["C62", "PK", "PK", "PK", "PK", "PR"]
    assert _eval(spark, [None], PF.pack_quantity_as_written) == [1]


def test_round_price_half_even_on_binary_value(spark):
    got = _eval(spark, [1.015, 10.125, 2.675, None, -1.005, 0.125], PF.round_price, "double")
    assert got == [1.01, 10.12, 2.68, None, -1.0, 0.12]


def test_normalize_unit(spark):
    got = _eval(spark, ["Each", "each", "METER", " Each", "Box", None], PF.normalize_unit)
    assert got == ["C62", "C62", "MTR", " EACH", "BOX", None]


def test_null_tokens_exact(spark):
    got = _eval(spark, ["N/A", " N/A", "nan", "NaN", "", "null", "Null", "#N/A N/A", "x"], PF.null_if_token)
    assert got == [None, " N/A", None, None, None, None, "Null", None, "x"]


@pytest.mark.parametrize(
    "url,corrected,as_written",
    [
        ("http://img.partshop.test/images/small/prism_pr1-sm.jpg", "http://img.partshop.test/images/large/prism_pr1-lrg.jpg",
         "http://img.partshop.test/images/large/prilrg_pr1-lrg.jpg"),
        ("http://img.partshop.test/images/small/mount_km1_sm.png", "http://img.partshop.test/images/large/mount_km1_lrg.png",
         "http://img.partshop.test/images/large/mount_km1_lrg.png"),
        ("https://cdn.other.test/smallparts/a-sm.jpg", "https://cdn.other.test/smallparts/a-lrg.jpg",
         "https://cdn.other.test/largeparts/a-lrg.jpg"),
    ],
)
def test_large_image_url(spark, url, corrected, as_written):
    assert _eval(spark, [url], PF.large_image_url) == [corrected]
    assert _eval(spark, [url], lambda c: PF.large_image_url(c, True)) == [as_written]


def test_strip_prefix_only_leading(spark):
    prefix = "http://img.partshop.test/images/small/"
    got = _eval(spark, [prefix + "a.jpg", "https://img.partshop.test/images/small/a.jpg", None], lambda c: PF.strip_prefix(c, prefix))
    assert got == ["a.jpg", "https://img.partshop.test/images/small/a.jpg", None]


def test_descriptions_clean_markup_and_space(spark):
    title = 'Lens<sup>&reg;</sup> Mount  ,  Pack of 5 ' + "x" * 90
    got = _eval(spark, [title], lambda c: F.struct(*PF.descriptions(c, 80)))[0]
    assert got[1].startswith("Lens Mount , Pack of 5 x")
    assert len(got[0]) == 80 and got[1].startswith(got[0])
    raw = _eval(spark, [title], lambda c: F.struct(*PF.descriptions(c, 80, as_written=True)))[0]
    assert raw[1] == title and raw[0] == title[:80]


def test_version_labels(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2026, 3, 1), "EUR")], "d date, c string")
    r = df.select(PF.period_label(F.col("d")), PF.version_tag(F.col("d"), F.col("c"))).first()
    assert tuple(r) == ("MAR 2026", "2026EUR-MAR")
