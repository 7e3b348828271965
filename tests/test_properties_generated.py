"""Generated inputs checked against plain Python readings of the same rules.

All titles and rows here are made up for the test.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from productmaster import functions as PF
from productmaster.operators.base import keep_first
from productmaster.operators.modes import pick_mode
from productmaster.profiles import AS_WRITTEN_PACK_UNIT_PATTERN, AS_WRITTEN_PAIR_UNIT_PATTERN, AS_WRITTEN_QUANTITY_RULES, MARKUP_FRAGMENTS

WORDS = ["Pack", "pack", "PACK", "of", "Package", "Packets", "Packages", "packs", "Pair", "pair", "Repair", "Lens", "Mount",
         "2", "5", "10", "12", "25", "50", "100", "200", "1000", "007", "99999999999", "<sup>", "</sup>", "&reg;", ",", "-"]
SPACES = [" ", "  ", " ", "\t", ""]

titles = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SPACES)), min_size=0, max_size=8).map(
    lambda parts: "".join(w + s for w, s in parts)
)


def _python_corrected(title):
    m = re.search(r"\bpack(?:age)?\s+of\s+(\d+)", title, re.I) or re.search(r"\b(\d+)[\s-]*pack(?:s|ets?|ages?)?\b", title, re.I)
    qty = int(m.group(1)) if m and int(m.group(1)) < 2**31 else 1
    unit = "PR" if re.search(r"\bpair\b", title, re.I) else ("PK" if m else "C62")
    return qty, unit


def _python_as_written(title):
    qty = 1
    for q, pattern in AS_WRITTEN_QUANTITY_RULES:
        if re.search(pattern, title):
            qty = q
    unit = "PR" if re.search(AS_WRITTEN_PAIR_UNIT_PATTERN, title) else ("PK" if re.search(AS_WRITTEN_PACK_UNIT_PATTERN, title) else "C62")
    return qty, unit


def _python_long_desc(title):
    for frag in MARKUP_FRAGMENTS:
        title = title.replace(frag, " ")
    return re.sub(r"\s+", " ", title).strip(" ")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(titles, min_size=50, max_size=80))
def test_title_rules_on_generated_titles(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    t, unit = F.col("t"), F.lit("C62")
    rows = df.orderBy("i").select(
        PF.pack_quantity(t), PF.content_unit(t, unit), PF.pack_quantity_as_written(t), PF.content_unit_as_written(t, unit),
        PF.clean_title(t),
    ).collect()
    for title, r in zip(batch, rows):
        assert (r[0], r[1]) == _python_corrected(title), repr(title)
        assert (r[2], r[3]) == _python_as_written(title), repr(title)
        assert r[4] == _python_long_desc(title), repr(title)


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", "y", "z", None]), st.integers(0, 3)),
    min_size=1, max_size=60,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy)
def test_first_row_and_mode_against_brute_force(spark, rows):
    data = [(i, k, v, w) for i, (k, v, w) in enumerate(rows)]
    df = spark.createDataFrame(data, "ord long, k string, v string, w int")
    first = {r["k"]: (r["ord"], r["v"]) for r in keep_first(df, ["k"], "ord", ["v"]).collect()}
    expect_first = {}
    for o, k, v, _ in data:
        expect_first.setdefault(k, (o, v))
    assert first == expect_first
    modes = {r["k"]: r["v_mode"] for r in pick_mode(df, ["k"], "v", "w").collect()}
    expect = {}
    for k in {d[1] for d in data}:
        totals = {}
        for _, kk, v, w in data:
            if kk == k and v is not None:
                totals[v] = totals.get(v, 0) + w
        if totals:
            expect[k] = min(totals, key=lambda v: (-totals[v], v))
    assert modes == expect
