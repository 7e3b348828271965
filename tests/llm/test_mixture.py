import pytest
from pyspark.sql import functions as F

from productmaster.llm.mixture import mix_sources, repeat_counts, source_targets, word_count

SCHEMA = "doc_id long, text string, source string, size string, row string"


def targets_by_resharing(sizes, weights=(1, 2, 3), cap=3):
    """Share out, cap, share the excess among the uncapped, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, total = {}, sum(sizes.values())
    while len(capped) < len(sizes):
        free = [s for s in order if s not in capped]
        share = (total - sum(capped.values())) / sum(weight[s] for s in free)
        over = {s: cap * sizes[s] for s in free if weight[s] * share > cap * sizes[s]}
        if not over:
            return capped | {s: weight[s] * share for s in free}
        capped |= over
    return capped


@pytest.mark.parametrize(
    "sizes", [{"a": 100, "b": 1, "c": 2, None: 50}, {"a": 5}, {"a": 0, "b": 10}, {"x": 1, "y": 1, "z": 1000, "é": 7, "Z": 9}]
)
def test_targets_equal_repeated_resharing(spark, sizes):
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert got == pytest.approx(targets_by_resharing(sizes))


def test_mix_repeats_rows_and_comes_near_targets(spark):
    docs = [(i, " ".join(["w"] * (1 + i % 40)), "ab"[i % 5 == 0], "mine", "kept") for i in range(3000)]
    docs += [(5000, None, None, None, None), (None, "x y", None, None, None), (5001, "", "a", None, None)]
    frame = spark.createDataFrame(docs, SCHEMA)
    counted = repeat_counts(frame).selectExpr("row.source", "size * copies taken", "target", "copies").collect()
    for source in "ab":
        mine = [r for r in counted if r["source"] == source]
        assert sum(r["taken"] for r in mine) == pytest.approx(mine[0]["target"], rel=0.02)
    assert max(r["copies"] for r in counted) <= 3
    mixed = mix_sources(frame)
    assert mixed.columns == frame.columns
    assert mixed.count() == sum(r["copies"] for r in counted)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(frame).collect()))
    assert mix_sources(frame.limit(0)).count() == 0


def test_words_are_split_at_ascii_white_space_only(spark):
    texts = [("a\tb\x0bc d  e\n",), ("",), (None,), (" ",)]
    assert [r[0] for r in spark.createDataFrame(texts, "t string").select(word_count(F.col("t"))).collect()] == [4, 0, 0, 0]
