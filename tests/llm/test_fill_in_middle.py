import hashlib
import random
import re

from productmaster.llm.fill_in_middle import arrange, restore, with_middles_last, fill_in_middle_report

# All texts are made up for the tests.
PARTS = ["word", "Ünï", " ", "\n", "😀", "7", "<P", "<", "S>", "..", "\x00", "é"]


def brute_force(key, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text or ""
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def corpus():
    rng = random.Random(11)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(400)]
    return [*texts, "", None, "a", "a <M> b", "long texts too " * 50000]


def test_report_equals_brute_force(spark, tmp_path):
    texts = corpus()
    frame = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)] + [(3, texts[3], "mine")], "doc_id long, text string, form string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    rows = fill_in_middle_report(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 1 and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        *want, output = brute_force(r["doc_id"], texts[r["doc_id"]])
        assert [*r] == [r["doc_id"], *want, sha256(output), sha256(texts[r["doc_id"]])]


def test_every_form_is_restored():
    for n, text in enumerate(corpus()):
        for rates in ({"plain_percent": 0, "spm_percent": 0}, {"plain_percent": 0, "spm_percent": 100}):
            done = arrange(text and text.encode(), str(n), **rates)
            assert restore(done.output, done.form).joined().decode() == (text or "")
            assert hashlib.sha256(done.output).hexdigest() == done.sha256


def test_columns_and_odd_rows_stay(spark):
    frame = spark.createDataFrame([(1, "one two", "x"), (None, "three", None), (2, None, "y")], "doc_id long, text string, output string")
    done = with_middles_last(frame, plain_percent=0)
    assert done.schema == frame.schema and {(r["doc_id"], r["output"]) for r in done.collect()} == {(1, "x"), (None, None), (2, "y")}
    assert {len(r["text"]) for r in done.collect()} == {16, 14, 0}
    assert with_middles_last(frame.limit(0)).count() == 0
