import hashlib
import random
import re

import pytest

from productmaster.llm import contamination
from productmaster.llm.contamination import INDEX, contamination_report, find_items, without_contaminated, write_index

# All texts are made up for the tests.
WORDS = ["the", "of", "Lens", "é", "n7", "mirror", "Post", "and", "ÀB"]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, held = words_of(text), set(), set()
    for item, content in items:
        asked = words_of(content)
        for window in {tuple(asked[n : n + 10]) for n in range(max(1, len(asked) - 9))} - {()}:
            for n in range(len(words) - len(window) + 1):
                if tuple(words[n : n + len(window)]) == window:
                    hit |= set(range(n, n + len(window)))
                    held.add("" if item is None else str(item))
    return len(words), len(hit), len(held), hashlib.sha256(",".join(sorted(held)).encode()).hexdigest(), bool(hit)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(12)
    items = [(n, " ".join(rng.choices(WORDS, k=rng.choice([0, 1, 3, 9, 10, 11, 30])))) for n in range(40)]
    items += [(50, None), (None, "lens lens mirror"), (51, items[5][1]), items[7], (7, "another text of item seven")]
    texts = [None, "", "the", "of " * 2000]
    for _ in range(150):
        parts = [" ".join(rng.choices(WORDS, k=rng.randrange(12)))]
        for _ in range(rng.randrange(3)):
            words = (rng.choice(items)[1] or "").split()
            at = rng.randrange(len(words) + 1)
            parts += [", ".join(words[at : at + rng.choice([9, 10, 12, 40])]), "x" * rng.randrange(2)]
        texts.append("\n".join(parts).upper() if rng.random() < 0.2 else " ".join(parts))
    return items, texts


def write(spark, path, items, texts):
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = [(i, t, "mine") for i, t in enumerate(texts)] + [(3, texts[3], "mine"), (2**60 + 1, "of", None), (None, "no id", "mine")]
    spark.createDataFrame(rows, "doc_id long, text string, key string").write.parquet(f"{path}/documents.parquet")
    return rows


@pytest.mark.parametrize("shard, block, candidates", [(1 << 18, 1 << 24, 1 << 21), (50, 300, 7)])
def test_report_equals_brute_force(spark, tmp_path, monkeypatch, corpus, shard, block, candidates):
    for name, value in (("SHARD_WORDS", shard), ("BLOCK_CHARACTERS", block), ("MOST_CANDIDATES", candidates)):
        monkeypatch.setattr(contamination, name, value)
    items, texts = corpus
    rows = write(spark, tmp_path, items, texts)
    got = sorted((tuple(r)[:6] for r in contamination_report(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted(((i, *brute_force(t, items)) for i, t, _ in rows), key=str)


def test_words_that_stand_close_together(spark, tmp_path):
    texts = ["one four two three", "one x two three four", "one two three four", "four three x x x x one two", "one two three", "one two three four five three four one two"]
    write_index(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "index"))
    items = spark.createDataFrame([(1, "one two three four"), (2, "five")], "item_id long, text string")
    found = find_items(spark.read.schema(INDEX).parquet(str(tmp_path / "index")), items, within=4)
    got = {int(r["key"]): [tuple(m) for m in r["matches"]] for r in found.collect()}
    assert got == {
        0: [("1", 0, 3, False)], 1: [("1", 0, 4, False)], 2: [("1", 0, 3, True)], 3: [], 4: [],
        5: [("1", 0, 3, True), ("2", 4, 4, True)],
    }


def test_contaminated_documents_go(spark):
    docs = spark.createDataFrame([(1, "say one two three", "a"), (None, "clean", "b"), (1, "clean", "c"), (2, None, "d"), (3, "one  Two, three", "e")], "doc_id long, text string, row string")
    items = spark.createDataFrame([(9, "one two three")], "item_id long, text string")
    left = without_contaminated(docs, items)
    assert left.columns == docs.columns and {r["row"] for r in left.collect()} == {"b", "c", "d"}
    assert without_contaminated(docs, items.limit(0)).count() == 5 and without_contaminated(docs.limit(0), items).count() == 0
