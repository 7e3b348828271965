import collections
import random

import numpy as np

from productmaster.llm.cuckoo import CuckooFilter
from productmaster.llm.repeated_lines import LineIndex, document_lines, drop_repeated_lines

BLANK = " \t\n\r\x0b\x0c"


def fold(line):
    return "".join(c.lower() if c < "\x80" else c for c in line.strip(BLANK))


def brute_force(docs, least):
    held = collections.Counter(k for t in docs.values() for k in {fold(x) for x in (t or "").split("\n")} if k)
    return {i: "\n".join(x for x in (t or "").split("\n") if not fold(x) or held[fold(x)] < least) for i, t in docs.items()}


def corpus(seed, n=120):
    rng = random.Random(seed)
    common = ["Subscribe now", " subscribe NOW\t", "É", "é", "", "   ", "x" * 50000]
    return {i: "\n".join(rng.choice([*common, f"own {i} {rng.random()}", f"few {rng.randrange(60)}"]) for _ in range(rng.randrange(12))) for i in range(n)}


def test_lines_of_many_documents_go(spark):
    docs = corpus(1) | {900: None, 901: "", 902: "Subscribe now"}
    frame = spark.createDataFrame([(i, t, "mine") for i, t in docs.items()], "doc_id long, text string, line string")
    rows = drop_repeated_lines(frame, 4).select("row.*", "text", "n_lines", "n_dropped").toDF("doc_id", "old", "line", "text", "n_lines", "n_dropped").collect()
    assert {r["doc_id"]: r["text"] for r in rows} == brute_force(docs, 4)
    assert all(r["n_lines"] == (r["old"] or "").count("\n") + 1 and r["line"] == "mine" for r in rows)
    assert drop_repeated_lines(frame.limit(0)).count() == 0


def test_repeated_rows_are_one_document(spark):
    rows = [(1, "same")] * 5 + [(None, "other")] * 5 + [(2, "same")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r["n_dropped"], r["text"]) for r in drop_repeated_lines(frame, 3).collect()} == {(0, "same"), (0, "other")}
    assert sum(r["n_dropped"] for r in drop_repeated_lines(frame, 2).collect()) == 6


def test_deleting_documents_restores_the_index(spark):
    def lines(docs):
        return document_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))

    first, second = corpus(1), {i + 1000: t for i, t in corpus(2).items()}
    index = LineIndex.empty(spark, 4).insert(lines(first))
    grown = index.insert(lines(second))
    back = grown.delete(lines(second))

    def state(x):
        return {(bytes(r["line"]), r["documents"]) for r in x.counts.collect()}

    def found(x):
        return {(r["document"]["id"], bytes(r["line"])) for r in x.frequent(lines(first | second)).collect()}

    assert state(back) == state(index) != state(grown)
    assert found(back) == found(index) < found(grown)


def test_cuckoo_filter_inserts_grows_and_deletes():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 9000, dtype=np.uint64)
    own = CuckooFilter(buckets=256)
    own.insert(keys)
    own = CuckooFilter.from_bytes(own.to_bytes())
    assert own.contains(keys).all() and len(own.layers) > 1
    own.delete(keys[:4000])
    assert own.contains(keys[4000:]).all()
    assert own.contains(keys[:4000]).mean() < 0.01
    assert own.contains(rng.integers(0, 2**64, 50000, dtype=np.uint64)).mean() < 0.002


def test_deletions_from_several_layers_lose_no_other_key():
    rng = np.random.default_rng(4)
    keys = rng.integers(0, 2**64, 60000, dtype=np.uint64)
    held = CuckooFilter()
    for part in np.split(keys, 12):
        held.insert(part)
    assert len(held.layers) > 2
    gone = rng.permutation(len(keys)) < 30000
    held.delete(keys[gone])
    assert held.contains(keys[~gone]).all() and held.contains(keys[gone]).mean() < 0.01
