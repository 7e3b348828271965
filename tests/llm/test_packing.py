import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from productmaster.llm.packing import non_negative_least_squares, pack_documents, packing_plan


def sequences(plan, counts):
    """Lengths by sequence and offset, read off the plan for every rank."""
    filled = {}
    for length, runs in plan.groupby("length"):
        starts = runs["rank"].tolist()
        for row, end in zip(runs.itertuples(), [*starts[1:], counts[length]]):
            for n in range(end - row.rank):
                filled.setdefault(row.sequence_id + n, {})[row.offset] = length
    return filled


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_document_and_wastes_little(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(2048, rng.lognormal(6, 1.2, [40, 3000, 60000, 9000][seed]).astype(int) + 1)
    counts = {int(k): int(v) for k, v in zip(*np.unique(lengths, return_counts=True))}
    filled = sequences(packing_plan(counts), counts)
    assert Counter(x for s in filled.values() for x in s.values()) == counts
    for s in filled.values():
        at = 0
        for offset in sorted(s):
            assert offset == at
            at += s[offset]
        assert at <= 2048
    assert len(filled) <= 1.004 * lengths.sum() / 2048 + 2


def test_edge_histograms():
    assert packing_plan({}).empty
    for counts in ({2048: 5}, {1: 5000}, {1024: 3}, {1025: 3, 1023: 2}, {700: 1}):
        filled = sequences(packing_plan(counts), counts)
        assert len(filled) == -(-sum(k * v for k, v in counts.items()) // 2048) or counts == {1025: 3, 1023: 2}


def test_least_squares_never_goes_negative():
    rng = np.random.default_rng(0)
    a, x = rng.random((30, 12)), np.maximum(0, rng.normal(size=12))
    assert non_negative_least_squares(a, a @ x) == pytest.approx(x, abs=1e-6)
    b = rng.normal(size=30)
    fit = non_negative_least_squares(a, b)
    pull = a.T @ (b - a @ fit)
    assert fit.min() >= 0 and pull.max() < 1e-5 and abs(pull[fit > 0]).max(initial=0) < 1e-5


def test_pieces_cover_documents(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    docs = [(i, "some words here " * (i % 90)) for i in range(400)] + [(1000, None), (1001, "long text " * 5000), (7, "again"), (None, "no key")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, length int")
    rows = pack_documents(frame, path).collect()
    whole = Tokenizer.from_file(path)
    for key, text in docs[400:]:
        own = sorted((r for r in rows if r["doc_id"] == key), key=lambda r: r["start"])
        if key == 7:
            continue
        ids = b"".join(bytes(r["ids"]) for r in own)
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["piece"] for r in own] == list(range(len(own))) and all(r["length"] == 2048 for r in own[1:])
    assert sum(r["piece"] == 0 for r in rows) == len(docs)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]] and zlib.crc32(bytes(r["ids"])) == r["ids_crc32"]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 2048
    assert pack_documents(frame.limit(0), path).count() == 0


def test_long_keys_beside_null_keep_their_digits(spark, tokenizer_dir):
    frame = spark.createDataFrame([(None, "x"), (2**53 + 1, "a")], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in pack_documents(frame, f"{tokenizer_dir}/byte_bpe_50k.json").collect()} == {None, 2**53 + 1}
