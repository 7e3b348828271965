import hashlib
import random

import numpy as np

from productmaster.llm import periodic_runs as runs


def brute_force(words):
    """(start, length, period) of all runs, by comparing words at every distance."""
    found = set()
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                s, e, start = start, i + q, None
                if e - s >= max(6, 4 * q) and not any(words[s : e - p] == words[s + p : e] for p in range(1, q)):
                    found.add((s, e - s, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def text(rng):
    words = []
    for _ in range(rng.randrange(1, 6)):
        few = [f"w{n}" for n in range(rng.choice([1, 2, 3, 400]))]
        piece = rng.choices(few, k=rng.choice([1, 2, 3, 5, 17, 18, 26, 27, 41, 60]))
        words += piece * rng.choice([1, 2, 4, 5]) + piece[: rng.randrange(len(piece))]
    return [w.encode() for w in words]


def test_runs_equal_brute_force():
    rng = random.Random(13)
    texts = [text(rng) for _ in range(120)] + [[], [b"a"], [b"a"] * 5, [b"a"] * 6, [b"a", b"b"] * 90]
    found = runs.runs_of(texts)
    assert [sorted(map(tuple, f.tolist()), key=lambda r: (r[0], r[2])) for f in found] == [brute_force(t) for t in texts]
    assert {int(p) for f in found for p in f[:, 2]} >= {1, 2, 3, 17, 18, 26, 27, 41, 60}
    for words, own in zip(texts, found):
        gone = {i for s, n, q in own.tolist() for i in range(s + q, s + n)}
        assert runs.collapsed(words, own) == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_long_periods_in_long_texts():
    rng = np.random.default_rng(2)
    piece = [b"%d" % n for n in rng.integers(0, 1000, 70000)]
    long = piece[:3000] + piece[10000:40000] * 4 + piece[:50]
    assert [f.tolist() for f in runs.runs_of([[b"x"] * 300000, long, piece])] == [[[0, 300000, 1]], [[3000, 120000, 30000]], []]


def test_report(spark):
    texts = {1: "a b " * 4 + "c", 2: None, 3: "", 4: "one\ttwo\nthree", 5: "x " * 6 + "y y y y y y"}
    frame = spark.createDataFrame([(i, t, "mine") for i, t in texts.items()] + [(None, "z", "mine")], "doc_id long, text string, runs string")
    rows = {r["doc_id"]: [*r][1:] for r in runs.periodic_run_report(frame).collect()}

    def digests(lines, words):
        return [hashlib.sha256(t.encode()).hexdigest() for t in (lines, words)]

    assert rows == {
        1: [1, 0, 8, 2, 4000, *digests("0,8,2\n", "a b c")],
        2: [0, None, None, None, None, *digests("", "")],
        3: [0, None, None, None, None, *digests("", "")],
        4: [0, None, None, None, None, *digests("", "one two three")],
        5: [2, 0, 6, 1, 6000, *digests("0,6,1\n6,6,1\n", "x y")],
        None: [0, None, None, None, None, *digests("", "z")],
    }
    assert runs.periodic_run_report(frame.limit(0)).count() == 0
