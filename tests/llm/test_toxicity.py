import random

import numpy as np
from pyspark.sql import functions as F

from productmaster.llm.toxicity import VOTERS, LabelModel, is_held_out, telling_starts, toxicity_scorer, without_toxic

# All texts are made up for the tests; "zorvik..." stands for an insult that only the labels know.
SYLLABLES = ["ta", "re", "mo", "lin", "es", "ka", "du", "vo"]


def corpus(n=600, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(SYLLABLES, k=rng.randrange(1, 5))) for _ in range(rng.randrange(20, 120))]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["idiot", "worthless"]) if i % 2 else "zorvik" + rng.choice(SYLLABLES))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "mine") for i, t, _ in rows] + [(9000, None, None), (None, "", None)], "doc_id long, text string, score string")
    # Held-out labels are turned round: a scorer that read them would fail below.
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(9000, None), (None, 1)], "doc_id long, toxic int")
    labels = labels.withColumn("toxic", F.when(is_held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    score = toxicity_scorer(docs, labels)
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score("text").alias("s")).collect()
    truth = {i: y for i, _, y in rows}
    tested = [(r["s"] >= 0.7) == bool(truth[r["doc_id"]]) for r in scored if r["held_out"] and r["doc_id"] in truth]
    assert len(tested) > 150 and sum(tested) >= 0.97 * len(tested)
    assert all(0 <= r["s"] <= 1 for r in scored) and [r["s"] < 0.7 for r in scored if r["doc_id"] in (None, 9000)] == [True, True]
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns and 470 <= kept.count() <= 490


def test_telling_starts_are_learned(spark):
    frame = spark.createDataFrame([(t, y) for _, t, y in corpus()], "text string, toxic int")
    starts = telling_starts(frame)
    assert {"zorvik", "idiot"} <= set(starts) and not any(s[:4] in ("tare", "molin", "kadu") for s in starts)


def test_word_lists_teach_without_labels(spark):
    rows = [(i, t.replace("zorvik", "moron "), y) for i, t, y in corpus(200)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    score = toxicity_scorer(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", score("text").alias("s")).collect()}
    assert min(scores[i] for i, _, y in rows if y) > max(scores[i] for i, _, y in rows if not y)
    assert without_toxic(docs, labels).count() == 160
    assert without_toxic(docs.limit(0), labels).count() == 0


def test_many_texts_may_share_a_telling_start(spark):
    frame = spark.range(1900).select(F.lit("what an idiot").alias("text"), (F.col("id") < 1600).cast("int").alias("toxic"))
    assert telling_starts(frame) == []
    more = frame.union(spark.range(9000).select(F.lit("a fine day"), F.lit(0)))
    assert "idiot" in telling_starts(more)


def test_sums_of_the_label_model_equal_brute_force(spark):
    rows = [(0b1011, None, 3), (0b1, 1, 2), (0, 0, 7), (0b110, None, 1), (0b1, 0, 4), (0, None, 20)]
    model, n = LabelModel(), len(VOTERS)
    texts, together = [0.0, 0.0], np.zeros((2, n, n))
    for votes, toxic, times in rows:
        odds = model.prior / (1 - model.prior)
        for v in range(n):
            clean, bad = model.fires[:, v]
            odds *= bad / clean if votes >> v & 1 else (1 - bad) / (1 - clean)
        share = odds / (1 + odds) if toxic is None else toxic
        for side, part in enumerate((1 - share, share)):
            texts[side] += part * times
            for v in range(n):
                for w in range(n):
                    together[side, v, w] += part * times * (votes >> v & 1) * (votes >> w & 1)
    patterns = spark.createDataFrame(rows, "votes long, toxic int, texts long")
    sums = model._sums(patterns)
    assert np.allclose(sums["texts"], texts) and np.allclose(sums["together"], together)
    fitted = LabelModel().fit(patterns, rounds=1)
    assert np.allclose(fitted.fires[1, 0], (together[1, 0, 0] + 0.1) / (texts[1] + 1)) and np.isclose(fitted.prior, texts[1] / 37)
