import hashlib
import random

from pyspark.sql import functions as F

from productmaster.llm.fingerprints import document_fingerprints, edited_by_next, fingerprints, near_fingerprints

SCHEMA = "doc_id long, text string, next string, half string, key string"


def bits_apart(a, b):
    return bin((a ^ b) & (2**64 - 1)).count("1")


def test_search_finds_every_near_pair_once(spark):
    rng = random.Random(3)
    values = [rng.randrange(-(2**63), 2**63) for _ in range(60)] + [0, -1]
    for v in list(values):
        for flips in (1, 2, 3, 4, 5):
            near = v & (2**64 - 1)
            for bit in rng.sample(range(64), flips):
                near ^= 1 << bit
            values.append(near - 2**64 if near >= 2**63 else near)
    frame = spark.createDataFrame([(v,) for v in values + values[:9]], "fingerprint long")
    queries = frame.where("fingerprint % 2 = 0")
    for blocks in (4, 5):
        got = [tuple(r) for r in near_fingerprints(queries, frame, radius=3, blocks=blocks).collect()]
        want = {(a, b) for a in values if a % 2 == 0 for b in values if bits_apart(a, b) <= 3}
        assert len(got) == len(set(got)) and set(got) == want


def test_fingerprint_equals_counted_votes(spark):
    texts = [(1, "the cat sat on the mat"), (2, "x"), (3, ""), (4, None), (5, "the cat  sat\ton the mat"), (6, "a b " * 30000)]
    frame = spark.createDataFrame(texts, "id long, text string")
    got = {r["id"]: r["fingerprint"] for r in fingerprints(frame, ["id"]).collect()}
    assert got[1] == got[5] and got[3] == got[4] == 0
    words = "the cat sat on the mat".split()
    terms = spark.createDataFrame(list(zip(words, [*words[1:], None])), "a string, b string").select(F.xxhash64("a", "b"), "a", "b").collect()
    votes = [sum((1 if h >> n & 1 else -1) * (len(a) + len(b or "")) for h, a, b in terms) for n in range(64)]
    assert got[1] & (2**64 - 1) == sum(1 << n for n, v in enumerate(votes) if v > 0)


def test_edited_text_takes_the_start_of_the_next_document(spark):
    docs = [(7, "abcdefg", "c", "l", "k"), (9, "😀é", None, None, None), (None, "odd", None, None, None), (12, None, None, None, None), (30, "z" * 50, None, None, None), (7, "zz", None, None, None)]
    got = {r["key"]["id"]: r["edited"] for r in edited_by_next(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == {None: "oda", 7: "abcd😀é", 9: "😀", 12: "", 30: "z" * 25 + "odd"}
    assert edited_by_next(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_over_a_written_table(spark, tmp_path):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota".split()) for _ in range(80)) for _ in range(120)]
    texts[50] = texts[51] = texts[100]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    assert sorted(rows) == list(range(120))
    for i, t in enumerate(texts):
        after, half = texts[(i + 1) % 120], len(t) // 2
        edited = t[: len(t) - half] + after[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        prints = {j: int(rows[j]["fingerprint"], 16) for j in (i, (i + 1) % 120)}
        assert rows[i]["near_next"] == 1 - bits_apart(*prints.values()) / 64
        near = sum(bits_apart(prints[i], int(r["fingerprint"], 16)) <= 3 for r in rows.values()) - 1
        assert rows[i]["n_near"] == (near if i % 50 == 0 else None)
    assert rows[50]["near_next"] == 1 and rows[50]["n_near"] >= 2
    assert sum(r["near_edited"] > r["near_next"] for r in rows.values()) > 100
