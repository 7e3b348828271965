import numpy as np

from productmaster.llm.near_vectors import MultiIndex, near_embeddings, near_vector_groups

SCHEMA = "vec_id long, embedding array<float>, id string, cells string"


def brute_force(vectors):
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    label = np.arange(len(ids))
    for _ in ids:
        label = np.minimum(label, np.where(near, label, len(ids)).min(axis=1))
    return {i: (int(near[n].sum()), ids[label[n]]) for n, i in enumerate(ids)}


def test_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 16))
    rows = [c + rng.normal(size=16) * s for c in centres for s in [0, *[0.12] * rng.integers(0, 9)]]
    rows += [centres[0] + rng.normal(size=16) * 0.1 for _ in range(200)] + [centres[1]] * 300 + [centres[2] * 5]
    order = rng.permutation(len(rows))
    vectors = {int(i) + 10: rows[n].astype(np.float32).tolist() for i, n in enumerate(order)}
    odd = {1: None, 2: [0.0] * 16, 3: [float("nan")] * 16, 4: [1.0] * 15 + [float("inf")], 5: [None] * 16}
    frame = spark.createDataFrame([(i, v, "a", "b") for i, v in (vectors | odd).items()] + [(None, centres[1].tolist(), "a", "b")], SCHEMA)
    want = brute_force(vectors)
    for chunk in (4096, 90):
        monkeypatch.setattr("productmaster.llm.near_vectors.CHUNK_ROWS", chunk)
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vector_groups(frame, target_recall=1.0).collect()}
        assert all(got[i] == (0, i) for i in odd) and got.pop(None) == (0, None)
        right = sum(got[i] == want[i] for i in want)
        assert len(got) == len(want) + len(odd) and right >= 0.98 * len(want)
        assert sum(got[i][0] for i in want) >= 0.99 * sum(n for n, _ in want.values())
        assert all(got[i][0] <= want[i][0] for i in want)
    assert near_vector_groups(frame.limit(0)).count() == 0


def test_vectors_of_several_lengths_and_repeated_keys(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.1, 0.0]), (5, [3.0]), (6, [4.0]), (7, [-4.0]), (8, []), (2, [0.0, 1.0]), (9, [0.0, 2.0])]
    frame = spark.createDataFrame([(i, v, "a", "b") for i, v in rows], SCHEMA)
    got = sorted(map(tuple, near_vector_groups(frame, target_recall=1.0).collect()))
    assert [r[0] for r in got] == sorted(i for i, _ in rows)
    assert {r for r in got if r[0] not in (2, 9)} == {(1, 1, 1), (3, 1, 3), (4, 1, 3), (5, 1, 5), (6, 1, 5), (7, 0, 7), (8, 0, 8)}


def test_written_table_gives_links_groups_and_what_to_keep(spark, tmp_path):
    spark.createDataFrame([(3, [1.0, 0.0]), (5, [2.0, 0.0]), (7, [0.0, 1.0])], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = near_embeddings(spark, str(tmp_path)).select("vec_id", "n_links", "component_id", "kept")
    assert sorted(map(tuple, got.collect())) == [(3, 1, 3, True), (5, 1, 3, False), (7, 0, 7, True)]


def links_found(spark, vectors):
    x = np.array(vectors, np.float32)
    rows = near_vector_groups(spark.createDataFrame([(n, v.tolist(), "a", "b") for n, v in enumerate(x)], SCHEMA)).collect()
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    return sum(r["n_links"] for r in rows) / ((x @ x.T >= 0.95).sum() - len(x))


def test_a_large_group_of_near_copies_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr("productmaster.llm.near_vectors.CELL_ROWS", 4)
    monkeypatch.setattr("productmaster.llm.near_vectors.MOST_VISITS", 8)
    rng = np.random.default_rng(5)
    group = rng.normal(size=32) + rng.normal(size=(600, 32)) * 0.14
    assert links_found(spark, [*group, *rng.normal(size=(900, 32))]) > 0.97


def test_rare_near_copies_are_found(spark, monkeypatch):
    monkeypatch.setattr("productmaster.llm.near_vectors.CELL_ROWS", 4)
    monkeypatch.setattr("productmaster.llm.near_vectors.RECALL_QUERIES", 20)
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(3000, 32))
    assert links_found(spark, [*rows, *(rows[:40] + rng.normal(size=(40, 32)) * 0.25)]) > 0.95


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(1)
    sample = rng.normal(size=(500, 8))
    index = MultiIndex(sample, 9)
    first, second = index.books
    for v, cells in zip(sample[:40], index.nearest_cells(sample[:40], 30)):
        apart = ((first - v[:4]) ** 2).sum(axis=1)[:, None] + ((second - v[4:]) ** 2).sum(axis=1)
        assert np.allclose(apart.ravel()[cells], np.sort(apart.ravel())[:30])
