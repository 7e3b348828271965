import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from productmaster.llm.token_files import read_documents, token_counts, token_file_digest, write_token_files
from productmaster.llm.wavelet import WaveletMatrix


@pytest.mark.parametrize(("n", "width"), [(0, 5), (1, 1), (511, 7), (512, 16), (5000, 9), (1200, 20)])
def test_wavelet_matrix_equals_the_sequence(n, width):
    ids = np.random.default_rng(n).integers(0, min(2**width, 40), n) * (2**width // 41 + 1) % 2**width
    matrix = WaveletMatrix.build(ids, width)
    assert matrix.decode().tolist() == ids.tolist()
    assert matrix.access(np.arange(n)).tolist() == ids.tolist()
    for token in {*ids[:20].tolist(), 0}:
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert [matrix.select(token, k) for k in range(min(5, len(places)))] == places[:5].tolist()
        assert matrix.select(token, len(places)) is None
        assert matrix.rank(token, n // 2) == (places < n // 2).sum()


def test_files_give_back_every_document(spark, tokenizer_dir, tmp_path):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    docs = {i: f"Document {i} says hello, hello." for i in range(0, 900, 3)} | {5: None, 7: "", 8: "word " * 30000, -4: "É\n漢字"}
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, ids int")
    write_token_files(frame, f"{tmp_path}/tokens", path)
    rows = sorted(read_documents(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r["doc_id"])
    assert [r["doc_id"] for r in rows] == sorted(docs)
    start = 0
    for r in rows:
        ids = np.frombuffer(bytes(r["ids"]), "<u4").tolist()
        assert ids == [*whole.encode(docs[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert r["start"] == start
        start += len(ids)
    hello = whole.encode("hello", add_special_tokens=False).ids[0]
    assert {r["token"]: r["occurrences"] for r in token_counts(spark, f"{tmp_path}/tokens", [hello, 1]).collect()} == {hello: 600, 1: len(docs)}


def test_empty_table_and_repeated_keys(spark, tokenizer_dir, tmp_path):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    frame = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b b")], "doc_id long, text string")
    write_token_files(frame, f"{tmp_path}/few", path)
    assert sorted((r["start"], r["doc_id"] or 0) for r in read_documents(spark, f"{tmp_path}/few").collect()) == [(0, 0), (3, 1), (5, 1)]
    write_token_files(frame.limit(0), f"{tmp_path}/none", path)
    assert read_documents(spark, f"{tmp_path}/none").count() == 0


def test_long_keys_beside_null_keep_their_digits(spark, tokenizer_dir, tmp_path):
    path, long = f"{tokenizer_dir}/word_bpe_49k.json", 2**53 + 1
    frame = spark.createDataFrame([(None, "x"), (long, "a"), (long, None)], "doc_id long, text string").coalesce(1)
    write_token_files(frame, f"{tmp_path}/long", path)
    rows = read_documents(spark, f"{tmp_path}/long").orderBy("start").collect()
    assert [(r["doc_id"], len(r["ids"]) // 4) for r in rows] == [(None, 2), (long, 1), (long, 2)]


def test_written_table_gives_places_and_checksums(spark, tmp_path):
    spark.createDataFrame([(4, None), (2, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    end = zlib.crc32((1).to_bytes(4, "little"))
    got = token_file_digest(spark, str(tmp_path)).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, got.collect())) == [(2, 0, 1, end), (4, 1, 1, end)]


def test_ids_are_not_shuffled_on_reading(spark, tmp_path):
    from productmaster.llm.token_files import SEGMENT, read_documents

    spark.createDataFrame([], SEGMENT).write.parquet(f"{tmp_path}/files")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, -1)
    try:
        plan = read_documents(spark, f"{tmp_path}/files")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
