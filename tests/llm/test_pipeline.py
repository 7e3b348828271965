import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tokenizer_dir, tmp_path):
    """All texts are made up: the insults and the shared footer stand for what should go."""
    clean = [" ".join(f"w{i}x{n}" for n in range(30 + i % 40)) for i in range(300)]
    texts = [t + ("\nSubscribe to our newsletter today" if i % 10 == 0 else "") for i, t in enumerate(clean)]
    texts += [t + " you worthless idiot loser" for t in clean[:60]] + [clean[7], clean[7], None, ""]
    docs = spark.createDataFrame([(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0, int(300 <= i < 360)) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left, stages = docs, dict(corpus_pipeline.STAGES)
    for name in ("toxicity", "line dedup", "near-duplicates"):
        stages[name](spark, left, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        left = spark.read.parquet(f"{tmp_path}/{name}")
        assert left.columns == docs.columns
    rows = {r["doc_id"]: r for r in left.collect()}
    assert sorted(rows) == [*range(300), 362]
    assert all(rows[i]["text"] == clean[i] and rows[i]["n_chars"] == len(clean[i]) for i in range(300))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    whole = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    assert {r["doc_id"] for r in packed} <= set(rows)
    for r in packed[:50]:
        assert np.frombuffer(bytes(r["ids"]), "<u4").tolist() == [*whole.encode(rows[r["doc_id"]]["text"], add_special_tokens=False).ids, 0]
