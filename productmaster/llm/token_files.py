"""Write a corpus as token ids in searchable compressed files, and read them back.

Documents are put in ascending order and cut into segments of a bounded size. A segment is
one row: its documents, their lengths, and the ids as a wavelet matrix. Each task writes
its segments as one compressed Parquet file, so a lost task leaves no half-written shard,
and any Spark file system will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from productmaster.llm.corpus import read_table
from productmaster.llm.encoding import encoder
from productmaster.llm.wavelet import WaveletMatrix
from productmaster.sources.storage import fresh_folder

END_ID = 1
SEGMENT_TOKENS = 4 << 20
SEGMENT = (
    "shard int, segment int, doc_ids array<long>, lengths array<long>, "
    "n long, width int, zeros array<long>, planes binary, ranks binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text of ``docs``, append ``end_id`` to each, and write them to a new folder.

    Shards follow the order of ``key``, null first, and rows that repeat a key that of their
    texts. Null texts have no ids but the end id.
    ``tokenizer`` is the path of a tokenizer file that all executors can read.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, np.uint32(end_id).astype("<u4").tobytes()
        width = max(encoder(tokenizer).tokenizer.get_vocab_size() - 1, end_id).bit_length()
        shard, segment, keys, parts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def flush() -> pd.DataFrame:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), "<u4"), width)
            row = (shard, segment, keys, [len(p) // 4 for p in parts], matrix.n, width, matrix.zeros, matrix.planes.tobytes(), matrix.ranks.tobytes())
            return pd.DataFrame([row], columns=[c.split()[0] for c in SEGMENT.split(", ")])

        for batch in batches:
            for doc, content in zip(batch["key"].tolist(), batch["text"]):
                keys.append(None if pd.isna(doc) else int(doc))
                parts.append(encode(content) + end)
                held += len(parts[-1]) // 4
                if held >= SEGMENT_TOKENS:
                    yield flush()
                    segment, keys, parts, held = segment + 1, [], [], 0
        if keys:
            yield flush()

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange(F.col("key").asc_nulls_first()).sortWithinPartitions(F.col("key").asc_nulls_first(), "text")
    # As text, since pandas would turn long keys beside a null into floats.
    ordered.withColumn("key", F.col("key").cast("string")).mapInPandas(build, SEGMENT).write.option("compression", "zstd").parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENT).parquet(path)


def token_counts(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """(token, occurrences) over all files, by rank lookups without decoding."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                matrix = WaveletMatrix(row.n, row.width, row.zeros, row.planes, row.ranks)
                yield pd.DataFrame({"token": tokens, "occurrences": [matrix.count(t) for t in tokens]})

    found = read_segments(spark, path).mapInPandas(count, "token long, occurrences long")
    return found.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every stored document; ``start`` counts the ids before it."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = WaveletMatrix(row.n, row.width, row.zeros, row.planes, row.ranks).decode().astype("<u4")
                ends = np.cumsum(row.lengths)
                parts = [ids[a:b].tobytes() for a, b in zip(ends - row.lengths, ends)]
                for at in range(0, len(parts), 1000):
                    some = slice(at, at + 1000)
                    yield pd.DataFrame(
                        {
                            "shard": row.shard,
                            "segment": row.segment,
                            "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids[some]], "Int64"),
                            "within": (ends - row.lengths)[some],
                            "ids": parts[some],
                        }
                    )

    segments = read_segments(spark, path)
    # One row per segment meets here, never documents.
    before = F.sum("n").over(Window.orderBy("shard", "segment").rowsBetween(Window.unboundedPreceding, -1))
    starts = segments.select("shard", "segment", "n").select("shard", "segment", F.coalesce(before, F.lit(0)).alias("before"))
    named = segments.withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
    stored = named.mapInPandas(decode, "shard int, segment int, doc_id long, within long, ids binary")
    # Broadcast, so that the ids stay where they are read.
    return stored.join(F.broadcast(starts), ["shard", "segment"]).select("doc_id", (F.col("before") + F.col("within")).alias("start"), "ids")


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents to files, and report each document's place, length and checksum from them."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return read_documents(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
