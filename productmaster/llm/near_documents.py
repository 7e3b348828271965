"""SimHash near-duplicates by tiled exact comparison of fingerprints.

A fingerprint bit is set when it is set in over half the hashes of a text's shingles.
Distinct fingerprints are compared tile by tile: numpy takes the exclusive or of all
pairs of two tiles and counts its bits. Tiles are ordered by their fingerprints' own bit
counts, and pairs of tiles whose counts differ by more than the radius are skipped,
because the distance is at least that difference.

Comparing every tile with every other would grow with the square of the corpus. Two
fingerprints within the radius agree wholly on some of their blocks, so only
fingerprints with equal bits there meet. The number of such bits follows the corpus size,
which keeps a group near one tile's size and loses no pair.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from productmaster.llm.corpus import read_table, row_and
from productmaster.llm.fingerprints import block, hex_digits, permuted_tables
from productmaster.llm.links import chunk_pairs, spanning_links
from productmaster.operators.clusters import components_of_links
from productmaster.sources.storage import checkpointed

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
TILE = 1024
CHUNK_ROWS = 16 * TILE
VOTES_AT_ONCE = 1 << 15


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the bits of the XXH64 hashes of all word shingles; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[n:] for n in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = b"".join([xxhash.xxh64_digest(b" ".join(s), HASH_SEED) for s in shingles])
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 * VOTES_AT_ONCE):
        some = np.frombuffer(hashes, np.uint8, min(8 * VOTES_AT_ONCE, len(hashes) - at), at).reshape(-1, 8)
        votes += np.unpackbits(some, axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes) // 8).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(text.cast("binary"))


def near_in_tiles(values: np.ndarray, sides: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of ``values`` within ``radius`` bits, compared tile by tile.

    With ``sides``, only pairs from different sides count.
    """
    bits = np.bitwise_count(values)
    order = np.argsort(bits, kind="stable")
    values, bits = values[order], bits[order].astype(int)
    found = [(values[:0], values[:0])]
    for i in range(0, len(values), TILE):
        a = values[i : i + TILE]
        reach = np.searchsorted(bits, bits[min(i + TILE, len(bits)) - 1] + radius, side="right")
        for j in range(i, reach, TILE):
            b = values[j : j + TILE]
            x, y = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
            keep = x + i < y + j
            if sides is not None:
                keep &= sides[order[x + i]] != sides[order[y + j]]
            found.append((a[x[keep]], b[y[keep]]))
    return tuple(np.concatenate(ends) for ends in zip(*found))


def near_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``radius`` bits of each other.

    Chains of links are kept whole, but a group of near copies gives one link per
    fingerprint and task, not one per pair.
    """
    distinct = checkpointed(prints.select("fingerprint").distinct())
    wanted_bits = max(0, math.ceil(math.log2(max(1, distinct.count() / tile))))
    blocks = next(b for b in range(radius + 1, 2 * radius + 2) if b == 2 * radius + 1 or (b - radius) * (64 // b) >= wanted_bits)
    value = F.col("fingerprint")
    keys = []
    for t, kept in enumerate(permuted_tables(radius, blocks)):
        key, free = F.lit(t).cast("long"), wanted_bits
        for n in kept:
            taken = min(free, 64 // blocks)
            key = F.shiftleft(key, taken).bitwiseOR(block(value, n, blocks).bitwiseAND(F.lit(2**taken - 1)))
            free -= taken
        keys.append(key)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        a, b = near_in_tiles(values, rows["chunk"].to_numpy() if rows["low"].iat[0] < rows["high"].iat[0] else None, radius)
        node, smallest = spanning_links(a.view(np.int64), b.view(np.int64))
        return pd.DataFrame({"a": node, "b": smallest})

    met = chunk_pairs(distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key")), "key", "fingerprint", CHUNK_ROWS)
    return met.groupBy("key", "low", "high").applyInPandas(compare, "a long, b long")


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(document, fingerprint, near_group, component_id) of every row.

    ``document`` is the struct (id, text_hash). ``near_group`` names the rows linked
    through near fingerprints; ``component_id`` is the smallest key among them, null only
    if none has one. Null texts are empty, and empty texts link with each other.
    """
    document = F.struct(F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"))
    prints = checkpointed(docs.select(document.alias("document"), simhash(F.col(text), shingle_words).alias("fingerprint")))
    labels = components_of_links(near_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    smallest = prints.groupBy("fingerprint").agg(F.min("document.id").alias("smallest"))
    grouped = checkpointed(smallest.join(labels, "fingerprint", "left").withColumn("near_group", F.coalesce("label", "fingerprint")))
    components = grouped.groupBy("near_group").agg(F.min("smallest").alias("component_id"))
    return prints.join(grouped.select("fingerprint", "near_group").join(components, "near_group"), "fingerprint")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest key.

    Ties go to the smallest hash of the text; rows equal in both are copies of each other.
    """
    groups = near_groups(docs, key, text, **options)
    first = F.min(F.struct(F.col("document.id").isNull(), F.col("document").alias("document")))
    kept = groups.groupBy("near_group").agg(first.alias("first")).select("first.document")
    rows = row_and(docs, document=F.struct(F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("text_hash")))
    return rows.join(kept, "document", "left_semi").dropDuplicates(["document"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its near-duplicates."""
    groups = near_groups(read_table(spark, root, "documents"))
    return groups.select(F.col("document.id").alias("doc_id"), hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")
