"""Drop lines that many documents share, with an index that takes documents in and out.

An exact table counts the documents that hold each line. Cuckoo filters, one per shard of
the lines' hashes, hold the lines counted often enough to be dropped. Lines of documents
are tried against the filters first; the few that may be frequent are then looked up in
the exact table, so a filter's false hit never drops a line. Adding and deleting documents
changes the counts and moves only the lines that cross the threshold in or out of the
filters: after a deletion the index is as if the documents had never been there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from productmaster.llm.corpus import read_table, row_and
from productmaster.llm.cuckoo import CuckooFilter
from productmaster.sources.storage import checkpointed

MIN_DOCUMENTS = 10
SHARDS = 1024
#: Filters beyond this size stay unread; their lines all go to the exact table.
FILTER_BYTES = 64 << 20


def line_keys(text: bytes | None) -> list[bytes]:
    """A hash of each line without outer white space and with A-Z lower-cased; b"" for blank lines."""
    return [xxhash.xxh3_128_digest(key) if (key := line.strip().lower()) else b"" for line in (text or b"").split(b"\n")]


def _document(key: Column, text: Column) -> Column:
    """What makes rows one document: their key or, without one, their text."""
    return F.struct(key.alias("id"), F.when(key.isNull(), F.xxhash64(text)).alias("text_hash"))


def document_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(document, line): the distinct line hashes of each document, blank lines left out."""

    @F.pandas_udf("array<binary>")
    def distinct_keys(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({*line_keys(t)} - {b""}) for t in texts], dtype=object)

    lines = F.explode(distinct_keys(F.col(text).cast("binary"))).alias("line")
    return docs.select(_document(F.col(key), F.col(text)).alias("document"), lines)


def _halves(lines: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(lines), "<u8").reshape(-1, 2)


@dataclass(frozen=True)
class LineIndex:
    """``counts`` has (line, documents); ``filters`` has (shard, filter) for frequent lines."""

    counts: DataFrame
    filters: DataFrame
    min_documents: int = MIN_DOCUMENTS

    @classmethod
    def empty(cls, spark: SparkSession, min_documents: int = MIN_DOCUMENTS) -> LineIndex:
        return cls(
            spark.createDataFrame([], "line binary, documents long"),
            spark.createDataFrame([], "shard int, filter binary"),
            min_documents,
        )

    def insert(self, lines: DataFrame) -> LineIndex:
        """With the documents of ``lines`` (see ``document_lines``) added; they must be new."""
        return self._changed(lines, 1)

    def delete(self, lines: DataFrame) -> LineIndex:
        """Without the documents of ``lines``, which must have been inserted before."""
        return self._changed(lines, -1)

    def _changed(self, lines: DataFrame, sign: int) -> LineIndex:
        change = lines.groupBy("line").agg((sign * F.count_distinct("document")).alias("change"))
        both = self.counts.select("line", "documents", F.lit(0).cast("long").alias("change")).unionByName(
            change.select("line", F.lit(0).cast("long").alias("documents"), "change")
        )
        merged = checkpointed(both.groupBy("line").agg(F.sum("documents").alias("before"), F.sum("change").alias("change")))
        after = F.col("before") + F.col("change")
        was, now = F.col("before") >= self.min_documents, after >= self.min_documents
        crossed = merged.where(was != now).select("line", now.alias("enters"), F.pmod(F.xxhash64("line"), F.lit(SHARDS)).cast("int").alias("shard"))

        def updated(stored: pd.DataFrame, moved: pd.DataFrame) -> pd.DataFrame:
            own = CuckooFilter.from_bytes(stored["filter"].iat[0]) if len(stored) else CuckooFilter.for_keys(len(moved))
            for enters, change in ((True, own.insert), (False, own.delete)):
                change(_halves(moved["line"][moved["enters"] == enters])[:, 0])
            shard = (stored if len(stored) else moved)["shard"].iat[0]
            return pd.DataFrame({"shard": [shard], "filter": [own.to_bytes()]})

        filters = self.filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(updated, "shard int, filter binary")
        return LineIndex(merged.select("line", after.alias("documents")).where("documents > 0"), checkpointed(filters), self.min_documents)

    def frequent(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose line enough documents hold."""
        spark = lines.sparkSession
        loaded, room = {}, FILTER_BYTES
        for shard, size in self.filters.select("shard", F.length("filter")).orderBy("shard").collect():
            if size <= room:
                loaded[shard], room = None, room - size
        for row in self.filters.where(F.col("shard").isin(list(loaded))).collect():
            loaded[row["shard"]] = bytes(row["filter"])
        unread = {r["shard"] for r in self.filters.select("shard").collect()} - loaded.keys()
        shared = spark.sparkContext.broadcast((loaded, unread))

        @F.pandas_udf("boolean")
        def may_be_frequent(keys: pd.Series, shards: pd.Series) -> pd.Series:
            filters, open_shards = shared.value
            hashes, shard = _halves(keys)[:, 0], shards.to_numpy()
            hit = np.isin(shard, list(open_shards))
            for s in np.intersect1d(shard, list(filters)):
                mine = shard == s
                hit[mine] = CuckooFilter.from_bytes(filters[s]).contains(hashes[mine])
            return pd.Series(hit)

        tried = lines.where(may_be_frequent("line", F.pmod(F.xxhash64("line"), F.lit(SHARDS)).cast("int")))
        return tried.join(self.counts.where(F.col("documents") >= self.min_documents).select("line"), "line")


def without_frequent_lines(docs: DataFrame, index: LineIndex, lines: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, document, text, n_lines, n_dropped) of every row of ``docs``.

    All lines with a frequent key go, wherever they stand; the others stay in order. Null
    texts count as one empty line. Blank lines always stay.
    """

    @F.pandas_udf("text binary, n_lines long, n_dropped long")
    def cleaned(texts: pd.Series, frequent: pd.Series) -> pd.DataFrame:
        rows = []
        for content, drop in zip(texts, frequent):
            content = content or b""
            parts = content.split(b"\n")
            if drop is None or not len(drop):
                rows.append((content, len(parts), 0))
                continue
            gone = {bytes(d) for d in drop}
            kept = [p for p, k in zip(parts, line_keys(content)) if k not in gone]
            rows.append((b"\n".join(kept), len(parts), len(parts) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    dropped = index.frequent(lines).groupBy("document").agg(F.collect_set("line").alias("frequent"))
    rows = row_and(docs, document=_document(F.col(key), F.col(text)), text=F.col(text).cast("binary"))
    done = rows.join(dropped, "document", "left").select("row", "document", cleaned("text", "frequent").alias("clean"))
    return done.select("row", "document", F.col("clean.text").cast("string").alias("text"), "clean.n_lines", "clean.n_dropped")


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Index ``docs`` and clean them of lines that at least ``min_documents`` of them hold."""
    lines = checkpointed(document_lines(docs, key, text))
    index = LineIndex.empty(docs.sparkSession, min_documents).insert(lines)
    return without_frequent_lines(docs, index, lines, key, text)


def without_repeated_lines(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with the lines that many of them share taken out of ``text``."""
    done = drop_repeated_lines(docs, text=text, **options)
    kept = F.when(F.col("n_dropped") > 0, F.col("text")).otherwise(F.col("row")[text])
    return done.select(*((kept if c == text else F.col("row")[c]).alias(c) for c in docs.columns))


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the digest of what stays."""
    done = drop_repeated_lines(read_table(spark, root, "documents"))
    return done.select(F.col("document.id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
