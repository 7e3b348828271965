"""Find passages of benchmark items in documents through a positional inverted index.

Documents are dealt into shards of a bounded number of words, each with its own postings:
for every word the places where it stands. The index is written once and can be searched
for any items. Items are cut into windows of consecutive words. In each shard a window
starts from the places of its rarest word there, moved back by that word's offset, and is
intersected with the likewise moved places of its other words, the rarest first. What is
left are exact matches. With ``within``, windows are also found whose words stand close
together, in any order.

Only items travel to the shards, a block of bounded size at a time, so postings are never
shuffled, and a passage that all documents share costs no task more than its own shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from productmaster.llm.corpus import read_table, row_and, split_words
from productmaster.sources.storage import fresh_folder

WINDOW = 10
#: Words of a passage that is rearranged or edited stand within so many words of its rarest one.
WITHIN = 15
SHARD_WORDS = 1 << 18
#: Characters of items that are sent to the shards at once.
BLOCK_CHARACTERS = 16_000_000
MOST_CANDIDATES = 1 << 21
NO_WORD = -1

INDEX = "shard long, keys array<string>, starts array<long>, lengths array<long>, words binary, ends binary, places binary"
MATCHES = "array<struct<item:string,first:long,last:long,exact:boolean>>"


def write_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the postings of all words in ``docs`` to a new folder, one row per shard.

    ``words`` holds the shard's different words parted by blanks, and ``places`` the places
    of each in turn, up to its entry in ``ends``. A place between two documents stays free.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId() << 32
        keys, parts, held, number = [], [], 0, _numbering()
        for batch in batches:
            for doc, content in zip(batch["key"], batch["text"]):
                words = split_words(content)
                keys.append(doc)
                parts.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
                held += len(words)
                if held >= SHARD_WORDS:
                    yield _shard_row(shard, keys, parts, number)
                    shard, keys, parts, held, number = shard + 1, [], [], 0, _numbering()
        if keys:
            yield _shard_row(shard, keys, parts, number)

    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).cast("binary").alias("text"))
    rows.mapInPandas(build, INDEX).write.option("compression", "zstd").parquet(path)


def _numbering() -> defaultdict:
    """Numbers new words in the order of their first look-up."""
    number = defaultdict()
    number.default_factory = number.__len__
    return number


def _shard_row(shard: int, keys: list, parts: list[np.ndarray], number: dict) -> pd.DataFrame:
    lengths = np.array([len(p) for p in parts])
    starts = np.cumsum(lengths + 1) - lengths
    words = np.concatenate(parts)
    places = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(words))
    order = np.argsort(words, kind="stable")
    ends = np.cumsum(np.bincount(words, minlength=len(number)))
    row = (shard, keys, starts, lengths, b" ".join(number), ends.astype("<i8").tobytes(), places[order].astype("<u4").tobytes())
    return pd.DataFrame([row], columns=[c.split()[0] for c in INDEX.split(", ")])


class Postings:
    """Places of the wanted words in one shard, in one sorted array of word and place."""

    def __init__(self, row, wanted: dict[bytes, int]):
        own = np.array([wanted.get(w, NO_WORD) for w in bytes(row.words).split()], np.int64)
        sizes = np.diff(np.frombuffer(row.ends, "<i8"), prepend=0)
        word = np.repeat(own, sizes)
        places = np.frombuffer(row.places, "<u4")
        self.sorted = np.sort((word[word >= 0] << 32) + places[word >= 0], kind="stable")
        self.count = np.zeros(len(wanted), np.int64)
        self.count[own[own >= 0]] = sizes[own >= 0]
        self.first = np.cumsum(self.count) - self.count
        self.starts, self.lengths = np.asarray(row.starts), np.asarray(row.lengths)

    def of(self, words: np.ndarray) -> np.ndarray:
        """The places of all ``words`` one after the other."""
        sizes = self.count[words]
        at = np.repeat(self.first[words] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return self.sorted[at] & 0xFFFFFFFF

    def hold(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether each word stands at its place."""
        sought = (words << 32) + places
        return self.sorted[np.minimum(np.searchsorted(self.sorted, sought), len(self.sorted) - 1)] == sought

    def nearest(self, words: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The place next to ``places`` where each word stands from ``low`` to ``high``; -1 if there is none."""
        after = np.searchsorted(self.sorted, (words << 32) + places)
        found = np.full(len(words), -1)
        apart = np.full(len(words), np.iinfo(np.int64).max)
        for at in (after, after - 1):
            key = self.sorted[np.clip(at, 0, len(self.sorted) - 1)]
            place = key & 0xFFFFFFFF
            better = (at >= 0) & (key >> 32 == words) & (low <= place) & (place <= high) & (abs(place - places) < apart)
            found[better], apart[better] = place[better], abs(place - places)[better]
        return found

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, side="right") - 1


class Windows:
    """The different windows of a block of items, and the items that hold each."""

    def __init__(self, items: list[str], texts: list[bytes | None], window: int):
        number, held = _numbering(), defaultdict(set)
        for n, text in enumerate(texts):
            words = tuple(map(number.__getitem__, split_words(text)))
            for at in range(max(1, len(words) - window + 1) if words else 0):
                held[words[at : at + window]].add(n)
        self.items = np.array(items, dtype=object)
        self.wanted = dict(number)
        self.lengths = np.array([len(w) for w in held], np.int64)
        self.words = np.array([w + (NO_WORD,) * (window - len(w)) for w in held], np.int64).reshape(-1, window)
        self.held_by = np.array([n for items in held.values() for n in sorted(items)], np.int64)
        self.sharing = np.array([len(items) for items in held.values()], np.int64)

    def candidates(self, postings: Postings) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(window, order, place of its rarest word) for windows whose words all occur, so many at a time."""
        count = np.where(self.words == NO_WORD, np.iinfo(np.int64).max, postings.count[self.words])
        alive = np.flatnonzero((count > 0).all(axis=1))
        order = np.argsort(count[alive], axis=1, kind="stable")
        rarest = self.words[alive, order[:, 0]]
        size = postings.count[rarest]
        step = np.cumsum(size) // MOST_CANDIDATES
        for some in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(step)) + 1):
            row = np.repeat(some, size[some])
            yield alive[row], order[row], postings.of(rarest[some])

    def exact(self, postings: Postings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, first place, last place) of every place where a window's words stand in order."""
        found = [(np.zeros(0, np.int64),) * 2]
        for window, order, place in self.candidates(postings):
            start = place - order[:, 0]
            for rank in range(1, order.shape[1]):
                offset = order[:, rank]
                word = self.words[window, offset]
                kept = (word == NO_WORD) | postings.hold(word, start + offset)
                window, order, start = window[kept], order[kept], start[kept]
            found.append((window, start))
        window, start = (np.concatenate(parts) for parts in zip(*found))
        return window, start, start + self.lengths[window] - 1

    def near(self, postings: Postings, within: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, first, last place) wherever all its words stand within so many words of its rarest one."""
        found = [(np.zeros(0, np.int64),) * 3]
        for window, order, place in self.candidates(postings):
            first, last = place, place
            document = postings.document(place)
            low, high = postings.starts[document], postings.starts[document] + postings.lengths[document] - 1
            for rank in range(1, order.shape[1]):
                word = self.words[window, order[:, rank]]
                other = postings.nearest(word, place, np.maximum(low, place - within), np.minimum(high, place + within))
                other = np.where(word == NO_WORD, place, other)
                first, last = np.minimum(first, other), np.maximum(last, other)
                kept = other >= 0
                window, order, place, low, high, first, last = (x[kept] for x in (window, order, place, low, high, first, last))
            found.append((window, first, last))
        return tuple(np.concatenate(parts) for parts in zip(*found))

    def passages(self, postings: Postings, window: np.ndarray, first: np.ndarray, last: np.ndarray, exact: bool) -> pd.DataFrame:
        """Matches as stretches of words per document and item, those that overlap or touch joined into one."""
        at = np.cumsum(self.sharing) - self.sharing
        sharing = self.sharing[window]
        row = np.repeat(np.arange(len(window)), sharing)
        item = self.held_by[np.repeat(at[window] - (np.cumsum(sharing) - sharing), sharing) + np.arange(len(row))]
        begin, end = (item << 32) + first[row], (item << 32) + last[row]
        order = np.argsort(begin, kind="stable")
        begin, reach = begin[order], np.maximum.accumulate(end[order])
        # The free place between documents keeps their passages apart.
        new = np.flatnonzero(begin > np.concatenate([[-2], reach[:-1]])[: len(begin)] + 1)
        first = begin[new] & 0xFFFFFFFF
        last = reach[np.append(new, len(reach))[1:] - 1] & 0xFFFFFFFF
        document = postings.document(first)
        starts = postings.starts[document]
        return pd.DataFrame({"nth": document, "item": self.items[begin[new] >> 32], "first": first - starts, "last": last - starts, "exact": exact})


def find_items(
    index: DataFrame, items: DataFrame, window: int = WINDOW, within: int | None = None, item: str = "item_id", text: str = "text"
) -> DataFrame:
    """(key, n_words, matches) of every indexed document; a match has item, first and last word, and exact.

    An item shorter than ``window`` words is one window, one without words none. Exact
    matches cover the words of all windows found; with ``within``, matches that are not exact
    follow for items that the document holds no exact window of. Null texts have no words,
    and a null item id reads as an empty one.
    """
    asked = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text")).distinct()
    blocks = int(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS + 1

    def searched(block: int) -> DataFrame:
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toPandas()
        windows = Windows(rows["item"].tolist(), [t and t.encode() for t in rows["text"]], window)
        shared = index.sparkSession.sparkContext.broadcast(windows)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    yield _matches(row, shared.value, within)

        return index.mapInPandas(search, f"shard long, nth long, key string, n_words long, matches {MATCHES}")

    found = reduce(DataFrame.unionByName, map(searched, range(blocks)))
    if blocks > 1:
        merged = F.flatten(F.collect_list("matches")).alias("matches")
        found = found.groupBy("shard", "nth").agg(F.first("key").alias("key"), F.first("n_words").alias("n_words"), merged)
    return found.select("key", "n_words", "matches")


def _matches(row, windows: Windows, within: int | None) -> pd.DataFrame:
    documents = pd.DataFrame({"shard": row.shard, "nth": np.arange(len(row.keys)), "key": row.keys, "n_words": row.lengths})
    postings = Postings(row, windows.wanted)
    matches = [[] for _ in row.keys]
    if len(postings.sorted) and len(windows.words):
        found = windows.passages(postings, *windows.exact(postings), exact=True)
        if within is not None:
            near = windows.passages(postings, *windows.near(postings, within), exact=False)
            known = pd.MultiIndex.from_frame(found[["nth", "item"]])
            found = pd.concat([found, near[~pd.MultiIndex.from_frame(near[["nth", "item"]]).isin(known)]])
        for nth, *match in found.itertuples(index=False):
            matches[nth].append(dict(zip(("item", "first", "last", "exact"), match)))
    return documents.assign(matches=matches)


def covered_words(matches: F.Column) -> F.Column:
    """How many words of a document lie in any of the matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["first"].alias("first"), m["last"].alias("last"))))

    def cover(so_far: F.Column, span: F.Column) -> F.Column:
        new = F.greatest(span["last"] - F.greatest(span["first"] - 1, so_far["reach"]), F.lit(0))
        return F.struct((so_far["words"] + new).alias("words"), F.greatest(so_far["reach"], span["last"]).alias("reach"))

    nothing = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-1).cast("long").alias("reach"))
    return F.aggregate(spans, nothing, cover, lambda done: done["words"])


def without_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without the rows whose text holds a window of an item; all others stay, repeats included."""
    path = fresh_folder(docs.sparkSession, "word-index")
    write_index(docs.select(F.xxhash64(text).alias("hash"), text), path, "hash", text)
    found = find_items(docs.sparkSession.read.schema(INDEX).parquet(path), items, **options)
    gone = found.where(F.exists("matches", lambda m: m["exact"])).select(F.col("key").cast("long").alias("hash")).distinct()
    return row_and(docs, hash=F.xxhash64(text)).join(gone, "hash", "left_anti").select("row.*")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words inside benchmark passages, the items they come from, and items only nearly held."""
    path = fresh_folder(spark, "word-index")
    write_index(read_table(spark, root, "documents"), path)
    found = find_items(spark.read.schema(INDEX).parquet(path), read_table(spark, root, "benchmark"), within=WITHIN)
    exact = F.filter("matches", lambda m: m["exact"])
    held = F.array_sort(F.array_distinct(exact["item"]))
    near = F.array_sort(F.array_distinct(F.filter("matches", lambda m: ~m["exact"])["item"]))
    return found.select("key", "n_words", covered_words(exact).alias("n_hit"), held.alias("items"), near.alias("near")).select(
        F.col("key").cast("long").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join("near", ",").alias("near_items"),
    )
