"""Pack documents into training sequences of a fixed number of tokens.

Which documents share a sequence depends on their lengths alone, and there are no more
lengths than tokens in a sequence. So the plan is made from the histogram of lengths:
patterns of up to three documents that fill a sequence are fitted to it by non-negative
least squares, their repeat counts are rounded down, and what is left is packed best-fit
by decreasing length. Each document then finds its place from its rank among documents of
its length. Ranks are counted within each task's file and offset by the files before it,
so even if most documents have one length, no task sees more than its share.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from productmaster.llm.corpus import read_table
from productmaster.llm.encoding import encoder
from productmaster.sources.storage import fresh_folder

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Lengths are fitted in this many steps; patterns hold at most three documents.
STEPS = 256
PIECE = "doc_id long, piece int, start long, length int, ids_crc32 long, shard int, nth long, ids binary"


def non_negative_least_squares(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """x >= 0 that brings ``patterns @ x`` nearest ``wanted``, by the active-set method."""
    x = np.zeros(patterns.shape[1])
    active: list[int] = []
    for _ in range(3 * len(wanted)):
        pull = patterns.T @ (wanted - patterns @ x)
        pull[active] = 0
        best = int(np.argmax(pull))
        if pull[best] <= 1e-7 * max(1.0, wanted.max()):
            break
        active.append(best)
        while True:
            fit = np.linalg.lstsq(patterns[:, active], wanted, rcond=None)[0]
            if fit.min() > 0:
                break
            now = x[active]
            low = fit <= 0
            step = np.min(now[low] / np.maximum(now[low] - fit[low], 1e-300))
            now += step * (fit - now)
            x[:] = 0
            kept = [(p, v) for p, v in zip(active, now) if v > 1e-9]
            active = [p for p, _ in kept]
            x[active] = [v for _, v in kept]
            if not active:
                break
        if active:
            x[:] = 0
            x[active] = fit
    return x


def fitted_patterns(counts: dict[int, int], capacity: int, steps: int = STEPS) -> list[tuple[int, list[int]]]:
    """(repeats, lengths) of sequences that fill up with two or three documents each.

    Lengths are rounded up to a step, so a pattern of steps that add up to the capacity
    always fits. Repeat counts never use more documents than there are.
    """
    step = -(-capacity // steps)
    last = capacity // step
    stock: dict[int, list[list[int]]] = {}
    for length in sorted(counts):
        stock.setdefault(-(-length // step), []).append([length, counts[length]])
    wanted = np.array([sum(c for _, c in stock.get(s, [])) for s in range(last + 1)], float)
    shapes = [(a, last - a) for a in range(1, last // 2 + 1)]
    shapes += [(a, b, last - a - b) for a in range(1, last // 3 + 1) for b in range(a, (last - a) // 2 + 1)]
    shapes = [s for s in shapes if all(wanted[p] for p in s)]
    if not shapes:
        return []
    patterns = np.zeros((last + 1, len(shapes)))
    for n, shape in enumerate(shapes):
        for part in shape:
            patterns[part, n] += 1
    repeats = np.floor(non_negative_least_squares(patterns, wanted) + 1e-6).astype(int)
    planned = []
    for n in np.argsort(-repeats, kind="stable"):
        left = int(repeats[n])
        while left > 0:
            # As many sequences as the lengths now on top of each part's stock allow.
            tops = [next((e for e in stock[part] if e[1]), None) for part in shapes[n]]
            if None in tops:
                break
            uses = Counter(id(e) for e in tops)
            run = min(left, *(e[1] // uses[id(e)] for e in tops))
            if run == 0:
                break
            for e in tops:
                e[1] -= run
            planned.append((run, [e[0] for e in tops]))
            left -= run
    for entries in stock.values():
        for length, count in entries:
            counts[length] = count
    return planned


def best_fit(counts: dict[int, int], capacity: int, planned: list[tuple[int, list[int]]]) -> list[tuple[int, list[int]]]:
    """Pack the documents in ``counts`` by decreasing length, each into the fullest sequence with room.

    Sequences that look alike are handled together. ``planned`` ones take part with the room they have.
    """
    room: dict[int, list[tuple[int, list[int]]]] = {}
    for repeats, lengths in planned:
        room.setdefault(capacity - sum(lengths), []).append((repeats, lengths))
    spaces = sorted(room)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                repeats, lengths = room[space].pop()
                if not room[space]:
                    del room[space], spaces[at]
                used = min(left, repeats)
                changed = [(space - length, used, [*lengths, length]), (space, repeats - used, lengths)]
            else:
                each = capacity // length
                used = min(left, each) if left < each else left // each * each
                each = min(each, used)
                changed = [(capacity - each * length, used // each, [length] * each)]
            left -= used
            for space, repeats, lengths in changed:
                if repeats:
                    if space not in room:
                        bisect.insort(spaces, space)
                    room.setdefault(space, []).append((repeats, lengths))
    return [entry for entries in room.values() for entry in entries]


def packing_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Where the documents of each length go: (length, rank, sequence_id, offset) per run of ranks.

    The document of rank r, in the run that starts at ``rank``, goes to ``offset`` in the
    sequence ``sequence_id`` + r - ``rank``.
    """
    left = dict(counts)
    sequences = best_fit(left, capacity, fitted_patterns(left, capacity))
    runs, first, taken = [], 0, Counter()
    for repeats, lengths in sequences:
        offset = 0
        for length in lengths:
            runs.append((length, taken[length], first, offset))
            taken[length] += repeats
            offset += length
        first += repeats
    return pd.DataFrame(runs, columns=["length", "rank", "sequence_id", "offset"], dtype="int64").sort_values(["length", "rank"])


def write_pieces(
    docs: DataFrame, path: str, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
    key: str = "doc_id", text: str = "text", keep_ids: bool = True,
) -> None:
    """Encode ``docs`` and write their pieces of at most ``capacity`` tokens to a new folder.

    Longer documents are cut into full pieces, the first taking what is over. ``nth``
    counts the pieces of one length within a task's file.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, np.uint32(end_id).astype("<u4").tobytes()
        shard, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, content in zip(batch["key"].tolist(), batch["text"]):
                ids = encode(content) + end
                total = len(ids) // 4
                bounds = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    own = ids[4 * a : 4 * b]
                    rows.append((doc, piece, a, b - a, zlib.crc32(own), shard, seen[b - a], own if keep_ids else None))
                    seen[b - a] += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE.split(", ")])

    # Keys go as text, since pandas would turn long ones beside a null into floats.
    texts = docs.select(F.col(key).cast("long").cast("string").alias("key"), F.col(text).alias("text"))
    pieces = texts.mapInPandas(cut, PIECE.replace("doc_id long", "doc_id string"))
    pieces.withColumn("doc_id", F.col("doc_id").cast("long")).write.parquet(path)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, **options) -> DataFrame:
    """Every piece of every row of ``docs`` with its sequence and its offset there.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers. Null texts are
    empty documents of one end id. Rows that repeat a key are packed like any other.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "packed-pieces")
    write_pieces(docs, path, tokenizer, capacity, **options)
    pieces = spark.read.schema(PIECE).parquet(path)
    sizes = pieces.groupBy("length", "shard").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "shard", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    plan = packing_plan(histogram, capacity)
    places = (plan["length"].to_numpy() << 40 | plan["rank"].to_numpy(), plan["rank"].to_numpy(), plan["sequence_id"].to_numpy(), plan["offset"].to_numpy())
    shared = spark.sparkContext.broadcast(places)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, first, sequence, offset = shared.value
        run = np.searchsorted(keys, length.to_numpy(np.int64) << 40 | rank.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + rank.to_numpy() - first[run], "offset": offset[run]})

    placed = pieces.join(before, ["length", "shard"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "place.sequence_id", "place.offset", "ids"
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed: the place, length and checksum of each piece."""
    docs = read_table(spark, root, "documents")
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", keep_ids=False).drop("ids")
