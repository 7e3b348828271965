"""Near-duplicate embeddings by an inverted multi-index.

Vectors are scaled to length 1 and cut into halves, each with a codebook of its own. The
pairs of codes form a grid of cells. Every vector is stored in its own cell and visits the
cells nearest to it, in the order of the sum of the distances of its halves to the codes
(multi-sequence order), until the visits reach the target recall. Vectors met on the way
are compared exactly, in double precision. How many visits that takes is measured: for a
bounded set of queries, all rows are searched by brute force. Where few of them have a link,
neighbours at the least cosine are made up for them and must be reached as well.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from productmaster.llm.corpus import read_table
from productmaster.llm.links import chunk_pairs, spanning_links
from productmaster.operators.clusters import components_of_links
from productmaster.sources.storage import checkpointed

LEAST_COSINE = 0.95
TARGET_RECALL = 0.99
#: Vectors that the codebooks are fitted on, and queries that the recall is measured with, at most.
SAMPLE_ROWS = 20_000
RECALL_QUERIES = 2000
#: With fewer linked queries than this, the recall is also measured with made-up neighbours, so many a query.
LEAST_LINKED = 100
NEIGHBOURS = 2
CELL_ROWS = 40
MOST_CODES = 1024
MOST_VISITS = 4096
CHUNK_ROWS = 4096


class MultiIndex:
    """Two codebooks and the number of cells that each vector visits."""

    def __init__(self, sample: np.ndarray, codes: int):
        half = sample.shape[1] // 2
        self.books = [_codebook(part, codes) for part in (sample[:, :half], sample[:, half:])]
        self.visits = 1

    def nearest_cells(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """The cells of each vector in multi-sequence order; the first is its own.

        The cell of the a-th nearest first code and b-th nearest second one follows all
        (a+1)(b+1) - 1 cells that are as near in both, so later ones need no look.
        """
        first, second = self.books
        visits = min(visits, len(first) * len(second))
        half = first.shape[1]
        near = []
        for book, part in ((first, vectors[:, :half]), (second, vectors[:, half:])):
            apart = (book**2).sum(axis=1) - 2 * part @ book.T
            order = np.argsort(apart, axis=1, kind="stable")[:, :visits]
            near.append((order, np.take_along_axis(apart, order, axis=1)))
        (codes_a, apart_a), (codes_b, apart_b) = near
        steps = [(a, b) for a in range(codes_a.shape[1]) for b in range(min(codes_b.shape[1], visits // (a + 1)))]
        a, b = np.array(steps).T
        order = np.argsort(apart_a[:, a] + apart_b[:, b], axis=1, kind="stable")[:, :visits]
        cells = codes_a[:, a].astype(np.int64) * len(second) + codes_b[:, b]
        return np.take_along_axis(cells, order, axis=1)


def _codebook(vectors: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``vectors`` by k-means."""
    rng = np.random.default_rng(1)
    different = np.unique(vectors, axis=0)
    book = different[rng.permutation(len(different))[:codes]].copy()
    for _ in range(rounds):
        nearest = np.argmin((book**2).sum(axis=1) - 2 * vectors @ book.T, axis=1)
        sizes = np.bincount(nearest, minlength=len(book))
        sums = np.stack([np.bincount(nearest, vectors[:, d], len(book)) for d in range(vectors.shape[1])], axis=1)
        book[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return book


def _unit(vectors: pd.Series) -> np.ndarray:
    """The vectors at length 1, in double precision; single numbers get a zero beside them."""
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    if stacked.shape[1] == 1:
        stacked = np.hstack([stacked, np.zeros_like(stacked)])
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.sqrt((stacked**2).sum(axis=1, keepdims=True))


def can_link(key: str, vector: str) -> Column:
    """Whether a row has a key and a vector of finite numbers that are not all zero."""
    value = F.col(vector)
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(key).isNotNull() & value.isNotNull() & ~bad & F.exists(value, lambda x: x != 0), F.lit(False))


def same_vector(vector: str) -> Column:
    """Equal for equal vectors only."""
    return F.struct(F.xxhash64(vector), F.xxhash64(F.lit("same"), vector))


def visits_to(order: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """How many visits in ``order`` reach each of ``cells``; one more than there are where none does."""
    by_cell = np.argsort(order)
    at = by_cell[np.minimum(np.searchsorted(order, cells, sorter=by_cell), len(order) - 1)]
    return np.where(order[at] == cells, at + 1, len(order) + 1)


def fitted_index(stored: DataFrame, least_cosine: float, target_recall: float) -> MultiIndex:
    """Codebooks from a bounded sample, and the visits that the target recall takes over all rows.

    Where the most visits miss too many links, as in a large group of near copies that takes
    up many codes, the codebooks are fitted anew with half the codes. In the end the visits
    reach every cell.
    """
    total = stored.count()
    sample = stored.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
    vectors = _unit(sample["vector"])
    codes = int(np.clip(np.sqrt(total / CELL_ROWS), 1, MOST_CODES))
    queries, ids = vectors[:RECALL_QUERIES], sample["id"].to_numpy()[:RECALL_QUERIES]
    while True:
        index = MultiIndex(vectors, codes)
        parts = np.array_split(queries, -(-len(queries) // 100))
        order = np.concatenate([index.nearest_cells(part, MOST_VISITS).astype(np.int32) for part in parts])
        index.visits = needed_visits(stored, index, queries, ids, order, least_cosine, target_recall)
        if index.visits <= order.shape[1]:
            return index
        codes //= 2


def needed_visits(
    stored: DataFrame, index: MultiIndex, queries: np.ndarray, ids: np.ndarray, order: np.ndarray, least_cosine: float, target_recall: float
) -> int:
    """The visits in ``order`` that find the target share of the queries' links; more than there are if all do not."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _unit(batch["vector"])
            near = (queries @ found.T >= least_cosine) & (ids[:, None] != batch["id"].to_numpy())
            own = index.nearest_cells(found, 1)[:, 0]
            for query in np.flatnonzero(near.any(axis=1)):
                visits, pairs = np.unique(visits_to(order[query], own[near[query]]), return_counts=True)
                yield pd.DataFrame({"query": query, "visits": visits, "pairs": pairs})

    counted = stored.select("id", "vector").mapInPandas(links, "query long, visits long, pairs long")
    # At most one row per query and visit, however many links there are.
    measured = counted.groupBy("query", "visits").agg(F.sum("pairs").alias("pairs")).toPandas()
    visits = _quantile(measured["visits"], measured["pairs"], target_recall)
    if measured["query"].nunique() >= LEAST_LINKED:
        return visits
    made_up = index.nearest_cells(neighbours(np.repeat(queries, NEIGHBOURS, axis=0), least_cosine), 1).reshape(len(queries), -1)
    reached = pd.Series(np.concatenate([visits_to(*cells) for cells in zip(order, made_up)]))
    return max(visits, _quantile(reached, reached * 0 + 1, target_recall))


def neighbours(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each vector of length 1 another one at the given cosine, in a random direction."""
    aside = np.random.default_rng(2).normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    aside /= np.maximum(np.sqrt((aside**2).sum(axis=1, keepdims=True)), np.finfo(float).tiny)
    return cosine * vectors + np.sqrt(1 - cosine**2) * aside


def _quantile(visits: pd.Series, pairs: pd.Series, share: float) -> int:
    """The least number of visits that find ``share`` of the pairs; 1 if there are none."""
    found = pairs.groupby(visits).sum().sort_index().cumsum()
    return int(found.index[np.argmax(found >= share * found.iloc[-1])]) if len(found) else 1


def compare_cell(rows: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links that visitors of a cell find there: (id, n_links, near) per vector.

    A pair in which each visits the other's cell is met twice, once from either side;
    otherwise the visitor counts for both. ``near`` joins what is linked here.
    """
    stored, visitors = rows[~rows["visits"]], rows[rows["visits"]]
    if not len(stored) or not len(visitors):
        return pd.DataFrame({"id": [], "n_links": [], "near": []}, dtype="int64")
    there, here = stored["id"].to_numpy(), visitors["id"].to_numpy()
    linked = (_unit(visitors["vector"]) @ _unit(stored["vector"]).T >= least_cosine) & (here[:, None] != there)
    if rows["low"].iat[0] < rows["high"].iat[0]:
        linked &= visitors["chunk"].to_numpy()[:, None] != stored["chunk"].to_numpy()
    query, found = np.nonzero(linked)
    cells = np.stack(stored["cells"].to_numpy())
    own = visitors["own"].to_numpy()
    once = ~(cells[found] == own[query][:, None]).any(axis=1)
    ids = np.concatenate([here[query], there[found[once]]])
    links = np.concatenate([stored["copies"].to_numpy()[found], visitors["copies"].to_numpy()[query[once]]])
    counted = pd.DataFrame({"id": ids, "n_links": links}).groupby("id", as_index=False).sum()
    node, near = spanning_links(here[query], there[found])
    return pd.concat([counted.assign(near=counted["id"]), pd.DataFrame({"id": node, "n_links": 0, "near": near})])


def near_links(stored: DataFrame, index: MultiIndex, least_cosine: float) -> DataFrame:
    """(id, n_links, near) rows: links counted per vector and cell, and what joins linked vectors."""

    @F.pandas_udf("array<long>")
    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(index.nearest_cells(_unit(vectors), index.visits)), dtype=object)

    placed = checkpointed(stored.withColumn("cells", nearest("vector"))).withColumn("own", F.get("cells", F.lit(0)))
    # A stored vector knows which cells it visits itself; visitors carry no more than their own cell.
    visits = F.transform("cells", lambda c: F.struct(F.lit(True).alias("visits"), c.alias("cell"), F.lit(None).cast("array<long>").alias("cells")))
    there = F.array(F.struct(F.lit(False).alias("visits"), F.col("own").alias("cell"), F.col("cells")))
    met = placed.select("id", "copies", "vector", "own", F.inline(F.concat(there, visits)))
    return (
        chunk_pairs(met, "cell", "id", CHUNK_ROWS)
        .groupBy("cell", "low", "high")
        .applyInPandas(lambda rows: compare_cell(rows, least_cosine), "id long, n_links long, near long")
    )


def near_vector_groups(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", least_cosine: float = LEAST_COSINE, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """(key, n_links, component_id) of every row of ``rows``.

    Vectors that are null, zero or hold null or non-finite numbers link with nothing, nor do
    vectors without a key. Vectors link only with others of as many numbers. Equal vectors are
    compared once and count as often as they occur. Rows that repeat a key with another vector
    have links of their own, unless it is the smallest key of both vectors: then these add up.
    """
    linkable, keys = can_link(key, vector), F.col(key).cast("long").alias("key")
    usable = rows.where(linkable).select(keys, same_vector(vector).alias("same"), F.col(vector).alias("vector"))
    stored = checkpointed(usable.groupBy("same").agg(F.min("key").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    groups = stored.select("same", "id", (F.col("copies") - 1).alias("copies"))
    found = []
    # Vectors of one table mostly have one length.
    for length in [r["length"] for r in stored.select(F.size("vector").alias("length")).distinct().collect()]:
        comparable = stored.where(F.size("vector") == length)
        found.append(near_links(comparable, fitted_index(comparable, least_cosine, target_recall), least_cosine))
    if found:
        links = checkpointed(functools.reduce(DataFrame.unionByName, found))
        others = links.groupBy("id").agg(F.sum("n_links").alias("others"))
        labels = components_of_links(links, "id", "near").withColumnRenamed("node", "id")
        groups = groups.join(others, "id", "left").join(labels, "id", "left")
    else:
        groups = groups.withColumns({"others": F.lit(0), "label": F.col("id")})
    n_links = (F.col("copies") + F.coalesce("others", F.lit(0))).cast("long").alias("n_links")
    linked = usable.select("key", "same").join(groups, "same").select("key", n_links, F.coalesce("label", "id").alias("component_id"))
    alone = rows.where(~linkable).select(keys, F.lit(0).cast("long").alias("n_links"), keys.alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("key", key)


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links, its group, and whether it is the one of its group to keep."""
    groups = near_vector_groups(read_table(spark, root, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
