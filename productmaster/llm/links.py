"""Work on groups of rows that are compared with each other in tasks.

A group may hold a large share of all rows. It is cut into chunks, and each pair of
chunks becomes a group of its own, dealt out anew, so no task reads more than it must.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productmaster.operators.sizing import broadcast_if_small
from productmaster.sources.storage import checkpointed

#: Groups of more than one chunk are looked up without a shuffle where there are no more than these.
MOST_LARGE_GROUPS = 1_000_000


def chunk_pairs(rows: DataFrame, key: str, by: str, chunk_rows: int) -> DataFrame:
    """``rows`` with (low, high, chunk): each row once for every pair its chunk belongs to.

    Groups of ``key`` with up to ``chunk_rows`` rows are one chunk; larger ones are dealt
    by a hash of ``by``, so a repeated task deals alike. In a pair with low < high only
    rows of different chunks need comparing. The pairs of one group lie in many partitions.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count("*") / chunk_rows).cast("int").alias("_chunks"))
    large = broadcast_if_small(checkpointed(sizes.where("_chunks > 1")), MOST_LARGE_GROUPS)
    dealt = rows.join(large, key, "left").withColumn("chunks", F.coalesce("_chunks", F.lit(1))).drop("_chunks")
    dealt = dealt.withColumn("chunk", F.pmod(F.xxhash64(by, F.lit("chunk")), F.col("chunks")).cast("int"))
    return (
        dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("low", F.least("chunk", "_other"))
        .withColumn("high", F.greatest("chunk", "_other"))
        .drop("_other", "chunks")
        # Without this, rows stay where the join put them, and a group's pairs all meet in one task.
        .repartition(key, "low", "high")
    )


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node) that join the same nodes as the links a[i] - b[i].

    The result has one link per node at most, however many links there were.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[x], label[y])
        hooked = label.copy()
        for end in (x, y):
            np.minimum.at(hooked, label[end], least)
            np.minimum.at(hooked, end, least)
        hooked = hooked[hooked]
        if (hooked == label).all():
            moved = label != np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]
        label = hooked
