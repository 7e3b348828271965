"""Mix corpus sources to target weights by repeating or thinning their documents.

Words are summed per source and the target of each source is derived from its weight.
The repetition rate of a source is its target over its size; every document is emitted
floor(rate) times, and once more with a probability equal to the rate's fraction. That
draw is a hash of the document's id and a seed, so reruns and retried tasks agree. A few
very long documents can carry a small source far off its target, so each source uses the
one of several seeds whose draws come nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from productmaster.llm.corpus import WHITE_SPACE, read_table, row_and
from productmaster.operators.sizing import broadcast_if_small
from productmaster.sources.storage import checkpointed

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
SEEDS = 16
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target, rate) from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn. Together the
    targets equal the corpus size. No target exceeds ``max_repeats`` times its source;
    what a capped source leaves is shared among the others by weight. With sources
    ordered by the share at which they hit their cap, the share per weight once the
    first k are capped is greatest exactly at the right k, so one running sum finds it.
    The windows see one row per source, never documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("turn", (F.row_number().over(by_name) - 1) % len(weights))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("turn") + 1))
        .withColumn("cap", F.col("source_size") * float(max_repeats))
    )
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    open_words = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sources.withColumn("share", open_words / open_weight)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("share").over(every)))
        .select(
            "source",
            "source_size",
            "target",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        )
    )


def copies(rate: Column, key: Column, seed: Column) -> Column:
    """How often a document is emitted: floor(rate), plus one with the fraction's probability."""
    draw = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(2**53))
    whole = F.floor(rate)
    return whole + F.when(draw < rate - whole, 1).otherwise(0)


def with_seeds(targets: DataFrame, sizes: DataFrame, seeds: int = SEEDS) -> DataFrame:
    """``targets`` with the seed, of 0 to ``seeds`` - 1, that takes each source nearest its target."""
    drawn = _by_source(sizes, targets).groupBy("source").agg(
        *(F.sum(F.col("size") * copies(F.col("rate"), F.col("key"), F.lit(n))).alias(f"taken{n}") for n in range(seeds)),
        F.first("target").alias("_target"),
    )
    off = F.array(*(F.struct(F.abs(F.col(f"taken{n}") - F.col("_target")), F.lit(n).alias("seed")) for n in range(seeds)))
    return _by_source(targets, drawn.select("source", F.array_min(off)["seed"].alias("seed")))


def _by_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source, null being a source like any other."""
    named = broadcast_if_small(sources, BROADCAST_SOURCES).withColumnRenamed("source", "_source")
    return rows.join(named, rows["source"].eqNullSafe(named["_source"])).drop("_source")


def repeat_counts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = WEIGHTS
) -> DataFrame:
    """``row`` (the whole document), size, source_size, target and copies of each row.

    Null texts count as empty and null sources as one source. Rows that repeat a key
    draw alike. An empty table gives no rows.
    """
    sized = row_and(docs, key=F.col(key), source=F.col(source), size=word_count(F.col(text)))
    sizes = checkpointed(sized.select("key", "source", "size"))
    targets = checkpointed(source_targets(sizes, weights))
    return _by_source(sized, checkpointed(with_seeds(targets, sizes))).select(
        "row", "key", "size", "source_size", "target", copies(F.col("rate"), F.col("key"), F.col("seed")).alias("copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs`` repeated or left out, with their own columns."""
    counted = repeat_counts(docs, **options)
    repeated = counted.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("row.*")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    counted = repeat_counts(read_table(spark, root, "documents"))
    return counted.select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
