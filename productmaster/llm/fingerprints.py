"""SimHash document fingerprints and the search for all near ones.

Every pair of adjoining words is a term, weighted by its letters, so that pairs of short
function words say little. The hash of a term votes, with its weight, for or against each
of 64 bits; the fingerprint holds the bits that won. Texts that share most of their terms
then agree in most bits.

Search permutes the fingerprint's blocks: with ``blocks`` blocks, two fingerprints within
``radius`` bits agree wholly on at least ``blocks - radius`` of them. One table per choice
of that many blocks, keyed by their bits, therefore finds every pair within the radius,
and no others need comparing.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from productmaster.llm.corpus import WHITE_SPACE, read_table
from productmaster.sources.storage import checkpointed

BITS = 64
RADIUS = 3
BLOCKS = 5
QUERY_EVERY = 50
#: Two 32-bit counters share one sum: a bit of the hash's lower half and one of its upper half.
LANES = 0x0000000100000001


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` of every text; texts without words get fingerprint 0.

    ``keys`` identify a text. Votes are summed where the text is read, so one row of
    sums per text is shuffled, never its words.
    """
    words = F.split(F.coalesce(F.col(text), F.lit("")), f"[{WHITE_SPACE}]+")
    pairs = texts.select(*keys, words.alias("words")).select(
        *keys, F.inline(F.arrays_zip(F.col("words").alias("first"), F.slice("words", 2, 2**30).alias("second")))
    )
    weight = F.length("first") + F.coalesce(F.length("second"), F.lit(0))
    votes = pairs.select(*keys, F.xxhash64("first", "second").alias("hash"), weight.cast("long").alias("weight"))
    summed = votes.groupBy(*keys).agg(
        F.sum("weight").alias("weight"),
        *(F.sum(F.shiftright("hash", n).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"lanes{n}") for n in range(BITS // 2)),
    )
    fingerprint = F.lit(0).cast("long")
    for n in range(BITS // 2):
        for bit, votes_for in (
            (n, F.col(f"lanes{n}").bitwiseAND(F.lit(0xFFFFFFFF))),
            (n + BITS // 2, F.shiftrightunsigned(f"lanes{n}", 32)),
        ):
            fingerprint = fingerprint.bitwiseOR(F.when(votes_for * 2 > F.col("weight"), F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(0))
    return summed.select(*keys, fingerprint.alias("fingerprint"))


def differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Share of agreeing bits: 1 for equal fingerprints, about 0.5 for unrelated texts."""
    return 1 - differing_bits(a, b) / BITS


def permuted_tables(radius: int, blocks: int) -> list[tuple[int, ...]]:
    """The blocks that key each table: every choice of ``blocks - radius`` of them."""
    return list(combinations(range(blocks), blocks - radius))


def block(value: Column, n: int, blocks: int) -> Column:
    """The bits of block ``n`` of a fingerprint cut into ``blocks``."""
    width = -(-BITS // blocks)
    return F.shiftrightunsigned(value, n * width).bitwiseAND(F.lit(2 ** min(width, BITS - n * width) - 1))


def near_fingerprints(queries: DataFrame, stored: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """(query, found) pairs of distinct fingerprints at most ``radius`` bits apart, each once.

    Both inputs hold ``fingerprint``. A pair that meets in several tables counts in the
    first of them only. More blocks make longer keys, hence smaller buckets and more tables.
    """
    tables = permuted_tables(radius, blocks)

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        value = F.col("fingerprint")
        entries = [
            F.struct(F.lit(t).alias("table"), F.xxhash64(*(block(value, n, blocks) for n in kept)).alias("key"))
            for t, kept in enumerate(tables)
        ]
        return rows.select("fingerprint").distinct().select(value.alias(name), F.inline(F.array(*entries)))

    same = [block(F.col("query"), n, blocks) == block(F.col("found"), n, blocks) for n in range(blocks)]
    first_table = F.lit(False)
    for t, kept in enumerate(tables):
        here = F.col("table") == t
        for n in range(max(kept)):
            here = here & (same[n] if n in kept else ~same[n])
        first_table = first_table | (here & same[max(kept)])
    met = keyed(queries, "query").join(keyed(stored, "found"), ["table", "key"])
    return met.where((differing_bits(F.col("query"), F.col("found")) <= radius) & first_table).select("query", "found")


def next_keys(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``next``, a struct of the following key; after the last comes the first.

    Keys are dealt into ordered ranges; only the first key of each range meets the others.
    """
    keyed = checkpointed(rows.repartitionByRange(F.col(key).asc_nulls_first()).withColumn("slice", F.spark_partition_id()))
    firsts = keyed.groupBy("slice").agg(F.min(F.struct(key)).alias("first"))
    firsts = firsts.select(
        "slice",
        F.coalesce(F.lead("first").over(Window.orderBy("first")), F.min("first").over(Window.partitionBy())).alias("_following"),
    )
    within = Window.partitionBy("slice").orderBy(F.col(key).asc_nulls_first())
    return (
        keyed.withColumn("_next", F.lead(F.struct(key)).over(within))
        .join(firsts, "slice")
        .withColumn("next", F.coalesce("_next", "_following"))
        .drop("slice", "_next", "_following")
    )


def edited_by_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text with its last half replaced by the start of the next document's text.

    Gives (key, text, next, edited), ``next`` being the following key. Rows that share a
    key, null included, are one document with the smallest of their texts.
    """
    texts = docs.groupBy(F.struct(F.col(key).alias("id")).alias("key")).agg(F.coalesce(F.min(text), F.lit("")).alias("text"))
    sizes = texts.select(F.col("key.id").alias("id"), F.floor(F.length("text") / 2).alias("half"))
    order = next_keys(sizes, "id").select(F.struct("id").alias("key"), "next", "half")
    starts = texts.withColumnRenamed("key", "next").join(order, "next").select("key", "next", F.expr("left(text, half)").alias("start"))
    kept = F.expr("left(text, length(text) - floor(length(text) / 2))")
    return texts.join(starts, "key").select("key", "text", "next", F.concat(kept, "start").alias("edited"))


def hex_digits(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, and how alike they are.

    ``n_near`` counts the other documents within the search radius of every fiftieth
    document by id; it is null for the others.
    """
    texts = edited_by_next(read_table(spark, root, "documents"))
    facts = ["key", "next", "n_chars", "edited_sha256"]
    both = texts.select(
        "key",
        "next",
        F.length("text").cast("long").alias("n_chars"),
        F.unhex(F.sha2("edited", 256)).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("form", "text"),
    )
    prints = checkpointed(fingerprints(both, [*facts, "form"]))
    own, edited = prints.where("form = 0").drop("form"), prints.where("form = 1")
    after = own.select(F.col("key").alias("next"), F.col("fingerprint").alias("next_fingerprint"))

    stored = own.groupBy("fingerprint").agg(F.count("*").alias("documents"))
    asked = own.where(F.col("key.id") % QUERY_EVERY == 0)
    found = near_fingerprints(asked, stored).join(stored.withColumnRenamed("fingerprint", "found"), "found")
    near = found.groupBy(F.col("query").alias("fingerprint")).agg((F.sum("documents") - 1).alias("n_near"))

    mine, theirs = F.col("fingerprint"), F.col("edited_fingerprint")
    return (
        own.join(edited.select("key", F.col("fingerprint").alias("edited_fingerprint")), "key")
        .join(after, "next")
        .join(near, "fingerprint", "left")
        .select(
            F.col("key.id").alias("doc_id"),
            "n_chars",
            F.lower(F.hex("edited_sha256")).alias("edited_sha256"),
            hex_digits(mine).alias("fingerprint"),
            hex_digits(theirs).alias("edited_fingerprint"),
            likeness(mine, theirs).alias("near_edited"),
            likeness(mine, F.col("next_fingerprint")).alias("near_next"),
            F.when(F.col("key.id") % QUERY_EVERY == 0, F.col("n_near")).alias("n_near"),
        )
    )
