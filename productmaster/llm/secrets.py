"""Find secrets in texts through an inverted index of trigrams.

From each rule's pattern follow trigrams that every match must hold: alternatives of sets,
one set of which must be present as a whole. The index lists, for the trigrams that some
rule needs, the documents that hold them. Postings are intersected per alternative, and
the pattern itself runs only on the documents left. Rules whose pattern forces no trigram
run on every text.
"""

from __future__ import annotations

import re
from itertools import product
from re import _parser as patterns
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from productmaster.llm.corpus import read_table


class Rule(NamedTuple):
    """Matches count when ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
]
RULES = [
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH |ENCRYPTED )?PRIVATE KEY-----"),
    # A first part without the others is matched as well, and dropped for its empty group: so no
    # run of letters is read again from each of its places.
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+(?:\.eyJ([A-Za-z0-9_-]+\.[A-Za-z0-9_-]+))?", 1, 1),
    # Likewise a scheme starts where a run of letters does, or where the match before has ended.
    Rule("url_login", r"(?:(?<![a-z])|(?<=@[a-z]))[a-z]+://[^/\s:@]+:[^/\s:@]+@[A-Za-z0-9]"),
    Rule("bearer", r"(?i)bearer\x20[A-Za-z0-9._~+/=-]+", 0, 27),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("gitlab", r"glpat-[A-Za-z0-9_-]+", 0, 26),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 0, 39),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 0, 24),
    Rule("npm", r"npm_[A-Za-z0-9]+", 0, 40),
]
MOST_ALTERNATIVES = 64
BREAK = "\0"
#: A pattern that is a run of one character class and nothing else.
ONE_CLASS = re.compile(r"\[[^]\\]+\]\+")


def mandatory_trigrams(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams, one of which every match holds as a whole; None if there are none."""
    sets = {frozenset(run[i : i + 3] for run in text.lower().split(BREAK) for i in range(len(run) - 2)) for text in _texts(patterns.parse(pattern))}
    if frozenset() in sets:
        return None
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def _texts(nodes) -> set[str]:
    """The literal texts a pattern can start from, with a break wherever anything may stand."""
    texts = {""}
    for kind, value in nodes:
        name = str(kind)
        if name == "LITERAL":
            here = {chr(value)}
        elif name == "SUBPATTERN":
            here = _texts(value[-1])
        elif name == "BRANCH":
            here = set().union(*map(_texts, value[1]))
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            here = {""} | _texts(value[2])
        elif name == "MAX_REPEAT" and value[0] > 0:
            here = {t + BREAK for t in _texts(value[2])}
        elif name == "AT":
            here = {""}
        else:
            here = {BREAK}
        texts = {a + b for a, b in product(texts, here if len(texts) * len(here) <= MOST_ALTERNATIVES else {BREAK})}
    return texts


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, document) for every given trigram that a text of ``docs`` holds in any case."""
    lowered = docs.select("document", F.lower("text").alias("text"))
    held = F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams))
    return lowered.select("document", F.explode(F.array_compact(held)).alias("trigram"))


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """(document, kinds): the rules one of whose trigram sets the document holds as a whole."""
    wanted = [
        (rule.kind, alternative, trigram, 1 << n, (1 << len(needed)) - 1)
        for rule in rules
        for alternative, needed in enumerate(mandatory_trigrams(rule.pattern) or [])
        for n, trigram in enumerate(sorted(needed))
    ]
    schema = "kind string, alternative int, trigram string, bit long, every long"
    # One row per trigram of a rule: its size follows from the rules, not from the texts.
    queries = F.broadcast(index.sparkSession.createDataFrame(wanted, schema))
    met = index.join(queries, "trigram").groupBy("document", "kind", "alternative", "every").agg(F.bit_or("bit").alias("bits"))
    return met.where("bits = every").groupBy("document").agg(F.collect_set("kind").alias("kinds"))


def _matches(text: Column, rule: Rule) -> Column:
    """All matches of a rule with the text that leads to each."""
    return F.struct(
        F.lit(rule.kind).alias("kind"),
        F.arrays_zip(
            F.split(text, rule.pattern, -1).alias("lead"),
            F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
            F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
        ).alias("parts"),
    )


def secret_spans(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """(document, kind, start, end) of every secret in ``docs``, which has document and text.

    Matches of one rule never overlap; those of different rules may. Positions count code
    points from 0, ``end`` being exclusive. Null and empty texts hold none.
    """
    by_kind = {r.kind: mandatory_trigrams(r.pattern) for r in rules}
    indexed = [r for r in rules if by_kind[r.kind]]
    needed = sorted({t for sets in by_kind.values() for s in sets or [] for t in s})
    found = docs.join(candidates(trigram_index(docs, needed), indexed), "document")
    verified = found.select(
        "document",
        F.explode(F.array_compact(F.array(*(F.when(F.array_contains("kinds", r.kind), _matches(F.col("text"), r)) for r in indexed)))).alias("m"),
    )
    for rule in rules:
        if not by_kind[rule.kind]:
            # Short runs of a class are everywhere, so one of full length is looked for first. Any
            # other pattern is sought as it is: ``least`` does not count the characters of its last part.
            long_run = rule.pattern.removesuffix("+") + f"{{{rule.least}}}" if ONE_CLASS.fullmatch(rule.pattern) else rule.pattern
            scanned = docs.where(F.col("text").rlike(long_run)).select("document", _matches(F.col("text"), rule).alias("m"))
            verified = verified.unionByName(scanned)
    parts = verified.select("document", "m.kind", F.posexplode("m.parts").alias("nth", "part"))
    lengths = parts.select(
        "document", "kind", "nth",
        F.length("part.lead").alias("lead"), F.length("part.match").alias("match"), F.length("part.value").alias("value"),
    )
    return _placed(lengths, rules)


def _placed(parts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Turn lengths of leads and matches into positions, and keep the matches that are long enough."""
    so_far = Window.partitionBy("document", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("lead") + F.coalesce("match", F.lit(0))).over(so_far)
    least = F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.least)))
    placed = parts.withColumn("end", end).where(F.col("match").isNotNull() & (F.col("value") >= least[F.col("kind")]))
    return placed.select("document", "kind", (F.col("end") - F.col("match")).alias("start"), "end")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: secrets of each base kind, the digest of their spans, and the spans of all kinds."""
    docs = read_table(spark, root, "documents").select(
        F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")).alias("document"), "text"
    )
    base = [r.kind for r in BASE_RULES]
    order = F.create_map(*(F.lit(x) for n, r in enumerate(RULES) for x in (r.kind, n)))
    span = F.struct("start", order[F.col("kind")].alias("order"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    # A row that is repeated in the table gives its spans once.
    found = secret_spans(docs).distinct().groupBy("document").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in base),
        F.array_sort(F.collect_list(span)).alias("spans"),
    )
    spans = F.coalesce("spans", F.array().cast("array<struct<start:long,order:int,span:string>>"))
    base_spans = F.filter(spans, lambda s: s["order"] < len(base))
    return docs.select("document").join(found, "document", "left").select(
        F.col("document.id").alias("doc_id"),
        *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(F.array_join(base_spans["span"], ","), 256).alias("base_sha256"),
        F.array_join(spans["span"], ",").alias("spans"),
    )
