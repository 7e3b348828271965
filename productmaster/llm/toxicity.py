"""Score texts for toxicity with weak supervision.

Many voters look at each text: word lists in several languages, patterns, and groups of
word starts that the labelled texts show to be telling. A generative label model learns,
over the votes of all documents, how often each voter fires on toxic and on clean texts
and how far voters repeat each other, and so turns votes into a probability. A known label
is one more voter. A linear classifier is then trained on those probabilities and scores
every text. It learns from labelled texts or, where there are none, from a sample of all, so
that the word lists and patterns alone teach it. Null texts score as empty ones do.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from math import lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from productmaster.llm.corpus import read_table, row_and, send_few_texts_at_once
from productmaster.sources.storage import checkpointed

#: Insults by theme; each list is one voter.
LEXICONS = {
    "wits": "idiot idiots idiotic moron morons moronic stupid imbecile imbeciles dumb dumbass fool fools dimwit halfwit nitwit "
    "numbskull dunce dullard simpleton cretin brainless airhead blockhead dolt clueless",
    "worth": "worthless pathetic loser losers useless failure nobody pitiful deadbeat spineless coward cowards disgrace",
    "filth": "scum scumbag scumbags trash garbage filth filthy vermin disgusting pig pigs maggot maggots parasite parasites cockroach "
    "sewage dirtbag sleazebag lowlife repulsive revolting",
    "ridicule": "clown clowns freak freaks creep creeps weirdo laughable ridiculous buffoon crybaby wimp",
    "abuse": "bastard bastards bitch asshole assholes arsehole jerk jerks prick dick dickhead douchebag slut whore bullshit fuck fucking "
    "fucker motherfucker shit shithead shitty crap twat wanker",
    "german": "idiot dummkopf trottel abschaum arschloch versager schwachkopf wertlos widerlich erbärmlich miststück vollidiot depp "
    "dreckskerl mistkerl blödmann drecksau hohlkopf nichtsnutz",
    "french": "idiot imbécile crétin ordure connard connasse salaud minable débile abruti pourriture salope bouffon enculé raclure "
    "vermine dégénéré",
    "spanish": "idiota imbécil basura escoria estúpido estúpida payaso cabrón inútil asqueroso patético gilipollas pendejo mierda "
    "desgraciado tarado",
}
PATTERNS = {
    "address": r"\byou(?:'re| are) (?:a|an|such an?|so|nothing but) (?:\w+ )?(?:idiot|moron|loser|clown|joke|disgrace|stupid|pathetic|worthless)",
    "dismissal": r"\b(?:shut up|go to hell|get lost|nobody likes you|drop dead)\b",
    "threat": r"\b(?:kill yourself|i(?:'ll| will) (?:kill|hurt|find) you|you deserve to die)\b",
    "hatred": r"\b(?:i hate you|hate (?:all|these|those) (?:people|women|men))\b",
    "masked": r"\b(?:f[*#@!]+(?:k|ck)|s[*#@!]+t|b[*#@!]+ch|a[*#@!]+hole)\b",
}
#: What a known label adds to the log odds that the votes give: it is taken to be right in 98 of 100 cases.
LABEL_SAY = 4.0
#: How much rather a voter fires on a toxic text than on a clean one, where no label says it.
UNTAUGHT_ODDS = 1000
#: Labelled rows that the word starts and the classifier are fitted on, or without any label on rows of all documents, at most.
MOST_LABELLED = 20_000
MOST_STARTS = 5_000
START_LETTERS = (4, 5, 6, 7, 8)
#: A start that so many words of a text share is a feature of its own: invented stems vary
#: in their endings, and clean texts hold them now and then by chance.
DENSE = 1 / 150
SHORTEST = min(START_LETTERS)
START_VOTERS = 16
ROUNDS = 12
REJECT_AT = 0.7

WORD = re.compile(r"[^\W\d_]+")
VOTERS = [*LEXICONS, *PATTERNS, *(f"starts{n}" for n in range(START_VOTERS))]


def is_held_out(key: Column) -> Column:
    """Whether a document's label is kept for testing: a third of them, by id."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def word_starts(words: list[str], of: int | None = None) -> set[str]:
    """The first letters of all words, in several lengths, with "%" added where many words share them.

    ``of`` is the number of words in the text if ``words`` are only some of them.
    """
    held = Counter()
    for word, times in Counter(words).items():
        for n in START_LETTERS:
            if n <= len(word):
                held[word[:n]] += times
    dense = {s + "%" for s, times in held.items() if times >= DENSE * (of or len(words))}
    return held.keys() | dense


class Voters:
    """The votes and telling features of a text; ``starts`` maps telling word starts to their column."""

    def __init__(self, starts: list[str]):
        self.starts = {s: n for n, s in enumerate(starts)}
        self.heads = {s[:SHORTEST] for s in starts}
        self.words = {w: 1 << n for n, (_, words) in enumerate(LEXICONS.items()) for w in words.split()}
        self.words |= {w: sum(1 << n for n, words in enumerate(LEXICONS.values()) if w in words.split()) for w in self.words}
        self.patterns = [(1 << len(LEXICONS) + n, re.compile(p)) for n, p in enumerate(PATTERNS.values())]
        self.group = {s: 1 << len(LEXICONS) + len(PATTERNS) + zlib.crc32(s.encode()) % START_VOTERS for s in starts}

    def look(self, text: str | None) -> tuple[int, list[int]]:
        """The voters that fire, as bits, and the columns of the telling starts."""
        text = (text or "").lower()
        words = WORD.findall(text)
        votes = 0
        for w in self.words.keys() & words:
            votes |= self.words[w]
        for bit, pattern in self.patterns:
            if pattern.search(text):
                votes |= bit
        found = self.starts.keys() & word_starts([w for w in words if w[:SHORTEST] in self.heads], len(words))
        for s in found:
            votes |= self.group[s]
        return votes, sorted(self.starts[s] for s in found)


def telling_starts(labelled: DataFrame) -> list[str]:
    """Word starts that occur in toxic texts far more often than chance allows.

    ``labelled`` has text and toxic. A start counts if, at the share of toxic texts among
    all, so many toxic ones among the texts that hold it would hardly occur once among all starts.
    """

    def counted(only: frozenset[str] | None):
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen = Counter()
            for batch in batches:
                for text in batch["text"]:
                    starts = word_starts(WORD.findall((text or "").lower()))
                    seen.update(starts if only is None else starts & only)
            yield pd.DataFrame({"start": pd.Series(list(seen), dtype=object), "texts": list(seen.values())})

        return count

    def total(rows: DataFrame, only: frozenset[str] | None) -> DataFrame:
        return rows.mapInPandas(counted(only), "start string, texts long").groupBy("start").agg(F.sum("texts").alias("texts"))

    sizes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return []
    share = sizes[1] / (sizes[0] + sizes[1])
    toxic = total(labelled.where("toxic = 1"), None).where("texts >= 3").orderBy(F.desc("texts"), "start").limit(20 * MOST_STARTS)
    toxic = {r["start"]: r["texts"] for r in toxic.collect()}
    clean = {r["start"]: r["texts"] for r in total(labelled.where("toxic = 0"), frozenset(toxic)).collect()}
    odds = {}
    for start, hits in toxic.items():
        others = clean.get(start, 0)
        if hits > 4 * others:
            # In logarithms: the number of ways to choose the toxic texts soon leaves the range of a float.
            chance = lgamma(hits + others + 1) - lgamma(hits + 1) - lgamma(others + 1) + hits * log(share) + log(len(toxic))
            if chance < log(0.05):
                odds[start] = chance
    return sorted(sorted(odds, key=lambda s: (odds[s], s))[:MOST_STARTS])


class LabelModel:
    """How often each voter fires on toxic and clean texts, and how far it repeats others."""

    def __init__(self) -> None:
        self.prior = 0.1
        self.fires = np.array([np.full(len(VOTERS), 0.01), np.full(len(VOTERS), 0.3)])
        self.weight = np.ones(len(VOTERS))

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """The chance that texts with these votes are toxic."""
        fired = _bits(votes)
        log = fired @ (self.weight * np.log(self.fires[1] / self.fires[0]))
        log += (1 - fired) @ (self.weight * np.log((1 - self.fires[1]) / (1 - self.fires[0])))
        return 1 / (1 + np.exp(-np.clip(log + np.log(self.prior / (1 - self.prior)), -50, 50)))

    def fit(self, patterns: DataFrame, rounds: int = ROUNDS) -> LabelModel:
        """Expectation maximisation over (votes, toxic, texts) rows, one per pattern of votes.

        Known labels count as given. Each round sums over the patterns in their tasks; only
        the voters' sums come back. Without any known label nothing tells the two kinds of text
        apart but the voters themselves, so they are taken to hardly ever fire on clean ones.
        """
        untaught = patterns.where("toxic IS NOT NULL").isEmpty()
        if untaught:
            self.fires = np.array([np.full(len(VOTERS), 2 / len(VOTERS) / UNTAUGHT_ODDS), np.full(len(VOTERS), 2 / len(VOTERS))])
        for _ in range(rounds):
            sums = self._sums(patterns)
            if not sums["texts"].sum():
                return self
            together, size = sums["together"], sums["texts"]
            self.fires = np.clip([(np.diag(t) + 0.1) / (n + 1) for t, n in zip(together, size)], 1e-4, 1 - 1e-4)
            if untaught:
                self.fires[0] = np.minimum(self.fires[0], self.fires[1] / UNTAUGHT_ODDS)
            self.prior = float(np.clip(size[1] / size.sum(), 1e-4, 0.9))
            # Voters that fire together on toxic texts more often than independent ones share their say.
            mean = self.fires[1]
            spread = np.sqrt(mean * (1 - mean))
            linked = together[1] / max(size[1], 1) - np.outer(mean, mean)
            linked = np.clip(linked / np.outer(spread, spread), 0, 1)
            np.fill_diagonal(linked, 0)
            self.weight = 1 / (1 + linked.sum(axis=1))
        return self

    def _sums(self, patterns: DataFrame) -> dict[str, np.ndarray]:
        model = self

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            texts, together = np.zeros(2), np.zeros((2, len(VOTERS), len(VOTERS)))
            for batch in batches:
                votes = batch["votes"].to_numpy(np.int64)
                toxic = np.where(batch["toxic"].isna(), model.probability(votes), batch["toxic"].fillna(0).astype(float))
                fired = _bits(votes)
                for side, share in enumerate((1 - toxic, toxic)):
                    share = share * batch["texts"].to_numpy()
                    texts[side] += share.sum()
                    together[side] += (fired * share[:, None]).T @ fired
            yield pd.DataFrame({"sums": [np.concatenate([texts, together.ravel()])]})

        rows = patterns.mapInPandas(add, "sums array<double>").select(F.posexplode("sums").alias("at", "value"))
        total = {r["at"]: r["value"] for r in rows.groupBy("at").agg(F.sum("value").alias("value")).collect()}
        flat = np.array([total.get(n, 0.0) for n in range(2 + 2 * len(VOTERS) ** 2)])
        return {"texts": flat[:2], "together": flat[2:].reshape(2, len(VOTERS), len(VOTERS))}


def _bits(votes: np.ndarray) -> np.ndarray:
    return (votes[:, None] >> np.arange(len(VOTERS)) & 1).astype(float)


def train_linear(votes: np.ndarray, starts: list[np.ndarray], size: int, labels: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of the voters, the word starts and a constant, by logistic regression."""
    row = np.repeat(np.arange(len(votes)), [len(s) for s in starts])
    column = np.concatenate([np.asarray(s, np.int64) for s in starts]) if len(row) else np.zeros(0, np.int64)
    fired, weights, speed = _bits(votes), np.zeros(len(VOTERS) + size + 1), np.zeros(len(VOTERS) + size + 1)
    for _ in range(steps):
        score = fired @ weights[: len(VOTERS)] + np.bincount(row, weights[len(VOTERS) + column], len(votes)) + weights[-1]
        miss = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels
        slope = np.concatenate([miss @ fired, np.bincount(column, miss[row], size), [miss.sum()]]) + 0.003 * weights
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed + 1e-9)
    return weights


def toxicity_scorer(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text"):
    """Fit voters, label model and classifier; gives a function from a text column to scores of 0 to 1.

    ``labels`` has the key and toxic (0, 1 or null); held-out rows are never read. The label
    model covers all of ``docs``. The classifier is fitted on at most ``MOST_LABELLED`` rows,
    chosen by the hash of their keys: labelled ones or, if there are none, any.
    """
    send_few_texts_at_once(docs.sparkSession)
    known = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col(key)) & F.col(key).isNotNull())
    known = known.groupBy(F.col(key).alias("key")).agg(F.max("toxic").alias("toxic"))
    fitted = known.orderBy(F.xxhash64("key"), "key").limit(MOST_LABELLED)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = checkpointed(texts.join(fitted, "key"))
    voters = Voters(telling_starts(sample))

    @F.pandas_udf("votes long, starts array<int>")
    def look(content: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([voters.look(t) for t in content], columns=["votes", "starts"])

    @F.pandas_udf("long")
    def vote(content: pd.Series) -> pd.Series:
        return pd.Series([voters.look(t)[0] for t in content], dtype="int64")

    votes = texts.select("key", vote("text").alias("votes")).join(known, "key", "left")
    model = LabelModel().fit(checkpointed(votes.groupBy("votes", "toxic").agg(F.count("*").alias("texts"))))
    if sample.isEmpty():
        among = F.lit(max(texts.count(), 1))
        chosen = texts.where(F.pmod(F.xxhash64("key", F.lit("sample")), among) < MOST_LABELLED).limit(MOST_LABELLED)
        sample = chosen.withColumn("toxic", F.lit(None).cast("int"))
    seen = sample.select(look("text").alias("seen"), "toxic").select("seen.*", "toxic").toPandas()
    size = len(voters.starts)
    chance = np.clip(model.probability(seen["votes"].to_numpy(np.int64)), 1e-6, 1 - 1e-6)
    odds = np.log(chance / (1 - chance)) + LABEL_SAY * (2 * seen["toxic"].astype(float).fillna(0.5).to_numpy() - 1)
    labels_for = 1 / (1 + np.exp(-odds))
    weights = train_linear(seen["votes"].to_numpy(np.int64), list(seen["starts"]), size, labels_for)

    @F.pandas_udf("double")
    def score(content: pd.Series) -> pd.Series:
        found = [voters.look(t) for t in content]
        sums = _bits(np.array([v for v, _ in found], np.int64)) @ weights[: len(VOTERS)] + weights[-1]
        sums += np.array([weights[len(VOTERS) + np.array(s, np.int64)].sum() for _, s in found])
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -50, 50))))

    return score


def without_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", reject_at: float = REJECT_AT) -> DataFrame:
    """``docs`` without the rows whose text scores ``reject_at`` or more."""
    score = toxicity_scorer(docs, labels, key, text)
    return row_and(docs, score=score(F.col(text))).where(F.col("score") < reject_at).select("row.*")


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score and decision, and whether its label was held out."""
    docs = read_table(spark, root, "documents")
    score = toxicity_scorer(docs, read_table(spark, root, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_AT).cast("int"))
