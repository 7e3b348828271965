"""Find stretches of text that repeat with a period, as loops of generated text do.

A run is a stretch of words that repeats its first ``period`` words at least four times
and cannot be extended. Periods too short for hashing are found by comparing all words at
each such distance. Longer ones are found by minimizers at growing scales: a scale hashes
all word sequences of one width and takes the least hash of every window of as many
sequences. Inside a run the least hash repeats exactly a period apart, so a window whose
minimum is met again in the next window gives a pair from which the run is extended word
by word. Widths grow by half from scale to scale, so that every period has a scale whose
windows fit into its run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEATS = 4
SHORTEST_RUN = 6
#: Periods up to this one are found by direct comparison.
SHORT_PERIOD = 16
#: Words that are looked at together; longer texts are looked at alone.
WORDS_AT_ONCE = 1 << 20
PRIMES = (2147483647, 2147483629)


class WindowHashes:
    """Hashes of all word sequences of any width, from sums modulo two primes."""

    def __init__(self, words: np.ndarray):
        rng = np.random.default_rng(1)
        self.sums, self.powers = [], []
        for prime in PRIMES:
            power = np.ones(len(words) + 1, np.int64)
            known, step = 1, int(rng.integers(2, prime))
            while known < len(power):
                # step is the base to the power of known, which all known powers are shifted by.
                power[known : 2 * known] = power[: len(power) - known][:known] * step % prime
                known, step = 2 * known, step * step % prime
            value = rng.integers(1, prime, int(words.max()) + 1)[words]
            self.powers.append(power)
            self.sums.append(np.concatenate([[0], np.cumsum(value * power[:-1] % prime)]))

    def of(self, width: int, words: int) -> np.ndarray:
        """A hash of each sequence of ``width`` words among the first ``words``."""
        parts = []
        for prime, power, sums in zip(PRIMES, self.powers, self.sums):
            sums = sums[: words + 1]
            parts.append((sums[width:] - sums[:-width]) % prime * power[words - width :: -1][: words - width + 1] % prime)
        return parts[0] << 31 | parts[1]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values two arrays share, compared in growing steps."""
    at, size, end = 0, 64, min(len(a), len(b))
    while at < end:
        differ = np.flatnonzero(a[at : min(at + size, end)] != b[at : min(at + size, end)])
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, 2 * size
    return end


def short_runs(words: np.ndarray) -> np.ndarray:
    """(start, end, period) of all runs with a period of up to ``SHORT_PERIOD``."""
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(SHORT_PERIOD, len(words) - 1) + 1):
        equal = np.concatenate([[False], words[:-period] == words[period:], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= max(SHORTEST_RUN, REPEATS * period)
        start, end = start[long], end[long]
        # Four repeats of a period also repeat with a shorter one only if that divides it.
        for part in range(1, period):
            if period % part == 0 and len(start):
                at = start[:, None] + np.arange(period - part)
                own = (words[at] != words[at + part]).any(axis=1)
                start, end = start[own], end[own]
        found.append(np.stack([start, end, np.full(len(start), period)], axis=1))
    return np.concatenate(found)


def long_runs(words: np.ndarray, starts: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Runs with longer periods in texts that begin at ``starts``, the longest text first.

    ``known`` holds the runs with short periods. Words at different places never equal each
    other across the end of a text.
    """
    sizes = np.diff(np.append(starts, len(words)))
    covered, hashes, found = SHORT_PERIOD, None, []
    # Up to which place a sequence is known to repeat within a run that starts at or before it.
    repeated = np.zeros(len(words) + 1, np.int64)
    np.maximum.at(repeated, known[:, 0], known[:, 1] - known[:, 2])
    while True:
        # The widest sequences whose windows fit into four repeats of the least new period.
        width = (3 * covered + 4) // 2
        texts = int(np.searchsorted(-sizes, -REPEATS * (covered + 1), side="left"))
        if not texts:
            return np.array(found, np.int64).reshape(-1, 3)
        n = int(starts[texts]) if texts < len(starts) else len(words)
        hashes = hashes or WindowHashes(words[:n])
        if n >= 2 * width:
            sequences = hashes.of(width, n)
            least = window_minima(sequences, width)
            first = sequences[: len(least) - 1]
            seeds = np.flatnonzero((first == least[:-1]) & (first == least[1:]))
            seeds = seeds[np.maximum.accumulate(repeated[:n])[seeds] < seeds + width]
            past = 0
            for seed in seeds.tolist():
                if seed + width <= past:
                    continue
                period = int(np.argmax(sequences[seed + 1 : seed + width + 1] == sequences[seed])) + 1
                end = seed + period + _agreeing(words[seed:n], words[seed + period : n])
                start = seed - _agreeing(words[:seed][::-1], words[: seed + period][::-1])
                past = max(past, end - period)
                if period > covered and end - start >= REPEATS * period:
                    found.append((start, end, period))
                    repeated[start] = max(repeated[start], end - period)
        covered = width


def runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, given as words, its (start, length, period) runs by start and period."""
    number = defaultdict()
    number.default_factory = number.__len__
    order = np.argsort([-len(t) for t in texts], kind="stable")
    parts, at, starts = [], 0, []
    for n in order:
        starts.append(at)
        # Each text ends with a word of its own.
        parts.append(np.fromiter(map(number.__getitem__, (*texts[n], int(n))), np.int64, len(texts[n]) + 1))
        at += len(texts[n]) + 1
    words, starts = np.concatenate(parts), np.array(starts)
    short = short_runs(words)
    runs = np.concatenate([short, long_runs(words, starts, short)])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    result = [np.zeros((0, 3), np.int64)] * len(texts)
    by_text = np.argsort(text, kind="stable")
    for own in np.split(by_text, np.flatnonzero(np.diff(text[by_text])) + 1) if len(runs) else []:
        start, end, period = runs[own].T
        result[order[text[own[0]]]] = np.stack([start - starts[text[own[0]]], end - start, period], axis=1)
    return result


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, of every run only its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[n] for n in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def periodic_runs(text: Column) -> Column:
    """A struct of runs (start, length and period in words) and the text with each run cut to one period.

    Words are parted by white space. Null and empty texts have no runs.
    """

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for words in _together(texts):
            for own, runs in zip(words, runs_of(words)):
                rows.append(([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()], collapsed(own, runs)))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return found(text.cast("binary"))


def _together(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """Texts as lists of words, as many at once as ``WORDS_AT_ONCE`` allows."""
    held, size = [], 0
    for text in texts:
        held.append((text or b"").split())
        size += len(held[-1])
        if size >= WORDS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def periodic_run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how many runs it has, the longest of them, and digests of all runs and the collapsed text."""
    found = docs.select(F.col(key), periodic_runs(F.col(text)).alias("f")).select(key, "f.runs", "f.collapsed")
    # By length, then the smallest start, then the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(key, F.size("runs").cast("long").alias("n_runs"), longest.alias("l"), lines.alias("lines"), "collapsed").select(
        key,
        "n_runs",
        (-F.col("l.start")).alias("start"),
        "l.length",
        (-F.col("l.period")).alias("period"),
        F.expr("1000 * l.length div -l.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
