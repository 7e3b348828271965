"""Tables that deliveries are merged into, without rewriting what is stored.

Plain Parquet has no MERGE. A merge therefore writes only the delivered rows, as a part of
the table, and reading combines the rows of all parts by key. So that parts stay few, a new
one takes up the parts before it that are no larger: every part holds more rows than the
newer ones together, and a row is written again about once each time the table doubles.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from productmaster.sources.storage import append_rows


class Part(NamedTuple):
    """A part and its rows; it holds what all parts from ``since`` on held."""

    part: int
    since: int
    rows: int


class MergedTable:
    """A table below ``path`` whose rows ``combine`` brings down to one per key.

    ``combine`` keeps the columns and gives the same result in any order, all at once or
    step by step, and for rows given twice (max, min, set union). So deliveries can come in any
    order and merging one again changes nothing. One merge runs at a time. Folders are never
    replaced or removed; a list names the current ones, so readers never see half a merge.
    """

    def __init__(self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.combine = spark, path.rstrip("/"), combine

    def parts(self) -> list[Part]:
        """The current parts, newest first."""
        try:
            listed = self.spark.read.schema("part long, since long, rows long").parquet(f"{self.path}/parts").collect()
        except AnalysisException as exc:
            # A table that nothing was merged into has no list.
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        current: list[Part] = []
        for line in sorted((Part(*row) for row in listed), reverse=True):
            if not current or line.part < current[-1].since:
                current.append(line)
        return current

    def merge(self, rows: DataFrame) -> None:
        """Add delivered rows; they are seen once all of them are stored."""
        stored = self.parts()
        # Numbers come from the clock, so a merge after a failed one never meets its leftovers.
        number = max(stored[0].part + 1 if stored else 0, time.time_ns())
        new = self._write(number, number, self.combine(rows))
        taken = []
        while len(taken) < len(stored) and stored[len(taken)].rows <= new.rows + sum(p.rows for p in taken):
            taken.append(stored[len(taken)])
        if taken:
            new = self._write(number + 1, taken[-1].since, self.combine(self._open([new, *taken])))
        append_rows(self.spark.createDataFrame([new], "part long, since long, rows long").coalesce(1), f"{self.path}/parts")

    def read(self) -> DataFrame | None:
        """The table's rows, or None where nothing has been merged yet."""
        parts = self.parts()
        if not parts:
            return None
        return self._open(parts) if len(parts) == 1 else self.combine(self._open(parts))

    def _folder(self, number: int) -> str:
        return f"{self.path}/part-{number}"

    def _write(self, number: int, since: int, rows: DataFrame) -> Part:
        rows.write.parquet(self._folder(number))
        return Part(number, since, self.spark.read.schema(rows.schema).parquet(self._folder(number)).count())

    def _open(self, parts: list[Part]) -> DataFrame:
        return self.spark.read.parquet(*[self._folder(p.part) for p in parts])
