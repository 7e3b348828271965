"""Versions of feeds, each written once to a folder of its own and found through a log.

Nothing is ever replaced on disk. A run writes its rows to new folders and then appends one
line per version to the log; from then on readers open those folders instead of the ones
before. A run that stops early is never seen, a feed that was resent in another currency
leaves no old version behind, and earlier states stay readable.
"""

from __future__ import annotations

import functools
import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from productmaster.sources.storage import SHEET_READ, WRITE, append_rows, checkpointed


#: Written as % and their code in the names of partition folders.
ESCAPED = "%\"#'*/:=?\\{[]^\x7f" + "".join(map(chr, range(1, 32)))


def folder_name(value: Column) -> Column:
    """``value`` as it stands in the name of its partition's folder."""
    return functools.reduce(lambda name, c: F.replace(name, F.lit(c), F.lit(f"%{ord(c):02X}")), ESCAPED, value.cast("string"))


class NothingPublished(RuntimeError):
    """A reader asked for versions where none has been written yet."""


class FeedVersions:
    """The versions below ``path``; ``feed`` names what a new version replaces, ``by`` all columns of its folders.

    The values of ``by`` are never null or empty.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by: Sequence[str], feed: Sequence[str], fmt: str = "parquet"):
        self.spark, self.path, self.schema, self.by, self.feed, self.fmt = spark, path.rstrip("/"), schema, list(by), list(feed), fmt
        self.log_path = f"{self.path}_versions"

    def write(self, rows: DataFrame, versions: DataFrame, counts: DataFrame | None = None) -> DataFrame:
        """Write ``rows`` as new versions and list them; returns the log's new lines.

        ``versions`` has one row per version, those without any rows included. ``counts`` has
        the rows of each, where they are known already.
        """
        run = time.time_ns()
        folder = f"{self.path}/run={run}"
        rows.write.partitionBy(*self.by).format(self.fmt).options(**WRITE[self.fmt]).save(folder)
        if counts is None:
            counts = self._open([folder]).groupBy(*self.by).agg(F.count("*").alias("rows"))
        place = F.concat(F.lit(folder), *[F.concat(F.lit(f"/{c}="), folder_name(F.col(c))) for c in self.by])
        lines = versions.select(*self.by).join(counts.select(*self.by, "rows"), self.by, "left").select(
            *self.by, F.lit(run).alias("run"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), place.alias("location")
        )
        # Kept first, so that the log gets exactly what is returned.
        lines = checkpointed(lines)
        append_rows(lines.coalesce(1), self.log_path)
        return lines

    def _log(self) -> DataFrame:
        types = {f.name: f.dataType for f in self.schema}
        schema = T.StructType([T.StructField(c, types[c]) for c in self.by]).add("run", "long").add("rows", "long").add("location", "string")
        try:
            return self.spark.read.schema(schema).parquet(self.log_path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            raise NothingPublished(f"nothing has been published in {self.path}") from None

    def written(self, run: int) -> DataFrame:
        """The log's lines of one ``write``, as it returned them."""
        return self._log().where(F.col("run") == run)

    def versions(self, as_of: int | None = None) -> DataFrame:
        """The current version of every feed, or the one that was current after run ``as_of``."""
        log = self._log()
        seen = log if as_of is None else log.where(F.col("run") <= as_of)
        latest = seen.groupBy(*self.feed).agg(F.max_by(F.struct(*log.columns), "run").alias("latest"))
        return latest.select("latest.*")

    def read(self, as_of: int | None = None, feeds: DataFrame | None = None) -> DataFrame:
        """The rows of all current versions, or only those of ``feeds``; no other folder is opened."""
        wanted = self.versions(as_of).where("rows > 0")
        if feeds is not None:
            wanted = wanted.join(feeds.select(*self.feed).distinct(), self.feed, "left_semi")
        # One path per version, as many as feeds were ever published.
        places = [r["location"] for r in wanted.select("location").collect()]
        return self._open(places) if places else self.spark.createDataFrame([], self.schema)

    def _open(self, places: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).format(self.fmt).option("basePath", self.path)
        if self.fmt == "csv":
            reader = reader.options(**SHEET_READ)
        return reader.load(places).select(*[f"`{c}`" for c in self.schema.names])
