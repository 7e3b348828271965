"""Reading corpus tables and keeping whole rows beside working columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS_AT_ONCE = 1000
WHITE_SPACE = r"\x20\x09-\x0D"
#: Byte by byte: letters in lower case, digits and everything beyond ASCII stay; the rest parts words.
TO_WORDS = bytes(c if chr(c).isdigit() and c < 128 or c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a text in lower case (A-Z only): runs of letters, digits and characters beyond ASCII."""
    return (text or b"").translate(TO_WORDS).split()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def send_few_texts_at_once(spark: SparkSession) -> None:
    """Let this session send at most ``TEXTS_AT_ONCE`` rows at a time to Python, since texts may be long.

    A batch is held several times over, by the JVM, in transit and in Python. A lower setting stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_AT_ONCE:
        spark.conf.set(name, str(TEXTS_AT_ONCE))


def row_and(docs: DataFrame, **columns) -> DataFrame:
    """``docs`` with each row kept whole in ``row``, beside the given working columns.

    ``select("row.*")`` gives the rows back as they were, so working columns never clash
    with columns of the caller, whatever their names.
    """
    return docs.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in columns.items()))
