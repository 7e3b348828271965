"""Media link derivation from the feed's image URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'sm' right after '-' or '_' and right before the final extension at the end of the URL.
_SMALL_SUFFIX = r"([-_])sm(\.[^./]*)$"


def large_image_url(url: Column, as_written: bool = False) -> Column:
    """Large-image link derived from the small-image link.

    Corrected: every '/small/' segment becomes '/large/' and an 'sm' suffix before the
    extension becomes 'lrg'; 'sm' inside words is untouched. As written: every
    substring 'small' becomes 'large' and then every 'sm' becomes 'lrg', so 'prism'
    turns into 'prilrg'.
    """
    if as_written:
        return F.regexp_replace(F.regexp_replace(url, "small", "large"), "sm", "lrg")
    return F.regexp_replace(F.replace(url, F.lit("/small/"), F.lit("/large/")), _SMALL_SUFFIX, "$1lrg$2")
