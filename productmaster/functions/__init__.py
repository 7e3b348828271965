"""Column-level rules: every function returns a Spark ``Column`` of built-in expressions."""

from productmaster.functions.dates import MICROS_PER_DAY, start_of_next_month_micros, utc_date, utc_month
from productmaster.functions.labels import month_abbrev, period_label, product_url, sample_key, version_tag
from productmaster.functions.media import large_image_url
from productmaster.functions.prices import round_price
from productmaster.functions.text import (
    decode_amp,
    join_printing_nulls,
    join_skipping_nulls,
    null_if_token,
    replace_fragments,
    strip_prefix,
    tidy_whitespace,
    truncate_text,
)
from productmaster.functions.titles import (
    clean_title,
    content_unit,
    content_unit_as_written,
    descriptions,
    pack_quantity,
    pack_quantity_as_written,
)
from productmaster.functions.units import normalize_unit

__all__ = [
    "MICROS_PER_DAY",
    "start_of_next_month_micros",
    "utc_date",
    "utc_month",
    "clean_title",
    "content_unit",
    "content_unit_as_written",
    "decode_amp",
    "descriptions",
    "join_printing_nulls",
    "join_skipping_nulls",
    "large_image_url",
    "month_abbrev",
    "normalize_unit",
    "null_if_token",
    "pack_quantity",
    "pack_quantity_as_written",
    "period_label",
    "product_url",
    "replace_fragments",
    "round_price",
    "sample_key",
    "strip_prefix",
    "tidy_whitespace",
    "truncate_text",
    "version_tag",
]
