"""The product master: one clean row per feed and product.

Full catalog rows cross the network only once, for the base-row aggregate keyed by feed
and part number (combined map-side, so the hot configurable item costs one row per map
task). Trade codes are looked up on narrow rows and join in that aggregate. Category votes,
group ids and trade modes are computed as small aggregate tables and joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from productmaster import functions as PF
from productmaster.operators.base import base_rows, base_rows_by_feed, base_rows_with, clean_catalog, first_rows
from productmaster.operators.enrich import (
    attach_group_ids,
    attach_trade_codes,
    attach_valid_codes,
    catalog_group_ids,
    category_modes,
    category_votes,
    fill_categories,
    fill_categories_as_written,
    impute_trade_codes,
    translate_eclass,
)
from productmaster.operators.modes import null_safe_join
from productmaster.operators.trade import clean_trade
from productmaster.operators.units import attach_customer_unit, customer_unit_as_written
from productmaster.profiles import AS_WRITTEN, CORRECTED, Profile
from productmaster.schemas import ECLASS_TARGETS, FEED, string_columns
from productmaster.sources.storage import stored
from productmaster.sources.tables import Tables, clean_null_tokens

MASTER_COLUMNS = (
    "market",
    "feed_month",
    "item_id",
    "price",
    "order_unit",
    "content_unit",
    "customer_unit",
    "pack_qty",
    "min_qty",
    "price_qty",
    "short_desc",
    "long_desc",
    "group_id",
    "manufacturer",
    "delivery_time",
    "keyword",
    "level3",
    "unspsc",
    "image_small",
    "image_large",
    "image_large_url",
    "page_url",
    "eccn",
    "commodity",
    "eccn_imputed",
    "commodity_imputed",
    "eclass5_1",
    *ECLASS_TARGETS,
)

# Columns of the master that are not text.
MASTER_TYPES = {
    "feed_month": "date",
    "price": "double",
    **dict.fromkeys(("pack_qty", "min_qty", "price_qty", "group_id", "delivery_time"), "int"),
    **dict.fromkeys(("eccn_imputed", "commodity_imputed"), "boolean"),
}


def master_schema(*more: str, without: tuple[str, ...] = ()) -> T.StructType:
    """The master's columns with their types, and ``more`` columns given as "name type"."""
    columns = [f"{c} {MASTER_TYPES.get(c, 'string')}" for c in MASTER_COLUMNS if c not in without]
    return T.StructType.fromDDL(", ".join([*columns, *more]))

# Categories of all feeds up to which the lookup tables by category are broadcast.
BROADCAST_CATEGORIES = 500_000


@dataclass
class CatalogInputs:
    """The cleaned catalog and the per-feed tables every product step shares.

    ``keyed`` is the raw catalog with only the product key cleaned: base rows are chosen
    from it and their remaining text columns cleaned afterwards, which gives the same
    rows (cleaning is per value) while cleaning far fewer values before the shuffle.
    """

    keyed: DataFrame
    clean: DataFrame
    votes: DataFrame
    groups: DataFrame

    first_group_id: int = 201
    few_categories: bool = False

    @classmethod
    def from_raw(cls, raw: DataFrame, profile: Profile = CORRECTED, deduplicated: bool = False) -> "CatalogInputs":
        """Inputs from catalog rows; ``deduplicated`` rows (bronze) skip the dedup shuffle."""
        clean = clean_catalog(raw)
        keyed = clean_null_tokens(raw, ["market", "partnum"])
        votes = category_votes(clean, deduplicated)
        return cls(keyed, clean, votes, catalog_group_ids(votes, profile.first_group_id), profile.first_group_id)

    def shared(self) -> "CatalogInputs":
        """The same inputs with the vote table materialised once.

        The vote table is small (one row per feed and category combination). Plans that
        read it many times (group ids and every mode table) use this so the catalog's
        category columns are scanned a single time; single-use plans stay lazy.

        Group ids and modes have at most one row per feed, category and subcategory, however
        many UNSPSC codes were voted for. Where these are few, the lookups are broadcast, and
        wide product rows stay where they are.
        """
        votes = stored(self.votes)
        few = votes.select(*FEED, "level2", "level3").distinct().count() <= BROADCAST_CATEGORIES
        groups = catalog_group_ids(votes, self.first_group_id)
        return CatalogInputs(self.keyed, self.clean, votes, F.broadcast(groups) if few else groups, self.first_group_id, few)

    def modes(self) -> dict[str, DataFrame]:
        """The mode tables for gap filling."""
        modes = category_modes(self.votes)
        return {name: F.broadcast(table) for name, table in modes.items()} if self.few_categories else modes


# Base-row columns every product step needs: price, unit and category.
BASE_COLUMNS = ("volumeprice", "units", "level2")
# Further base-row columns the master reads: title, subcategory, codes and links.
MASTER_BASE_COLUMNS = ("ptitle", "level3", "unspsccode", "eclass", "productimage", "pagelink")


def product_codes(inputs: CatalogInputs, profile: Profile, trade_raw: DataFrame | None, code_periods: DataFrame | None) -> DataFrame:
    """Each product's trade codes, looked up and filled, on rows that else hold the ``row_ord`` of its base row only."""
    products = clean_null_tokens(base_rows(inputs.keyed, profile.base_tier, ["level2"]), ["level2"])
    products = attach_group_ids(products, inputs.groups).select(*FEED, "partnum", "row_ord", "group_id")
    if code_periods is None:
        products = attach_trade_codes(products, clean_trade(trade_raw))
    else:
        products = attach_valid_codes(products, code_periods)
    # Read twice: for the votes and to be filled.
    return impute_trade_codes(stored(products), "group_id", few_groups=inputs.few_categories).drop("group_id")


def base_products(inputs: CatalogInputs, profile: Profile = CORRECTED, cols: tuple[str, ...] | list[str] | None = None,
                  codes: DataFrame | None = None, by_feed: bool = False) -> DataFrame:
    """Base rows with ``item_id``, rounded ``price``, ``order_unit`` and ``group_id``.

    ``cols`` names the further base-row columns a step reads (all when None). Columns
    inside the first-row aggregate are not pruned by the optimizer, so naming them
    keeps the scan to the columns actually used. ``codes`` has further columns per product;
    with these, ``by_feed`` lays the rows out as contiguous ranges of (feed, item).
    """
    keep = None if cols is None else list(dict.fromkeys([*BASE_COLUMNS, *cols]))
    if codes is None:
        base = clean_null_tokens(base_rows(inputs.keyed, profile.base_tier, keep))
    else:
        if by_feed:
            base = base_rows_by_feed(codes, inputs.keyed, profile.base_tier, keep)
        else:
            base = base_rows_with(codes.drop("row_ord"), inputs.keyed, profile.base_tier, keep)
        base = clean_null_tokens(base, [c for c in string_columns(base.schema) if c not in codes.columns])
    base = attach_group_ids(base, inputs.groups)
    return base.withColumns(
        {
            "item_id": F.col("partnum"),
            "price": PF.round_price(F.col("volumeprice")),
            "order_unit": PF.normalize_unit(F.col("units"), profile.unit_codes),
        }
    )


def with_titles(df: DataFrame, profile: Profile) -> DataFrame:
    """Pack quantity, content unit and descriptions from the base row's title."""
    title = F.col("ptitle")
    if profile.as_written:
        qty, unit = PF.pack_quantity_as_written(title), PF.content_unit_as_written(title, F.col("order_unit"))
    else:
        qty, unit = PF.pack_quantity(title), PF.content_unit(title, F.col("order_unit"))
    short, long_ = PF.descriptions(title, profile.short_desc_len, profile.as_written)
    return df.withColumns({"pack_qty": qty, "content_unit": unit, "short_desc": short, "long_desc": long_})


def with_media(df: DataFrame, profile: Profile) -> DataFrame:
    """Thumbnail file, large-image link and file, and product-page link."""
    img = F.col("productimage")
    large_url = PF.large_image_url(img, profile.as_written)
    if profile.as_written:
        # The original removes the base URLs as unanchored regular expressions.
        small = F.regexp_replace(img, profile.small_image_prefix, "")
        large = F.regexp_replace(large_url, profile.large_image_prefix, "")
    else:
        small = PF.strip_prefix(img, profile.small_image_prefix)
        large = PF.strip_prefix(large_url, profile.large_image_prefix)
    return df.withColumns(
        {"image_large_url": large_url, "image_small": small, "image_large": large, "page_url": F.col("pagelink")}
    )


def with_keyword_corrected(df: DataFrame, profile: Profile) -> DataFrame:
    """Category and filled subcategory joined, nulls skipped, entities decoded, cut."""
    text = PF.join_skipping_nulls([F.col("level2"), F.col("level3_filled")], profile.keyword_sep)
    return df.withColumn("keyword", PF.truncate_text(PF.decode_amp(text), profile.keyword_len))


def with_keyword_as_written(df: DataFrame, inputs: CatalogInputs, modes: dict, profile: Profile) -> DataFrame:
    """Keyword from the product's first row of any tier, missing values printed as 'nan'."""
    first = null_safe_join(first_rows(inputs.clean, ["level2", "level3"]), modes["l3_feed"], list(FEED))
    l3 = F.when(F.col("level2").isNull(), F.lit(None)).otherwise(F.coalesce("level3", "l3_feed_mode"))
    text = PF.join_printing_nulls([F.col("level2"), l3], profile.keyword_sep, "nan")
    first = first.select(*FEED, "partnum", PF.truncate_text(text, profile.keyword_len).alias("keyword"))
    return null_safe_join(df, first, [*FEED, "partnum"])


def master_frame(
    inputs: CatalogInputs,
    trade_raw: DataFrame | None,
    crosswalk: DataFrame,
    dialects: DataFrame | None,
    profile: Profile = CORRECTED,
    code_periods: DataFrame | None = None,
    by_feed: bool = False,
) -> DataFrame:
    """The wide master: the published columns plus the base row's own columns
    (``row_ord``, ``level2``, ``ptitle``, ``productimage`` ...) for reports.

    Trade codes come from the first row of each item in ``trade_raw`` or, with
    ``code_periods``, from the period that was valid when the feed was published.

    ``by_feed`` lays the rows out as contiguous ranges of (feed, item), so that each task
    writes into one or a few feeds: the file count follows the data size, and a large feed is
    still split over many tasks. The base rows are moved for it, before columns are derived."""
    inputs = inputs.shared()
    codes = product_codes(inputs, profile, trade_raw, code_periods)
    products = base_products(inputs, profile, MASTER_BASE_COLUMNS, codes, by_feed and inputs.few_categories)
    modes = inputs.modes()
    if profile.as_written:
        products = fill_categories_as_written(products, modes)
        products = with_keyword_as_written(products, inputs, modes, profile)
        products = products.withColumn("customer_unit", customer_unit_as_written(F.col("order_unit")))
    else:
        products = fill_categories(products, modes)
        products = with_keyword_corrected(products, profile)
        if dialects is not None:
            products = attach_customer_unit(products, dialects, profile.dialect)
        else:
            products = products.withColumn("customer_unit", customer_unit_as_written(F.col("order_unit")))
    products = with_titles(products, profile)
    products = with_media(products, profile)
    products = translate_eclass(products, crosswalk, "eclass")
    if by_feed and not inputs.few_categories:
        products = products.repartitionByRange(*FEED, "item_id")
    return products.withColumns(
        {
            "eclass5_1": F.col("eclass"),
            "min_qty": F.lit(profile.min_qty),
            "price_qty": F.lit(profile.price_qty),
            "delivery_time": F.lit(profile.delivery_time),
            "manufacturer": F.lit(profile.manufacturer),
            "level3_stored": F.col("level3"),
            "level3": F.col("level3_filled"),
        }
    )


def master_from_tables(tables: Tables, profile: Profile = CORRECTED, by_feed: bool = False) -> DataFrame:
    inputs = CatalogInputs.from_raw(tables.raw_catalog(), profile, tables.catalog_deduplicated)
    dialects = None if profile.as_written else tables.unit_dialects()
    return master_frame(inputs, tables.raw_trade(), tables.crosswalk(), dialects, profile, by_feed=by_feed)


def select_master(wide: DataFrame) -> DataFrame:
    return wide.select(*MASTER_COLUMNS)


def build_master(spark, root: str, profile: Profile = CORRECTED) -> DataFrame:
    """Corrected product master of every feed under ``root``."""
    return select_master(master_from_tables(Tables(spark, root), profile))


def build_master_as_written(spark, root: str) -> DataFrame:
    """Product master with the original workflow's values, for parity checks."""
    return select_master(master_from_tables(Tables(spark, root), AS_WRITTEN))


def master_rows(spark, root: str, categories: bool = False, trade_codes: bool = False, titles: bool = False) -> DataFrame:
    """The master's rows without the enrichment a report does not read.

    The rows, keys, prices, order units and group ids of the master are those of the
    base rows, so reports on them skip the lookups. ``categories`` adds the filled
    ``level3`` and ``unspsc``; ``trade_codes`` adds the imputed ``eccn`` and
    ``commodity`` with their flags, and ``eclass5_1``; ``titles`` adds the pack size,
    content unit and descriptions.
    """
    inputs = CatalogInputs.from_raw(Tables(spark, root).raw_catalog())
    if categories:
        inputs = inputs.shared()
    cols = [*(["level3", "unspsccode"] if categories else []), *(["eclass"] if trade_codes else []), *(["ptitle"] if titles else [])]
    rows = base_products(inputs, cols=cols)
    if titles:
        rows = with_titles(rows, CORRECTED)
    if categories:
        rows = fill_categories(rows, inputs.modes())
        rows = rows.withColumns({"level3_stored": F.col("level3"), "level3": F.col("level3_filled")})
    if trade_codes:
        rows = impute_trade_codes(attach_trade_codes(rows, clean_trade(Tables(spark, root).raw_trade())), "group_id")
        rows = rows.withColumn("eclass5_1", F.col("eclass"))
    return rows
