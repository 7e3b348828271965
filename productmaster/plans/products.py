"""Per-product steps of the master, each available as its own query.

Every function takes the Spark session and the folder holding the input tables and
returns a lazy DataFrame keyed by feed and product. Each computes only the inputs
it needs, using the same operators as the master, so the columns agree with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productmaster import functions as PF
from productmaster.operators.base import clean_catalog, distinct_projection
from productmaster.operators.enrich import (
    attach_trade_codes,
    fill_categories,
    fill_categories_as_written,
    impute_trade_codes,
    translate_eclass,
)
from productmaster.operators.trade import clean_trade
from productmaster.operators.units import with_unit_names
from productmaster.plans.master import (
    CatalogInputs,
    base_products,
    master_from_tables,
    with_keyword_as_written,
    with_keyword_corrected,
    with_media,
    with_titles,
)
from productmaster.profiles import AS_WRITTEN, CORRECTED, FEATURE_SYSTEMS, Profile
from productmaster.schemas import ECLASS_TARGETS, FEED
from productmaster.sources.tables import Tables

KEY = (*FEED, "item_id")


def _products(spark, root: str, profile: Profile = CORRECTED, shared: bool = False, cols=None) -> tuple[CatalogInputs, DataFrame]:
    inputs = CatalogInputs.from_raw(Tables(spark, root).raw_catalog(), profile)
    if shared:
        inputs = inputs.shared()
    return inputs, base_products(inputs, profile, cols)


def base_tier_products(spark, root: str) -> DataFrame:
    """Each product's single-unit price, order unit and catalog group per feed."""
    _, products = _products(spark, root, cols=[])
    return products.select(*KEY, "price", "order_unit", "group_id")


def catalog_group_ids(spark, root: str) -> DataFrame:
    """Each feed's categories numbered from 201 by first appearance in the unfiltered feed."""
    inputs = CatalogInputs.from_raw(Tables(spark, root).raw_catalog())
    return inputs.groups.select(*FEED, "level2", "first_row_ord", "group_id")


def category_gap_fill(spark, root: str) -> DataFrame:
    """Missing subcategory and UNSPSC code filled from the category's mode, then the feed's."""
    inputs, products = _products(spark, root, shared=True, cols=['level3', 'unspsccode'])
    filled = fill_categories(products, inputs.modes())
    return filled.select(
        *KEY, F.col("level3_filled").alias("level3"), "unspsc", "level3_imputed", "unspsc_imputed"
    )


def category_gap_fill_as_written(spark, root: str) -> DataFrame:
    """Subcategory and UNSPSC code filled as the original workflow does (feed-wide modes,
    a null category erasing values)."""
    inputs, products = _products(spark, root, AS_WRITTEN, shared=True, cols=['level3', 'unspsccode'])
    filled = fill_categories_as_written(products, inputs.modes())
    return filled.select(*KEY, F.col("level3_filled").alias("level3"), "unspsc")


def trade_code_lookup(spark, root: str) -> DataFrame:
    """Export-control and commodity codes from the first trade-master row of each item."""
    tables = Tables(spark, root)
    _, products = _products(spark, root, cols=[])
    looked = attach_trade_codes(products, clean_trade(tables.raw_trade()))
    return looked.select(*KEY, "eccn", "commodity", "matched")


def _imputed_codes(spark, root: str) -> DataFrame:
    tables = Tables(spark, root)
    _, products = _products(spark, root, cols=[])
    looked = attach_trade_codes(products, clean_trade(tables.raw_trade()))
    return impute_trade_codes(looked, "group_id")


def trade_code_imputation(spark, root: str) -> DataFrame:
    """Missing trade codes filled from the mode of the product's catalog group, flagged."""
    return _imputed_codes(spark, root).select(
        *KEY, "group_id", "eccn", "commodity", "eccn_imputed", "commodity_imputed"
    )


def missing_eccn_count(spark, root: str) -> DataFrame:
    """Products per feed without an export-control code before imputation."""
    looked = trade_code_lookup(spark, root)
    return looked.groupBy(*FEED).agg(
        F.count("*").alias("products"),
        F.count_if(F.col("eccn").isNull()).alias("missing_eccn"),
        F.count_if(F.col("commodity").isNull()).alias("missing_commodity"),
        F.count_if(~F.col("matched")).alias("unmatched"),
    )


def _translated(spark, root: str) -> DataFrame:
    tables = Tables(spark, root)
    _, products = _products(spark, root, cols=['eclass'])
    return translate_eclass(products, tables.crosswalk(), "eclass").withColumn("eclass5_1", F.col("eclass"))


def eclass_translation(spark, root: str) -> DataFrame:
    """Each product's eClass 5.1 code translated into the six later versions."""
    return _translated(spark, root).select(*KEY, "eclass5_1", *ECLASS_TARGETS, "mapped")


def media_links(spark, root: str) -> DataFrame:
    """Thumbnail file, large-image link and file, and product-page link per product."""
    _, products = _products(spark, root, cols=['productimage', 'pagelink'])
    return with_media(products, CORRECTED).select(*KEY, "image_small", "image_large", "image_large_url", "page_url")


def order_units(spark, root: str) -> DataFrame:
    """Every distinct raw unit name with its normalised order-unit code and row count."""
    clean = clean_catalog(Tables(spark, root).raw_catalog())
    counted = distinct_projection(clean, ["units"]).groupBy("units").agg(F.count("*").alias("rows"))
    return counted.select("units", PF.normalize_unit(F.col("units")).alias("order_unit"), "rows")


def customer_unit_names(spark, root: str) -> DataFrame:
    """Each product's order unit in every customer's unit dialect."""
    tables = Tables(spark, root)
    _, products = _products(spark, root, cols=[])
    named = with_unit_names(products.select(*KEY, "order_unit"), tables.unit_dialects())
    return named.select(*KEY, "dialect", "order_unit", F.coalesce("unit_name", "order_unit").alias("customer_unit"))


def pack_size_inference(spark, root: str) -> DataFrame:
    """Items per pack and content unit inferred from each product title."""
    _, products = _products(spark, root, cols=['ptitle'])
    return with_titles(products, CORRECTED).select(*KEY, "pack_qty", "content_unit")


def pack_size_as_written(spark, root: str) -> DataFrame:
    """Pack quantity and content unit from the original fourteen title patterns."""
    _, products = _products(spark, root, AS_WRITTEN, cols=['ptitle'])
    return with_titles(products, AS_WRITTEN).select(*KEY, "pack_qty", "content_unit")


def pack_rule_disagreements(spark, root: str) -> DataFrame:
    """Products whose pack quantity or content unit differs between the original and
    the corrected title rules, to review the migration."""
    _, products = _products(spark, root, cols=['ptitle'])
    title, unit = F.col("ptitle"), F.col("order_unit")
    both = products.select(
        *KEY,
        F.col("ptitle").alias("title"),
        PF.pack_quantity_as_written(title).alias("pack_qty_as_written"),
        PF.pack_quantity(title).alias("pack_qty"),
        PF.content_unit_as_written(title, unit).alias("content_unit_as_written"),
        PF.content_unit(title, unit).alias("content_unit"),
    )
    qty_diff = ~F.col("pack_qty_as_written").eqNullSafe(F.col("pack_qty"))
    unit_diff = ~F.col("content_unit_as_written").eqNullSafe(F.col("content_unit"))
    return both.where(qty_diff | unit_diff).withColumn(
        "differs", F.array_compact(F.array(F.when(qty_diff, F.lit("pack_qty")), F.when(unit_diff, F.lit("content_unit"))))
    )


def clean_descriptions(spark, root: str) -> DataFrame:
    """Long and 80-character short descriptions from the cleaned title."""
    _, products = _products(spark, root, cols=['ptitle'])
    return with_titles(products, CORRECTED).select(*KEY, "short_desc", "long_desc")


def product_keywords(spark, root: str) -> DataFrame:
    """Keyword text (at most 50 characters) from category and filled subcategory."""
    inputs, products = _products(spark, root, shared=True, cols=['level3', 'unspsccode'])
    filled = fill_categories(products, inputs.modes())
    return with_keyword_corrected(filled, CORRECTED).select(*KEY, "keyword")


def product_keywords_as_written(spark, root: str) -> DataFrame:
    """Keyword text as the original workflow builds it, from the first unfiltered row."""
    inputs, products = _products(spark, root, AS_WRITTEN, shared=True, cols=[])
    modes = inputs.modes()
    return with_keyword_as_written(products, inputs, modes, AS_WRITTEN).select(*KEY, "keyword")


def master_long_features(master: DataFrame) -> DataFrame:
    """The nine classification features of each master row as (position, system, code) rows."""
    entries = [
        F.struct(F.lit(i).alias("position"), F.lit(system).alias("system"), F.col(col).cast("string").alias("code"))
        for i, (system, col) in enumerate(FEATURE_SYSTEMS, start=1)
    ]
    return master.select(*KEY, F.inline(F.array(*entries)))


def feature_long_form(spark, root: str) -> DataFrame:
    """Each product's nine classification features as rows of system name and code."""
    return master_long_features(master_from_tables(Tables(spark, root)))


# Export labels of the customer's 62-column sheet, in sheet order, with the master
# column (or constant) each one holds. The labels must stay exactly as customers
# receive them, irregular suffixes included.
EXPORT_LAYOUT = (
    ("UNSPSCCODE", "unspsc"),
    ("SUPPLIER_AID", "item_id"),
    ("PREIS", "price"),
    ("ORDER_UNIT", "order_unit"),
    ("CONTENT_UNIT", "content_unit"),
    ("Mengeneinheit", "customer_unit"),
    ("Menge pro Verkaufseinheit/ NO_CU_PER_OU", "pack_qty"),
    ("QUANTITY_MIN", "min_qty"),
    ("PRICE_QUANTITY", "price_qty"),
    ("DESCRIPTION_SHORT (80)", "short_desc"),
    ("DESCRIPTION_LONG", "long_desc"),
    ("CATALOG_GROUP_ID", "group_id"),
    ("MANUFACTURER_NAME", "manufacturer"),
    ("MANUFACTURER_AID", "item_id"),
    ("DELIVERY_TIME", "delivery_time"),
    ("KEYWORD (max 50)", "keyword"),
    ("MIME_SOURCE1", "image_small"),
    ("MIME_SOURCE1_lrg", "image_large"),
    ("MIME_SOURCE1_lrg_weblink", "image_large_url"),
    ("MIME_PURPOSE1", "'normal'"),
    ("MIME_DESCR1", "'Thumbnail'"),
    ("MIME_TYPE1", "'image/jpeg'"),
    ("MIME_SOURCE2", "page_url"),
    ("MIME_PURPOSE2", "'detail'"),
    ("MIME_TYPE2", "'url'"),
    ("MIME_DESCR2", "'Web URL'"),
    ("Reference_feature_System_Name(ECCN)", "'Export Classification Number (ECCN)'"),
    ("Reference feature group ID_(ECCN)", "eccn"),
    ("FNAME(ECCN)", "'Export Classification Number (ECCN)'"),
    ("FVALUE(ECCN)", "eccn"),
    ("Reference_feature_System_NameCommodityCode", "'Commodity Code'"),
    ("Reference feature group ID_CommodityCode", "commodity"),
    ("FNAME_CommodityCode", "'Commodity Code'"),
    ("FVALUE_CommodityCode", "commodity"),
    ("Reference_feature_System_Name_e5.1", "'ECLASS-5.1'"),
    ("Reference feature group ID_e5.1", "eclass5_1"),
    ("FNAMEe5.1", "'ECLASS-5.1'"),
    ("FVALUEe5.1", "eclass5_1"),
    ("Reference_feature_System_Namee6.0", "'ECLASS-6.0'"),
    ("Reference feature group ID_e6.0", "eclass6_0"),
    ("FNAMEe6.0", "'ECLASS-6.0'"),
    ("FVALUEe6.0", "eclass6_0"),
    ("Reference_feature_System_Namee6.2", "'ECLASS-6.2'"),
    ("Reference feature group ID_e6.2", "eclass6_2"),
    ("FNAMEe6.2", "'ECLASS-6.2'"),
    ("FVALUEe6.2", "eclass6_2"),
    ("Reference_feature_System_Namee7.0", "'ECLASS-7.0'"),
    ("Reference feature group ID_e7.0", "eclass7_0"),
    ("FNAMEe7.0", "'ECLASS-7.0'"),
    ("FVALUEe7.0", "eclass7_0"),
    ("Reference_feature_System_Namee7.1", "'ECLASS-7.1'"),
    ("Reference feature group ID_e7.1", "eclass7_1"),
    ("FNAMEe7.1", "'ECLASS-7.1'"),
    ("FVALUEe7.1", "eclass7_1"),
    ("Reference_feature_System_Namee10.0.1", "'ECLASS-10.0.1'"),
    ("Reference feature group ID_e10.0.1", "eclass10_0_1"),
    ("FNAMEe10.0.1", "'ECLASS-10.0.1'"),
    ("FVALUEe10.0.1", "eclass10_0_1"),
    ("Reference_feature_System_Namee10.1", "'ECLASS-10.1'"),
    ("Reference feature group ID_e10.1", "eclass10_1"),
    ("FNAMEe10.1", "'ECLASS-10.1'"),
    ("FVALUEe10.1", "eclass10_1"),
)


def conform_export(master: DataFrame, lead: tuple[str, ...] | list[str] = FEED) -> DataFrame:
    """The customer's export layout: 62 labelled columns, constants filled in.

    ``lead`` columns (by default market and feed_month) come first so several versions
    can share a frame.
    """
    cols = []
    for label, source in EXPORT_LAYOUT:
        value = F.lit(source.strip("'")) if source.startswith("'") else F.col(source)
        cols.append(value.alias(label))
    return master.select(*[F.col(c) for c in lead], *cols)


def product_export_flat(spark, root: str) -> DataFrame:
    """Each master row laid out in the customer's 62-column export."""
    return conform_export(master_from_tables(Tables(spark, root)))


def dialect_coverage(spark, root: str) -> DataFrame:
    """Per customer dialect, the order units in use that the dialect has no name for.

    Such products reach the customer under the internal code; the report counts the
    products and feeds affected so the dialect table can be completed.
    """
    tables = Tables(spark, root)
    _, products = _products(spark, root, cols=[])
    used = products.where(F.col("order_unit").isNotNull()).select(*FEED, "order_unit")
    missing = with_unit_names(used, tables.unit_dialects()).where(F.col("unit_name").isNull())
    return missing.groupBy("dialect", "order_unit").agg(
        F.count("*").alias("products"), F.count_distinct(*FEED).cast("int").alias("feeds")
    )
