"""Configuration profiles.

One set of operators serves two behaviours:

* ``corrected`` (the default) does what each cleaning rule evidently intends.
* ``as_written`` reproduces the values of the original spreadsheet workflow, quirks
  included, so that versions published before the migration can be compared.

Vendor-specific values (URL prefixes, manufacturer name, link template) live here
rather than in the operators.
"""

from __future__ import annotations

from dataclasses import dataclass

# Unit names mapped to normalised order-unit codes after upper-casing.
DEFAULT_UNIT_CODES = (("EACH", "C62"), ("METER", "MTR"))

# Markup fragments removed from titles before building descriptions, in this order.
MARKUP_FRAGMENTS = ("</sup>/", "</sup>", "<sup>&reg;", "<sup>", '<sup style="font-size:6pt;', '">')

# Title patterns of the original workflow, kept verbatim for the as_written profile.
# They are case-sensitive unanchored searches; the blanks around each "|" belong to the
# alternatives. The content unit is PK on the first pattern and PR on the second (PR wins).
AS_WRITTEN_PACK_UNIT_PATTERN = r"\d+Pack\s+ | \d+\s+pack\s+ | Pack\s+of\s+\d+ | Package\s+of\s+\d+"
AS_WRITTEN_PAIR_UNIT_PATTERN = r"\spair\s+ | Pair\s+"
# Pack quantity rules of the original workflow, applied in this order; a later match
# overwrites an earlier one and the default is 1.
AS_WRITTEN_QUANTITY_RULES = (
    (1000, r"Pack\s+of\s+1000 | 1000\s+Pack\s+"),
    (200, r"200\s+Pack\s+ | Pack\s+of\s+200"),
    (100, r"100\s+Pack\s+ | Pack\s+of\+100"),
    (50, r"50\s+Pack\s+ | Pack\s+of\s+50"),
    (25, r"25\s+Pack\s+ | Pack\s+of\s+25"),
    (20, r"20\s+Pack\s+ | Pack\s+of\s+20"),
    (16, r"16\s+Pack\s+ | Pack\s+of\s+16"),
    (10, r"10\s+Pack\s+ | Pack\s+of\s10 | 10\s+Packets"),
    (6, r"6\s+Pack\s+ | Pack\s+of\s+6"),
    (5, r"5\s+Pack\s+ | 5\s+Packages | Pack\s+of\s+5"),
    (4, r"4\s+Pack\s+ | Pack\s+of\s+4"),
    (2, r"Pack\s+of\s+2\s | 2\s+Pack\s+"),
)

# Corrected title rules: the number after "pack of", else the number before "pack".
PACK_OF_PATTERN = r"\bpack(?:age)?\s+of\s+(\d+)"
NUMBER_PACK_PATTERN = r"\b(\d+)[\s-]*pack(?:s|ets?|ages?)?\b"
PAIR_PATTERN = r"\bpair\b"

# The nine classification systems of the export, in block order, with the master
# column holding each code.
FEATURE_SYSTEMS = (
    ("Export Classification Number (ECCN)", "eccn"),
    ("Commodity Code", "commodity"),
    ("ECLASS-5.1", "eclass5_1"),
    ("ECLASS-6.0", "eclass6_0"),
    ("ECLASS-6.2", "eclass6_2"),
    ("ECLASS-7.0", "eclass7_0"),
    ("ECLASS-7.1", "eclass7_1"),
    ("ECLASS-10.0.1", "eclass10_0_1"),
    ("ECLASS-10.1", "eclass10_1"),
)


@dataclass(frozen=True)
class Profile:
    name: str = "corrected"
    manufacturer: str = "PartShop"
    small_image_prefix: str = "http://img.partshop.test/images/small/"
    large_image_prefix: str = "http://img.partshop.test/images/large/"
    link_template: str = "https://shop.partshop.test/item/{item_id}"
    unit_codes: tuple[tuple[str, str], ...] = DEFAULT_UNIT_CODES
    dialect: str = "standard"
    first_group_id: int = 201
    min_qty: int = 1
    price_qty: int = 1
    delivery_time: int = 2
    short_desc_len: int = 80
    keyword_len: int = 50
    keyword_sep: str = ", "
    base_tier: int = 1

    @property
    def as_written(self) -> bool:
        return self.name == "as_written"


CORRECTED = Profile()
AS_WRITTEN = Profile(name="as_written")
