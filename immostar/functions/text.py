"""Text normalisation expressions: Unicode stripping, casing and synonym maps.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python at run time.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it: the Unicode White_Space
# property plus the four ASCII information separators. Code points, in order.
WHITESPACE: str = "".join(
    chr(c)
    for c in (
        *range(0x09, 0x0E),
        *range(0x1C, 0x21),
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)
_SPACE_CLASS = r"[\s\x{1C}-\x{1F}]"
SPACE_RUN = rf"(?U){_SPACE_CLASS}+"
# Words of Latin letters with one upper-case form each, and nothing but spaces between them.
PLAIN_WORDS = r"^[A-Za-zÀ-ÖØ-Þà-öø-þ ]*\z"


def strip_unicode(c: Column) -> Column:
    """Remove every Unicode white-space character at both ends (tabs, no-break spaces...)."""
    return F.btrim(c, F.lit(WHITESPACE))


def title_case(c: Column) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter; lower-case the rest.

    Unlike ``initcap``, which only starts words after a space, this gives
    'Ksar El-Kebir' for 'ksar el-kebir'. The text is cut into alternating runs
    of letters and non-letters; each letter run is capitalised. Plain words
    between spaces are left to ``initcap``, which is several times faster.
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c.rlike(PLAIN_WORDS), F.initcap(c)).otherwise(F.array_join(cased, ""))


def capitalize_first(c: Column) -> Column:
    """Upper-case the first character and lower-case all the others."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def map_whole_value(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace the whole value through ``mapping``; values without an entry stay."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, c), c)


def standardize_label(c: Column, mapping: Mapping[str, str], casing) -> Column:
    """Strip, lower-case, map known spellings, then apply ``casing`` (a Column -> Column)."""
    return casing(map_whole_value(F.lower(strip_unicode(c)), mapping))
