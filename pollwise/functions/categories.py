"""The categories field: JSON text of a list of ``{"name": ...}`` objects.

Only the first listed category counts for an issue. A missing, empty, JSON
null or unparseable list means the issue has no category and it is named
``Unknown``; a first object whose name is null or missing gives a null
category, and such rows are later dropped (never renamed).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollwise.functions.json import is_json, json_objects

UNKNOWN_CATEGORY = "Unknown"

# A list of objects that have a name without escapes and nothing else; the first name isn't empty.
_PLAIN_LIST = r'''\A_\[_\{_"name"_:_"([^"\\\x00-\x1F]+)"_\}_(?:,_\{_"name"_:_"[^"\\\x00-\x1F]*"_\}_)*+\]_\z'''.replace("_", r"[ \t\r\n]*+")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def categories_valid(text: Column | str) -> Column:
    """True when the text is valid JSON (``null`` and ``[]`` included)."""
    return is_json(_col(text))


def decode_categories(text: Column | str) -> Column:
    """JSON text -> ``array<struct<name:string>>``.

    Null for JSON null, invalid JSON or anything that is not a list; an
    element without a ``name`` key has a null name; escapes are decoded.
    """
    return F.transform(json_objects(_col(text), "name:string"), lambda x: F.struct(x["name"].alias("name")))


def primary_category_of_list(decoded: Column | str) -> Column:
    """Decoded list -> first element's name, ``Unknown`` for a null or empty list.

    The list is referenced once (an ``Unknown`` element is appended and the
    first element taken), so the JSON text behind it is parsed once per row.
    """
    fallback = F.array(F.struct(F.lit(UNKNOWN_CATEGORY).alias("name")))
    padded = F.coalesce(F.concat(_col(decoded), fallback), fallback)
    return F.get(padded, 0)["name"]


def _plain_first_name(text: Column) -> Column:
    """The first name of a plain list of plain names, which most texts are; null for all other texts.

    One pattern that only valid JSON matches takes the place of the parser.
    """
    return F.nullif(F.regexp_extract(text, _PLAIN_LIST, 1), F.lit(""))


def first_category_name(text: Column | str) -> Column:
    """Categories JSON text -> the first listed name, null without one."""
    text = _col(text)
    return F.coalesce(_plain_first_name(text), F.get(decode_categories(text), 0)["name"])


def primary_category(text: Column | str) -> Column:
    """Categories JSON text -> the issue's category (null for a nameless first object)."""
    text = _col(text)
    return F.coalesce(_plain_first_name(text), primary_category_of_list(decode_categories(text)))
