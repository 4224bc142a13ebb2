"""Strict JSON parsing: a text counts as JSON only as a whole.

Spark's parsers stop at the end of a value and ignore what follows. So a text is
parsed as the first element of a list whose second element is a marker. Whatever
follows the value makes the list invalid or moves the marker. The marker holds a
hash of the text, so no text can bring it along.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _marker(text: Column) -> Column:
    return F.concat(F.lit("#"), F.xxhash64(text).cast("string"))


def _only_element(parsed: Column, marked: Callable[[Column], Column], otherwise: Column | None = None) -> Column:
    """The first of two elements if the second is the marker; ``parsed`` is worked out once."""
    kept = F.transform(F.array(parsed), lambda pair: F.when(marked(F.get(pair, 1)), F.struct(F.get(pair, 0).alias("value"))))
    found = F.get(kept, 0)
    return found if otherwise is None else F.coalesce(found, F.struct(otherwise.alias("value")))


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value (``null`` included); false for a null text."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), _marker(text), F.lit('"]')), "array<string>", _STRICT)
    return F.coalesce(F.get(parsed, 1) == _marker(text), F.lit(False))


def json_strings(text: Column) -> Column:
    """A JSON list as an array of strings; elements that are no strings become JSON text.

    Null when the text is JSON null, no list, or not exactly one JSON value.
    """
    marker = _marker(text)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',["'), marker, F.lit('"]]')), "array<array<string>>", _STRICT)
    return _only_element(parsed, lambda last: F.get(last, 0) == marker)["value"]


def json_objects(text: Column, fields: str) -> Column:
    """A JSON list of objects as an array of structs of ``fields``, which are strings.

    Null when the text is JSON null, no list, or not exactly one JSON value. The
    fields of an element that is no object are null; of a repeated key, the last
    value counts.
    """
    first = fields.split(":")[0]
    marker = _marker(text)
    typed = F.from_json(F.concat(F.lit("["), text, F.lit(f',[{{"{first}":"'), marker, F.lit('"}]]')), f"array<array<struct<{fields}>>>", _STRICT)
    # Lists that hold something else than objects don't fit the type, so their elements are read one by one.
    one_by_one = F.transform(json_strings(text), lambda element: F.from_json(element, f"struct<{fields}>", _STRICT))
    return _only_element(typed, lambda last: F.get(last, 0)[first] == marker, one_by_one)["value"]


def with_json(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with the value of column ``text`` as VARIANT in ``out``, null when it is not exactly one JSON value.

    Of a repeated key, the last value counts. Spark takes that from a session
    setting when a query runs, so the session keeps it from here on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    column = F.col(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), column, F.lit(',"'), _marker(column), F.lit('"]')))
    pair = F.try_variant_get(parsed, "$", "array<variant>")
    value = _only_element(pair, lambda last: F.try_variant_get(last, "$", "string") == _marker(column))["value"]
    return df.withColumn(out, value)
