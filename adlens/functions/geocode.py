"""Reverse-geocoder JSON as Spark variants.

Responses are irregular: ``status`` may be a number or a string, arrays mix
objects with bare numbers or empty arrays, and some bodies are truncated. A
typed ``from_json`` schema would null a whole array over one odd item, so the
body is parsed once into a ``variant`` and navigated with the variant functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_MARK = "end of document"
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_body(body: Column | str) -> Column:
    """The parsed document as a variant; NULL when the text is not one whole JSON document.

    The parser stops after the first document, so the text is parsed as the first
    of two array items: only if the other item is still the last one was the text
    complete. A document that repeats a key is refused unless the session sets
    ``spark.sql.variant.allowDuplicateKeys``, as the readers of ``sources.geocode`` do.
    """
    body = F.col(body) if isinstance(body, str) else body
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END_MARK}"]'))), "$", "array<variant>")
    whole = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, 1), "$", "string") == _END_MARK)
    return F.when(whole, F.get(pair, 0))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def status_code(doc: Column | str) -> Column:
    """Top-level ``status`` as an int, written as a JSON integer or a string of ASCII digits.

    NULL when the body did not parse, the field is missing or it is not an integer.
    """
    doc = F.col(doc) if isinstance(doc, str) else doc
    st = F.variant_get(doc, "$.status", "variant")
    kind = _kind(st)
    text = F.try_variant_get(st, "$", "string")
    return (
        F.when(kind.isin(*_INTEGRAL), F.try_variant_get(st, "$", "int"))
        .when((kind == "STRING") & text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))
    )


def status_is_one(doc: Column | str) -> Column:
    """True only when ``status`` is the JSON number 1 or the string ``"1"``."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    st = F.variant_get(doc, "$.status", "variant")
    kind = _kind(st)
    text = F.try_variant_get(st, "$", "string")
    return F.coalesce(
        (kind.isin(*_INTEGRAL) & (F.try_variant_get(st, "$", "long") == 1)) | ((kind == "STRING") & (text == "1")),
        F.lit(False),
    )


def business_area_names(doc: Column | str, status: Column | str) -> Column:
    """Names of the object items of ``regeocode.addressComponent.businessAreas`` that have a string name.

    Empty when ``status`` is 0 or NULL, or when any level of the path is missing.
    """
    doc = F.col(doc) if isinstance(doc, str) else doc
    status = F.col(status) if isinstance(status, str) else status
    items = F.try_variant_get(doc, "$.regeocode.addressComponent.businessAreas", "array<variant>")

    def name_of(item: Column) -> Column:
        name = F.variant_get(item, "$.name", "variant")
        return F.when(_kind(name) == "STRING", F.try_variant_get(name, "$", "string"))

    names = F.filter(F.transform(items, name_of), lambda n: n.isNotNull())
    empty = F.array().cast("array<string>")
    return F.when(status.isNotNull() & (status != 0), F.coalesce(names, empty)).otherwise(empty)


def poi_items(doc: Column | str) -> Column:
    """``regeocode.pois`` as ``array<variant>``, NULL when missing or not an array."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    return F.try_variant_get(doc, "$.regeocode.pois", "array<variant>")


def is_object(item: Column) -> Column:
    return F.coalesce(_kind(item).startswith("OBJECT"), F.lit(False))


def poi_business_area(item: Column) -> Column:
    """A string ``businessarea`` as is, any other JSON value as compact JSON, NULL when absent."""
    ba = F.variant_get(item, "$.businessarea", "variant")
    return F.when(_kind(ba) == "STRING", F.try_variant_get(ba, "$", "string")).when(
        ba.isNotNull(), F.to_json(ba)
    )


def poi_type(item: Column) -> Column:
    t = F.variant_get(item, "$.type", "variant")
    return F.when(_kind(t) == "STRING", F.try_variant_get(t, "$", "string"))
