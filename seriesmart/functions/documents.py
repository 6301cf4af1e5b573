"""JSON documents held in string columns.

A body is parsed into a VARIANT as the value of an object, and again as the only element of an array.
Both must succeed, which makes the check strict: no text may follow the first complete value, not even
a bracket that happens to close one of the wrappers. Truncated bodies, HTML error pages, NaN literals,
single quotes and repeated keys are rejected too. Lookups go through ``try_variant_get``,
so a missing key, a JSON null or a value of another type yields NULL instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_document(body: Column | str) -> Column:
    """Body text to a VARIANT document, NULL when the text is not exactly one JSON value."""
    text = F.col(body) if isinstance(body, str) else body
    wrapped = F.try_parse_json(F.concat(F.lit('{"document":'), text, F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(listed.isNotNull(), F.try_variant_get(wrapped, "$.document", "variant"))


def document_key(document: Column | str, path: str, data_type: str = "variant") -> Column:
    """Null-safe lookup of a JSON path (``$.a.b``) cast to a Spark type; NULL when absent."""
    doc = F.col(document) if isinstance(document, str) else document
    return F.try_variant_get(doc, path, data_type)


def has_value(document: Column | str, path: str) -> Column:
    """True when the path exists and does not hold JSON null."""
    value = document_key(document, path)
    return value.isNotNull() & ~F.is_variant_null(value)
