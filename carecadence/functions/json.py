"""Scalar values out of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_scalar(col: Column | str, path: str) -> Column:
    """The scalar at ``path`` as text; NULL for objects, arrays, JSON null or a missing path.

    ``get_json_object`` returns nested objects and arrays as JSON text and a
    root ``null`` as the word ``null``. Only values that could be one of
    those (text starting with ``{`` or ``[``, or ``null``) pay for a typed
    look-up through a variant, so string values that merely look like JSON
    are kept.
    """
    col = F.col(col) if isinstance(col, str) else col
    raw = F.get_json_object(col, path)
    suspect = raw.startswith("{") | raw.startswith("[") | (raw == F.lit("null"))
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(col), path, "variant"))
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == F.lit("VOID"))
    return F.when(suspect & nested, F.lit(None).cast("string")).otherwise(raw)


def json_text(col: Column | str, path: str) -> Column:
    """The value at ``path`` as the JSON text it was written in; strings keep their quotes."""
    col = F.col(col) if isinstance(col, str) else col
    value = F.try_variant_get(F.try_parse_json(col), path, "variant")
    is_text = F.schema_of_variant(value) == F.lit("STRING")
    return F.when(is_text, F.to_json(value)).when(value.isNotNull(), F.get_json_object(col, path))
