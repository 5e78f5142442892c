"""Typed access to JSON text through Spark's VARIANT type.

``try_parse_json`` parses a payload once; ``schema_of_variant`` then tells a
JSON string from a number, so a field such as ``"nbJobs": "2"`` can be told
apart from ``"nbJobs": 2`` without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """The payload as a VARIANT, or null when it is not valid JSON."""
    return F.try_parse_json(text)


def is_object(variant: Column) -> Column:
    """True when the parsed payload is a JSON object."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def field(variant: Column, name: str) -> Column:
    """The raw VARIANT value of a top-level field (null when absent)."""
    return F.variant_get(variant, f"$.{name}", "variant")


def json_type(variant: Column, name: str) -> Column:
    """The JSON type of a top-level field: STRING, BIGINT, DOUBLE, DECIMAL(p,s),
    BOOLEAN, OBJECT<..>, ARRAY<..>, VOID for a JSON null, or null when absent."""
    return F.schema_of_variant(field(variant, name))


def is_string(variant: Column, name: str) -> Column:
    return F.coalesce(json_type(variant, name) == "STRING", F.lit(False))


def is_integer(variant: Column, name: str) -> Column:
    return F.coalesce(json_type(variant, name) == "BIGINT", F.lit(False))


def is_number(variant: Column, name: str) -> Column:
    kind = json_type(variant, name)
    return F.coalesce((kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL"),
                      F.lit(False))


def is_null_or_absent(variant: Column, name: str) -> Column:
    kind = json_type(variant, name)
    return kind.isNull() | (kind == "VOID")


def string_field(variant: Column, name: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(is_string(variant, name), F.variant_get(variant, f"$.{name}", "string"))


def integer_field(variant: Column, name: str) -> Column:
    """The field's value when it is a JSON integer, else null."""
    return F.when(is_integer(variant, name), F.variant_get(variant, f"$.{name}", "bigint"))


def number_field(variant: Column, name: str) -> Column:
    """The field's value as a double when it is any JSON number, else null."""
    return F.when(is_number(variant, name), F.variant_get(variant, f"$.{name}", "double"))
