"""Typed reading of scoring request bodies.

A request body is JSON text.  The request contract needs the JSON *type* of each
field (a user id given as the number 10228 is invalid, the string "10228" valid),
which ``from_json`` loses.  Bodies are therefore parsed to Spark's VARIANT type,
whose ``schema_of_variant`` reports the JSON type per value.

Whole numbers are accepted as JSON integers, JSON numbers with a zero fraction
(5000.0), or strings holding either ("5000", "5000.0"); 5000.5, "abc", booleans,
null and absence are invalid, as are values outside 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_TEXT = r"^-?\d+(\.0+)?$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"


def parse_body(body: Column | str) -> Column:
    """The body as VARIANT, NULL when it is not exactly one JSON value.

    The parser stops after the first value and ignores what follows.  So the body is read
    as the only element of an array and as the only field of an object: text after the
    value can close one of the two, but not both.
    """
    text = F.col(body) if isinstance(body, str) else body
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(listed.isNotNull(), F.try_variant_get(named, "$.v", "variant"))


def is_object(variant: Column) -> Column:
    """True when the parsed body is a JSON object."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT<"), F.lit(False))


def _field_type(variant: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant"))


def string_field(variant: Column, name: str) -> Column:
    """The field's text when it is a JSON string, else NULL."""
    text = F.try_variant_get(variant, f"$.{name}", "string")
    return F.when(_field_type(variant, name) == "STRING", text)


def whole_number_field(variant: Column, name: str) -> Column:
    """The field as BIGINT when it is a whole number (see module notes), else NULL."""
    kind = _field_type(variant, name)
    text = F.try_variant_get(variant, f"$.{name}", "string")
    integral = F.regexp_extract(text, r"^(-?\d+)", 1)
    # A JSON number may be written with an exponent, such as 1e7.
    number = text.try_cast("decimal(38,18)")
    return (F.when((kind == "STRING") & text.rlike(_WHOLE_TEXT), integral.try_cast("long"))
            .when(kind.rlike(_NUMBER_TYPES) & (number == F.floor(number)), number.try_cast("long")))
