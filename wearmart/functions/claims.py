"""Extract the caller's identity from the claims of an already verified token."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    sha2,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

# The claim that holds the user ID.
USER_CLAIM = "preferred_username"

# JSON values treated as a missing identity.
_FALSY_JSON_VALUES = ["null", "false", "0", "0.0", "-0.0", '""', "[]", "{}"]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def claim_value(claims: Column, name: str) -> Column:
    """Extract a top-level claim as a variant; null if missing or the input is not a single JSON object."""
    # Spark ignores content after the first JSON value. To detect it, wrap the input in an array with
    # a sentinel that must parse as the next element. The sentinel is the input's own digest, which
    # the input cannot contain.
    schema = ArrayType(StructType([StructField(name, VariantType())]))
    digest = sha2(claims, 256)
    wrapped = concat(
        lit("["), claims, lit(f',{{{json.dumps(name)}:"'), digest, lit('"}]')
    )

    def extract_if_fully_parsed(objects: Column) -> Column:
        has_sentinel = get(objects, 1)[name].try_cast("string") == digest
        return when(has_sentinel, objects[0][name])

    return transform(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_if_fully_parsed
    )[0]


def claim_text(value: Column) -> Column:
    """Convert a claim value to a string; null if it is null, false, zero or empty."""
    text = value.cast("string")
    # A variant drops trailing decimal zeros, but its type still distinguishes it from a 64-bit integer.
    is_integral_decimal = (
        schema_of_variant(value).endswith(",0)") & text.try_cast("long").isNotNull()
    )
    formatted = when(is_integral_decimal, concat(text, lit(".0"))).otherwise(text)
    return when(~to_json(value).isin(_FALSY_JSON_VALUES), formatted)
