"""JSON expressions for raw feature payloads and page bodies.

``parse_object`` is the one parser for both.  It reads a text into a struct whose leaves are all
strings, so that a JSON number keeps its decimal text and a JSON null becomes NULL.  Text that
is anything but exactly one JSON object (truncated text, ``null``, arrays, an object followed
by more text, '') gives NULL, while a valid object keeps the fields that do convert.  Jackson's
lenient mode accepts bare ``NaN`` tokens, which come back as the quoted text ``"NaN"`` and are
mapped to the double NaN here.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Name of the object that is put behind a text to see where its own value ends.
_END = "_end_of_text"

# Text that Jackson writes for the non-numeric number tokens it accepts.
_NON_NUMERIC = {'"NaN"': float("nan"), '"Infinity"': float("inf"), '"-Infinity"': float("-inf")}

# Decimal numbers and NaN; a cast alone also takes suffixes, hexadecimal, infinity and other spellings of NaN.
_DECIMAL = r"^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$|^NaN$"

# How the parser writes any number with a fraction or an exponent.
_REWRITTEN = r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"


def feature_schema(attributes, coordinates) -> StructType:
    """Struct of the feature's attribute and geometry names, every leaf a string."""
    attr_names = list(dict.fromkeys(src for _, src in attributes))
    geo_names = list(dict.fromkeys(src for _, src in coordinates))
    return StructType(
        [
            StructField("attributes", StructType([StructField(n, StringType()) for n in attr_names])),
            StructField("geometry", StructType([StructField(n, StringType()) for n in geo_names])),
        ]
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """The fields of a text that is exactly one JSON object, else NULL.

    The parser stops at the end of the first value it meets.  The text is therefore read as the
    first of two elements of an array: only if the known second one follows it directly, the
    text holds nothing else.
    """
    element = StructType([*schema.fields, StructField(_END, StringType())])
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"1"}}]')), ArrayType(element), {"allowSingleQuotes": "false"})
    whole = F.transform(F.array(both), lambda found: F.when((F.size(found) == 2) & (found[1][_END] == "1"), found[0]))
    return whole[0]


def is_json_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object (bare NaN allowed)."""
    return parse_object(text, StructType([])).isNotNull()


def own_number_text(payload: Column, name: str, value: Column) -> Column:
    """``value`` of a member, with a number as the payload spells it.

    The parser rewrites numbers with a fraction or an exponent by way of a double, which
    shortens long ones.  Such a value is looked up in the payload: the last number under that
    name that is the same double.
    """
    spelled = F.regexp_extract_all(payload, F.lit(rf'(?<!\\)"{re.escape(name)}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(spelled, lambda text: text.try_cast("double") == value.try_cast("double"))
    return F.when(value.rlike(_REWRITTEN), F.coalesce(F.try_element_at(same, F.lit(-1)), value)).otherwise(value)


def with_parsed(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add ``parsed`` as column ``name``, evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter pushed below it, so a filter
    on fields of a parsed payload would parse it again for each use.  Producing the value
    through a one-element ``explode`` (a ``Generate`` node) keeps it a single evaluation:
    filters on the new column stay above the generator and read the one parsed struct.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def coordinate(text: Column) -> Column:
    """A geometry value as double: decimal numbers and their strings convert, NaN stays NaN."""
    expr = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    for token, value in _NON_NUMERIC.items():
        expr = F.when(text == token, F.lit(value)).otherwise(expr)
    return expr


def payload_kind(payload: Column, is_object: Column) -> Column:
    """'object', 'empty' for '', 'not_object' for other valid JSON, else 'malformed'."""
    other = F.size(F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<variant>")) == 1
    return (
        F.when(is_object, F.lit("object"))
        .when(payload == "", F.lit("empty"))
        .when(other & ~payload.rlike(r"^[\x00-\x20]*\{"), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )
