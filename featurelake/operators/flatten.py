"""Flatten raw feature payloads into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.config import CHAPTERS, Product
from featurelake.functions.json import coordinate, feature_schema, own_number_text, parse_object, with_parsed

PARSED = "_parsed"


def flatten_features(df: DataFrame, product: Product = CHAPTERS, payload: str = "raw_payload", object_flag: str | None = None) -> DataFrame:
    """Add the product's attribute columns (as text) and coordinates (as double).

    Names are case-sensitive; an absent key or JSON null gives NULL, a repeated key takes its
    last value, and a payload that is not a JSON object gives NULL in every new column.  The
    payload is parsed once per row and Catalyst prunes the fields a query does not use.
    ``object_flag`` names an optional boolean column telling whether the payload is an object.
    """
    schema = feature_schema(product.attributes, product.coordinates)
    parsed = F.col(PARSED)
    new_cols = [own_number_text(F.col(payload), src, parsed["attributes"][src]).alias(out) for out, src in product.attributes]
    new_cols += [coordinate(parsed["geometry"][src]).alias(out) for out, src in product.coordinates]
    if object_flag:
        new_cols.append(parsed.isNotNull().alias(object_flag))
    return with_parsed(df, parse_object(F.col(payload), schema), PARSED).select(*[F.col(c) for c in df.columns], *new_cols)


def flattened_columns(product: Product = CHAPTERS) -> list[str]:
    return [out for out, _ in product.attributes] + [out for out, _ in product.coordinates]
