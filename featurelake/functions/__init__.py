"""Column expressions shared by the operators: JSON parsing, state codes, text forms."""

from featurelake.functions.json import (
    coordinate,
    feature_schema,
    is_json_object,
    own_number_text,
    parse_object,
    payload_kind,
    with_parsed,
)
from featurelake.functions.state import canonical_state
from featurelake.functions.text import double_text, nfc

__all__ = [
    "canonical_state",
    "coordinate",
    "double_text",
    "feature_schema",
    "is_json_object",
    "nfc",
    "own_number_text",
    "parse_object",
    "payload_kind",
    "with_parsed",
]
