"""Parsing of the expected row counts declared in a delivery's JSON manifest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level manifest fields that hold row counts.
COUNT_FIELDS = ("train_rows", "test_rows", "total_rows")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENVELOPE_SCHEMA = f"manifest STRUCT<{', '.join(f'{name}: BIGINT' for name in COUNT_FIELDS)}>, complete BOOLEAN"


def parse_manifest_counts(manifest_json: Column | str) -> Column:
    """Parse a manifest into a struct of `COUNT_FIELDS`, or null unless the input is exactly one JSON object.

    Each count is null unless it is a JSON integer. `from_json` ignores anything after the first value, so the input
    is wrapped in an envelope with a trailing sentinel field. The sentinel is reached only if the manifest is followed
    by nothing or by extra fields. Parsing the input inside an array as well rules out the extra fields.
    """
    envelope_json = F.concat(
        F.lit('{"manifest":'), manifest_json, F.lit(',"complete":true}')
    )
    parsed = F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), manifest_json, F.lit("]"))) == 1
    )
    return F.when(parsed["complete"] & is_single_value, parsed["manifest"])
