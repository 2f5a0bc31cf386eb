"""Strict parsing of JSON objects, inside the JVM.

`from_json` alone is too permissive for API responses: it ignores trailing content after the first
value and accepts an array where an object is expected. This module wraps the input in an array and
appends a sentinel marker. The marker is parsed as the second element only if the input was exactly
one complete value. The wrapper and marker field names are random, so the input cannot spoof them.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNLIMITED = str(2**31 - 1)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
    "columnNameOfCorruptRecord": "flawed",
}
_FRAME = f"_framed_text_{secrets.token_hex(8)}"
_MARKER = f"_end_{secrets.token_hex(8)}"


def is_json_object(text: Column | str) -> Column:
    """Return whether `text` is exactly one well-formed JSON object; false for null."""
    items = F.from_json(
        _wrap_with_marker(text, "[", "]"),
        f"array<struct<{_MARKER} boolean>>",
        STRICT_JSON_OPTIONS,
    )
    expected_items = F.expr(
        f"array(named_struct('{_MARKER}', boolean(null)), named_struct('{_MARKER}', true))"
    )
    return items.eqNullSafe(expected_items)


def parse_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse `text` into a struct with schema `fields_ddl`; null unless it is one well-formed JSON object.

    A type mismatch sets only the affected field to null. Valid records are parsed once; only corrupt
    records are parsed again, to distinguish type mismatches from syntax errors.
    """
    schema = f"{_FRAME} array<struct<{fields_ddl}, {_MARKER} boolean>>, flawed string"
    parsed = F.from_json(
        _wrap_with_marker(text, f'{{"{_FRAME}":[', "]}"), schema, STRICT_JSON_OPTIONS
    )

    def unwrap(wrapper: Column) -> Column:
        payload = F.get(wrapper[_FRAME], 0)
        marker = F.get(wrapper[_FRAME], 1)
        is_valid = wrapper["flawed"].isNull() & marker[_MARKER]
        return F.when(is_valid, payload.dropFields(_MARKER)).when(
            is_json_object(text), F.from_json(text, fields_ddl, STRICT_JSON_OPTIONS)
        )

    # Bind the parsed value to a lambda variable via a one-element array, so Spark doesn't reparse it on each use.
    return F.get(F.transform(F.array(parsed), unwrap), 0)


def _wrap_with_marker(text: Column | str, prefix: str, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(f',{{"{_MARKER}":true}}{suffix}'))
