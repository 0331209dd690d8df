"""Strict JSON parsing that preserves the type of every value.

With a string schema, `from_json` returns the text of any value, so `5` and `"5"` are
indistinguishable. It also ignores anything after the first object. Two preprocessing steps fix
these problems:

* A space is inserted after every quote. This has no effect outside strings, but makes every
  string, including field names, start with a space. A value's first character then identifies its
  type. We call such a value *tagged*.
* The input is wrapped in an array and followed by a sentinel element. The sentinel is only reached
  if the input was exactly one value, and cannot be spoofed because its field name has no leading
  space.
"""

from __future__ import annotations

from collections.abc import Iterable

from keelwatch.functions.sql import sql_literal, map_lookup

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'unreadable')"""
_TYPE_BY_FIRST_CHARACTER = {
    " ": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def tag_field_name(name: str) -> str:
    """Return the field name as it appears in a parsed object."""
    return f" {name}"


def untag_string(tagged: str) -> str:
    """Return the original text of a tagged name or string, or null for any other type."""
    return f"if(startswith({tagged}, ' '), substr({tagged}, 2), NULL)"


def json_integer(tagged: str) -> str:
    """Cast a tagged value to BIGINT, or return null if it is not a JSON integer literal."""
    return f"if(startswith({tagged}, ' '), NULL, try_cast({tagged} AS BIGINT))"


def json_type(tagged: str) -> str:
    """Return the JSON type of a tagged value: string, number, boolean, object, array or null."""
    type_by_code = {
        ord(first_char): type_name
        for first_char, type_name in _TYPE_BY_FIRST_CHARACTER.items()
    }
    return f"if({tagged} IS NULL, 'null', {map_lookup(f'ascii({tagged})', type_by_code, 'number')})"


def parse_fields(json_expr: str, field_names: Iterable[str]) -> str:
    """Parse the given top-level fields; `get_parsed_object` returns a struct of tagged values."""
    fields_ddl = ", ".join(f"`{tag_field_name(name)}`: string" for name in field_names)
    return _parse_json(json_expr, f"struct<{fields_ddl}, seal: string>")


def parse_entries(json_expr: str) -> str:
    """Parse all top-level fields; `get_parsed_object` returns a map that keeps duplicate keys."""
    return _parse_json(json_expr, "map<string, string>")


def get_parsed_object(parsed: str) -> str:
    """Return the parsed object, or null unless the input was exactly one valid JSON object."""
    is_valid = (
        f"{parsed}.unreadable IS NULL AND get({parsed}.items, 1).seal IS NOT NULL"
    )
    return f"if({is_valid}, get({parsed}.items, 0), NULL)"


def _parse_json(json_expr: str, element_type: str) -> str:
    # Rewrite these two escapes as Unicode escapes so that every remaining quote delimits a string.
    normalized = json_expr
    for char in ("\\", '"'):
        short_escape = sql_literal(f"\\{char}")
        unicode_escape = sql_literal(f"\\u{ord(char):04x}")
        normalized = f"replace({normalized}, {short_escape}, {unicode_escape})"
    tagged = rf"""replace(if(contains({json_expr}, '\\'), {normalized}, {json_expr}), '"', '" ')"""
    wrapped = f"""concat('{{"items":[', {tagged}, ',{{"seal":1}}]}}')"""
    schema = sql_literal(f"items array<{element_type}>, unreadable string")
    return f"from_json({wrapped}, {schema}, {_STRICT_JSON_OPTIONS})"
