"""Strict parsing and canonical serialization of JSON objects."""

import json
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from porchlight.functions.caching import built_once
from porchlight.functions.text import escape_regex

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Random sentinel keys that cannot collide with stored data.
_OPENING, _CLOSING = uuid4().hex, uuid4().hex
# Literals that need no decoding: short ASCII strings without escapes, and integers in canonical form.
_PLAIN_STRING, _PLAIN_INTEGER = r'"[ !#-\[\]-~]{0,255}+"', "0|-?[1-9][0-9]{0,17}+"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def string_fields_schema(field_names: Iterable[str]) -> str:
    """Build a struct schema in which every given field is a string."""
    return "struct<" + ",".join(f"`{name}`:string" for name in field_names) + ">"


@built_once
def json_object(text: str, schema: str = "map<string,string>") -> Column:
    """Parse ``text`` if it is exactly one complete JSON object, otherwise return null.

    On its own, ``from_json`` ignores content after the first value and returns partial results for malformed input.
    Wrapping the text in an envelope detects both: the envelope has exactly its two sentinel keys only when a single
    value lies between them. The keys are random, so the input cannot close or reopen the envelope by injection.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"found":{{"{_OPENING}":'),
            F.expr(text),
            F.lit(f',"{_CLOSING}":null}}}}'),
        ),
        f"found map<string,{schema}>, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        is_intact = F.map_keys(parsed["found"]) == F.lit([_OPENING, _CLOSING])
        return F.when(is_intact & parsed["broken"].isNull(), parsed["found"][_OPENING])

    return F.when(F.expr(text).rlike(r"\A\s*\{"), let(envelope, unwrap))


def extract_flat_json_field(text: str, field_name: str) -> Column:
    """Extract a string or integer field that occurs once in a flat object of plain values, using a regex fast path.

    A null result is inconclusive; fall back to :func:`json_object`.
    """
    key_pattern = escape_regex(json.dumps(field_name))
    value_pattern = f"{_PLAIN_STRING}|{_PLAIN_INTEGER}"
    other_field = (
        f"(?!{key_pattern}){_PLAIN_STRING}: ?(?:{value_pattern}|true|false|null)"
    )
    pattern = rf"\A\{{(?:{other_field}, ?)*+{key_pattern}: ?({value_pattern})(?:, ?{other_field})*+\}}\z"
    return F.btrim(
        F.get(F.regexp_extract_all(F.expr(text), F.lit(pattern), 1), 0), F.lit('"')
    )


def is_json_string(value: Column) -> Column:
    """Return whether a variant holds a string; false for null."""
    return F.schema_of_variant(value).eqNullSafe("STRING")


@built_once
def nested_objects(text: str, schema: str) -> Column:
    """Parse a JSON object's values with ``schema`` into an array; non-object values become null."""
    fast_path = F.map_values(json_object(text, f"map<string,{schema}>"))
    # A single value of another type fails the fast path. Fall back to parsing each value, skipping JSON strings.
    raw_values, variants = (
        F.map_values(json_object(text, f"map<string,{data_type}>"))
        for data_type in ("string", "variant")
    )

    def parse_value(raw_value: Column, variant: Column) -> Column:
        return F.when(
            raw_value.startswith("{") & ~is_json_string(variant),
            F.from_json(raw_value, schema),
        )

    return F.coalesce(
        fast_path, F.zip_with(raw_values, F.coalesce(variants, F.array()), parse_value)
    )


def collect_json_object(key: Column, value: Column) -> Column:
    """Aggregate a group's rows into one JSON object string, with keys sorted in byte order."""
    return F.to_json(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(key, value))))
    )
