"""Strict parsing of ids, numbers and lists from strings. Malformed input yields null, never an error."""

import re
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from porchlight.functions.caching import built_once


def to_string_or_empty(value: str) -> Column:
    """Cast the value to a string, replacing null with ``''``."""
    return F.expr(f"coalesce(string({value}), '')")


@built_once
def parsed_if(text: str, pattern: str, kind: str) -> Column:
    """Cast the text to SQL type ``kind`` if it fully matches ``pattern``, otherwise return null."""
    return F.when(
        F.expr(text).rlike(rf"\A{pattern}\z"), F.expr(f"try_cast({text} AS {kind})")
    )


def parse_unsigned_int(text: str, max_digits: int = 18) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as a bigint."""
    return parsed_if(text, f"[0-9]{{1,{max_digits}}}", "bigint")


def parse_signed_int(text: str) -> Column:
    """Parse an optional sign and 1 to 9 ASCII digits as a 32-bit integer."""
    return parsed_if(text, "[+-]?[0-9]{1,9}", "int")


def escape_regex(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Java regular expression."""
    return re.sub(r"[\\^$.|?*+()\[\]{}]", r"\\\g<0>", text)


def split_literal(text: str | Column, separator: str, limit: int = -1) -> Column:
    """Split on a literal separator, keeping empty fields."""
    if not separator:
        raise ValueError("the separator must not be empty")
    return F.split(text, escape_regex(separator), limit)


@built_once
def without_trailing(text: str, character: str) -> Column:
    """Strip all trailing occurrences of ``character``."""
    column = F.expr(text)
    escaped = escape_regex(character)
    return F.when(
        column.endswith(character),
        F.regexp_replace(column, rf"(?<!{escaped}){escaped}++\z", ""),
    ).otherwise(column)


@built_once
def id_set(text: str, separator: str) -> Column:
    """Parse the distinct ids in a list with a one-character separator, skipping entries that are not 1 to 18 digits."""
    non_separator = f"[^{escape_regex(separator)}]"
    entries = F.regexp_extract_all(
        F.expr(text), F.lit(f"(?<!{non_separator})[0-9]{{1,18}}(?!{non_separator})"), 0
    )
    return F.array_distinct(entries.cast("array<bigint>"))


def lookup(key: str | Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant mapping; null if it is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        _constant_map(*chain(*mapping.items())),
        F.expr(key) if isinstance(key, str) else key,
    )


@built_once
def _constant_map(*keys_and_values: object) -> Column:
    return F.create_map(*map(F.lit, keys_and_values))
