"""Acceptance and typed parsing of comment messages.

A message value is lower-cased as a whole and then parsed once into a VARIANT.
Every check (is it one JSON object, which fields it has, which JSON type each
field holds) and every typed field is read from that one parse, with no Python.
The expressions are written as SQL text, so building a plan costs one parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from commentlens.schemas import COMMENT_FIELDS

STRING_FIELDS = ("id", "name", "body", "community", "permalink")
INT_FIELDS = ("upvotes", "downvotes")

# Reject reasons, in the order they are tested; the first that applies wins.
NULL_KEY = "null_key"
BAD_JSON = "bad_json"
UNKNOWN_FIELD = "unknown_field"
NO_AUTHOR = "no_author"
BAD_TYPE = "bad_type"
REASONS = (NULL_KEY, BAD_JSON, UNKNOWN_FIELD, NO_AUTHOR, BAD_TYPE)


def parse_lowered(lowered: Column) -> Column:
    """VARIANT of the already lower-cased text, or null when it is not valid JSON."""
    return F.try_parse_json(lowered)


def _field(v: str, name: str) -> str:
    # Sub-value of a field: SQL null when absent, a VARIANT null for JSON null.
    return f"try_variant_get({v}, '$.{name}', 'variant')"


def _kind(v: str, name: str) -> str:
    return f"schema_of_variant({_field(v, name)})"


def _absent_or_null(v: str, name: str) -> str:
    return f"({_field(v, name)} IS NULL OR is_variant_null({_field(v, name)}))"


def key_or_id_sql(key: str, parsed: str) -> str:
    """SQL of the key, or of the comment's id where the key is null and the id isn't empty."""
    return f"coalesce({key}, nullif(try_variant_get({parsed}, '$.id', 'string'), ''))"


def reject_reason_sql(key: str, lowered: str, parsed: str, any_field: bool = False) -> str:
    """SQL for the first reason a message cannot be accepted, or null when accepted.

    ``lowered`` names the lower-cased value and ``parsed`` its VARIANT. A value is
    one JSON object only when it parses, its top level is an object and nothing
    but white space follows the object. The parser stops after the first value, so
    unless the first closing brace is also the last character, the text must also
    parse as the only item of an array and as a field of an object. With ``any_field``,
    fields that a comment doesn't have are no reason.
    """
    as_map = f"try_variant_get({parsed}, '$', 'map<string,variant>')"
    allowed = ", ".join(f"'{f}'" for f in COMMENT_FIELDS)
    trimmed = f"trim(TRAILING ' \\t\\r\\n' FROM {lowered})"
    items = f"try_variant_get(try_parse_json(concat('[', {lowered}, ']')), '$', 'array<variant>')"
    alone = (f"(locate('}}', {trimmed}) = length({trimmed}) OR (coalesce(size({items}), 0) = 1 AND "
             f"try_parse_json(concat('{{\"v\":', {lowered}, '}}')) IS NOT NULL))")
    is_object = f"({as_map} IS NOT NULL AND endswith({trimmed}, '}}') AND {alone})"
    checks = [f"({_absent_or_null(parsed, n)} OR {_kind(parsed, n)} = 'STRING')" for n in STRING_FIELDS]
    checks += [f"({_absent_or_null(parsed, n)} OR ({_kind(parsed, n)} IN ('BIGINT', 'STRING') AND "
               f"try_variant_get({parsed}, '$.{n}', 'int') IS NOT NULL))" for n in INT_FIELDS]
    checks.append(f"({_absent_or_null(parsed, 'over_18')} OR {_kind(parsed, 'over_18')} = 'BOOLEAN')")
    checks.append(f"({_absent_or_null(parsed, 'timestamp')} OR {_kind(parsed, 'timestamp')} "
                  f"IN ('BIGINT', 'DOUBLE', 'FLOAT') OR startswith({_kind(parsed, 'timestamp')}, 'DECIMAL'))")
    unknown = "false" if any_field else f"size(array_except(map_keys({as_map}), array({allowed}))) > 0"
    return (
        f"CASE WHEN {key} IS NULL THEN '{NULL_KEY}' "
        f"WHEN {lowered} IS NULL OR NOT coalesce({is_object}, false) THEN '{BAD_JSON}' "
        f"WHEN {unknown} THEN '{UNKNOWN_FIELD}' "
        f"WHEN NOT coalesce({_kind(parsed, 'author')} = 'STRING', false) THEN '{NO_AUTHOR}' "
        f"WHEN NOT coalesce({' AND '.join(checks)}, false) THEN '{BAD_TYPE}' END")


def comment_fields_sql(parsed: str) -> str:
    """SQL struct of the ten typed comment fields of an accepted message.

    Missing or null counts give 0, a missing flag false, a missing timestamp 0.0;
    missing text fields stay null.
    """
    def get(name: str, dtype: str) -> str:
        return f"try_variant_get({parsed}, '$.{name}', '{dtype}')"

    parts = [
        f"'id', {get('id', 'string')}",
        f"'name', {get('name', 'string')}",
        f"'author', {get('author', 'string')}",
        f"'body', {get('body', 'string')}",
        f"'community', {get('community', 'string')}",
        f"'upvotes', coalesce({get('upvotes', 'int')}, 0)",
        f"'downvotes', coalesce({get('downvotes', 'int')}, 0)",
        f"'over_18', coalesce({get('over_18', 'boolean')}, false)",
        f"'timestamp', coalesce({get('timestamp', 'double')}, CAST(0 AS DOUBLE))",
        f"'permalink', {get('permalink', 'string')}",
    ]
    return f"named_struct({', '.join(parts)})"
