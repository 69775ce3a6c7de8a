"""Strict parsing of strings that should each contain a single JSON array of objects."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser stops after the first JSON value and ignores trailing content. To detect this, the
# input is wrapped as the first value of an outer object whose second key is a random sentinel. The
# input cannot guess that key, so the parser finds it in place only if the input is a single value.
_END_SENTINEL = uuid.uuid4().hex

# Reads every field of an object as a string, with nested values kept as JSON.
GENERIC_OBJECT_TYPE = "map<string, string>"

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_DECIMAL_NUMBER_PATTERN = r" *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *"
# JSON has no literals for these doubles, so writers, including Spark, emit them as quoted strings.
_SPECIAL_NUMBER_PATTERN = "NaN|-?Infinity"


def parse(json_col: str, object_type: str) -> Column:
    """Parse a JSON string column for :func:`objects`. Each object becomes a struct or map."""
    wrapped = F.concat(
        F.lit('{"text":'),
        F.try_validate_utf8(json_col),
        F.lit(f',"{_END_SENTINEL}":null}}'),
    )
    return F.from_json(
        wrapped, f"map<string, array<{object_type}>>", _STRICT_JSON_OPTIONS
    )


def objects(parsed_col: str) -> Column:
    """Extract the parsed objects; null unless the entire input was a single array of objects."""
    items = f"{parsed_col}['text']"
    is_fully_parsed = f"map_keys({parsed_col}) = array('text', '{_END_SENTINEL}')"
    return F.expr(
        f"if({is_fully_parsed} AND forall({items}, item -> item IS NOT NULL), {items}, NULL)"
    )


def cast_field_sql(
    field_sql: str, data_type: str, allow_non_finite: bool = False
) -> str:
    """Return SQL that casts a string field to its declared type, or to null if it is invalid.

    "NaN" and "Infinity" are valid numbers only if ``allow_non_finite`` is set.
    """
    if data_type == "string":
        return field_sql
    pattern = (
        f"{_DECIMAL_NUMBER_PATTERN}|{_SPECIAL_NUMBER_PATTERN}"
        if allow_non_finite
        else _DECIMAL_NUMBER_PATTERN
    )
    is_numeric = rf"{field_sql} RLIKE r'^({pattern})\z'"
    double_sql = f"if({is_numeric}, try_cast({field_sql} AS double), NULL)"
    if data_type == "double":
        return double_sql
    integer_sql = f"if({double_sql} = rint({double_sql}), try_cast({double_sql} AS {data_type}), NULL)"
    return f"coalesce(try_cast({field_sql} AS {data_type}), {integer_sql})"


def tag_strings(json_col: str) -> Column:
    """Prefix every string in a JSON document with ``s``, including field names.

    Without the tag, ``"5"`` and ``5`` are indistinguishable once read as strings.
    """
    return F.regexp_replace(F.try_validate_utf8(json_col), _STRING_PATTERN, '"s$1"')


def untag_sql(tagged: str) -> str:
    """Return SQL that removes the tags added by :func:`tag_strings` from a value."""
    untag_nested = f"""regexp_replace({tagged}, r'"s{_STRING_PATTERN[1:]}', '"$1"')"""
    return f"if(startswith({tagged}, 's'), substr({tagged}, 2), {untag_nested})"


def to_json_sql(tagged: str) -> str:
    """Return SQL that serializes a tagged value back to untagged JSON."""
    quoted = f"trim(BOTH '[]' FROM to_json(array(substr({tagged}, 2))))"
    return f"if(startswith({tagged}, 's'), {quoted}, coalesce({untag_sql(tagged)}, 'null'))"


def json_type(tagged: str) -> str:
    """Return SQL for the JSON type of a :func:`tag_strings` value, based on its first character."""
    return f"""CASE left(coalesce({tagged}, 'null'), 1)
        WHEN 's' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""


def infer_type_sql(tagged: str) -> str:
    """Return aggregate SQL that infers the narrowest column type for a field's tagged values."""
    return f"""CASE
        WHEN bool_and({tagged} RLIKE '^-?[0-9]{{1,18}}$') THEN 'bigint'
        WHEN bool_and({tagged} RLIKE '^[-0-9]') THEN 'double'
        WHEN bool_and({tagged} IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END"""
