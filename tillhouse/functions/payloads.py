"""Extract typed fields from JSON payloads.

Fields are looked up by top-level key. A field is null if the key is missing or JSON null, if the value cannot be cast
to its type, or if the payload is not exactly one JSON object. Each field is extracted as a string and cast separately,
so one malformed value does not affect the others.

Spark's parsers convert fractional numbers to doubles, which turns 2.10 into 2.1. In the few payloads that contain such
a number, all fractional numbers are therefore quoted before parsing and prefixed with a marker used to restore them.
The marker is a hash of the payload, so it cannot collide with the payload's content.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import parse_decimal

JSON = "json"
"""Pseudo-type for a field that is kept as raw JSON, so strings retain their quotes."""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_SENTINEL_KEY = "__end_of_payload"
_MARKER_PREFIX = "~#"

# Matches payloads that lenient and strict parsers treat the same: they end at the first closing brace and contain no
# single quotes or control characters.
_FLAT_OBJECT_PATTERN = r"\A[^}'\x00-\x1f]*\}\z"

# Matches numbers that may not round-trip through a double: -0, extreme magnitude, many digits, trailing zero, exponent.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?=[-\d][-+.\deE]*+\s*+[,\]}])(?:-0\b|-?(?:\d{8,}+\.|0\.000|[\d.]{17}|\d++\.\d+0\b|[\d.]++[eE]))"

# Group 1 is everything up to the next floating-point value, skipping over string literals; group 2 is that value.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def _marker_sql(json_expr: str) -> str:
    return f"'{_MARKER_PREFIX}', md5({json_expr})"


def _escape_numbers_sql(json_expr: str) -> str:
    quoted = f"""regexp_replace({json_expr}, r'{_NEXT_FLOAT_PATTERN}', concat('$1"', {_marker_sql(json_expr)}, '$2"'))"""
    return f"if({json_expr} RLIKE r'{_LOSSY_NUMBER_PATTERN}', {quoted}, {json_expr})"


def _unescape_numbers_sql(value_expr: str, json_expr: str) -> str:
    """Build SQL that restores the original numbers in ``value_expr``, a value from the escaped ``json_expr``.

    Wrapping the rare branch in ``transform`` excludes it from codegen, whose output would be too large to compile.
    """
    unquoted = f"""regexp_replace(marked, concat('"?', {_marker_sql(json_expr)}, '([^"]*)"?'), '$1')"""
    return f"if(contains({value_expr}, '{_MARKER_PREFIX}'), transform(array({value_expr}), marked -> {unquoted})[0], {value_expr})"


def _parse_single_value_sql(
    json_expr: str,
    data_type: str,
    sentinel_wrapper: tuple[str, str],
    sentinel_path: str,
    result_expr: str,
    exact: bool = True,
) -> str:
    """Build SQL that returns ``result_expr`` if ``json_expr`` is exactly one JSON value of type ``data_type``.

    ``result_expr`` refers to the parsed value as ``parts[0]``. ``from_json`` stops after the first value and would
    accept ``{} junk``. Parsing ``[value, sentinel]`` forces it to read on to the sentinel, which is the second element
    only if the input is one complete value. An input could inject its own sentinel and close the array early, so any
    input containing a closing bracket uses its hash as the sentinel. If ``exact``, number formatting is preserved.
    """
    sentinel, (prefix, suffix) = (
        f"if(contains({json_expr}, ']'), md5({json_expr}), '')",
        sentinel_wrapper,
    )
    wrapped = f"concat('[', {_escape_numbers_sql(json_expr) if exact else json_expr}, ',{prefix}', {sentinel}, '{suffix}]')"
    is_single_value = f"size(parts) = 2 AND {sentinel_path} = {sentinel}"
    parsed = f"from_json({wrapped}, 'array<{data_type}>', {_STRICT_JSON_OPTIONS})"
    return f"get(transform(array({parsed}), parts -> if({is_single_value}, {result_expr}, NULL)), 0)"


def json_object_sql(json_expr: str, keys: Iterable[str] = ()) -> str:
    """Build SQL that extracts ``keys`` into a struct of strings; null unless ``json_expr`` is one JSON object."""
    keys = list(keys)
    schema = (
        f"struct<{', '.join(f'`{key}`: string' for key in (*keys, _SENTINEL_KEY))}>"
    )
    fields = ", ".join(
        f"{_unescape_numbers_sql(f'parts[0].`{key}`', json_expr)} AS `{key}`"
        for key in keys
    )
    result_expr = f"if(parts[0] IS NULL, NULL, struct({fields}))"
    return _parse_single_value_sql(
        json_expr,
        schema,
        (f'{{"{_SENTINEL_KEY}":"', '"}'),
        f"get(parts, 1).{_SENTINEL_KEY}",
        result_expr,
        bool(keys),
    )


def is_json_object(column: str) -> Column:
    """Return whether ``column`` contains exactly one complete JSON object; never null."""
    return F.expr(json_object_sql(column)).isNotNull()


def is_json_value(column: str) -> Column:
    """Return whether ``column`` contains exactly one complete JSON value of any type; never null."""
    return F.expr(
        _parse_single_value_sql(
            column, "string", ('"', '"'), "get(parts, 1)", "true", exact=False
        )
    ).isNotNull()


def extract_nested_json(column: str, key: str, extracted_text: Column) -> Column:
    """Return the value of ``key`` in the JSON object ``column`` as raw JSON, given its ``extracted_text``.

    Extraction strips the quotes from strings. The rare objects where the value may be a string, possibly under a key
    with Unicode escapes, are reparsed as variants, which distinguish a string from the JSON encoded inside it.
    """
    may_be_string = extracted_text.isNotNull() & F.col(column).rlike(
        rf'"{key}"\s*:\s*"|\\u00[2-7]'
    )
    variant = F.from_json(column, f"`{key}` variant")[key]
    return F.coalesce(
        F.when(
            may_be_string,
            F.when(F.schema_of_variant(variant) == "STRING", F.to_json(variant)),
        ),
        extracted_text,
    )


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast ``text`` to the Spark type ``data_type``, returning null if the cast fails."""
    return (
        parse_decimal(text, data_type)
        if data_type.startswith("decimal")
        else text.try_cast(data_type)
    )


def with_json_object(
    df: DataFrame, column: str, keys: Iterable[str], output_column: str
) -> DataFrame:
    """Add ``output_column``, a struct with the string value of each key; null if ``column`` is not a JSON object.

    The struct is produced by a generator, so each payload is parsed once however many filters and columns use it.
    """
    return df.withColumn(
        output_column, F.explode_outer(F.array(F.expr(json_object_sql(column, keys))))
    )


def with_payload(
    df: DataFrame,
    field_types: Mapping[str, str],
    column: str = "parameters",
    only_where: Column | None = None,
) -> DataFrame:
    """Add a column for each key in ``field_types``, which maps payload keys to Spark types or ``JSON``.

    Rows that do not match ``only_where`` get nulls without being parsed. Parsing is the main cost of reading the
    clickstream, so this uses ``json_tuple``, which is twice as fast as ``from_json``. It is also lenient, so the few
    payloads where that could matter are strictly validated first.
    """

    def cast_field(key: str, data_type: str) -> Column:
        return (
            extract_nested_json(column, key, F.col(key))
            if data_type == JSON
            else try_cast_text(F.col(key), data_type)
        ).alias(key)

    is_parseable = F.col(column).rlike(_FLAT_OBJECT_PATTERN) | is_json_object(column)
    payload = F.when(
        is_parseable if only_where is None else only_where & is_parseable,
        F.expr(_escape_numbers_sql(column)),
    )
    return (
        df.select("*", F.json_tuple(payload, *field_types).alias(*field_types))
        .select(
            *df.columns,
            *[
                F.expr(f"{_unescape_numbers_sql(f'`{key}`', column)} AS `{key}`")
                for key in field_types
            ],
        )
        .select(*df.columns, *map(cast_field, field_types, field_types.values()))
    )


def parse_json_array(column: str, field_types: Mapping[str, str]) -> Column:
    """Parse ``column`` into an array of typed structs, preserving order; null unless it is exactly one JSON array.

    A non-object element, such as a string containing an encoded object, keeps its position with all fields null.
    """
    unescaped = f"transform(parts[0], part -> {_unescape_numbers_sql('part', column)})"
    elements = _parse_single_value_sql(
        column, "array<string>", ('["', '"]'), "get(get(parts, 1), 0)", unescaped
    )
    may_have_encoded_object = rf"""{column} RLIKE r'"(?:\s|\\.)*+\{{|\\u00[0-7]'"""
    variants = (
        f"if({may_have_encoded_object}, from_json({column}, 'array<variant>'), NULL)"
    )
    masked_elements = (
        f"zip_with({elements}, coalesce({variants}, array()), "
        "(text, value) -> if(schema_of_variant(value) = 'STRING', NULL, text))"
    )
    objects = F.expr(
        f"transform({masked_elements}, element -> {json_object_sql('element', field_types)})"
    )
    return F.transform(
        objects,
        lambda fields: F.struct(
            *[
                try_cast_text(fields[key], data_type).alias(key)
                for key, data_type in field_types.items()
            ]
        ),
    )


def to_payload(value: Column) -> Column:
    """Serialize a struct or an array of structs to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
