"""Encode and decode the wire format: UTF-8 text or compact JSON as single-line base64."""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    base64,
    coalesce,
    concat,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    substring,
    to_json,
    try_parse_json,
    try_to_binary,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import BinaryType, DataType, DoubleType, StringType, StructType

from wattledger.event import ddl

# Extra field that from_json populates when a record is malformed or does not match the schema.
CORRUPT_RECORD_COLUMN = "_misfit"

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

# The ISO 8601 format producers normally use, and a regex for the extended and basic forms. Spark's
# default parser is not used because it would accept a bare "12:00" and fill in today's date.
_DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?([0-5]\d)(?:[.,](\d{1,6})\d*)?)?)?"
    r"(Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?)?)?\z"
)
# Years 2000 to 2099, in epoch seconds.
_EXPECTED_EPOCH_SECONDS_RANGE = (946_684_800, 4_102_444_799)
# Captures the next JSON number outside a string (group 2) and the text before it (group 1).
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-(?!\d))*+)(-?\d[\d.eE+-]*)'
)


def to_base64(value: Column) -> Column:
    """Encode text or bytes as padded base64, without the line breaks that Spark adds."""
    return replace(base64(value.cast("binary")), lit("\r\n"), lit(""))


def from_base64(text: Column | str) -> Column:
    """Decode base64 to bytes, or null if invalid. Whitespace is ignored and padding is optional."""
    encoding = lit("base64")
    # Spark rejects whitespace after the padding; run the regex only when the first decode fails.
    return coalesce(
        try_to_binary(text, encoding),
        try_to_binary(regexp_replace(text, r"\s", ""), encoding),
    )


def from_utf8(data: Column) -> Column:
    """Decode bytes as strict UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def encode_message_body(value: Column, data_type: DataType) -> Column:
    """Serialize a value to bytes: strings and binary as is, other types as compact JSON."""
    if isinstance(data_type, StringType | BinaryType):
        body = value
    elif isinstance(data_type, StructType):
        body = to_json(value, _WRITE_OPTIONS)
        double_fields = [
            field.name for field in data_type if field.dataType == DoubleType()
        ]
        if double_fields:
            # to_json quotes NaN and infinities, so consumers would read them as strings.
            quoted_pattern = (
                f'("(?:{"|".join(map(re.escape, double_fields))})":)"(NaN|-?Infinity)"'
            )
            has_non_finite = (
                array_max(array(*[F.abs(value[name]) for name in double_fields]))
                >= math.inf
            )
            body = when(
                has_non_finite, regexp_replace(body, quoted_pattern, "$1$2")
            ).otherwise(body)
    else:
        # to_json does not accept scalars, so wrap the value in an array and strip the brackets.
        json_array = to_json(array(value), _WRITE_OPTIONS)
        body = substring(json_array, 2, length(json_array) - 2)
    return coalesce(body.cast("binary"), lit("null").cast("binary"))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only JSON whitespace."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def _from_json(json_sql: str, columns: dict[str, str]) -> str:
    options = {
        "timeZone": "UTC",
        "timestampFormat": _DEFAULT_TIMESTAMP_FORMAT.replace("'", r"\'"),
        "enableDateTimeParsingFallback": "false",
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    return f"from_json({json_sql}, '{ddl(columns | {CORRUPT_RECORD_COLUMN: 'string'})}', map({options_sql}))"


def parse_json_fields(json_col: str, columns: dict[str, str]) -> Column:
    """Parse `json_col` into a struct of the given fields plus `CORRUPT_RECORD_COLUMN`."""
    return expr(_from_json(json_col, columns))


def _needs_reparse_sql(name: str, sql_type: str, json_col: str) -> str:
    """Build SQL that checks whether from_json may have parsed a field of `first` too leniently."""
    value = f"first.{name}"
    is_quoted = " OR ".join(
        f'contains({json_col}, \'"{name}":{space}"\')' for space in ("", " ")
    )
    if sql_type == "double":
        return f"abs({value}) >= double('inf')"
    if sql_type == "timestamp":
        # Numeric overflow can wrap around to any timestamp, even one in the expected range.
        is_in_range = f"unix_seconds({value}) BETWEEN {_EXPECTED_EPOCH_SECONDS_RANGE[0]} AND {_EXPECTED_EPOCH_SECONDS_RANGE[1]}"
        return f"{value} IS NOT NULL AND NOT ({is_in_range} AND ({is_quoted}))"
    if sql_type == "string":
        # from_json reformats a float found in a string field, always with a decimal point.
        return f"contains({value}, '.') AND NOT ({is_quoted})"
    return "false"


def _reparse_field_sql(name: str, sql_type: str, json_col: str) -> str:
    """Build SQL that resolves a field from its initial parse (`first`) and raw text (`spelled`)."""
    value = f"first.{name}"
    raw_text = f"spelled.{name}"
    if sql_type == "double":
        is_unquoted = rf"""{json_col} RLIKE r'"{name}"\s*:\s*[^"\s]'"""
        return f"IF(abs({value}) < double('inf') OR {is_unquoted}, {value}, NULL)"
    if sql_type == "string":
        return f"IF(left({value}, 1) IN ('{{', '['), {value}, {raw_text})"
    if sql_type != "timestamp":
        return value
    parts = f"regexp_replace({raw_text}, r'{_ISO_TIMESTAMP_PATTERN}', '$1 $2 $3 0$4 0$5 0$6.$7 $8')"
    int_parts = ", ".join(f"int(part[{index}])" for index in range(5))
    timestamp = f"try_make_timestamp({int_parts}, part[5]::DECIMAL(8, 6), IF(part[6] = '', 'Z', part[6]))"
    return f"""CASE
        WHEN {value} IS NOT NULL AND {raw_text} RLIKE '^-?[0-9]+$'
            THEN timestamp_micros(try_multiply(try_cast({raw_text} AS BIGINT), 1000000))
        WHEN {raw_text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}'
            THEN transform(array(split({parts}, ' ')), part -> {timestamp})[0]
        ELSE {value} END"""


def parse_object(json_col: str, columns: dict[str, str]) -> Column:
    """Parse a JSON object into a single-element array holding a struct of the given fields.

    All fields are null if the input is not an object; a type mismatch nulls only that field. Use
    the result with `inline`: Catalyst cannot push a filter through a generator, so each body is
    parsed once regardless of how many downstream predicates reference its fields.
    """
    needs_reparse = " OR ".join(
        f"({_needs_reparse_sql(*field, json_col)})" for field in columns.items()
    )
    fields_sql = ", ".join(
        f"'{name}', {_reparse_field_sql(name, sql_type, json_col)}"
        for name, sql_type in columns.items()
    )
    # Reparse only the rare ambiguous bodies, quoting numbers to preserve their original text.
    # Any value parses as a string, so a corrupt record in this pass means the JSON is malformed.
    quoted_json = f"""regexp_replace({json_col}, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    raw_fields = _from_json(quoted_json, dict.fromkeys(columns, "string"))
    reparse_sql = f"""transform(array({raw_fields}), spelled -> IF(
        spelled.{CORRUPT_RECORD_COLUMN} IS NULL
            AND (first.{CORRUPT_RECORD_COLUMN} IS NULL OR json_object_keys({json_col}) IS NOT NULL),
        named_struct({fields_sql}, '{CORRUPT_RECORD_COLUMN}', first.{CORRUPT_RECORD_COLUMN}), NULL))[0]"""
    return expr(
        f"""transform(array({_from_json(json_col, columns)}),
            first -> IF(first.{CORRUPT_RECORD_COLUMN} IS NOT NULL OR {needs_reparse}, {reparse_sql}, first))"""
    )


def parse_json_value(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value."""
    # Spark would parse "12 volts low" as 12; wrapping it in brackets makes trailing text an error.
    values = try_parse_json(concat(lit("["), text, lit("]"))).cast("array<variant>")
    singletons = F.filter(array(values), lambda items: size(items) == 1)
    return get(flatten(singletons), 0)
