"""Parsers for complete JSON and CSV documents stored in a string column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = (
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?=\s*+[,}\]])"
)

# RFC 4180. A quote opens only at the start of a field. Possessive quantifiers keep matching
# linear and prevent stack overflows on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_CSV_FIELD}(?:,{_CSV_FIELD})*+)"
_CSV_UNCLOSED_QUOTE = (
    r'\A(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+\z'
)
_CSV_QUOTED = r'\A"((?:[^"]++|"")*+)"?+'


def prevent_inlining(value: Column) -> Column:
    """Prevent the optimiser from inlining an expensive expression into downstream filters."""
    return F.explode(F.array(value))


def _quote_numbers(text: Column, delimiters: str) -> Column:
    """Quote the JSON numbers that follow any character in ``delimiters``.

    The parser would otherwise normalise them in a string field, e.g. ``1.50`` to ``1.5``.
    """
    prefix_pattern = rf"[{delimiters}]\s*+"
    skip_pattern = (
        rf'(?:[^"{delimiters}]++|{_JSON_STRING}|{prefix_pattern}(?!{_JSON_NUMBER}))*+'
    )
    quoted = F.regexp_replace(
        text, rf"\G({skip_pattern}{prefix_pattern})({_JSON_NUMBER})", '$1"$2"'
    )
    return F.when(text.rlike(rf"{prefix_pattern}-?[0-9]"), quoted).otherwise(text)


def parse_json_array(text: Column, element_type: DataType) -> Column:
    """Parse a well-formed JSON array, returning null for any other input.

    Numbers inside an element are read as strings, preserving their original formatting.

    On its own, ``from_json`` accepts a single object as an array, ignores trailing text and returns
    partial results for malformed input. Wrapping the text in an envelope detects all three. The
    envelope's keys are a hash of the text, so the input cannot close it early or inject another.
    """
    payload_type = MapType(StringType(), ArrayType(element_type))
    envelope_schema = (
        StructType().add("sealed", payload_type).add("damage", StringType())
    )
    quoted_text = _quote_numbers(
        text, r",\[" if isinstance(element_type, ArrayType) else ":"
    )
    text_hash = F.xxhash64(text).cast("string")
    prefix = F.format_string('{"sealed":{"%s":', text_hash)
    wrapped = F.concat(prefix, quoted_text, F.format_string(',"%s.":[]}}', text_hash))

    def unwrap(parsed: Column) -> Column:
        elements = F.get(F.map_values(parsed["sealed"]), 0)
        keys_match = F.map_keys(parsed["sealed"]) == F.array(
            text_hash, F.concat(text_hash, F.lit("."))
        )
        is_valid = (
            keys_match & parsed["damage"].isNull() & F.forall(elements, F.isnotnull)
        )
        return F.when(is_valid, elements)

    return F.transform(
        F.array(F.from_json(wrapped, envelope_schema, _STRICT_JSON)), unwrap
    )[0]


def response_error_reason(status: Column, parsed_body: Column) -> Column:
    """Return the error reason for a landed HTTP response, or null if the response is valid."""
    return (
        F.when(status.isNull(), "no response")
        .when(status != 200, F.concat(F.lit("http "), status.cast("string")))
        .when(parsed_body.isNull(), "body is not the expected JSON array")
    )


def split_csv_records(text: Column) -> Column:
    """Split CSV text into raw records, header first, dropping blank lines and a leading BOM."""
    body = F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.regexp_extract_all(F.coalesce(body, F.lit("")), F.lit(_CSV_RECORD))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a CSV record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_CSV_UNCLOSED_QUOTE)


def parse_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, _CSV_QUOTED, "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_CSV_FIELD})")
    )
    plain_fields = F.split(record, ",")
    return F.when(record.contains('"'), F.transform(quoted_fields, unquote)).otherwise(
        plain_fields
    )


def header_indices(header: Column, names: Sequence[str]) -> Column:
    """Return the zero-based index of each name in the header array, or -1 if it is missing."""
    return F.transform(
        F.lit(list(names)),
        lambda name: (F.array_position(header, name) - 1).cast("int"),
    )
