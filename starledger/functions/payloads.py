"""JSON payloads: writing a record, parsing one, and listing the fields that an object has."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starledger.schemas import RECORD_SCHEMA, RECORD_FIELDS

_SUSPECT_TEXT = "_suspect_text"
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"


def serialize_record() -> Column:
    """The record columns as UTF-8 JSON bytes. Nulls are written out, never left out."""
    return F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def parse_payload(payload: Column, fields: Sequence[str]) -> Column:
    """A struct with the wanted record fields, valid where `is_whole_object` holds. Never fails."""
    schema = StructType([RECORD_SCHEMA[name] for name in fields]).add(
        _SUSPECT_TEXT, StringType()
    )
    options = {**_STANDARD_JSON, "columnNameOfCorruptRecord": _SUSPECT_TEXT}
    return F.from_json(payload.cast("string"), schema, options)


def is_complete_json_object(parsed: Column) -> Column:
    """Whether the payload behind a `parse_payload` result is one complete JSON object.

    The parser reports broken JSON and a mistyped field in the same way, so only the few payloads
    that it complained about are parsed a second time to tell the two apart.
    """
    suspect = parsed[_SUSPECT_TEXT]
    merely_mistyped = suspect.rlike(r"^\s*\{") & F.try_parse_json(suspect).isNotNull()
    return parsed.isNotNull() & (suspect.isNull() | merely_mistyped)


def parse_tagged_fields(payload: Column) -> Column:
    """A map of an object's top-level fields for `field_name` and `json_type`; else null.

    Read as text, `"11"` and `11` look alike. Putting a tag in front of every JSON string before
    parsing keeps them apart, and integers keep their digits however long they are.
    """
    tagged = F.regexp_replace(
        payload.cast("string"), _JSON_STRING, f'"{_STRING_TAG}$1"'
    )
    return F.from_json(tagged, "map<string,string>", _STANDARD_JSON)


def field_name(tagged_key: Column) -> Column:
    """The field name behind a key of `tagged_fields`."""
    return F.substr(tagged_key, F.lit(len(_STRING_TAG) + 1))


def json_type(tagged_value: Column) -> Column:
    """The JSON type behind a value of `tagged_fields`, with numbers split by their spelling."""
    return (
        F.when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith(_STRING_TAG), "string")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.isin("true", "false"), "boolean")
        .when(tagged_value.rlike(r"^-?\d+\z"), "integer")
        .otherwise("decimal")
    )


def parse_lenient_fields(payload: Column) -> Column:
    """Like `tagged_fields` for a whole JSON text; an array of just one object stands for it."""
    text = payload.cast("string")
    inner = F.regexp_extract(text, r"(?s)^\s*\[(.*)]\s*$", 1)
    unwrapped = F.when(F.json_array_length(text) == 1, inner).otherwise(text)
    return F.when(F.try_parse_json(text).isNotNull(), parse_tagged_fields(unwrapped))


def get_lenient_value(fields: Column, name: str) -> Column:
    """A record field from `lenient_fields`.

    An absent field is taken from one whose name differs only in ASCII case, and a number may be
    a string of digits.
    """
    key = _STRING_TAG + name
    alike = F.map_filter(fields, lambda other, _: other.rlike(rf"(?i)^{key}\z"))
    value = F.when(F.map_contains_key(fields, key), fields[key]).otherwise(
        F.get(F.map_values(alike), 0)
    )
    text = F.regexp_replace(value, f"^{_STRING_TAG}", "")
    if RECORD_SCHEMA[name].dataType == StringType():
        return text
    return F.when(value.rlike(rf"^[-{_STRING_TAG}]?[0-9]+\z"), text.try_cast("long"))
