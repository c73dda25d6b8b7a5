"""Strict, type-aware JSON parsing on top of ``from_json``.

``from_json`` ignores text after the first value and returns both ``5`` and ``"5"`` as the string 5, while
``try_parse_json`` rejects duplicate keys. The ``parse_strict_*`` functions avoid these limitations in a single parse,
whose result is called a probe, by preprocessing the input in two steps:

* String markers: a space is inserted after every double quote. This does not affect the document's validity, and
  every string, but no other value, now begins with a space. The markers are removed from the values afterwards.
* End sentinel: the marked text becomes the first element of an array, followed by a sentinel. Trailing text displaces
  the sentinel, and marked text cannot spoof it, because the sentinel's key does not begin with a space.

``from_json`` also reserializes numbers through a double. In the rare documents where this could change a number,
numeric literals are wrapped in strings before parsing and unwrapped afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from tillvoice.functions.text import apply_replacements
from tillvoice.schemas import STRING, build_schema, string_schema

CORRUPT_RECORD_COLUMN = "broken_text"

_STRING_MARKER = " "
_END_SENTINEL = '{"seal":"end"}'
_LENIENT_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
}
_STRICT_OPTIONS = {**_LENIENT_OPTIONS, "allowSingleQuotes": "false"}
# Unicode noncharacters, which are reserved for internal use.
_NUMBER_MARKER = "\ufdd0\ufdef\ufdd7"
_VALUE_END_PATTERN = r"(?=\s*+[,\]}])"
_LOSSY_NUMBER_PATTERN = rf"(?:[.eE](?<=\d.)[+-]?\d++|-0){_VALUE_END_PATTERN}"
_NEXT_NUMBER_PATTERN = (
    r"""(?s)\G((?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|[^"'\d-]++)*+)"""
    rf"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?){_VALUE_END_PATTERN}"
)
# The first character of a marked value identifies its type; any character not listed starts a number.
_TYPES_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "": "null",
}


def parse_fields(text: Column, fields: Sequence[str]) -> Column:
    """Parse the given fields of the leading JSON object as strings.

    The result includes ``CORRUPT_RECORD_COLUMN``, set on a syntax error. Pass each value through ``unwrap_numbers``.
    """
    return F.from_json(
        _wrap_numbers(text, text),
        string_schema(*fields, CORRUPT_RECORD_COLUMN),
        _LENIENT_OPTIONS,
    )


def unwrap_numbers(value: Column) -> Column:
    """Restore the original numeric literals in a parsed value."""
    return F.when(
        value.contains(_NUMBER_MARKER),
        F.regexp_replace(value, f'"?{_NUMBER_MARKER}"?', ""),
    ).otherwise(value)


def serialize(fields: Sequence[str]) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parse_strict_value(text: Column) -> Column:
    """Parse any JSON value for use with ``is_json``."""
    return _parse_with_sentinel(text, STRING)


def parse_strict_fields(text: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON object for use with ``is_object`` and ``marked_field``."""
    return _parse_with_sentinel(
        text, string_schema("seal", *(_STRING_MARKER + name for name in fields))
    )


def parse_strict_members(text: Column) -> Column:
    """Parse a JSON object with unknown keys for use with ``is_object`` and ``marked_members``."""
    return _parse_with_sentinel(text, MapType(STRING, STRING))


def is_json(probe: Column) -> Column:
    """Check whether the parsed text is exactly one strict JSON value."""
    return _is_well_formed(probe) & F.get(probe["items"], 1).eqNullSafe(_END_SENTINEL)


def is_object(probe: Column) -> Column:
    """Check whether the parsed text is exactly one strict JSON object."""
    items = probe["items"]
    return (
        _is_well_formed(probe)
        & F.get(items, 0).isNotNull()
        & F.get(items, 1)["seal"].isNotNull()
    )


def marked_field(probe: Column, name: str) -> Column:
    """Return a parsed field's marked value, or null if the field is null or missing."""
    return F.get(probe["items"], 0)[_STRING_MARKER + name]


def marked_members(probe: Column) -> Column:
    """Return a parsed object's marked ``key`` and ``value`` pairs in document order, including duplicate keys."""
    return F.map_entries(F.get(probe["items"], 0))


def is_string(marked_value: Column) -> Column:
    """Check whether a marked value is a string. Return null for null input."""
    return marked_value.startswith(_STRING_MARKER)


def type_of(marked_value: Column) -> Column:
    """Return the JSON type name of a marked value."""
    first_char = F.substring(F.coalesce(marked_value, F.lit("")), 1, 1)
    return F.coalesce(
        *(
            F.when(first_char == char, type_name)
            for char, type_name in _TYPES_BY_FIRST_CHAR.items()
        ),
        F.lit("number"),
    )


def unmark(marked_value: Column) -> Column:
    """Remove the markers from a value, returning a string's contents or the JSON text of any other type."""
    contents = F.when(
        is_string(marked_value), F.substr(marked_value, F.lit(2))
    ).otherwise(unwrap_numbers(marked_value))
    return F.replace(contents, F.lit('"' + _STRING_MARKER), F.lit('"'))


def array_elements(text: Column) -> Column:
    """Return the JSON text of each element, or null unless the text is exactly one strict JSON array."""

    def element_to_json(marked_value: Column) -> Column:
        array_json = F.to_json(F.array(unmark(marked_value)))
        quoted = F.substring(array_json, F.lit(2), F.length(array_json) - 2)
        return F.when(is_string(marked_value), quoted).otherwise(
            F.coalesce(unmark(marked_value), F.lit("null"))
        )

    elements = F.transform(
        F.from_json(_mark_strings(text), ArrayType(STRING)), element_to_json
    )
    return F.when(
        text.rlike(r"\A\s*+\[") & F.exists(F.array(parse_strict_value(text)), is_json),
        elements,
    )


def _mark_strings(text: Column) -> Column:
    # Normalize escapes first: a Unicode-escaped quote would go unmarked, and an escaped backslash could be
    # mistaken for the start of one.
    marked_text = apply_replacements(
        text, [(r"\\", r"\u005c"), (r"\u0022", r"\""), ('"', '"' + _STRING_MARKER)]
    )
    return _wrap_numbers(marked_text, text)


def _wrap_numbers(text: Column, original: Column) -> Column:
    wrapped = F.regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    return F.when(original.rlike(_LOSSY_NUMBER_PATTERN), wrapped).otherwise(text)


def _parse_with_sentinel(text: Column, element_type: DataType) -> Column:
    envelope = F.concat(
        F.lit('{"items":['), _mark_strings(text), F.lit("," + _END_SENTINEL + "]}")
    )
    return F.from_json(
        envelope,
        build_schema(
            string_schema(CORRUPT_RECORD_COLUMN), items=ArrayType(element_type)
        ),
        _STRICT_OPTIONS,
    )


def _is_well_formed(probe: Column) -> Column:
    return probe[CORRUPT_RECORD_COLUMN].isNull() & F.array_size(
        probe["items"]
    ).eqNullSafe(2)
