"""Status documents: validity, parsing and the library tagged union.

A status document is `{"cluster_id", "library_statuses": [{"library": {TYPE: VALUE},
"status", "messages"?}]}`. The first key of `library` is the library type and its
value is either a URI string or an object (`{"coordinates"}`, `{"package"}`).

Parsing `library` as ``MAP<STRING, VARIANT>`` keeps the outer key order, so the
first key really is the first key, and the variant tells a string from an
object. Objects are rendered with ``to_json`` of the variant, which sorts keys
and drops spaces, so two objects with equal content render equally.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


ENTRY_SCHEMA = "struct<library: map<string, variant>, status: string, messages: array<string>>"
STATUS_DOC_SCHEMA = f"library_statuses array<{ENTRY_SCHEMA}>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# Marker appended after the text when testing validity (a record-separator sign).
END_MARK = "\u241e"


def is_valid_json(payload: Column) -> Column:
    """True when the text is one complete JSON value and nothing else.

    Spark's JSON parsers stop after the first complete value, so the text is
    parsed as the array ``[<text>,"<mark>"]``: it has exactly two elements,
    the second being the mark, only when the text is one whole value. A
    truncated text, a second value, or trailing characters break the parse
    or shift the mark. Marks within the text become an `x` first, which is
    allowed in just the same places. An object may repeat a key.
    """
    text = F.replace(payload, F.lit(END_MARK), F.lit("x"))
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')),
                          "array<string>", STRICT_JSON)
    return F.coalesce((F.size(wrapped) == 2) & (F.get(wrapped, 1) == END_MARK), F.lit(False))


def library_statuses(payload: Column) -> Column:
    """The parsed `library_statuses` array (null when missing or not a list).

    One element that is not an object makes Spark reject the whole array, so
    such a list is parsed again element by element: the odd element gets a
    null library and the others stay.
    """
    texts = F.from_json(payload, "library_statuses array<string>").getField("library_statuses")
    return F.coalesce(F.from_json(payload, STATUS_DOC_SCHEMA).getField("library_statuses"),
                      F.transform(texts, lambda e: F.from_json(e, ENTRY_SCHEMA)))


def _first_value(library: Column) -> Column:
    return F.get(F.map_values(library), 0)


def identity_value(value: Column) -> Column:
    """A library value as text: a string as itself, anything else as JSON."""
    js = F.to_json(value)
    return F.when(F.substring(js, 1, 1) == '"', value.cast("string")).otherwise(js)


def entry_columns(entry: Column) -> list[Column]:
    """Columns of one list element: type, value, whether it is a string, status, messages."""
    library = entry.getField("library")
    lib_type = F.get(F.map_keys(library), 0)
    value = _first_value(library)
    js = F.to_json(value)
    is_string = F.when(lib_type.isNotNull(), F.substring(js, 1, 1) == '"')
    lib_value = F.when(lib_type.isNotNull(),
                       F.when(is_string, value.cast("string")).otherwise(js))
    return [
        lib_type.alias("lib_type"),
        lib_value.alias("lib_value"),
        is_string.alias("is_string"),
        entry.getField("status").alias("status"),
        entry.getField("messages").alias("messages"),
    ]


def json_kind(payload: Column) -> Column:
    """Top-level kind of a valid JSON text: OBJECT, ARRAY or SCALAR."""
    first = F.regexp_extract(payload, r"^\s*(.)", 1)
    return F.when(first == "{", "OBJECT").when(first == "[", "ARRAY").when(payload.isNotNull(), "SCALAR")


def statuses_kind(payload: Column) -> Column:
    """Kind of the `library_statuses` member: null when missing, else VOID, ARRAY, ..."""
    member = F.from_json(payload, "library_statuses variant").getField("library_statuses")
    return F.when(member.isNotNull(),
                  F.regexp_extract(F.schema_of_variant(member), r"^([A-Z]+)", 1))


def statuses_length(payload: Column) -> Column:
    """Length of `library_statuses` when it is an array, else null."""
    items = F.from_json(payload, "library_statuses array<string>").getField("library_statuses")
    return F.when(items.isNotNull(), F.size(items))
