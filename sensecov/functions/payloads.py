"""Payload decoding and parsing as native Spark expressions.

Phone logs carry payloads as bytes: JSON objects, bare JSON scalars, lists of
objects under an object's first key, comma-separated text, and single-quoted
literal lists (``None``/``True``/``False``). Every helper here returns a
Column, so the parsing stays inside whole-stage code generation and runs once
per row on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAP_SS = "map<string,string>"

# Strict JSON: no single-quoted strings and no NaN/Infinity literals.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STARTS_LIST = r"^[ \t\r\n]*\["
_ENDS_LIST = r"\][ \t\r\n]*$"


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often ``use`` refers to it.

    Spark computes a repeated expression anew where only some rows need it.
    """
    return F.get(F.transform(F.array(value), use), 0)


def utf8_text(data: Column) -> Column:
    """Payload bytes as text; null when null or not valid UTF-8 (byte for byte, no trimming)."""
    return F.try_validate_utf8(data.cast("string"))


def utf8_valid(data: Column) -> Column:
    """True for valid UTF-8, false for invalid bytes, null for a null payload."""
    return F.when(data.isNotNull(), utf8_text(data).isNotNull())


def json_object(text: Column) -> Column:
    """``map<string,string>`` of a strict JSON object, or null.

    Values are text: strings unquoted, numbers and nested values as JSON text,
    JSON null as null. Scalars, lists, truncated text and trailing junk give null:
    the text is parsed as the first of two list elements, so a bracket that
    closes the list early loses the second one.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), "array<map<string,string>>", STRICT_JSON)
    return computed_once(wrapped, lambda items: F.when(F.size(items) == 2, F.get(items, 0)))


# Spark's JSON reader renders numbers anew and takes quotes off strings, so marks keep
# what it would lose. Both are code points that Unicode reserves for internal use.
_NUMBER_MARK = "\ufdd0"
_STRING_MARK = "\ufdd1"
# The text before a JSON number (whole strings and other characters), then the number.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\r\n]*+(?:[,}\]]|\z))"
)


def marked_strings(text: Column) -> Column:
    """JSON text whose strings starting with a bracket carry a mark, so that they differ from lists and objects."""
    braces = F.replace(text, F.lit('"{'), F.lit(f'"{_STRING_MARK}{{'))
    return F.replace(braces, F.lit('"['), F.lit(f'"{_STRING_MARK}['))


def marked(text: Column) -> Column:
    """Like :func:`marked_strings`, with numbers as marked strings too; see :func:`unmarked`."""
    return marked_strings(F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"'))


def unmarked(obj: Column) -> Column:
    """A map parsed from marked text, with every number as it was written."""

    def plain(text: Column) -> Column:
        text = F.replace(text, F.lit(_STRING_MARK), F.lit(""))
        return F.when(text.contains(_NUMBER_MARK), F.regexp_replace(text, f'"?{_NUMBER_MARK}([^",}}\\]]*+)"?', "$1")).otherwise(text)

    return F.transform_keys(F.transform_values(obj, lambda k, v: plain(v)), lambda k, v: plain(k))


def repaired_object(text: Column) -> Column:
    """Like :func:`json_object`, but a text cut short is closed with ``}`` or ``"}``.

    The first of text, text + '}', text + '"}' that parses is used; a valid
    object is never changed. ``coalesce`` stops at the first success, so valid
    rows are parsed once.
    """
    return F.coalesce(
        json_object(text),
        json_object(F.concat(text, F.lit("}"))),
        json_object(F.concat(text, F.lit('"}'))),
    )


def repair_outcome(text: Column) -> Column:
    """``struct<status, payload>`` describing how a JSON object payload was repaired."""
    closed1 = F.concat(text, F.lit("}"))
    closed2 = F.concat(text, F.lit('"}'))
    payload = (
        F.when(json_object(text).isNotNull(), text)
        .when(json_object(closed1).isNotNull(), closed1)
        .when(json_object(closed2).isNotNull(), closed2)
    )
    status = (
        F.when(text.isNull(), F.lit("undecodable"))
        .when(json_object(text).isNotNull(), F.lit("ok"))
        .when(payload.isNotNull(), F.lit("repaired"))
        .otherwise(F.lit("malformed"))
    )
    return F.struct(status.alias("status"), payload.alias("payload"))


def is_json_scalar(text: Column) -> Column:
    """True when the text is one bare JSON scalar (string, number, boolean or null)."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(parsed) == 2) & ~text.rlike(r"^[ \t\r\n]*[\[{]"), F.lit(False))


def json_scalar_text(text: Column) -> Column:
    """Text of a bare JSON scalar: strings unquoted, numbers as written, null for JSON null."""
    parsed = F.get(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON), 0)
    bare = F.regexp_extract(text, r"^[ \t\r\n]*(-?[0-9][0-9.eE+-]*)[ \t\r\n]*\z", 1)
    return F.when(parsed.isNotNull() & (bare != ""), bare).otherwise(parsed)


def json_number(text: Column) -> Column:
    """A bare JSON number as double; null for anything else."""
    return F.when(
        text.rlike(r"^[ \t\r\n]*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t\r\n]*$"),
        text.try_cast("double"),
    )


def first_value_list(obj: Column) -> Column:
    """Elements, as marked JSON texts, of the list under the first key of an object parsed from marked text.

    Null if that value is not a list; a string that looks like one is not.
    """
    first = F.get(F.map_values(obj), 0)
    return F.when(first.startswith("["), F.from_json(first, "array<string>", STRICT_JSON))


def first_value_length(obj: Column) -> Column:
    """Length of the list that :func:`first_value_list` gives."""
    first = F.get(F.map_values(obj), 0)
    return F.when(first.startswith("["), F.json_array_length(first))


def element_object(element: Column) -> Column:
    """An element of :func:`first_value_list` as ``map<string,string>`` when it is an object, else null."""
    parsed = F.from_json(element, MAP_SS, STRICT_JSON)
    has_marks = element.contains(_NUMBER_MARK) | element.contains(_STRING_MARK)
    return F.when(element.startswith("{"), F.when(has_marks, unmarked(parsed)).otherwise(parsed))


def first_value_objects(obj: Column) -> Column:
    """The elements of :func:`first_value_list` as :func:`element_object` gives them.

    A list of unmarked objects is parsed at once, any other list element by element.
    """
    first = F.get(F.map_values(obj), 0)
    has_marks = first.contains(_NUMBER_MARK) | first.contains(_STRING_MARK)
    at_once = F.when(first.startswith("[") & ~has_marks, F.from_json(first, "array<map<string,string>>", STRICT_JSON))
    one_by_one = F.transform(first_value_list(obj), element_object)
    return computed_once(
        at_once, lambda maps: F.when(~F.exists(maps, lambda m: m.isNull()), maps).otherwise(one_by_one)
    )


# Literal lists: quoted strings (single or double quotes, backslash escapes) or
# runs of other characters. Possessive, so that long strings need no stack.
_LITERAL_TOKEN = r"""('[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^'"]++)"""


def _literal_token_to_json(tok: Column) -> Column:
    single = tok.startswith("'")
    inner = F.substring(tok, F.lit(2), F.length(tok) - 2)
    inner = F.replace(inner, F.lit("\\'"), F.lit("'"))
    inner = F.replace(inner, F.lit('"'), F.lit('\\"'))
    # An x behind an escaped backslash is just a letter.
    inner = F.regexp_replace(inner, r"(?<!\\)((?:\\\\)*+)\\x", r"$1\\u00")
    as_json_string = F.concat(F.lit('"'), inner, F.lit('"'))
    bare = F.regexp_replace(tok, r"\bNone\b", "null")
    bare = F.regexp_replace(bare, r"\bTrue\b", "true")
    bare = F.regexp_replace(bare, r"\bFalse\b", "false")
    return (
        F.when(single, as_json_string)
        .when(tok.startswith('"'), tok)
        # Bare JSON words are not literals; poison the text so it fails to parse.
        .when(tok.rlike(r"\b(null|true|false)\b"), F.lit("\u0000"))
        .otherwise(bare)
    )


def literal_list_json(text: Column) -> Column:
    """Rewrite a single-quoted literal list (None/True/False) as strict JSON text.

    Only text outside quotes is rewritten, so a quoted 'None' stays text. Null
    when quotes do not balance.
    """

    def rewritten(tokens: Column) -> Column:
        balanced = F.array_join(tokens, "") == text
        return F.when(balanced, F.array_join(F.transform(tokens, _literal_token_to_json), ""))

    return computed_once(F.regexp_extract_all(text, F.lit(_LITERAL_TOKEN), 1), rewritten)


def literal_list(text: Column, number_text: bool = False) -> Column:
    """``array<map<string,string>>`` of a literal list of objects, or null.

    With ``number_text``, numbers stay as they were written, at some cost.
    """

    def parsed(js: Column) -> Column:
        items = F.from_json(marked(js) if number_text else js, "array<map<string,string>>", STRICT_JSON)
        if number_text:
            items = F.transform(items, unmarked)
        return F.when(js.rlike(_STARTS_LIST) & js.rlike(_ENDS_LIST), items)

    return computed_once(literal_list_json(text), parsed)


def num(text: Column) -> Column:
    """Number or numeric text as double."""
    return text.try_cast("double")


def as_int(text: Column, type_name: str = "int") -> Column:
    """Number or numeric text as an integral type; fractions truncate, out of range is null."""
    return F.coalesce(text.try_cast(type_name), num(text).try_cast(type_name))


def as_rounded(text: Column, type_name: str) -> Column:
    """Number or numeric text rounded half away from zero to an integral type."""
    return F.round(num(text), 0).try_cast(type_name)


def as_flag(text: Column) -> Column:
    """A number as boolean: true unless 0; null when absent or not numeric."""
    value = F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"), num(text))
    return F.when(value.isNotNull(), value != 0)


def android_account(source_file: Column) -> Column:
    """Android account: the file name after the last '/', between the first '_' and the next '.'."""
    name = F.substring_index(source_file, "/", -1)
    return F.nullif(F.regexp_extract(name, r"^[^_]*_([^.]*)", 1), F.lit(""))
