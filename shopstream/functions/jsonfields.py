"""Lenient JSON field decoding with the record format's coercion rules.

The record format accepts more than a typed ``from_json`` does: quantities given
as text or as fractions, prices as text or ``"NaN"``, times with a trailing
``Z`` or as arrays, and ids given as JSON numbers. It also rejects more: an
object where text is expected, a time with a zone offset, single-quoted JSON.

Each record is parsed with ``from_json`` (unknown fields are skipped
unparsed, field names match exactly, the last of repeated names wins) into the
text of each known field. For almost every record the text settles the rule:
a JSON string and a JSON number that read the same decode the same. Only a
member whose text is ambiguous between JSON types (text that starts like an
object or array, a quantity that is not an integer, a time given as an array)
makes the record be parsed a second time into VARIANTs, whose JSON types
(``schema_of_variant``) make the rules exact. All of it stays on the JVM.

The rules are written as Spark SQL expression text over named columns: a
member's JSON type ``k``, its text ``t`` and its VARIANT ``m``. A plan is then
built with one call per projection, however many fields a record has.
"""

from __future__ import annotations

import uuid

CORRUPT = "_corrupt"

# These patterns stand in SQL text, which reads two backslashes as one; \\z is the
# true end, where $ would also match before a last line break.
# Local date-time text: date, 'T', hours and minutes, optional seconds with an
# optional fraction of one to nine digits, and an optional trailing 'Z'.
DATETIME_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?Z?\\\\z"
# Text accepted as an int: optional sign and digits.
INTEGER_TEXT = "^[+-]?[0-9]+\\\\z"
# Text accepted as a double: a decimal number, optionally with an exponent (or NaN).
DECIMAL_TEXT = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\\\z"

# Strict JSON: no single quotes, no NaN or Infinity literals; a record that is
# not a JSON object, or not valid JSON, is captured in the corrupt column.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}

_INT_RANGE = "BETWEEN -2147483648 AND 2147483647"
_NUMBER = "({k} IN ('BIGINT', 'DOUBLE', 'FLOAT') OR {k} LIKE 'DECIMAL%')"
_ABSENT = "({k} IS NULL OR {k} = 'VOID')"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def parse_record_sql(value: str, names: list[str], as_type: str = "variant") -> str:
    """``from_json`` of the record into its known fields (VARIANTs, or their
    JSON text with ``as_type="string"``) plus ``_corrupt`` holding a record
    that is not a valid JSON object."""
    schema = ", ".join(f"{quoted(n)} {as_type}" for n in names) + f", {quoted(CORRUPT)} string"
    options = ", ".join(f"'{k}', '{v}'" for k, v in JSON_OPTIONS.items())
    return f"from_json({value}, '{schema}', map({options}))"


def more_than_object_sql(value: str) -> str:
    """True when text follows the record's JSON object. Only a record whose first
    closing brace is not its end is parsed again, as the first member of an array.
    The second and last one must be a random mark, which no record can bring along."""
    mark = uuid.uuid4().hex
    ends = f"instr({value}, '}}') < length(rtrim(' \\t\\r\\n', {value}))"
    options = ", ".join(f"'{k}', '{v}'" for k, v in JSON_OPTIONS.items())
    members = f"from_json(concat('[', {value}, ',\"{mark}\"]'), 'array<string>', map({options}))"
    return f"({ends} AND NOT coalesce(size({members}) = 2 AND {members}[1] = '{mark}', false))"


def needs_json_type_sql(text: str, sql_type: str) -> str:
    """True when a member's JSON text does not settle its rule by itself."""
    if sql_type == "string":
        return f"coalesce(substring({text}, 1, 1) IN ('{{', '['), false)"
    if sql_type == "int":
        return f"coalesce({text} IS NOT NULL AND NOT {text} RLIKE '^-?[0-9]+\\\\z', false)"
    if sql_type == "timestamp_ntz":
        return f"coalesce(substring({text}, 1, 1) = '[', false)"
    return "false"


def kind_from_text_sql(text: str, sql_type: str) -> str:
    """The JSON type a member's rule needs, for text that settles it: any
    JSON type whose text reads the same decodes the same."""
    if sql_type == "int":
        return f"CASE WHEN {text} IS NOT NULL THEN 'BIGINT' END"
    if sql_type == "double":
        return f"CASE WHEN {text} RLIKE '{DECIMAL_TEXT}' THEN 'DOUBLE' WHEN {text} IS NOT NULL THEN 'STRING' END"
    return f"CASE WHEN {text} IS NOT NULL THEN 'STRING' END"


def text_value_sql(k: str, t: str, m: str) -> str:
    """A text field: a JSON string byte for byte; a number or boolean as its
    JSON text; null or missing as null; an object or array has no value."""
    number = _NUMBER.format(k=k)
    return f"CASE WHEN {k} IN ('STRING', 'BOOLEAN') OR {number} THEN {t} END"


def int_value_sql(k: str, t: str, m: str) -> str:
    """A 32-bit int: an integer in range, a fraction truncated toward zero
    (the fraction itself in int range), or text holding an integer; null or
    missing gives 0."""
    as_double = f"try_variant_get({m}, '$', 'double')"
    return (
        f"CASE WHEN {_ABSENT.format(k=k)} THEN 0 "
        f"WHEN {k} = 'BIGINT' AND try_cast({t} AS BIGINT) {_INT_RANGE} THEN CAST(try_cast({t} AS BIGINT) AS INT) "
        f"WHEN ({k} LIKE 'DECIMAL%' OR {k} IN ('DOUBLE', 'FLOAT')) "
        f"AND {as_double} BETWEEN -2147483648.0D AND 2147483647.0D THEN CAST({as_double} AS INT) "
        f"WHEN {k} = 'STRING' AND {t} RLIKE '{INTEGER_TEXT}' AND try_cast({t} AS BIGINT) {_INT_RANGE} "
        f"THEN CAST(try_cast({t} AS BIGINT) AS INT) END"
    )


def double_value_sql(k: str, t: str, m: str) -> str:
    """A double: any JSON number, or text holding a decimal number or NaN; null
    or missing gives 0.0. Numbers go through their decimal text so the double
    is the nearest one to what was written."""
    return (
        f"CASE WHEN {_ABSENT.format(k=k)} THEN 0.0D "
        f"WHEN {_NUMBER.format(k=k)} THEN try_cast({t} AS DOUBLE) "
        f"WHEN {k} = 'STRING' AND ({t} RLIKE '{DECIMAL_TEXT}' OR {t} = 'NaN') THEN try_cast({t} AS DOUBLE) END"
    )


def datetime_text_sql(k: str, t: str, m: str) -> str:
    """The text a local date-time is parsed from: the JSON string itself, or
    an array ``[y, m, d, h, mi(, s(, nanos))]`` of integers written as that
    text, so one parser serves both forms."""
    a = f"try_variant_get({m}, '$', 'array<int>')"

    def part(i: int, width: int) -> str:
        return f"lpad(CAST(element_at({a}, {i}) AS STRING), {width}, '0')"

    from_array = (
        f"CASE WHEN size({a}) BETWEEN 5 AND 7 AND forall({a}, x -> x BETWEEN 0 AND 999999999) "
        f"AND element_at({a}, 1) BETWEEN 0 AND 9999 THEN concat("
        f"{part(1, 4)}, '-', {part(2, 2)}, '-', {part(3, 2)}, 'T', {part(4, 2)}, ':', {part(5, 2)}, "
        f"CASE WHEN size({a}) >= 6 THEN concat(':', {part(6, 2)}) ELSE '' END, "
        f"CASE WHEN size({a}) = 7 THEN concat('.', {part(7, 9)}) ELSE '' END) END"
    )
    return f"CASE WHEN {k} = 'STRING' THEN {t} WHEN {k} LIKE 'ARRAY%' THEN {from_array} END"


def datetime_value_sql(x: str) -> str:
    """``YYYY-MM-DDThh:mm[:ss[.f]]`` with one to nine fraction digits (cut to
    microseconds) and an optional trailing ``Z`` (dropped), read by fixed
    positions; impossible dates and times give null."""
    seconds = f"CASE WHEN substring({x}, 17, 1) = ':' THEN substring({x}, 18, 2) ELSE '00' END"
    micros = (
        f"CASE WHEN substring({x}, 20, 1) = '.' "
        f"THEN rpad(replace(substring({x}, 21, 6), 'Z', ''), 6, '0') ELSE '000000' END"
    )
    return (
        f"CASE WHEN {x} RLIKE '{DATETIME_TEXT}' AND CAST(substring({x}, 12, 2) AS INT) <= 23 "
        f"AND CAST(substring({x}, 15, 2) AS INT) <= 59 AND CAST({seconds} AS INT) <= 59 "
        f"THEN try_make_timestamp_ntz(CAST(substring({x}, 1, 4) AS INT), CAST(substring({x}, 6, 2) AS INT), "
        f"CAST(substring({x}, 9, 2) AS INT), CAST(substring({x}, 12, 2) AS INT), "
        f"CAST(substring({x}, 15, 2) AS INT), CAST(concat({seconds}, '.', {micros}) AS DECIMAL(8,6))) END"
    )


_VALUE_SQL = {"string": text_value_sql, "int": int_value_sql, "double": double_value_sql}

_FAULT_TEXT = {
    "string": "not text",
    "int": "not a 32-bit integer",
    "double": "not a number",
    "timestamp_ntz": "not a local date-time",
}


def value_sql(sql_type: str, k: str, t: str, m: str) -> str:
    return _VALUE_SQL[sql_type](k, t, m)


def field_fault_sql(name: str, value: str, k: str, sql_type: str) -> str:
    """The field's fault, from its decoded value and JSON type: a text field
    fails on objects and arrays, a number on anything that did not convert, a
    date-time on a present value that did not parse."""
    reason = f"{name}: {_FAULT_TEXT[sql_type]}"
    if sql_type in ("int", "double"):
        failed = f"{value} IS NULL"
    else:
        failed = f"NOT {_ABSENT.format(k=k)} AND {value} IS NULL"
    return f"CASE WHEN {failed} THEN '{reason}' END"
