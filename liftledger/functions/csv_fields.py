"""Strict parsing, validation and serialization of CSV lines.

Spark's CSV reader requires one schema per scan and tolerates malformed quotes. Cohort reports vary
in column count and malformed lines must be quarantined, so parsing uses column expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    format_string,
    length,
    lit,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)


def _int_range_pattern(max_value: int) -> str:
    """Build a regex that matches the integers from 0 to ``max_value``, inclusive."""
    digits = str(max_value)
    same_length_patterns = [
        rf"{digits[:i]}[0-{int(digit) - 1}]\d{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return (
        rf"0*(?:\d{{1,{len(digits) - 1}}}+|{'|'.join(same_length_patterns)}|{digits})"
    )


# Possessive quantifiers keep the regex engine from recursing on long fields.
_TEXT_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_PATTERN = rf"(?:-?{_int_range_pattern(2**63 - 1)}|-0*{2**63})(?:\.0)?"
_DOUBLE_PATTERN = r"-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?"
# A numeric field may be empty or quoted, provided the quotes close before the next comma.
_NUMERIC_FIELD_TEMPLATE = '(?:"(?=[^",]*+"))?(?:{})?"?'
_FIELD_PATTERNS = {
    "string": _TEXT_PATTERN,
    "bigint": _NUMERIC_FIELD_TEMPLATE.format(_INTEGER_PATTERN),
    "double": _NUMERIC_FIELD_TEMPLATE.format(_DOUBLE_PATTERN),
}


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_TEXT_PATTERN},)++\z"),
        regexp_extract_all(terminated_line, lit(f"({_TEXT_PATTERN}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes, without trimming whitespace."""
    inner = replace(substring(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), inner).otherwise(field)


def _quote(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.contains(",") | text.contains('"'), quoted).otherwise(text)


def join_fields(values: Column) -> Column:
    """Serialize an array of strings as a CSV line. Nulls become empty fields."""
    return array_join(transform(values, _quote), ",", "")


def line_pattern(field_types: Column) -> Column:
    """Build the regex for ``matches_field_types`` from an array of field types.

    It allows any number of trailing doubles, so reports of all widths share one compiled pattern.
    """
    template = array_join(
        transform(field_types, lambda t: format_string("(?:<%s>,)", t)), ""
    )
    pattern = regexp_replace(template, r"(?:\(\?:<double>,\))++\z", "(?:<double>,)++")
    for field_type, field_pattern in _FIELD_PATTERNS.items():
        pattern = replace(pattern, lit(f"<{field_type}>"), lit(field_pattern))
    return concat(lit(r"\A"), pattern, lit(r"\z"))


def matches_field_types(line: Column, pattern: Column) -> Column:
    """Check that all numeric fields parse. Assumes valid quoting and the correct field count."""
    return regexp_instr(concat(line, lit(",")), pattern) > 0


def cast_field(field: Column, field_type: str) -> Column:
    """Cast a validated field to ``field_type``. Empty fields become null."""
    text = unquote(field) if field_type == "string" else replace(field, lit('"'))
    if field_type == "bigint":
        text = substring_index(text, ".", 1)
    return when(~field.isin("", '""'), text.try_cast(field_type))
