"""Strict parsing of raw input strings. Invalid values become null instead of raising an error.

Spark's built-in casts are too lenient for a data feed: they accept ``2025`` as a timestamp
and ``1d`` or ``Infinity`` as numbers. Each conversion therefore validates the format first.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    TimestampNTZType,
)

# Strings that represent null in CSV exports.
NULL_MARKERS = ("", "NA", "NaN", "null")

_INTEGER_PATTERN = " *[+-]?[0-9]++ *"
_NUMBER_PATTERN = " *[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)? *"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """Quote ``value`` as a SQL string literal, escaping special characters."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def array_of(items: Iterable[str], element_type: str | None = None) -> str:
    """Build an array from the given expressions. Pass ``element_type`` if the array may be empty."""
    array_expr = f"array({', '.join(items)})"
    return (
        f"CAST({array_expr} AS ARRAY<{element_type}>)" if element_type else array_expr
    )


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"({text} RLIKE r'\A{pattern}\z')"


def is_integer_string(text: str) -> str:
    """Check whether ``text`` is an integer, with optional sign and surrounding spaces."""
    return _matches_pattern(text, _INTEGER_PATTERN)


def is_numeric_string(text: str) -> str:
    """Check whether ``text`` is a decimal number, with optional exponent and surrounding spaces."""
    return _matches_pattern(text, _NUMBER_PATTERN)


def finite(number: str) -> str:
    """Replace NaN and infinite values with null."""
    # x % Infinity is x for finite x and NaN otherwise. A conditional would evaluate ``number`` twice.
    return f"nanvl(({number}) % double('Infinity'), NULL)"


def to_text(text: str) -> str:
    """Replace ``NULL_MARKERS`` with null, leaving other strings untrimmed."""
    return f"IF({text} IN ({', '.join(map(literal, NULL_MARKERS))}), NULL, {text})"


def to_number(text: str) -> str:
    """Parse a decimal string as a finite double."""
    return (
        f"IF({is_numeric_string(text)}, {finite(f'try_cast({text} AS DOUBLE)')}, NULL)"
    )


def to_label(text: str) -> str:
    """Parse ``text`` as a binary label (0 or 1)."""
    return f"CASE {to_number(text)} WHEN 0 THEN 0 WHEN 1 THEN 1 END"


def to_date(text: str) -> str:
    """Parse ``text`` as a valid calendar date in ``YYYY-MM-DD`` format."""
    return (
        f"IF({_matches_pattern(text, _DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"
    )


def to_time(text: str) -> str:
    """Parse ``text`` as a valid ``timestamp_ntz`` in ``YYYY-MM-DD HH:MM:SS`` format."""
    return f"IF({_matches_pattern(text, _TIMESTAMP_PATTERN)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


_CONVERTERS = {
    DoubleType(): to_number,
    IntegerType(): to_label,
    DateType(): to_date,
    TimestampNTZType(): to_time,
}


def to_type(text: str, data_type: DataType) -> str:
    """Convert a CSV field to one of the types in the lead and event schemas."""
    return _CONVERTERS.get(data_type, to_text)(text)


def split_csv_line(line: str) -> str:
    """Split a CSV line into a variable-length array of unquoted fields.

    ``from_csv`` needs a fixed schema, but input files differ in both the number and the order of
    their columns. Lines without quotes, the common case, only need a plain split.
    """
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), r'({_QUOTED_FIELD_PATTERN}|[^,]*+),')"
    )
    unquote_expr = """replace(substr(raw, 2, length(raw) - 2), '""', '"')"""
    unquoted_fields = f"transform({raw_fields}, raw -> IF({_matches_pattern('raw', _QUOTED_FIELD_PATTERN)}, {unquote_expr}, raw))"
    return f"""IF(contains({line}, '"'), {unquoted_fields}, split({line}, ','))"""
