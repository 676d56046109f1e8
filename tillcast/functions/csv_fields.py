"""Strict parsing of individual CSV records.

Spark's CSV reader silently repairs invalid quoting. Malformed lines must be detected to be quarantined, so these
expressions validate RFC 4180 quoting first. The regexes never backtrack, regardless of line length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType, TimestampNTZType

_FIELD = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

_INTEGER_PATTERN = r"-?[0-9]{1,18}"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def split_record(line: Column) -> Column:
    """Split a line into raw fields, or return null if its quoting is invalid."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unquote a field, or return null if it is empty. Whitespace is preserved."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _get_type_pattern(dtype: DataType) -> str | None:
    if isinstance(dtype, DecimalType):
        return rf"-?[0-9]{{1,{dtype.precision - dtype.scale}}}(?:\.[0-9]{{1,{dtype.scale}}})?"
    return {LongType(): _INTEGER_PATTERN, TimestampNTZType(): _TIMESTAMP_PATTERN}.get(
        dtype
    )


def parse_field(text: Column, dtype: DataType) -> Column:
    """Parse text as ``dtype``, or return null unless it matches the exact format. Nothing is trimmed or rounded."""
    pattern = _get_type_pattern(dtype)
    return (
        text
        if pattern is None
        else F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(dtype))
    )


def parse_lossless(text: Column, dtype: DataType) -> Column:
    """Parse like :func:`parse_field`, but accept any common format that casts to ``dtype`` without rounding."""
    if isinstance(dtype, DecimalType):
        is_fixed_point = text.rlike(
            rf"\A[+-]?[0-9]*(?:\.[0-9]{{0,{dtype.scale}}}0*)?\z"
        )
        # Decimals of up to 15 digits can safely be compared for equality as doubles.
        has_exponent = text.rlike(r"\A[+-]?[0-9.]{1,15}[eE][+-]?[0-9]{1,2}\z")
        is_exact = is_fixed_point | has_exponent & (
            text.try_cast("double") == text.try_cast(dtype).cast("double")
        )
    elif dtype == TimestampNTZType():
        time_pattern = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6}0*)?)?"
        is_exact = text.rlike(
            rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:[ T]{time_pattern})?\z"
        )
    else:
        is_exact = F.lit(True)
    return F.when(is_exact, text.try_cast(dtype))


def header_layout(header: Column, columns: Sequence[str]) -> list[Column]:
    """Return the header's ``field_count`` and the zero-based index of each column as ``<column>_at``.

    ``field_count`` is null unless every column appears in the header exactly once.
    """
    names = F.transform(split_record(header), field_text)
    is_valid = F.forall(
        F.lit(list(columns)),
        lambda name: F.size(names) - F.size(F.array_remove(names, name)) == 1,
    )
    indices = [
        (F.array_position(names, name) - 1).cast("int").alias(f"{name}_at")
        for name in columns
    ]
    return [F.when(is_valid, F.size(names)).alias("field_count"), *indices]
