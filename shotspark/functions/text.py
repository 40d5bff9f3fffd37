"""String expressions: CSV field splitting, number parsing and substring-based classification."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from shotspark.functions.values import as_column

# Strings that represent a missing value in delivered files.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL", "None")

_CSV_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, unquoting but not trimming them.

    Spark's CSV parser pads or truncates a line to fit its schema; this preserves the field count.
    """
    # A line never contains a newline, so one can safely replace each comma outside quotes.
    delimited = regexp_replace(concat(lit(","), line), _CSV_FIELD_PATTERN, "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(split(line, ","))


def split_record(record: Column) -> Column:
    """Like :func:`split_fields`, for a record whose quoted fields may contain line breaks."""

    def unquote(field: Column) -> Column:
        return replace(
            regexp_replace(field, _CSV_FIELD_PATTERN, "$1$2"), lit('""'), lit('"')
        )

    fields = regexp_extract_all(concat(lit(","), record), lit(_CSV_FIELD_PATTERN), 0)
    is_multiline = record.contains("\n")
    return when(is_multiline, transform(fields, unquote)).otherwise(
        split_fields(record)
    )


def without_null_tokens(field: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null."""
    return when(~field.isin(*NULL_TOKENS), field)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer written as ``12`` or ``12.0``; null for any other text."""
    return when(
        text.rlike(r"\A-?[0-9]+(?:\.0)?\z"),
        substring_index(text, ".", 1).try_cast("bigint"),
    )


def parse_double(text: Column) -> Column:
    """Parse a double such as ``-1.5``, ``.432`` or ``1e-3``; null for any other text."""
    pattern = (
        r"\A[-+]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|inf|Infinity)\z"
    )
    return when(text.rlike(pattern), text.try_cast("double"))


def parse_decimal(text: Column) -> Column:
    """Like :func:`parse_double`, but also null for a leading plus sign or a non-finite value."""
    number = text.try_cast("double")
    is_decimal = text.rlike(r"\A-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z")
    return when(is_decimal & (F.abs(number) < float("inf")), number)


def strip_text(column: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return regexp_replace(as_column(column), r"(?U)\A\s++|(?<!\s)\s++\z", "")


def normalize_name(name: Column | str) -> Column:
    """Build a match key that ignores case, accents, Unicode form, whitespace and asterisks."""
    return collate(regexp_replace(as_column(name), r"(?U)[\s*]", ""), "UNICODE_CI_AI")


def classify_text(
    column: Column | str, rules: Mapping[str, str], default: str
) -> Column:
    """Return the label of the first rule whose key is a case-sensitive substring of the text."""
    text = as_column(column)
    matches = [
        when(text.contains(substring), label) for substring, label in rules.items()
    ]
    return coalesce(*matches, lit(default))
