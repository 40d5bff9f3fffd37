"""Parse raw CSV files, each with its own header, into DataFrames."""

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from shotspark.functions.text import parse_double, parse_integer, without_null_tokens
from shotspark.functions.values import pushdown_barrier, string_array
from shotspark.schemas import BIGINT, DOUBLE, STRING, struct
from shotspark.sources.csv_lines import CsvFiles

FIELD_COUNT = "field_count"
BAD_INTEGER = "bad_integer"
BAD_NUMBER = "bad_number"

# Ordered from narrowest to widest; a column gets the widest type required by any of its values.
_INFERRED_TYPES = {"bigint": BIGINT, "double": DOUBLE, "string": STRING}


def _matches_header_width() -> Column:
    return size("fields") == col("width")


def _get_field(position: Column) -> Column:
    return get("fields", position)


def _text(index: int) -> Column:
    """Return the value of the requested column at ``index``, or null if the file lacks it."""
    return without_null_tokens(expr(f"get(fields, positions[{index}])"))


def _has_parse_error(raw_values: Column, parsed_values: Column) -> Column:
    """Return whether any raw value is neither a valid number nor a null token."""
    parsed_count = size(array_compact(parsed_values))
    non_null_count = size(array_compact(transform(raw_values, without_null_tokens)))
    return (parsed_count < size(parsed_values)) & (parsed_count < non_null_count)


def parse_records(
    files: CsvFiles,
    schema: StructType,
    headers: Mapping[str, str] | None = None,
    double_parser: Callable[[Column], Column] = parse_double,
) -> DataFrame:
    """Parse each line's fields into the bigint, double and string columns of ``schema``.

    Columns are matched by exact name, or by their entry in ``headers``; missing columns are null
    and extra ones are ignored. Each line produces one row with its ``file_path``, ``line_key``,
    ``raw_line`` and a rejection ``reason``, which is null for valid lines.

    Numeric columns of the same type are parsed together as an array. One expression per column
    would generate code that exceeds the JVM's method size limit for compilation.
    """
    parsers = {
        BIGINT: (parse_integer, BAD_INTEGER),
        DOUBLE: (double_parser, BAD_NUMBER),
    }
    names_by_type = {
        dtype: [f.name for f in schema if f.dataType == dtype]
        for dtype in (STRING, *parsers)
    }
    lines = files.lines(
        [(headers or {}).get(name, name) for name in chain(*names_by_type.values())]
    )
    columns = {name: _text(i) for i, name in enumerate(names_by_type[STRING])}
    reasons = [when(~_matches_header_width(), FIELD_COUNT)]
    for dtype, (parse, reason) in parsers.items():
        names, array_column = names_by_type[dtype], f"{dtype.simpleString()}s"
        if names:
            raw_values = transform(
                F.slice("positions", len(columns) + 1, len(names)), _get_field
            )
            lines = lines.withColumn(
                array_column, pushdown_barrier(transform(raw_values, parse))
            )
            columns |= {
                name: expr(f"{array_column}[{i}]") for i, name in enumerate(names)
            }
            reasons.append(
                when(_has_parse_error(raw_values, col(array_column)), reason)
            )
    return lines.select(
        *("file_path", *files.line_numbers, "line_key", "raw_line"),
        coalesce(*reasons).alias("reason"),
        *(columns[name].alias(name) for name in schema.names),
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`parse_records`, with their ``file_path``."""
    return records.filter("reason IS NULL").drop("line_key", "raw_line", "reason")


def rejected(records: DataFrame) -> DataFrame:
    """Return the invalid rows: ``file_path``, any line numbers, ``raw_line`` and ``reason``."""
    metadata_columns = records.columns[: records.columns.index("reason") + 1]
    return (
        records.filter("reason IS NOT NULL").select(*metadata_columns).drop("line_key")
    )


def profile_columns(files: CsvFiles) -> DataFrame:
    """Return the inferred type and non-null count of each column in each file.

    Only lines whose field count matches the header are profiled. All-null columns have a null type.
    """
    lines = files.lines().filter(_matches_header_width())
    text = col("text")
    cells = lines.select(
        "file_path", posexplode("fields").alias("column_index", "text")
    )
    type_rank = (
        when(text.rlike(r"\A-?[0-9]{1,18}\z"), 0)
        .when(text.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), 1)
        .otherwise(2)
    )
    column_stats = (
        cells.filter(without_null_tokens(text).isNotNull())
        .groupBy("file_path", "column_index")
        .agg(F.max(type_rank).alias("needs"), count("*").alias("non_null"))
    )
    exploded_header = posexplode("header").alias("column_index", "column_name")
    columns = files.headers().select("file_path", exploded_header)
    return columns.join(column_stats, ["file_path", "column_index"], "left").select(
        "file_path",
        "column_index",
        "column_name",
        get(string_array(_INFERRED_TYPES), col("needs")).alias("inferred_type"),
        coalesce("non_null", lit(0)).alias("non_null"),
    )


def infer_schema(files: CsvFiles) -> StructType:
    """Infer a merged schema, giving each column the narrowest type that fits all its values."""
    type_rank = array_position(string_array(_INFERRED_TYPES), col("inferred_type"))
    grouped = profile_columns(files).groupBy("column_name")
    column_stats = grouped.agg(F.min("column_index"), F.max(type_rank)).collect()
    # All-null columns default to string.
    types = [STRING, *_INFERRED_TYPES.values()]
    sorted_stats = sorted(column_stats, key=lambda row: (row[1], row[0]))
    return struct(**{name: types[max_rank or 0] for name, _, max_rank in sorted_stats})


def count_header_columns(files: CsvFiles) -> DataFrame:
    """Return each header ``column_name`` with the number of ``files`` that contain it."""
    names = files.headers().select(
        explode(array_distinct("header")).alias("column_name")
    )
    return names.groupBy("column_name").agg(count("*").alias("files"))


def stack_by_name(files: CsvFiles) -> DataFrame:
    """Return ``file_path`` and a ``cells`` map for each line that matches its header's width.

    The map is keyed by exact column name, which keeps the schema narrow however many distinct
    names there are. For duplicate column names, the first occurrence is kept.
    """
    cells = F.filter(
        arrays_zip("header", transform("fields", without_null_tokens)),
        lambda cell, position: array_position("header", cell["header"]) == position + 1,
    )
    valid_lines = files.lines().filter(_matches_header_width())
    return valid_lines.select("file_path", map_from_entries(cells).alias("cells"))
