"""Split CSV files whose quoted fields may contain line breaks.

A line break ends a record only if an even number of quotes precede it, which a task starting
mid-file cannot know. Each split is therefore scanned independently for its quote count, line count
and the end of its first record under either quote parity (Ge et al., 2019). Cumulative sums of
these statistics then give the actual parity, and split boundaries are aligned to record starts.
"""

from codecs import BOM_UTF8

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    flatten,
    greatest,
    lead,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)

from shotspark.functions.values import pushdown_barrier, alias_columns
from shotspark.sources.raw_files import plan_byte_splits, read_splits
from shotspark.storage import materialize

# Latin-1 decodes each byte to exactly one character and leaves ASCII unchanged.
_SINGLE_BYTE_ENCODING = "ISO-8859-1"
_RECORD_SEGMENT_PATTERN = r'(?:[^"\n]++|"[^"]*+")'
_RECORD_REMAINDER_PATTERN = rf'\A[^"]*+"{_RECORD_SEGMENT_PATTERN}*+\n'
_FIRST_RECORD_PATTERN = rf"\A(?:{BOM_UTF8.decode(_SINGLE_BYTE_ENCODING)})?+(?:\r?\n)*+{_RECORD_SEGMENT_PATTERN}++\n"
_RECORD_PATTERN = r'((?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))*+)(?:\r?\n|\z)'


def plan_record_splits(listing: DataFrame, folder: str, split_bytes: int) -> DataFrame:
    """Plan splits for ``read_splits`` that contain only complete records, of any length.

    ``skipped_lines`` counts the lines between the header and a split's records, and ``is_first``
    marks the first split of each file. Only files that span multiple splits are scanned.
    """
    is_multi_split = col("bytes") > split_bytes
    splits = plan_byte_splits(listing, split_bytes, header_bytes=0)
    single_splits = splits.filter(~is_multi_split).withColumns(
        {"skipped_lines": lit(0), "is_first": lit(True)}
    )
    aligned_splits = _align_to_record_boundaries(
        _scan_splits(read_splits(splits.filter(is_multi_split), folder))
    )
    return materialize(
        aligned_splits.unionByName(single_splits.select(aligned_splits.columns))
    )


def extract_records(text: Column) -> Column:
    """Return an array of non-empty records, each with its ``text`` and 1-based starting ``line``."""

    def pad_to_line_count(record: Column) -> Column:
        return concat(
            array(record), array_repeat(lit(""), count_occurrences(record, "\n"))
        )

    lines = flatten(
        transform(regexp_extract_all(text, lit(_RECORD_PATTERN)), pad_to_line_count)
    )
    numbered = transform(
        lines, lambda record, i: struct(*alias_columns(text=record, line=i + 1))
    )
    return F.filter(numbered, lambda record: record["text"] != "")


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in ``text``."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _scan_splits(splits: DataFrame) -> DataFrame:
    """Compute each split's quote count, size, and first record size under either quote parity."""

    def measure_size(text: Column) -> Column:
        return struct(
            *alias_columns(bytes=length(text), lines=count_occurrences(text, "\n"))
        )

    text = col("text")
    return splits.withColumn(
        "text", pushdown_barrier(decode("content", _SINGLE_BYTE_ENCODING))
    ).select(
        *(
            "file_path",
            "location",
            "bytes",
            "offset",
            count_occurrences(text, '"').alias("quotes"),
        ),
        measure_size(text).alias("whole"),
        measure_size(regexp_extract(text, _RECORD_REMAINDER_PATTERN, 0)).alias(
            "if_inside"
        ),
        measure_size(regexp_extract(text, _FIRST_RECORD_PATTERN, 0)).alias(
            "if_outside"
        ),
    )


def _align_to_record_boundaries(split_stats: DataFrame) -> DataFrame:
    """Align splits to record starts. Windows hold one small row per split: 250,000 per terabyte."""
    file_window = Window.partitionBy("location")
    offset_window = file_window.orderBy("offset")

    def sum_preceding(name: str) -> Column:
        running_total = F.sum(name).over(
            offset_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - col(name)

    def end_position(size_column: str) -> Column:
        sums = {
            unit: col("start")[unit] + col(size_column)[unit]
            for unit in ("bytes", "lines")
        }
        return when(col(size_column)["bytes"] > 0, struct(*alias_columns(**sums)))

    start = struct(
        *alias_columns(
            bytes=sum_preceding("whole.bytes"), lines=sum_preceding("whole.lines")
        )
    )
    splits = split_stats.withColumns(
        {"start": start, "is_inside": sum_preceding("quotes") % 2 == 1}
    )
    partial_record_end = when(col("is_inside"), end_position("if_inside"))
    header_end = F.min(partial_record_end.otherwise(end_position("if_outside"))).over(
        file_window
    )
    end_of_file = struct("bytes", lit(0).cast("bigint").alias("lines"))
    first_record_start = partial_record_end.otherwise(col("start"))
    boundaries = {
        "opening": first_record_start,
        "header": coalesce(header_end, end_of_file),
    }

    # A split that falls entirely within one record is merged into the split where that record starts.
    splits = splits.withColumns(boundaries).filter(
        "opening IS NOT NULL AND whole.bytes > 0"
    )
    return splits.withColumn("opening", greatest("opening", "header")).select(
        *("file_path", "location", col("header.bytes").alias("header_bytes")),
        col("opening.bytes").alias("offset"),
        coalesce(lead("opening.bytes").over(offset_window), "bytes").alias("end"),
        (col("opening.lines") - col("header.lines")).alias("skipped_lines"),
        (col("start.bytes") == 0).alias("is_first"),
    )
