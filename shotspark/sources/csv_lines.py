"""Read raw CSV files and split each line into fields.

Spark's CSV source maps every file to one header by position, so files with a different column order
would silently swap values. This reader resolves each file's columns from its own header. Packed,
standalone and streamed files of any size are all converted to byte splits and parsed the same way.
"""

from codecs import BOM_UTF8
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    decode,
    get,
    greatest,
    isnotnull,
    lit,
    make_valid_utf8,
    posexplode,
    posexplode_outer,
    regexp_extract,
    sequence,
    size,
    split,
    startswith,
    struct,
    substr,
    transform,
    when,
)

from shotspark.functions.text import split_fields, split_record
from shotspark.functions.values import pushdown_barrier, alias_columns, string_array
from shotspark.operators.partitions import repartition_by_key
from shotspark.sources.csv_quotes import (
    count_occurrences,
    plan_record_splits,
    extract_records,
)
from shotspark.sources.raw_files import plan_byte_splits, list_files, read_splits
from shotspark.storage import materialize

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

SPLIT_BYTES = 2**22
# Chunk size for distributing the lines of a packed file across tasks.
LINES_PER_CHUNK = 2_000
_SPLIT_POSITION_COLUMNS = ("file_path", "offset", "skipped_lines")


@dataclass(frozen=True)
class CsvFiles:
    """CSV files with headers, each identified by its ``file_path`` relative to their folder.

    Lines end in LF or CRLF. A byte-order mark and empty lines are skipped. In ``multiline`` mode a
    quoted line break is part of the value, so a record may span lines. This requires a second pass
    over large files, and an unmatched quote corrupts the rest of its file instead of one line.

    ``files`` is the file listing of ``folder``; without a folder, it holds each file's ``csv_text``.
    ``rename`` maps the array of header fields to the array of names used to resolve columns.
    """

    files: DataFrame
    folder: str | None = None
    encoding: str = UTF_8
    split_bytes: int = SPLIT_BYTES
    rename: Callable[[Column], Column] | None = None
    multiline: bool = False

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        path_filter: Callable[[Column], Column] = isnotnull,
        encoding: str = UTF_8,
        split_bytes: int = SPLIT_BYTES,
        multiline: bool = False,
    ) -> "CsvFiles":
        """Snapshot the files matching ``path_filter`` in a folder (recursively) or a single file."""
        listing = materialize(
            list_files(spark, folder).filter(path_filter(col("file_path")))
        )
        return cls(listing, folder, encoding, split_bytes, multiline=multiline)

    def listing(self) -> DataFrame:
        """Return the ``file_path`` and ``modified_at`` of each file."""
        return self.files.select("file_path", "modified_at")

    def headers(self) -> DataFrame:
        """Return the ``file_path`` and ``header`` (column names) of each non-empty file."""
        if self.multiline:
            splits = self._splits().filter("is_first")
            header_line = get(self._records(), 0)["text"]
        else:
            truncated_listing = self.files.withColumn("bytes", lit(1).cast("bigint"))
            splits = replace(self, files=truncated_listing)._splits()
            header_line = regexp_extract(self._text(), r"\A\n*+([^\n]*+)", 1)
        lines = splits.select(
            "file_path", pushdown_barrier(header_line).alias("line")
        ).filter("line != ''")
        return lines.select("file_path", self._fields(col("line")).alias("header"))

    def lines(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return one row per data line, with the ``raw_line`` and its ``fields``.

        Each row also has its ``file_path``, a ``line_key`` that sorts lines in file order, the
        ``header``, the header's ``width`` and the ``positions`` of ``columns`` in it (-1 if
        missing). Large files are parsed by multiple tasks. In ``multiline`` mode each row is a
        full record spanning ``first_line`` to ``last_line``, counting every LF as a line ending.
        """
        splits = self._splits().select(
            *_SPLIT_POSITION_COLUMNS, pushdown_barrier(self._records()).alias("all")
        )
        header = get(col("all.text" if self.multiline else "all"), 0)
        splits = splits.withColumn("header", pushdown_barrier(self._fields(header)))
        if self.rename:
            splits = splits.withColumn(
                "header", pushdown_barrier(self.rename(col("header")))
            )

        positions = transform(
            string_array(columns),
            lambda name: array_position("header", name).cast("int") - 1,
        )
        chunk_starts = sequence(
            lit(2), greatest(size("all"), lit(2)), lit(LINES_PER_CHUNK)
        )
        chunk_array = transform(
            chunk_starts, lambda start: F.slice("all", start, LINES_PER_CHUNK)
        )
        splits = splits.withColumns({"width": size("header"), "positions": positions})
        chunks = splits.select(
            "*", posexplode_outer(chunk_array).alias("run", "lines")
        ).drop("all")
        if self.folder is None:
            chunks = repartition_by_key(chunks, "file_path", "run", like=self.files)

        lines = chunks.select("*", posexplode("lines").alias("position", "raw_line"))
        if self.multiline:
            first_line = col("raw_line.line") + col("skipped_lines")
            record = col("raw_line.text")
            last_line = first_line + count_occurrences(record, "\n")
            lines = lines.withColumns(
                {"first_line": first_line, "last_line": last_line, "raw_line": record}
            )
        return lines.select(
            *(
                "file_path",
                *self.line_numbers,
                "header",
                "width",
                "positions",
                "raw_line",
            ),
            struct("offset", "run", "position").alias("line_key"),
            pushdown_barrier(self._fields(col("raw_line"))).alias("fields"),
        )

    @property
    def line_numbers(self) -> tuple[str, ...]:
        """Names of the line number columns that :meth:`lines` adds in ``multiline`` mode."""
        return ("first_line", "last_line") if self.multiline else ()

    def _splits(self) -> DataFrame:
        zero = lit(0).cast("bigint")
        if self.folder is None:
            content = col("csv_text").cast("binary")
            split_columns = alias_columns(
                offset=zero, skipped_lines=zero, is_first=True, content=content
            )
            return self.files.select("file_path", *split_columns)
        listing = self.files.select("file_path", "location", "bytes")
        if self.multiline:
            return read_splits(
                plan_record_splits(listing, self.folder, self.split_bytes), self.folder
            )
        splits = read_splits(plan_byte_splits(listing, self.split_bytes), self.folder)
        return splits.withColumn("skipped_lines", lit(None))

    def _records(self) -> Column:
        text = self._text()
        return (
            extract_records(text)
            if self.multiline
            else array_remove(split(text, "\n"), "")
        )

    def _fields(self, record: Column) -> Column:
        return split_record(record) if self.multiline else split_fields(record)

    def _text(self) -> Column:
        """Decode a split's content, strip the BOM and, unless ``multiline``, convert CRLF to LF."""
        content = col("content")
        has_bom = startswith(content, lit(BOM_UTF8))
        content = when(has_bom, substr(content, lit(len(BOM_UTF8) + 1))).otherwise(
            content
        )
        if self.encoding.upper() == UTF_8:
            text = make_valid_utf8(content.cast("string"))
        else:
            text = decode(content, self.encoding)
        return text if self.multiline else F.replace(text, lit("\r\n"), lit("\n"))
