"""Store token ids as fixed-length sequences in Arrow files that a trainer can memory-map.

Files use the Arrow IPC file format, whose footer indexes the record batches. Each row is a sequence:

- ``input_ids`` and ``attention_mask`` are fixed-size lists; the mask is false only for the padding
  at the end of a file;
- ``doc_ids`` and ``doc_ends`` list the documents that end in the sequence and their end offsets.

A document may span sequences but not files. The ``manifest`` table lists the files in order. Each
task attempt writes to a unique file name and only the attempt that Spark commits is listed, so task
failures and retries are safe.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from shotspark.llm.corpus import select_document_texts, locate
from shotspark.llm.ragged import Ragged
from shotspark.llm.tokenizing import Encoder
from shotspark.operators.ordering import number_rows
from shotspark.storage import (
    resolve_uri,
    join_path,
    make_folder,
    materialize,
    scratch_scope,
    write_table,
)

_ENCODE_SLICE_BYTES = 5 * 2**19
_FILE_SUMMARY_SCHEMA = "part bigint, file string, n_sequences bigint, n_tokens bigint"


@dataclass(frozen=True)
class TokenLayout:
    """Layout options for token files.

    ``end_id`` is appended to each document and also pads the end of a file. ``file_bytes`` is the
    target amount of input text per file.
    """

    sequence_length: int = 2_048
    end_id: int = 0
    sequences_per_batch: int = 64
    file_bytes: int = 48 * 2**20


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    layout: TokenLayout = TokenLayout(),
) -> DataFrame:
    """Tokenize each full text, write the ids in ascending ``doc_id`` order and return the manifest.

    The manifest lists each ``file`` with its ``n_sequences``, ``n_tokens`` and ``start`` (its global
    token offset). A rerun overwrites the manifest and leaves earlier files orphaned in the folder.

    A null text is treated as empty and produces only the end id. Every row is a document: rows with
    the same id are adjacent and ordered by text hash, and null ids sort last. Other columns are
    ignored, and empty input produces no token files.
    """
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_files = max(
        spark.sparkContext.defaultParallelism, text_bytes // layout.file_bytes + 1
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    sorted_df = texts.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df = sorted_df.withColumn("text", make_valid_utf8("text"))

    make_folder(spark, folder)
    write_partition = partial(
        _write_file, resolve_uri(spark, folder), tokenizer, layout
    )
    with scratch_scope(spark):
        summaries = materialize(
            sorted_df.mapInArrow(write_partition, _FILE_SUMMARY_SCHEMA)
        )
        manifest = number_rows(summaries, ["part"], "start", weight="n_tokens").drop(
            "part"
        )
        return write_table(manifest, join_path(folder, "manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` and ``ids`` (packed as little-endian uint32)."""
    manifest = spark.read.parquet(join_path(folder, "manifest")).select("file", "start")
    one_file_per_task = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    read_partition = partial(_read_documents, resolve_uri(spark, folder))
    return one_file_per_task.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )


class SequenceFile:
    """Random-access reader for one token file. Local files are memory-mapped for zero-copy ids."""

    def __init__(self, uri: str) -> None:
        file_system, path = locate(uri)
        is_local = isinstance(file_system, LocalFileSystem)
        source = pa.memory_map(path) if is_local else file_system.open_input_file(path)
        self._reader = pa.ipc.open_file(source)
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return (
            last_index * self._per_batch + self._reader.get_batch(last_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's ids and attention mask as zero-copy views of the file's bytes."""
        batch_index, row = divmod(range(len(self))[index], self._per_batch)
        sequences = self._reader.get_batch(batch_index)
        ids, mask = (
            sequences[name][row].values for name in ("input_ids", "attention_mask")
        )
        return ids.to_numpy(), mask

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Iterate over all record batches of sequences in order."""
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def _write_file(
    folder: str,
    tokenizer: Broadcast,
    layout: TokenLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    packed = _pack_sequences(
        chain([first_batch], batches), Encoder(tokenizer.value), layout
    )
    first_batch = next(packed)
    partition_id = TaskContext.get().partitionId()
    schema = first_batch.schema.with_metadata(
        {"sequences_per_batch": str(layout.sequences_per_batch)}
    )
    name = f"sequences-{partition_id:07d}-{uuid.uuid4().hex}.arrow"
    n_sequences = 0
    n_tokens = 0
    file_system, path = locate(join_path(folder, name))
    with file_system.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for batch in chain([first_batch], packed):
            writer.write_batch(batch)
            n_sequences += batch.num_rows
            n_tokens += batch["attention_mask"].values.true_count
    summary = {
        "part": partition_id,
        "file": name,
        "n_sequences": n_sequences,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([summary])


def _pack_sequences(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, layout: TokenLayout
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and pack the ids into batches of sequences; the last may be partial."""
    batch_tokens = layout.sequences_per_batch * layout.sequence_length
    ids = np.empty(0, encoder.id_type)
    ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch in batches:
        for first_row, texts in Ragged.of_texts(batch["text"]).slices(
            _ENCODE_SLICE_BYTES
        ):
            encoded = encoder.encode(texts)
            ends = np.append(ends, len(ids) + np.cumsum(encoded.lengths + 1))
            ids = np.append(
                ids, np.insert(encoded.values, encoded.offsets[1:], layout.end_id)
            )
            doc_ids = pa.concat_arrays(
                [doc_ids, batch["doc_id"].slice(first_row, len(texts))]
            )
            while len(ids) >= batch_tokens:
                n_docs = np.searchsorted(ends, batch_tokens, "right")
                yield _build_sequence_batch(
                    ids[:batch_tokens], doc_ids[:n_docs], ends[:n_docs], layout
                )
                ids = ids[batch_tokens:]
                doc_ids = doc_ids[n_docs:]
                ends = ends[n_docs:] - batch_tokens
        pa.default_memory_pool().release_unused()
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, ends, layout)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, layout: TokenLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=layout.end_id)
    mask = np.arange(len(padded)) < len(ids)
    offsets = np.searchsorted(ends, np.arange(0, len(padded) + 1, length), "right")
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                offsets, ((ends - 1) % length + 1).astype(np.int32)
            ),
        }
    )


def _read_documents(
    folder: str, listed: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in listed):
        start, ids = entry["start"], np.empty(0, "<u4")
        for batch in SequenceFile(join_path(folder, entry["file"])).batches():
            ends = Ragged.of_lists(batch["doc_ends"])
            length = batch["input_ids"].type.list_size
            offsets = np.append(0, len(ids) + ends.owners * length + ends.values)
            unpadded_ids = batch["input_ids"].values.filter(
                batch["attention_mask"].values
            )
            ids = np.concatenate([ids, unpadded_ids.to_numpy()], dtype="<u4")
            documents = Ragged(ids.view(np.uint8), 4 * offsets).to_binary()
            columns = [batch["doc_ids"].flatten(), start + offsets[:-1], documents]
            yield pa.record_batch(columns, names=["doc_id", "start", "ids"])
            start = start + offsets[-1]
            ids = ids[offsets[-1] :]
