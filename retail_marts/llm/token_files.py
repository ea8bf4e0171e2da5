"""Store a corpus as compressed token id files, sorted by ascending `doc_id`, with random access by document.

File layout (little-endian):

    `pfor` blocks of the concatenated token ids of all documents in the file
    int64 start offset of each block, followed by the end offset of the last block
    one `DOCUMENT_DTYPE` record per document
    int64 block count, int64 document count, `MAGIC`

A null or empty text is stored as just the end id. Duplicate rows are preserved, ties on `doc_id` are
ordered by text, and null ids sort first. An empty table produces a manifest with no files. Only
`doc_id` and `text` are read.
"""

from __future__ import annotations

import struct
import zlib
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from retail_marts.llm import pfor
from retail_marts.llm.batches import (
    Batches,
    list_array,
    unpack_list_array,
    map_batches,
    lengths_to_offsets,
)
from retail_marts.llm.encoding import broadcast_tokenizer, get_library_encoder
from retail_marts.llm.files import (
    commit_manifest,
    create_file,
    create_output_folder,
    open_file,
    read_manifest,
    unique_name,
)
from retail_marts.llm.prefix_scan import exclusive_prefix_scan
from retail_marts.sources.paths import ScratchFolder, SharedPath

MAGIC = b"PFORIDS1"
TRAILER = struct.Struct("<qq8s")
DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4"), ("crc32", "<u4")]
)

TOKENS_PER_FILE = 2**26
TOKENS_PER_READ = 2**20

FILES_SCHEMA = "task bigint, part bigint, file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, token_ids array<int>"


def write_token_files(
    documents_df: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each text, append `end_id` and write the ids to a new folder. Return the manifest, one row per file.

    Tokenization runs in the write tasks because shuffling text is cheaper than shuffling token ids.
    """
    spark = documents_df.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)
    folder = create_output_folder(spark, path)
    texts_df = documents_df.select(
        col("doc_id").cast("bigint"), col("text").cast("string")
    )
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    files_df = map_batches(
        sorted_df,
        partial(_write_files, str(folder), definition, end_id, tokens_per_file),
        FILES_SCHEMA,
    )
    with ScratchFolder(spark, "token-files") as scratch:
        offsets_df = exclusive_prefix_scan(
            scratch.hold(files_df), "task", "part", sums={"start": "n_tokens"}
        )
        return commit_manifest(folder, offsets_df.drop("task", "part"))


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (token offset in the corpus), `n_tokens`, `ids_crc32`, `token_ids`.

    The checksum is computed over the decoded ids as little-endian 32-bit integers, and the read fails
    if it differs from the stored value. If `id_range` (inclusive) is given, only the files and blocks
    containing those documents are read.
    """
    folder = SharedPath(spark, path).absolute()
    files_df = read_manifest(folder)
    if id_range:
        files_df = files_df.filter(
            (col("last_id") >= id_range[0]) & (col("first_id") <= id_range[1])
        )
    partitioned_df = files_df.select("file", "start").repartitionByRange(
        max(files_df.count(), 1), "start"
    )
    return map_batches(
        partitioned_df, partial(_read_files, str(folder), id_range), DOCUMENTS_SCHEMA
    )


class _FileWriter:
    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._block_sizes, self._documents = [], []
        self._unpacked = np.empty(0, np.uint32)
        self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, offsets: np.ndarray, token_ids: np.ndarray
    ) -> None:
        records = np.zeros(len(doc_ids), DOCUMENT_DTYPE)
        records["doc_id"], records["no_id"] = doc_ids.fill_null(0), doc_ids.is_null()
        records["n_tokens"], records["crc32"] = np.diff(offsets), _checksums(
            offsets, token_ids
        )
        self._documents.append(records)
        self.n_tokens += len(token_ids)
        buffered_ids = np.concatenate([self._unpacked, token_ids])
        full_blocks, self._unpacked = np.split(
            buffered_ids, [len(buffered_ids) - len(buffered_ids) % pfor.BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> dict[str, int | None]:
        """Flush the last block, write the indexes and trailer, and return file statistics for the manifest."""
        self._write_blocks(self._unpacked)
        block_starts = lengths_to_offsets(np.concatenate(self._block_sizes))
        documents = np.concatenate(self._documents)
        self._stream.write(block_starts.astype("<i8").tobytes() + documents.tobytes())
        self._stream.write(TRAILER.pack(len(block_starts) - 1, len(documents), MAGIC))
        doc_ids = documents["doc_id"][~documents["no_id"]]
        first_id, last_id = doc_ids[[0, -1]].tolist() if len(doc_ids) else (None, None)
        return {
            "first_id": first_id,
            "last_id": last_id,
            "n_documents": len(documents),
            "n_tokens": self.n_tokens,
        }

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        if len(token_ids):
            data, sizes = pfor.pack(token_ids)
            self._stream.write(data)
            self._block_sizes.append(sizes)


def _write_files(
    folder: str,
    definition: Broadcast,
    end_id: int,
    tokens_per_file: int,
    batches: Batches,
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    batch = next(batches, None)
    for part in count():
        if batch is None:
            return
        file_name = unique_name(f"tokens-{partition_id:06}-{part:04}", "pfor")
        with create_file(f"{folder}/{file_name}") as stream:
            writer = _FileWriter(stream)
            while batch is not None and writer.n_tokens < tokens_per_file:
                offsets, token_ids = unpack_list_array(
                    get_library_encoder(definition.value)(batch["text"])
                )
                terminated_ids = np.insert(token_ids, offsets[1:], end_id).view(
                    np.uint32
                )
                writer.add(
                    batch["doc_id"], offsets + np.arange(len(offsets)), terminated_ids
                )
                batch = next(batches, None)
            entry = {
                "task": partition_id,
                "part": part,
                "file": file_name,
                **writer.finish(),
            }
        column_types = {
            column: pa.string() if column == "file" else pa.int64() for column in entry
        }
        yield pa.RecordBatch.from_pylist([entry], pa.schema(column_types))


def _read_files(
    folder: str, id_range: tuple[int, int] | None, batches: Batches
) -> Batches:
    for batch in batches:
        for entry in batch.to_pylist():
            with open_file(f"{folder}/{entry['file']}") as file:
                yield from _read_file(file, entry["file"], entry["start"], id_range)


def _read_file(
    file: pa.NativeFile,
    file_name: str,
    file_start: int,
    id_range: tuple[int, int] | None,
) -> Batches:
    block_starts, documents = _read_indexes(file, file_name)
    offsets = lengths_to_offsets(documents["n_tokens"])
    doc_indices = np.arange(len(documents))
    if id_range:
        doc_indices = doc_indices[
            ~documents["no_id"]
            & (documents["doc_id"].clip(*id_range) == documents["doc_id"])
        ]
    for chunk in filter(
        len,
        np.split(
            doc_indices,
            np.flatnonzero(np.diff(offsets[doc_indices] // TOKENS_PER_READ)) + 1,
        ),
    ):
        records = documents[chunk]
        bounds = offsets[chunk[0] : chunk[-1] + 2]
        byte_offsets = block_starts[
            bounds[0] // pfor.BLOCK_SIZE : (bounds[-1] - 1) // pfor.BLOCK_SIZE + 2
        ]
        data = np.frombuffer(
            file.read_at(byte_offsets[-1] - byte_offsets[0], byte_offsets[0]), np.uint8
        )
        token_ids = pfor.unpack(data, byte_offsets[:-1] - byte_offsets[0])[
            bounds[0] % pfor.BLOCK_SIZE :
        ][: bounds[-1] - bounds[0]]
        checksums = _checksums(bounds - bounds[0], token_ids)
        if (checksums != records["crc32"]).any():
            raise ValueError(
                f"{file_name} is damaged: its ids do not have the stored checksums"
            )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    records["doc_id"].copy(), mask=records["no_id"].copy()
                ),
                "start": file_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids_crc32": checksums,
                "token_ids": list_array(bounds - bounds[0], token_ids.view(np.int32)),
            }
        )


def _read_indexes(file: pa.NativeFile, file_name: str) -> tuple[np.ndarray, np.ndarray]:
    trailer_offset = file.size() - TRAILER.size
    trailer = file.read_at(TRAILER.size, max(trailer_offset, 0))
    if trailer_offset < 0 or not trailer.endswith(MAGIC):
        raise ValueError(f"{file_name} is not a complete token file")
    n_blocks, n_documents, _ = TRAILER.unpack(trailer)
    index_size = 8 * (n_blocks + 1) + DOCUMENT_DTYPE.itemsize * n_documents
    indexes = file.read_at(index_size, trailer_offset - index_size)
    return np.frombuffer(indexes, "<i8", n_blocks + 1), np.frombuffer(
        indexes, DOCUMENT_DTYPE, offset=8 * (n_blocks + 1)
    )


def _checksums(offsets: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
    token_ids = token_ids.astype("<u4", copy=False)
    return np.array(
        [zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets.tolist())],
        np.int64,
    )
