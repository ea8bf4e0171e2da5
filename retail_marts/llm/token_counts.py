"""Count tokens per document in flat token files, which are delimited by end-of-document ids and have no index.

Files are split into blocks by size alone, so even a single large file is processed in parallel.
Each block is scanned once for the end id. A document can span any number of blocks or files, so a
prefix scan over the blocks computes the start offset and global index of each block's first document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from retail_marts.llm.batches import Batches, list_array, map_batches
from retail_marts.llm.files import open_file
from retail_marts.llm.prefix_scan import exclusive_prefix_scan
from retail_marts.sources.paths import materialize

BLOCK_TOKENS = 2**22
BLOCKS_PER_TASK = 16
BLOCKS_PER_SCAN_GROUP = 4096

BLOCK_ENDS_SCHEMA = "block bigint, file string, file_start bigint, n_ends bigint, resume_at bigint, ends array<bigint>"


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List `file` and `n_bytes` for every file in a folder or matching a glob, without opening any."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS file", "length AS n_bytes")
    )


def count_tokens(
    files_df: DataFrame,
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document, reading the listed files as a single stream in file name order.

    `document` is the zero-based index, `start` is the token offset in the stream, and `n_tokens` is the
    length excluding the end id. The document ends in `file` at token offset `end_in_file`. Consecutive
    end ids produce an empty document, and ids after the last end id produce one with `terminated` false.

    Duplicate file entries are read once; null entries, empty files and an empty list produce no rows.
    A file truncated in the middle of an id raises ValueError. `dtype` is the NumPy dtype of a token id.
    """
    blocks_df, n_blocks, n_ids = _plan_blocks(
        files_df, np.dtype(dtype).itemsize, block_tokens
    )
    n_partitions = max(
        n_blocks // BLOCKS_PER_TASK,
        min(n_blocks, files_df.sparkSession.sparkContext.defaultParallelism),
        1,
    )
    block_ends_df = map_batches(
        blocks_df.repartition(n_partitions, "block"),
        partial(_find_document_ends, end_id, dtype, n_ids),
        BLOCK_ENDS_SCHEMA,
    )
    block_ends_df = materialize(block_ends_df, "separators")

    summaries_df = block_ends_df.selectExpr(
        "block", "n_ends", "resume_at", f"block div {BLOCKS_PER_SCAN_GROUP} AS run"
    )
    prefix_df = exclusive_prefix_scan(
        summaries_df,
        "run",
        "block",
        sums={"first_document": "n_ends"},
        maxima={"open_at": "resume_at"},
    )
    boundaries_df = block_ends_df.join(
        prefix_df.select("block", "first_document", "open_at"), "block"
    ).selectExpr(
        "file",
        "file_start",
        "first_document",
        "posexplode(transform(ends, (at, i) -> struct(at, coalesce(get(ends, i - 1) + 1, open_at) AS start)))",
    )
    return boundaries_df.selectExpr(
        "first_document + pos AS document",
        "col.start",
        "col.at - col.start AS n_tokens",
        f"col.at < {n_ids} AS terminated",
        "file",
        "col.at - file_start AS end_in_file",
    )


def length_histogram(counts_df: DataFrame) -> DataFrame:
    """Count `documents` and `tokens` per length bucket. A bucket spans `min_tokens` (0 or a power of two) to twice that."""
    min_tokens = expr(
        "if(n_tokens = 0, 0L, shiftleft(1L, length(bin(n_tokens)) - 1))"
    ).alias("min_tokens")
    return counts_df.groupBy(min_tokens).agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )


def _plan_blocks(
    files_df: DataFrame, bytes_per_id: int, block_tokens: int
) -> tuple[DataFrame, int, int]:
    """Return one row per block to read, along with the total block and token id counts."""
    block_bytes = bytes_per_id * block_tokens
    unique_files_df = (
        files_df.select("file", "n_bytes")
        .filter("file IS NOT NULL AND n_bytes > 0")
        .distinct()
    )
    sizes_df = unique_files_df.repartitionByRange("file").selectExpr(
        "*",
        "spark_partition_id() AS run",
        f"n_bytes div {bytes_per_id} AS ids",
        f"1 + (n_bytes - 1) div {block_bytes} AS blocks",
    )
    sizes_df = materialize(sizes_df, "token-file-sizes")
    n_blocks, n_ids, truncated_file = sizes_df.selectExpr(
        "coalesce(sum(blocks), 0)",
        "coalesce(sum(ids), 0)",
        f"min(file) FILTER (WHERE n_bytes % {bytes_per_id} > 0)",
    ).first()
    if truncated_file:
        raise ValueError(
            f"{truncated_file} stops in the middle of a {bytes_per_id}-byte id"
        )
    offsets_df = exclusive_prefix_scan(
        sizes_df, "run", "file", sums={"file_start": "ids", "first_block": "blocks"}
    )
    blocks_df = offsets_df.withColumn(
        "part", expr("explode(sequence(0L, blocks - 1))")
    ).selectExpr(
        "first_block + part AS block",
        "file",
        "file_start",
        f"part * {block_bytes} AS offset",
        f"least({block_bytes}, n_bytes - part * {block_bytes}) AS size",
    )
    return blocks_df, n_blocks, n_ids


def _find_document_ends(
    end_id: int, dtype: str, n_ids: int, batches: Batches
) -> Batches:
    """Yield, for each block, the stream offsets where documents end and where the next one would start."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            with open_file(block["file"]) as file:
                ids = np.frombuffer(file.read_at(block["size"], block["offset"]), dtype)
            if ids.nbytes != block["size"]:
                raise ValueError(f"{block['file']} is shorter than listed")
            start = block["file_start"] + block["offset"] // ids.itemsize
            ends = start + np.flatnonzero(ids == end_id)
            if start + len(ids) == n_ids and ids[-1] != end_id:
                ends = np.append(ends, n_ids)
            block_columns = {
                name: batch[name][row_index : row_index + 1]
                for name in ("block", "file", "file_start")
            }
            boundary_columns = {
                "n_ends": [len(ends)],
                "resume_at": [ends.max(initial=-1) + 1],
                "ends": list_array(np.array([0, len(ends)]), ends),
            }
            yield pa.record_batch(block_columns | boundary_columns)
