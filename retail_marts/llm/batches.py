"""Utilities for running NumPy code on a task's Arrow batches with bounded memory."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and add this package to local workers' PYTHONPATH.

    Arrays derived from a text batch use about 20 times its memory. On a cluster, the package
    must be installed on the executors or passed with `--py-files`.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        python_paths = [
            *sc.environment.get("PYTHONPATH", "").split(os.pathsep),
            str(Path(__file__).parents[2]),
        ]
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys(filter(None, python_paths))
        )


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema
) -> DataFrame:
    configure_workers(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_column(
    column: Column | str, transform: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    configure_workers(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        return transform(values)

    return arrow_udf(apply, data_type)(column)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a list column. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), lists.flatten().to_numpy(zero_copy_only=False)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    max_bytes: float = float("inf"),
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align batches sorted by integer `keys` to group boundaries, and yield each with its group offsets.

    A group that exceeds `max_bytes` is flushed early and continues in the next batch.
    """
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        if not batch.num_rows:
            continue
        offsets = _group_offsets(batch, keys)
        pending = batch.slice(offsets[-2])
        if pending.nbytes > max_bytes:
            pending = None
            yield batch, offsets
        elif len(offsets) > 2:
            yield batch.slice(0, offsets[-2]), offsets[:-1]
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])


def _group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.zeros(batch.num_rows - 1, bool)
    for key in keys:
        for values in (
            batch[key].fill_null(0).to_numpy(),
            batch[key].is_null().to_numpy(zero_copy_only=False),
        ):
            key_changed |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]])
